"""Quality rules: text measures and cross-document line frequency.

Lines are normalised (letters in lower case, digits alike, white space and punctuation
dropped) and hashed. A line is boilerplate when more than ``max_documents`` distinct
documents of one host carry it. Copies and near copies count as one document: they agree in
many parts of a sketch, the least and greatest values of their 5-word shingles under several
hashes. A line therefore needs that many documents of which no two are near copies; how many
further copies carry it makes no difference. Boilerplate lines are taken out, and a document of
which too little is left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import tokens
from rowtide.llm.storage import stored
from rowtide.session import load_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SKETCH_WORDS = 5
SKETCH_HASHES = 16
# Near copies agree in at least this part of their sketches.
MIN_AGREEMENT = 0.5
# Shares in which the holders of one line are first compared.
LINE_SHARES = 1024

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def _normal_bytes() -> np.ndarray:
    """Byte each byte stands for in a normalised line; 0 marks dropped ones."""
    table = np.zeros(256, np.uint8)
    table[0x80:] = np.arange(0x80, 256)
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    table[ord("0"):ord("9") + 1] = ord("0")
    return table


_NORMAL = _normal_bytes()

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _lines(texts: tokens.Texts, words: tokens.Words) -> tuple[np.ndarray, ...]:
    """Start, end, text index and word count of every line that has a word."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    count = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    some = count > 0
    starts, ends = starts[some], ends[some]
    return starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1, count[some]


def _sketches(words: tokens.Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, a byte each of the least and greatest shingle under each hash; a shorter text is one shingle."""
    at, found = tokens.windows(words, hashes, SKETCH_WORDS)
    owner = words.text_index()[at]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    whole = total[words.of[1:]] - total[words.of[:-1]]
    out = np.zeros((len(whole), 2 * SKETCH_HASHES), np.uint8)
    for k in range(SKETCH_HASHES):
        whole = tokens.scrambled(whole + np.uint64(1))
        out[:, 2 * k] = out[:, 2 * k + 1] = whole.astype(np.uint8)
        if len(at):
            out[owner[first], 2 * k] = np.minimum.reduceat(found, first).astype(np.uint8)
            out[owner[first], 2 * k + 1] = np.maximum.reduceat(found, first).astype(np.uint8)
            found = tokens.scrambled(found + np.uint64(1))
    return out.view(np.int64)


def _measure(texts: tokens.Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Measures and sketch per text, then text index, normalised hash and words of its distinct lines."""
    n, data = len(texts), texts.data
    words = tokens.split_words(texts)
    owner = words.text_index()
    hashes = tokens.span_hashes(data, words.starts, words.ends)
    out = {"n_words": np.diff(words.of),
           "word_chars": tokens.per_text(texts, ~tokens.SPACE[data] & ~_CONTINUATION[data]),
           "n_symbols": tokens.per_text(texts, _SYMBOLS[data])}
    starts, ends, of, count = _lines(texts, words)
    later, _ = tokens.repeats(of, tokens.span_hashes(data, starts, ends))
    out["n_dup_lines"] = np.bincount(of[later], minlength=n)
    at, found = tokens.windows(words, hashes, REPEAT_WINDOW)
    _, repeated = tokens.repeats(owner[at], found)
    hit = tokens.covered(len(owner), at[repeated], REPEAT_WINDOW)
    out["n_repeat_words"] = np.bincount(owner[hit], minlength=n)

    normal = _NORMAL[data]
    kept = normal != 0
    place = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])
    lettered = place[ends] > place[starts]
    starts, ends, of, count = starts[lettered], ends[lettered], of[lettered], count[lettered]
    keys = tokens.span_hashes(normal[kept], place[starts], place[ends])
    order = np.lexsort((keys, of))
    of, keys, count = of[order], keys[order], count[order]
    new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    total = np.add.reduceat(count, new) if len(new) else count
    return out, _sketches(words, hashes), of[new], keys[new].view(np.int64), total


def measure_texts(docs: DataFrame) -> DataFrame:
    """Measures and text hash of every row of ``docs`` (doc_id, host, text) and its distinct normalised lines."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tokens.text_chunks(batch.column("text")):
                values, sketch, of, keys, total = _measure(texts)
                bounds = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(texts.first, len(texts)) for c in ("doc_id", "host", "text_hash")]
                    + [pa.array(values[m], pa.int64()) for m in MEASURES]
                    + [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * sketch.shape[1], pa.int32()),
                                                pa.array(sketch.ravel())),
                       pa.ListArray.from_arrays(bounds, pa.array(keys, pa.int64())),
                       pa.ListArray.from_arrays(bounds, pa.array(total, pa.int64()))],
                    ["doc_id", "host", "text_hash", *MEASURES, "sketch", "lines", "line_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", "host", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        measure, f"doc_id {kind}, host string, text_hash long, {fields}, sketch array<long>, lines array<long>, line_words array<long>")


def distinct_holders(held: DataFrame, most: int) -> DataFrame:
    """Of each run of rows with the same ``line`` and ``share`` in ``held``, up to ``most`` that are no near copies.

    Earlier rows of a run go first, so the choice depends on the rows and their order alone.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, chosen = None, []
        for batch in batches:
            lines = np.stack([batch.column(c).to_numpy() for c in ("line", "share")], 1)
            if not len(lines):
                continue
            sketches = batch.column("sketch").flatten().to_numpy().view(np.uint8).reshape(len(lines), -1)
            bounds = np.concatenate([[0], np.flatnonzero((lines[1:] != lines[:-1]).any(1)) + 1, [len(lines)]])
            taken = np.zeros(len(lines), bool)
            for start, end in zip(bounds[:-1], bounds[1:]):
                if line is None or (lines[start] != line).any():
                    line, chosen = lines[start], []
                if len(chosen) == most:
                    continue
                rest = np.arange(start, end)
                for one in chosen:
                    rest = rest[(sketches[rest] == one).mean(axis=1) < MIN_AGREEMENT]
                while len(rest) and len(chosen) < most:
                    taken[rest[0]] = True
                    chosen.append(sketches[rest[0]].copy())
                    rest = rest[(sketches[rest] == chosen[-1]).mean(axis=1) < MIN_AGREEMENT]
            yield batch.select(["line", "sketch"]).filter(pa.array(taken))

    runs = held.select("line", "share", "sketch").repartition("line", "share").sortWithinPartitions("line", "share", "sketch")
    return runs.mapInArrow(choose, "line long, sketch array<long>")


def judge_lines(docs: DataFrame, max_documents: int = 20, min_left: float = 0.1) -> DataFrame:
    """Measures, text hash and verdict of every row of ``docs`` (doc_id, host, text).

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of their words in
    8-word windows that recur in the text. ``n_boilerplate`` counts words in lines that over
    ``max_documents`` distinct documents of the host carry; ``kept`` is false for a base
    failure and where under ``min_left`` of the words is left without those lines. Null and
    empty texts have no words and fail; a null host is a host of its own; repeated rows are
    judged alike.
    """
    measured = stored(measure_texts(docs).withColumn("row", F.monotonically_increasing_id()), "line-measures")
    lines = measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "row", F.xxhash64("host", "l.lines").alias("line"), F.col("l.line_words").alias("words"))
    common = stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
                    .select("line"), "common-lines")
    held = stored(lines.join(common, "line", "left_semi"), "common-line-holders")
    # a very common line is dealt out in shares; each leaves few holders, which are then compared with each other
    holders = held.join(measured.select("row", "sketch"), "row").select("line", "sketch").distinct()
    share = F.pmod(F.xxhash64("sketch"), F.lit(LINE_SHARES))
    some = distinct_holders(holders.withColumn("share", share), max_documents + 1)
    distinct = distinct_holders(some.withColumn("share", F.lit(0).cast("long")), max_documents + 1)
    boilerplate = stored(distinct.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
                         .select("line"), "boilerplate-lines")
    removed = held.join(boilerplate, "line", "left_semi").groupBy("row").agg(F.sum("words").alias("n_boilerplate"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured.drop("sketch", "lines", "line_words").join(removed, "row", "left")
            .fillna(0, ["n_boilerplate"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_boilerplate") >= min_left * F.col("n_words")))
            .drop("row"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its source taken as the host."""
    docs = load_table(spark, data_dir, "documents").withColumnRenamed("source", "host")
    return judge_lines(docs).drop("host", "text_hash")
