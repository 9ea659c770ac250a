"""Removal of passages that repeat across or within documents, by difference-cover anchors.

The anchor positions of a document are those whose word index modulo 13 lies in {0, 1, 3, 9}.
Every difference modulo 13 occurs between two members of that set, so wherever two equal
passages begin, some shift of at most 12 words brings both onto anchor positions. Only the 8
words at each anchor are hashed at first. Anchors that recur are extended to the 20-word
windows around them, and a window that also starts earlier marks its words for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import tokens
from rowtide.llm.storage import stored
from rowtide.session import load_table

PERIOD = 13
COVER = (0, 1, 3, 9)
WINDOW = 20
ANCHOR_WORDS = WINDOW - PERIOD + 1
# Windows as compared with their neighbours: repeated, first of a range, last of a range.
_AGAIN, _FIRST, _LAST = range(3)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _batches(columns: list[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    if columns:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], names)


def anchors(docs: DataFrame) -> DataFrame:
    """``row``, word position and hash of the 8 words at every anchor position of ``docs`` (row, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for texts in tokens.text_chunks(batch.column("text")):
                words = tokens.split_words(texts)
                at, hashes = tokens.windows(words, tokens.span_hashes(texts.data, words.starts, words.ends), ANCHOR_WORDS)
                owner = words.text_index()[at]
                place = at - words.of[owner]
                chosen = _IN_COVER[place % PERIOD]
                yield from _batches([[rows[texts.first + owner[chosen]], place[chosen].astype(np.int32),
                                      (hashes[chosen] >> np.uint64(16)).view(np.int64)]], ["row", "place", "hash"])

    return docs.select("row", "text").mapInArrow(find, "row long, place int, hash long")


def recurring(found: DataFrame) -> DataFrame:
    """``row`` and ``place`` of the anchors whose hash occurs more than once.

    Anchors are dealt out by ranges of hash and row, so one very common passage spreads over many
    tasks, and equal hashes are neighbours. The outer anchors of a batch or range may have equals
    next door and always stay; they only cost a few needless windows.
    """
    n = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = found.repartitionByRange(n, "hash", "row").sortWithinPartitions("hash")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy()
            equal = hashes[1:] == hashes[:-1]
            ends = np.concatenate([[True], equal]) | np.concatenate([equal, [True]])
            ends |= (hashes == hashes[:1]) | (hashes == hashes[-1:])
            yield batch.select(["row", "place"]).filter(pa.array(ends[:len(hashes)]))

    return ordered.mapInArrow(keep, "row long, place int")


def windows_around(docs: DataFrame) -> DataFrame:
    """Hash and start of every 20-word window that contains one of a text's ``places`` (anchor positions)."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = batch.column("row").to_numpy(), batch.column("doc_id")
            places = batch.column("places")
            flat, bounds = places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
            for texts in tokens.text_chunks(batch.column("text")):
                words = tokens.split_words(texts)
                lo, hi = bounds[texts.first], bounds[texts.first + len(texts)]
                of = np.repeat(np.arange(len(texts)), np.diff(bounds[texts.first:texts.first + len(texts) + 1]))
                # windows that begin up to PERIOD - 1 words before an anchor, within the text
                end = words.of[of] + flat[lo:hi] + 1
                begin = np.maximum(end - PERIOD, words.of[of])
                edges = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, end, -1)
                near = np.cumsum(edges) > 0
                at, hashes = tokens.windows(words, tokens.span_hashes(texts.data, words.starts, words.ends), WINDOW)
                at, hashes = at[near[at]], hashes[near[at]]
                owner = words.text_index()[at]
                index = texts.first + owner
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(index)), pa.array(rows[index]), pa.array((at - words.of[owner]).astype(np.int32)),
                     pa.array(hashes.view(np.int64))], ["doc_id", "row", "start", "hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row", "text", "places").mapInArrow(
        extend, f"doc_id {kind}, row long, start int, hash long")


def starting_again(found: DataFrame) -> DataFrame:
    """``row`` and ``start`` of the windows whose hash also occurs at an earlier place.

    Windows are dealt out by ranges of hash and place and sorted, so one very common passage spreads
    over many tasks. A window repeats an earlier one unless it is at the first place of its hash,
    where equal rows have one window each. Only the place that a range begins with may have an earlier
    one elsewhere: the places where the last hashes of earlier ranges begin settle it.
    """
    n = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["hash", "doc_id", "start", "row"]
    ordered = found.repartitionByRange(n, *keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None  # last: hash, and the row and start it begins with

        def rows(kind: int, row: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(row), kind, np.int32)), pa.array(row), pa.array(start),
                                               pa.array(hashes), pa.array(np.full(len(row), part, np.int32))],
                                              ["kind", "row", "start", "hash", "part"])

        for batch in batches:
            hashes, row, start = (batch.column(c).to_numpy() for c in ("hash", "row", "start"))
            if not len(hashes):
                continue
            if last is None:
                yield rows(_FIRST, row[:1], start[:1], hashes[:1])
                last = hashes[0], row[0], start[0]
            begins = np.flatnonzero(np.concatenate([[hashes[0] != last[0]], hashes[1:] != hashes[:-1]]))
            of = np.searchsorted(begins, np.arange(len(hashes)), "right")
            first_row, first_start = np.append(last[1], row[begins])[of], np.append(last[2], start[begins])[of]
            again = (row != first_row) | (start != first_start)
            yield rows(_AGAIN, row[again], start[again], hashes[again])
            last = hashes[-1], first_row[-1], first_start[-1]
        if last is not None:
            yield rows(_LAST, *(np.array([x]) for x in (last[1], last[2], last[0])))

    told = stored(ordered.mapInArrow(compare, "kind int, row long, start int, hash long, part int"), "compared-windows")
    first, last = told.where(F.col("kind") == _FIRST), told.where(F.col("kind") == _LAST)
    last = last.groupBy("hash").agg(F.min(F.struct("part", "row", "start")).alias("from"))
    elsewhere = (F.col("from.row") != F.col("row")) | (F.col("from.start") != F.col("start"))
    return told.where(F.col("kind") == _AGAIN).select("row", "start").union(
        first.join(last, "hash").where((F.col("from.part") < F.col("part")) & elsewhere).select("row", "start"))


def without(docs: DataFrame) -> DataFrame:
    """Cut the windows that begin at ``_starts`` out of each text.

    Adds ``n_words``, ``n_removed`` and ``kept_text``: an untouched text as it was, otherwise the
    kept words, each with the white space that followed it.
    """
    kept = [c for c in docs.columns if c not in ("text", "_starts")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("_starts")
            flat, bounds = starts.flatten().to_numpy(), np.concatenate(
                [[0], np.cumsum(starts.value_lengths().fill_null(0).to_numpy())])
            for texts in tokens.text_chunks(batch.column("text")):
                words = tokens.split_words(texts)
                here = slice(texts.first, texts.first + len(texts))
                of = np.repeat(np.arange(len(texts)), np.diff(bounds[texts.first:texts.first + len(texts) + 1]))
                gone = tokens.covered(len(words.starts), words.of[of] + flat[bounds[here.start]:bounds[here.stop]], WINDOW)
                removed = np.bincount(words.text_index()[gone], minlength=len(texts))
                # bytes from a removed word up to the next word go with it
                edges = np.zeros(len(texts.data) + 1, np.int8)
                limits = np.append(words.starts[1:], len(texts.data))
                last = words.of[1:][np.diff(words.of) > 0] - 1
                limits[last] = texts.offsets[1:][np.diff(words.of) > 0]
                edges[words.starts[gone]] += 1
                np.subtract.at(edges, limits[gone], 1)
                stay = np.cumsum(edges[:-1], dtype=np.int8) == 0
                ends = np.concatenate([[0], np.cumsum(tokens.per_text(texts, stay))])
                text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)),
                                                        pa.py_buffer(texts.data[stay])).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(texts.first, len(texts)) for c in kept],
                     pa.array(np.diff(words.of)), pa.array(removed.astype(np.int64)), text],
                    [*kept, "n_words", "n_removed", "kept_text"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.mapInArrow(cut, f"{fields}n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text, ...) every word in a 20-word window that also starts earlier.

    Earlier means in a row of smaller doc_id, or before in the same row; null ids come first, and
    equal rows count as one document. Windows are judged on the texts as given. Words are runs of
    anything but ASCII white space, compared unchanged; a null text has none and its ``kept_text``
    is empty. Other columns stay as they are, but for those named like the added ``n_words``,
    ``n_removed`` and ``kept_text``, which are replaced.
    """
    row = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", row.alias("row"), "text")
    places = stored(recurring(anchors(texts)), "recurring-anchors").groupBy("row").agg(F.collect_set("place").alias("places"))
    found = windows_around(texts.join(places, "row"))
    starts = starting_again(found).groupBy(F.col("row").alias("_row")).agg(F.collect_set("start").alias("_starts"))
    kept = docs.drop("n_words", "n_removed", "kept_text").withColumn("_row", row)
    return without(kept.join(starts, "_row", "left").drop("_row"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of the words that stay."""
    kept = remove_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
