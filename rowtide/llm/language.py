"""Language identification by prediction by partial matching.

For each language, frozen counts of bytes after contexts of zero to ``ORDER`` bytes form a
context tree. A byte that a context has not seen costs an escape and is coded in the next
shorter context, down to a uniform code over all bytes (escape probability: distinct
followers over total plus distinct). The language whose statistics give a text the shortest
exact code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.tokens import Texts, text_chunks
from rowtide.session import load_table

ORDER = 3
UNDETERMINED = "und"
SAMPLE_BUCKETS = 1_000_000


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    ``grams[k]`` lists the known strings of k + 1 bytes as sorted integers and ``costs[k]``
    their last byte's code length in bits per language; ``contexts[k]`` lists the known
    contexts of k bytes and ``escapes[k]`` the cost of leaving them.
    """

    languages: list[str]
    priors: np.ndarray
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _strings(data: np.ndarray, length: int) -> np.ndarray:
    """Every ``length`` consecutive bytes as one integer, the last byte lowest."""
    n = max(0, len(data) - length + 1)
    out = np.zeros(n, np.uint32)
    for k in range(length):
        out = (out << np.uint32(8)) | data[k:n + k]
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_trees(samples: dict[str, list[bytes]], order: int = ORDER) -> ContextTrees:
    """Count the context trees of each language over its sample texts."""
    languages = sorted(samples)
    texts = {name: [np.frombuffer(t, np.uint8) for t in samples[name]] for name in languages}
    rows = np.array([max(1, len(samples[name])) for name in languages], float)
    trees = ContextTrees(languages, -np.log2(rows / rows.sum()), [], [], [], [])
    for k in range(order + 1):
        counted = {name: np.unique(np.concatenate([_strings(t, k + 1) for t in texts[name]] or [np.zeros(0, np.uint32)]),
                                   return_counts=True) for name in languages}
        grams = np.unique(np.concatenate([np.zeros(0, np.uint32), *[c[0] for c in counted.values()]]))
        contexts = np.unique(grams >> np.uint32(8))
        parent = np.searchsorted(contexts, grams >> np.uint32(8))
        costs, escapes = np.zeros((len(grams), len(languages))), np.zeros((len(contexts), len(languages)))
        if k:
            shorter, known = _find(trees.grams[k - 1], grams & np.uint32((1 << 8 * k) - 1))
            below = np.where(known[:, None], trees.costs[k - 1][shorter], 8.0)
        else:
            below = np.full((len(grams), len(languages)), 8.0)
        for j, name in enumerate(languages):
            own, n = counted[name]
            seen = np.zeros(len(grams))
            seen[np.searchsorted(grams, own)] = n
            total = np.bincount(parent, seen, len(contexts))
            distinct = np.bincount(parent, seen > 0, len(contexts))
            has = total > 0
            escapes[has, j] = -np.log2(distinct[has] / (total[has] + distinct[has]))
            weight = (total + distinct)[parent]
            costs[:, j] = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / np.maximum(weight, 1)),
                                   escapes[parent, j] + below[:, j])
        trees.grams.append(grams)
        trees.costs.append(costs)
        trees.contexts.append(contexts)
        trees.escapes.append(escapes)
    return trees


def code_lengths(trees: ContextTrees, texts: Texts) -> np.ndarray:
    """Exact code length in bits of each text (rows) under each language (columns)."""
    order, n, data = len(trees.grams) - 1, len(texts.data), texts.data
    out = np.zeros((len(texts), len(trees.languages)))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    available = np.minimum(np.arange(n) - texts.offsets[owner], order)

    def add(who: np.ndarray, table: np.ndarray, at: np.ndarray) -> None:
        for j in range(out.shape[1]):
            out[:, j] += np.bincount(who, table[at, j], len(texts))

    left = np.zeros(0, np.int64)
    for k in range(order, -1, -1):
        left = np.concatenate([left, np.flatnonzero(available == k)])
        wanted = _strings(data, k + 1)[left - k]
        at, hit = _find(trees.grams[k], wanted)
        add(owner[left[hit]], trees.costs[k], at[hit])
        left, wanted = left[~hit], wanted[~hit]
        at, hit = _find(trees.contexts[k], wanted >> np.uint32(8))
        add(owner[left[hit]], trees.escapes[k], at[hit])
    return out + 8.0 * np.bincount(owner[left], minlength=len(texts))[:, None]


def sample_texts(labelled: DataFrame, rows_per_language: int, max_chars: int) -> dict[str, list[bytes]]:
    """A repeatable sample of about ``rows_per_language`` texts of each language."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return {}
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                            for x in (lang, int(SAMPLE_BUCKETS * min(1.0, rows_per_language / n)))])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_BUCKETS)) < limits[F.col("lang")])
    out: dict[str, list[bytes]] = {lang: [] for lang in sizes}
    for r in drawn.select("lang", "text").orderBy("lang", "text").toLocalIterator():
        out[r["lang"]].append(r["text"].encode())
    return out


def predict_languages(docs: DataFrame, labelled: DataFrame, rows_per_language: int = 400,
                      max_chars: int = 20_000) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs`` (doc_id, text, ...).

    ``labelled`` (doc_id, text, lang) supplies the statistics: a sample of about
    ``rows_per_language`` texts of at most ``max_chars`` characters per language; whole
    texts of any length are scored. ``score`` is the language's posterior probability.
    A text that is null or has no letter is ``und`` with score 0, as is every text when
    nothing is labelled. Repeated rows stay, each with the same result. Columns of ``docs`` named
    like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    trees = build_trees(sample_texts(labelled, rows_per_language, max_chars))
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [c for c in docs.columns if c not in ("text", "_lettered")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            lettered = batch.column("_lettered").to_numpy(zero_copy_only=False)
            for texts in text_chunks(batch.column("text")) if model.languages else ():
                bits = code_lengths(model, texts) + model.priors
                here = slice(texts.first, texts.first + len(texts))
                shortest = bits.min(axis=1, keepdims=True)
                share = 1 / np.exp2(np.maximum(shortest - bits, -1000)).sum(axis=1)
                best[here] = np.where(lettered[here], bits.argmin(axis=1), len(model.languages))
                score[here] = np.where(lettered[here], share, 0.0)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(names[best], pa.string()),
                                              pa.array(score)], [*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    lettered = docs.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return lettered.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Documents whose CRC-32 of the id leaves 2 when divided by 4 are held out of the statistics.
    """
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"), "text", "lang")
    labelled = docs.where(~F.col("held_out")).select("doc_id", "text", "lang")
    return predict_languages(docs.drop("lang"), labelled)
