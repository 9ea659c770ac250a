"""Toxicity scores from averaged subword embeddings.

A text is a bag of character n-grams taken within words, word boundaries included. Each n-gram
hashes to an embedding; their average goes through a linear softmax. Embeddings and softmax are
trained together. A misspelt word shares most of its n-grams with the usual spelling, so it is
recognised without having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.storage import stored
from rowtide.llm.tokens import BYTE_CODES, Texts, scrambled, text_chunks
from rowtide.session import load_table

GRAM_BYTES = (4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
GAIN = 20.0
MIN_TEXTS = 20
SAMPLE_BUCKETS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_bytes() -> np.ndarray:
    """Lower-case letters, digits and non-ASCII bytes stand for themselves, all others for a boundary."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 256)
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    table[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    return table


_WORD_BYTES = _word_bytes()


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: text index and bucket of every n-gram whose inner bytes are of one word."""
    # a boundary before and after every text
    n = len(texts)
    data = np.insert(_WORD_BYTES[texts.data], np.repeat(texts.offsets, 1), 0x20)
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(texts.offsets) + 1)
    owner = np.append(owner, np.int32(max(n - 1, 0)))
    gaps = np.concatenate([[0], np.cumsum(data == 0x20, dtype=np.int32)])
    codes = BYTE_CODES[data]
    total = codes.copy()
    for size in range(2, max(GRAM_BYTES) + 1):
        if len(data) < size:
            return
        total = total[:-1] * _STEP + codes[size - 1:]
        if size in GRAM_BYTES:
            at = np.flatnonzero(gaps[size - 1:-1] == gaps[1:len(gaps) - size + 1])
            yield owner[at], (scrambled(total[at]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class SubwordModel:
    """Embeddings folded into the softmax: one logit difference per bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of label 1 for each text."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, bucket in subwords(texts):
            total += np.bincount(owner, self.weights[bucket], len(texts))
            count += np.bincount(owner, minlength=len(texts))
        logit = self.intercept + GAIN * total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def train(texts: list[bytes], labels: np.ndarray, prior: float, epochs: int = 8, batch: int = 32,
          rate: float = 0.1, seed: int = 1) -> SubwordModel:
    """Fit embeddings and softmax by adaptive gradient steps on the cross-entropy.

    ``prior`` is the share of label 1 among all labelled texts; the intercept is corrected where the
    sample has another.
    """
    column = pa.array(texts, pa.large_string())
    bags = []
    for chunk in text_chunks(column):
        found = list(subwords(chunk))
        owner = np.concatenate([f[0] for f in found] or [np.zeros(0, np.int32)]).astype(np.int64)
        bucket = np.concatenate([f[1] for f in found] or [np.zeros(0, np.int32)])
        keys, times = np.unique((owner << BUCKET_BITS) | bucket, return_counts=True)
        bounds = np.searchsorted(keys >> BUCKET_BITS, np.arange(len(chunk) + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            bags.append(((keys[a:b] & ((1 << BUCKET_BITS) - 1)).astype(np.int32),
                         (GAIN * times[a:b] / max(1, times[a:b].sum())).astype(np.float32)))
    # n-grams of very few texts only tell those texts apart
    texts_with = np.bincount(np.concatenate([np.zeros(0, np.int32), *[b[0] for b in bags]]), minlength=1 << BUCKET_BITS)
    common = texts_with >= MIN_TEXTS
    bags = [(index[common[index]], share[common[index]]) for index, share in bags]
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)
    table_sum, softmax_sum, bias_sum = np.full(table.shape, 1e-6, np.float32), np.full(softmax.shape, 1e-6), np.full(2, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for part in np.split(order, range(batch, len(order), batch)):
            index = np.concatenate([bags[i][0] for i in part])
            share = np.concatenate([bags[i][1] for i in part])
            sizes = [len(bags[i][0]) for i in part]
            owner = np.repeat(np.arange(len(part)), sizes)
            rows = table[index]
            mean = np.stack([np.bincount(owner, share * rows[:, d], len(part)) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error /= len(part)
            to_mean = (error @ softmax.T).astype(np.float32)
            for value, total, slope in ((softmax, softmax_sum, mean.T @ error), (bias, bias_sum, error.sum(axis=0))):
                total += slope ** 2
                value -= (rate * slope / np.sqrt(total)).astype(value.dtype)
            touched, back = np.unique(index, return_inverse=True)
            slope = np.stack([np.bincount(back, share * to_mean[owner, d], len(touched)) for d in range(DIMENSIONS)], axis=1)
            table_sum[touched] += slope ** 2
            table[touched] -= rate * slope / np.sqrt(table_sum[touched])
    drawn = np.clip(labels.mean() if len(labels) else prior, 1e-3, 1 - 1e-3)
    usual = np.clip(prior, 1e-3, 1 - 1e-3)
    shift = np.log(usual / (1 - usual)) - np.log(drawn / (1 - drawn))
    return SubwordModel(np.where(common, table @ (softmax[:, 1] - softmax[:, 0]), 0.0), float(bias[1] - bias[0] + shift))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500, max_chars: int = 20_000) -> SubwordModel:
    """Train on a repeatable sample of about ``rows_per_label`` texts of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is no label). Only texts
    of at most ``max_chars`` characters are sampled. Without both labels, the model gives the label
    there is. The sample is drawn by id, so no other text is moved.
    """
    usable = stored(docs.where(F.length("text") <= max_chars).select("doc_id")
                    .join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id"), "labelled-ids")
    sizes = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    prior = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if len(sizes) < 2:
        return SubwordModel(np.zeros(1 << BUCKET_BITS), -60.0 if prior == 0 else 60.0)
    limits = {y: int(SAMPLE_BUCKETS * min(1.0, rows_per_label / n)) for y, n in sizes.items()}
    limit = F.when(F.col("toxic") == 1, limits[1]).otherwise(limits[0])
    chosen = stored(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_BUCKETS)) < limit).distinct(), "sampled-ids")
    drawn = docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(chosen, "doc_id").collect()
    drawn.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    return train([r["text"].encode() for r in drawn], np.array([r["toxic"] for r in drawn], np.int64), prior)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from 0.5 up).

    Whole texts of any length are scored; null and empty ones by the intercept. Every row stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                found = shared.value.scores(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(texts.first, len(texts)) for c in kept], pa.array(found),
                     pa.array((found >= 0.5).astype(np.int32))], [*kept, "score", "predicted"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.select(*kept, "text").mapInArrow(score, f"{fields}score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Documents whose CRC-32 of the id is divisible by 5 are held out of the training.
    """
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0).alias("held_out"), "text")
    labels = load_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return score_toxicity(docs, fit_toxicity(docs.where(~F.col("held_out")), labels))
