"""Trained operators: held-out accuracy, and exact code lengths against a plain version."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm import language, toxicity
from rowtide.llm.tokens import text_chunks


def plain_code_length(sample, text, order):
    """Bits for ``text`` by prediction by partial matching over the counts of ``sample``."""
    counts = {}
    for t in sample:
        for k in range(order + 1):
            for i in range(k, len(t)):
                counts.setdefault(t[i - k:i], {}).setdefault(t[i], 0)
                counts[t[i - k:i]][t[i]] += 1
    bits = 0.0
    for i in range(len(text)):
        for k in range(min(order, i), -1, -1):
            seen = counts.get(text[i - k:i])
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if text[i] in seen:
                bits -= math.log2(seen[text[i]] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    samples = {"x": [b"the cat sat on the mat", b"the hat"], "y": [b"le chat est sur la table", b"la tasse"]}
    texts = ["the cat", "la chatte sat", "", "qqqé", "t"]
    trees = language.build_trees(samples)
    (chunk,) = text_chunks(pa.array(texts))
    got = language.code_lengths(trees, chunk)
    want = [[plain_code_length(samples[k], t.encode(), language.ORDER) for k in ("x", "y")] for t in texts]
    assert np.allclose(got, want)


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ..."), (4, "hello"), (4, "hello")], "doc_id long, text string")
    labelled = spark.createDataFrame([(9, "hello there", "en"), (8, "bonjour", None), (7, None, "fr")], "doc_id long, text string, lang string")
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in language.predict_languages(docs, labelled).orderBy("doc_id").collect()]
    assert got == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "en", 1.0), (4, "en", 1.0)]
    assert {r["lang_pred"] for r in language.predict_languages(docs, labelled.limit(0)).collect()} == {"und"}


@pytest.fixture(scope="module")
def model(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    return toxicity.fit_toxicity(docs.where(~held_out), labels), labelled.where(held_out)


def test_toxicity_of_held_out_documents(model):
    fitted, held_out = model
    got = toxicity.score_toxicity(held_out, fitted).groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in got}
    assert n.get((1, 1), 0) / (n.get((1, 1), 0) + n.get((1, 0), 0)) > 0.75
    assert n.get((0, 1), 0) / (n.get((0, 1), 0) + n.get((0, 0), 0)) < 0.03


def test_toxicity_of_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "x" * 200_000, None)],
                                 "doc_id long, text string, score string")
    got = toxicity.score_toxicity(docs, model[0]).collect()
    assert len(got) == 4 and all(0 <= r["score"] <= 1 for r in got)
    unlabelled = spark.createDataFrame([(1, "a", None), (2, "b", 0)], "doc_id long, text string, toxic int")
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(unlabelled, unlabelled)).collect()} == {0}
