"""Tables that already have columns named like those that an operator adds or uses, and working tables."""

import os

from pyspark.sql import functions as F

from rowtide.llm import decontamination, language, substrings
from rowtide.llm.storage import stored, working_tables

# texts made up for the test: the second repeats the first
PASSAGE = " ".join(f"word{k}" for k in range(30))


def table(spark, *names):
    docs = spark.createDataFrame([(1, PASSAGE), (2, f"before {PASSAGE}"), (3, None)], "doc_id long, text string")
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def test_repeated_passages(spark):
    docs = table(spark, "row", "starts", "places", "hash", "n_words", "kept_text", "n_removed")
    got = by_id(substrings.remove_repeats(docs))
    assert {i: (r["n_words"], r["n_removed"], r["kept_text"].strip()) for i, r in got.items()} == {
        1: (30, 0, PASSAGE), 2: (31, 30, "before"), 3: (0, 0, "")}
    assert all(r[c] == f"{c}{i}" for i, r in got.items() for c in ("row", "starts", "places", "hash"))


def test_contamination(spark):
    items = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    got = by_id(decontamination.judge_contamination(table(spark, "items", "n_hit", "contaminated", "words", "span"), items))
    assert {i: (r["n_hit"], r["items"], r["contaminated"], r["words"], r["span"]) for i, r in got.items()} == {
        1: (30, ["a"], True, "words1", "span1"), 2: (30, ["a"], True, "words2", "span2"), 3: (0, [], False, "words3", "span3")}


def test_languages(spark):
    labelled = table(spark).withColumn("lang", F.lit("xx"))
    got = by_id(language.predict_languages(table(spark, "score", "lang_pred", "lang"), labelled))
    assert {i: (r["lang_pred"], r["lang"]) for i, r in got.items()} == {1: ("xx", "lang1"), 2: ("xx", "lang2"), 3: ("und", "lang3")}


def test_working_tables_are_deleted(spark):
    with working_tables(spark):
        work = stored(spark.range(5), "work")
        result = stored(work.where("id > 2"), "result", keep=True)
        [path] = {os.path.dirname(f) for f in work.inputFiles()}
    assert result.count() == 2 and not os.path.exists(path.removeprefix("file://"))
