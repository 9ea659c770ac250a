"""Stages of the corpus pipeline on rows made up for the test, with missing and shared ids."""

import corpus_pipeline


def prose(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def left(stage, spark, rows, sf_dir=""):
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return sorted(((r["doc_id"], r["text"], r["source"]) for r in stage(spark, docs, sf_dir).collect()), key=str)


def test_a_rejected_text_takes_no_other_with_it(spark):
    good = [(None, prose("a"), "s"), (None, prose("b"), None), (7, prose("c"), "s")]
    bad = [(None, "too short", "s"), (None, "short", None), (7, "short too", "s")]
    assert left(corpus_pipeline.quality_rules, spark, good + bad) == sorted(good, key=str)


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (prose(x) for x in "abcd")
    rows = [(None, a, "s"), (None, a, "s"), (None, b, "s"), (7, c, "s"), (7, d, "s"), (7, d, "s"), (8, d, "s"), (None, c, "s")]
    assert left(corpus_pipeline.near_duplicates, spark, rows) == sorted(
        [(None, a, "s"), (None, b, "s"), (7, c, "s"), (7, d, "s")], key=str)


def test_a_leaking_text_takes_no_other_with_it(spark, tmp_path):
    spark.createDataFrame([(1, prose("x", 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = [(None, prose("a"), "s"), (7, prose("b"), "s")]
    bad = [(None, prose("x"), "s"), (7, "more " + prose("x"), "s")]
    assert left(corpus_pipeline.benchmark_leaks, spark, good + bad, str(tmp_path)) == sorted(good, key=str)
