"""Declared SQL views: sink checks, null ordering and live results."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.catalog import TOPIC_RECORD_SCHEMA
from rowtide.plans import sqlviews
from rowtide.streaming import views
from rowtide.streaming.state import VersionedState


def test_nulls_last_is_added_only_where_unstated():
    sql = "SELECT a, b FROM t ORDER BY f(a, b) DESC, b NULLS FIRST, c LIMIT 1"
    out = sqlviews.nulls_last(sql)
    assert "f(a, b) DESC NULLS LAST" in out
    assert "b NULLS FIRST" in out and "b NULLS FIRST NULLS LAST" not in out
    assert "c NULLS LAST" in out and out.rstrip().endswith("LIMIT 1")
    assert sqlviews.nulls_last("SELECT 1") == "SELECT 1"


def test_nulls_last_in_windows_and_subqueries(spark):
    spark.createDataFrame([(1, "a"), (None, "b"), (3, "c, order by")], "offset int, b string").createOrReplaceTempView("t")
    sql = """SELECT b, rn FROM (SELECT b, row_number() OVER (PARTITION BY 1 ORDER BY t.offset /* , */) AS rn,
             sum(1) OVER (ORDER BY offset, b ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS s FROM t ORDER BY offset LIMIT 3)
             WHERE b <> 'order by x' ORDER BY rn -- the last clause"""
    assert [tuple(r) for r in spark.sql(sqlviews.nulls_last(sql)).collect()] == [("a", 1), ("c, order by", 2), ("b", 3)]
    assert sqlviews.nulls_last(sql).count("NULLS LAST") == 5


def test_outdated_state_goes_and_the_newest_earlier_version_stays(spark, tmp_path):
    state = VersionedState(spark, str(tmp_path))
    for v in (0, 1, 4):
        state.write("rows", v, spark.range(v + 1))
    state.drop_outdated(4)
    assert state.versions("rows") == [1, 4]
    VersionedState(spark, str(tmp_path)).drop_outdated(9)
    assert state.versions("rows") == [1, 4]


def test_every_declared_view_fits_its_sink(spark, odd):
    rows = sqlviews.sink_conform(spark, odd).collect()
    assert rows and all(r["ok"] for r in rows)
    top = [r for r in rows if r["query_columns"] == ["email", "orderCount", "orderQuantity"]]
    assert top


def test_live_views_equal_batch_views(spark, odd):
    live = Counter(tuple(r) for r in views.sql_views_live(spark, odd).collect())
    batch = Counter(tuple(r) for r in sqlviews.sql_views(spark, odd).collect())
    assert live == batch and live


def test_the_callers_tables_are_left_alone(spark, odd):
    spark.range(7).createOrReplaceTempView("orders")
    before = {t.name for t in spark.catalog.listTables()}
    sqlviews.sink_conform(spark, odd).collect()
    assert spark.table("orders").count() == 7
    assert {t.name for t in spark.catalog.listTables()} == before
    spark.catalog.dropTempView("orders")


@pytest.mark.parametrize("live", [True, False])
def test_views_over_an_empty_log_have_their_first_result(spark, odd, tmp_path, live):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "source_records.parquet"))
    spark.read.parquet(f"{odd}/connections.parquet").write.parquet(str(tmp_path / "connections.parquet"))
    specs = spark.read.parquet(f"{odd}/view_specs.parquet").where("view_id IN (7001, 7014)")
    count = F.when(F.col("view_id") == 7001, "SELECT count(1) FROM orders").otherwise(F.col("query_sql"))
    specs.withColumn("query_sql", count).write.parquet(str(tmp_path / "view_specs.parquet"))
    run = views.sql_views_live if live else sqlviews.sql_views
    assert [(r["view_id"], json.loads(r["result"])) for r in run(spark, str(tmp_path)).collect()] == [(7001, {"summed": 0})]


@pytest.mark.parametrize("query", [
    "SELECT coalesce(a.k, b.k), a.v, b.v FROM a FULL OUTER JOIN b ON a.k = b.k",
    "SELECT k, sum(v), 0 FROM a GROUP BY ROLLUP(k)",
    "WITH x AS (SELECT k FROM a) SELECT k, 1, 2 FROM x WHERE k IN (SELECT k FROM b) -- the end",
    "SELECT count(1), max(v), rank() OVER (ORDER BY 1) FROM b",
    "SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v) FROM a ORDER BY v DESC LIMIT 2"])
def test_results_at_all_points_are_those_of_each_point(spark, query):
    tables = {"a": [("p", 1, 5), ("p", 2, 7), ("p", 2, None), ("q", 1, 9)], "b": [("p", 2, 1), ("q", 3, 4), ("q", 3, 4)]}
    frames = {t: spark.createDataFrame(rows, f"{sqlviews.AT} string, k int, v int") for t, rows in tables.items()}
    points = spark.createDataFrame([(1, "p"), (2, "q"), (3, "p"), (4, "none")], f"view_id long, {sqlviews.AT} string")
    sink = [{"name": n, "type": "BIGINT"} for n in ("x", "y", "z")]
    got = Counter(tuple(r) for r in sqlviews.results_at(spark, query, frames, points, sink).select("view_id", "result").collect())
    expected = Counter()
    for view, at in ((1, "p"), (2, "q"), (3, "p"), (4, "none")):
        own = {t: df.where(F.col(sqlviews.AT) == at).drop(sqlviews.AT) for t, df in frames.items()}
        rows = sqlviews.conform(sqlviews.query_over(spark, query, own), sink).collect()
        expected.update((view, json.dumps(r.asDict(), separators=(",", ":"))) for r in rows)
    assert got == expected
