"""Bucketed ordered scans against plain Python, with gaps between buckets and null groups."""

import random

import pytest
from pyspark.sql import functions as F

from rowtide.operators import ordered

ORDER = ["at", "id"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    # values are rare, so most buckets of width 10 hold none
    return [(rng.choice(["a", "b", None]), rng.randrange(400), i, rng.choice([None, None, None, None, None, f"v{i}"]))
            for i in range(300)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "g string, at long, id long, v string")


def in_order(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out.values()


def test_last_value_reaches_later_buckets(rows, table):
    got = {r["id"]: r["x"] for r in ordered.last_value_through(table, ["g"], ORDER, "v", ordered.bucket_of("at", 10), "x").collect()}
    want = {}
    for group in in_order(rows):
        last = None
        for _, _, i, v in group:
            last = v or last
            want[i] = last
    assert got == want


def test_neighbours_across_buckets_and_null_groups(rows, table):
    before = ordered.with_previous(table, ["g"], ORDER, ["id"], ordered.bucket_of("at", 10))
    both = ordered.with_next(before, ["g"], ORDER, ["id"], ordered.bucket_of("at", 10))
    got = {r["id"]: (r["prev_id"], r["next_id"]) for r in both.collect()}
    want = {}
    for group in in_order(rows):
        ids = [None, *[r[2] for r in group], None]
        want |= {i: (a, b) for a, i, b in zip(ids, ids[1:], ids[2:])}
    assert got == want


def test_session_goes_on_past_midnight(spark):
    table = spark.createDataFrame([(1, 23 * 60 + 50, None), (2, 24 * 60 + 10, None)], "id long, at long, start string")
    marked = table.withColumn("start", F.when(F.col("id") == 1, F.lit("first"))).withColumn("g", F.lit("x"))
    got = ordered.last_value_through(marked, ["g"], ORDER, "start", ordered.bucket_of("at", 24 * 60), "s").collect()
    assert {r["s"] for r in got} == {"first"}
