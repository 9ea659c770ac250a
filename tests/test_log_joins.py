"""Jobs over the whole change log: joins never broadcast it, and checks read it once."""

import json
from datetime import datetime

import pytest

from rowtide.catalog import TOPIC_RECORD_SCHEMA
from rowtide.plans import changelogs, results
from rowtide.session import load_table
from rowtide.sources.changes import valid_changes, valid_changes_any


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory) -> str:
    """A made-up log of one environment: a stock row that is deleted without ever being inserted."""
    root = str(tmp_path_factory.mktemp("log"))
    value = json.dumps({"payload": {"op": "d", "before": {"product_id": 1, "quantity": 2}, "source": {"ts_ms": 0}}}).encode()
    records = spark.createDataFrame([(None, value, "shop.inventory.products_on_hand", 0, 0, datetime(2026, 1, 1))],
                                    TOPIC_RECORD_SCHEMA)
    for name in ("source_records", "view_records"):
        records.write.parquet(f"{root}/{name}.parquet")
    tables = ["products_on_hand", "orders"]
    spark.createDataFrame([("shop", "inventory", tables)], "env_id string, db_name string, tables array<string>") \
         .write.parquet(f"{root}/connections.parquet")
    return root


def size(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@pytest.mark.parametrize("job, condition", [(changelogs.orders_near_stock, "stock_time"), (results.probe_latency, "_rt")])
def test_both_sides_are_shuffled(spark, log, job, condition):
    plan = job(spark, log)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and condition in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_planner_does_not_take_decoded_changes_to_be_few(spark, log):
    stored = size(load_table(spark, log, "source_records"))
    for events in (valid_changes(spark, log, "orders").select("env_id", "change_time", "after"),
                   valid_changes_any(spark, log, "env_id", "change_time")):
        assert size(events) > stored / 20


def test_negative_weights_are_found_in_one_read_of_the_log(spark, log):
    found = changelogs.negative_weight_check(spark, log)
    assert [(r["env_id"], r["table_name"], json.loads(r["image"]), r["net"]) for r in found.collect()] == [
        ("shop", "products_on_hand", {"product_id": 1, "quantity": 2}, -1)]
    assert not any("source_records" in path for path in found.inputFiles())
