"""Streams over logs in any layout and order lose nothing and count nothing twice. All messages are made up."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.catalog import TOPIC_RECORD_SCHEMA
from rowtide.functions.logical import base64_decimal
from rowtide.functions import envelope as E
from rowtide.sources import jdbc
from rowtide.streaming import archive, views

TOPIC = "env.shop.products_on_hand"


def message(partition, offset, quantity, day):
    image = {"product_id": 10 * partition + offset, "quantity": quantity}
    value = {"payload": {"before": None, "after": image, "source": {"ts_ms": 1}, "op": "c", "ts_ms": 1}}
    key = {"payload": {"product_id": image["product_id"]}}
    return (json.dumps(key).encode(), json.dumps(value).encode(), TOPIC, partition, offset, datetime(2026, 11, 1) + timedelta(days=day))


@pytest.mark.parametrize("folder", [False, True])
def test_old_messages_and_late_copies(spark, data_root, tmp_path, folder):
    connections = spark.read.parquet(str(data_root / "sf0.001" / "connections.parquet")).limit(1).withColumns(
        {"env_id": F.lit("env"), "db_name": F.lit("shop"), "tables": F.array(F.lit("products_on_hand"))})
    connections.write.parquet(str(tmp_path / "connections.parquet"))
    # one partition runs 20 days behind the other, and a copy comes after 20 days
    log = [message(0, 0, 1, 20), message(1, 0, 5, 21), message(0, 1, 7, 0), message(1, 1, 100, 1), message(1, 0, 5, 21)]
    for k, row in enumerate(log):
        name = "source_records.parquet" if folder else f"source_records.parquet-{k}"
        spark.createDataFrame([row], TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    work = str(tmp_path / "work")
    state = views.run_view(spark, str(tmp_path), ["products_on_hand"], views.stock_total_step, work, max_files_per_trigger=1)
    assert [r["summed"] for r in views.stock_totals_state(state).collect()] == [113]
    assert archive.topic_scan(spark, str(tmp_path), TOPIC, str(tmp_path / "scan")).count() == 4


def test_only_standard_json_is_valid(spark):
    good = '{"payload": {"op": "c", "before": null, "after": {"id": 1}, "source": {}}}'
    values = [good, f" {good}\n", good + " x", good + good, good.replace('"', "'"), good.replace("1", "NaN"), "", "null", "[1]", good[:-1]]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, value string")
    got = E.parse_once(rows).select("id", E.malformed(F.col("_v")).alias("bad")).orderBy("id").collect()
    assert [r["bad"] for r in got] == [False, False] + [True] * 8


def test_decimals_of_all_lengths(spark):
    import base64
    numbers = [0, 1, -1, 127, -128, 128, 65_535, -(2**31), 2**40 + 1, -(2**55) - 1, 999_999_999_999_999_999, -999_999_999_999_999_999]
    rows = []
    for size in (None, 8):
        rows += [(base64.b64encode(n.to_bytes(size or max(1, (n.bit_length() + 8) // 8), "big", signed=True)).decode(), n) for n in numbers]
    got = spark.createDataFrame(rows, "e string, n long").select("n", base64_decimal(F.col("e"), 18, 2).alias("d")).collect()
    assert all(r["d"] == Decimal(r["n"]).scaleb(-2) for r in got)


def test_jdbc_load_names_its_table(spark, monkeypatch):
    seen = {}

    def options(**given):
        seen.update(given)
        raise InterruptedError  # no database is there to read

    monkeypatch.setattr(jdbc, "jdbc_options", options)
    with pytest.raises(InterruptedError):
        jdbc.load_snapshot(spark, "orders", "env", url="jdbc:x", partition_column="order_number", lower=0, upper=9, num_partitions=2)
    assert seen["table"] == "orders"
