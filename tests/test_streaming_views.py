"""Golden traces of the live views, run as real streams one micro-batch per file,
plus restart and re-run checks."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.streaming import views

T0 = datetime(2026, 11, 5, tzinfo=timezone.utc)
PK = {"products_on_hand": "product_id", "customers": "id", "orders": "order_number"}


class Log:
    """Builds made-up change messages for one environment, batch by batch."""

    def __init__(self, root):
        self.root = root
        self.offsets = {}
        self.batch = 0
        os.makedirs(root, exist_ok=True)
        pq.write_table(pa.table({
            "env_id": ["shop"], "db_name": ["inventory"], "host": ["h"], "port": [1], "db_user": ["u"],
            "tables": [["products_on_hand", "customers", "orders"]], "capture_mode": ["log"],
            "created_at": [T0]}), f"{root}/connections.parquet")

    def flush(self, changes, late_s=0):
        rows = []
        for table, op, before, after in changes:
            topic = f"shop.inventory.{table}"
            off = self.offsets.get(topic, 0)
            self.offsets[topic] = off + 1
            when = T0 + timedelta(hours=self.batch)
            image = after if after is not None else before
            key = json.dumps({"schema": {}, "payload": {PK[table]: image[PK[table]]}}).encode()
            if op is None:
                value = None
            else:
                ts = int((when - timedelta(seconds=late_s)).timestamp() * 1000)
                value = json.dumps({"schema": {}, "payload": {
                    "before": before, "after": after, "op": op,
                    "source": {"ts_ms": ts, "db": "inventory", "table": table}}}).encode()
            rows.append({"key": key, "value": value, "topic": topic, "partition": 0, "offset": off,
                         "timestamp": when})
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                            ("partition", pa.int32()), ("offset", pa.int64()),
                            ("timestamp", pa.timestamp("us", tz="UTC"))])
        path = f"{self.root}/source_records.parquet-{self.batch:04d}"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_700_000_000 + self.batch, 1_700_000_000 + self.batch))
        self.batch += 1


def _messages(spark, work):
    rows = views.published(spark, work).orderBy("batch_id", "topic", "env_id", "seq").collect()
    out = {}
    for r in rows:
        out.setdefault(r["batch_id"], []).append(json.loads(r["value"]))
    return out


def _run(spark, data, work, step, tables):
    stream = (spark.readStream.schema(views.stream_records(spark, data).schema)
              .option("pathGlobFilter", "source_records.parquet*")
              .option("maxFilesPerTrigger", 1).parquet(data))
    return views.run_view(spark, data, tables, step, work, records=stream)


def poh(op, before_q, after_q, pid):
    b = {"product_id": pid, "quantity": before_q} if op in ("u", "d") else None
    a = {"product_id": pid, "quantity": after_q} if op in ("r", "c", "u") else None
    return ("products_on_hand", op, b, a)


def _c(v):
    return {"before": None, "after": v, "op": "c"}


def _d(v):
    return {"before": v, "after": None, "op": "d"}


def test_stock_total_golden_trace(spark):
    root = tempfile.mkdtemp(prefix="trace-v1-")
    log = Log(f"{root}/data")
    log.flush([poh("r", None, 3, 101), poh("r", None, 8, 102), poh("r", None, 5, 109)])
    log.flush([poh("u", 3, 0, 101), poh("u", 8, 0, 102), poh("u", 5, 0, 109)])
    log.flush([poh("u", 0, 42, 109)])
    log.flush([poh("u", 0, 2, 101), poh("u", 42, 40, 109)])
    log.flush([poh("d", 40, None, 109), ("products_on_hand", None, {"product_id": 109}, None)], late_s=60)
    log.flush([poh("u", 2, None, 101), poh("u", 0, None, 102)])
    log.flush([poh("d", None, None, 101), poh("d", None, None, 102)])
    work = f"{root}/work"
    state = _run(spark, f"{root}/data", work, views.stock_total_step, ["products_on_hand"])
    msgs = _messages(spark, work)
    s = lambda n: {"summed": n}
    assert msgs == {
        0: [_c(s(16))],
        1: [_d(s(16)), _c(s(0))],
        2: [_d(s(0)), _c(s(42))],
        4: [_d(s(42)), _c(s(2))],
        5: [_d(s(2)), _c(s(None))],
    }
    final = {r["env_id"]: r["summed"] for r in views.stock_totals_state(state).collect()}
    assert final == {"shop": None}


def cust(op, before, after):
    b = {"id": before[0], "first_name": "f", "last_name": "l", "email": before[1]} if before else None
    a = {"id": after[0], "first_name": "f", "last_name": "l", "email": after[1]} if after else None
    return ("customers", op, b, a)


def order(op, before, after):
    def img(t):
        return {"order_number": t[0], "purchaser": t[1], "quantity": t[2], "product_id": 7} if t else None
    return ("orders", op, img(before), img(after))


def test_top_customer_golden_trace(spark):
    root = tempfile.mkdtemp(prefix="trace-v2-")
    log = Log(f"{root}/data")
    log.flush([cust("c", None, (1, "a@x")), cust("c", None, (2, "b@x")),
               order("c", None, (1, 1, 5)), order("c", None, (2, 2, 3)), order("c", None, (3, 2, 1)),
               order("c", None, (4, 3, 9))])
    log.flush([cust("c", None, (3, "c@x"))])
    log.flush([order("d", (4, 3, 9), None)])
    log.flush([order("u", (3, 2, 1), (3, 2, 2))])
    log.flush([cust("u", (1, "a@x"), (1, "z@x"))])
    log.flush([order("u", (2, 2, 3), (2, 1, 3))])
    log.flush([cust("d", (1, "z@x"), None), cust("d", (2, "b@x"), None), cust("d", (3, "c@x"), None)])
    work = f"{root}/work"
    state = _run(spark, f"{root}/data", work, views.top_customer_step, ["customers", "orders"])
    row = lambda e, c, q: {"email": e, "orderCount": c, "orderQuantity": q}
    assert _messages(spark, work) == {
        0: [_c(row("a@x", 1, 5))],
        1: [_d(row("a@x", 1, 5)), _c(row("c@x", 1, 9))],
        2: [_d(row("c@x", 1, 9)), _c(row("a@x", 1, 5))],
        4: [_d(row("a@x", 1, 5)), _c(row("b@x", 2, 5))],
        5: [_d(row("b@x", 2, 5)), _c(row("z@x", 2, 8))],
        6: [_d(row("z@x", 2, 8))],
    }
    assert views.top_customers_state(state).count() == 0


def test_restart_resumes_without_loss_or_double_count(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    log = Log(f"{root}/data")
    log.flush([poh("r", None, 3, 101), poh("r", None, 8, 102)])
    log.flush([poh("u", 3, 4, 101)])
    work = f"{root}/work"
    _run(spark, f"{root}/data", work, views.stock_total_step, ["products_on_hand"])
    log.flush([poh("u", 8, 10, 102)])
    # A copy of an already applied position arrives again in a later file.
    log.offsets["shop.inventory.products_on_hand"] = 2
    log.flush([poh("u", 8, 10, 102)])
    state = _run(spark, f"{root}/data", work, views.stock_total_step, ["products_on_hand"])
    assert {r["env_id"]: r["summed"] for r in views.stock_totals_state(state).collect()} == {"shop": 14}
    # Running again over the same input publishes nothing new.
    before = views.published(spark, work).count()
    _run(spark, f"{root}/data", work, views.stock_total_step, ["products_on_hand"])
    assert views.published(spark, work).count() == before


def test_invalid_records_are_quarantined_and_strict_mode_fails(spark):
    root = tempfile.mkdtemp(prefix="quarantine-")
    log = Log(f"{root}/data")
    log.flush([poh("r", None, 3, 101), ("products_on_hand", "t", {"product_id": 1}, {"product_id": 1})])
    work = f"{root}/work"
    state = _run(spark, f"{root}/data", work, views.stock_total_step, ["products_on_hand"])
    assert {r["env_id"]: r["summed"] for r in views.stock_totals_state(state).collect()} == {"shop": 3}
    q = spark.read.parquet(f"{work}/quarantine")
    assert [r["reason"] for r in q.collect()] == ["unknown_op"]
    with pytest.raises(Exception):
        stream = (spark.readStream.schema(views.stream_records(spark, f"{root}/data").schema)
                  .option("pathGlobFilter", "source_records.parquet*").parquet(f"{root}/data"))
        views.run_view(spark, f"{root}/data", ["products_on_hand"], views.stock_total_step,
                       f"{root}/strict", strict=True, records=stream)
