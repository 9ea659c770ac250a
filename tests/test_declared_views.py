"""Live views over declared sources, and checks of views, against plain Python."""

import base64
import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.plans import view_checks
from rowtide.streaming import declared, views
from tests import reference_decoder as ref
from tests.test_decode import _msg, _records

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _wire_decimal(number: int) -> str:
    return base64.b64encode(number.to_bytes(max(1, (number.bit_length() + 8) // 8), "big", signed=True)).decode()


def _signed(data_dir, table):
    """(environment, declared row, weight, change time) of every valid message."""
    cols = [n for n, _ in ref.DECLARED[table]]
    for env, _, p, _ in ref.valid_events(data_dir, table):
        at = EPOCH + timedelta(milliseconds=p["source"]["ts_ms"])
        if p["op"] in ("u", "d"):
            yield env, tuple(p["before"].get(c) for c in cols), -1, at
        if p["op"] in ("r", "c", "u"):
            yield env, tuple(p["after"].get(c) for c in cols), 1, at


def test_restock_plan_counts_rows_by_their_event_time(spark, odd):
    since, until = datetime(2026, 11, 12, tzinfo=timezone.utc), datetime(2026, 12, 3, tzinfo=timezone.utc)
    ordered, stock = Counter(), Counter()
    for table, sums, product, quantity in (("orders", ordered, 3, 2), ("products_on_hand", stock, 1, 0)):
        net, written = Counter(), {}
        for env, row, w, at in _signed(odd, table):
            net[env, row] += w
            if w > 0:
                written[env, row] = max(at, written.get((env, row), at))
        for (env, row), n in net.items():
            timely = table != "orders" or since <= written.get((env, row), EPOCH) < until
            if n > 0 and timely and row[product] is not None:
                sums[env, row[product]] += n * (row[quantity] or 0)
    expected = {(*k, v, stock[k], v - stock[k]) for k, v in ordered.items() if v > stock[k]}
    got = declared.restock_plan(spark, odd, since="2026-11-12 00:00:00").collect()
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def _shop(root, batches):
    """A made-up change log of one shop, one file per batch of (table, op, before, after)."""
    now = datetime(2026, 11, 5, tzinfo=timezone.utc)
    pq.write_table(pa.table({"env_id": ["shop"], "db_name": ["inventory"], "tables": [["orders", "products"]]}),
                   f"{root}/connections.parquet")
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for table, op, before, after in batch:
            value = {"payload": {"before": before, "after": after, "op": op, "source": {"ts_ms": 1_762_300_000_000 + offset}}}
            rows.append({"key": None, "value": json.dumps(value).encode(), "topic": f"shop.inventory.{table}",
                         "partition": 0, "offset": offset, "timestamp": now})
            offset += 1
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{root}/source_records.parquet-{i}")


def test_order_value_follows_prices_and_rejects_unfit_values(spark, tmp_path):
    def order(number, day, quantity, product):
        return {"order_number": number, "order_date": day, "purchaser": 1, "quantity": quantity, "product_id": product}

    def price(product, cents):
        return {"id": product, "unit_price": cents if cents is None else _wire_decimal(cents)}

    _shop(tmp_path, [
        [("products", "c", None, price(1, 250)), ("orders", "c", None, order(1, 20000, 4, 1)),
         ("orders", "c", None, order(2, "2024-10-04", 4, 1)), ("products", "c", None, {"id": 1, "unit_price": "?"}),
         ("products", "c", None, price(9, 10**10))],
        [("products", "u", price(1, 250), price(1, -199)), ("orders", "c", None, order(3, None, None, 1)),
         ("orders", "c", None, order(4, 20000, 1, 1)), ("orders", "c", None, order(5, 20000, 1, 7))],
    ])
    work = str(tmp_path / "work")
    got = declared.declared_view(spark, str(tmp_path), "daily_order_value", declared.ORDER_VALUE_QUERY,
                                 declared.PRICED_SOURCES, declared.ORDER_VALUE_COLUMNS, work, max_files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == {("shop", date(2024, 10, 4), 2, Decimal("-9.95")), ("shop", None, 1, None)}
    assert [r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect()] == ["wrong_type"] * 3
    sent = views.published(spark, work).orderBy("batch_id", "seq").collect()
    assert {r["topic"] for r in sent} == {"shop.inventory.daily_order_value"}
    assert json.loads(sent[0]["value"])["after"] == {"order_date": "2024-10-04", "orders": 1, "order_value": 10.0}


def test_unfit_view_is_refused(spark, odd):
    with pytest.raises(ValueError, match="refused"):
        declared.declared_view(spark, odd, "v", "SELECT nothing FROM orders", {"orders": "orders"}, [("n", "INT")])


def test_flags_and_times_of_a_declared_source(spark):
    from pyspark.sql import types as T
    from rowtide.sources.changes import decode
    source = T.StructType([T.StructField("paid", T.BooleanType()), T.StructField("at", T.TimestampType())])
    images = [{"paid": True, "at": 1500}, {"paid": 1}, {"at": "1970-01-01"}, {"at": 10**18}, {"paid": None}]
    rows = decode(_records(spark, [_msg({"op": "c", "after": i}) for i in images]), "payments", source=source).collect()
    assert [r["reason"] for r in rows] == [None, "wrong_type", "wrong_type", "wrong_type", None]
    assert rows[0]["after"]["paid"] is True and rows[0]["after"]["at"].microsecond == 500_000


def test_state_size_counts_signed_and_net_rows(spark, odd):
    before, after = Counter(), Counter()
    for table in ref.DECLARED:
        net = defaultdict(int)
        for env, row, w, _ in _signed(odd, table):
            before[env, table] += 1
            net[env, row] += w
        after.update((env, table) for (env, _), n in net.items() if n)
    got = {r["view_id"]: r for r in view_checks.view_state_size(spark, odd).collect()}
    specs = ref.load(odd, "view_specs")
    assert len(got) == len(specs)
    for s in specs:
        keys = [(s["env_id"], t) for t in s["source_tables"]]
        r = got[s["view_id"]]
        assert (r["rows_before"], r["rows_after"]) == (sum(before[k] for k in keys), sum(after[k] for k in keys))
        assert (r["bytes_before"] > 0) == (r["rows_before"] > 0)


def test_audit_finds_missing_and_surplus_rows_of_a_view(spark, tmp_path):
    _shop(tmp_path, [[("orders", "c", None, {"order_number": n, "purchaser": 1, "quantity": n, "product_id": 7}) for n in (1, 2, 3)]])
    (tmp_path / "source_records.parquet-0").rename(tmp_path / "source_records.parquet")
    sink = [{"name": "n", "type": "BIGINT"}]
    pq.write_table(pa.Table.from_pylist([
        {"view_id": i, "env_id": "shop", "db_name": "inventory", "source_tables": ["orders"], "query_sql": sql,
         "sink_table": f"v{i}", "sink_columns": sink}
        for i, sql in enumerate(["SELECT quantity FROM orders", "SELECT count(*) FROM orders", "SELECT missing FROM orders"])]),
        tmp_path / "view_specs.parquet")
    sent = [(0, "c", 1), (0, "c", 1), (0, "c", 9), (0, "d", 9), (0, "c", 2), (1, "c", 3), (2, "c", 5)]
    rows = [{"topic": f"shop.inventory.v{v}", "partition": 0, "offset": i, "timestamp": EPOCH, "key": None, "value": json.dumps(
        {"before": {"n": n} if op == "d" else None, "after": {"n": n, "more": i} if op == "c" else None, "op": op}).encode()}
        for i, (v, op, n) in enumerate(sent)]
    pq.write_table(pa.Table.from_pylist(rows + rows[:1]), tmp_path / "view_records.parquet")
    got = {(r["view_id"], json.loads(r["result"])["n"], r["expected"], r["published"])
           for r in view_checks.view_audit(spark, str(tmp_path)).collect()}
    assert got == {(0, 1, 1, 2), (0, 3, 1, 0)}

    # a removal that was sent twice leaves a row below zero, which the repair makes up for too
    extra = [{**rows[3], "offset": 10 + i} for i in range(2)]
    pq.write_table(pa.Table.from_pylist(rows + extra), tmp_path / "view_records.parquet")
    repaired = view_checks.view_repair(spark, str(tmp_path), str(tmp_path / "repair"))
    assert {(r["view_id"], json.loads(r["result"])["n"], r["op"], r["copies"]) for r in repaired.collect()} == {
        (0, 1, "d", 1), (0, 3, "c", 1), (0, 9, "c", 2)}
    sent = spark.read.parquet(str(tmp_path / "repair" / "messages")).orderBy("topic", "seq").collect()
    assert [r["op"] for r in sent] == ["d", "c", "c", "c"]
    more = [{**rows[0], "topic": r["topic"], "offset": 100 + i, "value": r["value"].encode()} for i, r in enumerate(sent)]
    pq.write_table(pa.Table.from_pylist(rows + extra + more), tmp_path / "view_records.parquet")
    assert view_checks.view_audit(spark, str(tmp_path)).collect() == []
    assert view_checks.view_repair(spark, str(tmp_path)).collect() == []
