import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowtide.catalog import TOPIC_RECORD_SCHEMA
from rowtide.functions import envelope
from rowtide.functions.logical import base64_decimal
from rowtide.sources.changes import OPENING, change_records, decode, decode_any, fail_on_invalid, json_images, valid_events
from rowtide.sources.topics import route
from tests import reference_decoder as ref


def _msg(payload) -> bytes:
    return json.dumps({"schema": {"type": "struct"}, "payload": payload}).encode()


def _records(spark, values, table="orders"):
    rows = [(None, v, f"shop.inventory.{table}", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    return df.select("*", F.lit("shop").alias("env_id"), F.lit("inventory").alias("db_name"),
                     F.lit(table).alias("table_name"))


ORDER = {"order_number": 1, "purchaser": 2, "quantity": 3, "product_id": 4}

# Text that would close or go on with whatever a message is wrapped in; made up for the test.
TRAILERS = [b',"x":{}', b"}", b"]", b"}} more", b"],[{}", b"]] more", b',{}', b'],[{"seal":0}]] more', b" {}", b"x"]

# Made-up change messages for the test, one per decoder case.
CASES = [
    *[(_msg({"op": "c", "after": ORDER}) + text, "malformed") for text in TRAILERS],
    (b" " + _msg({"op": "c", "after": ORDER}) + b" \n", None),
    (b"", "malformed"),
    (b'{"schema":{},"payload":{"op":"c","after":', "malformed"),
    (b"[1,2,3]", "malformed"),
    (b'{"payload":7}', "malformed"),
    (b"not json at all", "malformed"),
    (_msg({"op": "t", "after": ORDER}), "unknown_op"),
    (_msg({"after": ORDER}), "unknown_op"),
    (_msg({"op": "c", "after": None}), "missing_image"),
    (_msg({"op": "u", "after": ORDER}), "missing_image"),
    (_msg({"op": "d", "after": ORDER}), "missing_image"),
    (_msg({"op": "c", "after": {**ORDER, "purchaser": "2"}}), "wrong_type"),
    (_msg({"op": "c", "after": {**ORDER, "purchaser": 2**31}}), "wrong_type"),
    (_msg({"op": "c", "after": {**ORDER, "quantity": 3.5}}), "wrong_type"),
    (_msg({"op": "c", "after": {**ORDER, "quantity": 1e3}}), "wrong_type"),
    (_msg({"op": "u", "before": {**ORDER, "order_number": "x"}, "after": ORDER}), "wrong_type"),
    (_msg({"op": "c", "after": {**ORDER, "extra": "ignored"}}), None),
    (_msg({"op": "c", "after": {"order_number": 9}}), None),
    (_msg({"op": "c", "after": {**ORDER, "purchaser": -(2**31), "quantity": None}}), None),
    (_msg({"op": "r", "after": ORDER}), None),
    (_msg({"op": "d", "before": ORDER}), None),
]


def test_reasons_match_rules(spark):
    values = [v for v, _ in CASES]
    ev = decode(_records(spark, values), "orders")
    got = {r["offset"]: r["reason"] for r in ev.select("offset", "reason").collect()}
    for i, (raw, expected) in enumerate(CASES):
        assert got[i] == expected, (raw, got[i])
        assert ref.reason(raw, "orders") == expected


def test_absent_fields_are_null_and_extra_fields_ignored(spark):
    values = [_msg({"op": "c", "after": {"order_number": 9, "surprise": 1}})]
    row = valid_events(decode(_records(spark, values), "orders")).collect()[0]
    assert row["after"].asDict() == {"order_number": 9, "purchaser": None, "quantity": None, "product_id": None}
    assert row["before"] is None


def test_field_names_are_case_sensitive(spark):
    values = [_msg({"op": "c", "after": {"Order_Number": 9, "order_number": 5}})]
    row = valid_events(decode(_records(spark, values), "orders")).collect()[0]
    assert row["after"]["order_number"] == 5


def test_keys_that_hold_no_whole_number(spark):
    keys = [b'{"payload":{"order_number":"seven"}}', b'{"payload":{"order_number":1.5}}', b"no json", b'{"payload":{"order_number":8}}', None]
    records = _records(spark, [_msg({"op": "c", "after": ORDER})] * len(keys)).drop("key")
    given = spark.createDataFrame(list(enumerate(keys)), "offset long, key binary")
    events = valid_events(decode(records.join(given, "offset"), "orders")).orderBy("offset").collect()
    assert [(r["pk"], r["after"]["order_number"]) for r in events] == [(None, 1), (None, 1), (None, 1), (8, 1), (None, 1)]


def test_tombstones_are_skipped_not_rejected(spark):
    ev = decode(_records(spark, [None]), "orders")
    row = ev.collect()[0]
    assert row["is_tombstone"] and row["reason"] is None
    assert valid_events(ev).count() == 0


def test_strict_mode_fails_on_first_invalid(spark):
    ev = decode(_records(spark, [b"{bad", _msg({"op": "c", "after": ORDER})]), "orders")
    with pytest.raises(Exception, match="invalid change message"):
        fail_on_invalid(ev).collect()


def test_base64_decimals(spark):
    df = spark.createDataFrame([("MDk=",), ("z8c=",), (None,)], "s string")
    got = [r["d"] for r in df.select(base64_decimal(F.col("s")).alias("d")).collect()]
    assert [str(x) if x is not None else None for x in got] == ["123.45", "-123.45", None]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_rejects_match_brute_force(spark, request, which):
    from rowtide.plans.capture import decode_rejects
    data_dir = request.getfixturevalue(which)
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in decode_rejects(spark, data_dir).collect()}
    expected = {}
    for pos, (_, table, rec) in ref.messages(data_dir).items():
        if rec["value"] is not None:
            why = ref.reason(rec["value"], table)
            if why:
                expected[pos] = why
    assert got == expected


def test_whole_numbers_are_read_without_the_envelope_and_only_needed_columns(spark):
    records = _records(spark, [_msg({"op": "c", "after": ORDER, "source": {"ts_ms": 5}})] * 2)
    events = decode(records, "orders", keep=["op", "after"])
    assert events.columns[-3:] == ["reason", "op", "after"]
    value = records.select(envelope.plain_change(F.col("value"), "orders").alias("p")).first()["p"]
    assert value["after"]["order_number"] == 1 and value["source"]["ts_ms"] == 5


def test_strings_of_a_valid_change_stay_as_they_are(spark):
    images = [{"id": 1, "first_name": "Ann", "last_name": "", "email": None}, {"id": 1, "first_name": 5}, {"id": 1, "first_name": {"a": "b"}}]
    events = decode(_records(spark, [_msg({"op": "c", "after": i}) for i in images], "customers"), "customers").orderBy("offset").collect()
    assert [e["reason"] for e in events] == [None, "wrong_type", "wrong_type"]
    assert events[0]["after"].asDict() == images[0]


def test_only_topics_of_three_parts_are_routed(spark):
    connections = spark.createDataFrame([("a", "b", ["c", "d.e", None]), ("a.b", "c", ["d"])], "env_id string, db_name string, tables array<string>")
    records = spark.createDataFrame([(None, None, t, 0, 0, None) for t in ("a.b.c", "a.b.d.e", "a.b.c.d", "a.b", None)], TOPIC_RECORD_SCHEMA)
    assert [(r["env_id"], r["db_name"], r["table_name"], r["topic"]) for r in route(records, connections).collect()] == [("a", "b", "c", "a.b.c")]


def test_schema_that_a_topic_repeats_is_not_parsed_again(spark, tmp_path):
    # made-up messages as a connector writes them, the first without spaces
    def compact(payload, schema='{"type":"struct"}'):
        return f'{{"schema":{schema},"payload":{json.dumps(payload)}}}'.encode()

    valid = compact({"op": "c", "after": ORDER})
    values = [valid, valid + b"}", valid + b",{}", valid[:-1], valid.replace(b',"payload"', b';"payload"'), b'{"schema":{"type":"struct"},}',
              compact({"op": "c", "after": {**ORDER, "purchaser": "2"}}), compact({"op": "c", "after": ORDER}, '{"type":"map"}'),
              compact({"op": "c", "after": ORDER}, "{"), None]
    records = spark.createDataFrame([(None, v, "shop.inventory.orders", 0, i, datetime(2026, 1, 1)) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA)
    records.write.parquet(f"{tmp_path}/source_records.parquet")
    spark.createDataFrame([("shop", "inventory", ["orders"])], "env_id string, db_name string, tables array<string>") \
        .write.parquet(f"{tmp_path}/connections.parquet")
    found = change_records(spark, str(tmp_path), "orders")
    assert {bytes(r[OPENING]) for r in found.collect()} == {b'{"schema":{"type":"struct"},'}
    body = found.select("offset", envelope.without_schema(F.col("value"), F.col(OPENING)).cast("string").alias("body")).where("offset = 0")
    assert json.loads(body.first()["body"]) == {"payload": {"op": "c", "after": ORDER}}
    reasons = {r["offset"]: r["reason"] for r in decode(found, "orders").collect()}
    assert reasons == {i: v and ref.reason(v, "orders") for i, v in enumerate(values)}


def test_opening_is_taken_only_from_valid_json():
    values = [b'{"schema":1,"payload":{}}', b'{"schema":"a,"payload":{}}', b'{"schema":{,"payload":{}}', b'{"schema":NaN,"payload":{}}',
              b'{"schema":{"a":1,"payload":2},"payload":{}}', b'{"payload":{}}', b""]
    assert [envelope.schema_opening(v) for v in values] == [b'{"schema":1,', *[None] * 6]


def test_weights_are_read_without_the_envelope(spark):
    # made-up products; text is no number, even if it reads like one
    weights = {"1.5": None, "3": None, "2e1": None, "null": None, '"1.5"': "wrong_type", '"NaN"': "wrong_type", "true": "wrong_type"}
    values = [f'{{"payload":{{"op":"c","after":{{"id":1,"weight":{w}}}}}}}'.encode() for w in weights]
    records = _records(spark, values, "products")
    at_once = records.select("offset", envelope.plain_change(F.col("value"), "products").isNotNull().alias("ok")).orderBy("offset").collect()
    assert [r["ok"] for r in at_once] == [why is None for why in weights.values()]
    events = decode(records, "products").orderBy("offset").collect()
    assert [e["reason"] for e in events] == list(weights.values())
    assert [e["after"]["weight"] for e in events[:4]] == [1.5, 3.0, 20.0, None]


@pytest.mark.parametrize("table", ["orders", "products"])
def test_images_as_json_are_those_of_reading_all_tables_at_once(spark, table):
    # made-up rows of both tables
    rows = [ORDER, {**ORDER, "order_number": None}] if table == "orders" else [{"id": 1, "name": "aü\"", "weight": 3}, {"id": 2, "weight": 0.5}]
    payloads = [p for r in rows for p in ({"op": "c", "after": r}, {"op": "u", "before": r, "after": rows[0]}, {"op": "d", "before": r}, {"op": "c"})]
    records = _records(spark, [_msg(p) for p in payloads], table)
    columns = ["offset", "reason", "op", "row_pk", "before_json", "after_json"]
    found, expected = (df.select(*columns).orderBy("offset").collect() for df in (json_images(records, table), decode_any(records)))
    assert found == expected and sum(r["reason"] is None for r in found) == 6
