"""The keyed replica on a few stored messages, one of them made up: its row has no primary key."""

import json

from pyspark.sql import functions as F

from rowtide.catalog import PRIMARY_KEYS
from rowtide.session import load_table
from rowtide.sources.topics import route
from rowtide.streaming import archive


def test_changes_without_a_key_are_quarantined(spark, data_root, tmp_path):
    stored = str(data_root / "sf0.001")
    connections = load_table(spark, stored, "connections")
    records = load_table(spark, stored, "source_records")
    inserts = route(records, connections).where((F.col("table_name") == "customers") & F.col("value").cast("string").rlike('"op": ?"[rc]"'))
    places = [(r["topic"], r["partition"], r["offset"]) for r in inserts.limit(2).collect()]
    topic, partition, offset = places[0]
    (row,) = records.where((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") == offset)).limit(1).collect()
    message = json.loads(row["value"])
    message.get("payload", message)["after"][PRIMARY_KEYS["customers"]] = None
    keyless = row.asDict() | {"offset": 10**9, "value": bytearray(json.dumps(message).encode())}
    spark.createDataFrame([row, tuple(keyless[c] for c in records.columns)], records.schema).write.parquet(f"{tmp_path}/source_records.parquet")
    connections.write.parquet(f"{tmp_path}/connections.parquet")
    assert archive.mirror_table_upsert(spark, str(tmp_path), f"{tmp_path}/work").count() == 1
    found = spark.read.parquet(f"{tmp_path}/work/quarantine").collect()
    assert [(r["offset"], r["reason"], bytes(r["value"])) for r in found] == [(10**9, "missing_key", bytes(keyless["value"]))]
