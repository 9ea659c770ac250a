"""Sinks: quarantine tables, topic copies and result topics written as Parquet.

Writes are partitioned by ``topic`` so that readers of one topic prune the
rest. Every writer takes its target folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_by_topic(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``topic``."""
    df.write.mode(mode).partitionBy("topic").parquet(path)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Store rejected messages with their reason and raw key and value bytes."""
    cols = ["topic", "partition", "offset", "timestamp", "reason", "key", "value"]
    write_by_topic(rejects.select(*cols), path, mode=mode)


def read_by_topic(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a topic-partitioned Parquet folder back, ``topic`` as a plain column; it may hold no rows."""
    return spark.read.schema(schema).parquet(path)


def to_kafka_rows(df: DataFrame, key: F.Column | None, value: F.Column) -> DataFrame:
    """Project rows to the ``key``/``value``/``topic`` columns that Kafka's sink takes."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"), "topic")


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Options of ``df.write.format("kafka")`` for publishing result messages."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def publish_results(messages: DataFrame, path: str | None = None,
                    kafka_servers: str | None = None) -> None:
    """Publish result messages: to Parquet partitioned by topic, and/or to Kafka.

    Messages must carry ``topic``, ``env_id`` and ``value``; within a batch, rows are ordered so
    a removal precedes the creation that replaces it. The environment is the message key, so
    both go to one partition.
    """
    if path is not None:
        write_by_topic(messages, path)
    if kafka_servers is not None:
        (to_kafka_rows(messages, F.col("env_id"), F.col("value")).write.format("kafka")
         .options(**kafka_sink_options(kafka_servers)).save())
