"""Change topics: reading Kafka-shaped records, routing them to captured tables.

A topic is named ``<env_id>.<db_name>.<table>``. A message belongs to a
captured table only when its environment is configured, the database is
that environment's captured database and the table is in its table list;
everything else (for example ``<db>_archive`` topics) is dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import POSITION, TOPIC_RECORD_SCHEMA
from rowtide.session import join_small, load_table, stored_once


def included_tables(connections: DataFrame) -> DataFrame:
    """One row per (env_id, db_name, table_name) that capture includes."""
    return (connections
            .select("env_id", "db_name", F.explode("tables").alias("table_name"))
            .distinct())


def route(records: DataFrame, connections: DataFrame) -> DataFrame:
    """Keep records of included topics and tag them with env_id, db_name and table_name.

    The included-table list is configuration, so it is broadcast after a row-count check.
    """
    parts = ["env_id", "db_name", "table_name"]
    # a topic has three parts, so no name with a dot in it can be one of them
    named = included_tables(connections).where(~F.concat(*parts).contains("."))
    topics = named.withColumn("topic", F.concat_ws(".", *parts))
    return join_small(records, topics, "topic").select(*parts, *records.columns)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per message position; stored copies of a position are identical."""
    return df.dropDuplicates(POSITION)


def offset_block(offset: Column) -> Column:
    """Number of the block of 32,768 offsets that one bitmap covers."""
    return F.bitmap_bucket_number(offset + 1)


def offset_bits(offset: Column) -> Column:
    """Bitmap of the offsets of a group, which lie in one block."""
    return F.bitmap_construct_agg(F.bitmap_bit_position(offset + 1))


def marked(records: DataFrame, bitmaps: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: whether the bitmaps (topic, partition, block, bits) hold a record's position."""
    place = F.bitmap_bit_position(F.col("offset") + 1)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    held = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return join_small(records.withColumn("block", offset_block(F.col("offset"))), bitmaps, ["topic", "partition", "block"], "left") \
        .select(*records.columns, held.alias(name))


def each_position_once(records: DataFrame) -> DataFrame:
    """``distinct_positions`` of whole messages, of which only those that come more than once are shuffled.

    The positions of the others are found first, without their messages. ``records`` is read three times.
    """
    positions = records.select(*POSITION).where(F.col("offset").isNotNull())
    copied = positions.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    bitmaps = stored_once(copied.groupBy("topic", "partition", offset_block(F.col("offset")).alias("block"))
                          .agg(offset_bits(F.col("offset")).alias("bits")), "copied-positions")
    # a position that is not fully known is in no bitmap
    unplaced = reduce(or_, [F.col(c).isNull() for c in POSITION])
    found = marked(records, bitmaps, "_copied").withColumn("_copied", F.col("_copied") | unplaced)
    copies = distinct_positions(found.where("_copied"))
    return found.where(~F.col("_copied")).unionByName(copies).drop("_copied")


def read_records(spark: SparkSession, data_dir: str, name: str = "source_records",
                 table: str | None = None) -> DataFrame:
    """Batch read of a stored topic table; ``table`` narrows to topics of one table name.

    The suffix filter on ``topic`` is pushed down to the Parquet scan.
    """
    df = load_table(spark, data_dir, name)
    if table is not None:
        df = df.where(F.col("topic").endswith("." + table))
    return df


def stream_records(spark: SparkSession, data_dir: str, name: str = "source_records",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stored topic table, from the earliest record on.

    The table is a Parquet file, a folder of part files, or several of either whose
    names begin alike; files added later are picked up by later triggers.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def kafka_stream_options(bootstrap_servers: str, topic_pattern: str,
                         starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of ``spark.readStream.format("kafka")`` for a set of change topics.

    Starting from the earliest offset only applies to a new checkpoint; a
    restarted query resumes from the offsets its checkpoint committed.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic_pattern: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Streaming read of change topics from Kafka, projected to the stored record columns.

    ``starting_offsets`` may be the JSON of a consumer group's positions (``capture.starting_offsets_json``).
    """
    opts = kafka_stream_options(bootstrap_servers, topic_pattern, starting_offsets)
    return (spark.readStream.format("kafka").options(**opts).load()
            .select(*TOPIC_RECORD_SCHEMA.fieldNames()))
