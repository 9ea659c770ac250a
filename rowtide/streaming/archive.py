"""Streaming jobs that follow topics: a single-topic follower, the result
archive, and the keyed replica of captured tables.

Each runs with ``availableNow`` by default and keeps its progress in a
checkpoint folder, so running it again with the same folder continues
after the last committed batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.catalog import POSITION, TABLES
from rowtide.functions import envelope as E
from rowtide.plans.changelogs import MIRROR_STATE, merge_mirror, mirror_rows
from rowtide.session import fresh_dir, load_table, path_exists
from rowtide.sources.changes import decoded_table, json_images, keyless_rejected, rejects, valid_events
from rowtide.sources.sinks import write_quarantine
from rowtide.sources.topics import TOPIC_RECORD_SCHEMA, each_position_once, route, stream_records
from rowtide.streaming.state import VersionedState, remember, unseen


FOLLOWED = "messages"
ARCHIVED = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                         T.StructField("op", T.StringType()), T.StructField("value", T.StringType())])


def follow_topic(spark: SparkSession, data_dir: str, topic: str, out_path: str,
                 checkpoint: str, source: str = "source_records") -> None:
    """Append every message of ``topic`` once, from its earliest offset on.

    A position delivered again is dropped however late its copy comes. A retried batch overwrites
    its own folder.
    """
    state = VersionedState(spark, out_path)
    columns = ["partition", "offset", "key", "value", "timestamp"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        state.drop_outdated(batch_id)
        rows = each_position_once(unseen(state, batch_id, batch)).select(*columns)
        state.write(FOLLOWED, batch_id, rows, keep=True)
        remember(state, batch_id, batch)

    q = (stream_records(spark, data_dir, source).where(F.col("topic") == topic)
         .writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def topic_scan(spark: SparkSession, data_dir: str, topic: str = "acme_shop.inventory.orders",
               work_dir: str | None = None) -> DataFrame:
    """Follow one change topic from the earliest offset; the messages delivered so far."""
    work_dir = work_dir or fresh_dir(spark, "topic-scan")
    follow_topic(spark, data_dir, topic, f"{work_dir}/out", f"{work_dir}/checkpoint")
    schema = TOPIC_RECORD_SCHEMA
    return VersionedState(spark, f"{work_dir}/out").read_all_before(FOLLOWED, None, schema).select(
        "partition", "offset", "key", "value", "timestamp")


def archive_results(spark: SparkSession, data_dir: str, archive_path: str, checkpoint: str,
                    source: str = "view_records") -> None:
    """Append result messages to an archive partitioned by topic, each position once.

    Every batch is anti-joined with the archive's existing positions of the same
    topics and offsets, so re-running over the same input (even from a fresh checkpoint)
    adds nothing.
    """
    stream = stream_records(spark, data_dir, source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(POSITION)
        parsed = E.parse_once(rows, bare=True)
        out = parsed.select("topic", "partition", "offset", "timestamp",
                            F.when(~E.malformed(F.col("_v"), bare=True), F.col("_v.op")).alias("op"),
                            F.col("value").cast("string").alias("value"))
        if path_exists(spark, archive_path):
            topics = rows.groupBy("topic").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
            first, last = min((r["first"] for r in topics), default=0), max((r["last"] for r in topics), default=-1)
            existing = (spark.read.schema(ARCHIVED).parquet(archive_path)
                        .where(F.col("topic").isin([r["topic"] for r in topics]) & F.col("offset").between(first, last))
                        .select(*POSITION))
            out = out.join(existing, POSITION, "left_anti")
        out.write.mode("append").partitionBy("topic").parquet(archive_path)

    q = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def result_archive(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive every result message once, partitioned by topic; the archive's contents."""
    work_dir = work_dir or fresh_dir(spark, "result-archive")
    archive_results(spark, data_dir, f"{work_dir}/archive", f"{work_dir}/checkpoint")
    if not path_exists(spark, f"{work_dir}/archive"):
        return spark.createDataFrame([], ARCHIVED)
    return spark.read.schema(ARCHIVED).parquet(f"{work_dir}/archive")


def mirror_stream(spark: SparkSession, data_dir: str, work_dir: str) -> VersionedState:
    """Keep a keyed replica of every captured table by merging each batch's changes.

    The state keeps each key's last change (deletes included), so merging is
    order-independent and re-applying a batch changes nothing. Invalid messages, and changes
    without a primary key, go to ``work_dir``/quarantine with their reason.
    """
    connections = load_table(spark, data_dir, "connections")
    state = VersionedState(spark, f"{work_dir}/state")
    stream = stream_records(spark, data_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        routed = route(batch, connections)
        ev = reduce(DataFrame.unionByName, [json_images(routed.where(F.col("table_name") == t), t) for t in TABLES])
        ev = decoded_table(keyless_rejected(ev), fresh_dir(spark, "mirror-changes"))
        write_quarantine(rejects(ev), f"{work_dir}/quarantine/batch={batch_id}", mode="overwrite")
        old = state.read_before("replica", batch_id, MIRROR_STATE)
        state.write("replica", batch_id, merge_mirror(old, valid_events(ev)))

    q = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return state


def mirror_table_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the replica job and return the surviving rows of every captured table."""
    work_dir = work_dir or fresh_dir(spark, "mirror")
    state = mirror_stream(spark, data_dir, work_dir)
    return mirror_rows(state.read_latest("replica", MIRROR_STATE))
