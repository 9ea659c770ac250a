"""Restarting views at the positions that their consumer groups committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.plans.capture import resume_positions
from rowtide.session import join_small, load_table
from rowtide.sources.topics import read_records, stream_records


def starting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest committed offset of each view's group: ``view_id, topic, partition, resume_at`` (null: none, read all)."""
    groups = load_table(spark, data_dir, "view_specs").select("view_id", F.concat(F.lit("view-"), F.col("view_id").cast("string")).alias("group_id"))
    return join_small(resume_positions(load_table(spark, data_dir, "committed_offsets")), groups, "group_id").drop("group_id")


def view_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``view_id`` and ``topic`` of every change topic that a view reads."""
    return load_table(spark, data_dir, "view_specs").select(
        "view_id", "env_id", "db_name", F.explode(F.array_distinct("source_tables")).alias("table")).select(
        "view_id", F.concat_ws(".", "env_id", "db_name", "table").alias("topic"))


def unread(records: DataFrame, topics: DataFrame, positions: DataFrame) -> DataFrame:
    """Records of each view's topics from its starting position on, with ``view_id``; also for streams."""
    own = join_small(records, topics, "topic")
    return (join_small(own, positions, ["view_id", "topic", "partition"], "left")
            .where(F.col("resume_at").isNull() | (F.col("offset") >= F.col("resume_at"))).drop("resume_at"))


def resumed_stream(spark: SparkSession, data_dir: str, view_id: int, **options) -> DataFrame:
    """The change log as one view has still to read it; pass it as ``records`` to ``views.start_view``."""
    mine = F.col("view_id") == view_id
    return unread(stream_records(spark, data_dir, **options), view_topics(spark, data_dir).where(mine),
                  starting_positions(spark, data_dir).where(mine)).drop("view_id")


def view_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of all change messages that each declared view reads when it restarts now."""
    found = unread(read_records(spark, data_dir).select("topic", "partition", "offset"), view_topics(spark, data_dir),
                   starting_positions(spark, data_dir))
    return found.select("view_id", "topic", "partition", "offset").distinct()
