"""Alerts for products that stay out of stock, raised while they still are.

An outage begins with a change to a quantity of zero and ends with the next change to anything else. The
job keeps each product's changes, so a change that comes late splits, ends or joins outages as if it had
come in time. After each batch, alerts that no longer hold are withdrawn and new ones raised.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.changelog import W
from rowtide.operators.ordered import bucket_of, with_next, with_previous
from rowtide.plans.changelogs import DAY_US, ts_lit, utc
from rowtide.session import fresh_dir
from rowtide.streaming.state import PART, VersionedState, part_of, touched_parts
from rowtide.streaming.views import result_row_messages, run_view

PRODUCT = ["env_id", "product_id"]
ORDER = ["change_time", "partition", "offset"]
STOCK_CHANGES = T.StructType([T.StructField("env_id", T.StringType()), T.StructField("product_id", T.IntegerType()),
                              T.StructField("change_time", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                              T.StructField("offset", T.LongType()), T.StructField("out", T.BooleanType())])
OUTAGES = T.StructType([*STOCK_CHANGES.fields[:2], T.StructField("out_time", T.TimestampType()), T.StructField("end_time", T.TimestampType())])
ALERTS = T.StructType([*OUTAGES.fields[:3], T.StructField("alert_time", T.TimestampType()), T.StructField("end_time", T.TimestampType())])


def stock_changes(events: DataFrame) -> DataFrame:
    """Changes of products with a flag for those that leave nothing in stock."""
    gone = F.col("op") == "d"
    return events.select("env_id", F.when(gone, F.col("before.product_id")).otherwise(F.col("after.product_id")).alias("product_id"),
                         *ORDER, F.coalesce(~gone & (F.col("after.quantity") == 0), F.lit(False)).alias("out")).where(F.col("product_id").isNotNull())


def outages(changes: DataFrame) -> DataFrame:
    """``out_time`` and ``end_time`` (null while it lasts) of every outage."""
    day = bucket_of("change_time", DAY_US, "timestamp")
    turns = with_previous(changes, PRODUCT, ORDER, ["out"], day).where(F.col("out") != F.coalesce("prev_out", F.lit(False)))
    ended = with_next(turns.drop("prev_out"), PRODUCT, ORDER, ["change_time"], day)
    return ended.where("out").select(*PRODUCT, F.col("change_time").alias("out_time"), F.col("next_change_time").alias("end_time"))


def long_outages(found: DataFrame, until, hours: int) -> DataFrame:
    """Alerts for outages of at least ``hours``; one that has not ended counts up to ``until``."""
    due = F.timestamp_micros(F.unix_micros("out_time") + hours * 3_600_000_000)
    return found.withColumn("alert_time", due).where(F.coalesce("end_time", until) >= due).select(*ALERTS.names)


def stock_out_step(hours: int):
    """A batch step that keeps outages and publishes changes of the alerts due by the latest change seen."""
    def step(state: VersionedState, batch_id: int, events: dict, topics: DataFrame) -> DataFrame:
        part = part_of(*PRODUCT)
        new = state.write("new_changes", batch_id, stock_changes(events["products_on_hand"]).withColumn(PART, part))
        parts = touched_parts(new)
        log = state.read_parts("changes_by_product", batch_id, STOCK_CHANGES, parts).unionByName(new.drop(PART))
        log = state.write_parts("changes_by_product", batch_id, log.withColumn(PART, part), parts)
        state.write_parts("outages", batch_id, outages(log).withColumn(PART, part), parts)
        seen = state.read_before("clock", batch_id, T.StructType([T.StructField("change_time", T.TimestampType())]))
        clock = state.write("clock", batch_id, seen.unionByName(new.select("change_time")).agg(F.max("change_time").alias("change_time")))
        now = F.lit(clock.first()[0])
        before = state.read_before("alerts", batch_id, ALERTS)
        alerts = state.write("alerts", batch_id, long_outages(state.read_parts("outages", batch_id + 1, OUTAGES), now, hours))
        changed = (before.withColumn(W, F.lit(-1)).unionByName(alerts.withColumn(W, F.lit(1)))
                   .groupBy(*ALERTS.names).agg(F.sum(W).alias(W)).where(F.col(W) != 0))
        row = F.to_json(F.struct(*ALERTS.names[1:]), {"ignoreNullFields": "false"})
        return result_row_messages(changed.join(topics, "env_id").select(
            F.concat_ws(".", "env_id", "db_name", F.lit("stock_out_alerts")).alias("topic"), "env_id",
            F.lit(None).cast("timestamp").alias("batch_start"), row.alias("result"), W))

    return step


def stock_out_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None, hours: int = 24,
                     until: datetime = utc("2026-12-03 00:00:00"), **options) -> DataFrame:
    """Products that were out of stock for ``hours`` or more, with outages that have not ended counted up to ``until``."""
    state = run_view(spark, data_dir, ["products_on_hand"], stock_out_step(hours), work_dir or fresh_dir(spark, "stock-out-alerts"), **options)
    return long_outages(state.read_parts("outages", None, OUTAGES), ts_lit(until), hours)
