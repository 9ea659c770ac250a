"""Live views over orders whose results depend on when things happened.

Emails as of each order change, buying sessions and closed time windows. Changes come late, so a result that
was right may need a correction: each view looks again only at what a late change can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.catalog import spark_type
from rowtide.operators.changelog import W
from rowtide.operators.ordered import bucket_of, running_max_before
from rowtide.operators.timelines import BASE, running_totals
from rowtide.plans.changelogs import HOUR_US, OFFSET_BUCKET, WATERMARK_DELAY_MS
from rowtide.plans.eventtime import SESSION_GAP_MINUTES
from rowtide.plans.view_changes import counted_order_moves, order_email_changes, session_changes
from rowtide.session import fresh_dir, join_small
from rowtide.streaming.state import PART, VersionedState, part_of, touched_parts
from rowtide.streaming.views import interval_changes, published_changes, result_row_messages, run_view


def _schema(**columns: str | T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind if isinstance(kind, T.DataType) else spark_type(kind)) for name, kind in columns.items()])


ORDER_CHANGES = _schema(env_id="STRING", partition="INT", offset="BIGINT", change_time="TIMESTAMP", order_number="BIGINT", purchaser="INT")
VERSIONS = _schema(env_id="STRING", id="BIGINT", change_time="TIMESTAMP", partition="INT", offset="BIGINT", email="STRING", live="BOOLEAN")
LAST_CHANGES = _schema(env_id="STRING", order_number="BIGINT", created="TIMESTAMP",
                       last=_schema(change_time="TIMESTAMP", partition="INT", offset="BIGINT", purchaser="INT"))
ORDER_TIMES = _schema(env_id="STRING", purchaser="INT", t="TIMESTAMP", d="BIGINT")
WINDOW_COUNTS = _schema(env_id="STRING", window_start="TIMESTAMP", orders="BIGINT", units="BIGINT", dropped="BIGINT")
PARTITION_CLOCKS = _schema(env_id="STRING", partition="INT", latest="TIMESTAMP")
PUBLISHED_TO = _schema(env_id="STRING", until="TIMESTAMP")


def _before(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_b", F.lit(BASE).cast("long"))


def _by_interval(state: VersionedState, batch_id: int, logs: dict[str, DataFrame], hours: int) -> tuple[list[DataFrame], int]:
    """A batch's messages with the interval ``_b`` of append time that brought them, and what ``_b`` 0 stands for."""
    number = F.floor(F.unix_micros("timestamp") / (hours * HOUR_US)).cast("long")
    kept = [state.write(name, batch_id, log.withColumn("_b", number).drop("timestamp")) for name, log in logs.items()]
    starts = [log.agg(F.min("_b")).first()[0] for log in kept]
    first = min((b for b in starts if b is not None), default=0)
    return [log.withColumn("_b", F.col("_b") - first) for log in kept], first


# ---- emails as of each order change --------------------------------------------------------

def order_emails_step(hours: int = 6):
    """A batch step that gives new order changes their email, and earlier ones another where a customer change came late.

    Order changes are kept as they came. Of those, a batch reads the ones since its first customer change.
    """
    def step(state: VersionedState, batch_id: int, events: dict, topics: DataFrame) -> DataFrame:
        orders = events["orders"].where(F.col("op") != "d").select(
            "env_id", "partition", "offset", "change_time", "after.order_number", "after.purchaser", "timestamp")
        versions = events["customers"].where(F.col("pk").isNotNull()).select(
            "env_id", F.col("pk").cast("long").alias("id"), "change_time", "partition", "offset", "after.email", (F.col("op") != "d").alias("live"), "timestamp")
        (orders, versions), first = _by_interval(state, batch_id, {
            "new_orders": orders.withColumn(PART, part_of("env_id", F.col("purchaser").cast("long"))),
            "new_versions": versions.withColumn(PART, part_of("env_id", "id"))}, hours)
        changed = touched_parts(versions)
        known = state.read_parts("versions", batch_id, VERSIONS, {*changed, *touched_parts(orders)})
        since = versions.agg(F.min("change_time")).first()[0]
        earlier = state.read_all_before("order_changes", batch_id, ORDER_CHANGES).where(F.col("change_time") >= F.lit(since).cast("timestamp"))
        earlier = join_small(earlier, versions.select("env_id", F.col("id").alias("purchaser")).distinct(), ["env_id", "purchaser"], "left_semi")
        found = order_email_changes(_before(earlier.select(*ORDER_CHANGES.names)).unionByName(orders.drop(PART)),
                                    _before(known).unionByName(versions.drop(PART)), lambda name, df: state.write(name, batch_id, df))
        messages = interval_changes(state, batch_id, found, first, hours, "order_emails", topics)
        state.write("order_changes", batch_id, orders.select(*ORDER_CHANGES.names), keep=True)
        if changed:
            now = state.read_parts("versions", batch_id, VERSIONS, changed).withColumn(PART, part_of("env_id", "id"))
            state.write_parts("versions", batch_id, now.unionByName(versions.drop("_b")), changed)
        return messages

    return step


def order_emails_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Order changes with the customer email valid at their time, and corrections of them, per six hours of append time."""
    state = run_view(spark, data_dir, ["customers", "orders"], order_emails_step(), work_dir or fresh_dir(spark, "order-emails"), **options)
    return published_changes(state, "partition int, offset long, order_number long, purchaser int, email string, matched boolean")


# ---- buying sessions ---------------------------------------------------------------------

def buying_sessions_step(gap_minutes: int = SESSION_GAP_MINUTES, hours: int = 6):
    """A batch step that moves orders between times and purchasers, and joins and splits the sessions around them."""
    def step(state: VersionedState, batch_id: int, events: dict, topics: DataFrame) -> DataFrame:
        gone = F.col("op") == "d"
        log = events["orders"].select(
            "env_id", "timestamp", F.when(gone, F.col("before.order_number")).otherwise(F.col("after.order_number")).alias("order_number"),
            F.struct("change_time", "partition", "offset", F.when(~gone, F.col("after.purchaser")).alias("purchaser")).alias("last"),
            F.when(F.col("op") == "c", F.col("change_time")).alias("created")).where(F.col("order_number").isNotNull())
        by_order, by_purchaser = part_of("env_id", "order_number"), part_of("env_id", "purchaser")
        [log], first = _by_interval(state, batch_id, {"new_changes": log.withColumn(PART, by_order)}, hours)
        parts = touched_parts(log)
        orders, moves = counted_order_moves(_before(state.read_parts("orders", batch_id, LAST_CHANGES, parts)).unionByName(log.drop(PART)))
        state.write_parts("orders", batch_id, orders.withColumn(PART, by_order), parts)
        moves = state.write("moves", batch_id, moves.withColumn(PART, by_purchaser))
        parts = touched_parts(moves)
        held = state.read_parts("times", batch_id, ORDER_TIMES, parts)
        times = state.write("times_by_interval", batch_id, running_totals(
            _before(held).unionByName(moves.drop(PART)), ["env_id", "purchaser", "t"], ["d"]))
        now = times.where(F.col("_until").isNull() & (F.col("d") > 0)).select(*ORDER_TIMES.names)
        state.write_parts("times", batch_id, now.withColumn(PART, by_purchaser), parts)
        moved = join_small(times, moves.select("env_id", "purchaser").distinct(), ["env_id", "purchaser"], "left_semi")
        return interval_changes(state, batch_id, session_changes(moved, gap_minutes), first, hours, "buying_sessions", topics)

    return step


def buying_sessions_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Changes of each purchaser's buying sessions, per six hours of append time.

    An order counts at the time it was last created, for its latest purchaser, until it is deleted.
    """
    state = run_view(spark, data_dir, ["orders"], buying_sessions_step(), work_dir or fresh_dir(spark, "buying-sessions"), **options)
    return published_changes(state, "purchaser int, session_start timestamp, session_end timestamp, orders long")


# ---- closed windows ----------------------------------------------------------------------

def _closing(clocks: DataFrame, delay_ms: int) -> DataFrame:
    """Per environment the time up to which windows are closed: the watermark of its slowest partition."""
    return clocks.groupBy("env_id").agg((F.min("latest") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")).alias("until"))


def _closed(counts: DataFrame, minutes: int) -> DataFrame:
    """Totals of the windows that end by their environment's ``until``."""
    end = F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")
    return (counts.where(end <= F.col("until")).groupBy("env_id", "window_start")
            .agg(*[F.sum(c).alias(c) for c in ("orders", "units", "dropped")]))


def closed_windows_step(minutes: int = 5, delay_ms: int = WATERMARK_DELAY_MS):
    """A batch step that counts new orders by window and publishes each window's count when it closes.

    An order is dropped if its partition's watermark had reached the window's end before it came. Within a
    partition, messages must come in offset order, as Kafka delivers them.
    """
    size = F.expr(f"INTERVAL {minutes} MINUTES")

    def step(state: VersionedState, batch_id: int, events: dict, topics: DataFrame) -> DataFrame:
        log = events["orders"].where(F.col("change_time").isNotNull()).select(
            "env_id", "partition", "offset", "op", "change_time", "after.quantity")
        log = state.write("new_orders", batch_id, log)
        key = ["env_id", "partition"]
        clocks = state.read_before("clocks", batch_id, PARTITION_CLOCKS)
        placed = join_small(running_max_before(log, key, ["offset"], "change_time", bucket_of("offset", OFFSET_BUCKET), "_reached"), clocks, key, "left")
        watermark = F.greatest("_reached", "latest") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")
        start = F.window("change_time", f"{minutes} minutes")["start"]
        late = F.coalesce(watermark >= F.col("window_start") + size, F.lit(False))
        counts = (placed.where(F.col("op") == "c").withColumn("window_start", start).withColumn("_late", late).groupBy("env_id", "window_start")
                  .agg(F.count_if(~F.col("_late")).alias("orders"), F.sum(F.when(~F.col("_late"), F.col("quantity"))).alias("units"),
                       F.count_if("_late").alias("dropped")))
        state.write("counts", batch_id, counts, keep=True)
        clocks = state.write("clocks", batch_id, clocks.unionByName(log.select(*key, F.col("change_time").alias("latest")))
                             .groupBy(*key).agg(F.max("latest").alias("latest")))
        sent = state.read_before("published_to", batch_id, PUBLISHED_TO)
        upto = state.write("published_to", batch_id, _closing(clocks, delay_ms).unionByName(sent).groupBy("env_id").agg(F.max("until").alias("until")))
        due = upto.join(sent.withColumnRenamed("until", "_sent"), "env_id", "left").where(F.col("_sent").isNull() | (F.col("until") > F.col("_sent")))
        # windows of a batch lie close together, so files of earlier batches are skipped by their range
        oldest = due.agg(F.when(F.count_if(F.col("_sent").isNull()) == 0, F.min("_sent") - size)).first()[0]
        recent = state.read_all_before("counts", batch_id + 1, WINDOW_COUNTS)
        recent = recent.where(F.col("window_start") > F.lit(oldest)) if oldest else recent
        fresh = join_small(recent, due, "env_id").where(F.col("_sent").isNull() | (F.col("window_start") + size > F.col("_sent")))
        row = F.to_json(F.struct("window_start", "orders", "units"), {"ignoreNullFields": "false"})
        return result_row_messages(_closed(fresh, minutes).join(topics, "env_id").select(
            F.concat_ws(".", "env_id", "db_name", F.lit("order_windows")).alias("topic"), "env_id", F.col("window_start").alias("batch_start"),
            row.alias("result"), F.lit(1).alias(W)))

    return step


def closed_order_windows(spark: SparkSession, data_dir: str, work_dir: str | None = None, minutes: int = 5, **options) -> DataFrame:
    """New orders and their units in each complete window of change time, with the orders that came too late for it.

    A window is complete once every partition of the orders topic has passed its end.
    """
    state = run_view(spark, data_dir, ["orders"], closed_windows_step(minutes), work_dir or fresh_dir(spark, "order-windows"), **options)
    closing = _closing(state.read_latest("clocks", PARTITION_CLOCKS), WATERMARK_DELAY_MS)
    return _closed(join_small(state.read_all_before("counts", None, WINDOW_COUNTS), closing, "env_id"), minutes)
