"""Event-time jobs: windows, sessions, calendar parts and encoded results.

Change time is the source database's ``payload.source.ts_ms``. Windows are
aligned to the epoch and computed on UTC instants, independent of the
session time zone. Late messages count in their own window: nothing here
closes a window early, since batch evaluation sees the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.logical import days_to_date
from rowtide.functions.reference_sql import image_field_sql, valid_messages_sql
from rowtide.operators.ordered import bucket_of, last_value_through, with_previous
from rowtide.plans.changelogs import DAY_US, HOUR_US, stock_totals
from rowtide.session import load_table
from rowtide.sources.changes import valid_changes

SESSION_GAP_MINUTES = 30

# Reference SQL of each declared view's sink columns, one row per column.
SINK_COLUMNS_FLAT_SQL = """
SELECT view_id, CAST(pos AS INTEGER) AS pos, col.name AS column_name, col.type AS column_type,
       CAST(n AS INTEGER) AS n_columns
FROM (SELECT view_id, unnest(sink_columns) AS col, generate_subscripts(sink_columns, 1) AS pos,
             len(sink_columns) AS n
      FROM view_specs) t
"""

# Reference SQL of stock changes and their net quantity per hour.
STOCK_CHANGES_HOURLY_SQL = f"""
SELECT env_id, date_trunc('hour', change_time) AS window_start, count(*) AS changes,
       CAST(sum(coalesce({image_field_sql("products_on_hand", "after", "quantity")}, 0)
                - coalesce({image_field_sql("products_on_hand", "before", "quantity")}, 0)) AS BIGINT) AS net_quantity
FROM ({valid_messages_sql("products_on_hand")}) e GROUP BY ALL
"""

_NEW_ORDERS = f"""
SELECT env_id, partition, "offset", change_time, {image_field_sql("orders", "after", "purchaser")} AS purchaser,
       {image_field_sql("orders", "after", "quantity")} AS quantity
FROM ({valid_messages_sql("orders")}) e WHERE op = 'c'"""

# Reference SQL of new orders in one-hour windows, a new one every 15 minutes.
ORDERS_SLIDING_SQL = f"""
SELECT env_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, change_time) - k * INTERVAL 15 MINUTES AS window_start
      FROM ({_NEW_ORDERS}) o, range(4) r(k)) w
GROUP BY ALL
"""

# Reference SQL of purchasers' new orders in sessions that end after 30 quiet minutes.
BUYING_SESSIONS_SQL = f"""
SELECT env_id, purchaser, min(change_time) AS session_start, max(change_time) + INTERVAL 30 MINUTES AS session_end,
       count(*) AS orders
FROM (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY env_id, purchaser ORDER BY change_time, partition, "offset") AS s
      FROM (SELECT *, coalesce(change_time > lag(change_time) OVER (
                                   PARTITION BY env_id, purchaser ORDER BY change_time, partition, "offset")
                                   + INTERVAL 30 MINUTES, true) AS opens
            FROM ({_NEW_ORDERS}) o WHERE purchaser IS NOT NULL) a) b
GROUP BY env_id, purchaser, s
"""


def utc_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def stock_changes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes and their net quantity change per environment and hour."""
    ev = valid_changes(spark, data_dir, "products_on_hand")
    net = F.coalesce(F.col("after.quantity"), F.lit(0)).cast("bigint") \
        - F.coalesce(F.col("before.quantity"), F.lit(0)).cast("bigint")
    win = F.window("change_time", "1 hour")
    return (ev.groupBy("env_id", win.alias("w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("changes"), F.sum(net).cast("bigint").alias("net_quantity"))
            .select("env_id", F.col("w.start").alias("window_start"), "changes", "net_quantity"))


def cumulative_windows(df: DataFrame, time_col: str, size_minutes: int, step_minutes: int) -> DataFrame:
    """Assign each row to the cumulating windows that contain it.

    Windows start at multiples of ``size_minutes`` since the epoch and end at every
    ``step_minutes`` inside it, so a row falls in each window whose end is after it.
    Adds ``window_start`` and ``window_end``; aggregate by them as with ``window``.
    """
    size, step = size_minutes * 60_000_000, step_minutes * 60_000_000
    t = F.unix_micros(time_col)
    start = F.floor(t / size) * size
    first_end = (F.floor((t - start) / step) + 1) * step + start
    ends = F.sequence(first_end.cast("bigint"), (start + size).cast("bigint"), F.lit(step).cast("bigint"))
    return df.select("*", F.timestamp_micros(start.cast("bigint")).alias("window_start"),
                     F.explode(ends).alias("_end")) \
             .withColumn("window_end", F.timestamp_micros("_end")).drop("_end")


def orders_cumulating(spark: SparkSession, data_dir: str, size_minutes: int = 24 * 60,
                      step_minutes: int = 60) -> DataFrame:
    """New orders and units so far in each UTC day, at every hourly step of the day."""
    ev = new_orders(spark, data_dir).select("env_id", "change_time", F.col("after.quantity").alias("q"))
    win = cumulative_windows(ev, "change_time", size_minutes, step_minutes)
    return (win.groupBy("env_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("q").cast("bigint").alias("units")))


def new_orders(spark: SparkSession, data_dir: str, extras: dict | None = None) -> DataFrame:
    return valid_changes(spark, data_dir, "orders", extras=extras).where(F.col("op") == "c")


def orders_sliding(spark: SparkSession, data_dir: str, size: str = "1 hour",
                   slide: str = "15 minutes") -> DataFrame:
    """New orders and their units in sliding windows of change time."""
    ev = new_orders(spark, data_dir)
    win = F.window("change_time", size, slide)
    return (ev.groupBy("env_id", win.alias("w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("after.quantity").cast("bigint").alias("units"))
            .select("env_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "units"))


def buying_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each purchaser's new orders grouped into sessions split by inactivity gaps.

    A session starts when an order comes more than the gap after the previous one.
    Runs per (env, purchaser, day bucket) with boundaries carried between buckets,
    so one very active purchaser is not one task.
    """
    ev = new_orders(spark, data_dir).where(F.col("after.purchaser").isNotNull()).select(
        "env_id", F.col("after.purchaser").alias("purchaser"), F.col("change_time").alias("t"),
        "partition", "offset")
    bucket = bucket_of("t", DAY_US, "timestamp")
    prev = with_previous(ev, ["env_id", "purchaser"], ["t", "partition", "offset"], ["t"], bucket)
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    opened = prev.withColumn("_open", F.when(F.col("prev_t").isNull() | (F.col("t") > F.col("prev_t") + gap),
                                             F.col("t")))
    sess = last_value_through(opened, ["env_id", "purchaser"], ["t", "partition", "offset"], "_open",
                              bucket, "session_start")
    return (sess.groupBy("env_id", "purchaser", "session_start")
            .agg((F.max("t") + gap).alias("session_end"), F.count(F.lit(1)).cast("bigint").alias("orders"))
            .select("env_id", F.col("purchaser").cast("int"), "session_start", "session_end", "orders"))


def distinct_purchasers_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasers placing new orders per environment and UTC day.

    HyperLogLog sketches merge map-side, so the estimate costs a fixed amount of
    memory per group however many orders a day holds.
    """
    ev = new_orders(spark, data_dir).where(F.col("after.purchaser").isNotNull())
    return (ev.groupBy("env_id", utc_day(F.col("change_time")).alias("day"))
            .agg(F.approx_count_distinct("after.purchaser", rsd).cast("bigint").alias("purchasers")))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each new order's change time and its lag behind the order date."""
    extras = {"_order_days": lambda e: F.try_variant_get(e["payload"]["after"], "$.order_date", "int")}
    ev = new_orders(spark, data_dir, extras)
    micros = F.unix_micros("change_time")
    day = utc_day(F.col("change_time"))
    weekday = (F.weekday(day) + 1).cast("int")
    order_date = days_to_date(F.col("_order_days"))
    return ev.select(
        "topic", "partition", "offset", "change_time", day.alias("day"),
        (F.floor(micros / F.lit(HOUR_US)) % 24).cast("int").alias("hour"),
        weekday.alias("weekday"), F.date_sub(day, weekday - 1).alias("week_start"),
        order_date.alias("order_date"), F.datediff(day, order_date).cast("int").alias("lag_days"))


def sink_columns_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared view's sink columns, one row per column with position and count."""
    specs = load_table(spark, data_dir, "view_specs")
    return specs.select("view_id", F.posexplode("sink_columns").alias("_p", "_c"),
                        F.size("sink_columns").cast("int").alias("n_columns")).select(
        "view_id", (F.col("_p") + 1).cast("int").alias("pos"), F.col("_c.name").alias("column_name"),
        F.col("_c.type").alias("column_type"), "n_columns")


def stock_total_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each environment's stock-total result as the bare message published after the
    initial load: ``{"before":null,"after":{"summed":N},"op":"c"}``."""
    totals = stock_totals(spark, data_dir)
    dbs = load_table(spark, data_dir, "connections").select("env_id", "db_name")
    j = totals.join(F.broadcast(dbs), "env_id", "inner")
    row_type = "struct<summed:int>"
    value = F.to_json(F.struct(F.lit(None).cast(row_type).alias("before"),
                               F.struct(F.col("summed").alias("summed")).alias("after"),
                               F.lit("c").alias("op")), {"ignoreNullFields": "false"})
    return j.select("env_id", F.concat_ws(".", "env_id", "db_name", F.lit("stock_total")).alias("topic"),
                    value.alias("value"))
