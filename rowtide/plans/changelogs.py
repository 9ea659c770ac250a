"""Changelog jobs: signed rows, contents, compaction, replicas, histories and
stock totals as of points in time and micro-batches.

Functions take ``(spark, data_dir)`` with ``data_dir`` holding the stored
change topics and the capture configuration.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.catalog import column_names
from rowtide.functions.reference_sql import image_field_sql, record_key_sql, signed_rows_sql, valid_messages_sql
from rowtide.operators.changelog import W, as_bag, compact, expand, materialize, negative, net_weights
from rowtide.operators.contents import current_with_time
from rowtide.operators.ordered import (bucket_of, last_value_through, running_max_before,
                                       with_next)
from rowtide.session import fresh_dir, stored_once
from rowtide.sources.changes import valid_changes, valid_changes_any

log = logging.getLogger(__name__)

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
WATERMARK_DELAY_MS = 5_000
# Width of change-time ranges that split one key's ordered scan.
KEY_SCAN_BUCKET_US = DAY_US
OFFSET_BUCKET = 1_000_000

_CUSTOMER_VERSIONS = f"""
SELECT *, {record_key_sql("customers")} AS pk, lead(change_time) OVER (
           PARTITION BY env_id, {record_key_sql("customers")} ORDER BY change_time, partition, "offset") AS valid_to
FROM ({valid_messages_sql("customers")}) m"""

# Reference SQL of each customer's versions and when they were valid.
CUSTOMER_HISTORY_SQL = f"""
SELECT env_id, partition, "offset", CAST(pk AS INTEGER) AS id, change_time AS valid_from, valid_to,
       {image_field_sql("customers", "after", "first_name")} AS first_name,
       {image_field_sql("customers", "after", "last_name")} AS last_name,
       {image_field_sql("customers", "after", "email")} AS email, valid_to IS NULL AS is_current
FROM ({_CUSTOMER_VERSIONS}) v WHERE op <> 'd'
"""

# Reference SQL of order changes with the customer version valid at their change time.
ORDER_EMAIL_ASOF_SQL = f"""
WITH o AS (SELECT *, {image_field_sql("orders", "after", "order_number")} AS order_number,
                  {image_field_sql("orders", "after", "purchaser")} AS purchaser
           FROM ({valid_messages_sql("orders")}) m WHERE op <> 'd'),
c AS (SELECT *, {record_key_sql("customers")} AS pk, {image_field_sql("customers", "after", "email")} AS email
      FROM ({valid_messages_sql("customers")}) m)
SELECT o.env_id, o.partition, o."offset", order_number, purchaser, CASE WHEN c.op <> 'd' THEN email END AS email,
       coalesce(c.op <> 'd', false) AS matched
FROM o LEFT JOIN c ON o.env_id = c.env_id AND purchaser = pk AND c.change_time <= o.change_time
QUALIFY row_number() OVER (PARTITION BY o.env_id, o.partition, o."offset"
                           ORDER BY c.change_time DESC NULLS LAST, c.partition DESC, c."offset" DESC) = 1
"""

# Reference SQL of new orders with their product's stock changes in the ten minutes before.
ORDERS_NEAR_STOCK_SQL = f"""
WITH o AS (SELECT *, {image_field_sql("orders", "after", "order_number")} AS order_number,
                  {image_field_sql("orders", "after", "product_id")} AS product_id
           FROM ({valid_messages_sql("orders")}) m WHERE op = 'c'),
s AS (SELECT *, CASE WHEN op = 'd' THEN {image_field_sql("products_on_hand", "before", "product_id")}
                     ELSE {image_field_sql("products_on_hand", "after", "product_id")} END AS product_id,
             CASE WHEN op <> 'd' THEN {image_field_sql("products_on_hand", "after", "quantity")} END AS stock_quantity
      FROM ({valid_messages_sql("products_on_hand")}) m)
SELECT o.env_id, o.partition AS order_partition, o."offset" AS order_offset, order_number, o.change_time AS order_time,
       s.partition AS stock_partition, s."offset" AS stock_offset, s.change_time AS stock_time, stock_quantity
FROM o JOIN s ON o.env_id = s.env_id AND o.product_id = s.product_id
  AND s.change_time BETWEEN o.change_time - INTERVAL 10 MINUTES AND o.change_time
"""

# Reference SQL of products that sold out and were restocked by their next change.
RESTOCKS_SQL = f"""
WITH e AS (SELECT *, {record_key_sql("products_on_hand")} AS pk,
                  {image_field_sql("products_on_hand", "before", "quantity")} AS b,
                  {image_field_sql("products_on_hand", "after", "quantity")} AS a
           FROM ({valid_messages_sql("products_on_hand")}) m),
n AS (SELECT *, lead(op) OVER w AS next_op, lead(b) OVER w AS next_b, lead(a) OVER w AS next_a,
             lead(change_time) OVER w AS next_time
      FROM e WINDOW w AS (PARTITION BY env_id, pk ORDER BY change_time, partition, "offset"))
SELECT env_id, CAST(pk AS INTEGER) AS product_id, change_time AS out_time, next_time AS restock_time, next_a AS restocked
FROM n WHERE op = 'u' AND b > 0 AND a = 0 AND next_op = 'u' AND next_b = 0 AND next_a > 0
"""


def utc(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS``."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def ts_lit(when: datetime) -> Column:
    micros = int(when.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def checked_int(c: Column, what: str = "total") -> Column:
    """Cast to INT, failing the job when the exact value does not fit."""
    return F.when(c.isNull(), F.lit(None).cast("int")) \
            .when(c.between(INT_MIN, INT_MAX), c.cast("int")) \
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} outside INT: "), c.cast("string"))).cast("int"))


STOCK = ["product_id", "quantity"]

# Reference SQL of each environment's current orders as a bag of rows.
CURRENT_ORDERS_SQL = f"""
SELECT env_id, order_number, purchaser, quantity, product_id
FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i
      FROM (SELECT env_id, order_number, purchaser, quantity, product_id, sum(w) AS n
            FROM ({signed_rows_sql("orders")}) s
            GROUP BY env_id, order_number, purchaser, quantity, product_id HAVING sum(w) > 0) c) b
"""

# Reference SQL of each environment's stock total over its current contents.
STOCK_TOTALS_SQL = f"""
WITH signed AS ({signed_rows_sql("products_on_hand")}),
net AS (SELECT env_id, product_id, quantity, sum(w) AS w FROM signed GROUP BY env_id, product_id, quantity)
SELECT env_id, CAST(sum(CASE WHEN w > 0 THEN CAST(quantity AS BIGINT) * w END) AS INTEGER) AS summed
FROM net GROUP BY env_id
"""


def stock_signed(spark: SparkSession, data_dir: str, keep=("env_id",)) -> DataFrame:
    """Signed (product_id, quantity) rows of every valid products_on_hand message."""
    ev = valid_changes(spark, data_dir, "products_on_hand")
    return expand(ev, STOCK, keep)


def signed_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed rows per message position (changelog_expand)."""
    s = stock_signed(spark, data_dir, keep=("topic", "partition", "offset"))
    return s.select("topic", "partition", "offset", W, "product_id", "quantity")


def current_orders_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each environment's current orders as a bag of rows (changelog_materialize)."""
    cols = column_names("orders")
    ev = valid_changes(spark, data_dir, "orders")
    c = materialize(expand(ev, cols, ["env_id"]), ["env_id"], cols)
    return as_bag(c.select("env_id", *cols, "n"))


def compacted_stock(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """One net signed row per environment and distinct stock row (changelog_compaction).

    The compacted log is stored as the newest generation of ``state_root`` (replacing
    older state for readers) and returned from there.
    """
    log_rows = compact(stock_signed(spark, data_dir), ["env_id"], STOCK).select(
        "env_id", "product_id", "quantity", F.col(W).cast("bigint").alias("w"))
    root = state_root or fresh_dir(spark, "stock-log")
    generations = [int(p.split("=")[1]) for p in _children(spark, root) if p.startswith("generation=")]
    path = write_compacted(log_rows, root, max(generations, default=-1) + 1)
    return spark.read.parquet(path)


def _children(spark: SparkSession, root: str) -> list[str]:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def write_compacted(compacted: DataFrame, state_root: str, generation: int) -> str:
    """Store a compacted log as the next generation of a state folder.

    Readers take the highest complete generation, so the compacted log
    replaces the older state without rewriting it in place.
    """
    path = f"{state_root.rstrip('/')}/generation={generation:06d}"
    compacted.write.mode("overwrite").parquet(path)
    return path


def stock_with_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving stock rows with copies and their latest insertion time (change_time_column)."""
    return current_with_time(spark, data_dir, "products_on_hand").select(
        "env_id", "product_id", "quantity", F.col("n").alias("copies"), "event_time")


def negative_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row images of any table whose retractions outnumber their insertions."""
    ev = valid_changes_any(spark, data_dir, "env_id", "table_name", "op", "before_json", "after_json")
    rows = F.filter(F.array(
        F.when(F.col("op").isin("u", "d"), F.struct(F.lit(-1).cast("bigint").alias(W),
                                                    F.col("before_json").alias("image"))),
        F.when(F.col("op").isin("r", "c", "u"), F.struct(F.lit(1).cast("bigint").alias(W),
                                                         F.col("after_json").alias("image")))),
        lambda x: x.isNotNull() & x["image"].isNotNull())
    signed = ev.select("env_id", "table_name", F.explode(rows).alias("_s")) \
               .select("env_id", "table_name", "_s.w", "_s.image")
    neg = negative(signed, ["env_id", "table_name"], ["image"])
    return neg.select("env_id", "table_name", "image", F.col(W).cast("bigint").alias("net"))


def negative_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The negative-weight check, alerting when it finds any row.

    The rows are written once, so the alert does not read the log a second time.
    """
    found = negative_weights(spark, data_dir)
    path = fresh_dir(spark, "negative-weights")
    found.write.parquet(path)
    return alert_if_rows(spark.read.schema(found.schema).parquet(path), "negative weight check")


def alert_if_rows(df: DataFrame, what: str, fail: bool = False) -> DataFrame:
    """Raise an alert when a check whose empty result is a pass returns rows.

    Probes for a single row only; the alert is a logged warning, or an
    exception when ``fail`` is set.
    """
    if df.limit(1).count() > 0:
        message = f"{what}: check returned rows"
        if fail:
            raise RuntimeError(message)
        log.warning(message)
    return df


MIRROR_STATE = T.StructType([
    T.StructField("env_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("pk", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("image", T.StringType()), T.StructField("change_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def mirror_state(events: DataFrame) -> DataFrame:
    """Last change per (env, table, key) by (change time, partition, offset), deletes kept.

    Keeping the delete as the key's last change makes merging order-independent:
    a late insert older than the delete can never bring the row back.
    """
    order = F.struct("change_time", "partition", "offset")
    last = (events.select("env_id", "table_name", F.col("row_pk").alias("pk"), order.alias("_o"),
                          F.struct("op", "after_json", "change_time", "partition", "offset").alias("_e"))
            .groupBy("env_id", "table_name", "pk").agg(F.max_by("_e", "_o").alias("_e")))
    return last.select("env_id", "table_name", "pk", "_e.op", F.col("_e.after_json").alias("image"),
                       "_e.change_time", "_e.partition", "_e.offset")


def merge_mirror(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the keyed state; re-applying a batch changes nothing."""
    new = mirror_state(changes)
    if state is None:
        return new
    both = state.unionByName(new)
    order = F.struct("change_time", "partition", "offset")
    last = (both.select("env_id", "table_name", "pk", order.alias("_o"),
                        F.struct("op", "image", "change_time", "partition", "offset").alias("_e"))
            .groupBy("env_id", "table_name", "pk").agg(F.max_by("_e", "_o").alias("_e")))
    return last.select("env_id", "table_name", "pk", "_e.op", "_e.image", "_e.change_time",
                       "_e.partition", "_e.offset")


def mirror_rows(state: DataFrame) -> DataFrame:
    """The replica itself: surviving keys with their row image."""
    return state.where(F.col("op") != "d").select("env_id", "table_name", "pk", "image")


def mirror_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed replica of every captured table from all its changes (batch form)."""
    ev = valid_changes_any(spark, data_dir).where(F.col("row_pk").isNotNull())
    return mirror_rows(mirror_state(ev))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions with validity intervals from the customers change messages."""
    ev = valid_changes(spark, data_dir, "customers").select(
        "env_id", "partition", "offset", F.col("pk").cast("int").alias("id"), "op",
        "change_time", "after")
    nxt = with_next(ev, ["env_id", "id"], ["change_time", "partition", "offset"],
                    ["change_time"], bucket_of("change_time", KEY_SCAN_BUCKET_US, "timestamp"))
    versions = nxt.where(F.col("op").isin("r", "c", "u"))
    return versions.select(
        "env_id", "partition", "offset", "id",
        F.col("change_time").alias("valid_from"), F.col("next_change_time").alias("valid_to"),
        F.col("after.first_name").alias("first_name"), F.col("after.last_name").alias("last_name"),
        F.col("after.email").alias("email"), F.col("next_change_time").isNull().alias("is_current"))


def restock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product's update to zero followed directly by its update from zero to positive."""
    ev = valid_changes(spark, data_dir, "products_on_hand").select(
        "env_id", F.col("pk").cast("int").alias("product_id"), "partition", "offset", "op",
        "change_time", F.col("before.quantity").alias("bq"), F.col("after.quantity").alias("aq"))
    nxt = with_next(ev, ["env_id", "product_id"], ["change_time", "partition", "offset"],
                    ["op", "change_time", "bq", "aq"],
                    bucket_of("change_time", KEY_SCAN_BUCKET_US, "timestamp"))
    hit = ((F.col("op") == "u") & (F.col("bq") > 0) & (F.col("aq") == 0)
           & (F.col("next_op") == "u") & (F.col("next_bq") == 0) & (F.col("next_aq") > 0))
    return nxt.where(hit).select("env_id", "product_id", F.col("change_time").alias("out_time"),
                                 F.col("next_change_time").alias("restock_time"),
                                 F.col("next_aq").cast("int").alias("restocked"))


def order_email_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order change joined to the customer version valid at its change time."""
    used = ["env_id", "op", "after", "change_time"]
    orders = valid_changes(spark, data_dir, "orders", keep=used).where(F.col("op").isin("r", "c", "u"))
    probes = orders.select(
        "env_id", F.col("after.purchaser").cast("bigint").alias("_key"), "change_time",
        F.lit(1).alias("_side"), "partition", "offset",
        F.col("after.order_number").alias("order_number"),
        F.col("after.purchaser").alias("purchaser"),
        F.lit(None).cast("struct<email:string,live:boolean>").alias("_version"))
    cust = valid_changes(spark, data_dir, "customers", keep=[*used, "pk"])
    versions = cust.select(
        "env_id", F.col("pk").alias("_key"), "change_time", F.lit(0).alias("_side"),
        "partition", "offset", F.lit(None).cast("bigint").alias("order_number"),
        F.lit(None).cast("int").alias("purchaser"),
        F.struct(F.col("after.email").alias("email"),
                 (F.col("op") != "d").alias("live")).alias("_version"))
    both = probes.where(F.col("_key").isNotNull()).unionByName(versions)
    looked = last_value_through(both, ["env_id", "_key"], ["change_time", "_side", "partition", "offset"],
                                "_version", bucket_of("change_time", KEY_SCAN_BUCKET_US, "timestamp"),
                                "_valid")
    matched_probes = looked.where(F.col("_side") == 1)
    no_key = probes.where(F.col("_key").isNull()).withColumn("_valid", F.col("_version"))
    out = matched_probes.unionByName(no_key)
    live = F.coalesce(F.col("_valid.live"), F.lit(False))
    return out.select("env_id", "partition", "offset", "order_number", "purchaser",
                      F.when(live, F.col("_valid.email")).alias("email"), live.alias("matched"))


def orders_near_stock(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """New orders matched to their product's stock changes in the minutes before them.

    The range join is bucketed by time: each order probes its own and the previous
    window-sized bucket, so one hot product never forms a single join key. Both sides
    grow with the log, so neither is ever broadcast.
    """
    width = minutes * 60 * 1_000_000
    orders = valid_changes(spark, data_dir, "orders").where(F.col("op") == "c").select(
        "env_id", F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        F.col("after.order_number").alias("order_number"), F.col("change_time").alias("order_time"),
        F.col("after.product_id").alias("_pid"))
    stock = valid_changes(spark, data_dir, "products_on_hand").select(
        "env_id", F.col("partition").alias("stock_partition"), F.col("offset").alias("stock_offset"),
        F.col("change_time").alias("stock_time"),
        F.when(F.col("op") == "d", F.col("before.product_id")).otherwise(F.col("after.product_id"))
        .cast("bigint").alias("_pid"),
        F.when(F.col("op") == "d", F.lit(None).cast("int")).otherwise(F.col("after.quantity"))
        .alias("stock_quantity"))
    ob = F.floor(F.unix_micros("order_time") / width).cast("bigint")
    probes = orders.select("*", F.explode(F.array(ob, ob - 1)).alias("_b"))
    stock = stock.withColumn("_b", F.floor(F.unix_micros("stock_time") / width).cast("bigint"))
    j = probes.join(stock.hint("merge"), ["env_id", "_pid", "_b"], "inner").where(
        F.col("stock_time").between(F.col("order_time") - F.expr(f"INTERVAL {minutes} MINUTES"),
                                    F.col("order_time")))
    return j.select("env_id", "order_partition", "order_offset", "order_number", "order_time",
                    "stock_partition", "stock_offset", "stock_time", "stock_quantity")


# ---- stock totals -------------------------------------------------------------------------

def stock_total_from(signed: DataFrame, group=("env_id",)) -> DataFrame:
    """Sum of quantity over current contents, per group present in the signed rows."""
    net = net_weights(signed, list(group), STOCK)
    live = F.col(W) > 0
    return net.groupBy(*group).agg(
        F.sum(F.when(live, F.col("quantity").cast("bigint") * F.col(W))).alias("_sum"))


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each environment's current total stock (the stock-total view's final result)."""
    t = stock_total_from(stock_signed(spark, data_dir))
    return t.select("env_id", checked_int(F.col("_sum")).alias("summed"))


def stock_totals_at(spark: SparkSession, data_dir: str, t1: datetime, t2: datetime) -> DataFrame:
    """Change of each environment's stock total between two times, as ``d`` then ``c`` rows."""
    s = stored_once(stock_signed(spark, data_dir, keep=("env_id", "change_time")), "stock-rows")
    at1 = stock_total_from(s.where(F.col("change_time") <= ts_lit(t1))).withColumnRenamed("_sum", "s1") \
        .withColumn("e1", F.lit(True))
    at2 = stock_total_from(s.where(F.col("change_time") <= ts_lit(t2))).withColumnRenamed("_sum", "s2") \
        .withColumn("e2", F.lit(True))
    j = at1.join(at2, "env_id", "full")
    changed = j.where(~(F.col("e1").eqNullSafe(F.col("e2")) & F.col("s1").eqNullSafe(F.col("s2"))))
    d = changed.where(F.col("e1")).select("env_id", F.lit("d").alias("op"), checked_int(F.col("s1")).alias("summed"))
    c = changed.where(F.col("e2")).select("env_id", F.lit("c").alias("op"), checked_int(F.col("s2")).alias("summed"))
    return d.unionByName(c)


def stock_totals_between(spark: SparkSession, data_dir: str,
                         t1: datetime = utc("2026-11-12 00:00:00"),
                         t2: datetime = utc("2026-11-19 00:00:00")) -> DataFrame:
    """The stock-total change between two times as removal of the old row and creation
    of the new one."""
    return stock_totals_at(spark, data_dir, t1, t2)


def _late_flags(ev: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    m = running_max_before(ev, ["topic", "partition"], ["offset"], "change_time",
                           bucket_of("offset", OFFSET_BUCKET), "_max_before")
    wm = F.col("_max_before") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")
    return m.withColumn("late", F.coalesce(F.col("change_time") < wm, F.lit(False))).drop("_max_before")


def late_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock totals with and without late messages, and how many were late."""
    changes = valid_changes(spark, data_dir, "products_on_hand", keep=["env_id", "op", "before", "after", "change_time"])
    ev = stored_once(_late_flags(stored_once(changes, "stock-changes")), "late-flags")
    s = expand(ev, STOCK, ["env_id", "late"])
    net = net_weights(s, ["env_id"], STOCK)
    live = F.col(W) > 0
    on_time = net_weights(s.where(~F.col("late")), ["env_id"], STOCK)
    all_t = net.groupBy("env_id").agg(F.sum(F.when(live, F.col("quantity").cast("bigint") * F.col(W))).alias("a"))
    on_t = on_time.groupBy("env_id").agg(F.sum(F.when(live, F.col("quantity").cast("bigint") * F.col(W))).alias("o"))
    lates = ev.groupBy("env_id").agg(F.sum(F.col("late").cast("bigint")).alias("late_messages"))
    j = all_t.join(on_t, "env_id", "left").join(lates, "env_id", "left")
    return j.select("env_id", checked_int(F.col("a")).alias("summed_all"),
                    checked_int(F.col("o")).alias("summed_on_time"),
                    F.coalesce("late_messages", F.lit(0)).cast("bigint").alias("late_messages"))


def _contribution_deltas(signed: DataFrame, step: str) -> DataFrame:
    """Per (env, step): change of the live sum and of the live non-null count.

    Each distinct row's weight is accumulated over steps; only its positive part
    counts, so a row retracted below zero contributes nothing until restored.
    Windows run per distinct row over its own steps only.
    """
    per = signed.groupBy("env_id", *STOCK, step).agg(F.sum(W).alias("_dw"))
    w = Window.partitionBy("env_id", *STOCK).orderBy(step)
    per = per.withColumn("_cum", F.sum("_dw").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = per.withColumn("_prev", F.coalesce(F.lag("_cum").over(w), F.lit(0)))
    dpos = F.greatest(F.col("_cum"), F.lit(0)) - F.greatest(F.col("_prev"), F.lit(0))
    q = F.col("quantity").cast("bigint")
    return per.groupBy("env_id", step).agg(
        F.sum(F.when(q.isNotNull(), q * dpos).otherwise(0)).alias("_dsum"),
        F.sum(F.when(q.isNotNull(), dpos).otherwise(0)).alias("_dnn"))


def stock_totals_hourly(spark: SparkSession, data_dir: str,
                        through: datetime = utc("2026-12-03 00:00:00")) -> DataFrame:
    """Each environment's stock total at every whole UTC hour from its first change on."""
    s = stock_signed(spark, data_dir, keep=("env_id", "change_time"))
    # A change counts from the first hour boundary strictly after it.
    s = s.withColumn("_h", F.floor(F.unix_micros("change_time") / HOUR_US).cast("bigint") + 1)
    end_h = int(through.timestamp() * 1_000_000) // HOUR_US
    deltas = _contribution_deltas(s, "_h")
    first = s.groupBy("env_id").agg(F.min("_h").alias("_h0")).where(F.col("_h0") <= end_h)
    calendar = first.select("env_id", F.explode(F.sequence(F.col("_h0"), F.lit(end_h).cast("bigint"))).alias("_h"))
    j = calendar.join(deltas, ["env_id", "_h"], "left")
    w = Window.partitionBy("env_id").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_s", F.sum(F.coalesce("_dsum", F.lit(0))).over(w)) \
         .withColumn("_nn", F.sum(F.coalesce("_dnn", F.lit(0))).over(w))
    return j.select("env_id", F.timestamp_micros(F.col("_h") * HOUR_US).alias("as_of"),
                    checked_int(F.when(F.col("_nn") > 0, F.col("_s"))).alias("summed"))


def batch_index(ts: Column, batch_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / batch_us).cast("bigint")


def stock_totals_per_batch(spark: SparkSession, data_dir: str, batch_hours: int = 6) -> DataFrame:
    """The stock-total view's d/c messages when the log arrives in append-time batches."""
    bus = batch_hours * HOUR_US
    s = stock_signed(spark, data_dir, keep=("env_id", "timestamp"))
    s = s.withColumn("_b", batch_index(F.col("timestamp"), bus))
    deltas = _contribution_deltas(s, "_b")
    w = Window.partitionBy("env_id").orderBy("_b")
    run = deltas.withColumn("_s", F.sum("_dsum").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
                .withColumn("_nn", F.sum("_dnn").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("_total", F.when(F.col("_nn") > 0, F.col("_s")))
    run = run.withColumn("_old", F.lag("_total").over(w)).withColumn("_had", F.lag(F.lit(True)).over(w))
    changed = run.where(F.col("_had").isNull() | ~F.col("_old").eqNullSafe(F.col("_total")))
    start = F.timestamp_micros(F.col("_b") * bus).alias("batch_start")
    d = changed.where(F.col("_had")).select("env_id", start, F.lit("d").alias("op"),
                                            checked_int(F.col("_old")).alias("summed"))
    c = changed.select("env_id", start, F.lit("c").alias("op"), checked_int(F.col("_total")).alias("summed"))
    return d.unionByName(c)
