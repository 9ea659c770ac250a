"""Change capture by comparing full table reads.

Environments in ``snapshot`` capture mode deliver daily full reads of
``products_on_hand`` instead of a change log. The first read becomes
snapshot (``r``) events; each later read is compared with the one before it
by ``product_id`` to derive ``c``, ``u`` and ``d`` events. Only net change
between two reads is visible this way.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.operators.changelog import repeat_rows
from rowtide.session import fresh_dir, join_small, load_table, path_exists

READ_KEYS = ["env_id", "snapshot_id"]

# Reference SQL of each snapshot-mode environment's first read as snapshot events.
SNAPSHOT_LOAD_SQL = """
WITH snap AS (SELECT s.* FROM stock_snapshots s JOIN connections c ON s.env_id = c.env_id
              WHERE c.capture_mode = 'snapshot'),
first_read AS (SELECT env_id, min(taken_at) AS taken_at FROM snap GROUP BY env_id)
SELECT s.env_id, s.product_id, s.quantity, 'r' AS op, s.taken_at AS change_time
FROM snap s JOIN first_read f ON s.env_id = f.env_id AND s.taken_at = f.taken_at
"""


def snapshot_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock reads of environments whose capture mode is ``snapshot``."""
    snaps = load_table(spark, data_dir, "stock_snapshots")
    modes = load_table(spark, data_dir, "connections").where(F.col("capture_mode") == "snapshot") \
        .select("env_id", "db_name")
    return snaps.join(F.broadcast(modes.select("env_id")), "env_id", "left_semi")


def read_order(reads: DataFrame) -> DataFrame:
    """One row per read with the previous read of its environment, by the earliest ``taken_at`` of each."""
    ids = reads.groupBy("env_id", "snapshot_id").agg(F.min("taken_at").alias("taken_at"))
    w = Window.partitionBy("env_id").orderBy("taken_at", "snapshot_id")
    return ids.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w)) \
              .withColumn("is_first", F.row_number().over(w) == 1)


def first_read_events(reads: DataFrame, order: DataFrame) -> DataFrame:
    """Snapshot events of each environment's earliest read, repeated rows repeated."""
    first = order.where("is_first").select("env_id", "snapshot_id")
    return reads.join(first, READ_KEYS, "inner").select(
        "env_id", "snapshot_id", F.col("taken_at").alias("change_time"), "product_id",
        F.lit("r").alias("op"), F.lit(None).cast("int").alias("before_quantity"),
        F.col("quantity").alias("after_quantity"))


def diff_events(reads: DataFrame, order: DataFrame) -> DataFrame:
    """Events between each read and the previous one, compared by product_id.

    A key with exactly one row on each side gives ``u`` when the quantities differ
    (nulls equal). Otherwise quantities compare as bags: ``d`` per old row without a
    partner, ``c`` per new row without one.
    """
    pairs = order.where(F.col("prev_snapshot_id").isNotNull()) \
                 .select("env_id", "snapshot_id", "prev_snapshot_id", "taken_at")
    counts = reads.groupBy("env_id", "snapshot_id", "product_id", "quantity").agg(F.count(F.lit(1)).alias("_c"))
    new = counts.join(pairs.select("env_id", "snapshot_id", "taken_at"), READ_KEYS, "inner") \
                .select("env_id", "snapshot_id", "taken_at", "product_id", "quantity",
                        F.lit(0).cast("bigint").alias("_old"), F.col("_c").alias("_new"))
    old = (counts.withColumnRenamed("snapshot_id", "_prev")
           .join(pairs.withColumnRenamed("prev_snapshot_id", "_prev"), ["env_id", "_prev"], "inner")
           .select("env_id", "snapshot_id", "taken_at", "product_id", "quantity",
                   F.col("_c").alias("_old"), F.lit(0).cast("bigint").alias("_new")))
    per_q = new.unionByName(old).groupBy("env_id", "snapshot_id", "taken_at", "product_id", "quantity") \
               .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    w = Window.partitionBy("env_id", "snapshot_id", "product_id")
    per_q = per_q.withColumn("_told", F.sum("_old").over(w)).withColumn("_tnew", F.sum("_new").over(w))
    single = (F.col("_told") == 1) & (F.col("_tnew") == 1)
    # One row on each side: an update when the quantities differ.
    upd = (per_q.where(single)
           .groupBy("env_id", "snapshot_id", "taken_at", "product_id")
           .agg(F.max_by("quantity", "_old").alias("before_quantity"),
                F.max_by("quantity", "_new").alias("after_quantity"),
                F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") == 2)
           .select("env_id", "snapshot_id", F.col("taken_at").alias("change_time"), "product_id",
                   F.lit("u").alias("op"), "before_quantity", "after_quantity"))
    bag = per_q.where(~single)
    d = repeat_rows(bag.select("env_id", "snapshot_id", "taken_at", "product_id", "quantity", "_old", "_new"),
                    F.col("_old") - F.col("_new")) \
           .select("env_id", "snapshot_id", F.col("taken_at").alias("change_time"), "product_id",
                   F.lit("d").alias("op"), F.col("quantity").alias("before_quantity"),
                   F.lit(None).cast("int").alias("after_quantity"))
    c = repeat_rows(bag.select("env_id", "snapshot_id", "taken_at", "product_id", "quantity", "_old", "_new"),
                    F.col("_new") - F.col("_old")) \
           .select("env_id", "snapshot_id", F.col("taken_at").alias("change_time"), "product_id",
                   F.lit("c").alias("op"), F.lit(None).cast("int").alias("before_quantity"),
                   F.col("quantity").alias("after_quantity"))
    return upd.unionByName(d).unionByName(c)


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot-mode environment's first full read as snapshot events."""
    reads = snapshot_reads(spark, data_dir)
    ev = first_read_events(reads, read_order(reads))
    return ev.select("env_id", "product_id", F.col("after_quantity").alias("quantity"), "op", "change_time")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive reads, by product_id."""
    reads = load_table(spark, data_dir, "stock_snapshots")
    ev = diff_events(reads, read_order(reads))
    return ev.select("env_id", "snapshot_id", "product_id", "op", "before_quantity", "after_quantity")


def capture_events(reads: DataFrame) -> DataFrame:
    """Full change log of a set of reads: first-read events, then diffs."""
    order = read_order(reads)
    return first_read_events(reads, order).unionByName(diff_events(reads, order))


def _wrapped_value(db_name: Column) -> Column:
    """A wrapped change message for a stock event, in the capture wire format."""
    def image(q: Column) -> Column:
        return F.struct(F.col("product_id").cast("int").alias("product_id"), q.alias("quantity"))

    before = F.when(F.col("op").isin("u", "d"), image(F.col("before_quantity")))
    after = F.when(F.col("op").isin("r", "c", "u"), image(F.col("after_quantity")))
    ts = F.unix_millis("change_time")
    source = F.struct(F.lit("snapshot-diff").alias("connector"), F.col("env_id").alias("name"),
                      ts.alias("ts_ms"), F.when(F.col("op") == "r", "true").otherwise("false").alias("snapshot"),
                      db_name.alias("db"), F.lit("products_on_hand").alias("table"))
    payload = F.struct(before.alias("before"), after.alias("after"), source.alias("source"),
                       F.col("op").alias("op"), ts.alias("ts_ms"))
    schema = F.lit(json.dumps({"type": "struct", "optional": False,
                               "name": "products_on_hand.Envelope"}))
    return F.concat(F.lit('{"schema":'), schema, F.lit(',"payload":'),
                    F.to_json(payload, {"ignoreNullFields": "false"}), F.lit("}"))


def _wrapped_key() -> Column:
    return F.concat(F.lit('{"schema":{"type":"struct","optional":false},"payload":{"product_id":'),
                    F.col("product_id").cast("string"), F.lit("}}"))


def last_captured(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The last captured read per environment, if a previous run stored one.

    Each run appends its own marker folder, so reading never races a rewrite.
    """
    if not path_exists(spark, state_path):
        return None
    marks = spark.read.schema("env_id string, taken_at timestamp").parquet(state_path)
    return marks.groupBy("env_id").agg(F.max("taken_at").alias("taken_at"))


def snapshot_capture(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     state_path: str | None = None) -> DataFrame:
    """Change log of every snapshot-mode environment, published as wrapped change messages.

    Messages go to ``<env>.<db>.products_on_hand`` keyed by product_id. The last
    captured read per environment is remembered in ``state_path``; a restart only
    publishes reads taken after it (the remembered read is kept as the diff base).
    Each read has a folder of its own per topic, which a run that was stopped before it could
    remember the read replaces.
    """
    reads = snapshot_reads(spark, data_dir)
    events = capture_events(reads)
    out_path = out_path or fresh_dir(spark, "snapshot-capture")
    state_path = state_path or fresh_dir(spark, "snapshot-capture-state")
    done = last_captured(spark, state_path)
    pending = events
    if done is not None:
        marks = done.select("env_id", "taken_at").withColumnRenamed("taken_at", "_done")
        pending = events.join(marks, "env_id", "left").where(
            F.col("_done").isNull() | (F.col("change_time") > F.col("_done"))).drop("_done")
    dbs = load_table(spark, data_dir, "connections").select("env_id", "db_name")
    msgs = join_small(pending, dbs, "env_id").select(
        F.concat_ws(".", "env_id", "db_name", F.lit("products_on_hand")).alias("topic"),
        _wrapped_key().alias("key"), _wrapped_value(F.col("db_name")).alias("value"),
        "change_time", "snapshot_id")
    (msgs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "snapshot_id").parquet(out_path))
    latest = reads.groupBy("env_id").agg(F.max("taken_at").alias("taken_at"))
    latest.write.mode("append").parquet(state_path)
    return events.select("env_id", "snapshot_id", "change_time", "product_id", "op",
                         "before_quantity", "after_quantity")
