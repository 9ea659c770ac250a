"""Capture-side jobs over stored change topics: routing, decoding, quarantine,
compaction and capture health.

Functions take ``(spark, data_dir)``; ``data_dir`` holds ``source_records``,
``connections`` and ``committed_offsets``. Jobs with a write step take the
target folder as an argument, or make a fresh one under the session's
checkpoint folder.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.catalog import DECLARED_COLUMNS, TABLES, TOPIC_RECORD_SCHEMA
from rowtide.functions import envelope as E
from rowtide.functions.logical import base64_decimal, days_to_date
from rowtide.functions.reference_sql import checked_messages_sql, record_key_sql, valid_messages_sql
from rowtide.operators.changelog import latest_per_key
from rowtide.operators.ordered import bucket_of, running_max_before, running_sum_through
from rowtide.session import fresh_dir, load_table, stored_once
from rowtide.sources.changes import (EVENT_META, change_records, decode, decoded_table, fail_on_invalid, rejects,
                                     routed_records, valid_changes_any, valid_events)
from rowtide.sources.sinks import read_by_topic, write_by_topic, write_quarantine
from rowtide.sources.topics import distinct_positions, each_position_once

# Reference SQL of the messages that fail their table's declared schema.
DECODE_REJECTS_SQL = "\nUNION ALL\n".join(
    f'SELECT topic, partition, "offset", reason FROM ({checked_messages_sql(t)}) x WHERE reason IS NOT NULL'
    for t in TABLES)

# Reference SQL of stored copies per topic partition.
REDELIVERY_REPORT_SQL = """
SELECT topic, partition, rows, messages, rows - messages AS copies
FROM (SELECT topic, partition, count(*) AS rows, count(DISTINCT "offset") AS messages
      FROM source_records GROUP BY topic, partition) t
WHERE rows > messages
"""

# Reference SQL of the key-compacted topics: last record per key, tombstoned keys dropped.
TOPIC_COMPACTION_SQL = """
SELECT topic, partition, "offset", key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
  FROM (SELECT DISTINCT topic, partition, "offset", key, value FROM source_records WHERE key IS NOT NULL) m
) r
WHERE rn = 1 AND value IS NOT NULL
"""

_ALL_VALID = "\nUNION ALL\n".join(f"SELECT *, {record_key_sql(t)} AS pk FROM ({valid_messages_sql(t)}) m" for t in TABLES)

# Reference SQL of valid changes per environment, table, operation and day.
ENV_ACTIVITY_SQL = f"""
SELECT env_id, table_name, op, CAST(change_time AS DATE) AS day, count(*) AS changes
FROM ({_ALL_VALID}) e GROUP BY ALL
"""

# Reference SQL of valid changes per environment, table and minute of append time.
CHANGE_RATE_SQL = f"""
SELECT env_id, table_name, date_trunc('minute', "timestamp") AS window_start, count(*) AS changes, count(*) / 60 AS per_second
FROM ({_ALL_VALID}) e GROUP BY ALL
"""

# Reference SQL of the delay from database change to topic arrival.
CAPTURE_LAG_SQL = f"""
SELECT topic, count(*) AS messages, quantile_disc(d, 0.5) AS p50_ms, quantile_disc(d, 0.95) AS p95_ms, max(d) AS max_ms
FROM (SELECT topic, CAST(floor((epoch_us("timestamp") - epoch_us(change_time)) / 1000) AS BIGINT) AS d
      FROM ({_ALL_VALID}) e) l
WHERE d IS NOT NULL GROUP BY topic
"""

# Reference SQL of the largest change time per topic and the watermark behind it.
EVENT_WATERMARK_SQL = f"""
SELECT topic, max(change_time) AS max_event_time, max(change_time) - INTERVAL 5 SECONDS AS watermark
FROM ({_ALL_VALID}) e GROUP BY topic
"""

# Reference SQL of messages older than their partition's watermark on arrival.
LATE_CHANGES_SQL = f"""
SELECT topic, partition, "offset", change_time, watermark,
       CAST((epoch_us(watermark) - epoch_us(change_time)) // 1000 AS BIGINT) AS lateness_ms
FROM (SELECT *, max(change_time) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECONDS AS watermark
      FROM ({_ALL_VALID}) e) w
WHERE change_time < watermark
"""

# Reference SQL of the twenty most frequently changed row keys.
HEAVY_HITTERS_SQL = f"""
SELECT topic, pk, count(*) AS est_count FROM ({_ALL_VALID}) e GROUP BY topic, pk
ORDER BY est_count DESC, topic, pk NULLS LAST LIMIT 20
"""

# Offsets per bucket when scanning a topic partition in offset order.
OFFSET_BUCKET = 1_000_000
WATERMARK_DELAY_MS = 5_000


def change_route(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Messages of included topics tagged with env_id, db_name and table_name.

    Routed messages are written partitioned by topic; the result is read back from there.
    """
    routed = each_position_once(routed_records(spark, data_dir))
    path = out_path or fresh_dir(spark, "routed")
    write_by_topic(routed, path)
    return read_by_topic(spark, path, routed.schema).select(
        "topic", "partition", "offset", "env_id", "db_name", "table_name")


def change_decode(spark: SparkSession, data_dir: str, table: str = "orders",
                  strict: bool = False, quarantine_path: str | None = None) -> DataFrame:
    """Typed change events of one table; invalid messages are quarantined with their reason.

    A strict run fails on the first invalid message instead.
    """
    events = decode(change_records(spark, data_dir, table), table)
    if strict:
        events = fail_on_invalid(events)
    events = decoded_table(events, fresh_dir(spark, f"decoded-{table}"))
    if not strict:
        write_quarantine(rejects(events), quarantine_path or fresh_dir(spark, "quarantine"))
    valid = valid_events(events)
    return valid.select("topic", "partition", "offset", "op", "before", "after", "change_time")


def decode_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every included message that fails its table's declared schema, with the reason.

    Rejects are stored with their raw bytes in a quarantine table partitioned by topic.
    """
    # one plan for each table: the checks of all tables in one expression are too long to be compiled
    ev = reduce(DataFrame.unionByName, [
        decode(change_records(spark, data_dir, t), t).select(*EVENT_META, "key", "value", "is_tombstone", "reason")
        for t in TABLES])
    path = quarantine_path or fresh_dir(spark, "quarantine")
    write_quarantine(rejects(ev), path)
    return read_by_topic(spark, path, ev.schema).select("topic", "partition", "offset", "reason")


def logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates as DATE and product unit prices as DECIMAL(10,2)."""
    frames = []
    for table in ("orders", "products"):
        parsed = E.parse_once(routed_records(spark, data_dir, table).where(F.col("value").isNotNull()))
        e = F.col("_v")
        after = e["payload"]["after"]
        if table == "orders":
            od = days_to_date(F.try_variant_get(after, "$.order_date", "int"))
            up = F.lit(None).cast("decimal(10,2)")
        else:
            od = F.lit(None).cast("date")
            up = base64_decimal(F.try_variant_get(after, "$.unit_price", "string"))
        frames.append(parsed.select("topic", "partition", "offset",
                                    E.reject_reason(e, table).alias("_reason"),
                                    E.typed_image(e, "after", table).isNotNull().alias("_has_after"),
                                    od.alias("order_date"), up.alias("unit_price")))
    both = distinct_positions(frames[0].unionByName(frames[1]))
    return both.where(F.col("_reason").isNull() & F.col("_has_after")).drop("_reason", "_has_after")


def product_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products change values inspected as JSON: parses, after's field names, name."""
    routed = distinct_positions(routed_records(spark, data_dir, "products")
                                .where(F.col("value").isNotNull()))
    text = F.col("value").cast("string")
    v = F.try_parse_json(text)
    ok = v.isNotNull()
    after_text = F.get_json_object(text, "$.payload.after")
    after_v = F.variant_get(v, "$.payload.after", "variant")
    is_obj = F.coalesce(F.schema_of_variant(after_v).startswith("OBJECT"), F.lit(False))
    fields = F.when(ok & is_obj, F.json_object_keys(after_text))
    name = F.when(ok & is_obj, F.try_variant_get(after_v, "$.name", "string"))
    return routed.select("topic", "partition", "offset", ok.alias("valid_json"),
                         fields.alias("after_fields"), name.alias("name"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose row images carry undeclared fields or lack declared ones."""
    ev = valid_changes_any(spark, data_dir, "table_name", "before_fields", "after_fields")
    names = F.coalesce(F.col("after_fields"), F.col("before_fields"))
    declared = None
    for t in TABLES:
        arr = F.array(*[F.lit(n) for n, _ in DECLARED_COLUMNS[t]])
        declared = F.when(F.col("table_name") == t, arr) if declared is None \
            else declared.when(F.col("table_name") == t, arr)
    per_msg = ev.select("topic", F.array_except(names, declared).alias("_extra"),
                        F.array_except(declared, names).alias("_missing"))
    per_msg = per_msg.withColumn("_drift", (F.size("_extra") > 0) | (F.size("_missing") > 0))
    agg = per_msg.groupBy("topic").agg(
        F.sum(F.col("_drift").cast("bigint")).alias("drifted"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_extra")))).alias("extra_fields"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_missing")))).alias("missing_fields"))
    return agg.where(F.col("drifted") > 0)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored copies of the same position per topic partition (at-least-once repeats)."""
    recs = load_table(spark, data_dir, "source_records").select("topic", "partition", "offset")
    per_pos = recs.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_c"))
    agg = per_pos.groupBy("topic", "partition").agg(
        F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("messages"))
    return (agg.withColumn("copies", F.col("rows") - F.col("messages"))
            .where(F.col("copies") > 0))


def topic_compaction(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Key-compacted copy of every topic: the last record per key, tombstoned keys dropped.

    The compacted copy is written partitioned by topic and read back.
    """
    recs = load_table(spark, data_dir, "source_records").where(F.col("key").isNotNull())
    last = latest_per_key(recs, ["topic", "partition", "key"], ["offset"], "value",
                          F.col("value").isNotNull())
    path = out_path or fresh_dir(spark, "compacted")
    write_by_topic(last.select("topic", "partition", "offset", "key", "value"), path)
    return read_by_topic(spark, path, TOPIC_RECORD_SCHEMA).select("topic", "partition", "offset", "key", "value")


def _utc_date(ts: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def env_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid captured changes per environment, table, operation and UTC day."""
    ev = valid_changes_any(spark, data_dir, "env_id", "table_name", "op", "change_time")
    return (ev.groupBy("env_id", "table_name", "op", _utc_date(F.col("change_time")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("changes")))


def change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid captured changes per environment, table and minute of append time, and per second of it."""
    ev = valid_changes_any(spark, data_dir, "env_id", "table_name", "timestamp")
    return (ev.groupBy("env_id", "table_name", F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("changes"))
            .select("env_id", "table_name", F.col("w.start").alias("window_start"), "changes",
                    (F.col("changes") / 60).alias("per_second")))


def _nearest_rank(hist: DataFrame, group: list[str], value: str, count: str,
                  quantiles: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles from a histogram (group, value, count).

    The cumulative count runs over distinct values only, so the window sees a
    histogram, never the raw rows.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum(count).over(w)) \
              .withColumn("_tot", F.sum(count).over(Window.partitionBy(*group)))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * pct, F.col(value))).alias(name)
            for name, pct in quantiles.items()]
    return cum.groupBy(*group).agg(*aggs)


def capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from database change to topic arrival per topic: count, exact p50/p95, max."""
    ev = valid_changes_any(spark, data_dir, "timestamp", "change_time")
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("change_time")) / 1000).cast("bigint")
    hist = (ev.select("topic", delay.alias("d")).where(F.col("d").isNotNull())
            .groupBy("topic", "d").agg(F.count(F.lit(1)).alias("c")))
    q = _nearest_rank(hist, ["topic"], "d", "c", {"p50_ms": 50, "p95_ms": 95})
    tot = hist.groupBy("topic").agg(F.sum("c").cast("bigint").alias("messages"),
                                   F.max("d").alias("max_ms"))
    return tot.join(q, "topic").select("topic", "messages", "p50_ms", "p95_ms", "max_ms")


def event_watermark(spark: SparkSession, data_dir: str,
                    delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Largest change time per topic and the watermark that trails it by ``delay_ms``."""
    ev = valid_changes_any(spark, data_dir, "change_time")
    m = ev.groupBy("topic").agg(F.max("change_time").alias("max_event_time"))
    return m.withColumn("watermark", F.col("max_event_time") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS"))


def late_changes_report(spark: SparkSession, data_dir: str,
                        delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Messages older than their partition's watermark on arrival (offset order)."""
    ev = stored_once(valid_changes_any(spark, data_dir, "change_time"), "change-times")
    with_max = running_max_before(ev, ["topic", "partition"], ["offset"], "change_time",
                                  bucket_of("offset", OFFSET_BUCKET), "_max_before")
    wm = F.col("_max_before") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")
    late = with_max.withColumn("watermark", wm).where(F.col("change_time") < F.col("watermark"))
    return late.select("topic", "partition", "offset", "change_time", "watermark",
                       F.floor((F.unix_micros("watermark") - F.unix_micros("change_time")) / 1000)
                       .cast("bigint").alias("lateness_ms"))


def heavy_hitters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequently changed row keys (topic, pk) across all change topics.

    Counts are exact: per-key partial counts are combined map-side, and only the
    top ``k`` per partition reach the final ordering.
    """
    ev = valid_changes_any(spark, data_dir, "pk")
    counts = ev.groupBy("topic", "pk").agg(F.count(F.lit(1)).cast("bigint").alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), "topic", F.col("pk").asc_nulls_last()).limit(k)


def latest_commits(committed_offsets: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition): greatest committed_at, then the
    greatest committed_offset with nulls first."""
    order = F.struct(F.col("committed_at"), F.col("committed_offset").isNotNull(),
                     F.col("committed_offset"))
    return (committed_offsets.groupBy("group_id", "topic", "partition")
            .agg(F.max_by("committed_offset", order).alias("committed")))


def resume_positions(committed_offsets: DataFrame) -> DataFrame:
    """Where a restarted view resumes: per (group_id, topic, partition) the latest non-null
    committed offset; partitions without one start at the earliest offset (null here)."""
    nn = committed_offsets.where(F.col("committed_offset").isNotNull())
    order = F.struct(F.col("committed_at"), F.col("committed_offset"))
    last = nn.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", order).alias("resume_at"))
    keys = committed_offsets.select("group_id", "topic", "partition").distinct()
    return keys.join(last, ["group_id", "topic", "partition"], "left")


def starting_offsets_json(resume: DataFrame, group_id: str) -> str:
    """Kafka ``startingOffsets`` JSON for one consumer group (-2 means earliest).

    Collects one row per topic partition of the group: configuration-sized.
    """
    rows = (resume.where(F.col("group_id") == group_id)
            .select("topic", "partition", F.coalesce("resume_at", F.lit(-2)).alias("o"))
            .collect())
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["o"])
    return json.dumps(spec, sort_keys=True)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of each view's consumer group per topic partition from its latest commit."""
    commits = latest_commits(load_table(spark, data_dir, "committed_offsets"))
    offsets = (load_table(spark, data_dir, "source_records")
               .select("topic", "partition", "offset").distinct())
    ends = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"),
                                                     F.count(F.lit(1)).alias("_all"))
    # Offsets at or above each committed position: a suffix count over offsets
    # and commit markers, scanned in descending offset order.
    marks = commits.where(F.col("committed").isNotNull()).select(
        "topic", "partition", F.col("committed").alias("offset")).distinct()
    points = (offsets.select("topic", "partition", "offset", F.lit(1).alias("_one"))
              .unionByName(marks.select("topic", "partition", "offset", F.lit(0).alias("_one")))
              .groupBy("topic", "partition", "offset").agg(F.sum("_one").alias("_one"))
              .withColumn("_neg", -F.col("offset")))
    suffix = running_sum_through(points, ["topic", "partition"], "_neg", "_one",
                                 bucket_of("_neg", OFFSET_BUCKET), "_at_or_above")
    at = suffix.select("topic", "partition", F.col("offset").alias("committed"), "_at_or_above")
    j = (commits.join(ends, ["topic", "partition"], "left")
         .join(at, ["topic", "partition", "committed"], "left"))
    lag = (F.when(F.col("log_end").isNull(), F.lit(0))
           .when(F.col("committed").isNull(), F.col("_all"))
           .otherwise(F.coalesce(F.col("_at_or_above"), F.lit(0))))
    return j.select("group_id", "topic", "partition", "committed", "log_end",
                    lag.cast("bigint").alias("lag"))
