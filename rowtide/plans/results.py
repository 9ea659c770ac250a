"""Jobs over the result topics that running views publish.

Result messages are bare JSON ``{"before": ROW|null, "after": ROW|null,
"op": "c"|"d"}``; a changed result is a ``d`` of the old row followed by a
``c`` of the new one. Functions take ``(spark, data_dir)`` with
``data_dir`` holding ``view_records`` (and ``source_records`` for probes).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions import envelope as E
from rowtide.operators.changelog import W, as_bag, latest_per_key, net_weights
from rowtide.operators.ordered import bucket_of, last_value_through, with_next, with_previous
from rowtide.plans.changelogs import DAY_US, ts_lit, utc
from rowtide.session import load_table
from rowtide.sources.changes import valid_changes
from rowtide.sources.topics import distinct_positions

TOP_BUYER_FIELDS = [("email", "STRING"), ("orderCount", "BIGINT"), ("orderQuantity", "BIGINT")]
RESULT_OPS = ("c", "d")
PROBE_TOPIC = "bench.inventory.products_on_hand"
PROBE_RESULT_TOPIC = "bench.inventory.stock_total"

# Reference SQL of result records and bytes per topic and minute of publish time.
RESULT_THROUGHPUT_SQL = """
SELECT topic, make_timestamp(CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) * 60000000) AS window_start,
       count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM view_records) m
GROUP BY 1, 2
"""


def result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct result messages, one per position."""
    return distinct_positions(load_table(spark, data_dir, "view_records"))


def _row_json(variant_col) -> F.Column:
    """Canonical JSON of a result row (keys sorted, compact): rows with equal field
    values compare equal whatever their key order on the wire."""
    return F.when(variant_col.isNotNull() & ~F.is_variant_null(variant_col), F.to_json(variant_col))


def decode_results(records: DataFrame, fields=TOP_BUYER_FIELDS) -> DataFrame:
    """Typed result events of bare messages; an invalid message fails the job."""
    parsed = E.parse_once(records, bare=True)
    e = F.col("_v")
    reason = E.reject_reason(e, fields, bare=True, ops=RESULT_OPS)
    typed = parsed.select(
        "topic", "partition", "offset", "timestamp", reason.alias("_reason"),
        E.op_of(e, bare=True).alias("op"),
        E.typed_image(e, "before", fields, bare=True).alias("before"),
        E.typed_image(e, "after", fields, bare=True).alias("after"))
    checked = typed.where(
        F.when(F.col("_reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid result message "), F.col("topic"), F.lit("@"),
                                   F.col("offset").cast("string"), F.lit(": "), F.col("_reason")))
            .cast("boolean")))
    return checked.drop("_reason")


def top_buyer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed top-buyer result messages; tombstones (null values) carry no result and are skipped."""
    msgs = (result_messages(spark, data_dir)
            .where(F.col("topic").endswith(".top_buyer") & F.col("value").isNotNull()))
    return decode_results(msgs)


def top_buyer_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed messages of the top-buyer result topics, so one view can feed another."""
    return top_buyer_events(spark, data_dir).select("topic", "partition", "offset", "op", "before", "after")


def result_history_as_of(spark: SparkSession, data_dir: str,
                         as_of: datetime = utc("2026-11-19 00:00:00")) -> DataFrame:
    """Each view's result rebuilt from archived messages published at or before ``as_of``."""
    msgs = result_messages(spark, data_dir).where(F.col("timestamp") <= ts_lit(as_of))
    parsed = E.parse_once(msgs.where(F.col("value").isNotNull()), bare=True)
    e = F.col("_v")
    signed = F.filter(F.array(
        F.when(e["op"] == "c", F.struct(F.lit(1).cast("bigint").alias(W), _row_json(e["after"]).alias("row"))),
        F.when(e["op"] == "d", F.struct(F.lit(-1).cast("bigint").alias(W), _row_json(e["before"]).alias("row")))),
        lambda x: x.isNotNull() & x["row"].isNotNull())
    rows = parsed.select("topic", F.explode(signed).alias("_s")).select("topic", "_s.w", "_s.row")
    net = net_weights(rows, ["topic"], ["row"]).where(F.col(W) > 0)
    return as_bag(net.withColumnRenamed(W, "n")).select("topic", "row")


def latest_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's latest published row, as a dashboard shows it; removals show nothing."""
    msgs = result_messages(spark, data_dir).where(F.col("value").isNotNull())
    parsed = E.parse_once(msgs, bare=True).select(
        "topic", "partition", "offset", "timestamp",
        F.col("_v.op").alias("op"), _row_json(F.col("_v.after")).alias("row"))
    last = latest_per_key(parsed, ["topic"], ["timestamp", "partition", "offset"], "row",
                          F.col("op") == "c")
    return last.select("topic", "row", F.col("timestamp").alias("at"))


def result_throughput(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Result records and bytes per view topic and tumbling window of publish time."""
    msgs = result_messages(spark, data_dir)
    win = F.window("timestamp", f"{minutes} minute")
    return (msgs.groupBy("topic", win.alias("w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"))
            .select("topic", F.col("w.start").alias("window_start"), "records", "bytes"))


def probe_latency(spark: SparkSession, data_dir: str, within_s: int = 60) -> DataFrame:
    """Delay from each benchmark probe update to the first result publishing its value.

    Results are matched on the exact published message; the time-range join is
    bucketed by the window width so no single value forms one huge join key. Both
    sides grow with the log, so neither is ever broadcast.
    """
    probes = (valid_changes(spark, data_dir, "products_on_hand")
              .where((F.col("topic") == PROBE_TOPIC) & (F.col("op") == "u")
                     & (F.col("before.quantity") == 0) & (F.col("after.quantity") > 0))
              .select("partition", "offset", "change_time", F.col("after.quantity").alias("target")))
    width = within_s * 1_000_000
    expected = F.concat(F.lit('{"before":null,"after":{"summed":'), F.col("target").cast("string"),
                        F.lit('},"op":"c"}'))
    pb = F.floor(F.unix_micros("change_time") / width).cast("bigint")
    keyed = probes.select("*", expected.alias("_msg"), F.explode(F.array(pb, pb + 1)).alias("_b"))
    results = (result_messages(spark, data_dir).where(F.col("topic") == PROBE_RESULT_TOPIC)
               .select(F.col("value").cast("string").alias("_msg"), F.col("timestamp").alias("_rt"),
                       F.floor(F.unix_micros("timestamp") / width).cast("bigint").alias("_b")))
    in_range = ((F.col("_rt") >= F.col("change_time"))
                & (F.col("_rt") <= F.col("change_time") + F.expr(f"INTERVAL {within_s} SECONDS")))
    cond = [keyed["_msg"] == results["_msg"], keyed["_b"] == results["_b"], in_range]
    # A left join keeps unmatched probes, so the probes are decoded only once.
    out = (keyed.join(results.hint("merge"), cond, "left")
           .groupBy("partition", "offset", "change_time", "target")
           .agg(F.min("_rt").alias("result_time")))
    latency = F.floor((F.unix_micros("result_time") - F.unix_micros("change_time")) / 1000).cast("bigint")
    return out.select("partition", "offset", "change_time", F.col("target").cast("int"),
                      "result_time", latency.alias("latency_ms"))


def _utc_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of matched probe latency per UTC day.

    ``percentile_approx`` keeps a bounded sketch per group, so a day with many
    probes never gathers its latencies in one place; rank error is at most
    probes / ``accuracy``.
    """
    lat = probe_latency(spark, data_dir).where(F.col("latency_ms").isNotNull())
    return (lat.groupBy(_utc_day(F.col("change_time")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("probes"),
                 F.percentile_approx("latency_ms", 0.5, accuracy).cast("bigint").alias("p50_ms"),
                 F.percentile_approx("latency_ms", 0.95, accuracy).cast("bigint").alias("p95_ms")))


def leader_tenure(spark: SparkSession, data_dir: str,
                  until: datetime = utc("2026-12-03 00:00:00")) -> DataFrame:
    """How long each email led a top-buyer result, per result partition."""
    ev = top_buyer_events(spark, data_dir)
    nxt = with_next(ev.select("topic", "partition", "offset", "timestamp", "op",
                              F.col("after.email").alias("email")),
                    ["topic", "partition"], ["timestamp", "offset"], ["timestamp"],
                    bucket_of("timestamp", DAY_US, "timestamp"))
    ends = F.coalesce(F.col("next_timestamp"), ts_lit(until))
    length = F.floor((F.unix_micros(ends) - F.unix_micros("timestamp")) / 1000).cast("bigint")
    starts = nxt.where(F.col("op") == "c")
    return (starts.groupBy("topic", "partition", "email")
            .agg(F.count(F.lit(1)).cast("bigint").alias("tenures"), F.sum(length).cast("bigint").alias("leader_ms")))


def benchmark_rounds(spark: SparkSession, data_dir: str, warmups: int = 15, measured: int = 5,
                     run_gap_minutes: int = 10) -> DataFrame:
    """The latency benchmark's report: per run of probes, warm-ups discarded and the next
    measured probes kept with their latency.

    A run is a burst of probes with no gap longer than ``run_gap_minutes``.
    """
    lat = probe_latency(spark, data_dir)
    bucket = bucket_of("change_time", DAY_US, "timestamp")
    lat = lat.withColumn("_all", F.lit(1))
    prev = with_previous(lat, ["_all"], ["change_time", "partition", "offset"], ["change_time"], bucket)
    gap = F.expr(f"INTERVAL {run_gap_minutes} MINUTES")
    starts = prev.withColumn("_new", F.col("prev_change_time").isNull()
                             | (F.col("change_time") > F.col("prev_change_time") + gap))
    # Run start: the latest run-opening probe time at or before each probe.
    opened = starts.withColumn("_open", F.when(F.col("_new"), F.col("change_time")))
    runs = last_value_through(opened, ["_all"], ["change_time", "partition", "offset"], "_open",
                              bucket, "run_start")
    w = Window.partitionBy("run_start").orderBy("change_time", "partition", "offset")
    ranked = runs.withColumn("probe", F.row_number().over(w))
    kept = ranked.where((F.col("probe") > warmups) & (F.col("probe") <= warmups + measured))
    return kept.select("run_start", (F.col("probe") - warmups).cast("int").alias("round"),
                       "partition", "offset", "change_time", "target", "result_time", "latency_ms")
