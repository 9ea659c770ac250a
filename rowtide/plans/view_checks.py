"""Checks of declared views: whether what they published is right, and how much state they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.catalog import column_names
from rowtide.functions import envelope as E
from rowtide.operators.changelog import W, compact
from rowtide.operators.contents import signed_rows
from rowtide.plans.results import result_messages
from rowtide.plans.sqlviews import accepted_views, sink_type, sql_views, view_specs
from rowtide.session import fresh_dir, join_small, load_table
from rowtide.sources.sinks import publish_results
from rowtide.streaming.views import result_row_messages


def _published_rows(messages: DataFrame, sink_columns) -> DataFrame:
    """Copies of every result row (JSON of the sink's columns) that the messages of each topic leave."""
    schema = ", ".join(f"`{c['name']}` {sink_type(c['type'])}" for c in sink_columns)
    e = F.col("_v")
    removed = e["op"] == "d"
    image = F.when(removed, e["before"]).when(e["op"] == "c", e["after"])
    row = F.from_json(F.to_json(F.when(~F.is_variant_null(image), image)), schema)
    rows = E.parse_once(messages, bare=True).select("topic", F.when(removed, -1).otherwise(1).alias(W), row.alias("row"))
    return (rows.where(F.col("row").isNotNull())
            .groupBy("topic", F.to_json("row", {"ignoreNullFields": "false"}).alias("result"))
            .agg(F.sum(W).alias("published")))


def _expected_and_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each result row that a view's query gives now (``expected``), and the net copies it has ``published``.

    Views that do not fit their sink are reported and left out.
    """
    specs = accepted_views(spark, data_dir)
    topics = (load_table(spark, data_dir, "view_specs").where(F.col("view_id").isin([s["view_id"] for s in specs]))
              .select("view_id", "env_id", F.concat_ws(".", "env_id", "db_name", "sink_table").alias("topic")))
    by_sink: dict[tuple, list] = {}
    for s in specs:
        by_sink.setdefault(tuple(s["sink_columns"]), []).append(f"{s['env_id']}.{s['db_name']}.{s['sink_table']}")
    messages = result_messages(spark, data_dir).where(F.col("value").isNotNull())
    published = [_published_rows(messages.where(F.col("topic").isin(names)), sink).join(topics.drop("env_id"), "topic").drop("topic")
                 for sink, names in by_sink.items()]
    if not published:
        return spark.createDataFrame([], "view_id long, topic string, env_id string, result string, expected long, published long")
    expected = sql_views(spark, data_dir).groupBy("view_id", "result").agg(F.count(F.lit(1)).alias("expected"))
    both = expected.join(reduce(DataFrame.unionByName, published), ["view_id", "result"], "full").fillna(0)
    return join_small(both, topics, "view_id")


def view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows of which a view has published more or fewer copies than its query gives now."""
    both = _expected_and_published(spark, data_dir).withColumn("published", F.greatest("published", F.lit(0)))
    return both.where(F.col("expected") != F.col("published")).select("view_id", "result", "expected", "published")


def view_repair(spark: SparkSession, data_dir: str, out_path: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Publish the removals and creations that bring each view's result topic in line with its query.

    Messages go to ``out_path`` by topic, and to Kafka if ``kafka_servers`` is given: of each view first the
    removals, then the creations. Returns one row per repaired result row with the number of its messages.
    """
    path = out_path or fresh_dir(spark, "view-repair")
    missing = F.col("expected") - F.col("published")
    wrong = _expected_and_published(spark, data_dir).withColumn(W, missing).where(F.col(W) != 0)
    wrong.select("view_id", "topic", "env_id", "result", W).write.mode("overwrite").parquet(f"{path}/differences")
    wrong = spark.read.parquet(f"{path}/differences")
    messages = result_row_messages(wrong.withColumn("batch_start", F.lit(None).cast("timestamp")))
    ordered = messages.repartition("topic", "env_id").sortWithinPartitions("topic", "env_id", "seq")
    publish_results(ordered, f"{path}/messages", kafka_servers)
    return wrong.select("view_id", "result", F.when(F.col(W) > 0, "c").otherwise("d").alias("op"), F.abs(W).alias("copies"))


def _stored_sizes(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store rows by environment; returns them read back, and their number and bytes per environment."""
    rows.write.partitionBy("env_id").parquet(path)
    back = rows.sparkSession.read.schema(T.StructType(sorted(rows.schema.fields, key=lambda f: f.name == "env_id"))).parquet(path)
    files = back.groupBy("env_id", "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    return back, files.groupBy("env_id").agg(F.sum("rows").alias("rows"), F.sum("file_size").alias("bytes"))


def view_state_size(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows and stored bytes of the signed rows behind each view, before and after compaction.

    A table that several views of an environment read is stored once and counts for each of them.
    """
    root = work_dir or fresh_dir(spark, "view-state")
    tables = sorted({t for s in view_specs(spark, data_dir) for t in s["source_tables"]})
    sizes = []
    for t in tables:
        rows, before = _stored_sizes(signed_rows(spark, data_dir, t), f"{root}/{t}/signed")
        _, after = _stored_sizes(compact(rows, ["env_id"], column_names(t)), f"{root}/{t}/compacted")
        sizes.append(before.toDF("env_id", "rows_before", "bytes_before")
                     .join(after.toDF("env_id", "rows_after", "bytes_after"), "env_id", "left").withColumn("table", F.lit(t)))
    figures = ["rows_before", "bytes_before", "rows_after", "bytes_after"]
    views = load_table(spark, data_dir, "view_specs").select(
        "view_id", "env_id", F.explode_outer(F.array_distinct("source_tables")).alias("table"))
    if not sizes:
        return views.select("view_id", *[F.lit(0).cast("long").alias(c) for c in figures])
    return (views.join(reduce(DataFrame.unionByName, sizes), ["env_id", "table"], "left")
            .groupBy("view_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures]))
