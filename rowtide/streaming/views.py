"""Continuously maintained views over change topics (Structured Streaming).

A view reads all its change topics as one stream, so changes of both join
sides share a micro-batch. ``foreachBatch`` decodes the batch, quarantines
invalid records (or fails, in strict mode), applies the batch's signed
rows to the view's state and publishes the result's own changes: a ``d``
of the old row, then a ``c`` of the new one, nothing when unchanged.

State lives in ``VersionedState``: source rows and groups in parts, of which a batch
reads and writes only those it touches, and the positions read so far. The stream's
checkpoint records consumed offsets, and every write of batch ``N`` goes to
a folder named for ``N``. A restart therefore resumes after the last
committed batch, and a retried batch overwrites its own output instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.catalog import TOPIC_RECORD_SCHEMA, Source, column_names, row_schema
from rowtide.operators.changelog import W, expand, repeat_rows
from rowtide.operators.timelines import BASE, changes_between, row_spans
from rowtide.plans import view_changes
from rowtide.plans.changelogs import HOUR_US, checked_int
from rowtide.plans.sqlviews import AT, accepted_views, results_at, view_groups, visible_columns
from rowtide.session import fresh_dir, join_small, load_table, path_exists
from rowtide.sources.changes import decode, decoded_table, fail_on_invalid, rejects, valid_events
from rowtide.sources.sinks import publish_results, write_quarantine
from rowtide.sources.topics import route, stream_records
from rowtide.streaming.state import PART, VersionedState, part_of, remember, touched_parts, unseen


# Published result messages; ``seq`` orders those of one environment and topic within a batch.
MESSAGES = T.StructType([T.StructField("topic", T.StringType()), T.StructField("env_id", T.StringType()), T.StructField("seq", T.LongType()),
                         T.StructField("op", T.StringType()), T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType())])


def _pos(c: Column) -> Column:
    return F.greatest(c, F.lit(0))


def result_message(before: Column, after: Column, op: str) -> Column:
    """Bare result message JSON with nulls written out: ``{"before","after","op"}``."""
    return F.to_json(F.struct(before.alias("before"), after.alias("after"), F.lit(op).alias("op")),
                     {"ignoreNullFields": "false"})


def _changed(old_exists: Column, old_row: Column, new_exists: Column, new_row: Column) -> Column:
    return ~(old_exists.eqNullSafe(new_exists) & old_row.eqNullSafe(new_row))


def emit_changes(diff: DataFrame, row_type: str, topic: Column) -> DataFrame:
    """Result messages for rows whose value changed: ``d`` of old (seq 0), ``c`` of new (seq 1)."""
    none = F.lit(None).cast(row_type)
    d = diff.where(F.col("_old_exists")).select(
        topic.alias("topic"), "env_id", F.lit(0).cast("long").alias("seq"), F.lit("d").alias("op"),
        result_message(F.col("_old_row"), none, "d").alias("value"))
    c = diff.where(F.col("_new_exists")).select(
        topic.alias("topic"), "env_id", F.lit(1).cast("long").alias("seq"), F.lit("c").alias("op"),
        result_message(none, F.col("_new_row"), "c").alias("value"))
    return d.unionByName(c)


# ---- stock total -----------------------------------------------------------------------

STOCK_ROWS = T.StructType([T.StructField("env_id", T.StringType()), T.StructField("product_id", T.IntegerType()),
                           T.StructField("quantity", T.IntegerType()), T.StructField(W, T.LongType())])
STOCK_ACC = T.StructType([T.StructField("env_id", T.StringType()), T.StructField("s", T.LongType()),
                          T.StructField("nn", T.LongType())])
STOCK = ["product_id", "quantity"]


def merge_rows(state: VersionedState, name: str, schema: T.StructType, batch_id: int, signed: DataFrame,
               keys: list[str], part: Column, parts: list[int]) -> DataFrame:
    """Apply a batch's signed rows to the net weights of the rows in ``parts``.

    Returns those rows with their weight before (``_old``) and after the batch; rows netted to zero are
    kept for this batch only.
    """
    old = state.read_parts(name, batch_id, schema, parts).where(F.col(W) != 0)
    both = (old.select(*keys, F.col(W).alias("_old"), F.lit(0).cast("bigint").alias("_dw"))
            .unionByName(signed.select(*keys, F.lit(0).cast("bigint").alias("_old"), F.col(W).alias("_dw"))))
    merged = both.groupBy(*keys).agg(F.sum("_old").alias("_old"), (F.sum("_old") + F.sum("_dw")).alias(W))
    return state.write_parts(name, batch_id, merged.withColumn(PART, part), parts)


def stock_total_step(state: VersionedState, batch_id: int, events: dict[str, DataFrame],
                     topics: DataFrame) -> DataFrame:
    """Apply one batch to the stock total: net weights per row, running sum and
    non-null count per environment. Returns the batch's result messages."""
    part = part_of("env_id", "product_id")
    signed = state.write("signed", batch_id, expand(events["products_on_hand"], STOCK, ["env_id"]).withColumn(PART, part))
    merged = merge_rows(state, "rows", STOCK_ROWS, batch_id, signed, ["env_id", *STOCK], part, touched_parts(signed))
    touched = merged.withColumnRenamed(W, "_new").join(F.broadcast(signed.select("env_id").distinct()), "env_id", "left_semi")
    q = F.col("quantity").cast("bigint")
    dpos = _pos(F.col("_new")) - _pos(F.col("_old"))
    delta = touched.groupBy("env_id").agg(F.sum(F.when(q.isNotNull(), q * dpos).otherwise(0)).alias("_ds"),
                                          F.sum(F.when(q.isNotNull(), dpos).otherwise(0)).alias("_dnn"))
    old_acc = state.read_before("acc", batch_id, STOCK_ACC)
    acc = (old_acc.select("env_id", "s", "nn", F.lit(True).alias("_was"))
           .join(delta, "env_id", "full")
           .select("env_id", (F.coalesce("s", F.lit(0)) + F.coalesce("_ds", F.lit(0))).alias("s"),
                   (F.coalesce("nn", F.lit(0)) + F.coalesce("_dnn", F.lit(0))).alias("nn"),
                   F.coalesce("_was", F.lit(False)).alias("_was"), F.col("_ds").isNotNull().alias("_hit"),
                   F.when(F.col("nn") > 0, F.col("s")).alias("_old_total")))
    acc = state.write("acc", batch_id, acc)
    checked = checked_int(F.when(F.col("nn") > 0, F.col("s")))
    old_checked = F.col("_old_total").cast("int")
    diff = acc.where("_hit").select(
        "env_id", F.col("_was").alias("_old_exists"), F.struct(old_checked.alias("summed")).alias("_old_row"),
        F.lit(True).alias("_new_exists"), F.struct(checked.alias("summed")).alias("_new_row"))
    diff = diff.where(_changed(F.col("_old_exists"), F.col("_old_row"), F.col("_new_exists"), F.col("_new_row")))
    return emit_changes(diff.join(topics, "env_id"), "struct<summed:int>",
                        F.concat_ws(".", "env_id", "db_name", F.lit("stock_total")))


def stock_totals_state(state: VersionedState) -> DataFrame:
    """Each environment's current total from the view's state; a total outside INT fails."""
    acc = state.read_latest("acc", STOCK_ACC)
    return acc.select("env_id", checked_int(F.when(F.col("nn") > 0, F.col("s"))).alias("summed"))


# ---- top customer ----------------------------------------------------------------------

CUST = column_names("customers")
ORDR = column_names("orders")
CUST_ROWS = T.StructType([T.StructField("env_id", T.StringType()), *row_schema("customers").fields,
                          T.StructField(W, T.LongType())])
ORDER_ROWS = T.StructType([T.StructField("env_id", T.StringType()), *row_schema("orders").fields,
                           T.StructField(W, T.LongType())])
GROUPS = T.StructType([T.StructField("env_id", T.StringType()), T.StructField("email", T.StringType()),
                       T.StructField("rows", T.LongType()), T.StructField("cnt", T.LongType()),
                       T.StructField("s", T.LongType()), T.StructField("nn", T.LongType())])
LEADERS = T.StructType([T.StructField("env_id", T.StringType()), T.StructField("email", T.StringType()),
                        T.StructField("orderCount", T.LongType()), T.StructField("orderQuantity", T.LongType())])
LEADER_ROW = "struct<email:string,orderCount:bigint,orderQuantity:bigint>"


def buyer_key():
    """Sort key whose minimum is the leader: largest quantity (nulls last), then smallest email."""
    return F.struct(F.col("orderQuantity").isNull(), -F.col("orderQuantity"),
                    F.col("email").isNull(), F.col("email"))


def top_customer_step(state: VersionedState, batch_id: int, events: dict[str, DataFrame],
                      topics: DataFrame) -> DataFrame:
    """Apply one batch to the top-customer view with the delta join rule
    dC ⋈ O_old + C_new ⋈ dO, then update group totals and re-rank touched environments."""
    key = {"customers": part_of("env_id", F.col("id").cast("long")), "orders": part_of("env_id", F.col("purchaser").cast("long"))}
    signed = {t: state.write(f"signed_{t}", batch_id, expand(events[t], cols, ["env_id"]).withColumn(PART, key[t]))
              for t, cols in (("customers", CUST), ("orders", ORDR))}
    # both sides keep the rows of one key in the same part
    parts = touched_parts(*signed.values())
    customers = merge_rows(state, "customers", CUST_ROWS, batch_id, signed["customers"], ["env_id", *CUST], key["customers"], parts)
    orders = merge_rows(state, "orders", ORDER_ROWS, batch_id, signed["orders"], ["env_id", *ORDR], key["orders"], parts)
    change = _pos(F.col(W)) - _pos(F.col("_old"))
    dc, do = (m.withColumn("d", change).where(F.col("d") != 0) for m in (customers, orders))
    c_new, o_old = customers.where(F.col(W) > 0), orders.where(F.col("_old") > 0)

    def pairs(cust: DataFrame, cw: str, orders: DataFrame, ow: str) -> DataFrame:
        cl = cust.select("env_id", F.col("id").alias("_k"), "email", F.col(cw).alias("_cw"))
        ol = orders.select("env_id", F.col("purchaser").alias("_k"), "order_number", "quantity",
                           F.col(ow).alias("_ow"))
        return cl.join(ol, ["env_id", "_k"], "inner").select(
            "env_id", "email", "order_number", "quantity", (F.col("_cw") * F.col("_ow")).alias(W))

    dj = pairs(dc, "d", o_old, "_old").unionByName(pairs(c_new, W, do, "d"))
    dg = dj.groupBy("env_id", "email").agg(
        F.sum(W).alias("rows"),
        F.sum(F.when(F.col("order_number").isNotNull(), F.col(W)).otherwise(0)).alias("cnt"),
        F.sum(F.col("quantity") * F.col(W)).alias("s"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col(W)).otherwise(0)).alias("nn"))
    dg = state.write("group_changes", batch_id, dg.withColumn(PART, part_of("env_id")))
    parts = touched_parts(dg)
    old_groups = state.read_parts("groups", batch_id, GROUPS, parts)
    merged = (old_groups.unionByName(dg.select(*GROUPS.fieldNames()))
              .groupBy("env_id", "email")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "cnt", "s", "nn")]))
    groups = state.write_parts("groups", batch_id, merged.where(F.col("rows") > 0).withColumn(PART, part_of("env_id")), parts)
    touched = dg.select("env_id").distinct()
    ranked = groups.join(touched, "env_id", "left_semi").select(
        "env_id", "email", F.col("cnt").alias("orderCount"),
        F.when(F.col("nn") > 0, F.col("s")).alias("orderQuantity"))
    best = (ranked.groupBy("env_id").agg(F.min_by(F.struct("email", "orderCount", "orderQuantity"),
                                                  buyer_key()).alias("_b"))
            .select("env_id", "_b.email", "_b.orderCount", "_b.orderQuantity"))
    old_leaders = state.read_before("leaders", batch_id, LEADERS)
    leaders = old_leaders.join(touched, "env_id", "left_anti").unionByName(best)
    state.write("leaders", batch_id, leaders)
    row = F.struct("email", "orderCount", "orderQuantity")
    old_side = old_leaders.join(touched, "env_id", "left_semi").select(
        "env_id", F.lit(True).alias("_old_exists"), row.alias("_old_row"))
    new_side = best.select("env_id", F.lit(True).alias("_new_exists"), row.alias("_new_row"))
    diff = (old_side.join(new_side, "env_id", "full")
            .select("env_id", F.coalesce("_old_exists", F.lit(False)).alias("_old_exists"), "_old_row",
                    F.coalesce("_new_exists", F.lit(False)).alias("_new_exists"), "_new_row"))
    diff = diff.where(_changed(F.col("_old_exists"), F.col("_old_row"), F.col("_new_exists"), F.col("_new_row")))
    return emit_changes(diff.join(topics, "env_id"), LEADER_ROW,
                        F.concat_ws(".", "env_id", "db_name", F.lit("top_buyer")))


def top_customers_state(state: VersionedState) -> DataFrame:
    return state.read_latest("leaders", LEADERS)


# ---- runner ----------------------------------------------------------------------------

Step = Callable[[VersionedState, int, dict, DataFrame], DataFrame]
# Number of the batch before any input.
START = -1


def start_view(spark: SparkSession, data_dir: str, tables: list[str] | dict[str, Source], step: Step, work_dir: str,
               strict: bool = False, max_files_per_trigger: int | None = None,
               records: DataFrame | None = None, kafka_servers: str | None = None,
               trigger: dict | None = None, at_start: bool = False) -> tuple[StreamingQuery, VersionedState]:
    """Start a view over its change topics; returns the running query and the view's state.

    ``tables`` names captured tables of the catalog, or maps table names to declared sources.
    ``trigger`` holds arguments of ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "10 seconds"}``. By default a view keeps running and takes input as it
    comes. ``work_dir`` holds the checkpoint, state, published messages and quarantine; starting
    again with the same folder resumes where the last run stopped. With ``at_start`` the step runs
    once before any input, for views with a result over empty tables.
    """
    sources = tables if isinstance(tables, dict) else {t: t for t in tables}
    connections = load_table(spark, data_dir, "connections")
    topics = connections.select("env_id", "db_name")
    stream = records if records is not None else stream_records(spark, data_dir,
                                                                max_files_per_trigger=max_files_per_trigger)
    of_table = {t: F.col("topic").endswith("." + t) for t in sources}
    stream = stream.where(reduce(or_, of_table.values(), F.lit(False)))
    state = VersionedState(spark, f"{work_dir}/state")

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.drop_outdated(batch_id)
        # positions that earlier batches read are copies, however late they come
        fresh = unseen(state, batch_id, batch)
        # Decode once per batch and keep the narrow result as this batch's input table.
        events = {}
        for t, source in sources.items():
            ev = decode(route(fresh.where(of_table[t]), connections), t, source=source)
            if strict:
                ev = fail_on_invalid(ev)
            ev = decoded_table(ev, f"{state.path('decoded_' + t)}/v={batch_id}")
            write_quarantine(rejects(ev).withColumn("batch_id", F.lit(batch_id)),
                             f"{work_dir}/quarantine/batch={batch_id}/table={t}", mode="overwrite")
            events[t] = valid_events(ev)
        msgs = step(state, batch_id, events, topics)
        out = f"{work_dir}/out/batch={batch_id}"
        (msgs.withColumn("batch_id", F.lit(batch_id).cast("long")).repartitionByRange("topic", "env_id", "seq")
         .sortWithinPartitions("topic", "env_id", "seq").write.mode("overwrite").parquet(out))
        if kafka_servers is not None:
            # one task sends all messages of a key, so a removal never comes after what replaces the row
            publish_results(spark.read.parquet(out).repartition("topic", "env_id").sortWithinPartitions("topic", "env_id", "seq"),
                            kafka_servers=kafka_servers)
        remember(state, batch_id, batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply(batch, batch_id)

    if at_start and not path_exists(spark, f"{work_dir}/out"):
        apply(spark.createDataFrame([], TOPIC_RECORD_SCHEMA), START)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start(), state


def run_view(spark: SparkSession, data_dir: str, tables: list[str] | dict[str, Source], step: Step, work_dir: str,
             at_start: bool = False, **options) -> VersionedState:
    """Run a view until the input that is there is consumed; ``options`` are those of ``start_view``.

    The step over no input, which ``at_start`` asks for, is only run if there is none.
    """
    query, state = start_view(spark, data_dir, tables, step, work_dir, trigger={"availableNow": True}, **options)
    query.awaitTermination()
    if at_start and not path_exists(spark, f"{work_dir}/out"):
        query, state = start_view(spark, data_dir, tables, step, work_dir, trigger={"availableNow": True}, at_start=True, **options)
        query.awaitTermination()
    return state


def published(spark: SparkSession, work_dir: str) -> DataFrame:
    """All result messages a view published, in batch order within each topic."""
    return spark.read.schema(MESSAGES).parquet(f"{work_dir}/out")


def inventory_total_view(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Run the stock-total view over its change topics and return its final totals."""
    work_dir = work_dir or fresh_dir(spark, "inventory-total")
    state = run_view(spark, data_dir, ["products_on_hand"], stock_total_step, work_dir, strict=strict)
    return stock_totals_state(state)


def top_customer_view(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Run the top-customer view over customers and orders and return its final leaders."""
    work_dir = work_dir or fresh_dir(spark, "top-customer")
    state = run_view(spark, data_dir, ["customers", "orders"], top_customer_step, work_dir, strict=strict)
    return top_customers_state(state)


# ---- changes after each interval ---------------------------------------------------------

def interval_spans(state: VersionedState, batch_id: int, events: dict[str, DataFrame], sources: dict[str, Source],
                   part: dict[str, Column], hours: int | None) -> tuple[dict[str, DataFrame], DataFrame, int]:
    """Spans of the source rows in all parts that a batch touches, by interval of ``hours`` of append time.

    Returns them by table, then the ``env_id``, ``table`` and ``_b`` that have messages, and the number that
    ``_b`` 0 stands for. Without ``hours`` the whole batch is one interval. State then holds the rows as the
    batch leaves them.
    """
    signed = {}
    for t, ev in events.items():
        rows = expand(ev.withColumnRenamed("change_time", "event_time"), column_names(sources[t]), ["env_id", "timestamp", "event_time"])
        number = F.floor(F.unix_micros("timestamp") / (hours * HOUR_US)) if hours else F.lit(0)
        signed[t] = state.write(f"signed_{t}", batch_id, rows.withColumns({"_b": number.cast("long"), PART: part[t]}).drop("timestamp"))
    points = reduce(DataFrame.unionByName, [s.select("env_id", F.lit(t).alias("table"), "_b", PART).distinct() for t, s in signed.items()])
    points = state.write("points", batch_id, points)
    parts = touched_parts(points)
    first = points.agg(F.min("_b")).first()[0] or 0
    spans = {}
    for t, rows in signed.items():
        columns = column_names(sources[t])
        schema = T.StructType([T.StructField("env_id", T.StringType()), *row_schema(sources[t]).fields,
                               T.StructField("event_time", T.TimestampType()), T.StructField(W, T.LongType())])
        before = state.read_parts(f"rows_{t}", batch_id, schema, parts).withColumn("_b", F.lit(BASE).cast("long"))
        # a row below zero has no insertion yet to take its time from
        steps = before.unionByName(rows.drop(PART).withColumn("_b", F.col("_b") - first))
        spans[t] = state.write(f"spans_{t}", batch_id, row_spans(steps, ["env_id", *columns], "event_time"))
        now = spans[t].where(F.col("_until").isNull() & (F.col(W) != 0)).select(*schema.names)
        state.write_parts(f"rows_{t}", batch_id, now.withColumn(PART, part[t]), parts)
    return spans, points.select("env_id", "table", (F.col("_b") - first).alias("_b")).distinct(), first


def interval_start(first: int, hours: int) -> Column:
    return F.timestamp_micros((F.col("_b") + first) * (hours * HOUR_US)).alias("batch_start")


def interval_changes(state: VersionedState, batch_id: int, changes: DataFrame, first: int, hours: int, name: str, topics: DataFrame) -> DataFrame:
    """Keep a batch's signed changes of result rows for ``published_changes``, and return their messages."""
    row = [c for c in changes.columns if c not in ("env_id", "_b", W)]
    found = state.write("changes", batch_id, changes.where(F.col("_b") > BASE).select(
        "env_id", interval_start(first, hours), *row, F.col(W).cast("long")), keep=True)
    return result_row_messages(found.join(topics, "env_id").select(
        F.concat_ws(".", "env_id", "db_name", F.lit(name)).alias("topic"), "env_id", "batch_start",
        F.to_json(F.struct(*row), {"ignoreNullFields": "false"}).alias("result"), W))


def changes_step(changes: Callable[[dict[str, DataFrame]], DataFrame], keys: dict[str, str], name: str,
                 sources: dict[str, Source] | None = None, hours: int = 6) -> Step:
    """A batch step that publishes what ``changes`` gives for the touched source rows, interval by interval.

    ``keys`` names, by table, the column whose rows the view brings together, or ``env_id``.
    """
    def step(state: VersionedState, batch_id: int, events: dict, topics: DataFrame) -> DataFrame:
        declared = {t: (sources or {}).get(t, t) for t in events}
        part = {t: part_of("env_id") if k == "env_id" else part_of("env_id", F.col(k).cast("long")) for t, k in keys.items()}
        spans, _, first = interval_spans(state, batch_id, events, declared, part, hours)
        return interval_changes(state, batch_id, changes(spans), first, hours, name, topics)

    return step


def published_changes(state: VersionedState, schema: str) -> DataFrame:
    """All changes that a ``changes_step`` published, as rows with ``op``.

    An interval that came in several batches gives what has changed at its end.
    """
    stored = T.StructType.fromDDL(f"env_id string, batch_start timestamp, {schema}, {W} long")
    rows = state.read_all_before("changes", None, stored)
    net = rows.groupBy(*[c for c in stored.names if c != W]).agg(F.sum(W).alias(W)).where(F.col(W) != 0)
    signed = net.select("env_id", "batch_start", F.when(F.col(W) < 0, "d").otherwise("c").alias("op"),
                        *[c for c in stored.names if c not in ("env_id", "batch_start")])
    return repeat_rows(signed, F.abs(W)).drop(W)


# ---- declared SQL views ----------------------------------------------------------------

RESULTS = T.StructType([T.StructField("view_id", T.LongType()), T.StructField("topic", T.StringType()),
                        T.StructField("env_id", T.StringType()), T.StructField("result", T.StringType()),
                        T.StructField("n", T.LongType())])
VIEW_CHANGES = T.StructType([*RESULTS.fields[:4], T.StructField("batch_start", T.TimestampType()), T.StructField(W, T.LongType())])


def result_row_messages(net: DataFrame) -> DataFrame:
    """d/c messages from net result changes (rows as JSON objects, ``w`` signed copies), in order of ``batch_start``."""
    created = F.col(W) > 0
    order = F.coalesce(F.unix_micros("batch_start"), F.lit(0)) * 2 + created.cast("long")
    value = F.when(created, F.concat(F.lit('{"before":null,"after":'), F.col("result"), F.lit(',"op":"c"}'))) \
             .otherwise(F.concat(F.lit('{"before":'), F.col("result"), F.lit(',"after":null,"op":"d"}')))
    return repeat_rows(net, F.abs(F.col(W))).select("topic", "env_id", order.alias("seq"), F.when(created, "c").otherwise("d").alias("op"),
                                                    value.alias("value"))


def sql_views_step(specs: list, sources: dict[str, Source] | None = None, hours: int | None = None) -> Step:
    """A batch step maintaining every declared view by recompute and diff.

    A view is evaluated over its environment's rows once for each interval of ``hours`` in which one of
    its source tables has messages; without ``hours`` a batch is one interval, and a view that has no result
    yet is evaluated too. Views with the same query share one plan. ``sources`` declares tables that are not
    in the catalog.
    """
    groups = view_groups(specs)
    topic_of = {s["view_id"]: s["sink_table"] for s in specs}

    def step(state: VersionedState, batch_id: int, events: dict, topics: DataFrame) -> DataFrame:
        spark = state.spark
        declared = {t: (sources or {}).get(t, t) for t in events}
        spans, points, first = interval_spans(state, batch_id, events, declared, {t: part_of("env_id") for t in events}, hours)
        reads = spark.createDataFrame([(s["view_id"], s["env_id"], t) for s in specs for t in s["source_tables"]],
                                      "view_id long, env_id string, table string")
        due = reads.join(points, ["env_id", "table"]).select("view_id", "env_id", "_b")
        if hours is None:
            new = [v for v in topic_of if v not in state.parts("results", batch_id)]
            due = due.unionByName(reads.where(F.col("view_id").isin(new)).select("view_id", "env_id", F.lit(0).cast("long").alias("_b")))
        due = state.write("due", batch_id, due.distinct().withColumn(AT, F.concat_ws(" ", "_b", "env_id")))
        touched = [r[0] for r in due.select("view_id").distinct().collect()]
        if not touched:
            return spark.createDataFrame([], MESSAGES).drop("batch_id")
        found = []
        for group in groups:
            mine = due.where(F.col("view_id").isin([s["view_id"] for s in group]))
            moments = mine.select("env_id", F.col("_b").alias("_moment"), AT).distinct()
            query, tables = group[0]["query_sql"], {}
            for t in group[0]["source_tables"]:
                held = join_small(spans[t], moments, "env_id").where(
                    (F.col(W) > 0) & (F.col("_b") <= F.col("_moment")) & (F.col("_until").isNull() | (F.col("_moment") < F.col("_until"))))
                tables[t] = repeat_rows(held.select(AT, *visible_columns(query, declared[t]), W), F.col(W)).drop(W)
            found.append(results_at(spark, query, tables, mine, group[0]["sink_columns"]))
        sinks = spark.createDataFrame(list(topic_of.items()), "view_id long, sink string").join(reads.select("view_id", "env_id").distinct(), "view_id")
        sinks = sinks.join(topics, "env_id").select("view_id", F.concat_ws(".", "env_id", "db_name", "sink").alias("topic"))
        fresh = state.write("evaluated", batch_id, reduce(DataFrame.unionByName, found).groupBy("view_id", "env_id", "_b", "result")
                            .agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(sinks), "view_id"))
        old = state.read_parts("results", batch_id, RESULTS, touched).withColumn("_b", F.lit(BASE).cast("long"))
        moments = due.select("view_id", "_b").distinct()
        moments = moments.unionByName(moments.select("view_id", F.lit(BASE).cast("long").alias("_b")).distinct())
        changes = changes_between(old.unionByName(fresh), moments, ["view_id"], ["topic", "env_id", "result"], F.col("n")).where(F.col("_b") > BASE)
        last = moments.groupBy("view_id").agg(F.max("_b").alias("_b"))
        state.write_parts("results", batch_id, fresh.join(last, ["view_id", "_b"]).select(*RESULTS.names, F.col("view_id").alias(PART)), touched)
        start = interval_start(first, hours) if hours else F.lit(None).cast("timestamp").alias("batch_start")
        return result_row_messages(state.write("changes", batch_id, changes.select("view_id", "topic", "env_id", "result", start, W), keep=True))

    return step


def run_sql_views(spark: SparkSession, data_dir: str, work_dir: str, hours: int | None = None, **options) -> VersionedState:
    """Run every declared view over its change topics; refused views are reported before the stream starts."""
    ok = accepted_views(spark, data_dir)
    tables = sorted({t for s in ok for t in s["source_tables"]})
    return run_view(spark, data_dir, tables, sql_views_step(ok, hours=hours), work_dir, at_start=hours is None, **options)


def sql_views_live(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Run every declared view over its change topics and return their final results.

    Views whose query does not analyse or does not fit its sink are refused before
    the stream starts.
    """
    state = run_sql_views(spark, data_dir, work_dir or fresh_dir(spark, "sql-views"), strict=strict)
    res = state.read_parts("results", None, RESULTS)
    return repeat_rows(res.select("view_id", "result", "n"), F.col("n")).drop("n")


def sql_view_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None, hours: int = 6) -> DataFrame:
    """Every change of each declared view's result, when the log arrives in intervals of append time.

    One run evaluates a view at all intervals that touch it, whether they come in one batch or many.
    """
    state = run_sql_views(spark, data_dir, work_dir or fresh_dir(spark, "sql-view-changes"), hours)
    net = (state.read_all_before("changes", None, VIEW_CHANGES).groupBy("view_id", "batch_start", "result")
           .agg(F.sum(W).alias(W)).where(F.col(W) != 0))
    return repeat_rows(net, F.abs(F.col(W))).select("view_id", "batch_start", F.when(F.col(W) < 0, "d").otherwise("c").alias("op"), "result")


# ---- views kept up interval by interval ------------------------------------------------------

def _changes(spark: SparkSession, data_dir: str, name: str, changes, keys: dict[str, str], schema: str, work_dir: str | None,
             sources: dict[str, Source] | None = None, **options) -> DataFrame:
    tables = {t: (sources or {}).get(t, t) for t in keys}
    state = run_view(spark, data_dir, tables, changes_step(changes, keys, name, sources),
                     work_dir or fresh_dir(spark, name.replace("_", "-")), **options)
    return published_changes(state, schema)


def stock_ranges_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Changes of each environment's smallest and largest stock quantity, per six hours of append time."""
    return _changes(spark, data_dir, "stock_range", view_changes.stock_range_changes, {"products_on_hand": "env_id"},
                    "min_quantity int, max_quantity int", work_dir, **options)


def product_leaders_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Changes among each product's three biggest purchasers, per six hours of append time."""
    return _changes(spark, data_dir, "product_leaders", view_changes.product_leader_changes, {"orders": "product_id"},
                    "product_id long, rank int, purchaser int, units long", work_dir, **options)


def customer_orders_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Changes of the list of all customers and orders, matched or not, per six hours of append time."""
    return _changes(spark, data_dir, "customer_orders", view_changes.customer_order_changes, {"customers": "id", "orders": "purchaser"},
                    "id int, email string, order_number long, quantity long", work_dir, **options)


def sales_to_date_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Changes of each environment's running total of ordered units by order date, per six hours of append time."""
    dated = {"orders": [("order_number", "BIGINT"), ("order_date", "DATE"), ("purchaser", "INT"), ("quantity", "BIGINT"), ("product_id", "BIGINT")]}
    return _changes(spark, data_dir, "sales_to_date", view_changes.sales_to_date_changes, {"orders": "env_id"},
                    "order_date date, units_to_date long", work_dir, dated, **options)
