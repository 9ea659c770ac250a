"""Decoded change events of captured tables.

``decode`` turns routed records of one table into typed events with a
``reason`` column (null for valid messages). ``valid_changes`` is the
input most views read: valid messages of included topics, one row per
message position, tombstones skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import POSITION, PRIMARY_KEYS, TABLES, Source
from rowtide.functions import envelope as E
from rowtide.session import load_table
from rowtide.sources.topics import distinct_positions, read_records, route

# Column with the text that a topic's messages begin with, up to their payload.
OPENING = "_opening"
EVENT_META = ["env_id", "db_name", "table_name", "topic", "partition", "offset", "timestamp"]


def routed_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Records of included topics, tagged with environment, database and table."""
    records = read_records(spark, data_dir, table=table)
    routed = route(records, load_table(spark, data_dir, "connections"))
    if table is not None:
        routed = routed.where(F.col("table_name") == table)
    return routed


def change_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """``routed_records`` with the opening of each topic's first message, for ``decode`` and ``decode_any``.

    Most of a message is its schema, which a connector repeats until the table is altered. Messages that begin
    like the topic's first one need no parse of it; the others are parsed whole.
    """
    records = read_records(spark, data_dir, table=table)
    first = records.groupBy("topic").agg(F.min("offset").alias("offset")).collect()
    # few pages of the stored table hold these offsets
    samples = (records.where(F.col("offset").isin(sorted({r["offset"] for r in first})))
               .join(F.broadcast(spark.createDataFrame(first, "topic string, offset long")), ["topic", "offset"])
               .where(F.col("value").isNotNull()).select("topic", "value").collect())
    openings = {r["topic"]: E.schema_opening(bytes(r["value"])) for r in samples}
    known = spark.createDataFrame(list(openings.items()), f"topic string, {OPENING} binary")
    return routed_records(spark, data_dir, table).join(F.broadcast(known), "topic", "left")


def _message_body(routed: DataFrame) -> DataFrame:
    """Add ``_body``, the value without a schema that is known."""
    value = F.col("value")
    return routed.select("*", E.once(_body=E.without_schema(value, F.col(OPENING)) if OPENING in routed.columns else value))


def decode(routed: DataFrame, table: str, columns: list[str] | None = None,
           extras: dict | None = None, source: Source | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Typed events of ``table``: op, before, after, change_time, pk and reason.

    ``source`` declares the table's columns in place of the catalog.
    Tombstones (null values) are kept with ``is_tombstone`` set and no reason.
    ``extras`` maps column names to functions of the parsed envelope, for
    undeclared fields a job needs (read from the same single parse).
    ``keep`` names the event columns a job needs; others are not read (all are if it is not given).

    The decoded columns replace the envelope within one generator. A projection would drop it, and
    as the planner takes a VARIANT to be large, it would then take the events to be few enough to broadcast.
    """
    extras = extras or {}
    source = source or table
    v, p = F.col("_v"), F.col("_plain")
    # told from the short body, so that the whole value need not be carried along
    tomb = F.col("_body").isNull()
    decoded = {"op": E.op_of(v), "before": E.typed_image(v, "before", source, columns),
               "after": E.typed_image(v, "after", source, columns), "change_time": E.change_time(v)}
    body = _message_body(routed)
    if extras or not E.readable_at_once(source):
        with_v = E.parse_once(body, "_body")
        reason = F.when(~tomb, E.reject_reason(v, source))
    else:
        timed = keep is None or "change_time" in keep
        with_v = E.parse_once(E.read_plain(body, "_body", source, "_plain", timed), "_body", needed=p.isNull())
        reason = F.when(~tomb & p.isNull(), E.reject_reason(v, source))
        at_once = {"op": p["op"], "before": E.plain_image(p, "before", source, columns),
                   "after": E.plain_image(p, "after", source, columns)}
        if timed:
            at_once["change_time"] = E.plain_change_time(p)
        decoded = {name: F.when(p.isNotNull(), at_once[name]).otherwise(column) for name, column in decoded.items() if name in at_once}
    decoded["pk"] = E.key_pk(table)
    return with_v.select(
        *[c for c in EVENT_META if c in routed.columns],
        "key", "value",
        tomb.alias("is_tombstone"),
        E.once(reason=reason,
               **{name: column for name, column in decoded.items() if keep is None or name in keep},
               **{name: fn(v) for name, fn in extras.items()}),
    )


def fail_on_invalid(events: DataFrame) -> DataFrame:
    """Strict mode: the first invalid message stops the job with its position and reason."""
    msg = F.concat(F.lit("invalid change message "), F.col("topic"), F.lit("/"),
                   F.col("partition").cast("string"), F.lit("@"),
                   F.col("offset").cast("string"), F.lit(": "), F.col("reason"))
    return events.where(F.when(F.col("reason").isNull(), F.lit(True))
                        .otherwise(F.raise_error(msg).cast("boolean")))


def valid_events(events: DataFrame, strict: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid, non-tombstone events, one per message position; ``columns`` limits what is kept beside it.

    Stored copies of a position are identical, so their decoded events are too;
    a plain distinct over the narrow decoded columns keeps one per position and
    runs as a hash aggregate with map-side combining.
    """
    if strict:
        events = fail_on_invalid(events)
    kept = events.where(~F.col("is_tombstone") & F.col("reason").isNull())
    if columns is not None:
        return kept.select(*POSITION, *[c for c in columns if c not in POSITION]).distinct()
    return kept.drop("key", "value", "reason", "is_tombstone").distinct()


def decoded_table(events: DataFrame, path: str) -> DataFrame:
    """Write decoded events once and read them back, so valid events and rejects
    both come from one parse. Raw bytes are kept only on rejected messages."""
    bad = F.col("reason").isNotNull()
    slim = events.withColumn("key", F.when(bad, F.col("key"))).withColumn("value", F.when(bad, F.col("value")))
    slim.write.mode("overwrite").parquet(path)
    return events.sparkSession.read.schema(slim.schema).parquet(path)


def rejects(events: DataFrame) -> DataFrame:
    """Invalid messages (tombstones excluded), one per position, with raw bytes and reason."""
    return distinct_positions(events.where(~F.col("is_tombstone") & F.col("reason").isNotNull()))


def valid_changes(spark: SparkSession, data_dir: str, table: str,
                  columns: list[str] | None = None, strict: bool = False,
                  extras: dict | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Valid change events of every included ``table`` topic, each position once.

    ``keep`` names the event columns wanted beside the position (all if it is not given).
    """
    routed = change_records(spark, data_dir, table)
    return valid_events(decode(routed, table, columns, extras, keep=keep), strict, keep)


def _image_pk(v, table: str):
    """Primary key from the row image: before for deletes, after otherwise."""
    pk = PRIMARY_KEYS[table]
    img = F.when(E.op_of(v) == "d", E.typed_image(v, "before", table, [pk])) \
           .otherwise(E.typed_image(v, "after", table, [pk]))
    return img[pk].cast("bigint")


def decode_any(routed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Events of all captured tables in one pass, images as JSON of the declared columns.

    Columns: position and routing columns, key, value, is_tombstone, reason,
    op, change_time, pk (record key), row_pk (row image key), before_json,
    after_json, before_fields, after_fields. ``columns`` limits those from op on.
    """
    v = F.col("_v")
    tname = F.col("table_name")

    def per_table(fn):
        expr = None
        for t in TABLES:
            expr = (F.when(tname == t, fn(t)) if expr is None
                    else expr.when(tname == t, fn(t)))
        return expr

    tomb = F.col("value").isNull()
    with_v = E.parse_once(_message_body(routed), "_body")
    decoded = {
        "op": lambda: E.op_of(v),
        "change_time": lambda: E.change_time(v),
        "pk": lambda: per_table(E.key_pk),
        "row_pk": lambda: per_table(lambda t: _image_pk(v, t)),
        "before_json": lambda: per_table(lambda t: E.image_json(v, "before", t)),
        "after_json": lambda: per_table(lambda t: E.image_json(v, "after", t)),
        "before_fields": lambda: E.image_field_names(v, "before"),
        "after_fields": lambda: E.image_field_names(v, "after"),
    }
    return with_v.select(
        *EVENT_META, "key", "value",
        tomb.alias("is_tombstone"),
        E.once(reason=F.when(~tomb, E.reason_of(v, per_table(lambda t: E.images_fit(v, t)))),
               **{name: column() for name, column in decoded.items() if columns is None or name in columns}),
    )


def json_images(routed: DataFrame, table: str) -> DataFrame:
    """Events of ``table`` with the columns of ``decode_any``, but for the field names, so that tables can be put together.

    Reading one table at a time needs the envelope only for messages that are not valid.
    """
    pk = F.when(F.col("op") == "d", F.col("before")[PRIMARY_KEYS[table]]).otherwise(F.col("after")[PRIMARY_KEYS[table]])
    images = [F.to_json(c, {"ignoreNullFields": "false"}).alias(f"{c}_json") for c in ("before", "after")]
    return decode(routed, table).select(*EVENT_META, "key", "value", "is_tombstone", "reason", "op", "change_time", "pk",
                                        pk.cast("bigint").alias("row_pk"), *images)


def keyless_rejected(events: DataFrame) -> DataFrame:
    """Events of ``json_images`` in which a valid change without a primary key is rejected as ``missing_key``."""
    keyless = ~F.col("is_tombstone") & F.col("row_pk").isNull()
    return events.withColumn("reason", F.coalesce("reason", F.when(keyless, F.lit("missing_key"))))


def valid_changes_any(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Position and ``columns`` (all if none are named) of all captured tables' valid events, one per position.

    All but the field names of images are read table by table, images as JSON only if they are wanted.
    """
    wanted = list(columns) or None
    if wanted and set(wanted) <= {*EVENT_META, "op", "change_time", "pk"}:
        return valid_events(reduce(DataFrame.unionByName, [
            decode(change_records(spark, data_dir, t), t, keep=wanted) for t in TABLES]), columns=wanted)
    if wanted and not {"before_fields", "after_fields"} & set(wanted):
        return valid_events(reduce(DataFrame.unionByName, [
            json_images(change_records(spark, data_dir, t), t) for t in TABLES]), columns=wanted)
    return valid_events(decode_any(change_records(spark, data_dir), wanted), columns=wanted)
