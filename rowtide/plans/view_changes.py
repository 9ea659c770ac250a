"""What views publish after each batch: changes of results, from the spans of their source rows.

Each function takes, by table, spans of the rows that the batches touch or may meet (``env_id``, the
table's columns, ``_b``, ``_until`` and net weight ``w``), and returns signed result rows with the batch in
which they change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.changelog import W
from rowtide.operators.ordered import bucket_of
from rowtide.operators.timelines import (BASE, best_at, changes_between, copy_changes, joined_pieces, latest_facts,
                                          row_maxima, running_totals)
from rowtide.plans.changelogs import HOUR_US, KEY_SCAN_BUCKET_US

Spans = dict[str, DataFrame]


def stock_range_changes(spans: Spans) -> DataFrame:
    """Changes of each environment's least and greatest stock quantity."""
    counts = copy_changes(spans["products_on_hand"], ["env_id", "quantity"])
    held = running_totals(counts, ["env_id", "quantity"], ["d"]).where(F.col("d") > 0)
    points = counts.select("env_id", "_b").distinct()
    rows = running_totals(counts.groupBy("env_id", "_b").agg(F.sum("d").alias("d")), ["env_id"], ["d"]).where(F.col("d") > 0)
    q = F.col("quantity")
    least, greatest = (best_at(held, points, ["env_id"], [order]).select("env_id", "_b", q.alias(name))
                       for order, name in ((q.asc_nulls_last(), "min_quantity"), (q.desc_nulls_last(), "max_quantity")))
    ranges = rows.select("env_id", "_b").join(least, ["env_id", "_b"]).join(greatest, ["env_id", "_b"])
    return changes_between(ranges, points, ["env_id"], ["min_quantity", "max_quantity"])


def product_leader_changes(spans: Spans, leaders: int = 3) -> DataFrame:
    """Changes among each product's biggest purchasers by units ordered."""
    key = ["env_id", "product_id", "purchaser"]
    known = spans["orders"].where(F.col("product_id").isNotNull() & F.col("purchaser").isNotNull())
    copies = copy_changes(known, [*key, "quantity"])
    sums = copies.groupBy(*key, "_b").agg(F.sum("d").alias("rows"), F.sum(F.col("quantity") * F.col("d")).alias("units"),
                                          F.sum(F.when(F.col("quantity").isNotNull(), F.col("d"))).alias("counted"))
    totals = running_totals(sums, key, ["rows", "units", "counted"]).where(F.col("rows") > 0).select(
        *key, "_b", "_until", F.when(F.col("counted") > 0, F.col("units")).alias("units"))
    points = sums.select("env_id", "product_id", "_b").distinct()
    best = best_at(totals, points, ["env_id", "product_id"], [F.col("units").desc_nulls_last(), F.col("purchaser")], leaders)
    return changes_between(best, points, ["env_id", "product_id"], ["rank", "purchaser", "units"])


def customer_order_changes(spans: Spans) -> DataFrame:
    """Changes of the full outer join of customers and orders.

    The copies of a pair are those of its customer times those of its order. A row without a match stands
    alone: it leaves when the other side's first row with its key comes, and returns after the last.
    """
    customers = copy_changes(spans["customers"], ["env_id", "id", "email"])
    orders = copy_changes(spans["orders"], ["env_id", "purchaser", "order_number", "quantity"])
    row = {"id": "int", "email": "string", "order_number": "long", "quantity": "long"}

    def padded(df: DataFrame, weight) -> DataFrame:
        return df.select("env_id", "_b", weight.alias(W), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in row.items()])

    def first_and_last(rows: DataFrame, key: str) -> DataFrame:
        """-1 when a key gets its first row, 1 when it loses its last."""
        counts = rows.where(F.col(key).isNotNull()).groupBy("env_id", F.col(key).alias("_key"), "_b").agg(F.sum("d").alias("n"))
        after = running_totals(counts, ["env_id", "_key"], ["n"])
        none = (F.col("n") == 0).cast("long")
        before = F.lag(none, 1, 1).over(Window.partitionBy("env_id", "_key").orderBy("_b"))
        return after.select("env_id", "_key", F.col("_b").alias("_b2"), (none - before).alias("d2")).where(F.col("d2") != 0)

    def met(left: DataFrame, key: str, right: DataFrame) -> DataFrame:
        return (left.withColumn("_key", F.col(key)).join(right, ["env_id", "_key"])
                .withColumn("_b", F.greatest("_b", "_b2")))

    pairs = met(customers, "id", orders.select("env_id", F.col("purchaser").alias("_key"), "order_number", "quantity",
                                               F.col("_b").alias("_b2"), F.col("d").alias("d2")))
    parts = [padded(pairs, F.col("d") * F.col("d2")), padded(customers, F.col("d")), padded(orders, F.col("d")),
             padded(met(customers, "id", first_and_last(orders, "purchaser")), F.col("d") * F.col("d2")),
             padded(met(orders, "purchaser", first_and_last(customers, "id")), F.col("d") * F.col("d2"))]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes.groupBy("env_id", "_b", *row).agg(F.sum(W).alias(W)).where(F.col(W) != 0)


def sales_to_date_changes(spans: Spans) -> DataFrame:
    """Changes of the running total of ordered units by order date.

    A batch changes no total before the earliest date that it touches, so only later dates are looked at.
    """
    copies = copy_changes(spans["orders"].where(F.col("order_date").isNotNull()), ["env_id", "order_date", "quantity"])
    sums = copies.groupBy("env_id", "order_date", "_b").agg(
        F.sum("d").alias("rows"), F.sum(F.col("quantity") * F.col("d")).alias("units"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("d"))).alias("counted"))
    since = sums.groupBy("env_id", "_b").agg(F.min("order_date").alias("_since"))
    cells = (sums.select("env_id", "order_date").distinct().join(since, "env_id").where(F.col("order_date") >= F.col("_since"))
             .join(sums, ["env_id", "order_date", "_b"], "left").fillna(0, ["rows", "units", "counted"]))
    dates = Window.partitionBy("env_id", "_b").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumns({c: F.sum(c).over(dates) for c in ("units", "counted")})
    totals = running_totals(cells, ["env_id", "order_date"], ["rows", "units", "counted"])
    row = F.when(F.col("rows") > 0, F.struct(F.when(F.col("counted") > 0, F.col("units")).alias("units_to_date")))
    before = F.lag("row").over(Window.partitionBy("env_id", "order_date").orderBy("_b"))
    ends = F.array(F.struct(F.lit(-1).alias(W), F.col("before").alias("row")), F.struct(F.lit(1).alias(W), F.col("row").alias("row")))
    return (totals.withColumn("row", row).withColumn("before", before).where(~F.col("row").eqNullSafe(F.col("before")))
            .select("env_id", "order_date", "_b", F.explode(ends).alias("_e")).where(F.col("_e.row").isNotNull())
            .select("env_id", "_b", "order_date", "_e.row.units_to_date", F.col(f"_e.{W}").cast("long").alias(W)))


def order_email_changes(orders: DataFrame, versions: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Changes of the customer email valid at each order change's time.

    Takes messages, not spans, with the batch ``_b`` that brought them. ``store`` keeps intermediate tables.
    """
    fact = F.struct("change_time", "partition", "offset", "_b", "email", "live").alias("fact")
    known = latest_facts(orders.withColumn("_key", F.col("purchaser").cast("long")),
                         versions.select("env_id", F.col("id").alias("_key"), "change_time", "_b", fact), ["env_id", "_key"], "change_time",
                         bucket_of("change_time", KEY_SCAN_BUCKET_US, "timestamp"), store)
    matched = F.coalesce("fact.live", F.lit(False))
    rows = known.withColumns({"matched": matched, "email": F.when(matched, F.col("fact.email")), W: F.lit(1)})
    return copy_changes(rows, ["env_id", "partition", "offset", "order_number", "purchaser", "email", "matched"]).withColumnRenamed("d", W)


def counted_order_moves(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each order's latest state, and changes ``d`` of the number of orders per purchaser and time ``t``.

    ``changes`` has the ``last`` change of an order and the time it was ``created``, by the batch ``_b`` that
    brought them. An order without a purchaser or a creation counts nowhere.
    """
    spans = row_maxima(changes, ["env_id", "order_number"], ["last", "created"])
    counted = spans.where(F.col("last.purchaser").isNotNull() & F.col("created").isNotNull()).select(
        "env_id", "last.purchaser", F.col("created").alias("t"), "_b", "_until", F.lit(1).alias(W))
    latest = spans.where(F.col("_until").isNull()).drop("_b", "_until")
    return latest, copy_changes(counted, ["env_id", "purchaser", "t"]).where(F.col("_b") > BASE)


def session_changes(times: DataFrame, gap_minutes: int) -> DataFrame:
    """Changes of buying sessions, from spans of the number ``d`` of orders per purchaser and time ``t``.

    Orders are joined within each hour first, so a purchaser with very many orders is spread over tasks.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    orders = times.where(F.col("d") > 0).select("env_id", "purchaser", bucket_of("t", HOUR_US, "timestamp").alias("_hour"),
                                                F.col("t").alias("start"), F.col("t").alias("last"), F.col("d").alias("n"), "_b", "_until")
    sessions = joined_pieces(joined_pieces(orders, ["env_id", "purchaser", "_hour"], gap), ["env_id", "purchaser"], gap)
    rows = sessions.select("env_id", "purchaser", F.col("start").alias("session_start"), (F.col("last") + gap).alias("session_end"),
                           F.col("n").alias("orders"), "_b", "_until", F.lit(1).alias(W))
    return copy_changes(rows, ["env_id", "purchaser", "session_start", "session_end", "orders"]).withColumnRenamed("d", W)
