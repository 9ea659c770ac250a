"""Results as they stood after each batch, without running a job for each batch.

Every quantity is a step function of the batch number ``_b``. A *span* is a row with the batches
``_b`` up to, not including, ``_until`` in which it held (null: it still does). What held before the
batches at hand enters at ``BASE``. Work follows the number of changes, not batches times rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.changelog import W
from rowtide.operators.ordered import last_value_through
from rowtide.session import join_small

# Batch number of everything from before the batches at hand; theirs are 0 or more.
BASE = -1


def row_spans(signed: DataFrame, keys: Sequence[str], latest: str | None = None) -> DataFrame:
    """Net weight ``w`` of each distinct row (``keys``) over time, from signed rows with their batch.

    ``latest`` names a column whose greatest value so far is kept, over insertions only.
    """
    kept = [F.max(F.when(F.col(W) > 0, F.col(latest))).alias(latest)] if latest else []
    order = Window.partitionBy(*keys).orderBy("_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (signed.groupBy(*keys, "_b").agg(F.sum(W).alias(W), *kept)
            .withColumns({W: F.sum(W).over(so_far), "_until": F.lead("_b").over(order),
                          **({latest: F.max(latest).over(so_far)} if latest else {})}))


def copy_changes(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Changes ``d`` of the number of copies of each ``columns`` value, from spans of whole rows; a row below zero counts as none."""
    n = F.greatest(F.col(W), F.lit(0))
    ends = F.array(F.struct(F.col("_b").alias("_b"), n.alias("d")), F.struct(F.col("_until").alias("_b"), (-n).alias("d")))
    return (spans.where(n > 0).select(*columns, F.explode(ends).alias("_e")).where(F.col("_e._b").isNotNull())
            .select(*columns, "_e.*").groupBy(*columns, "_b").agg(F.sum("d").alias("d")).where(F.col("d") != 0))


def running_totals(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Spans of the totals of ``values`` per ``keys``, from their changes (at most one row per key and batch)."""
    order = Window.partitionBy(*keys).orderBy("_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*keys, "_b", *[F.sum(F.coalesce(v, F.lit(0))).over(so_far).alias(v) for v in values],
                          F.lead("_b").over(order).alias("_until"))


def row_maxima(steps: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Spans of the greatest ``values`` so far per ``keys``, nulls left out."""
    order = Window.partitionBy(*keys).orderBy("_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (steps.groupBy(*keys, "_b").agg(*[F.max(v).alias(v) for v in values])
            .select(*keys, "_b", *[F.max(v).over(so_far).alias(v) for v in values], F.lead("_b").over(order).alias("_until")))


def _blocks_of_span(start: Column, end: Column, levels: int) -> Column:
    """Blocks of 1, 2, 4... batches, aligned to their size, that make up a span; at most two of each size."""
    blocks = []
    for k in range(levels + 1):
        first, last = F.shiftright(start + ((1 << k) - 1), k), F.shiftright(end, k)
        some = first < last
        blocks += [F.when(some & (first % 2 == 1), first * 64 + k), F.when(some & (last % 2 == 1), (last - 1) * 64 + k)]
    return F.array_compact(F.array(*blocks))


def _blocks_around(batch: Column, levels: int) -> Column:
    """The blocks of every size that hold a batch."""
    return F.array(*[F.shiftright((batch - BASE).cast("long"), k) * 64 + k for k in range(levels + 1)])


def best_at(spans: DataFrame, points: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` spans of each group by ``order`` at each point (``group`` and ``_b``), with their ``rank``.

    A span is entered into a few blocks of batches, and only the best of each block are kept. A point
    looks at the blocks around it, so a span that lasts long costs little more than a short one.
    """
    last = points.agg(F.max("_b")).first()[0]
    levels = ((last if last is not None else BASE) - BASE + 1).bit_length()
    start = (F.col("_b") - BASE).cast("long")
    end = F.coalesce(F.col("_until") - BASE, F.lit(1 << levels)).cast("long")

    def first(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)

    entered = first(spans.withColumn("_block", F.explode(_blocks_of_span(start, end, levels))).drop("_b", "_until"), [*group, "_block"])
    looked = points.select(*group, "_b", F.explode(_blocks_around(F.col("_b"), levels)).alias("_block"))
    return first(looked.join(entered.drop("rank"), [*group, "_block"]).drop("_block"), [*group, "_b"])


def changes_between(results: DataFrame, points: DataFrame, group: Sequence[str], row: Sequence[str],
                    copies: Column | None = None) -> DataFrame:
    """Signed changes of each group's result rows from one of its points to the next.

    ``results`` holds each point's whole result, ``points`` all points, also those without a result. The
    first point of a group counts as a change from nothing. ``copies`` tells how often a row is there.
    """
    n = F.lit(1) if copies is None else copies
    following = points.select(*group, "_b", F.lead("_b").over(Window.partitionBy(*group).orderBy("_b")).alias("_next"))
    ends = F.array(F.struct(F.col("_b").alias("_b"), n.alias(W)), F.struct(F.col("_next").alias("_b"), (-n).alias(W)))
    return (results.join(following, [*group, "_b"]).select(*group, *row, F.explode(ends).alias("_e"))
            .where(F.col("_e._b").isNotNull()).select(*group, *row, "_e.*")
            .groupBy(*group, "_b", *row).agg(F.sum(W).alias(W)).where(F.col(W) != 0))


def latest_facts(probes: DataFrame, facts: DataFrame, group: Sequence[str], time: str, bucket: Column,
                 store: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Spans in which each fact was the latest one known at a probe's ``time``; ``fact`` is null while none is.

    ``_b`` is the batch that brought a probe or a fact. ``fact`` is a struct that facts are ordered by, with
    ``_b`` in it. What is known in the end comes first. Where that fact came after its probe, the next round
    looks for what was known before, so rounds follow the corrections of one probe. ``store`` keeps a round's table.
    """
    def known(asked: DataFrame, entered: DataFrame, keys: Sequence[str]) -> DataFrame:
        shared = [*keys, time]
        both = asked.select(*shared, F.lit(1).alias("_side"), F.struct(*probes.columns, "_until").alias("_probe")).unionByName(
            entered.select(*shared, F.lit(0).alias("_side"), "fact"), allowMissingColumns=True)
        found = last_value_through(both, keys, [time, "_side", "fact"], "fact", bucket, "_known").where(F.col("_side") == 1)
        return found.select("_probe.*", F.col("_known").alias("fact"))

    asked, rounds = probes.withColumn("_until", F.lit(None).cast("long")), []
    while True:
        if not rounds:
            found = known(asked, facts, group)
        else:
            levels = (asked.agg(F.max("_until")).first()[0] - BASE).bit_length()
            near = join_small(facts, asked.select(*group).distinct(), group, "left_semi").where(F.col("_b") - BASE < 1 << levels)
            blocks = _blocks_of_span(F.lit(0).cast("long"), F.col("_until") - BASE, levels)
            found = known(asked.withColumn("_block", F.explode(blocks)), near.withColumn("_block", F.explode(_blocks_around(F.col("_b"), levels))),
                          [*group, "_block"]).groupBy(*probes.columns, "_until").agg(F.max("fact").alias("fact"))
        rounds.append(store(f"facts_{len(rounds)}", found))
        asked = rounds[-1].where(F.col("fact._b") > F.col("_b")).withColumn("_until", F.col("fact._b")).drop("fact")
        if asked.isEmpty():
            return reduce(DataFrame.unionByName, rounds).withColumn("_b", F.greatest("_b", "fact._b"))


def _with_run(pieces: DataFrame, group: Sequence[str], gap: Column, name: str) -> DataFrame:
    """Adds the start of the run that a piece belongs to; a run ends where more than ``gap`` lies before the next piece."""
    order = Window.partitionBy(*group).orderBy("start")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start") > reach + gap), F.col("start"))
    return pieces.withColumn(name, opens).withColumn(name, F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def joined_pieces(spans: DataFrame, group: Sequence[str], gap: Column) -> DataFrame:
    """Pieces (``start``, ``last``, count ``n``) joined where at most ``gap`` lies between those that held together, as spans again.

    Pieces that are apart from all others at all times are joined on their own, so a change costs work only near it.
    """
    near = [*group, "_near"]
    placed = _with_run(spans.select(*group, "start", "last", "n", "_b", "_until"), group, gap, "_near")
    points = placed.select(*near, F.explode(F.array("_b", "_until")).alias("_at")).where(F.col("_at").isNotNull()).distinct()
    points = points.withColumn("_next", F.lead("_at").over(Window.partitionBy(*near).orderBy("_at")))
    held = placed.join(points, near).where((F.col("_b") <= F.col("_at")) & (F.col("_until").isNull() | (F.col("_at") < F.col("_until"))))
    return (_with_run(held, [*near, "_at"], gap, "_run").groupBy(*near, "_at", "_next", "_run")
            .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
            .select(*group, F.col("_run").alias("start"), "last", "n", F.col("_at").alias("_b"), F.col("_next").alias("_until")))
