"""Ordered scans per group that stay balanced when one group is huge.

Per-key operations such as "the previous message of this row" or "the
largest change time seen so far in this partition" need rows in order
within a group. A plain window over the group puts the whole group into
one task, and a single hot key can hold a large share of all messages.

These helpers split every group into contiguous buckets of its leading
order column (fixed-width ranges of time or offset). The window runs per
(group, bucket); each bucket's boundary value is summarised by a small
aggregate, carried across buckets by a window over the summaries only, and
joined back to the first rows of each bucket. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _join_buckets(rows: DataFrame, carried: DataFrame, group: Sequence[str]) -> DataFrame:
    """Join each row with what was carried to its bucket; null group keys equal each other."""
    keys = [*group, BUCKET]
    other = carried.withColumnsRenamed({k: f"_carried_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_carried_{k}")) for k in keys])
    return rows.join(other, same, "left").drop(*[f"_carried_{k}" for k in keys])


def bucket_of(col: str, width: int, kind: str = "number") -> Column:
    """Bucket id of an order column: fixed-width ranges of a number, or of a
    timestamp measured in microseconds."""
    c = F.col(col)
    if kind == "timestamp":
        c = F.unix_micros(c)
    return F.floor(c / F.lit(width)).cast("bigint")


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Each row plus the ``carry`` columns of the row just before it in ``order`` within
    ``group`` (null for the first row). ``bucket`` must not decrease along ``order``.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    ordkey = F.struct(*[F.col(c).alias(c) for c in order])
    b = df.withColumn(BUCKET, bucket)
    w_in = Window.partitionBy(*group, BUCKET).orderBy(*[F.col(c) for c in order])
    b = b.withColumn("_prev", F.lag(packed).over(w_in)) \
         .withColumn("_first", F.row_number().over(w_in) == 1)
    last = (b.groupBy(*group, BUCKET)
            .agg(F.max_by(packed, ordkey).alias("_last")))
    w_b = Window.partitionBy(*group).orderBy(BUCKET)
    carried = (last.withColumn("_from_before", F.lag("_last").over(w_b))
               .select(*group, BUCKET, "_from_before"))
    firsts = _join_buckets(b.where(F.col("_first")), carried, group) \
              .withColumn("_prev", F.col("_from_before")).drop("_from_before")
    rest = b.where(~F.col("_first"))
    out = firsts.unionByName(rest)
    return out.select(*[c for c in df.columns],
                      *[F.col(f"_prev.{c}").alias(prefix + c) for c in carry])


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[str],
              carry: Sequence[str], bucket: Column, prefix: str = "next_") -> DataFrame:
    """Each row plus the ``carry`` columns of the row just after it (null for the last)."""
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    ordkey = F.struct(*[F.col(c).alias(c) for c in order])
    b = df.withColumn(BUCKET, bucket)
    w_in = Window.partitionBy(*group, BUCKET).orderBy(*[F.col(c) for c in order])
    b = b.withColumn("_next", F.lead(packed).over(w_in))
    w_last = Window.partitionBy(*group, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    b = b.withColumn("_last", F.row_number().over(w_last) == 1)
    first = (b.groupBy(*group, BUCKET)
             .agg(F.min_by(packed, ordkey).alias("_first_row")))
    w_b = Window.partitionBy(*group).orderBy(BUCKET)
    carried = (first.withColumn("_from_after", F.lead("_first_row").over(w_b))
               .select(*group, BUCKET, "_from_after"))
    lasts = _join_buckets(b.where(F.col("_last")), carried, group) \
             .withColumn("_next", F.col("_from_after")).drop("_from_after")
    out = lasts.unionByName(b.where(~F.col("_last")))
    return out.select(*[c for c in df.columns],
                      *[F.col(f"_next.{c}").alias(prefix + c) for c in carry])


def running_max_before(df: DataFrame, group: Sequence[str], order: Sequence[str],
                       value: str, bucket: Column, out: str) -> DataFrame:
    """Largest ``value`` among rows strictly before each row in ``order`` within ``group``."""
    b = df.withColumn(BUCKET, bucket)
    w_in = (Window.partitionBy(*group, BUCKET).orderBy(*[F.col(c) for c in order])
            .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_in", F.max(value).over(w_in))
    per_bucket = b.groupBy(*group, BUCKET).agg(F.max(value).alias("_bmax"))
    w_b = (Window.partitionBy(*group).orderBy(BUCKET)
           .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.withColumn("_before", F.max("_bmax").over(w_b)).drop("_bmax")
    j = _join_buckets(b, carried, group)
    return j.select(*df.columns, F.greatest(F.col("_in"), F.col("_before")).alias(out))


def running_sum_through(df: DataFrame, group: Sequence[str], order: str, value: str,
                        bucket: Column, out: str) -> DataFrame:
    """Sum of ``value`` over rows whose ``order`` is at most this row's (ties share the
    sum), null while no non-null value has been seen. ``df`` should hold one row per
    (group, order) value for balanced buckets.
    """
    b = df.withColumn(BUCKET, bucket)
    w_in = (Window.partitionBy(*group, BUCKET).orderBy(F.col(order))
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_in", F.sum(value).over(w_in))
    per_bucket = b.groupBy(*group, BUCKET).agg(F.sum(value).alias("_bsum"))
    w_b = (Window.partitionBy(*group).orderBy(BUCKET)
           .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.withColumn("_before", F.sum("_bsum").over(w_b)).drop("_bsum")
    j = _join_buckets(b, carried, group)
    total = F.when(F.col("_in").isNull() & F.col("_before").isNull(), F.lit(None)) \
             .otherwise(F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0)))
    return j.select(*df.columns, total.cast("bigint").alias(out))


def last_value_through(df: DataFrame, group: Sequence[str], order: Sequence[str],
                       value: str, bucket: Column, out: str) -> DataFrame:
    """For each row, the last non-null ``value`` among rows at or before it in ``order``
    within ``group`` (an as-of lookup when versions and probes share one ordering)."""
    b = df.withColumn(BUCKET, bucket)
    w_in = (Window.partitionBy(*group, BUCKET).orderBy(*[F.col(c) for c in order])
            .rowsBetween(Window.unboundedPreceding, 0))
    b = b.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    ordkey = F.struct(*[F.col(c) for c in order])
    # every bucket takes part, so the value also reaches buckets that hold none themselves
    per_bucket = b.groupBy(*group, BUCKET).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), ordkey)).alias("_blast"))
    w_b = (Window.partitionBy(*group).orderBy(BUCKET)
           .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.withColumn("_before", F.last("_blast", ignorenulls=True).over(w_b)) \
                        .drop("_blast")
    j = _join_buckets(b, carried, group)
    return j.select(*df.columns, F.coalesce(F.col("_in"), F.col("_before")).alias(out))
