"""Top-N and ordered-window operators.

Orders always state their null placement and end in a unique tiebreak, so
the same input always yields the same ranks. A ``row_number() <= k`` filter
lets Spark insert a partial per-partition limit before the shuffle, so only
``k`` candidates per group and partition travel, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_one(df: DataFrame, group: Sequence[str], sort_key: Column, value_cols: Sequence[str]) -> DataFrame:
    """The single first row per group by an orderable ``sort_key`` (smallest wins).

    Uses ``min_by`` so each partition keeps one candidate per group before the
    shuffle; a hot group costs one row per partition.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    best = df.groupBy(*group).agg(F.min_by(packed, sort_key).alias("_best"))
    return best.select(*group, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def desc_nulls_last_key(col: str) -> list[Column]:
    """Sort-key parts putting larger values first and nulls last (for ``min_by``)."""
    return [F.col(col).isNull(), -F.col(col)]


def asc_nulls_last_key(col: str) -> list[Column]:
    return [F.col(col).isNull(), F.col(col)]
