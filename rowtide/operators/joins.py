"""Joins of compact contents.

Contents joins multiply multiplicities: a pair of rows with ``n_l`` and
``n_r`` copies stands for ``n_l * n_r`` joined copies (bag semantics). Keys
compare with ``=``, so null keys never match. The planner picks the
physical join; adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N = "n"


def _side(df: DataFrame, prefix: str, key: str, scope: Sequence[str]) -> DataFrame:
    return df.select(*scope,
                     *[F.col(c).alias(prefix + c) for c in df.columns if c not in scope],
                     F.col(key).alias("_k"))


def join_contents(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                  how: str = "inner", scope: Sequence[str] = ("env_id",),
                  where: Column | None = None) -> DataFrame:
    """Join compact contents within ``scope`` on ``left_on = right_on``.

    Non-scope columns come back prefixed ``l_`` and ``r_``; ``n`` is the pair
    multiplicity, and an unmatched row of an outer join keeps its own ``n``.
    ``where`` is an extra condition for inner joins (theta and range joins),
    applied to the matched pairs.
    """
    l = _side(left, "l_", left_on, scope)
    r = _side(right, "r_", right_on, scope)
    j = l.join(r, [*scope, "_k"], how).drop("_k")
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return j.withColumnRenamed("l_" + N, N)
    if where is not None:
        if how != "inner":
            raise ValueError("extra join conditions are only supported for inner joins")
        j = j.where(where)
    mult = F.coalesce(F.col("l_" + N), F.lit(1)) * F.coalesce(F.col("r_" + N), F.lit(1))
    return j.select(*[c for c in j.columns if c not in ("l_" + N, "r_" + N)], mult.alias(N))


def has_match(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
              scope: Sequence[str] = ("env_id",), flag: str = "has_match") -> DataFrame:
    """Left contents with a boolean ``flag``: whether any right row matches.

    The right side is reduced to its distinct keys first, so the result keeps
    the left rows and multiplicities unchanged.
    """
    keys = (right.where(F.col(right_on).isNotNull())
            .select(*scope, F.col(right_on).alias("_k")).distinct()
            .withColumn(flag, F.lit(True)))
    l = left.withColumn("_k", F.col(left_on))
    return (l.join(keys, [*scope, "_k"], "left").drop("_k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
