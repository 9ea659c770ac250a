"""Aggregates over compact contents ``(group..., columns..., n)``.

Each row stands for ``n`` identical copies, so aggregates are weighted:
counts sum ``n``, sums add ``value * n``. All of them are associative, so
Spark keeps its partial (map-side) and final aggregation phases and a hot
group is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N = "n"


def rows(n: str = N) -> Column:
    """Number of contents rows."""
    return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")


def count_nonnull(col: str, n: str = N) -> Column:
    """``COUNT(col)``: copies with a non-null value."""
    return F.coalesce(F.sum(F.when(F.col(col).isNotNull(), F.col(n))), F.lit(0)).cast("bigint")


def total(col: str, n: str = N) -> Column:
    """``SUM(col)``: null when no non-null value remains; zero is not null."""
    return F.sum(F.col(col).cast("bigint") * F.col(n))


def count_where(cond: Column, n: str = N) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(n))), F.lit(0)).cast("bigint")


def moments(col: str, n: str = N) -> dict[str, Column]:
    """Exact weighted count, sum and sum of squares as integer decimals.

    Variance is finished from these with one rounding, so retractions never
    leave floating-point drift behind.
    """
    x = F.col(col).cast("decimal(38,0)")
    w = F.when(F.col(col).isNotNull(), F.col(n)).cast("decimal(38,0)")
    return {
        "_cnt": F.coalesce(F.sum(w), F.lit(0).cast("decimal(38,0)")),
        "_s1": F.sum(x * w),
        "_s2": F.sum(x * x * w),
    }


def finish_moments(cnt: str = "_cnt", s1: str = "_s1", s2: str = "_s2") -> dict[str, Column]:
    """Mean, population and sample variance and standard deviation from exact sums."""
    c, a, b = F.col(cnt), F.col(s1), F.col(s2)
    spread = (c * b - a * a).cast("double")
    cd = c.cast("double")
    var_pop = F.when(c > 0, spread / (cd * cd))
    var_samp = F.when(c > 1, spread / (cd * (cd - 1)))
    return {
        "n": c.cast("bigint"),
        "mean": F.when(c > 0, a.cast("double") / cd),
        "var_pop": var_pop,
        "var_samp": var_samp,
        "stddev_pop": F.sqrt(var_pop),
        "stddev_samp": F.sqrt(var_samp),
    }


def collect_repeated(col: str, n: str = N) -> Column:
    """Ascending array of non-null values, each repeated by its multiplicity."""
    reps = F.when(F.col(col).isNotNull(), F.array_repeat(F.col(col), F.col(n).cast("int")))
    return F.sort_array(F.flatten(F.collect_list(reps)))
