"""Bag set operations on compact contents of one value column.

With multiplicities per value, ``UNION ALL`` adds counts, ``INTERSECT ALL``
takes the smaller count and ``EXCEPT ALL`` the positive difference. Nulls
are one value, as in SQL set operations. One aggregation, no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(left: DataFrame, right: DataFrame, group: Sequence[str], value: str,
            n: str = "n") -> DataFrame:
    both = (left.select(*group, F.col(value).alias(value), F.col(n).alias("_l"), F.lit(0).cast("bigint").alias("_r"))
            .unionByName(right.select(*group, F.col(value).alias(value), F.lit(0).cast("bigint").alias("_l"),
                                      F.col(n).alias("_r"))))
    return both.groupBy(*group, value).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))


def union_all(left, right, group, value, out="copies"):
    c = _counts(left, right, group, value)
    return c.select(*group, value, (F.col("_l") + F.col("_r")).alias(out)).where(F.col(out) >= 1)


def intersect_all(left, right, group, value, out="copies"):
    c = _counts(left, right, group, value)
    return c.select(*group, value, F.least("_l", "_r").alias(out)).where(F.col(out) >= 1)


def except_all(left, right, group, value, out="copies"):
    c = _counts(left, right, group, value)
    return c.select(*group, value, (F.col("_l") - F.col("_r")).alias(out)).where(F.col(out) >= 1)
