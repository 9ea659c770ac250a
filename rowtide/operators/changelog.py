"""Changelog operators over signed rows.

A changelog is a DataFrame of row columns plus a signed multiplicity ``w``.
A table's current contents are the rows whose weights sum above zero; a
row whose weights sum to ``n`` appears ``n`` times. This is the counting
model of incremental view maintenance: inserts are ``+1``, retractions
``-1``, and opposing changes cancel by summing, so results do not depend
on message order or batching.

Contents are kept compact as ``(row columns..., n)`` so that a row with
many copies costs one row until a bag has to be written out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

W = "w"
N = "n"


def expand(events: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Signed rows of decoded events: ``r``/``c`` give after at +1, ``u`` before at -1
    and after at +1, ``d`` before at -1. Metadata in ``keep`` is carried along but is
    never part of a row. No shuffle.
    """
    op = F.col("op")

    def signed(image: str, weight: int, ops: tuple[str, ...]) -> Column:
        return F.when(op.isin(*ops) & F.col(image).isNotNull(),
                      F.struct(F.lit(weight).cast("bigint").alias(W),
                               *[F.col(f"{image}.{c}").alias(c) for c in columns]))

    rows = F.filter(F.array(signed("before", -1, ("u", "d")),
                            signed("after", 1, ("r", "c", "u"))),
                    lambda x: x.isNotNull())
    return (events.select(*keep, F.explode(rows).alias("_s"))
            .select(*keep, F.col(f"_s.{W}").alias(W), *[F.col(f"_s.{c}").alias(c) for c in columns]))


def net_weights(signed: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum of weights per distinct row (nulls equal); partial sums are combined map-side."""
    return signed.groupBy(*group, *columns).agg(F.sum(W).alias(W))


def materialize(signed: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compact current contents: one row per distinct row with ``n`` > 0 copies."""
    return (net_weights(signed, group, columns)
            .where(F.col(W) > 0)
            .withColumnRenamed(W, N))


# Copies generated per step when a row is repeated; bounds the arrays built per row.
REPEAT_CHUNK = 10_000


def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Each row repeated ``count`` times (rows with ``count`` <= 0 vanish).

    Copies come from two generators, chunk indexes then at most ``REPEAT_CHUNK``
    copies per chunk, so a row standing for a very large number of copies never
    builds one array of that size.
    """
    cols = df.columns
    k = count.cast("bigint")
    chunks = F.when(k > 0, F.sequence(F.lit(0).cast("bigint"), F.floor((k - 1) / REPEAT_CHUNK).cast("bigint")))
    step = df.select(*cols, k.alias("_k"), F.explode(chunks).alias("_c"))
    size = F.least(F.lit(REPEAT_CHUNK).cast("bigint"), F.col("_k") - F.col("_c") * REPEAT_CHUNK)
    return step.select(*cols, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_r")).select(*cols)


def as_bag(contents: DataFrame, n: str = N) -> DataFrame:
    """Write compact contents out as a bag: each row repeated ``n`` times."""
    return repeat_rows(contents, F.col(n)).drop(n)


def compact(signed: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One net signed row per distinct row, zero sums dropped, negative sums kept.

    Expanding the compacted log gives the same contents as the full log.
    """
    return net_weights(signed, group, columns).where(F.col(W) != 0)


def negative(signed: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows retracted more often than inserted: a sign of lost or duplicated upstream changes."""
    return net_weights(signed, group, columns).where(F.col(W) < 0)


def diff(old: DataFrame, new: DataFrame, group: Sequence[str], columns: Sequence[str],
         n: str = N) -> DataFrame:
    """Changes from contents ``old`` to ``new`` as signed rows: removed copies at -1,
    created copies at +1, unchanged copies cancel.
    """
    both = (old.select(*group, *columns, (-F.col(n)).alias(W))
            .unionByName(new.select(*group, *columns, F.col(n).alias(W))))
    return net_weights(both, group, columns).where(F.col(W) != 0)


def latest_per_key(events: DataFrame, keys: Sequence[str], order: Sequence[str],
                   value: str, keep_when: Column) -> DataFrame:
    """Last event per key by ``order`` (max_by with partial aggregation, so a hot key
    is combined map-side instead of landing whole in one task); the key is dropped
    when ``keep_when`` is false on that last event.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    last = (events.select(*keys, ordering.alias("_o"),
                          F.struct(F.col(value).alias("v"), keep_when.alias("keep"),
                                   *[F.col(c) for c in order]).alias("_e"))
            .groupBy(*keys).agg(F.max_by("_e", "_o").alias("_e")))
    return (last.where(F.col("_e.keep"))
            .select(*keys, F.col("_e.v").alias(value), *[F.col(f"_e.{c}").alias(c) for c in order]))
