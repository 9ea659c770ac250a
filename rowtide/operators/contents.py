"""Current contents of captured tables, read from their change topics.

``signed_rows`` and ``current`` are the shared inputs of nearly every view:
valid messages of included topics, each position once, expanded to signed
rows, netted per environment and distinct row of declared columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import column_names
from rowtide.operators.changelog import N, W, as_bag, expand, materialize
from rowtide.sources.changes import valid_changes


def signed_rows(spark: SparkSession, data_dir: str, table: str,
                columns: Sequence[str] | None = None,
                keep: Sequence[str] = ("env_id",)) -> DataFrame:
    """Signed rows (``w`` = +1 / -1) of ``table``'s declared columns, per message."""
    cols = list(columns) if columns is not None else column_names(table)
    events = valid_changes(spark, data_dir, table, keep=["op", "before", "after", *keep])
    return expand(events, cols, keep)


def current(spark: SparkSession, data_dir: str, table: str,
            columns: Sequence[str] | None = None) -> DataFrame:
    """Compact current contents per environment: ``env_id, <columns>, n``.

    Rows compare on all declared columns (nulls equal); ``columns`` only chooses
    what is kept afterwards, so projecting never merges distinct rows early. A
    projection may repeat a row with separate multiplicities; every consumer weighs
    rows by ``n``, so that is the same bag and saves a second shuffle.
    """
    cols = column_names(table)
    contents = materialize(signed_rows(spark, data_dir, table, cols), ["env_id"], cols)
    if columns is None:
        return contents
    return contents.select("env_id", *columns, "n")


def current_with_time(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Compact current contents with ``event_time``, the latest change time of a message that inserted the row.

    The time is no part of a row's identity.
    """
    cols = column_names(table)
    signed = signed_rows(spark, data_dir, table, cols, ["env_id", "change_time"])
    return (signed.groupBy("env_id", *cols)
            .agg(F.sum(W).alias(N), F.max(F.when(F.col(W) > 0, F.col("change_time"))).alias("event_time"))
            .where(F.col(N) > 0))


def current_bag(spark: SparkSession, data_dir: str, table: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Current contents per environment as a bag of rows (repeated rows repeated)."""
    return as_bag(current(spark, data_dir, table, columns))
