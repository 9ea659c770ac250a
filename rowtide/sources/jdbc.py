"""Snapshot loads of a database table over JDBC.

A partitioned JDBC read spreads the table over ``num_partitions`` range
queries on a numeric column; every row becomes a snapshot (``r``) event
with the declared columns as its ``after`` image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import column_names


def jdbc_options(url: str, table: str, partition_column: str, lower: int, upper: int,
                 num_partitions: int, user: str | None = None, password: str | None = None,
                 fetch_size: int = 10_000) -> dict[str, str]:
    """Options of ``spark.read.format("jdbc")`` for a range-partitioned full read."""
    opts = {"url": url, "dbtable": table, "partitionColumn": partition_column,
            "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(num_partitions), "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    return opts


def snapshot_events(rows: DataFrame, table: str, env_id: str) -> DataFrame:
    """Snapshot events of a full read: op ``r``, no before image, the row as after."""
    cols = column_names(table)
    return rows.select(F.lit(env_id).alias("env_id"), F.lit("r").alias("op"),
                       F.lit(None).alias("before"),
                       F.struct(*[F.col(c) for c in cols]).alias("after"),
                       F.current_timestamp().alias("change_time"))


def load_snapshot(spark: SparkSession, table: str, env_id: str, **options) -> DataFrame:
    """Read ``table`` over JDBC (see ``jdbc_options`` for the other options) as snapshot events."""
    rows = spark.read.format("jdbc").options(**jdbc_options(table=table, **options)).load()
    return snapshot_events(rows, table, env_id)
