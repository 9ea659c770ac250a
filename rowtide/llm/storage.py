"""Written intermediate tables and row selection shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import fresh_dir

# Frees a query's shuffle files once the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Paths that were written within the innermost ``working_tables`` block.
_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes within this block at its end.

    Whatever is built from them must be written by then, outside of them or with ``keep``.
    """
    paths: list[str] = []
    token = _working.set(paths)
    try:
        yield
    finally:
        _working.reset(token)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    Later steps start from files that survive a lost executor, and the shuffle
    files behind ``df`` are released when the write ends. With ``keep`` the table outlives
    the ``working_tables`` block that it is written in.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    if not keep and (working := _working.get()) is not None:
        working.append(path)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def same(left: Column, right: Column) -> Column:
    """Equality in which null equals null, usable as a join key."""
    return left.eqNullSafe(right)


def select_rows(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` that agree (``left_anti``: do not agree) with a row of ``chosen`` in all its columns.

    Its ``text_hash`` is compared with the hash of the row's text, so different texts under one
    ``doc_id`` are told apart. Null matches null.
    """
    keys = chosen.distinct().withColumnsRenamed({c: f"_{c}" for c in chosen.columns})
    match = [same(F.xxhash64(docs["text"]) if c == "text_hash" else docs[c], keys[f"_{c}"]) for c in chosen.columns]
    return docs.join(keys, reduce(and_, match), how)
