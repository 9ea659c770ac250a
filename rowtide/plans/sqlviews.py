"""Declared SQL views: check them against their sinks and evaluate them.

A view is a row of ``view_specs``: its environment, source tables, a
``SELECT`` over those tables and the sink's column list. Queries are
analysed by Spark against empty tables of the declared schemas, so a
query that does not fit its sink is refused before it runs. Evaluation
runs the stored SQL over each table's current contents. Views of several
environments with the same query are evaluated in one plan.

A query may name ``event_time`` of each source table: when a row was last
written. Like a hidden column, it is there only for queries that name it.
"""

from __future__ import annotations

import logging
import re
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.catalog import Source, column_names, row_schema
from rowtide.operators.changelog import as_bag
from rowtide.operators.contents import current_with_time
from rowtide.session import fresh_dir, load_table

log = logging.getLogger(__name__)

# Column that says which point (environment, or environment and batch) a source row belongs to.
AT = "_at"

_tried: dict[tuple, bool] = {}

# Declared sink type names that Spark spells differently.
SINK_TYPE_NAMES = {"VARCHAR": "string", "TEXT": "string"}

# Parts of a query that begin, divide or end an ORDER BY clause, and those in which such words mean nothing.
_CLAUSE_MARKS = re.compile(r"""
    '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*(?!\+).*?\*/ | [(),;]
    | \b(?P<order>order\s+by)\b
    | (?<![.\w])(?P<end>(?:limit|offset|window)\b | (?:rows|range)(?=\s+(?:between|unbounded|current|\d)))
""", re.IGNORECASE | re.DOTALL | re.VERBOSE)


def sink_type(declared: str) -> str:
    base = declared.strip().upper()
    return SINK_TYPE_NAMES.get(base, base.lower())


def view_specs(spark: SparkSession, data_dir: str) -> list:
    """The declared views (configuration rows, one per view)."""
    return load_table(spark, data_dir, "view_specs").orderBy("view_id").collect()


def nulls_last(sql: str) -> str:
    """Give every ORDER BY key without an explicit null order ``NULLS LAST``, also in subqueries and windows.

    Comments are left out of the result.
    """
    text, at = "", 0
    # for each open bracket: where the current ORDER BY key begins, if there is one
    keys: list[int | None] = [None]

    def end_key() -> None:
        nonlocal text
        if keys[-1] is not None and not re.search(r"\bnulls\s+(first|last)\s*$", text[keys[-1]:], re.IGNORECASE):
            text = text.rstrip() + " NULLS LAST "

    for m in _CLAUSE_MARKS.finditer(sql):
        text += sql[at:m.start()]
        at, mark = m.end(), m.group()
        if mark.startswith(("--", "/*")):
            text += " "
            continue
        after_key = keys[-1] is not None and text[keys[-1]:].strip() and (m["end"] or mark in (",", ")", ";"))
        if after_key:
            end_key()
            keys[-1] = None
        if mark == "(":
            keys.append(None)
        elif mark == ")" and len(keys) > 1:
            keys.pop()
        text += mark
        if m["order"] or (after_key and mark == ","):
            keys[-1] = len(text)
    text += sql[at:]
    end_key()
    return text


def visible_columns(query: str, source: Source) -> list[str]:
    """Columns of a source table that a view's query sees."""
    names = column_names(source)
    timed = re.search(r"\bevent_time\b", query, re.IGNORECASE) and "event_time" not in names
    return [*names, "event_time"] if timed else names


def query_over(spark: SparkSession, query: str, tables: dict[str, DataFrame], points: DataFrame | None = None) -> DataFrame:
    """Result of a view's query over ``tables``, which only this query sees under their names.

    With ``points``, the result of each point over the rows that have its ``_at``, after the point's columns.
    """
    names = {t: f"table_{uuid.uuid4().hex}" for t in tables}
    of_points = f"points_{uuid.uuid4().hex}"
    own = "" if points is None else f" WHERE `{AT}` = {of_points}.`{AT}`"
    bodies = [f"`{t}` AS (SELECT {', '.join(f'`{c}`' for c in df.columns if c != AT)} FROM {names[t]}{own})" for t, df in tables.items()]
    sql = f"WITH {', '.join(bodies)} SELECT * FROM ({nulls_last(query)}\n)"
    if points is not None:
        sql = f"SELECT {of_points}.*, result.* FROM {of_points} JOIN LATERAL ({sql}) result"
        points.createOrReplaceTempView(of_points)
    for t, df in tables.items():
        df.createOrReplaceTempView(names[t])
    try:
        return spark.sql(sql)
    finally:
        for name in [*names.values(), of_points]:
            spark.catalog.dropTempView(name)


def _serves_all_points(spark: SparkSession, query: str, tables: dict[str, DataFrame], points: DataFrame) -> bool:
    """Whether Spark can run the query for all points in one plan, tried once for each query on rows of nulls."""
    key = (query, *[f"{t} {df.schema.simpleString()}" for t, df in tables.items()])
    if key not in _tried:
        def one_row(df: DataFrame) -> DataFrame:
            return spark.createDataFrame([(None,) * len(df.columns)], T.StructType([T.StructField(f.name, f.dataType) for f in df.schema]))

        try:
            query_over(spark, query, {t: one_row(df) for t, df in tables.items()}, one_row(points)).collect()
            _tried[key] = True
        except (AnalysisException, Py4JJavaError):
            log.info("a view's query runs for each point alone: %s", query)
            _tried[key] = False
    return _tried[key]


def results_at(spark: SparkSession, query: str, tables: dict[str, DataFrame], points: DataFrame, sink_columns) -> DataFrame:
    """Each point's columns and the rows (``result``, JSON of the sink's columns) that the query gives over its tables.

    Spark turns the query into one plan for all points. Where it cannot, as for full outer joins, the
    query runs once for each ``_at``.
    """
    names = points.columns

    def rows(df: DataFrame, kept: list[str]) -> DataFrame:
        placed = conform(df, sink_columns, kept)
        return placed.select(*kept, F.to_json(F.struct(*placed.columns[len(kept):]), {"ignoreNullFields": "false"}).alias("result"))

    if _serves_all_points(spark, query, tables, points):
        return rows(query_over(spark, query, tables, points), names)
    parts = [points.limit(0).withColumn("result", F.lit(""))]
    for point in points.select(AT).distinct().collect():
        at = F.col(AT) == point[0]
        own = query_over(spark, query, {t: df.where(at).drop(AT) for t, df in tables.items()})
        parts.append(points.where(at).join(F.broadcast(rows(own, []).withColumn(AT, F.lit(point[0]))), AT).select(*names, "result"))
    return reduce(DataFrame.unionByName, parts)


def analyse(spark: SparkSession, spec, sources: dict[str, Source] | None = None) -> tuple[list[str], DataFrame | None, str | None]:
    """Result column names of a view's query over empty declared tables, plus a
    probe DataFrame; an error message when the query does not analyse.

    ``sources`` declares tables that are not in the catalog."""
    tables = {}
    for t in spec["source_tables"]:
        source = (sources or {}).get(t, t)
        schema = T.StructType([*row_schema(source).fields, T.StructField("event_time", T.TimestampType())])
        tables[t] = spark.createDataFrame([], schema).select(*visible_columns(spec["query_sql"], source))
    try:
        df = query_over(spark, spec["query_sql"], tables)
        return df.columns, df, None
    except Exception as err:
        return [], None, str(err).splitlines()[0]


def conform(df: DataFrame, sink_columns, kept: list[str] | None = None) -> DataFrame:
    """The result's columns by position, cast to the sink's types and named as the sink.

    ``kept`` names columns before those of the result that stay as they are.
    """
    kept = kept or []
    placed = df.toDF(*kept, *[f"_{i}" for i in range(len(df.columns) - len(kept))])
    return placed.select(*kept, *[F.col(f"_{i}").cast(sink_type(s["type"])).alias(s["name"]) for i, s in enumerate(sink_columns)])


def conform_error(df: DataFrame | None, sink_columns) -> str | None:
    if df is None:
        return "query does not analyse"
    if len(df.columns) != len(sink_columns):
        return f"query has {len(df.columns)} columns, sink has {len(sink_columns)}"
    try:
        conform(df, sink_columns).schema
    except Exception as err:
        return str(err).splitlines()[0]
    return None


def view_groups(specs: list) -> list[list]:
    """The views in groups that differ only in their environment, so that one plan serves each group."""
    groups: dict[tuple, list] = {}
    for spec in specs:
        groups.setdefault((spec["query_sql"], tuple(spec["source_tables"]), str(spec["sink_columns"])), []).append(spec)
    return list(groups.values())


def check_views(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Each declared view with its result's column names and what keeps it from running (None if nothing), which is reported."""
    checked = []
    for group in view_groups(view_specs(spark, data_dir)):
        columns, df, error = analyse(spark, group[0])
        problem = error or conform_error(df, group[0]["sink_columns"])
        for spec in group:
            if problem:
                log.warning("view %s refused: %s", spec["view_id"], problem)
            checked.append((spec, columns, problem))
    return sorted(checked, key=lambda c: c[0]["view_id"])


def accepted_views(spark: SparkSession, data_dir: str) -> list:
    """The declared views whose query analyses and fits its sink; others are reported."""
    return [spec for spec, _, problem in check_views(spark, data_dir) if problem is None]


def sink_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared view: its result column names and whether they fit the sink."""
    schema = T.StructType([T.StructField("view_id", T.LongType()),
                           T.StructField("query_columns", T.ArrayType(T.StringType())),
                           T.StructField("ok", T.BooleanType())])
    return spark.createDataFrame([(spec["view_id"], columns, problem is None)
                                  for spec, columns, problem in check_views(spark, data_dir)], schema)


def sql_views(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every declared view's current result; views that do not fit their sink yield nothing."""
    ok = accepted_views(spark, data_dir)
    root = work_dir or fresh_dir(spark, "view-contents")
    contents = {}
    for t in sorted({t for s in ok for t in s["source_tables"]}):
        rows = as_bag(current_with_time(spark, data_dir, t))
        rows.write.mode("overwrite").parquet(f"{root}/{t}")
        contents[t] = spark.read.schema(rows.schema).parquet(f"{root}/{t}")
    results = [spark.createDataFrame([], "view_id long, result string")]
    for group in view_groups(ok):
        points = spark.createDataFrame([(s["view_id"], s["env_id"]) for s in group], f"view_id long, {AT} string")
        query = group[0]["query_sql"]
        tables = {t: contents[t].where(F.col("env_id").isin([s["env_id"] for s in group]))
                  .select(F.col("env_id").alias(AT), *visible_columns(query, t)) for t in group[0]["source_tables"]}
        results.append(results_at(spark, query, tables, points, group[0]["sink_columns"]).select("view_id", "result"))
    return reduce(DataFrame.unionByName, results)
