"""Live SQL views over sources that the caller declares.

The caller names the captured tables, their columns and types, a ``SELECT``
over them and the columns of its result. The view is kept per environment
and publishes its changes to ``<env>.<db>.<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import Source
from rowtide.operators.changelog import repeat_rows
from rowtide.plans.sqlviews import analyse, conform_error, sink_type
from rowtide.session import fresh_dir, load_table
from rowtide.streaming.views import RESULTS, run_view, sql_views_step

# Orders and products with the order's day and the product's price.
PRICED_SOURCES = {
    "orders": [("order_number", "BIGINT"), ("order_date", "DATE"), ("purchaser", "INT"), ("quantity", "BIGINT"),
               ("product_id", "BIGINT")],
    "products": [("id", "INT"), ("unit_price", "DECIMAL(10,2)")],
}
ORDER_VALUE_QUERY = """
SELECT o.order_date, count(o.order_number), sum(o.quantity * p.unit_price)
FROM orders o JOIN products p ON o.product_id = p.id GROUP BY o.order_date
"""
ORDER_VALUE_COLUMNS = [("order_date", "DATE"), ("orders", "BIGINT"), ("order_value", "DECIMAL(38,2)")]

RESTOCK_QUERY = """
SELECT o.product_id, ordered, coalesce(stock, 0) AS on_hand, ordered - coalesce(stock, 0) AS missing
FROM (SELECT product_id, sum(quantity) AS ordered FROM orders
      WHERE event_time >= TIMESTAMP '{since}Z' AND event_time < TIMESTAMP '{until}Z' GROUP BY product_id) o
LEFT JOIN (SELECT product_id, sum(quantity) AS stock FROM products_on_hand GROUP BY product_id) s
  ON o.product_id = s.product_id
WHERE o.product_id IS NOT NULL AND ordered > coalesce(stock, 0)
"""
RESTOCK_COLUMNS = [("product_id", "BIGINT"), ("ordered", "BIGINT"), ("on_hand", "BIGINT"), ("missing", "BIGINT")]


def declared_view(spark: SparkSession, data_dir: str, name: str, query: str, sources: dict[str, Source],
                  columns: list[tuple[str, str]], work_dir: str | None = None, **options) -> DataFrame:
    """Run ``query`` as a live view in every environment; returns ``env_id`` and the result ``columns``.

    ``sources`` maps the tables that the query reads to their declarations, ``columns`` are names and
    types of the result by position, ``options`` are those of ``views.start_view``. A query that does
    not analyse or does not fit ``columns`` raises ``ValueError``.
    """
    sink = [{"name": n, "type": t} for n, t in columns]
    view = {"source_tables": list(sources), "query_sql": query, "sink_table": name, "sink_columns": sink}
    _, probe, problem = analyse(spark, view, sources)
    problem = problem or conform_error(probe, sink)
    if problem:
        raise ValueError(f"view {name} refused: {problem}")
    envs = load_table(spark, data_dir, "connections").select("env_id").orderBy("env_id").collect()
    specs = [{**view, "view_id": i, "env_id": r["env_id"]} for i, r in enumerate(envs)]
    state = run_view(spark, data_dir, sources, sql_views_step(specs, sources),
                     work_dir or fresh_dir(spark, name.replace("_", "-")), at_start=True, **options)
    schema = ", ".join(f"`{n}` {sink_type(t)}" for n, t in columns)
    rows = state.read_parts("results", None, RESULTS).select("env_id", F.from_json("result", schema).alias("row"), "n")
    return repeat_rows(rows, F.col("n")).select("env_id", "row.*")


def daily_order_value(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders and their value at current prices for each order date."""
    return declared_view(spark, data_dir, "daily_order_value", ORDER_VALUE_QUERY, PRICED_SOURCES,
                         ORDER_VALUE_COLUMNS, work_dir)


def restock_plan(spark: SparkSession, data_dir: str, since: str = "2026-11-26 00:00:00",
                 until: str = "2026-12-03 00:00:00", work_dir: str | None = None) -> DataFrame:
    """Products of which more units were ordered between two UTC times than are in stock."""
    sources = {t: t for t in ("orders", "products_on_hand")}
    return declared_view(spark, data_dir, "restock_plan", RESTOCK_QUERY.format(since=since, until=until), sources,
                         RESTOCK_COLUMNS, work_dir)
