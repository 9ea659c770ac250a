"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from rowtide.plans import capture, changelogs, contents_views, eventtime, results, snapshots

TABLES = ["source_records", "view_records", "connections", "view_specs", "stock_snapshots"]

CASES = [
    ("stock totals", changelogs.STOCK_TOTALS_SQL, changelogs.stock_totals),
    ("order totals", contents_views.ORDER_TOTALS_SQL, contents_views.order_totals),
    ("decode rejects", capture.DECODE_REJECTS_SQL, capture.decode_rejects),
    ("redelivery", capture.REDELIVERY_REPORT_SQL, capture.redelivery_report),
    ("sink columns", eventtime.SINK_COLUMNS_FLAT_SQL, eventtime.sink_columns_flat),
    ("snapshot load", snapshots.SNAPSHOT_LOAD_SQL, snapshots.snapshot_load),
    ("throughput", results.RESULT_THROUGHPUT_SQL, results.result_throughput),
    ("current orders", changelogs.CURRENT_ORDERS_SQL, changelogs.current_orders_bag),
    ("product demand", contents_views.PRODUCT_DEMAND_SQL, contents_views.product_demand),
    ("stock extremes", contents_views.STOCK_EXTREMES_SQL, contents_views.stock_extremes),
    ("nearly empty bins", contents_views.NEARLY_EMPTY_BINS_SQL, contents_views.nearly_empty_bins),
    ("customer order pairs", contents_views.CUSTOMER_ORDER_PAIRS_SQL, contents_views.customer_order_pairs),
    ("top buyers", contents_views.TOP_BUYERS_SQL, contents_views.top_buyers),
    ("product ids union", contents_views.PRODUCT_IDS_UNION_SQL, contents_views.product_ids_union),
    ("order projection", contents_views.ORDER_PROJECTION_SQL, contents_views.order_projection),
    ("repeat buyers", contents_views.REPEAT_BUYERS_SQL, contents_views.repeat_buyers),
    ("topic compaction", capture.TOPIC_COMPACTION_SQL, capture.topic_compaction),
    ("product ids intersect", contents_views.PRODUCT_IDS_INTERSECT_SQL, contents_views.product_ids_intersect),
    ("catalogue without stock", contents_views.CATALOGUE_WITHOUT_STOCK_SQL, contents_views.catalogue_without_stock),
    ("distinct counts", contents_views.DISTINCT_COUNTS_SQL, contents_views.distinct_counts),
    ("units rollup", contents_views.UNITS_ROLLUP_SQL, contents_views.units_rollup),
    ("order bands", contents_views.ORDER_BANDS_SQL, contents_views.order_bands),
    ("low stock", contents_views.LOW_STOCK_SQL, contents_views.low_stock_products),
    ("quantity moments", contents_views.QUANTITY_MOMENTS_SQL, contents_views.quantity_moments),
    ("order numbers", contents_views.ORDER_NUMBERS_PER_EMAIL_SQL, contents_views.order_numbers_per_email),
    ("top purchasers", contents_views.TOP_PURCHASERS_SQL, contents_views.top_purchasers_per_product),
    ("running units", contents_views.RUNNING_UNITS_SQL, contents_views.running_units),
    ("outer join", contents_views.CUSTOMERS_ORDERS_OUTER_SQL, contents_views.customers_orders_outer),
    ("customers with orders", contents_views.CUSTOMERS_WITH_ORDERS_SQL, contents_views.customers_with_orders),
    ("oversold orders", contents_views.OVERSOLD_ORDERS_SQL, contents_views.oversold_orders),
    ("order summary", contents_views.CUSTOMER_ORDER_SUMMARY_SQL, contents_views.customer_order_summary),
    ("weight math", contents_views.WEIGHT_MATH_SQL, contents_views.weight_math),
    ("environment activity", capture.ENV_ACTIVITY_SQL, capture.env_activity),
    ("change rate", capture.CHANGE_RATE_SQL, capture.change_rate),
    ("capture lag", capture.CAPTURE_LAG_SQL, capture.capture_lag),
    ("event watermark", capture.EVENT_WATERMARK_SQL, capture.event_watermark),
    ("late changes", capture.LATE_CHANGES_SQL, capture.late_changes_report),
    ("heavy hitters", capture.HEAVY_HITTERS_SQL, capture.heavy_hitters),
    ("stock changes hourly", eventtime.STOCK_CHANGES_HOURLY_SQL, eventtime.stock_changes_hourly),
    ("sliding windows", eventtime.ORDERS_SLIDING_SQL, eventtime.orders_sliding),
    ("buying sessions", eventtime.BUYING_SESSIONS_SQL, eventtime.buying_sessions),
    ("customer history", changelogs.CUSTOMER_HISTORY_SQL, changelogs.customer_history),
    ("email as of order", changelogs.ORDER_EMAIL_ASOF_SQL, changelogs.order_email_asof),
    ("orders near stock", changelogs.ORDERS_NEAR_STOCK_SQL, changelogs.orders_near_stock),
    ("restocks", changelogs.RESTOCKS_SQL, changelogs.restock_sequences),
]


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (Decimal, float)):
        return float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(data_dir, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


@pytest.mark.parametrize("which", ["odd", "sf001"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, which, name, sql, job):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == _duck(data_dir, sql, df.columns)
