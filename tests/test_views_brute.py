"""Views over current contents, checked against brute force in plain Python."""

from collections import Counter

import pytest

from rowtide.plans import changelogs, contents_views
from tests import reference_decoder as ref

DIRS = ["odd", "sf001"]


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("which", DIRS)
def test_stock_totals(spark, request, which):
    d = request.getfixturevalue(which)
    contents = ref.contents(d, "products_on_hand")
    envs = {env for env, *_ in ref.valid_events(d, "products_on_hand")}
    expected = {}
    for env in envs:
        vals = [(q, n) for (e, q, _pid), n in contents.items() if e == env and q is not None]
        expected[env] = sum(q * n for q, n in vals) if vals else None
    got = {r["env_id"]: r["summed"] for r in changelogs.stock_totals(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("which", DIRS)
def test_order_totals(spark, request, which):
    d = request.getfixturevalue(which)
    contents = ref.contents(d, "orders")
    envs = {env for env, *_ in ref.valid_events(d, "orders")}
    expected = {}
    for env in envs:
        rows = [(k, n) for k, n in contents.items() if k[0] == env]
        qs = [(k[3], n) for k, n in rows if k[3] is not None]
        expected[env] = (sum(n for _, n in rows), sum(q * n for q, n in qs) if qs else None)
    got = {r["env_id"]: (r["order_rows"], r["units"]) for r in contents_views.order_totals(spark, d).collect()}
    assert got == expected


def _pairs(d):
    cust = ref.contents(d, "customers")
    orders = ref.contents(d, "orders")
    out = Counter()
    for (env, cid, _f, _l, email), nc in cust.items():
        if cid is None:
            continue
        for (env2, onum, purch, qty, _pid), no in orders.items():
            if env2 == env and purch == cid:
                out[(env, onum, purch, email, qty)] += nc * no
    return out


@pytest.mark.parametrize("which", DIRS)
def test_inner_join_pairs(spark, request, which):
    d = request.getfixturevalue(which)
    got = _bag(contents_views.customer_order_pairs(spark, d).collect(),
               ["env_id", "order_number", "purchaser", "email", "quantity"])
    assert got == _pairs(d)


@pytest.mark.parametrize("which", DIRS)
def test_top_buyer(spark, request, which):
    d = request.getfixturevalue(which)
    groups = {}
    for (env, onum, _p, email, qty), n in _pairs(d).items():
        g = groups.setdefault((env, email), [0, 0, 0])
        g[0] += n if onum is not None else 0
        if qty is not None:
            g[1] += qty * n
            g[2] += n
    best = {}
    for (env, email), (cnt, s, nn) in groups.items():
        qty = s if nn else None
        key = (qty is None, -(qty or 0), email is None, email or "")
        if env not in best or key < best[env][0]:
            best[env] = (key, (email, cnt, qty))
    expected = {env: v for env, (_, v) in best.items()}
    got = {r["env_id"]: (r["email"], r["orderCount"], r["orderQuantity"])
           for r in contents_views.top_buyers(spark, d, 1).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["odd"])
def test_set_operations(spark, request, which):
    d = request.getfixturevalue(which)
    stock = Counter()
    for (env, _q, pid), n in ref.contents(d, "products_on_hand").items():
        stock[(env, pid)] += n
    cat = Counter()
    for (env, pid, *_), n in ref.contents(d, "products").items():
        cat[(env, pid)] += n
    keys = set(stock) | set(cat)
    union = {k: stock[k] + cat[k] for k in keys}
    inter = {k: min(stock[k], cat[k]) for k in keys if min(stock[k], cat[k]) > 0}
    exc = {k: cat[k] - stock[k] for k in keys if cat[k] - stock[k] > 0}

    def as_map(df):
        return {(r["env_id"], r["product_id"]): r["copies"] for r in df.collect()}

    assert as_map(contents_views.product_ids_union(spark, d)) == union
    assert as_map(contents_views.product_ids_intersect(spark, d)) == inter
    assert as_map(contents_views.catalogue_without_stock(spark, d)) == exc


def test_contents_bag_matches_brute_force(spark, odd):
    got = _bag(changelogs.current_orders_bag(spark, odd).collect(),
               ["env_id", "order_number", "purchaser", "quantity", "product_id"])
    assert got == Counter(ref.contents(odd, "orders"))


def test_cumulative_windows(spark):
    from datetime import datetime, timezone

    from rowtide.plans.eventtime import cumulative_windows
    t = datetime(2026, 11, 5, 0, 25, tzinfo=timezone.utc)
    df = spark.createDataFrame([(t,)], "t timestamp")
    ends = sorted(r["window_end"].replace(tzinfo=None) for r in cumulative_windows(df, "t", 60, 15).collect())
    assert [e.minute for e in ends[:-1]] == [30, 45] and ends[-1].hour == 1
    starts = {r["window_start"].replace(tzinfo=None).minute for r in cumulative_windows(df, "t", 60, 15).collect()}
    assert starts == {0}


def test_repeat_rows_splits_large_counts(spark):
    from pyspark.sql import functions as F

    from rowtide.operators.changelog import REPEAT_CHUNK, repeat_rows
    df = spark.createDataFrame([("a", REPEAT_CHUNK * 2 + 3), ("b", 1), ("c", 0), ("d", -2)], "k string, n long")
    got = {r["k"]: r["count"] for r in repeat_rows(df, F.col("n")).groupBy("k").count().collect()}
    assert got == {"a": REPEAT_CHUNK * 2 + 3, "b": 1}


def test_orders_cumulating_matches_brute_force(spark, odd):
    from rowtide.plans.eventtime import orders_cumulating
    hour = 3600 * 1_000_000
    expected = Counter()
    units = {}
    for env, _pos, p, _rec in ref.valid_events(odd, "orders"):
        if p["op"] != "c":
            continue
        t = p["source"]["ts_ms"] * 1000
        day = t // (24 * hour) * (24 * hour)
        for end in range((t - day) // hour + 1, 25):
            key = (env, day, day + end * hour)
            expected[key] += 1
            q = p["after"].get("quantity")
            if q is not None:
                units[key] = units.get(key, 0) + q
    got = {}
    for r in orders_cumulating(spark, odd).collect():
        s = int(r["window_start"].timestamp() * 1_000_000)
        e = int(r["window_end"].timestamp() * 1_000_000)
        got[(r["env_id"], s, e)] = (r["orders"], r["units"])
    assert got == {k: (n, units.get(k)) for k, n in expected.items()}
