"""What views publish for each interval, against a replay in plain Python.

The log comes in files that are cut in the middle of intervals, and the view is stopped and started again.
"""

import json
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rowtide.streaming import views
from tests import reference_decoder as ref

SIX_HOURS = 6 * 3600 * 1_000_000


def cut_into_files(source, root):
    """A copy of a log in three files, cut by append time."""
    for name in ("connections", "view_specs"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), root / f"{name}.parquet")
    log = pq.read_table(f"{source}/source_records.parquet").sort_by("timestamp")
    times = log["timestamp"]
    cuts = [times[0].as_py(), times[len(log) // 3].as_py(), times[len(log) * 3 // 4].as_py(), times[-1].as_py() + timedelta(1)]
    for k in range(3):
        path = root / f"source_records.parquet-{k}"
        pq.write_table(log.filter(pc.and_(pc.greater_equal(times, cuts[k]), pc.less(times, cuts[k + 1]))), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return root


@pytest.fixture(scope="module")
def cut_log(odd, tmp_path_factory):
    return cut_into_files(odd, tmp_path_factory.mktemp("log"))


def batches(data_dir, tables):
    """(interval, environment, tables with messages, contents by table) after each interval with messages of an environment."""
    events, weights = defaultdict(list), defaultdict(Counter)
    for t in tables:
        for env, _, payload, record in ref.valid_events(data_dir, t):
            events[int(record["timestamp"].timestamp() * 1_000_000) // SIX_HOURS, env].append((t, payload))
    for b, env in sorted(events):
        for t, p in events[b, env]:
            columns = [n for n, _ in ref.DECLARED[t]]
            for image, ops, w in (("before", "ud", -1), ("after", "rcu", 1)):
                if p["op"] in ops:
                    weights[t, env][tuple(p[image].get(c) for c in columns)] += w
        yield b, env, {t for t, _ in events[b, env]}, {t: +weights[t, env] for t in tables}


def changes(data_dir, tables, result):
    """Removed and created rows of ``result(contents)``, a counter, after each interval."""
    before, out = defaultdict(Counter), Counter()
    for b, env, _, contents in batches(data_dir, tables):
        now = Counter(result(contents))
        for op, rows in (("d", before[env] - now), ("c", now - before[env])):
            out.update({(env, b * SIX_HOURS, op, *row): n for row, n in rows.items()})
        before[env] = now
    return out


def run(spark, cut_log, tmp_path, view):
    """Run a view over the log's first file, then, started again, over the others one by one; returns its changes."""
    data, work = tmp_path / "data", str(tmp_path / "work")
    data.mkdir()
    for path in sorted(cut_log.iterdir()):
        if path.name.endswith("-1"):
            assert view(spark, str(data), work).count()
        (data / path.name).symlink_to(path)
    rows = view(spark, str(data), work, max_files_per_trigger=1).collect()
    return Counter((r["env_id"], int(r["batch_start"].timestamp() * 1_000_000), *r[2:]) for r in rows)


def stock_range(contents):
    known = [q for q, _ in contents["products_on_hand"] if q is not None]
    return {(min(known, default=None), max(known, default=None)): 1} if contents["products_on_hand"] else {}


def leaders(contents):
    units = defaultdict(list)
    for (_, purchaser, quantity, product), n in contents["orders"].items():
        if None not in (purchaser, product):
            units[product, purchaser] += [quantity * n] if quantity is not None else []
    rows = defaultdict(list)
    for (product, purchaser), q in units.items():
        rows[product].append((not q, -sum(q), purchaser, sum(q) if q else None))
    return {(product, k + 1, purchaser, total): 1 for product, r in rows.items() for k, (_, _, purchaser, total) in enumerate(sorted(r)[:3])}


def outer_join(contents):
    out = Counter()
    customers, orders = contents["customers"], contents["orders"]
    for (i, _, _, email), n in customers.items():
        met = [(o, m) for o, m in orders.items() if o[1] == i and i is not None]
        out.update(Counter({(i, email, o[0], o[2]): n * m for o, m in met}) if met else {(i, email, None, None): n})
    ids = {c[0] for c in customers} - {None}
    for o, m in orders.items():
        out.update({} if o[1] in ids else {(None, None, o[0], o[2]): m})
    return out


@pytest.mark.parametrize("view, tables, result", [
    (views.stock_ranges_live, ["products_on_hand"], stock_range),
    (views.product_leaders_live, ["orders"], leaders),
    (views.customer_orders_live, ["customers", "orders"], outer_join),
], ids=["stock range", "product leaders", "customer orders"])
def test_changes_of_each_interval(spark, odd, cut_log, tmp_path, view, tables, result):
    assert run(spark, cut_log, tmp_path, view) == changes(odd, tables, result)


def test_running_totals_by_order_date(spark, odd, cut_log, tmp_path, monkeypatch):
    monkeypatch.setitem(ref.DECLARED, "orders", [*ref.DECLARED["orders"], ("order_date", "INT")])

    def to_date(contents):
        orders = [(date(1970, 1, 1) + timedelta(o[4]), o[2], n) for o, n in contents["orders"].items() if o[4] is not None]
        known = {d: [q * n for e, q, n in orders if e <= d and q is not None] for d, _, _ in orders}
        return {(d, sum(q) if q else None): 1 for d, q in known.items()}

    assert run(spark, cut_log, tmp_path, views.sales_to_date_live) == changes(odd, ["orders"], to_date)


def test_changes_of_declared_views(spark, odd, cut_log, tmp_path):
    """The views' queries are few, so each is written out here."""
    def total(c):
        known = [q * n for (q, _), n in c["products_on_hand"].items() if q is not None]
        return [{"summed": sum(known) if known else None}]

    def buyer(c):
        groups = defaultdict(list)
        for (i, _, _, email), n in c["customers"].items():
            groups[email] += [(o, n * m) for o, m in c["orders"].items() if o[1] == i and i is not None]
        rows = []
        for email, found in groups.items():
            known = [o[2] * n for o, n in found if o[2] is not None]
            if found:
                rows.append((not known, -sum(known), email is None, email or "", {
                    "email": email, "orderCount": sum(n for o, n in found if o[0] is not None), "orderQuantity": sum(known) if known else None}))
        return [min(rows, key=lambda r: r[:4])[4]] if rows else []

    def demand(c):
        groups = defaultdict(list)
        for (_, _, quantity, product), n in c["orders"].items():
            groups[product] += [quantity * n] if quantity is not None else []
        return [{"product_id": p, "ordered": sum(q) if q else None} for p, q in groups.items()]

    def nearly_out(c):
        return [{"product_id": p, "quantity": q} for (q, p), n in c["products_on_hand"].items() if q is not None and 0 <= q <= 2 for _ in range(n)]

    specs = ref.load(odd, "view_specs")
    queries = {"summed FROM products_on_hand": total, "LIMIT 1": buyer, "AS ordered FROM orders": demand, "BETWEEN 0 AND 2": nearly_out}
    before, expected = defaultdict(Counter), Counter()
    for b, env, touched, contents in batches(odd, ref.DECLARED):
        for s in specs:
            if s["env_id"] == env and touched & set(s["source_tables"]):
                [query] = [f for text, f in queries.items() if text in s["query_sql"]]
                now = Counter(json.dumps(row, sort_keys=True) for row in query(contents))
                for op, rows in (("d", before[s["view_id"]] - now), ("c", now - before[s["view_id"]])):
                    expected.update({(s["view_id"], b * SIX_HOURS, op, row): n for row, n in rows.items()})
                before[s["view_id"]] = now
    got = views.sql_view_changes(spark, str(cut_log), str(tmp_path / "work")).collect()
    assert Counter((r["view_id"], int(r["batch_start"].timestamp() * 1_000_000), r["op"], json.dumps(json.loads(r["result"]), sort_keys=True))
                   for r in got) == expected
