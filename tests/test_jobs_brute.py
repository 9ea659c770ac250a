"""Jobs over topics, offsets and snapshots, checked against plain Python."""

import base64
import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from rowtide.plans import capture, changelogs, contents_views, eventtime, results, snapshots
from tests import reference_decoder as ref

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MS = timedelta(milliseconds=1)


@pytest.fixture(params=["odd", "sf001"])
def data(request):
    return request.getfixturevalue(request.param)


def _same(df, expected):
    """Compare as bags; lists count as tuples and times as UTC."""
    def plain(v):
        if isinstance(v, datetime):
            return v.astimezone(UTC) if v.tzinfo else v.replace(tzinfo=UTC)
        return tuple(v) if isinstance(v, list) else v
    got = Counter(tuple(map(plain, r)) for r in df.collect())
    want = Counter(tuple(map(plain, r)) for r in expected)
    assert got and got == want


def _day(days):
    return None if days is None else date(1970, 1, 1) + timedelta(days=days)


def _at(payload):
    return EPOCH + payload["source"]["ts_ms"] * MS


def test_logical_types(spark, data):
    rows = []
    for table in ("orders", "products"):
        for _, pos, p, _ in ref.valid_events(data, table):
            if p.get("after") is None:
                continue
            price = p["after"].get("unit_price") if table == "products" else None
            if price is not None:
                price = Decimal(int.from_bytes(base64.b64decode(price), "big", signed=True)).scaleb(-2)
            rows.append((*pos, _day(p["after"].get("order_date") if table == "orders" else None), price))
    _same(capture.logical_types(spark, data).select("topic", "partition", "offset", "order_date", "unit_price"), rows)


def test_product_json(spark, data):
    rows = []
    for pos, (_, table, r) in ref.messages(data).items():
        if table != "products" or r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"])
        except ValueError:
            rows.append((*pos, False, None, None))
            continue
        after = ((doc.get("payload") or {}).get("after")) if isinstance(doc, dict) else None
        rows.append((*pos, True, None if after is None else list(after), None if after is None else after.get("name")))
    _same(capture.product_json(spark, data).select("topic", "partition", "offset", "valid_json", "after_fields", "name"), rows)


def test_schema_drift(spark, data):
    found = defaultdict(lambda: [0, set(), set()])
    for table, fields in ref.DECLARED.items():
        names = {n for n, _ in fields}
        for _, (topic, _, _), p, _ in ref.valid_events(data, table):
            image = set(p["after"] if p.get("after") is not None else p["before"])
            if image != names:
                found[topic][0] += 1
                found[topic][1].update(image - names)
                found[topic][2].update(names - image)
    _same(capture.schema_drift(spark, data).select("topic", "drifted", "extra_fields", "missing_fields"),
          [(t, n, sorted(more), sorted(less)) for t, (n, more, less) in found.items()])


def test_consumer_lag(spark, data):
    offsets = defaultdict(set)
    for r in ref.load(data, "source_records"):
        offsets[r["topic"], r["partition"]].add(r["offset"])
    latest = {}
    for c in ref.load(data, "committed_offsets"):
        key = c["group_id"], c["topic"], c["partition"]
        o = c["committed_offset"]
        latest[key] = max(latest.get(key, (EPOCH,)), (c["committed_at"], o is not None, o or 0))
    rows = []
    for (group, topic, part), (_, known, o) in latest.items():
        have = offsets.get((topic, part), set())
        rows.append((group, topic, part, o if known else None, max(have) + 1 if have else None,
                     sum(1 for x in have if not known or x >= o)))
    _same(capture.consumer_lag(spark, data), rows)


def test_customer_strings(spark, data):
    rows = []
    for (env, cid, first, last, email), n in ref.contents(data, "customers").items():
        norm = None if email is None else "".join(c.lower() if len(c.lower()) == 1 else c.lower()[0] for c in email.strip(" "))
        domain = norm.rsplit("@", 1)[1] if norm and "@" in norm else None
        full = None if first is None or last is None else f"{first} {last}"
        rows += [(env, cid, norm, domain, None if first is None else len(first), full)] * n
    _same(contents_views.customer_strings(spark, data), rows)


def _result_messages(data):
    return {(r["topic"], r["partition"], r["offset"]): r for r in ref.load(data, "view_records")}


def test_leader_tenure(spark, data):
    until = datetime(2026, 12, 3, tzinfo=UTC)
    parts = defaultdict(list)
    for (topic, part, offset), r in _result_messages(data).items():
        if topic.endswith(".top_buyer") and r["value"] is not None:
            parts[topic, part].append((r["timestamp"], offset, json.loads(r["value"])))
    out = defaultdict(lambda: [0, 0])
    for key, msgs in parts.items():
        msgs.sort(key=lambda m: m[:2])
        for (at, _, m), (end, *_) in zip(msgs, [*msgs[1:], (until,)]):
            if m["op"] == "c":
                group = out[(*key, m["after"].get("email"))]
                group[0] += 1
                group[1] += (end - at) // MS
    _same(results.leader_tenure(spark, data), [(*k, *v) for k, v in out.items()])


def test_result_history(spark, data):
    net = Counter()
    for (topic, *_), r in _result_messages(data).items():
        if r["value"] is None or r["timestamp"] > datetime(2026, 11, 19, tzinfo=UTC):
            continue
        m = json.loads(r["value"])
        row = m["after"] if m["op"] == "c" else m["before"]
        net[topic, json.dumps(row, sort_keys=True)] += 1 if m["op"] == "c" else -1
    got = Counter((r["topic"], json.dumps(json.loads(r["row"]), sort_keys=True))
                  for r in results.result_history_as_of(spark, data).collect())
    assert got and got == +net


def test_stock_totals_between(spark, data):
    def totals(until):
        net, envs = Counter(), set()
        for env, _, p, _ in ref.valid_events(data, "products_on_hand"):
            if _at(p) > until:
                continue
            envs.add(env)
            for image, w, ops in ((p.get("before"), -1, "ud"), (p.get("after"), 1, "rcu")):
                if p["op"] in ops:
                    net[env, image.get("product_id"), image.get("quantity")] += w
        known = {env: [q * n for (e, _, q), n in net.items() if e == env and n > 0 and q is not None] for env in envs}
        return {env: sum(v) if v else None for env, v in known.items()}
    old, new = (totals(datetime(2026, 11, d, tzinfo=UTC)) for d in (12, 19))
    changed = [e for e in old.keys() | new.keys() if (e in old, old.get(e)) != (e in new, new.get(e))]
    _same(changelogs.stock_totals_between(spark, data).select("env_id", "op", "summed"),
          [(e, op, t[e]) for e in changed for op, t in (("d", old), ("c", new)) if e in t])


def test_order_calendar(spark, data):
    rows = []
    for _, pos, p, _ in ref.valid_events(data, "orders"):
        if p["op"] == "c":
            at, ordered = _at(p), _day(p["after"].get("order_date"))
            day = at.date()
            rows.append((*pos, at, day, at.hour, at.isoweekday(), day - timedelta(days=at.weekday()), ordered,
                         None if ordered is None else (day - ordered).days))
    _same(eventtime.order_calendar(spark, data), rows)


def test_snapshot_diff(spark, data):
    reads = defaultdict(lambda: defaultdict(lambda: defaultdict(Counter)))
    times = {}
    for r in ref.load(data, "stock_snapshots"):
        key = r["env_id"], r["snapshot_id"]
        times[key] = min(times.get(key, r["taken_at"]), r["taken_at"])
        reads[r["env_id"]][r["snapshot_id"]][r["product_id"]][r["quantity"]] += 1
    rows = []
    for env, by_read in reads.items():
        ids = sorted(by_read, key=lambda s: (times[env, s], s))
        for old_id, new_id in zip(ids, ids[1:]):
            old, new = by_read[old_id], by_read[new_id]
            for product in set(old) | set(new):
                a, b = old.get(product, Counter()), new.get(product, Counter())
                gone, come = list((a - b).elements()), list((b - a).elements())
                if a.total() == b.total() == 1:
                    rows += [(env, new_id, product, "u", q, come[0]) for q in gone]
                else:
                    rows += [(env, new_id, product, "d", q, None) for q in gone]
                    rows += [(env, new_id, product, "c", None, q) for q in come]
    _same(snapshots.snapshot_diff(spark, data), rows)
