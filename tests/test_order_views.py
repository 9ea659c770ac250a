"""Views that depend on the time of orders, against a plain reading of the log after each interval.

Every log comes in three files to a view that is stopped and started again. In the second log, append times are
made up, so that most changes come long after later ones.
"""

import json
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.streaming import order_views, views
from tests import reference_decoder as ref
from tests.test_view_changes import SIX_HOURS, cut_into_files, run

HALF_HOUR = timedelta(minutes=30)


def when(payload):
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(milliseconds=payload["source"]["ts_ms"])


@pytest.fixture(scope="module", params=["as it came", "in any order"])
def log(request, odd, tmp_path_factory):
    """A folder with a whole log, and one with the same log in files."""
    whole = tmp_path_factory.mktemp("whole")
    for name in ("connections", "view_specs"):
        pq.write_table(pq.read_table(f"{odd}/{name}.parquet"), whole / f"{name}.parquet")
    records = pq.read_table(f"{odd}/source_records.parquet")
    if request.param == "in any order":
        times = [1_793_000_000_000_000 + zlib.crc32(f"{r['topic']} {r['partition']} {r['offset']}".encode()) % 12 * SIX_HOURS // 2
                 for r in records.select(["topic", "partition", "offset"]).to_pylist()]
        place = records.schema.get_field_index("timestamp")
        records = records.set_column(place, "timestamp", pa.array(times, pa.int64()).cast(records.schema.field("timestamp").type))
    pq.write_table(records, whole / "source_records.parquet")
    return str(whole), cut_into_files(whole, tmp_path_factory.mktemp("log"))


def changes(data_dir, tables, result):
    """Removed and created rows of ``result(messages by table)`` of each environment after each interval."""
    arrived = defaultdict(list)
    for t in tables:
        for env, (_, partition, offset), p, record in ref.valid_events(data_dir, t):
            key = json.loads(record["key"])["payload"] if record["key"] else None
            arrived[int(record["timestamp"].timestamp() * 1_000_000) // SIX_HOURS, env].append((t, (when(p), partition, offset), p, key))
    logs, before, out = defaultdict(lambda: {t: [] for t in tables}), defaultdict(set), Counter()
    for b, env in sorted(arrived):
        for t, *message in arrived[b, env]:
            logs[env][t].append(message)
        now = set(result(logs[env]))
        for op, rows in (("d", before[env] - now), ("c", now - before[env])):
            out.update((env, b * SIX_HOURS, op, *row) for row in rows)
        before[env] = now
    return out


def emails(log):
    versions = defaultdict(list)
    for place, p, key in log["customers"]:
        if key and isinstance(key.get("id"), int):
            versions[key["id"]].append((place, p))
    for place, p, _ in log["orders"]:
        if p["op"] != "d":
            image = p["after"]
            known = [v for v in versions[image.get("purchaser")] if v[0][0] <= place[0]]
            last = max(known, key=lambda v: v[0])[1] if known else {"op": "d"}
            matched = last["op"] != "d"
            yield (*place[1:], image.get("order_number"), image.get("purchaser"), last["after"].get("email") if matched else None, matched)


def sessions(log):
    orders, times = defaultdict(list), defaultdict(list)
    for place, p, _ in log["orders"]:
        orders[(p["before"] if p["op"] == "d" else p["after"]).get("order_number")].append((place, p))
    for number, found in orders.items():
        last = max(found, key=lambda m: m[0])[1]
        created = [place[0] for place, p in found if p["op"] == "c"]
        if None not in (number, (last["after"] or {}).get("purchaser")) and last["op"] != "d" and created:
            times[last["after"]["purchaser"]].append(max(created))
    for purchaser, found in times.items():
        found.sort()
        first = 0
        for k in range(1, len(found) + 1):
            if k == len(found) or found[k] - found[k - 1] > HALF_HOUR:
                yield purchaser, found[first], found[k - 1] + HALF_HOUR, k - first
                first = k


@pytest.mark.parametrize("view, tables, result", [
    (order_views.order_emails_live, ["customers", "orders"], emails),
    (order_views.buying_sessions_live, ["orders"], sessions),
], ids=["order emails", "buying sessions"])
def test_changes_of_each_interval(spark, log, tmp_path, view, tables, result):
    whole, files = log
    got = Counter({tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row): n
                   for row, n in run(spark, files, tmp_path, view).items()})
    assert got == changes(whole, tables, result) and got


@pytest.fixture
def turned_log(odd, tmp_path_factory):
    """The log with made-up offsets and append times that put the latest changes first, so most orders come too late."""
    root = tmp_path_factory.mktemp("turned")
    for name in ("connections", "view_specs"):
        pq.write_table(pq.read_table(f"{odd}/{name}.parquet"), root / f"{name}.parquet")
    records = pq.read_table(f"{odd}/source_records.parquet")
    offsets = [10_000_000 - offset for offset in records["offset"].to_pylist()]
    for name, values in (("offset", offsets), ("timestamp", [offset * 1_000_000 for offset in offsets])):
        place = records.schema.get_field_index(name)
        records = records.set_column(place, name, pa.array(values, pa.int64()).cast(records.schema.field(name).type))
    pq.write_table(records, root / "source_records.parquet")
    return str(root)


@pytest.mark.parametrize("source", ["odd", "turned_log"])
def test_windows_are_published_once(spark, request, source, tmp_path, tmp_path_factory):
    odd = request.getfixturevalue(source)

    def run_windows(*args, **options):
        return order_views.closed_order_windows(*args, **options).withColumnRenamed("window_start", "batch_start").select(
            "env_id", "batch_start", "orders", "units", "dropped")

    got = run(spark, cut_into_files(odd, tmp_path_factory.mktemp("log")), tmp_path, run_windows)
    partitions = defaultdict(list)
    for env, (_, partition, offset), p, _ in ref.valid_events(odd, "orders"):
        partitions[env, partition].append((offset, when(p), p))
    counts, ends = defaultdict(lambda: [0, [], 0]), defaultdict(list)
    delay, size = timedelta(seconds=5), timedelta(minutes=5)
    for (env, _), messages in partitions.items():
        latest = None
        for _, t, p in sorted(messages, key=lambda m: m[0]):
            start = t - (t - datetime.fromtimestamp(0, timezone.utc)) % size
            if p["op"] == "c" and latest and latest - delay >= start + size:
                counts[env, start][2] += 1
            elif p["op"] == "c":
                counts[env, start][0] += 1
                counts[env, start][1] += [q for q in [p["after"].get("quantity")] if q is not None]
            latest = max(latest or t, t)
        ends[env].append(latest - delay)
    expected = {(env, int(start.timestamp() * 1_000_000), n, sum(q) if q else None, dropped)
                for (env, start), (n, q, dropped) in counts.items() if start + size <= min(ends[env])}
    assert set(got) == expected and set(got.values()) == {1}
    sent = views.published(spark, str(tmp_path / "work")).collect()
    assert {r["op"] for r in sent} == {"c"} and len({(r["topic"], json.loads(r["value"])["after"]["window_start"]) for r in sent}) == len(sent)
    if source == "odd":
        assert len(sent) >= len([row for row in expected if row[2]])
    else:
        assert sum(row[4] for row in expected)
