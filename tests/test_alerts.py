"""Stock-out alerts against a plain reading of the log, which comes in two files to a job that is started twice."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from rowtide.streaming import alerts, views
from tests import reference_decoder as ref

END = datetime(2026, 12, 3, tzinfo=timezone.utc)


def expected(data_dir):
    changes = defaultdict(list)
    for env, (_, partition, offset), p, _ in ref.valid_events(data_dir, "products_on_hand"):
        image = p["before"] if p["op"] == "d" else p["after"]
        when = datetime.fromtimestamp(0, timezone.utc) + timedelta(milliseconds=p["source"]["ts_ms"])
        if image.get("product_id") is not None:
            changes[env, image["product_id"]].append((when, partition, offset, p["op"] != "d" and image.get("quantity") == 0))
    out = set()
    for (env, product), log in changes.items():
        since = None
        for when, _, _, empty in [*sorted(log), (None, 0, 0, False)]:
            if empty:
                since = since or when
            elif since:
                if (when or END) - since >= timedelta(days=1):
                    out.add((env, product, since, since + timedelta(days=1), when))
                since = None
    return out


def test_alerts_of_a_log_that_comes_in_any_order(spark, odd, tmp_path):
    pq.write_table(pq.read_table(f"{odd}/connections.parquet"), tmp_path / "connections.parquet")
    log = pq.read_table(f"{odd}/source_records.parquet")
    work = str(tmp_path / "work")
    for k in range(2):
        # every second row, so that many changes come after later ones
        pq.write_table(log.take(list(range(k, len(log), 2))), tmp_path / f"source_records.parquet-{k}")
        found = alerts.stock_out_alerts(spark, str(tmp_path), work).collect()
    got = {(r[0], r[1], *[t and t.astimezone(timezone.utc) for t in r[2:]]) for r in found}
    assert len(found) == len(got) and got == expected(odd) and got
    sent = views.published(spark, work)
    assert {r["op"] for r in sent.select("op").distinct().collect()} == {"c", "d"}
