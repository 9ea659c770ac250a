"""Restarts: committed positions, reads captured once, archives and totals without input. Made-up input is marked."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.catalog import TOPIC_RECORD_SCHEMA
from rowtide.plans import changelogs, snapshots
from rowtide.streaming import archive, resume, views
from tests import reference_decoder as ref


def unread(data_dir):
    """Every position that each view has still to read, in plain Python."""
    commits = {}
    for c in ref.load(data_dir, "committed_offsets"):
        if c["committed_offset"] is not None:
            key = (c["group_id"], c["topic"], c["partition"])
            commits[key] = max(commits.get(key, (c["committed_at"], -1)), (c["committed_at"], c["committed_offset"]))
    positions = {(r["topic"], r["partition"], r["offset"]) for r in ref.load(data_dir, "source_records")}
    return {(v["view_id"], t, p, o) for v in ref.load(data_dir, "view_specs") for t, p, o in positions
            if t in {f"{v['env_id']}.{v['db_name']}.{s}" for s in v["source_tables"]}
            and o >= commits.get((f"view-{v['view_id']}", t, p), (None, -1))[1]}


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_views_catch_up_from_their_last_commit(spark, request, which):
    data = request.getfixturevalue(which)
    rows = [tuple(r) for r in resume.view_catch_up(spark, data).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == unread(data)


def test_a_live_view_starts_where_its_group_stopped(spark, odd, tmp_path):
    view = 7001
    stream = resume.resumed_stream(spark, odd, view).select("topic", "partition", "offset")
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(
        availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert {(view, *r) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {r for r in unread(odd) if r[0] == view}
    state = views.run_view(spark, odd, ["products_on_hand"], views.stock_total_step, str(tmp_path / "view"),
                           records=resume.resumed_stream(spark, odd, view))
    assert {r["env_id"] for r in views.stock_totals_state(state).collect()} <= {"acme_shop"}


def test_a_read_is_published_once(spark, odd, tmp_path):
    out = str(tmp_path / "out")

    def published():
        return Counter((r["topic"], r["key"], r["value"]) for r in spark.read.parquet(out).collect())

    snapshots.snapshot_capture(spark, odd, out, str(tmp_path / "state"))
    first = published()
    assert first
    # stopped before the reads were remembered, then started again
    snapshots.snapshot_capture(spark, odd, out, str(tmp_path / "new-state"))
    assert published() == first
    snapshots.snapshot_capture(spark, odd, out, str(tmp_path / "new-state"))
    assert published() == first


def test_empty_topics_and_late_beginnings(spark, odd, tmp_path):
    for name in ("view_records", "source_records"):
        spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert archive.result_archive(spark, str(tmp_path)).collect() == []
    whole = changelogs.stock_totals_hourly(spark, odd).agg(F.min("as_of")).first()[0]
    assert changelogs.stock_totals_hourly(spark, odd, changelogs.utc("2026-11-01 00:00:00")).collect() == []
    assert whole is not None


def test_archive_holds_each_message_once(spark, odd, tmp_path):
    expected = {(r["topic"], r["partition"], r["offset"]): r["value"] and r["value"].decode() for r in ref.load(odd, "view_records")}
    for checkpoint in ("a", "b"):
        archive.archive_results(spark, odd, str(tmp_path / "archive"), str(tmp_path / checkpoint))
        rows = spark.read.schema(archive.ARCHIVED).parquet(str(tmp_path / "archive")).collect()
        assert len(rows) == len(expected)
        assert {(r["topic"], r["partition"], r["offset"]): r["value"] for r in rows} == expected
