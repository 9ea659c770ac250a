"""Jobs that use the change log's events more than once read the log itself only once."""

import pytest

from rowtide.plans import capture, changelogs


@pytest.mark.parametrize("job", [capture.late_changes_report, changelogs.stock_totals_between, changelogs.late_stock_changes])
def test_result_comes_from_stored_events(spark, sf001, job):
    files = job(spark, sf001).inputFiles()
    assert files and not any("source_records" in f for f in files)
