"""Every query with expected-result SQL equals DuckDB over the same tables (smallest scale)."""

import pytest

from quietline import jobs
from quietline.plans import reconcile, reports, steps
from tests.oracle import connect, mismatch


@pytest.fixture(scope="module")
def con(small_dir):
    return connect(small_dir)


def test_scan_days_matches_on_a_gap_free_range(spark, small_dir, con):
    # The smallest tables have a load every day of this range.
    df = steps.scan_days(spark, small_dir, "2023-11-07", "2023-11-20")
    sql = "SELECT * FROM usage_cdr WHERE LOAD_DATE BETWEEN DATE '2023-11-07' AND DATE '2023-11-20'"
    assert mismatch(df, con, sql) is None


def test_reports_read_a_finished_run(spark, small_dir, con, scratch):
    root = scratch + "/run"
    jobs.dormancy_run(spark, small_dir, "2024-03-20", stage_root=root)
    for job, sql in [
        (jobs.dormant_segment, reports.DORMANT_SEGMENT_SQL),
        (jobs.usage_totals, reports.USAGE_TOTALS_SQL),
        (jobs.refund_cancelled_usage, reports.REFUND_CANCELLED_USAGE_SQL),
        (jobs.idle_streak_histogram, reports.IDLE_STREAK_HISTOGRAM_SQL),
    ]:
        assert mismatch(job(spark, small_dir, stage_root=root), con, sql) is None


def test_kept_charges_equal_the_written_usage(spark, small_dir, scratch):
    outcomes = jobs.usage_reconciliation(spark, small_dir, stage_root=scratch + "/run")
    assert spark.read.parquet(scratch + "/run/usage_differences").count() == 0
    activity = spark.read.parquet(scratch + "/run/subs_activity").where("LOAD_DATE <> DATE '2024-01-10'")
    assert [str(r.LOAD_DATE) for r in reconcile.differing_loads(outcomes, activity).collect()] == ["2024-01-10"]
