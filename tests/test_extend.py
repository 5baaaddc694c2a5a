"""Bringing a finished run up to date, on the hand-worked case with late and corrected loads added."""

import datetime as dt
from dataclasses import replace

import pytest

from quietline import jobs
from quietline.params import RunParams
from quietline.plans import run
from quietline.plans.run import StageLocations
from tests import hand_case

# Made-up records. Day 03-03 brings a late call of subscriber 3 for 02-27 and a refund that cancels
# subscriber 6's call of 03-02; load 02-27, which leaves the range, held subscriber 7's only record of that day.
LATE = """
2024-03-03,2024-02-27T10:00:00,3,30,CHA,V,60,0,2,1,0
2024-03-03,2024-03-03T10:00:00,2,10,CHA,V,60,0,2,1,0
2024-03-04,2024-03-04T10:00:00,2,10,CHA,V,60,0,2,1,0
2024-03-05,2024-03-05T10:00:00,2,10,CHA,V,60,0,2,1,0
2024-02-27,2024-02-27T11:00:00,1,10,CHA,V,60,0,2,1,0
2024-02-26,2024-02-26T11:00:00,1,10,CHA,V,60,0,2,1,0
"""


@pytest.fixture(scope="module")
def raw(spark):
    raw = hand_case.raw_tables(spark)
    return replace(raw, usage=raw.usage.union(hand_case.frame(spark, hand_case.USAGE, LATE)).cache())


def _rows(df):
    return sorted(tuple(r) for r in df.select("period", "subs_key", "ban_key", "ind").collect())


def test_a_new_cohort_month_runs_all_steps(spark, small_dir, scratch):
    where = StageLocations(scratch + "/run")
    jobs.dormancy_run(spark, small_dir, "2024-02-29", stage_root=where.root)
    extended = jobs.incremental_daily_inc(spark, small_dir, "2024-03-01", stage_root=where.root)
    assert _rows(extended) == _rows(jobs.dormancy_run(spark, small_dir, "2024-03-01", stage_root=scratch + "/fresh"))


def test_the_counter_runs_alone_on_finished_stage_tables(spark, small_dir, scratch):
    want = _rows(jobs.dormancy_run(spark, small_dir, "2024-03-20", stage_root=scratch + "/run"))
    assert _rows(jobs.daily_idle_days(spark, "/no/such/folder", stage_root=scratch + "/run")) == want


def test_a_run_needs_a_date(spark, small_dir):
    with pytest.raises(TypeError, match="run_date"):
        jobs.dormancy_run(spark, small_dir)
    with pytest.raises(ValueError, match="missing"):
        jobs.dormancy_run(spark, small_dir, None)


def test_a_run_sums_the_invoices_once(spark, raw, scratch, monkeypatch):
    plans = []
    write = run.write_daily_idle_days
    keep = lambda charges: plans.append(charges._jdf.queryExecution().optimizedPlan().toString())
    monkeypatch.setattr(run, "write_daily_idle_days", lambda s, p, where, charges, *rest: keep(charges) or write(s, p, where, charges, *rest))
    assert run.run_dormancy(spark, raw, RunParams("2024-03-07", 5), StageLocations(scratch + "/run")).count() > 0
    # The billed months that were written are spread again for the counter.
    assert "InMemoryRelation" in plans[0]
