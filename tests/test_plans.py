"""Physical plans: filters reach the scans, no Python runs, and work does not grow with the look-back."""

import io
import contextlib

from quietline.params import RunParams
from quietline.plans import run, stages
from quietline.plans.run import StageLocations
from quietline.sources.tables import RawTables


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_and_code_filters_reach_the_scans(spark, small_dir):
    raw = RawTables.from_folder(spark, small_dir)
    params = RunParams()
    cohort = stages.subscriber_base(raw, params)
    text = _plan_text(stages.subscriber_activity(raw.usage, cohort, params))
    assert "GreaterThanOrEqual(LOAD_DATE,2023-11-07)" in text
    assert "LessThanOrEqual(LOAD_DATE,2024-03-17)" in text
    assert "In(SRC, [CHA,CHR,GPRS,POST,PSA,ROAM])" in text
    assert "EqualTo(TIME_KEY,2023-12-01)" in text
    assert "CDR_ID" not in text.split("ReadSchema")[1].split("\n")[0]
    charges = _plan_text(stages.postpaid_daily_charges(raw.charges, cohort, params))
    assert "GreaterThanOrEqual(CREATION_DATE_KEY,2023-11-01)" in charges
    assert "LessThan(PERIOD_COVERAGE_START_DATE,2024-04-01)" in charges


def test_counter_has_no_python_and_fixed_shuffles(spark, small_dir):
    raw = RawTables.from_folder(spark, small_dir)
    texts = []
    for lookback in (30, 130):
        plan = stages.dormancy_plan(raw, RunParams("2024-03-20", lookback), check=False)
        texts.append(_plan_text(plan.counter))
    for text in texts:
        assert "PythonUDF" not in text and "EvalPython" not in text
    assert texts[0].count("Exchange") == texts[1].count("Exchange")


def test_job_count_does_not_grow_with_lookback(spark, small_dir, scratch):
    raw = RawTables.from_folder(spark, small_dir)
    tracker = spark.sparkContext.statusTracker()
    counts = []
    for lookback in (60, 130):
        group = f"lookback-{lookback}"
        spark.sparkContext.setJobGroup(group, "dormancy run")
        try:
            where = StageLocations(f"{scratch}/run{lookback}")
            run.run_dormancy(spark, raw, RunParams("2024-03-20", lookback), where)
        finally:
            spark.sparkContext.setJobGroup("", "")
        counts.append(len(tracker.getJobIdsForGroup(group)))
    # One job per day would mean well over 130; adaptive execution may add a few
    # stage jobs on larger inputs, but the count does not follow the look-back.
    assert counts[0] == counts[1]
    assert counts[1] < 60
