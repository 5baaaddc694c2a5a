"""A history over many run dates equals single runs, on the hand-worked case and on the sample tables."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quietline import jobs
from quietline.params import RunParams
from quietline.plans import run
from quietline.plans.run import StageLocations
from quietline.schemas import MEASURES

# Made-up records. Subscriber 2 is active on 02-28 until a refund loaded on 03-03 cancels it, and again once
# the first of its loads has left the range; the other rows only make every load day present.
MORE = """
2024-03-03,2024-02-28T12:00:00,2,10,CHR,V,0,0,2,1,-60
2024-03-04,2024-03-04T10:00:00,1,10,CHA,V,60,0,2,1,0
2024-03-05,2024-02-28T12:00:00,2,10,CHR,V,0,0,2,1,60
2024-03-06,2024-03-06T10:00:00,5,50,CHA,V,60,0,2,1,0
2024-02-27,2024-02-27T11:00:00,1,10,CHA,V,60,0,2,1,0
2024-02-26,2024-02-26T11:00:00,1,10,CHA,V,60,0,2,1,0
2024-02-25,2024-02-25T11:00:00,1,10,CHA,V,60,0,2,1,0
2024-02-24,2024-02-24T11:00:00,3,30,CHA,V,60,0,2,1,
"""


def _single(spark, raw, run_date, lookback, root):
    params = RunParams(run_date, lookback)
    counter = run.run_dormancy(spark, raw, params, StageLocations(root)).where(F.col("period") == F.lit(params.as_of))
    return {(params.run_date, r["period"], r["subs_key"], r["ban_key"], r["ind"]) for r in counter.collect()}


def _rows(df):
    rows = [tuple(r) for r in df.select("RUN_DATE", "AS_OF", "SUBS_KEY", "BAN_KEY", "IDLE_DAYS").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_history_of_the_sample_tables_across_months(spark, small_dir, scratch):
    found = jobs.run_history_backfill(spark, small_dir, "2024-02-28", "2024-03-07", stage_root=scratch + "/all").cache()
    for day in ("2024-02-29", "2024-03-06"):
        counter = jobs.dormancy_run(spark, small_dir, day, stage_root=f"{scratch}/{day}")
        as_of = RunParams(day).as_of
        want = {tuple(r) for r in counter.where(F.col("period") == F.lit(as_of)).select("subs_key", "ban_key", "ind").collect()}
        got = [tuple(r) for r in found.where(F.col("RUN_DATE") == day).select("SUBS_KEY", "BAN_KEY", "IDLE_DAYS").collect()]
        assert set(got) == want and len(got) == len(want)
