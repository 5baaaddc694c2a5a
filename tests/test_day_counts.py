"""Reports on the counter neither gather nor sort the days of each key in tasks sized for one row per key."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quietline import jobs
from quietline.functions import joins
from quietline.operators.charges import prorate_daily
from quietline.operators.ledger import daily_ledger
from quietline.operators.streaks import previous_day
from quietline.params import RunParams
from quietline.plans.reports import account_idle_days, dormancy_transitions, longest_idle_run, monthly_active_subscribers, segment_dormancy_trend
from quietline.plans.stages import ledger_rows
from quietline.schemas import MEASURES

START = dt.date(2024, 1, 30)


@pytest.fixture(scope="module")
def counter(spark):
    """Three made-up keys on four days: always active, idle from the second day on, and active on the third only."""
    idle = F.array(F.array(*map(F.lit, (0, 0, 0, 0))), F.array(*map(F.lit, (0, 1, 2, 3))), F.array(*map(F.lit, (1, 2, 0, 1))))
    return spark.range(12).select(
        F.date_add(F.lit(START), (F.col("id") % 4).cast("int")).alias("period"), F.floor(F.col("id") / 4).alias("subs_key"),
        F.lit(7).alias("ban_key"), idle[F.floor(F.col("id") / 4).cast("int")][(F.col("id") % 4).cast("int")].alias("ind"),
    )


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_transitions_are_differences_of_daily_counts(counter):
    found = dormancy_transitions(counter)
    assert "subs_key" not in _plan(found)
    assert [tuple(r)[1:] for r in found.orderBy("period").collect()] == [(1, 0, 1), (0, 1, 1), (1, 0, 1)]


def test_active_keys_of_a_month_are_seen_on_its_last_day(counter):
    found = monthly_active_subscribers(counter, START)
    assert "subs_key" not in _plan(found)
    assert [tuple(r)[1:] for r in found.orderBy("MONTH").collect()] == [(2, 2, 3), (2, 2, 3)]


def test_days_are_dealt_out_anew_before_they_are_sorted(counter):
    assert "RepartitionByExpression" in _plan(previous_day(counter, ["subs_key", "ban_key"]))


def test_months_are_spread_over_days_in_many_tasks(spark):
    months = spark.range(100).groupBy(F.col("id").alias("SUBS_KEY"), F.col("id").alias("BAN_KEY")).agg(
        F.lit(dt.date(2024, 1, 1)).alias("PERIOD"), F.sum("id").alias("ACTIVITY_AMT")
    )
    days = prorate_daily(months, START)
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert days.rdd.getNumPartitions() == parts
    no_usage = {c: F.lit(0) for c in ("VOICE_DUR_MIN", "DATA_VLM_MB", "OUT_SMS_AMT", "OUT_MMS_AMT")}
    ledger = daily_ledger(days.withColumnRenamed("TIME_KEY", "PERIOD").withColumns(no_usage))
    assert ledger.rdd.getNumPartitions() == parts
    assert ledger.count() == 3100


def test_longest_run_is_hashed_and_peaks_on_its_first_day(counter):
    found = longest_idle_run(counter)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    days = [START, dt.date(2024, 2, 2), dt.date(2024, 1, 31)]
    assert [tuple(r)[2:] for r in found.orderBy("SUBS_KEY").collect()] == list(zip((0, 3, 2), days, strict=True))


def test_days_are_not_sorted_to_get_their_profile(spark, counter):
    cohort = spark.range(3).select(
        F.col("id").alias("SUBS_KEY"), F.lit(7).alias("BAN_KEY"), F.lit("SMART").alias("PP_GROUP_TYPE"), F.lit(1).alias("PREPAID_IND"),
        F.lit(START).alias("INFLOW_PERIOD"), F.lit(1).alias("ACCOUNT_TYPE_KEY"),
    )
    found = segment_dormancy_trend(counter, cohort)
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert [r["ACTIVE"] for r in found.orderBy("period").collect()] == [2, 1, 2, 1]


def test_days_are_sorted_in_many_tasks(spark, counter):
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert previous_day(counter.withColumn("ban_key", F.col("subs_key")), ["subs_key", "ban_key"]).rdd.getNumPartitions() == parts


def test_days_of_accounts_are_not_sorted_to_count_subscribers(spark):
    cohort = spark.range(3).select(F.col("id").alias("SUBS_KEY"), (F.col("id") % 1 + 7).alias("BAN_KEY"))
    ledger = cohort.where("SUBS_KEY = 1").select(
        "*", F.lit(START).alias("PERIOD"), *[F.lit(1).alias(m) for m in ("VOICE_DUR_MIN", "DATA_VLM_MB", "OUT_SMS_AMT", "OUT_MMS_AMT", "CHARGE_AMT")]
    )
    found = account_idle_days(cohort, ledger, START, dt.date(2024, 1, 31))
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[1:] for r in found.orderBy("period").collect()] == [(7, 3, 0), (7, 3, 1)]


def test_only_months_are_shuffled_for_the_ledger_not_their_days(spark):
    key = [F.col("id").alias("SUBS_KEY"), F.col("id").alias("BAN_KEY")]
    months = spark.range(100).select(*key, F.lit(dt.date(2024, 1, 1)).alias("PERIOD"), F.lit(31.0).alias("ACTIVITY_AMT"))
    day = {"PERIOD": F.lit(START), "LOAD_DATE": F.lit(dt.date(2024, 1, 9)), **dict.fromkeys(MEASURES, F.lit(1))}
    usage = spark.range(100).select(*key).withColumns(day)
    ledger = daily_ledger(ledger_rows(usage, prorate_daily(months, "2024-03-15"), RunParams("2024-03-20")))
    spread = ledger._jdf.queryExecution().executedPlan().toString().split("Generate explode")
    assert spread[0].count("Exchange") == 1 and spread[1].count("Exchange") == 1
    assert ledger.count() == 3100


@pytest.mark.parametrize("report", ["revenue_at_risk", "null_charge_hidden_usage", "refund_cancelled_usage", "reactivation_drivers"])
def test_more_subscribers_get_more_tasks(spark, small_dir, monkeypatch, report):
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 2)
    found = {int(n) for n in re.findall(r"RepartitionByExpression \[.*?\], (\d+)", _plan(getattr(jobs, report)(spark, small_dir)))}
    assert len(found) == 1 and min(found) > least
