import datetime as dt

from pyspark.sql import functions as F

from quietline.params import RunParams
from quietline.plans import stages
from quietline.operators.streaks import idle_streak, previous_day
from quietline.operators.ledger import densify_days, flag_activity, daily_ledger
from tests import hand_case as case


def _by_key(df):
    out = {}
    for r in df.orderBy("subs_key", "period").collect():
        out.setdefault(r["subs_key"], []).append(r["ind"])
    return out


def test_cohort_drops_status_plan_month_and_account(spark):
    raw = case.raw_tables(spark)
    cohort = stages.subscriber_base(raw, RunParams("2024-03-07", 5))
    rows = {r["SUBS_KEY"]: r for r in cohort.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[2]["PP_GROUP_TYPE"] == "OTHER"
    assert rows[1]["PP_GROUP_TYPE"] == "BUNDLE"
    assert rows[3]["INFLOW_PERIOD"] == dt.date(2020, 2, 1)
    assert cohort.columns[:3] == ["TIME_KEY", "INFLOW_PERIOD", "ACCOUNT_TYPE_KEY"]


def test_activity_keeps_one_row_per_load(spark):
    raw = case.raw_tables(spark)
    params = RunParams("2024-03-07", 5)
    plan = stages.dormancy_plan(raw, params)
    sub2 = plan.activity.where("SUBS_KEY = 2 AND PERIOD = DATE'2024-02-28'")
    assert sorted(r["VOICE_DUR_MIN"] for r in sub2.collect()) == [0.5, 1.5]


def test_prorated_charges(spark):
    raw = case.raw_tables(spark)
    plan = stages.dormancy_plan(raw, RunParams("2024-03-07", 5))
    rows = plan.post_charge.collect()
    assert len(rows) == 60
    by_key = {}
    for r in rows:
        by_key.setdefault(r["SUBS_KEY"], []).append(r["CHARGE_AMT"])
    assert sorted(by_key) == [3, 4]
    assert len(by_key[4]) == 29 and set(by_key[4]) == {1.0}
    assert len(by_key[3]) == 31 and set(by_key[3]) == {2.0}


def test_counter_matches_hand_worked_values(spark):
    raw = case.raw_tables(spark)
    plan = stages.dormancy_plan(raw, RunParams("2024-03-07", 5))
    assert plan.counter.count() == 42
    assert _by_key(plan.counter) == case.EXPECTED


def test_march_first_as_of_is_not_spread(spark):
    raw = case.raw_tables(spark)
    plan = stages.dormancy_plan(raw, RunParams("2024-03-06", 5))
    assert plan.post_charge.count() == 29
    assert _by_key(plan.counter)[3] == case.EXPECTED_MARCH_FIRST_3


def test_window_form_and_recurrence_agree(spark):
    raw = case.raw_tables(spark)
    params = RunParams("2024-03-07", 5)
    plan = stages.dormancy_plan(raw, params)
    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params))
    flags = flag_activity(densify_days(plan.cohort, ledger, params.window_start, params.as_of))
    windowed = idle_streak(flags, ["subs_key", "ban_key"], "period", "ACTIVE", params.window_start)
    assert _by_key(windowed) == case.EXPECTED
    prev = previous_day(plan.counter, ["subs_key", "ban_key"])
    assert prev.where((F.col("ind") != 0) & (F.col("ind") != F.col("PREV_IND") + 1)).count() == 0
