"""Approximate counts and quantiles stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from quietline import jobs
from quietline.operators.usage import event_day
from quietline.sources.tables import RawTables


def test_active_subscriber_estimate_within_five_percent(spark, small_dir):
    est = {r["EVENT_DATE"]: r["ACTIVE_EST"] for r in jobs.approx_active_subscribers(spark, small_dir).collect()}
    usage = RawTables.from_folder(spark, small_dir).usage
    exact = (
        usage.where((F.col("COUNTED_CDR_IND") == 1) & F.col("SUBS_KEY").isNotNull() & F.col("CALL_START_TIME").isNotNull())
        .groupBy(event_day().alias("d"))
        .agg(F.countDistinct("SUBS_KEY").alias("n"))
        .collect()
    )
    assert exact
    for r in exact:
        assert abs(est.get(r["d"], 0) - r["n"]) <= 0.05 * r["n"]


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    no_greater = sum(1 for x in values if x <= v)
    return v in values and smaller <= (q + slack) * n and no_greater >= (q - slack) * n


def test_idle_quantiles_meet_rank_bounds(spark, small_dir):
    from quietline.params import RunParams
    from quietline.plans import stages

    params = RunParams()
    plan = stages.dormancy_plan(RawTables.from_folder(spark, small_dir), params)
    on_p = plan.counter.where(F.col("period") == F.lit(params.as_of)).join(
        plan.cohort.select(F.col("SUBS_KEY").alias("subs_key"), F.col("BAN_KEY").alias("ban_key"), "PP_GROUP_TYPE"),
        ["subs_key", "ban_key"],
    )
    groups = {}
    for r in on_p.collect():
        groups.setdefault(r["PP_GROUP_TYPE"], []).append(r["ind"])
    rows = jobs.approx_idle_quantiles(spark, small_dir).collect()
    assert {r["PP_GROUP_TYPE"] for r in rows} == set(groups)
    for r in rows:
        values = groups[r["PP_GROUP_TYPE"]]
        assert r["SUBSCRIBERS"] == len(values)
        for col, q in (("IND_P50", 0.5), ("IND_P90", 0.9), ("IND_P99", 0.99)):
            assert _rank_ok(values, r[col], q)


def test_usage_quantiles_meet_rank_bounds(spark, small_dir):
    from quietline.params import RunParams
    from quietline.plans import stages
    from quietline.operators.ledger import daily_ledger

    params = RunParams()
    plan = stages.dormancy_plan(RawTables.from_folder(spark, small_dir), params)
    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params))
    days = {}
    for r in ledger.where(
        F.col("PERIOD").between(F.lit(params.window_start), F.lit(params.as_of)) & (F.col("DATA_VLM_MB") > 0)
    ).collect():
        days.setdefault(r["PERIOD"], []).append(r["DATA_VLM_MB"])
    rows = jobs.approx_usage_quantiles(spark, small_dir).collect()
    assert {r["PERIOD"] for r in rows} == set(days)
    for r in rows:
        values = days[r["PERIOD"]]
        assert r["ROWS"] == len(values)
        assert _rank_ok(values, r["MB_P50"], 0.5) and _rank_ok(values, r["MB_P95"], 0.95)
