"""Approximate counts and quantiles with bounded error.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) are mergeable sketches: each task sketches its rows
and only the sketches are shuffled, so a subscriber or day holding a large share
of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.operators.usage import event_day
from quietline.params import parse_date
from quietline.plans.audits import _events_between

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_active_subscribers(usage: DataFrame, start, end) -> DataFrame:
    """Per event day, the estimated number of distinct subscribers with counted usage."""
    start, end = parse_date(start), parse_date(end)
    counted = usage.where(
        _events_between(start, end) & (F.col("COUNTED_CDR_IND") == 1) & F.col("SUBS_KEY").isNotNull()
    )
    return counted.groupBy(event_day().alias("EVENT_DATE")).agg(
        F.approx_count_distinct("SUBS_KEY", rsd=DISTINCT_RSD).cast("double").alias("ACTIVE_EST")
    )


def approx_idle_quantiles(counter: DataFrame, cohort: DataFrame, as_of) -> DataFrame:
    """Per plan group on ``as_of``: exact key count and approximate 50th, 90th and 99th percentile counters."""
    on_day = counter.where(F.col("period") == F.lit(parse_date(as_of)))
    groups = cohort.select(
        F.col("SUBS_KEY").alias("subs_key"), F.col("BAN_KEY").alias("ban_key"), "PP_GROUP_TYPE"
    )
    q = F.percentile_approx("ind", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = on_day.join(groups, ["subs_key", "ban_key"]).groupBy("PP_GROUP_TYPE").agg(
        F.count(F.lit(1)).alias("SUBSCRIBERS"), q.alias("_q")
    )
    return agg.select(
        "PP_GROUP_TYPE",
        "SUBSCRIBERS",
        F.col("_q")[0].cast("int").alias("IND_P50"),
        F.col("_q")[1].cast("int").alias("IND_P90"),
        F.col("_q")[2].cast("int").alias("IND_P99"),
    )


def approx_usage_quantiles(ledger: DataFrame, start, end) -> DataFrame:
    """Per day: rows with data use, and approximate median and 95th percentile of their megabytes."""
    start, end = parse_date(start), parse_date(end)
    rows = ledger.where(F.col("PERIOD").between(F.lit(start), F.lit(end)) & (F.col("DATA_VLM_MB") > 0))
    agg = rows.groupBy("PERIOD").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.percentile_approx("DATA_VLM_MB", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("PERIOD", "ROWS", F.col("_q")[0].alias("MB_P50"), F.col("_q")[1].alias("MB_P95"))
