"""Usage records: source filter, cohort restriction and the daily roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.functions.measures import usage_measure_sums
from quietline.params import USAGE_SOURCES
from quietline.schemas import KEY


def event_day():
    """Event day: the date of the local, zone-less call start time."""
    return F.to_date(F.col("CALL_START_TIME"))


def filter_usage(usage: DataFrame, sources=USAGE_SOURCES) -> DataFrame:
    """Records of the accepted source systems (exact text, so ``'cha'`` is dropped)."""
    return usage.where(F.col("SRC").isin(*sources))


def restrict_to_cohort(facts: DataFrame, cohort: DataFrame, keys=KEY) -> DataFrame:
    """Rows whose key is a cohort key, unchanged; a subscriber on another account drops out.

    A left-semi join never repeats a fact row, whatever the cohort holds.
    """
    return facts.join(cohort.select(*keys), list(keys), "left_semi").select(*facts.columns)


def daily_usage(usage: DataFrame) -> DataFrame:
    """Five measures per load day, event day, subscriber and account (NULLs form their own groups).

    The aggregate combines map-side before the shuffle, so a subscriber holding a
    large share of the records sends one partial row per task and group.
    """
    return usage.groupBy(
        "LOAD_DATE", event_day().alias("PERIOD"), *KEY
    ).agg(*usage_measure_sums())
