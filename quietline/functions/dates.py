"""Date expressions and a calendar table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietline.params import parse_date


def month_start(day: Column) -> Column:
    return F.trunc(day, "MM")


def days_in_month(day: Column) -> Column:
    """Calendar days of ``day``'s month (29 for a leap February)."""
    return F.dayofmonth(F.last_day(day))


def day_sequence(start, end) -> Column:
    """Array of every day from ``start`` to ``end``; a reversed range is rejected up front."""
    s, e = parse_date(start, "start day"), parse_date(end, "end day")
    if s > e:
        raise ValueError(f"day range is reversed: {s} > {e}")
    return F.sequence(F.lit(s), F.lit(e))


def calendar_table(spark: SparkSession, start, end, as_of=None) -> DataFrame:
    """One row per day from ``start`` to ``end`` with the labels and offsets the jobs use.

    ``DAY_LABEL`` (ddMMyyyy) and ``MONTH_LABEL`` (MM-yyyy) are the folder names of
    day and month series; ``DAYS_FROM_AS_OF`` is the absolute distance to ``as_of``;
    ``DAY_START`` and ``DAY_END`` bound the day as local timestamps.
    """
    as_of = parse_date(as_of if as_of is not None else end, "as-of day")
    day = F.col("DAY")
    return (
        spark.range(1)
        .select(F.explode(day_sequence(start, end)).alias("DAY"))
        .select(
            day,
            F.date_format(day, "ddMMyyyy").alias("DAY_LABEL"),
            F.date_format(day, "MM-yyyy").alias("MONTH_LABEL"),
            month_start(day).alias("MONTH_START"),
            F.last_day(day).alias("MONTH_END"),
            days_in_month(day).alias("DAYS_IN_MONTH"),
            F.abs(F.datediff(day, F.lit(as_of))).alias("DAYS_FROM_AS_OF"),
            F.date_sub(day, 1).alias("PREV_DAY"),
            F.add_months(day, -3).alias("DAY_3_MONTHS_BACK"),
            day.cast("timestamp_ntz").alias("DAY_START"),
            (day.cast("timestamp_ntz") + F.expr("INTERVAL 86399 SECONDS")).alias("DAY_END"),
        )
    )
