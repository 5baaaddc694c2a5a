"""Postpaid invoices: billing filter, monthly sums and proration over calendar days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietline.functions.dates import days_in_month
from quietline.functions.joins import deal_out
from quietline.params import INVOICE_TYPES, add_months_first, parse_date
from quietline.schemas import KEY, LEDGER


def filter_invoices(charges: DataFrame, first_month, last_month, types=INVOICE_TYPES) -> DataFrame:
    """Lines created on or after ``first_month`` whose coverage month lies in ``first_month``..``last_month``.

    The coverage test is a half-open range on the bare column so it reaches the
    Parquet scan; a NULL in a tested column drops the line.
    """
    first, last = parse_date(first_month), parse_date(last_month)
    coverage = F.col("PERIOD_COVERAGE_START_DATE")
    return charges.where(
        (F.col("CREATION_DATE_KEY") >= F.lit(first))
        & (coverage >= F.lit(first))
        & (coverage < F.lit(add_months_first(last, 1)))
        & F.col("INVOICE_TYPE_KEY").isin(*types)
    )


def monthly_charges(lines: DataFrame) -> DataFrame:
    """Sum of ``ACTIVITY_AMT`` per subscriber, account and billed month (NULL only if all are)."""
    return lines.groupBy(*KEY, F.trunc("PERIOD_COVERAGE_START_DATE", "MM").alias("PERIOD")).agg(
        F.sum("ACTIVITY_AMT").alias("ACTIVITY_AMT")
    )


def day_share() -> Column:
    """What a billed month adds to each of its calendar days, unrounded."""
    return F.col("ACTIVITY_AMT") / days_in_month(F.col("PERIOD"))


def prorate_daily(monthly: DataFrame, before, deal=lambda months: deal_out(months, KEY)) -> DataFrame:
    """Spread each month starting before ``before`` evenly over all its calendar days.

    Every day of the month gets ``amount / days in month``, unrounded, also days
    before coverage starts and after ``before``.  Months are aggregated first and
    expanded last, so the expansion multiplies monthly rows, not invoice lines.
    They are dealt out first, as few tasks would do for the months but not for their days;
    ``deal`` says how.
    """
    before = parse_date(before, "as-of day")
    month = F.col("PERIOD")
    return deal(monthly.where(month < F.lit(before))).select(
        F.explode(F.sequence(month, F.last_day(month))).alias("TIME_KEY"),
        *KEY,
        day_share().alias("CHARGE_AMT"),
    )


def align_charges(post_charge: DataFrame) -> DataFrame:
    """Daily charges in the usage layout: zero usage measures (never NULL), charge unchanged."""
    return post_charge.select(
        F.col("TIME_KEY").alias("PERIOD"),
        *KEY,
        F.lit(0.0).alias("VOICE_DUR_MIN"),
        F.lit(0.0).alias("DATA_VLM_MB"),
        F.lit(0).cast("bigint").alias("OUT_SMS_AMT"),
        F.lit(0).cast("bigint").alias("OUT_MMS_AMT"),
        F.col("CHARGE_AMT").cast(LEDGER["CHARGE_AMT"].dataType),
    )
