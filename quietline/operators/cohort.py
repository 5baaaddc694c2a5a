"""Cohort selection: snapshot filter, subscriber and price-plan joins, profile columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.functions.joins import broadcast_if_small
from quietline.params import COHORT_STATUSES, DEFAULT_PLAN_GROUP, add_months_first, parse_date
from quietline.schemas import KEY, SUBS_BASE

SNAPSHOT_COLUMNS = ["TIME_KEY", "SUBS_KEY", "BAN_KEY", "RTC_ACTIVE_IND", "DW_STATUS_KEY"]
SUBSCRIBER_COLUMNS = ["SUBS_ACTIVATION_DATE_KEY", "ACCOUNT_TYPE_KEY", "PREPAID_IND", "CURR_PRICE_PLAN_KEY"]


def filter_cohort(snapshot: DataFrame, month, statuses=COHORT_STATUSES) -> DataFrame:
    """Snapshot rows dated exactly ``month`` (its first day) whose status is one of ``statuses``.

    Codes compare as exact text: ``'a'`` or ``' A'`` do not match ``'A'``.
    """
    month = parse_date(month, "cohort month")
    return snapshot.where((F.col("TIME_KEY") == F.lit(month)) & F.col("DW_STATUS_KEY").isin(*statuses))


def join_subscriber(rows: DataFrame, subscriber: DataFrame) -> DataFrame:
    """Inner join on subscriber and account; rows whose account moved or is unknown drop out."""
    dim = subscriber.select(*KEY, *SUBSCRIBER_COLUMNS)
    return rows.join(dim, list(KEY), "inner").select(*SNAPSHOT_COLUMNS, *SUBSCRIBER_COLUMNS)


def join_subscriber_history(rows: DataFrame, history: DataFrame, month) -> DataFrame:
    """Inner join to the profile that a subscriber had on the same account in ``month``.

    Of several periods with a day in the month, the one that began last counts. ``VALID_TO`` is a
    period's last day, null while it is open; a period that ends before it begins has no day.
    Repeated periods count once.
    """
    month = parse_date(month, "cohort month")
    begins, ends = F.col("VALID_FROM"), F.col("VALID_TO")
    inside = history.where(
        (begins < F.lit(add_months_first(month, 1))) & (ends.isNull() | ((ends >= F.lit(month)) & (ends >= begins)))
    )
    profile = [F.col("PRICE_PLAN_KEY").alias("CURR_PRICE_PLAN_KEY") if c == "CURR_PRICE_PLAN_KEY" else F.col(c) for c in SUBSCRIBER_COLUMNS]
    latest = inside.groupBy(*KEY).agg(F.max(F.struct("VALID_FROM", *profile)).alias("period"))
    return rows.join(latest, list(KEY)).select(*SNAPSHOT_COLUMNS, *[f"period.{c}" for c in SUBSCRIBER_COLUMNS])


def join_price_plan(df: DataFrame, plans: DataFrame, plan_columns=("BUNDLE_GROUP",)) -> DataFrame:
    """Inner join ``CURR_PRICE_PLAN_KEY = PRICE_PLAN_KEY``: an unknown or NULL plan drops the row.

    The plan table is broadcast once its size is checked.
    """
    dim = broadcast_if_small(plans.select("PRICE_PLAN_KEY", *plan_columns))
    joined = df.join(dim, df["CURR_PRICE_PLAN_KEY"] == dim["PRICE_PLAN_KEY"], "inner")
    return joined.select(*[df[c] for c in df.columns], *[dim[c] for c in plan_columns])


def project_profile(joined: DataFrame, keep=()) -> DataFrame:
    """Profile columns: inflow month, account type, payment kind, plan and plan group.

    ``PP_GROUP_TYPE`` is the plan's bundle group exactly as stored, or ``OTHER``
    when it is NULL (an empty or blank group is kept as it is).
    """
    return joined.select(
        *keep,
        F.trunc("SUBS_ACTIVATION_DATE_KEY", "MM").alias("INFLOW_PERIOD"),
        "ACCOUNT_TYPE_KEY",
        "PREPAID_IND",
        "CURR_PRICE_PLAN_KEY",
        F.coalesce(F.col("BUNDLE_GROUP"), F.lit(DEFAULT_PLAN_GROUP)).alias("PP_GROUP_TYPE"),
    )


def cohort_profile(joined: DataFrame) -> DataFrame:
    """The ten ``subs_base`` columns from snapshot rows joined to subscriber and plan."""
    profiled = project_profile(joined, keep=SNAPSHOT_COLUMNS)
    return profiled.select(*[f.name for f in SUBS_BASE.fields])


def check_unique_keys(df: DataFrame, keys=KEY, what: str = "cohort") -> None:
    """Fail when a key appears twice: every later sum and the daily grid would multiply."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        key = ", ".join(f"{k}={repeated[0][k]}" for k in keys)
        raise ValueError(f"{what} repeats key ({key}) {repeated[0]['count']} times")
