"""The daily ledger: usage and prorated charges stacked, summed per day and key,
laid on a gap-free day grid and flagged active or idle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.functions.dates import day_sequence
from quietline.functions.measures import is_active
from quietline.params import parse_date
from quietline.schemas import KEY, LEDGER, MEASURES

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def union_periods(*frames: DataFrame) -> DataFrame:
    """Stack frames of the same table from several periods (months or days), matching columns by name."""
    if not frames:
        raise ValueError("union_periods needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_usage_charges(activity: DataFrame, aligned_charges: DataFrame) -> DataFrame:
    """Stack daily usage rows (load day dropped) and aligned charge rows; every row is kept."""
    return activity.select(*LEDGER_COLUMNS).unionByName(aligned_charges.select(*LEDGER_COLUMNS))


def daily_ledger(rows: DataFrame) -> DataFrame:
    """One row per day and key; each measure sums its non-NULL values, NULL only if all are NULL.

    Rows that are dealt out by key already, as :func:`quietline.plans.stages.ledger_rows` leaves them, are
    summed where they are.
    """
    return rows.groupBy("PERIOD", *KEY).agg(*[F.sum(m).alias(m) for m in MEASURES])


def densify_days(cohort: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """Every cohort key on every day ``start``..``end`` with that day's ledger totals, or NULLs.

    Each key's ledger days (at most one per day of the range) are gathered into a
    map, joined to the cohort on the key alone, and the grid is generated after
    the join; the cohort-times-days grid itself is never shuffled.
    """
    start, end = parse_date(start), parse_date(end)
    by_day = (
        ledger.where(F.col("PERIOD").between(F.lit(start), F.lit(end)))
        .groupBy(*KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.col("PERIOD"), F.struct(*MEASURES)))
            ).alias("_by_day")
        )
    )
    grid = cohort.select(*KEY).join(by_day, list(KEY), "left")
    grid = grid.select(*KEY, "_by_day", F.explode(day_sequence(start, end)).alias("period"))
    day_row = F.try_element_at(F.col("_by_day"), F.col("period"))
    return grid.select(
        "period",
        F.col("SUBS_KEY").alias("subs_key"),
        F.col("BAN_KEY").alias("ban_key"),
        *[day_row[m].alias(m) for m in MEASURES],
    )


def flag_activity(dense: DataFrame) -> DataFrame:
    """``ACTIVE`` is true exactly when the day's summed usage and charge is positive; never NULL."""
    return dense.select("period", "subs_key", "ban_key", is_active().alias("ACTIVE"))
