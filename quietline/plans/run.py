"""The dormancy job with its stage tables.

One session runs the four steps; each step writes its table once, whatever the
look-back (the counter is a single plan, not one write per day):

==============  ===========================  =========================================
Table           Layout                       Replaced on a run
==============  ===========================  =========================================
subs_base       one folder                   wholly
subs_activity   partitioned by LOAD_DATE     exactly the processed load days
post_charge     partitioned by TIME_KEY      every day of the months spread
daily_inc       partitioned by period        wholly
==============  ===========================  =========================================

Later steps read the written tables back, which also cuts the lineage; only the
counter of a whole run spreads the billed months anew.  The run
fails before writing ``daily_inc`` when the cohort repeats a key or a usage load
day in range has no rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietline.functions.joins import key_slices, key_tasks
from quietline.operators.cohort import check_unique_keys
from quietline.params import RunParams, day_range
from quietline.plans import stages
from quietline.plans.restart import log_days
from quietline.schemas import DAILY_INC, KEY, POST_CHARGE, SUBS_ACTIVITY, SUBS_BASE
from quietline.sources.catalog import release_table
from quietline.sources.readers import check_days_present
from quietline.sources.tables import RawTables
from quietline.sources.writers import overwrite_days, overwrite_table, read_stage


@dataclass(frozen=True)
class StageLocations:
    """Folders of the four stage and result tables under one root."""

    root: str

    @property
    def subs_base(self) -> str:
        return os.path.join(self.root, "subs_base")

    @property
    def subs_activity(self) -> str:
        return os.path.join(self.root, "subs_activity")

    @property
    def post_charge(self) -> str:
        return os.path.join(self.root, "post_charge")

    @property
    def daily_inc(self) -> str:
        return os.path.join(self.root, "daily_inc")


def write_subscriber_base(spark: SparkSession, raw: RawTables, params: RunParams, where: StageLocations) -> DataFrame:
    """Write the cohort, replacing the previous one; a repeated key fails before anything is written."""
    # Kept for the key check and the write; a lost block is recomputed from lineage.
    cohort = stages.subscriber_base(raw, params).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_unique_keys(cohort)
        overwrite_table(cohort, where.subs_base)
    finally:
        cohort.unpersist()
    return read_stage(spark, where.subs_base, SUBS_BASE)


def write_subscriber_activity(
    spark: SparkSession, raw: RawTables, cohort: DataFrame, params: RunParams, where: StageLocations
) -> DataFrame:
    """Write the processed load days of daily usage; a load day without rows fails the step first."""
    first, last = params.activity_loads
    check_days_present(raw.usage, "LOAD_DATE", first, last, what="usage_cdr")
    activity = stages.subscriber_activity(raw.usage, cohort, params)
    log_days(spark, where.subs_activity, day_range(first, last), params.run_date, completed=False)
    overwrite_days(activity, where.subs_activity, "LOAD_DATE", first, last)
    log_days(spark, where.subs_activity, day_range(first, last), params.run_date, completed=True)
    return read_stage(spark, where.subs_activity, SUBS_ACTIVITY).where(
        F.col("LOAD_DATE").between(F.lit(first), F.lit(last))
    )


def write_postpaid_daily_charges(
    spark: SparkSession, raw: RawTables, cohort: DataFrame, params: RunParams, where: StageLocations
) -> DataFrame:
    """Write the prorated charges, replacing every day of the months this run spreads."""
    _write_charge_days(stages.monthly_cohort_charges(raw.charges, cohort, params), cohort, params, where)
    return this_run_charges(spark, params, where)


def _write_charge_days(monthly: DataFrame, cohort: DataFrame, params: RunParams, where: StageLocations) -> None:
    first, last = params.charge_days
    overwrite_days(stages.spread_months(monthly, params, key_slices(cohort)), where.post_charge, "TIME_KEY", first, last, keys=KEY)


def this_run_charges(spark: SparkSession, params: RunParams, where: StageLocations) -> DataFrame:
    """This run's days of ``post_charge``; older days left by other runs are not read."""
    first, last = params.charge_days
    return read_stage(spark, where.post_charge, POST_CHARGE).where(
        F.col("TIME_KEY").between(F.lit(first), F.lit(last))
    )


def write_daily_idle_days(
    spark: SparkSession, params: RunParams, where: StageLocations, post_charge: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Compute the counter from the written stage tables and replace ``daily_inc`` wholly.

    ``post_charge`` are the charges as just written, if the caller can spread them again from the billed
    months. That moves one row for each month, where the written table has one for each day. ``tasks`` is into
    how many they are dealt out.
    """
    cohort = read_stage(spark, where.subs_base, SUBS_BASE)
    activity = read_stage(spark, where.subs_activity, SUBS_ACTIVITY)
    charges = this_run_charges(spark, params, where) if post_charge is None else post_charge
    return write_counter(spark, cohort, stages.active_days(stages.ledger_rows(activity, charges, params, tasks or key_tasks(cohort))), params, where)


def write_counter(spark: SparkSession, cohort: DataFrame, active: DataFrame, params: RunParams, where: StageLocations) -> DataFrame:
    """Lay the counter of the written ``cohort`` out from its active days and replace ``daily_inc`` with it."""
    counter = stages.counter_from(cohort, active, params, key_slices(cohort))
    overwrite_table(counter, where.daily_inc, partition_by="period", keys=("subs_key", "ban_key"))
    return read_stage(spark, where.daily_inc, DAILY_INC)


def run_dormancy(spark: SparkSession, raw: RawTables, params: RunParams, where: StageLocations) -> DataFrame:
    """Run every step for ``params`` into ``where``; return ``daily_inc`` as written."""
    cohort = write_subscriber_base(spark, raw, params, where)
    write_subscriber_activity(spark, raw, cohort, params, where)
    tasks = key_tasks(cohort)
    # Kept for the written charges and the counter, one row per key and month; a lost block is recomputed from lineage.
    monthly = stages.monthly_cohort_charges(raw.charges, cohort, params).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_charge_days(monthly, cohort, params, where)
        return write_daily_idle_days(spark, params, where, stages.spread_months(monthly, params, tasks=tasks), tasks)
    finally:
        monthly.unpersist()


def release_run(spark: SparkSession, name: str, params: RunParams, where: StageLocations) -> DataFrame:
    """Switch the readers of ``name`` to the finished run in ``where``; a run that lacks days is an error.

    Readers keep the release before until then. Releasing a run again changes nothing.
    """
    counter = read_stage(spark, where.daily_inc, DAILY_INC)
    check_days_present(counter, "period", params.window_start, params.as_of, what=f"run of {params.run_date}")
    return release_table(spark, name, where.daily_inc, DAILY_INC)


def written_plan(spark: SparkSession, params: RunParams, where: StageLocations) -> stages.DormancyPlan:
    """The tables a finished run wrote, in the shape of :func:`stages.dormancy_plan`.

    Reports read these instead of recomputing the job: a report on the as-of day
    then reads one ``daily_inc`` partition.
    """
    cohort = read_stage(spark, where.subs_base, SUBS_BASE)
    return stages.DormancyPlan(
        cohort=cohort,
        activity=read_stage(spark, where.subs_activity, SUBS_ACTIVITY),
        post_charge=this_run_charges(spark, params, where),
        counter=read_stage(spark, where.daily_inc, DAILY_INC),
        tasks=key_tasks(cohort),
    )
