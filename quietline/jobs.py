"""Ready-to-run jobs over a folder holding the raw tables.

Each job takes ``(spark, data_dir)`` -- ``data_dir`` holds ``rtc_monthly``,
``dim_subscriber``, ``dim_price_plan``, ``usage_cdr`` and ``fct_charge`` as
``<name>.parquet`` -- plus keyword parameters defaulting to the sample run
(``run_date`` 2024-03-20, look-back 130).  Jobs that write stage tables take
``stage_root``; without it they use a fresh folder under ``spark.checkpoint.dir``.
Every job returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quietline import schemas
from quietline.operators.cohort import check_unique_keys, filter_cohort
from quietline.operators.ledger import daily_ledger, densify_days
from quietline.params import DEFAULT_LOOKBACK, SAMPLE_RUN_DATE, RunParams, day_range, parse_date
from quietline.plans import approx, audits, extend, history, reconcile, reports, run, stages, winback
from quietline.plans.audits import charge_quarantine_reason, split_quarantine, usage_quarantine_reason
from quietline.plans.recurrence import build_counter_by_day, write_activity_flags
from quietline.plans.restart import resume_activity
from quietline.plans.risk import score_dormancy_risk
from quietline.plans.run import StageLocations
from quietline.schemas import DAILY_INC, SUBS_ACTIVITY
from quietline.sources.catalog import publish_table, sync_partitions
from quietline.sources.readers import read_declared, scan_all_partitions
from quietline.sources.tables import RawTables, table_path
from quietline.sources import writers
from quietline.sources.writers import new_run_dir, read_stage


def _stage(spark: SparkSession, stage_root: str | None, label: str) -> StageLocations:
    return StageLocations(stage_root or new_run_dir(spark, label))


def subscriber_base(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root: str | None = None
) -> DataFrame:
    """Write and return the cohort (``subs_base``) for ``run_date``."""
    params = RunParams(run_date)
    raw = RawTables.from_folder(spark, data_dir)
    return run.write_subscriber_base(spark, raw, params, _stage(spark, stage_root, "subscriber_base"))


def subscriber_activity(
    spark: SparkSession,
    data_dir: str,
    run_date=SAMPLE_RUN_DATE,
    lookback: int = DEFAULT_LOOKBACK,
    stage_root: str | None = None,
) -> DataFrame:
    """Write the cohort and its daily usage per load day; return the processed load days."""
    params = RunParams(run_date, lookback)
    raw = RawTables.from_folder(spark, data_dir)
    where = _stage(spark, stage_root, "subscriber_activity")
    cohort = run.write_subscriber_base(spark, raw, params, where)
    return run.write_subscriber_activity(spark, raw, cohort, params, where)


def postpaid_daily_charges(
    spark: SparkSession,
    data_dir: str,
    run_date=SAMPLE_RUN_DATE,
    lookback: int = DEFAULT_LOOKBACK,
    stage_root: str | None = None,
) -> DataFrame:
    """Write the cohort and its prorated daily invoice charges; return this run's days."""
    params = RunParams(run_date, lookback)
    raw = RawTables.from_folder(spark, data_dir)
    where = _stage(spark, stage_root, "postpaid_daily_charges")
    cohort = run.write_subscriber_base(spark, raw, params, where)
    return run.write_postpaid_daily_charges(spark, raw, cohort, params, where)


def dormancy_run(
    spark: SparkSession,
    data_dir: str,
    run_date,
    lookback: int = DEFAULT_LOOKBACK,
    stage_root: str | None = None,
) -> DataFrame:
    """Build every stage table and the daily idle-day counter; return ``daily_inc`` as written.

    There is no default run date: a scheduled job that loses it must fail, not repeat an old day.
    """
    params = RunParams(run_date, lookback)
    raw = RawTables.from_folder(spark, data_dir)
    return run.run_dormancy(spark, raw, params, _stage(spark, stage_root, "dormancy_run"))


def dormancy_run_from_folders(
    spark: SparkSession, root: str, run_date, lookback: int = DEFAULT_LOOKBACK, stage_root: str | None = None
) -> DataFrame:
    """The whole job on raw tables kept as month folders, load-day folders and plain subfolders under ``root``."""
    params = RunParams(run_date, lookback)
    raw = RawTables.from_series(spark, root, params)
    return run.run_dormancy(spark, raw, params, _stage(spark, stage_root, "dormancy_run"))


def daily_idle_days(
    spark: SparkSession,
    data_dir: str,
    run_date=SAMPLE_RUN_DATE,
    lookback: int = DEFAULT_LOOKBACK,
    stage_root: str | None = None,
) -> DataFrame:
    """The counter from the stage tables that finished steps left under ``stage_root``; no raw table is read.

    Without ``stage_root`` the steps before it run first.
    """
    if stage_root is None:
        return dormancy_run(spark, data_dir, run_date, lookback)
    return run.write_daily_idle_days(spark, RunParams(run_date, lookback), StageLocations(stage_root))


def incremental_daily_inc(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root: str | None = None, previous_run_date="2024-03-19"
) -> DataFrame:
    """Extend the counter that an earlier run wrote to ``run_date``, from that run's tables and the new loads.

    Without ``stage_root`` a run for ``previous_run_date`` is made first.
    """
    raw, where = RawTables.from_folder(spark, data_dir), _stage(spark, stage_root, "incremental_daily_inc")
    if stage_root is None:
        run.run_dormancy(spark, raw, RunParams(previous_run_date), where)
    return extend.extend_counter(spark, raw, RunParams(run_date), where)


def run_history_backfill(spark: SparkSession, data_dir: str, first_run_date, last_run_date, stage_root: str | None = None) -> DataFrame:
    """What the job would have reported on the as-of day of every run date from the first to the last."""
    run_dates = day_range(parse_date(first_run_date, "first run date"), parse_date(last_run_date, "last run date"))
    where = _stage(spark, stage_root, "run_history")
    return history.backfill_history(spark, RawTables.from_folder(spark, data_dir), run_dates, where.root)


def historical_subscriber_base(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root: str | None = None) -> DataFrame:
    """Write and return the cohort with the plan, account type and payment kind each subscriber had in the cohort month."""
    raw, params = RawTables.from_folder(spark, data_dir), RunParams(run_date)
    profiles = scan_all_partitions(spark, table_path(data_dir, "dim_subscriber_hist"), schemas.SUBSCRIBER_HISTORY)
    cohort = stages.historical_subscriber_base(raw, profiles, params)
    target = f"{_stage(spark, stage_root, 'historical_subscriber_base').root}/historical_subs_base"
    check_unique_keys(cohort)
    writers.overwrite_table(cohort, target)
    return read_stage(spark, target, schemas.SUBS_BASE)


# --- stage-table scenarios -------------------------------------------------------
def overwrite_table(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, previous_run_date="2024-02-20", stage_root=None
) -> DataFrame:
    """Write an earlier run's cohort, then this run's over it; return the location read back."""
    raw = RawTables.from_folder(spark, data_dir)
    where = _stage(spark, stage_root, "overwrite_table")
    run.write_subscriber_base(spark, raw, RunParams(previous_run_date), where)
    return run.write_subscriber_base(spark, raw, RunParams(run_date), where)


def overwrite_days(
    spark: SparkSession,
    data_dir: str,
    run_date=SAMPLE_RUN_DATE,
    previous_run_date="2024-03-10",
    stage_root=None,
) -> DataFrame:
    """Write an earlier run's daily usage, then replace this run's load days; return the whole table."""
    raw = RawTables.from_folder(spark, data_dir)
    where = _stage(spark, stage_root, "overwrite_days")
    for day in (previous_run_date, run_date):
        params = RunParams(day)
        cohort = run.write_subscriber_base(spark, raw, params, where)
        run.write_subscriber_activity(spark, raw, cohort, params, where)
    return read_stage(spark, where.subs_activity, SUBS_ACTIVITY)


def activity_restart(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Resume the daily-usage step into ``stage_root`` after a stop; return the processed load days.

    Load days the commit log shows as completed for this run date are kept; every
    other day of the range, including one written only in part, is rewritten.
    """
    raw = RawTables.from_folder(spark, data_dir)
    params = RunParams(run_date)
    where = _stage(spark, stage_root, "activity_restart")
    cohort = run.write_subscriber_base(spark, raw, params, where)
    return resume_activity(spark, raw, cohort, params, where)


def idle_days_rerun(
    spark: SparkSession, data_dir: str, run_dates=("2024-03-19", SAMPLE_RUN_DATE), stage_root=None
) -> DataFrame:
    """Run the job on consecutive run dates into the same folders; return the last ``daily_inc``."""
    raw = RawTables.from_folder(spark, data_dir)
    where = _stage(spark, stage_root, "idle_days_rerun")
    result = None
    for day in run_dates:
        result = run.run_dormancy(spark, raw, RunParams(day), where)
    return result


def publish_idle_table(
    spark: SparkSession, data_dir: str, table: str | None = None, run_date=SAMPLE_RUN_DATE, stage_root=None
) -> DataFrame:
    """Run the job, publish ``daily_inc`` as an external day-partitioned table and query it by name."""
    where = _stage(spark, stage_root, "publish_idle_table")
    dormancy_run(spark, data_dir, run_date, stage_root=where.root)
    name = table or f"daily_inc_{uuid.uuid4().hex[:8]}"
    publish_table(spark, name, where.daily_inc, DAILY_INC, "period")
    return publish_table(spark, name, where.daily_inc, DAILY_INC, "period")


def sync_idle_partitions(
    spark: SparkSession,
    data_dir: str,
    keep_from="2024-02-01",
    run_date=SAMPLE_RUN_DATE,
    table: str | None = None,
    stage_root=None,
) -> DataFrame:
    """Publish ``daily_inc``, detach the days before ``keep_from`` and attach ``keep_from``..P."""
    params = RunParams(run_date)
    where = _stage(spark, stage_root, "sync_idle_partitions")
    dormancy_run(spark, data_dir, run_date, stage_root=where.root)
    name = table or f"daily_inc_{uuid.uuid4().hex[:8]}"
    publish_table(spark, name, where.daily_inc, DAILY_INC, "period")
    keep_from = parse_date(keep_from)
    drop = [d for d in day_range(params.window_start, params.as_of) if d < keep_from]
    add = {d: f"{where.daily_inc}/period={d.isoformat()}" for d in day_range(keep_from, params.as_of)}
    sync_partitions(spark, name, "period", add=add, drop=drop)
    return spark.table(name).select(*[f.name for f in DAILY_INC.fields])


def release_idle_table(spark: SparkSession, data_dir: str, table: str, run_date, stage_root=None) -> DataFrame:
    """Run the job into a folder of its own, then switch the readers of ``table`` to its result.

    With ``stage_root`` the finished run that lies there is released. To go on after a stop, run
    :func:`dormancy_run` again into the same ``stage_root`` first.
    """
    where = _stage(spark, stage_root, "release_idle_table")
    if stage_root is None:
        dormancy_run(spark, data_dir, run_date, stage_root=where.root)
    return run.release_run(spark, table, RunParams(run_date), where)


def usage_schema_validation(spark: SparkSession, data_dir: str, stage_root=None) -> DataFrame:
    """Quarantine usage records no measure can use; write them and the passing rows apart, return the former."""
    usage = read_declared(spark, table_path(data_dir, "usage_cdr"), schemas.USAGE)
    good, bad = split_quarantine(usage, usage_quarantine_reason())
    root = _stage(spark, stage_root, "usage_quarantine").root
    target = f"{root}/usage_quarantine"
    writers.overwrite_table(good, f"{root}/usage_valid")
    writers.overwrite_table(bad, target)
    return spark.read.parquet(target).select("CDR_ID", "LOAD_DATE", "REASON")


def charge_schema_validation(spark: SparkSession, data_dir: str, stage_root=None) -> DataFrame:
    """Quarantine invoice lines that cannot be spread over days; write them apart and return them."""
    charges = scan_all_partitions(spark, table_path(data_dir, "fct_charge"), schemas.CHARGE)
    _, bad = split_quarantine(charges, charge_quarantine_reason())
    target = f"{_stage(spark, stage_root, 'charge_quarantine').root}/charge_quarantine"
    writers.overwrite_table(bad, target)
    return spark.read.parquet(target).select("INVOICE_KEY", "LINE_NO", "REASON")


# --- reports on the counter -------------------------------------------------------
def _plan(spark: SparkSession, data_dir: str, run_date, lookback: int = DEFAULT_LOOKBACK, stage_root=None):
    """Reports read a finished run's tables under ``stage_root``, or plan the job from the raw tables."""
    params = RunParams(run_date, lookback)
    if stage_root:
        return params, run.written_plan(spark, params, StageLocations(stage_root))
    return params, stages.dormancy_plan(RawTables.from_folder(spark, data_dir), params)


def _dense(params, plan):

    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params, plan.tasks))
    return ledger, densify_days(plan.cohort, ledger, params.window_start, params.as_of)


def dormant_segment(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, threshold: int = 30, stage_root=None) -> DataFrame:
    """Cohort subscribers idle at least ``threshold`` days on the as-of day, for re-engagement."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.dormant_segment(plan.counter, plan.cohort, params.as_of, threshold)


def dormancy_profile_mix(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.dormancy_profile_mix(plan.counter, plan.cohort, params.as_of)


def daily_dormancy_trend(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.daily_dormancy_trend(_plan(spark, data_dir, run_date, stage_root=stage_root)[1].counter)


def segment_dormancy_trend(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Daily dormancy trend per plan group and payment kind."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.segment_dormancy_trend(plan.counter, plan.cohort)


def reactivated_subscribers(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, threshold: int = 30, stage_root=None) -> DataFrame:

    _, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.reactivated_subscribers(plan.counter, threshold, plan.tasks)


def longest_idle_run(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.longest_idle_run(_plan(spark, data_dir, run_date, stage_root=stage_root)[1].counter)


def activity_span(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.activity_span(_plan(spark, data_dir, run_date, stage_root=stage_root)[1].counter)


def usage_totals(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    ledger, _ = _dense(params, plan)
    return reports.usage_totals(ledger, plan.cohort, params.window_start, params.as_of)


def monthly_active_subscribers(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.monthly_active_subscribers(plan.counter, params.window_start)


def inflow_retention(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.inflow_retention(plan.counter, plan.cohort, params.as_of)


def dormancy_transitions(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.dormancy_transitions(_plan(spark, data_dir, run_date, stage_root=stage_root)[1].counter)


def charge_only_active_days(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.charge_only_active_days(_dense(*_plan(spark, data_dir, run_date, stage_root=stage_root))[1])


def null_charge_hidden_usage(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.null_charge_hidden_usage(_dense(*_plan(spark, data_dir, run_date, stage_root=stage_root))[1])


def refund_cancelled_usage(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    return reports.refund_cancelled_usage(_dense(*_plan(spark, data_dir, run_date, stage_root=stage_root))[1])


def idle_streak_histogram(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return reports.idle_streak_histogram(plan.counter, params.as_of)


def account_idle_days(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Idle days per billing account of the cohort on every window day."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    ledger, _ = _dense(params, plan)
    return reports.account_idle_days(plan.cohort, ledger, params.window_start, params.as_of)


# --- audits -------------------------------------------------------------------------
def load_day_profile(spark: SparkSession, data_dir: str, start="2023-10-01", end="2024-03-31") -> DataFrame:
    """Per load day of the span: volume, event-day spread, late and unresolved records."""
    return audits.load_day_profile(spark, RawTables.from_folder(spark, data_dir).usage, start, end)


def late_usage_audit(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:

    params = RunParams(run_date)
    first, last = params.loads_read
    usage = RawTables.from_folder(spark, data_dir).usage
    return audits.late_usage_audit(spark, usage, params.window_start, params.as_of, first, last)


def foreign_account_usage(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:

    params = RunParams(run_date)
    raw = RawTables.from_folder(spark, data_dir)
    return audits.foreign_account_usage(raw.usage, stages.subscriber_base(raw, params))


def cohort_rejects(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:

    params = RunParams(run_date)
    raw = RawTables.from_folder(spark, data_dir)
    rows = filter_cohort(raw.snapshot, params.cohort_month, params.statuses)
    return audits.cohort_rejects(rows, raw.subscriber, raw.price_plan)


def status_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:

    return audits.status_code_audit(RawTables.from_folder(spark, data_dir).snapshot)


def duplicate_cdr_audit(spark: SparkSession, data_dir: str) -> DataFrame:

    return audits.duplicate_cdr_audit(RawTables.from_folder(spark, data_dir).usage)


# --- approximate ----------------------------------------------------------------------
def approx_active_subscribers(spark: SparkSession, data_dir: str, start="2023-10-01", end="2024-03-31") -> DataFrame:

    return approx.approx_active_subscribers(RawTables.from_folder(spark, data_dir).usage, start, end)


def approx_idle_quantiles(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return approx.approx_idle_quantiles(plan.counter, plan.cohort, params.as_of)


def approx_usage_quantiles(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:

    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    ledger, _ = _dense(params, plan)
    return approx.approx_usage_quantiles(ledger, params.window_start, params.as_of)


def idle_streak_recurrence(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Build the counter day by day from the previous day's written counter and that day's flags.

    The flags and the day-by-day counter are written under ``stage_root``.
    """
    params, plan = _plan(spark, data_dir, run_date)
    where = _stage(spark, stage_root, "idle_streak_recurrence")
    flags_path = f"{where.root}/activity_flags"
    write_activity_flags(plan, params, flags_path)
    return build_counter_by_day(spark, flags_path, f"{where.root}/daily_inc_by_day", params.window_start, params.as_of)


def dormancy_risk_model(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, horizon: int = 30, stage_root=None) -> DataFrame:
    """Score every cohort subscriber's risk of going dormant within ``horizon`` days after the as-of day.

    Without a finished run under ``stage_root`` the job runs first, so the raw usage is rolled up once.
    """
    if stage_root is None:
        stage_root = new_run_dir(spark, "dormancy_risk")
        dormancy_run(spark, data_dir, run_date, stage_root=stage_root)
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    ledger, _ = _dense(params, plan)
    return score_dormancy_risk(plan.counter, ledger, plan.cohort, params, horizon).scores


# --- win-back and reconciliation ---------------------------------------------------
def comeback_curve(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Return rate per number of idle days, to choose when a win-back campaign should start."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return winback.comeback_curve(plan.counter, params)


def reactivation_drivers(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, threshold: int = 30, stage_root=None) -> DataFrame:
    """What brought each returning subscriber back: calls, data, messages or a charge."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params, plan.tasks))
    return winback.reactivation_drivers(plan.counter, ledger, threshold, plan.tasks)


def revenue_at_risk(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, threshold: int = 30, stage_root=None) -> DataFrame:
    """What now-dormant subscribers brought in before they fell silent, per plan group."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params, plan.tasks))
    return winback.revenue_at_risk(plan.counter, ledger, plan.cohort, params, threshold)


def cancellation_by_idle_days(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Whether idle subscribers cancel more often, by how long they had been idle."""
    params, plan = _plan(spark, data_dir, run_date, stage_root=stage_root)
    return winback.cancellation_by_idle_days(plan.counter, RawTables.from_folder(spark, data_dir).snapshot, params)


def usage_reconciliation(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, stage_root=None) -> DataFrame:
    """Account for every usage record of each load.

    The daily usage is written first. Load days whose kept charges differ from it are written to
    ``usage_differences`` beside it, which is empty when everything adds up.
    """
    params, raw = RunParams(run_date), RawTables.from_folder(spark, data_dir)
    where = _stage(spark, stage_root, "usage_reconciliation")
    cohort = run.write_subscriber_base(spark, raw, params, where)
    activity = run.write_subscriber_activity(spark, raw, cohort, params, where)
    target = f"{where.root}/usage_outcomes"
    writers.overwrite_table(reconcile.usage_reconciliation(raw.usage, cohort, params), target)
    outcomes = spark.read.parquet(target)
    writers.overwrite_table(reconcile.differing_loads(outcomes, activity), f"{where.root}/usage_differences")
    return outcomes
