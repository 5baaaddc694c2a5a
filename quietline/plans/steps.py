"""Each step of the dormancy job as a job of its own over a raw-table folder.

These run one operator (or a short chain) for the sample run and return its
DataFrame, so a step can be inspected, tested or reused on its own.  Every job
takes ``(spark, data_dir)`` and keyword parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietline import schemas
from quietline.operators import charges as charge_ops
from quietline.operators import cohort as cohort_ops
from quietline.operators import ledger as ledger_ops
from quietline.operators import streaks
from quietline.operators import usage as usage_ops
from quietline.operators.usage import event_day
from quietline.params import DEFAULT_LOOKBACK, SAMPLE_RUN_DATE, RunParams, parse_date
from quietline.plans import run, stages
from quietline.plans.run import StageLocations
from quietline.plans.stages import DORMANCY_CTES_SQL
from quietline.sources import readers
from quietline.sources.tables import RawTables, table_path
from quietline.sources.writers import new_run_dir

# Event span of the sample data: call events from 2023-10-01 to 2024-03-31.
SAMPLE_SPAN = (dt.date(2023, 10, 1), dt.date(2024, 3, 31))
# Run date and look-back of the order-table example: output days 1995-12-02 to 1996-04-10.
ORDERS_RUN = RunParams(dt.date(1996, 4, 15), 130)


def _setup(spark: SparkSession, data_dir: str, run_date, lookback: int = DEFAULT_LOOKBACK):
    return RawTables.from_folder(spark, data_dir), RunParams(run_date, lookback)


# --- sources -------------------------------------------------------------------
def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber dimension with its declared schema, every row unchanged."""
    return readers.scan_table(spark, table_path(data_dir, "dim_subscriber"), schemas.SUBSCRIBER)


def scan_months(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:
    """Snapshot rows of the months three and two before the run month."""
    return readers.scan_months(spark, table_path(data_dir, "rtc_monthly"), run_date, (-3, -2))


def scan_days(spark: SparkSession, data_dir: str, start=None, end=None, run_date=SAMPLE_RUN_DATE) -> DataFrame:
    """Usage loads of a day range (default: the loads the counter reads); a missing day fails."""
    first, last = RunParams(run_date).loads_read
    return readers.scan_days(
        spark, table_path(data_dir, "usage_cdr"), start or first, end or last, schemas.USAGE
    )


def scan_all_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice line under the invoice table's folder, whatever its layout."""
    return readers.scan_all_partitions(spark, table_path(data_dir, "fct_charge"), schemas.CHARGE)


# --- cohort --------------------------------------------------------------------
def filter_cohort(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:
    raw, params = _setup(spark, data_dir, run_date)
    return cohort_ops.filter_cohort(raw.snapshot, params.cohort_month, params.statuses)


def join_subscriber(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:
    raw, params = _setup(spark, data_dir, run_date)
    rows = cohort_ops.filter_cohort(raw.snapshot, params.cohort_month, params.statuses)
    return cohort_ops.join_subscriber(rows, raw.subscriber)


def join_price_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber with its current plan's group and name; unknown plans drop out."""
    raw = RawTables.from_folder(spark, data_dir)
    subs = raw.subscriber.select("SUBS_KEY", "BAN_KEY", "CURR_PRICE_PLAN_KEY")
    return cohort_ops.join_price_plan(subs, raw.price_plan, ("BUNDLE_GROUP", "PRICE_PLAN_NAME"))


def project_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every subscriber whose plan exists."""
    raw = RawTables.from_folder(spark, data_dir)
    joined = cohort_ops.join_price_plan(raw.subscriber, raw.price_plan)
    return cohort_ops.project_profile(joined, keep=("SUBS_KEY", "BAN_KEY"))


# --- usage ---------------------------------------------------------------------
def filter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_folder(spark, data_dir)
    return usage_ops.filter_usage(raw.usage)


def restrict_to_cohort(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE) -> DataFrame:
    """Usage records on a cohort key, unchanged, all loads and sources.

    The cohort is written and read back. Both sides of the join are then shuffled for it alone, so Spark
    can split the records of a very busy subscriber over several tasks.
    """
    raw, params = _setup(spark, data_dir, run_date)
    cohort = run.write_subscriber_base(spark, raw, params, StageLocations(new_run_dir(spark, "restrict_to_cohort")))
    return usage_ops.restrict_to_cohort(raw.usage, cohort)


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures per load day, event day and key over all accepted usage, no cohort."""
    raw = RawTables.from_folder(spark, data_dir)
    return usage_ops.daily_usage(usage_ops.filter_usage(raw.usage))


# --- invoices ------------------------------------------------------------------
def filter_invoices(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    raw, params = _setup(spark, data_dir, run_date, lookback)
    return charge_ops.filter_invoices(raw.charges, params.billing_start, params.billing_end, params.invoice_types)


def monthly_charges(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    raw, params = _setup(spark, data_dir, run_date, lookback)
    cohort = stages.subscriber_base(raw, params)
    return stages.monthly_cohort_charges(raw.charges, cohort, params).select(
        "SUBS_KEY", "BAN_KEY", "PERIOD", "ACTIVITY_AMT"
    )


def prorate_daily(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Every account's billed months spread over their days, no cohort."""
    raw, params = _setup(spark, data_dir, run_date, lookback)
    lines = charge_ops.filter_invoices(raw.charges, params.billing_start, params.billing_end, params.invoice_types)
    return charge_ops.prorate_daily(charge_ops.monthly_charges(lines), params.as_of)


def align_charges(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    raw, params = _setup(spark, data_dir, run_date, lookback)
    plan = stages.dormancy_plan(raw, params)
    return charge_ops.align_charges(plan.post_charge)


# --- ledger --------------------------------------------------------------------
def _ledger_parts(spark, data_dir, run_date, lookback):
    raw, params = _setup(spark, data_dir, run_date, lookback)
    plan = stages.dormancy_plan(raw, params)
    return params, plan, stages.ledger_rows(plan.activity, plan.post_charge, params, plan.tasks)


def union_usage_charges(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return _ledger_parts(spark, data_dir, run_date, lookback)[2]


def daily_ledger(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return ledger_ops.daily_ledger(_ledger_parts(spark, data_dir, run_date, lookback)[2])


def densify_days(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    params, plan, rows = _ledger_parts(spark, data_dir, run_date, lookback)
    ledger = ledger_ops.daily_ledger(rows)
    return ledger_ops.densify_days(plan.cohort, ledger, params.window_start, params.as_of)


def flag_activity(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return ledger_ops.flag_activity(densify_days(spark, data_dir, run_date, lookback))


def previous_day(spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The counter with each key's value on the day before attached."""
    raw, params = _setup(spark, data_dir, run_date, lookback)
    plan = stages.dormancy_plan(raw, params)
    return streaks.previous_day(plan.counter, ["subs_key", "ban_key"], tasks=plan.tasks)


# --- generic idle streaks --------------------------------------------------------
def idle_streak(spark: SparkSession, data_dir: str, start=SAMPLE_SPAN[0], end=SAMPLE_SPAN[1]) -> DataFrame:
    """Idle days of every subscriber on every day of the span, from counted usage on any account."""
    raw = RawTables.from_folder(spark, data_dir)
    active = raw.usage.where(
        (F.col("COUNTED_CDR_IND") == 1) & F.col("SUBS_KEY").isNotNull() & F.col("CALL_START_TIME").isNotNull()
    ).select("SUBS_KEY", event_day().alias("DAY"))
    return streaks.idle_days(raw.subscriber.select("SUBS_KEY"), active, ["SUBS_KEY"], "DAY", start, end)


def customer_order_idle_days(
    spark: SparkSession, data_dir: str, start=ORDERS_RUN.window_start, end=ORDERS_RUN.as_of
) -> DataFrame:
    """Days since each customer's last order on every day of a 131-day window of the order tables."""
    customers = spark.read.parquet(table_path(data_dir, "customer")).select(
        F.col("c_custkey").cast("bigint").alias("c_custkey")
    )
    orders = spark.read.parquet(table_path(data_dir, "orders")).select(
        F.col("o_custkey").cast("bigint").alias("c_custkey"), F.to_date("o_orderdate").alias("DAY")
    )
    return streaks.idle_days(customers, orders, ["c_custkey"], "DAY", parse_date(start), parse_date(end))


# Expected-result SQL (DuckDB) of the steps for the sample run.
SCAN_TABLE_SQL = "SELECT * FROM dim_subscriber"
SCAN_MONTHS_SQL = """
SELECT *, CAST(date_trunc('month', TIME_KEY) AS DATE) AS SNAPSHOT_MONTH FROM rtc_monthly
WHERE TIME_KEY >= DATE '2023-12-01' AND TIME_KEY < DATE '2024-02-01'
"""
SCAN_DAYS_SQL = "SELECT * FROM usage_cdr WHERE LOAD_DATE BETWEEN DATE '2023-11-07' AND DATE '2024-03-15'"
SCAN_ALL_PARTITIONS_SQL = "SELECT * FROM fct_charge"
FILTER_COHORT_SQL = DORMANCY_CTES_SQL + "SELECT * FROM cohort_rows"
JOIN_SUBSCRIBER_SQL = DORMANCY_CTES_SQL + """
SELECT s.TIME_KEY, s.SUBS_KEY, s.BAN_KEY, s.RTC_ACTIVE_IND, s.DW_STATUS_KEY, u.SUBS_ACTIVATION_DATE_KEY,
       u.ACCOUNT_TYPE_KEY, u.PREPAID_IND, u.CURR_PRICE_PLAN_KEY
FROM cohort_rows s JOIN dim_subscriber u ON u.SUBS_KEY = s.SUBS_KEY AND u.BAN_KEY = s.BAN_KEY
"""
JOIN_PRICE_PLAN_SQL = """
SELECT u.SUBS_KEY, u.BAN_KEY, u.CURR_PRICE_PLAN_KEY, p.BUNDLE_GROUP, p.PRICE_PLAN_NAME
FROM dim_subscriber u JOIN dim_price_plan p ON p.PRICE_PLAN_KEY = u.CURR_PRICE_PLAN_KEY
"""
PROJECT_PROFILE_SQL = """
SELECT u.SUBS_KEY, u.BAN_KEY, CAST(date_trunc('month', u.SUBS_ACTIVATION_DATE_KEY) AS DATE) AS INFLOW_PERIOD,
       u.ACCOUNT_TYPE_KEY, u.PREPAID_IND, u.CURR_PRICE_PLAN_KEY, coalesce(p.BUNDLE_GROUP, 'OTHER') AS PP_GROUP_TYPE
FROM dim_subscriber u JOIN dim_price_plan p ON p.PRICE_PLAN_KEY = u.CURR_PRICE_PLAN_KEY
"""
FILTER_USAGE_SQL = "SELECT * FROM usage_cdr WHERE SRC IN ('CHA', 'PSA', 'GPRS', 'POST', 'ROAM', 'CHR')"
RESTRICT_TO_COHORT_SQL = DORMANCY_CTES_SQL + """
SELECT u.* FROM usage_cdr u
WHERE EXISTS (SELECT 1 FROM cohort k WHERE k.SUBS_KEY = u.SUBS_KEY AND k.BAN_KEY = u.BAN_KEY)
"""
DAILY_USAGE_SQL = DORMANCY_CTES_SQL + "SELECT * FROM usage_day"
FILTER_INVOICES_SQL = DORMANCY_CTES_SQL + "SELECT * FROM kept_invoices"
MONTHLY_CHARGES_SQL = DORMANCY_CTES_SQL + "SELECT * FROM monthly"
PRORATE_DAILY_SQL = DORMANCY_CTES_SQL + """
, all_monthly AS (
  SELECT SUBS_KEY, BAN_KEY, CAST(date_trunc('month', PERIOD_COVERAGE_START_DATE) AS DATE) AS PERIOD,
         sum(ACTIVITY_AMT) AS ACTIVITY_AMT
  FROM kept_invoices GROUP BY 1, 2, 3
)
SELECT CAST(g.day AS DATE) AS TIME_KEY, m.SUBS_KEY, m.BAN_KEY, m.ACTIVITY_AMT / dayofmonth(last_day(m.PERIOD)) AS CHARGE_AMT
FROM all_monthly m CROSS JOIN dates
CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(m.PERIOD AS TIMESTAMP), CAST(last_day(m.PERIOD) AS TIMESTAMP),
                                                  INTERVAL 1 DAY)) AS day) g
WHERE m.PERIOD < dates.as_of
"""
ALIGN_CHARGES_SQL = DORMANCY_CTES_SQL + "SELECT * FROM aligned"
UNION_USAGE_CHARGES_SQL = DORMANCY_CTES_SQL + "SELECT * FROM stacked"
DAILY_LEDGER_SQL = DORMANCY_CTES_SQL + "SELECT * FROM ledger"
DENSIFY_DAYS_SQL = DORMANCY_CTES_SQL + """
SELECT period, subs_key, ban_key, VOICE_DUR_MIN, DATA_VLM_MB, OUT_SMS_AMT, OUT_MMS_AMT, CHARGE_AMT FROM dense
"""
FLAG_ACTIVITY_SQL = DORMANCY_CTES_SQL + "SELECT * FROM flags"
PREVIOUS_DAY_SQL = DORMANCY_CTES_SQL + """
SELECT t.period, t.subs_key, t.ban_key, t.ind, coalesce(y.ind, 0) AS PREV_IND
FROM daily_inc t LEFT JOIN daily_inc y
  ON y.subs_key = t.subs_key AND y.ban_key = t.ban_key AND y.period = t.period - 1
"""
IDLE_STREAK_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS d
), act AS (
  SELECT DISTINCT SUBS_KEY, CAST(CALL_START_TIME AS DATE) AS d FROM usage_cdr
  WHERE COUNTED_CDR_IND = 1 AND SUBS_KEY IS NOT NULL AND CALL_START_TIME IS NOT NULL
), grid AS (
  SELECT days.d AS period, s.SUBS_KEY, act.d IS NOT NULL AS a
  FROM dim_subscriber s CROSS JOIN days LEFT JOIN act ON act.SUBS_KEY = s.SUBS_KEY AND act.d = days.d
)
SELECT period, SUBS_KEY,
       CAST(period - coalesce(max(CASE WHEN a THEN period END) OVER (PARTITION BY SUBS_KEY ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), DATE '2023-09-30') AS INTEGER) AS ind
FROM grid
"""
CUSTOMER_ORDER_IDLE_DAYS_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '1995-12-02', TIMESTAMP '1996-04-10', INTERVAL 1 DAY)) AS DATE) AS d
), act AS (
  SELECT DISTINCT o_custkey, CAST(o_orderdate AS DATE) AS d FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), grid AS (
  SELECT days.d AS period, CAST(c.c_custkey AS BIGINT) AS c_custkey, act.d IS NOT NULL AS a
  FROM customer c CROSS JOIN days LEFT JOIN act ON act.o_custkey = c.c_custkey AND act.d = days.d
)
SELECT period, c_custkey,
       CAST(period - coalesce(max(CASE WHEN a THEN period END) OVER (PARTITION BY c_custkey ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), DATE '1995-12-01') AS INTEGER) AS ind
FROM grid
"""
