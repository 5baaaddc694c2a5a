"""The four steps of the dormancy job as pure DataFrame plans.

``subscriber_base`` -> (``subscriber_activity``, ``postpaid_daily_charges``) ->
``idle_counter``.  Nothing here writes or collects; :mod:`quietline.plans.run`
adds the stage tables, and reports compose these plans directly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.functions.joins import deal_months, deal_out, key_tasks
from quietline.functions.measures import is_active
from quietline.operators.charges import align_charges, filter_invoices, monthly_charges, prorate_daily
from quietline.operators.cohort import (
    check_unique_keys,
    cohort_profile,
    filter_cohort,
    join_price_plan,
    join_subscriber,
    join_subscriber_history,
)
from quietline.operators.ledger import daily_ledger, union_usage_charges
from quietline.operators.streaks import idle_days
from quietline.operators.usage import daily_usage, filter_usage, restrict_to_cohort
from quietline.params import RunParams
from quietline.schemas import DAILY_INC, KEY, SUBS_ACTIVITY
from quietline.sources.tables import RawTables


def subscriber_base(raw: RawTables, params: RunParams) -> DataFrame:
    """Cohort-month snapshot rows with an accepted status, joined to subscriber and plan, profiled."""
    rows = filter_cohort(raw.snapshot, params.cohort_month, params.statuses)
    joined = join_price_plan(join_subscriber(rows, raw.subscriber), raw.price_plan)
    return cohort_profile(joined)


def historical_subscriber_base(raw: RawTables, history: DataFrame, params: RunParams) -> DataFrame:
    """The cohort with each subscriber's profile as it was in the cohort month."""
    rows = filter_cohort(raw.snapshot, params.cohort_month, params.statuses)
    return cohort_profile(join_price_plan(join_subscriber_history(rows, history, params.cohort_month), raw.price_plan))


def subscriber_activity(usage: DataFrame, cohort: DataFrame, params: RunParams, loads=None) -> DataFrame:
    """Daily usage of the cohort per load day, event day and key over the given loads.

    Records are rolled up before they meet the cohort: restricting by key commutes
    with grouping by key, and the shuffle then carries partial sums instead of
    raw records.
    """
    start, end = loads if loads is not None else params.activity_loads
    rows = filter_usage(usage.where(F.col("LOAD_DATE").between(F.lit(start), F.lit(end))), params.sources)
    daily = restrict_to_cohort(daily_usage(rows), cohort)
    return daily.select(*[f.name for f in SUBS_ACTIVITY.fields])


def monthly_cohort_charges(charges: DataFrame, cohort: DataFrame, params: RunParams) -> DataFrame:
    lines = filter_invoices(charges, params.billing_start, params.billing_end, params.invoice_types)
    return restrict_to_cohort(monthly_charges(lines), cohort)


def postpaid_daily_charges(
    charges: DataFrame, cohort: DataFrame, params: RunParams, slices: int | None = None, tasks: int | None = None
) -> DataFrame:
    """The cohort's billed months spread over their calendar days; see :func:`spread_months`."""
    return spread_months(monthly_cohort_charges(charges, cohort, params), params, slices, tasks)


def spread_months(monthly: DataFrame, params: RunParams, slices: int | None = None, tasks: int | None = None) -> DataFrame:
    """Billed months spread over their calendar days (months starting before P).

    With ``slices`` they are laid out for files by day, each task with one month of one slice of the keys;
    otherwise they are dealt out by key into ``tasks``.
    """
    if not slices:
        return prorate_daily(monthly, params.as_of, lambda rows: deal_out(rows, KEY, tasks))
    months = params.billing_start, params.billing_end
    return prorate_daily(monthly, params.as_of, lambda rows: deal_months(rows, "PERIOD", KEY, *months, slices))


def ledger_rows(activity: DataFrame, post_charge: DataFrame, params: RunParams, tasks: int | None = None) -> DataFrame:
    """Daily usage of the loads the counter reads, stacked with the aligned daily charges.

    Both are dealt out by key before they are stacked, so the ledger and later per-key steps need no shuffle.
    Charges that were dealt out as months, into as many ``tasks``, and then spread over their days stay where they are.
    """
    first, last = params.loads_read
    usage = activity.where(F.col("LOAD_DATE").between(F.lit(first), F.lit(last)))
    return union_usage_charges(deal_out(usage, KEY, tasks), align_charges(deal_out(post_charge, KEY, tasks)))


def active_days(rows: DataFrame) -> DataFrame:
    """The key and day pairs of stacked usage and charge rows whose total is positive."""
    return daily_ledger(rows).where(is_active()).select(*KEY, "PERIOD")


def counter_from(cohort: DataFrame, active: DataFrame, params: RunParams, slices: int | None = None) -> DataFrame:
    """``daily_inc`` laid out from the active days of each key."""
    counter = idle_days(cohort, active, KEY, "PERIOD", params.window_start, params.as_of, slices=slices)
    return counter.select(
        "period",
        F.col("SUBS_KEY").alias("subs_key"),
        F.col("BAN_KEY").alias("ban_key"),
        F.col("ind").cast(DAILY_INC["ind"].dataType),
    )


def idle_counter(
    cohort: DataFrame, activity: DataFrame, post_charge: DataFrame, params: RunParams, tasks: int | None = None
) -> DataFrame:
    """``daily_inc``: every cohort key on every window day with its consecutive idle days."""
    return counter_from(cohort, active_days(ledger_rows(activity, post_charge, params, tasks)), params)


class DormancyPlan(NamedTuple):
    cohort: DataFrame
    activity: DataFrame
    post_charge: DataFrame
    counter: DataFrame
    #: Into how many tasks the days of the cohort's keys are dealt out.
    tasks: int | None = None


def dormancy_plan(raw: RawTables, params: RunParams, check: bool = True) -> DormancyPlan:
    """All steps as one lazy plan; ``check`` rejects a cohort that repeats a key first."""
    cohort = subscriber_base(raw, params)
    if check:
        check_unique_keys(cohort)
    activity = subscriber_activity(raw.usage, cohort, params, loads=params.loads_read)
    # The cohort has no more keys than this, and no join is needed to count them.
    tasks = key_tasks(filter_cohort(raw.snapshot, params.cohort_month, params.statuses))
    post_charge = postpaid_daily_charges(raw.charges, cohort, params, tasks=tasks)
    return DormancyPlan(cohort, activity, post_charge, idle_counter(cohort, activity, post_charge, params, tasks), tasks)


# Expected-result SQL (DuckDB) of the steps, over the raw tables registered under their
# own names.  Tests compare the Spark plans with it; each query's SQL appends its
# final SELECT to the step CTEs of the sample run (D = 2024-03-20, L = 130).
def dormancy_ctes_sql(run_date: str = "2024-03-20", lookback: int = 130) -> str:
    """The step CTEs for one run date and look-back."""
    return _DORMANCY_CTES.replace("@RUN_DATE@", run_date).replace("@LOOKBACK@", str(int(lookback)))


_DORMANCY_CTES = """
WITH run AS (SELECT DATE '@RUN_DATE@' AS d, @LOOKBACK@ AS l),
dates AS (
  SELECT
    CAST(date_trunc('month', d) - INTERVAL 3 MONTH AS DATE) AS cohort_month,
    CAST(d - 5 AS DATE) AS as_of,
    CAST(d - 5 - l AS DATE) AS win_start,
    CAST(d - 5 - l + 1 AS DATE) AS load_first,
    CAST(d - 3 - (l + 1) AS DATE) AS act_first,
    CAST(d - 3 AS DATE) AS act_last,
    CAST(date_trunc('month', d - 5 - l) AS DATE) AS bill_first,
    CAST(date_trunc('month', d - 5) AS DATE) AS bill_last
  FROM run
),
cohort_rows AS (
  SELECT s.* FROM rtc_monthly s CROSS JOIN dates
  WHERE s.TIME_KEY = dates.cohort_month AND s.DW_STATUS_KEY IN ('A', 'S')
),
cohort AS (
  SELECT s.TIME_KEY,
         CAST(date_trunc('month', u.SUBS_ACTIVATION_DATE_KEY) AS DATE) AS INFLOW_PERIOD,
         u.ACCOUNT_TYPE_KEY, u.PREPAID_IND, u.CURR_PRICE_PLAN_KEY,
         coalesce(pp.BUNDLE_GROUP, 'OTHER') AS PP_GROUP_TYPE,
         s.SUBS_KEY, s.BAN_KEY, s.RTC_ACTIVE_IND, s.DW_STATUS_KEY
  FROM cohort_rows s
  JOIN dim_subscriber u ON u.SUBS_KEY = s.SUBS_KEY AND u.BAN_KEY = s.BAN_KEY
  JOIN dim_price_plan pp ON pp.PRICE_PLAN_KEY = u.CURR_PRICE_PLAN_KEY
),
usage_day AS (
  SELECT c.LOAD_DATE, CAST(c.CALL_START_TIME AS DATE) AS PERIOD, c.SUBS_KEY, c.BAN_KEY,
    CAST(sum(CASE WHEN c.COUNTED_CDR_IND = 1 AND c.SRC <> 'CHR' AND c.CALL_TYPE_CODE = 'V'
                   AND c.ACTUAL_CALL_DURATION_SEC > 0 THEN c.ACTUAL_CALL_DURATION_SEC / 60 ELSE 0 END) AS DOUBLE) AS VOICE_DUR_MIN,
    CAST(sum(CASE WHEN c.COUNTED_CDR_IND = 1 AND c.SRC <> 'CHR' AND c.CALL_TYPE_CODE = 'G'
                   AND c.ROUNDED_DATA_VOLUME > 0 THEN c.ROUNDED_DATA_VOLUME / 1048576 ELSE 0 END) AS DOUBLE) AS DATA_VLM_MB,
    CAST(sum(CASE WHEN c.COUNTED_CDR_IND = 1 AND c.SRC <> 'CHR' AND c.CALL_TYPE_CODE = 'S'
                   AND c.CALL_DIRECTION_IND = 2 THEN 1 ELSE 0 END) AS BIGINT) AS OUT_SMS_AMT,
    CAST(sum(CASE WHEN c.COUNTED_CDR_IND = 1 AND c.SRC <> 'CHR' AND c.CALL_TYPE_CODE = 'M'
                   AND c.CALL_DIRECTION_IND = 2 THEN 1 ELSE 0 END) AS BIGINT) AS OUT_MMS_AMT,
    sum(c.CHARGE_AMT) AS CHARGE_AMT
  FROM usage_cdr c
  WHERE c.SRC IN ('CHA', 'PSA', 'GPRS', 'POST', 'ROAM', 'CHR')
  GROUP BY c.LOAD_DATE, CAST(c.CALL_START_TIME AS DATE), c.SUBS_KEY, c.BAN_KEY
),
activity AS (
  SELECT u.PERIOD, u.SUBS_KEY, u.BAN_KEY, u.VOICE_DUR_MIN, u.DATA_VLM_MB, u.OUT_SMS_AMT,
         u.OUT_MMS_AMT, u.CHARGE_AMT, u.LOAD_DATE
  FROM usage_day u CROSS JOIN dates
  WHERE u.LOAD_DATE BETWEEN dates.act_first AND dates.act_last
    AND EXISTS (SELECT 1 FROM cohort k WHERE k.SUBS_KEY = u.SUBS_KEY AND k.BAN_KEY = u.BAN_KEY)
),
kept_invoices AS (
  SELECT f.* FROM fct_charge f CROSS JOIN dates
  WHERE f.CREATION_DATE_KEY >= dates.bill_first
    AND CAST(date_trunc('month', f.PERIOD_COVERAGE_START_DATE) AS DATE) BETWEEN dates.bill_first AND dates.bill_last
    AND f.INVOICE_TYPE_KEY IN ('B', 'BN', 'ET', 'UB')
),
monthly AS (
  SELECT f.SUBS_KEY, f.BAN_KEY, CAST(date_trunc('month', f.PERIOD_COVERAGE_START_DATE) AS DATE) AS PERIOD,
         sum(f.ACTIVITY_AMT) AS ACTIVITY_AMT
  FROM kept_invoices f
  WHERE EXISTS (SELECT 1 FROM cohort k WHERE k.SUBS_KEY = f.SUBS_KEY AND k.BAN_KEY = f.BAN_KEY)
  GROUP BY 1, 2, 3
),
post_charge AS (
  SELECT CAST(g.day AS DATE) AS TIME_KEY, m.SUBS_KEY, m.BAN_KEY,
         m.ACTIVITY_AMT / dayofmonth(last_day(m.PERIOD)) AS CHARGE_AMT
  FROM monthly m CROSS JOIN dates
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(m.PERIOD AS TIMESTAMP),
                                                    CAST(last_day(m.PERIOD) AS TIMESTAMP),
                                                    INTERVAL 1 DAY)) AS day) g
  WHERE m.PERIOD < dates.as_of
),
aligned AS (
  SELECT TIME_KEY AS PERIOD, SUBS_KEY, BAN_KEY, CAST(0 AS DOUBLE) AS VOICE_DUR_MIN,
         CAST(0 AS DOUBLE) AS DATA_VLM_MB, CAST(0 AS BIGINT) AS OUT_SMS_AMT,
         CAST(0 AS BIGINT) AS OUT_MMS_AMT, CHARGE_AMT
  FROM post_charge
),
stacked AS (
  SELECT a.PERIOD, a.SUBS_KEY, a.BAN_KEY, a.VOICE_DUR_MIN, a.DATA_VLM_MB, a.OUT_SMS_AMT,
         a.OUT_MMS_AMT, a.CHARGE_AMT
  FROM activity a CROSS JOIN dates WHERE a.LOAD_DATE BETWEEN dates.load_first AND dates.as_of
  UNION ALL
  SELECT * FROM aligned
),
ledger AS (
  SELECT PERIOD, SUBS_KEY, BAN_KEY, sum(VOICE_DUR_MIN) AS VOICE_DUR_MIN, sum(DATA_VLM_MB) AS DATA_VLM_MB,
         CAST(sum(OUT_SMS_AMT) AS BIGINT) AS OUT_SMS_AMT, CAST(sum(OUT_MMS_AMT) AS BIGINT) AS OUT_MMS_AMT,
         sum(CHARGE_AMT) AS CHARGE_AMT
  FROM stacked GROUP BY PERIOD, SUBS_KEY, BAN_KEY
),
grid AS (
  SELECT CAST(g.day AS DATE) AS period, k.SUBS_KEY AS subs_key, k.BAN_KEY AS ban_key
  FROM cohort k CROSS JOIN dates
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(dates.win_start AS TIMESTAMP),
                                                    CAST(dates.as_of AS TIMESTAMP), INTERVAL 1 DAY)) AS day) g
),
dense AS (
  SELECT g.period, g.subs_key, g.ban_key, l.VOICE_DUR_MIN, l.DATA_VLM_MB, l.OUT_SMS_AMT,
         l.OUT_MMS_AMT, l.CHARGE_AMT, l.PERIOD IS NOT NULL AS IN_LEDGER
  FROM grid g LEFT JOIN ledger l
    ON l.SUBS_KEY = g.subs_key AND l.BAN_KEY = g.ban_key AND l.PERIOD = g.period
),
flags AS (
  SELECT period, subs_key, ban_key,
         coalesce(DATA_VLM_MB + VOICE_DUR_MIN + OUT_MMS_AMT + OUT_SMS_AMT + CHARGE_AMT > 0, false) AS ACTIVE
  FROM dense
),
daily_inc AS (
  SELECT f.period, f.subs_key, f.ban_key,
         CAST(f.period - coalesce(max(CASE WHEN f.ACTIVE THEN f.period END)
               OVER (PARTITION BY f.subs_key, f.ban_key ORDER BY f.period
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               (SELECT CAST(win_start - 1 AS DATE) FROM dates)) AS INTEGER) AS ind
  FROM flags f
)
"""

DORMANCY_CTES_SQL = dormancy_ctes_sql()
SUBSCRIBER_BASE_SQL = DORMANCY_CTES_SQL + "SELECT * FROM cohort"
SUBSCRIBER_ACTIVITY_SQL = DORMANCY_CTES_SQL + "SELECT * FROM activity"
POSTPAID_DAILY_CHARGES_SQL = DORMANCY_CTES_SQL + "SELECT * FROM post_charge"
DAILY_IDLE_DAYS_SQL = DORMANCY_CTES_SQL + "SELECT * FROM daily_inc"
# The whole daily-usage table after the run of 2024-03-10 and then the run of
# 2024-03-20: the earlier run's load days before the later range, plus the later run.
OVERWRITTEN_ACTIVITY_SQL = (
    "SELECT * FROM (" + dormancy_ctes_sql("2024-03-10")
    + "SELECT * FROM activity WHERE LOAD_DATE < DATE '2023-11-07') earlier UNION ALL SELECT * FROM ("
    + DORMANCY_CTES_SQL + "SELECT * FROM activity) later"
)
# The published counter after detaching the days before February 2024.
SYNCED_IDLE_DAYS_SQL = DORMANCY_CTES_SQL + "SELECT * FROM daily_inc WHERE period >= DATE '2024-02-01'"
HISTORICAL_SUBSCRIBER_BASE_SQL = """
WITH period AS (
  SELECT *, row_number() OVER (PARTITION BY SUBS_KEY, BAN_KEY ORDER BY VALID_FROM DESC) AS k
  FROM dim_subscriber_hist
  WHERE VALID_FROM <= DATE '2023-12-31' AND coalesce(VALID_TO, DATE '9999-01-01') >= greatest(VALID_FROM, DATE '2023-12-01')
)
SELECT s.TIME_KEY, CAST(date_trunc('month', h.SUBS_ACTIVATION_DATE_KEY) AS DATE) AS INFLOW_PERIOD, h.ACCOUNT_TYPE_KEY,
       h.PREPAID_IND, h.PRICE_PLAN_KEY AS CURR_PRICE_PLAN_KEY, coalesce(p.BUNDLE_GROUP, 'OTHER') AS PP_GROUP_TYPE,
       s.SUBS_KEY, s.BAN_KEY, s.RTC_ACTIVE_IND, s.DW_STATUS_KEY
FROM rtc_monthly s
JOIN period h ON h.SUBS_KEY = s.SUBS_KEY AND h.BAN_KEY = s.BAN_KEY AND h.k = 1
JOIN dim_price_plan p ON p.PRICE_PLAN_KEY = h.PRICE_PLAN_KEY
WHERE s.TIME_KEY = DATE '2023-12-01' AND s.DW_STATUS_KEY IN ('A', 'S')
"""
