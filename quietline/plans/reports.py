"""Reports over the daily idle-day counter, the dense ledger and the cohort.

All inputs are DataFrames (``daily_inc``-shaped counter: period, subs_key,
ban_key, ind; ``subs_base`` cohort; ``densify_days`` output), so the reports run
on a freshly planned counter or on the written table alike.  Each one reduces
cohort-times-days rows with partial aggregation; windows only appear over
per-key series of bounded length (one row per window day) or over small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quietline.functions.measures import usage_total
from quietline.operators.streaks import previous_day
from quietline.params import parse_date
from quietline.plans.stages import DORMANCY_CTES_SQL
from quietline.schemas import MEASURES

COUNTER_KEY = ["subs_key", "ban_key"]
DORMANT_DAYS = 30


def _on_day(counter: DataFrame, day) -> DataFrame:
    return counter.where(F.col("period") == F.lit(parse_date(day)))


def _with_profile(counter_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    profile = cohort.select(
        F.col("SUBS_KEY").alias("subs_key"),
        F.col("BAN_KEY").alias("ban_key"),
        "PP_GROUP_TYPE",
        "PREPAID_IND",
        "INFLOW_PERIOD",
        "ACCOUNT_TYPE_KEY",
    )
    # The profiles, one row per key, are hashed, so the days needn't be sorted.
    return counter_rows.join(profile.hint("shuffle_hash"), COUNTER_KEY, "inner")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def dormant_segment(counter: DataFrame, cohort: DataFrame, as_of, threshold: int = DORMANT_DAYS) -> DataFrame:
    """Cohort keys idle at least ``threshold`` days on ``as_of``, with their profile."""
    idle = _on_day(counter, as_of).where(F.col("ind") >= threshold)
    return _with_profile(idle, cohort).select(
        F.col("subs_key").alias("SUBS_KEY"),
        F.col("ban_key").alias("BAN_KEY"),
        F.col("ind").alias("IDLE_DAYS"),
        "PP_GROUP_TYPE",
        "PREPAID_IND",
        "INFLOW_PERIOD",
        "ACCOUNT_TYPE_KEY",
    )


def idle_band(ind) -> F.Column:
    """Idle-length band of a counter value."""
    return (
        F.when(ind == 0, "0")
        .when(ind <= 6, "1-6")
        .when(ind <= 29, "7-29")
        .when(ind <= 89, "30-89")
        .otherwise("90+")
    )


def dormancy_profile_mix(counter: DataFrame, cohort: DataFrame, as_of) -> DataFrame:
    """Keys per plan group, payment kind and idle band on ``as_of``, with the band's share of the group."""
    rows = _with_profile(_on_day(counter, as_of), cohort)
    counts = rows.groupBy("PP_GROUP_TYPE", "PREPAID_IND", idle_band(F.col("ind")).alias("IDLE_BAND")).agg(
        F.count(F.lit(1)).alias("SUBSCRIBERS")
    )
    group = Window.partitionBy("PP_GROUP_TYPE", "PREPAID_IND")
    return counts.withColumn("SHARE", F.col("SUBSCRIBERS") / F.sum("SUBSCRIBERS").over(group))


def daily_dormancy_trend(counter: DataFrame) -> DataFrame:
    """Per day: active keys, keys idle 7+, 30+ and 90+ days, cohort size and mean counter."""
    ind = F.col("ind")
    return counter.groupBy("period").agg(
        _count_if(ind == 0).alias("ACTIVE"),
        _count_if(ind >= 7).alias("IDLE_7"),
        _count_if(ind >= 30).alias("IDLE_30"),
        _count_if(ind >= 90).alias("IDLE_90"),
        F.count(F.lit(1)).alias("COHORT"),
        F.avg(ind.cast("double")).alias("MEAN_IND"),
    )


def segment_dormancy_trend(counter: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per day, plan group and payment kind: cohort keys, active keys, keys idle 30+ days, mean counter."""
    ind = F.col("ind")
    rows = _with_profile(counter, cohort)
    return rows.groupBy("period", "PP_GROUP_TYPE", "PREPAID_IND").agg(
        F.count(F.lit(1)).alias("COHORT"),
        _count_if(ind == 0).alias("ACTIVE"),
        _count_if(ind >= DORMANT_DAYS).alias("IDLE_30"),
        F.avg(ind.cast("double")).alias("MEAN_IND"),
    )


def reactivated_subscribers(counter: DataFrame, threshold: int = DORMANT_DAYS, tasks: int | None = None) -> DataFrame:
    """Active days that follow at least ``threshold`` idle days (a key may come back several times)."""
    # Shorter idle days can't come before a comeback; a day before that is missing counts as 0.
    prev = previous_day(counter.where((F.col("ind") == 0) | (F.col("ind") >= threshold)), COUNTER_KEY, tasks=tasks)
    back = prev.where((F.col("ind") == 0) & (F.col("PREV_IND") >= threshold))
    return back.select(
        F.col("subs_key").alias("SUBS_KEY"),
        F.col("ban_key").alias("BAN_KEY"),
        F.col("period").alias("REACTIVATION_DAY"),
        F.col("PREV_IND").alias("IDLE_BEFORE"),
    )


def longest_idle_run(counter: DataFrame) -> DataFrame:
    """Largest counter value per key and the earliest day it was reached.

    Both are kept as one number, the value above and the day below. Spark hashes such a maximum, but sorts
    all days of all keys for one over a pair of columns.
    """
    value_and_day = F.shiftleft(F.col("ind").cast("long"), 32) - F.unix_date("period")
    agg = counter.groupBy(*COUNTER_KEY).agg(F.max("ind").alias("MAX_IND"), F.max(value_and_day).alias("_peak"))
    peak_day = F.date_from_unix_date((F.shiftleft(F.col("MAX_IND").cast("long"), 32) - F.col("_peak")).cast("int"))
    return agg.select(
        F.col("subs_key").alias("SUBS_KEY"), F.col("ban_key").alias("BAN_KEY"), "MAX_IND", peak_day.alias("PEAK_DAY")
    )


def activity_span(counter: DataFrame) -> DataFrame:
    """First and last active day per key and the number of active days."""
    active_day = F.when(F.col("ind") == 0, F.col("period"))
    agg = counter.groupBy(*COUNTER_KEY).agg(
        F.min(active_day).alias("FIRST_ACTIVE_DAY"),
        F.max(active_day).alias("LAST_ACTIVE_DAY"),
        _count_if(F.col("ind") == 0).cast("int").alias("ACTIVE_DAYS"),
    )
    return agg.select(
        F.col("subs_key").alias("SUBS_KEY"),
        F.col("ban_key").alias("BAN_KEY"),
        "FIRST_ACTIVE_DAY",
        "LAST_ACTIVE_DAY",
        "ACTIVE_DAYS",
    )


def usage_totals(ledger: DataFrame, cohort: DataFrame, start, end) -> DataFrame:
    """Window totals of each measure per cohort key; keys without ledger rows get zeros."""
    start, end = parse_date(start), parse_date(end)
    sums = (
        ledger.where(F.col("PERIOD").between(F.lit(start), F.lit(end)))
        .groupBy("SUBS_KEY", "BAN_KEY")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    joined = cohort.select("SUBS_KEY", "BAN_KEY").join(sums, ["SUBS_KEY", "BAN_KEY"], "left")
    zero = {"OUT_SMS_AMT": F.lit(0).cast("bigint"), "OUT_MMS_AMT": F.lit(0).cast("bigint")}
    return joined.select(
        "SUBS_KEY",
        "BAN_KEY",
        *[F.coalesce(F.col(m), zero.get(m, F.lit(0.0))).alias(m) for m in MEASURES],
    )


def monthly_active_subscribers(counter: DataFrame, start) -> DataFrame:
    """Per calendar month of the window from ``start``: keys active at least once, window days in it, cohort size.

    On the month's last window day, a key's idle days tell whether it was active since the month began.
    So days are counted, and no key's days have to be brought together.
    """
    begun = F.greatest(F.trunc("period", "MM"), F.lit(parse_date(start)))
    per_day = counter.groupBy("period").agg(
        _count_if(F.col("ind") <= F.datediff("period", begun)).alias("_active"), F.count(F.lit(1)).alias("_keys")
    )
    return per_day.groupBy(F.trunc("period", "MM").alias("MONTH")).agg(
        F.max_by("_active", "period").alias("ACTIVE_SUBSCRIBERS"),
        F.count(F.lit(1)).cast("int").alias("DAYS_IN_WINDOW"),
        F.max_by("_keys", "period").alias("COHORT"),
    )


def inflow_retention(counter: DataFrame, cohort: DataFrame, as_of, threshold: int = DORMANT_DAYS) -> DataFrame:
    """Per activation month: cohort keys, keys active on ``as_of`` and keys idle ``threshold``+ days."""
    rows = _with_profile(_on_day(counter, as_of), cohort)
    agg = rows.groupBy("INFLOW_PERIOD").agg(
        F.count(F.lit(1)).alias("COHORT"),
        _count_if(F.col("ind") == 0).alias("ACTIVE_ON_P"),
        _count_if(F.col("ind") >= threshold).alias("IDLE_30_ON_P"),
    )
    return agg.withColumn("ACTIVE_SHARE", F.col("ACTIVE_ON_P") / F.col("COHORT"))


def dormancy_transitions(counter: DataFrame) -> DataFrame:
    """Per day after the first: keys that went idle, came back, or stayed active since yesterday.

    Every key has a row on every day, so the keys that came back are those missing from yesterday's idle
    ones. Only counts per day are put in order.
    """
    ind = F.col("ind")
    per_day = counter.groupBy("period").agg(
        _count_if(ind == 0).alias("_active"), _count_if(ind == 1).alias("WENT_IDLE"), _count_if(ind > 0).alias("_idle")
    )
    by_day = Window.orderBy("period")  # at most one row for each day of the window
    came_back = F.lag("_idle").over(by_day) + F.col("WENT_IDLE") - F.col("_idle")
    return per_day.withColumn("CAME_BACK", came_back).where("CAME_BACK IS NOT NULL").select(
        "period", "WENT_IDLE", "CAME_BACK", (F.col("_active") - F.col("CAME_BACK")).alias("STAYED_ACTIVE")
    )


def charge_only_active_days(dense: DataFrame) -> DataFrame:
    """Per day: active keys, and active keys whose only non-zero measure is the charge."""
    from quietline.functions.measures import is_active

    active = is_active()
    no_usage = (
        (F.col("VOICE_DUR_MIN") == 0)
        & (F.col("DATA_VLM_MB") == 0)
        & (F.col("OUT_SMS_AMT") == 0)
        & (F.col("OUT_MMS_AMT") == 0)
    )
    return dense.groupBy("period").agg(
        _count_if(active).alias("ACTIVE"),
        _count_if(active & F.coalesce(no_usage, F.lit(False))).alias("CHARGE_ONLY"),
    )


def null_charge_hidden_usage(dense: DataFrame) -> DataFrame:
    """Key-days with usage that count as idle because every charge of the day is NULL."""
    total = usage_total()
    hidden = dense.where(
        F.col("CHARGE_AMT").isNull() & F.col("VOICE_DUR_MIN").isNotNull() & (total > 0)
    )
    return hidden.select("period", "subs_key", "ban_key", total.alias("USAGE_TOTAL"))


def refund_cancelled_usage(dense: DataFrame) -> DataFrame:
    """Key-days with usage whose negative charge brings the day's total to zero or below."""
    total = usage_total()
    charge = F.col("CHARGE_AMT")
    cancelled = dense.where(charge.isNotNull() & (charge < 0) & (total > 0) & (total + charge <= 0))
    return cancelled.select("period", "subs_key", "ban_key", total.alias("USAGE_TOTAL"), "CHARGE_AMT")


def idle_streak_histogram(counter: DataFrame, as_of) -> DataFrame:
    """Keys per counter value on ``as_of`` and the running total up to each value.

    The running total is taken over the histogram itself, at most one row per
    window day.
    """
    hist = _on_day(counter, as_of).groupBy(F.col("ind").alias("IND")).agg(F.count(F.lit(1)).alias("SUBSCRIBERS"))
    upto = Window.orderBy("IND").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("CUMULATIVE", F.sum("SUBSCRIBERS").over(upto))


def account_idle_days(cohort: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """Idle days per billing account and window day: an account is active when any cohort subscriber on it is.

    Corporate accounts hold many subscribers; the account's active days are
    reduced to distinct (account, day) pairs with a map-side combine, so even an
    account holding a large share of the cohort reaches the shuffle as one row
    per day and task.
    """
    from quietline.functions.measures import is_active
    from quietline.operators.streaks import idle_days

    start, end = parse_date(start), parse_date(end)
    accounts = cohort.groupBy("BAN_KEY").agg(F.count(F.lit(1)).alias("SUBSCRIBERS"))
    keys = cohort.select("SUBS_KEY", "BAN_KEY")
    active = ledger.where(is_active()).join(keys, ["SUBS_KEY", "BAN_KEY"], "left_semi").select("BAN_KEY", "PERIOD")
    counter = idle_days(accounts.select("BAN_KEY"), active, ["BAN_KEY"], "PERIOD", start, end)
    return counter.join(accounts.hint("shuffle_hash"), "BAN_KEY").select(
        "period", F.col("BAN_KEY").alias("ban_key"), "SUBSCRIBERS", "ind"
    )


# Expected-result SQL (DuckDB) for the sample run, appended to the step CTEs.
_P = "(SELECT as_of FROM dates)"
DORMANT_SEGMENT_SQL = DORMANCY_CTES_SQL + f"""
SELECT i.subs_key AS SUBS_KEY, i.ban_key AS BAN_KEY, i.ind AS IDLE_DAYS, k.PP_GROUP_TYPE, k.PREPAID_IND,
       k.INFLOW_PERIOD, k.ACCOUNT_TYPE_KEY
FROM daily_inc i JOIN cohort k ON k.SUBS_KEY = i.subs_key AND k.BAN_KEY = i.ban_key
WHERE i.period = {_P} AND i.ind >= 30
"""
DORMANCY_PROFILE_MIX_SQL = DORMANCY_CTES_SQL + f"""
, banded AS (
  SELECT k.PP_GROUP_TYPE, k.PREPAID_IND,
         CASE WHEN i.ind = 0 THEN '0' WHEN i.ind <= 6 THEN '1-6' WHEN i.ind <= 29 THEN '7-29'
              WHEN i.ind <= 89 THEN '30-89' ELSE '90+' END AS IDLE_BAND
  FROM daily_inc i JOIN cohort k ON k.SUBS_KEY = i.subs_key AND k.BAN_KEY = i.ban_key
  WHERE i.period = {_P}
), counted AS (
  SELECT PP_GROUP_TYPE, PREPAID_IND, IDLE_BAND, count(*) AS SUBSCRIBERS FROM banded GROUP BY ALL
)
SELECT *, SUBSCRIBERS / sum(SUBSCRIBERS) OVER (PARTITION BY PP_GROUP_TYPE, PREPAID_IND) AS SHARE FROM counted
"""
DAILY_DORMANCY_TREND_SQL = DORMANCY_CTES_SQL + """
SELECT period, count(*) FILTER (WHERE ind = 0) AS ACTIVE, count(*) FILTER (WHERE ind >= 7) AS IDLE_7,
       count(*) FILTER (WHERE ind >= 30) AS IDLE_30, count(*) FILTER (WHERE ind >= 90) AS IDLE_90,
       count(*) AS COHORT, avg(ind) AS MEAN_IND
FROM daily_inc GROUP BY period
"""
REACTIVATED_SUBSCRIBERS_SQL = DORMANCY_CTES_SQL + """
SELECT t.subs_key AS SUBS_KEY, t.ban_key AS BAN_KEY, t.period AS REACTIVATION_DAY, y.ind AS IDLE_BEFORE
FROM daily_inc t JOIN daily_inc y
  ON y.subs_key = t.subs_key AND y.ban_key = t.ban_key AND y.period = t.period - 1
WHERE t.ind = 0 AND y.ind >= 30
"""
LONGEST_IDLE_RUN_SQL = DORMANCY_CTES_SQL + """
, m AS (SELECT subs_key, ban_key, max(ind) AS MAX_IND FROM daily_inc GROUP BY ALL)
SELECT m.subs_key AS SUBS_KEY, m.ban_key AS BAN_KEY, m.MAX_IND, min(i.period) AS PEAK_DAY
FROM m JOIN daily_inc i ON i.subs_key = m.subs_key AND i.ban_key = m.ban_key AND i.ind = m.MAX_IND
GROUP BY ALL
"""
ACTIVITY_SPAN_SQL = DORMANCY_CTES_SQL + """
SELECT subs_key AS SUBS_KEY, ban_key AS BAN_KEY, min(period) FILTER (WHERE ind = 0) AS FIRST_ACTIVE_DAY,
       max(period) FILTER (WHERE ind = 0) AS LAST_ACTIVE_DAY,
       CAST(count(*) FILTER (WHERE ind = 0) AS INTEGER) AS ACTIVE_DAYS
FROM daily_inc GROUP BY ALL
"""
USAGE_TOTALS_SQL = DORMANCY_CTES_SQL + """
, s AS (
  SELECT l.SUBS_KEY, l.BAN_KEY, sum(VOICE_DUR_MIN) AS V, sum(DATA_VLM_MB) AS D, sum(OUT_SMS_AMT) AS S,
         sum(OUT_MMS_AMT) AS M, sum(CHARGE_AMT) AS C
  FROM ledger l CROSS JOIN dates WHERE l.PERIOD BETWEEN dates.win_start AND dates.as_of GROUP BY ALL
)
SELECT k.SUBS_KEY, k.BAN_KEY, coalesce(s.V, 0) AS VOICE_DUR_MIN, coalesce(s.D, 0) AS DATA_VLM_MB,
       CAST(coalesce(s.S, 0) AS BIGINT) AS OUT_SMS_AMT, CAST(coalesce(s.M, 0) AS BIGINT) AS OUT_MMS_AMT,
       coalesce(s.C, 0) AS CHARGE_AMT
FROM cohort k LEFT JOIN s ON s.SUBS_KEY = k.SUBS_KEY AND s.BAN_KEY = k.BAN_KEY
"""
MONTHLY_ACTIVE_SUBSCRIBERS_SQL = DORMANCY_CTES_SQL + """
SELECT CAST(date_trunc('month', period) AS DATE) AS MONTH,
       count(DISTINCT CASE WHEN ind = 0 THEN subs_key || '/' || ban_key END) AS ACTIVE_SUBSCRIBERS,
       CAST(count(DISTINCT period) AS INTEGER) AS DAYS_IN_WINDOW,
       count(DISTINCT subs_key || '/' || ban_key) AS COHORT
FROM daily_inc GROUP BY 1
"""
INFLOW_RETENTION_SQL = DORMANCY_CTES_SQL + f"""
SELECT k.INFLOW_PERIOD, count(*) AS COHORT, count(*) FILTER (WHERE i.ind = 0) AS ACTIVE_ON_P,
       count(*) FILTER (WHERE i.ind >= 30) AS IDLE_30_ON_P,
       count(*) FILTER (WHERE i.ind = 0) / count(*) AS ACTIVE_SHARE
FROM daily_inc i JOIN cohort k ON k.SUBS_KEY = i.subs_key AND k.BAN_KEY = i.ban_key
WHERE i.period = {_P} GROUP BY 1
"""
DORMANCY_TRANSITIONS_SQL = DORMANCY_CTES_SQL + """
SELECT t.period, count(*) FILTER (WHERE y.ind = 0 AND t.ind > 0) AS WENT_IDLE,
       count(*) FILTER (WHERE y.ind > 0 AND t.ind = 0) AS CAME_BACK,
       count(*) FILTER (WHERE y.ind = 0 AND t.ind = 0) AS STAYED_ACTIVE
FROM daily_inc t JOIN daily_inc y
  ON y.subs_key = t.subs_key AND y.ban_key = t.ban_key AND y.period = t.period - 1
GROUP BY 1
"""
CHARGE_ONLY_ACTIVE_DAYS_SQL = DORMANCY_CTES_SQL + """
, f AS (
  SELECT period, coalesce(DATA_VLM_MB + VOICE_DUR_MIN + OUT_MMS_AMT + OUT_SMS_AMT + CHARGE_AMT > 0, false) AS a,
         coalesce(VOICE_DUR_MIN = 0 AND DATA_VLM_MB = 0 AND OUT_SMS_AMT = 0 AND OUT_MMS_AMT = 0, false) AS nu
  FROM dense
)
SELECT period, count(*) FILTER (WHERE a) AS ACTIVE, count(*) FILTER (WHERE a AND nu) AS CHARGE_ONLY
FROM f GROUP BY 1
"""
NULL_CHARGE_HIDDEN_USAGE_SQL = DORMANCY_CTES_SQL + """
SELECT period, subs_key, ban_key, VOICE_DUR_MIN + DATA_VLM_MB + OUT_SMS_AMT + OUT_MMS_AMT AS USAGE_TOTAL
FROM dense
WHERE IN_LEDGER AND CHARGE_AMT IS NULL AND VOICE_DUR_MIN + DATA_VLM_MB + OUT_SMS_AMT + OUT_MMS_AMT > 0
"""
REFUND_CANCELLED_USAGE_SQL = DORMANCY_CTES_SQL + """
SELECT period, subs_key, ban_key, VOICE_DUR_MIN + DATA_VLM_MB + OUT_SMS_AMT + OUT_MMS_AMT AS USAGE_TOTAL,
       CHARGE_AMT
FROM dense
WHERE CHARGE_AMT IS NOT NULL AND CHARGE_AMT < 0
  AND VOICE_DUR_MIN + DATA_VLM_MB + OUT_SMS_AMT + OUT_MMS_AMT > 0
  AND VOICE_DUR_MIN + DATA_VLM_MB + OUT_SMS_AMT + OUT_MMS_AMT + CHARGE_AMT <= 0
"""
IDLE_STREAK_HISTOGRAM_SQL = DORMANCY_CTES_SQL + f"""
, h AS (SELECT ind AS IND, count(*) AS SUBSCRIBERS FROM daily_inc WHERE period = {_P} GROUP BY 1)
SELECT IND, SUBSCRIBERS, CAST(sum(SUBSCRIBERS) OVER (ORDER BY IND) AS BIGINT) AS CUMULATIVE FROM h
"""
ACCOUNT_IDLE_DAYS_SQL = DORMANCY_CTES_SQL + """
, accounts AS (SELECT BAN_KEY, count(*) AS SUBSCRIBERS FROM cohort GROUP BY BAN_KEY)
, acct_active AS (SELECT DISTINCT ban_key, period FROM flags WHERE ACTIVE)
, acct_grid AS (
  SELECT CAST(g.day AS DATE) AS period, a.BAN_KEY AS ban_key, a.SUBSCRIBERS
  FROM accounts a CROSS JOIN dates
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(dates.win_start AS TIMESTAMP),
                                                    CAST(dates.as_of AS TIMESTAMP), INTERVAL 1 DAY)) AS day) g
)
SELECT g.period, g.ban_key, g.SUBSCRIBERS,
       CAST(g.period - coalesce(max(CASE WHEN x.period IS NOT NULL THEN g.period END)
            OVER (PARTITION BY g.ban_key ORDER BY g.period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
            (SELECT CAST(win_start - 1 AS DATE) FROM dates)) AS INTEGER) AS ind
FROM acct_grid g LEFT JOIN acct_active x ON x.ban_key = g.ban_key AND x.period = g.period
"""
SEGMENT_DORMANCY_TREND_SQL = DORMANCY_CTES_SQL + """
SELECT i.period, k.PP_GROUP_TYPE, k.PREPAID_IND, count(*) AS COHORT, count(*) FILTER (WHERE i.ind = 0) AS ACTIVE,
       count(*) FILTER (WHERE i.ind >= 30) AS IDLE_30, avg(i.ind) AS MEAN_IND
FROM daily_inc i JOIN cohort k ON k.SUBS_KEY = i.subs_key AND k.BAN_KEY = i.ban_key
GROUP BY 1, 2, 3
"""
