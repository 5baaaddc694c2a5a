"""Win-back reports: who comes back, what brings them back, and what silence costs.

All inputs are DataFrames shaped like the written tables (``daily_inc`` counter, daily ledger,
``subs_base`` cohort, monthly snapshot). Grids of keys and days are only counted, never sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quietline.params import COHORT_STATUSES, RunParams, add_months_first, month_start
from quietline.plans.reports import DORMANT_DAYS, reactivated_subscribers
from quietline.plans.stages import DORMANCY_CTES_SQL
from quietline.schemas import KEY

#: Amounts this close to the largest, relative to it, count as equal to it.
TIE = 1e-9
CANCELLED_STATUS = "C"


def comeback_curve(counter: DataFrame, params: RunParams) -> DataFrame:
    """Return rate per number of idle days, over spells that began inside the window.

    A key idle for n days either returns or is idle for n + 1 days on the next day. The number of
    returns is thus the difference of two counts, and no key's days have to be put in order.
    """
    began_inside = (F.col("ind") > 0) & (F.col("ind") <= F.datediff("period", F.lit(params.window_start)))
    lengths = counter.where(began_inside).groupBy(F.col("ind").alias("IDLE_DAYS")).agg(
        F.count("*").alias("seen"), F.count_if(F.col("period") < F.lit(params.as_of)).alias("AT_RISK")
    )
    by_length = Window.orderBy("IDLE_DAYS")  # at most one row for each day of the window
    returned = F.col("AT_RISK") - F.coalesce(F.lead("seen").over(by_length), F.lit(0))
    rates = lengths.withColumn("RETURNED", returned).where("AT_RISK > 0").withColumn("RETURN_RATE", F.col("RETURNED") / F.col("AT_RISK"))
    return rates.select(
        "IDLE_DAYS", "AT_RISK", "RETURNED", "RETURN_RATE", F.product(1 - F.col("RETURN_RATE")).over(by_length).alias("STILL_IDLE_SHARE")
    )


def reactivation_drivers(counter: DataFrame, ledger: DataFrame, threshold: int = DORMANT_DAYS, tasks: int | None = None) -> DataFrame:
    """For each comeback after ``threshold`` idle days, the measure that adds most to the first active day."""
    day = ledger.select(
        *KEY, F.col("PERIOD").alias("REACTIVATION_DAY"), "VOICE_DUR_MIN", "DATA_VLM_MB",
        (F.col("OUT_SMS_AMT") + F.col("OUT_MMS_AMT")).alias("MESSAGES"), "CHARGE_AMT",
    )
    drivers = {"voice": "VOICE_DUR_MIN", "data": "DATA_VLM_MB", "messages": "MESSAGES", "charge": "CHARGE_AMT"}
    least = F.greatest(*[F.col(c).cast("double") for c in drivers.values()]) * (1 - TIE)
    first = F.coalesce(*[F.when(F.col(c) >= least, F.lit(name)) for name, c in drivers.items()])
    return reactivated_subscribers(counter, threshold, tasks).join(day, [*KEY, "REACTIVATION_DAY"]).select(
        *KEY, "REACTIVATION_DAY", "IDLE_BEFORE", *drivers.values(), first.alias("DRIVER")
    )


def revenue_at_risk(
    counter: DataFrame, ledger: DataFrame, cohort: DataFrame, params: RunParams, threshold: int = DORMANT_DAYS, days: int = 30
) -> DataFrame:
    """Per plan group, the charges of now-dormant keys in the ``days`` days up to their last active one.

    Keys without an active day in the window are left out, since their last active day is unknown.
    """
    dormant = counter.where((F.col("period") == F.lit(params.as_of)) & F.col("ind").between(threshold, params.lookback)).select(
        F.col("subs_key").alias("SUBS_KEY"), F.col("ban_key").alias("BAN_KEY"), F.date_sub("period", F.col("ind")).alias("last_day")
    )
    latest = params.as_of - dt.timedelta(days=threshold)
    charges = ledger.where(F.col("PERIOD").between(F.lit(params.window_start), F.lit(latest))).select(*KEY, "PERIOD", "CHARGE_AMT")
    before = F.datediff("last_day", "PERIOD").between(0, days - 1)
    past = dormant.join(charges, list(KEY), "left").groupBy(*KEY).agg(F.coalesce(F.sum(F.when(before, F.col("CHARGE_AMT"))), F.lit(0.0)).alias("past"))
    return (
        past.join(cohort.select(*KEY, "PP_GROUP_TYPE"), list(KEY))
        .groupBy("PP_GROUP_TYPE").agg(F.count("*").alias("DORMANT"), F.sum("past").alias("PAST_REVENUE"))
        .withColumn("REVENUE_PER_SUBSCRIBER", F.col("PAST_REVENUE") / F.col("DORMANT"))
    )


def cancellation_by_idle_days(counter: DataFrame, snapshot: DataFrame, params: RunParams) -> DataFrame:
    """Share of subscribers that cancelled within a month, by how long they had been idle before it.

    The later snapshot is that of the run month. Counted are cohort keys that the snapshot before it
    still lists as subscribers, by their idle days on the last day before that one.
    """
    after = month_start(params.run_date)
    start = add_months_first(after, -1)
    later = F.col("TIME_KEY") == F.lit(after)
    status = lambda *codes: F.coalesce(F.col("DW_STATUS_KEY").isin(*codes), F.lit(False))
    known = snapshot.where(F.col("TIME_KEY").isin(start, after)).groupBy(*KEY).agg(
        F.bool_or(~later & status(*COHORT_STATUSES)).alias("subscribed"),
        F.bool_or(later & status(CANCELLED_STATUS)).alias("cancelled"),
        (~F.bool_or(later)).alias("missing"),
    )
    idle = counter.where(F.col("period") == F.lit(start - dt.timedelta(days=1))).select(
        F.col("subs_key").alias("SUBS_KEY"), F.col("ban_key").alias("BAN_KEY"), "ind"
    )
    band = F.when(F.col("ind") == 0, "0").when(F.col("ind") < 7, "1-6").when(F.col("ind") < 30, "7-29").when(F.col("ind") < 60, "30-59").otherwise("60+")
    return (
        idle.join(known.where("subscribed"), list(KEY))
        .groupBy(band.alias("IDLE_BAND"))
        .agg(F.count("*").alias("SUBSCRIBERS"), F.count_if("cancelled").alias("CANCELLED"), F.count_if("missing").alias("MISSING"))
        .withColumn("CANCEL_SHARE", F.col("CANCELLED") / F.col("SUBSCRIBERS"))
    )


# Expected-result SQL (DuckDB) of the reports for the sample run.
COMEBACK_CURVE_SQL = DORMANCY_CTES_SQL + """
, days AS (
  SELECT period, ind, lead(ind) OVER w AS next_ind,
         count(*) FILTER (WHERE ind = 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS active_before
  FROM daily_inc WINDOW w AS (PARTITION BY subs_key, ban_key ORDER BY period)
),
rates AS (
  SELECT ind AS IDLE_DAYS, count(*) AS AT_RISK, count(*) FILTER (WHERE next_ind = 0) AS RETURNED
  FROM days WHERE ind > 0 AND active_before > 0 AND period < DATE '2024-03-15' GROUP BY ind
)
SELECT *, RETURNED / AT_RISK AS RETURN_RATE,
       product(1 - RETURNED / AT_RISK) OVER (ORDER BY IDLE_DAYS) AS STILL_IDLE_SHARE
FROM rates
"""
REACTIVATION_DRIVERS_SQL = DORMANCY_CTES_SQL + """
, back AS (
  SELECT t.subs_key AS SUBS_KEY, t.ban_key AS BAN_KEY, t.period AS REACTIVATION_DAY, y.ind AS IDLE_BEFORE,
         l.VOICE_DUR_MIN, l.DATA_VLM_MB, l.OUT_SMS_AMT + l.OUT_MMS_AMT AS MESSAGES, l.CHARGE_AMT
  FROM daily_inc t
  JOIN daily_inc y ON y.subs_key = t.subs_key AND y.ban_key = t.ban_key AND y.period = t.period - 1
  JOIN ledger l ON l.SUBS_KEY = t.subs_key AND l.BAN_KEY = t.ban_key AND l.PERIOD = t.period
  WHERE t.ind = 0 AND y.ind >= 30
),
most AS (SELECT *, greatest(VOICE_DUR_MIN, DATA_VLM_MB, MESSAGES, CHARGE_AMT) * (1 - 1e-9) AS least_amount FROM back)
SELECT * EXCLUDE (least_amount),
       CASE WHEN VOICE_DUR_MIN >= least_amount THEN 'voice' WHEN DATA_VLM_MB >= least_amount THEN 'data'
            WHEN MESSAGES >= least_amount THEN 'messages' ELSE 'charge' END AS DRIVER
FROM most
"""
REVENUE_AT_RISK_SQL = DORMANCY_CTES_SQL + """
, past AS (
  SELECT i.subs_key, i.ban_key,
         coalesce((SELECT sum(l.CHARGE_AMT) FROM ledger l
                   WHERE l.SUBS_KEY = i.subs_key AND l.BAN_KEY = i.ban_key AND l.PERIOD >= DATE '2023-11-06'
                     AND l.PERIOD BETWEEN i.period - i.ind - 29 AND i.period - i.ind), 0) AS amount
  FROM daily_inc i WHERE i.period = DATE '2024-03-15' AND i.ind BETWEEN 30 AND 130
)
SELECT k.PP_GROUP_TYPE, count(*) AS DORMANT, sum(amount) AS PAST_REVENUE, sum(amount) / count(*) AS REVENUE_PER_SUBSCRIBER
FROM past p JOIN cohort k ON k.SUBS_KEY = p.subs_key AND k.BAN_KEY = p.ban_key GROUP BY k.PP_GROUP_TYPE
"""
CANCELLATION_BY_IDLE_DAYS_SQL = DORMANCY_CTES_SQL + """
, february AS (SELECT DISTINCT SUBS_KEY, BAN_KEY FROM rtc_monthly WHERE TIME_KEY = DATE '2024-02-01' AND DW_STATUS_KEY IN ('A', 'S')),
march AS (
  SELECT SUBS_KEY, BAN_KEY, count(*) FILTER (WHERE DW_STATUS_KEY = 'C') > 0 AS gone
  FROM rtc_monthly WHERE TIME_KEY = DATE '2024-03-01' GROUP BY ALL
)
SELECT CASE WHEN i.ind = 0 THEN '0' WHEN i.ind <= 6 THEN '1-6' WHEN i.ind <= 29 THEN '7-29' WHEN i.ind <= 59 THEN '30-59' ELSE '60+' END AS IDLE_BAND,
       count(*) AS SUBSCRIBERS, count(*) FILTER (WHERE m.gone) AS CANCELLED, count(*) FILTER (WHERE m.gone IS NULL) AS MISSING,
       count(*) FILTER (WHERE m.gone) / count(*) AS CANCEL_SHARE
FROM daily_inc i
JOIN february f ON f.SUBS_KEY = i.subs_key AND f.BAN_KEY = i.ban_key
LEFT JOIN march m ON m.SUBS_KEY = i.subs_key AND m.BAN_KEY = i.ban_key
WHERE i.period = DATE '2024-01-31' GROUP BY 1
"""
