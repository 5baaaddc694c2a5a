"""Where every usage record of a load went: into the daily totals, or out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.params import RunParams
from quietline.plans.stages import DORMANCY_CTES_SQL
from quietline.schemas import KEY

#: Charge totals of a load day that differ by less than this, relative to the amounts, are equal.
CLOSE = 1e-9


def usage_reconciliation(usage: DataFrame, cohort: DataFrame, params: RunParams) -> DataFrame:
    """Records and charges per load day and outcome, for the loads that the activity step processes.

    The first outcome that fits counts: ``source`` (not an accepted system), ``no_key``, ``kept``,
    ``other_account`` (the subscriber is in the cohort under another account), ``not_in_cohort``.
    Records are counted per key before they meet the cohort, so a busy subscriber is one row a load.
    """
    first, last = params.activity_loads
    accepted = F.coalesce(F.col("SRC").isin(*params.sources), F.lit(False))
    early = F.when(~accepted, "source").when(F.col("SUBS_KEY").isNull() | F.col("BAN_KEY").isNull(), "no_key")
    rows = usage.where(F.col("LOAD_DATE").between(F.lit(first), F.lit(last))).withColumn("early", early)
    key = [F.when(F.col("early").isNull(), F.col(c)).alias(c) for c in KEY]
    per_key = rows.groupBy("LOAD_DATE", "early", *key).agg(F.count("*").alias("n"), F.sum("CHARGE_AMT").alias("charge"))
    accounts = cohort.groupBy("SUBS_KEY").agg(F.collect_set("BAN_KEY").alias("accounts"))
    late = F.when(F.col("accounts").isNull(), "not_in_cohort").when(F.array_contains("accounts", F.col("BAN_KEY")), "kept").otherwise("other_account")
    # Rows without a key find no partner; they stay out of the join, where all would meet in one task.
    keyed = per_key.where("early IS NULL").join(accounts, "SUBS_KEY", "left").select("LOAD_DATE", late.alias("OUTCOME"), "n", "charge")
    left_out = per_key.where("early IS NOT NULL").select("LOAD_DATE", F.col("early").alias("OUTCOME"), "n", "charge")
    return keyed.unionByName(left_out).groupBy("LOAD_DATE", "OUTCOME").agg(F.sum("n").alias("ROWS"), F.sum("charge").alias("CHARGE_AMT"))


def differing_loads(outcomes: DataFrame, activity: DataFrame) -> DataFrame:
    """Load days whose kept charges differ from those in the written daily usage; none when all is well."""
    kept = outcomes.where("OUTCOME = 'kept'").select("LOAD_DATE", F.col("CHARGE_AMT").alias("KEPT_CHARGE"))
    written = activity.groupBy("LOAD_DATE").agg(F.sum("CHARGE_AMT").alias("WRITTEN_CHARGE"))
    a, b = F.col("KEPT_CHARGE"), F.col("WRITTEN_CHARGE")
    same = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= CLOSE * F.greatest(F.abs(a), F.abs(b), F.lit(1.0)), F.lit(False))
    return kept.join(written, "LOAD_DATE", "full").where(~same)


# Expected-result SQL (DuckDB) for the sample run.
USAGE_RECONCILIATION_SQL = DORMANCY_CTES_SQL + """
SELECT u.LOAD_DATE,
       CASE WHEN u.SRC IS NULL OR u.SRC NOT IN ('CHA', 'PSA', 'GPRS', 'POST', 'ROAM', 'CHR') THEN 'source'
            WHEN u.SUBS_KEY IS NULL OR u.BAN_KEY IS NULL THEN 'no_key'
            WHEN EXISTS (SELECT 1 FROM cohort k WHERE k.SUBS_KEY = u.SUBS_KEY AND k.BAN_KEY = u.BAN_KEY) THEN 'kept'
            WHEN EXISTS (SELECT 1 FROM cohort k WHERE k.SUBS_KEY = u.SUBS_KEY) THEN 'other_account'
            ELSE 'not_in_cohort' END AS OUTCOME,
       count(*) AS "ROWS", sum(u.CHARGE_AMT) AS CHARGE_AMT
FROM usage_cdr u WHERE u.LOAD_DATE BETWEEN DATE '2023-11-07' AND DATE '2024-03-17' GROUP BY 1, 2
"""
