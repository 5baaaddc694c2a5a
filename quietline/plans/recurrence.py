"""The idle-day counter built one day at a time from yesterday's written counter.

This is the day-by-day form of the counter: each day reads only the counter
already written for the day before and that day's activity flags, and writes its
own day before the next one starts.  It yields the same table as the single-plan
counter and is useful to extend a counter by a day, or to audit it, without
recomputing the window.  Each day's write replaces that day's folder, so an
interrupted build resumes by rerunning from the first missing day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietline.operators.ledger import daily_ledger, densify_days, flag_activity
from quietline.params import RunParams, day_range
from quietline.plans import stages
from quietline.schemas import DAILY_INC
from quietline.sources.writers import overwrite_table, read_stage

COUNTER_KEY = ["subs_key", "ban_key"]
FLAGS_DAY = T.StructType(
    [T.StructField("subs_key", T.LongType()), T.StructField("ban_key", T.LongType()), T.StructField("ACTIVE", T.BooleanType())]
)
COUNTER_DAY = T.StructType(
    [T.StructField("subs_key", T.LongType()), T.StructField("ban_key", T.LongType()), T.StructField("ind", T.IntegerType())]
)


def write_activity_flags(plan: stages.DormancyPlan, params: RunParams, path: str) -> None:
    """Write the activity flag of every cohort key and window day, partitioned by day."""
    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params, plan.tasks))
    flags = flag_activity(densify_days(plan.cohort, ledger, params.window_start, params.as_of))
    overwrite_table(flags, path, partition_by="period")


def next_day_counter(flags_today: DataFrame, counter_yesterday: DataFrame | None) -> DataFrame:
    """0 on an active day, else yesterday's value plus 1 (0 when yesterday has no row)."""
    if counter_yesterday is None:
        return flags_today.select(*COUNTER_KEY, F.when(F.col("ACTIVE"), 0).otherwise(1).alias("ind"))
    prev = counter_yesterday.select(*COUNTER_KEY, F.col("ind").alias("_prev"))
    joined = flags_today.join(prev, COUNTER_KEY, "left")
    ind = F.when(F.col("ACTIVE"), F.lit(0)).otherwise(F.coalesce(F.col("_prev"), F.lit(0)) + 1)
    return joined.select(*COUNTER_KEY, ind.cast("int").alias("ind"))


def build_counter_by_day(spark: SparkSession, flags_path: str, counter_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Write the counter of each day ``first``..``last`` in order; return the table read back."""
    for day in day_range(first, last):
        # Known schemas: each step reads two small day folders without inferring them.
        flags = spark.read.schema(FLAGS_DAY).parquet(f"{flags_path}/period={day.isoformat()}")
        prev = None
        if day > first:
            yesterday = (day - dt.timedelta(days=1)).isoformat()
            prev = spark.read.schema(COUNTER_DAY).parquet(f"{counter_path}/period={yesterday}")
        next_day_counter(flags, prev).write.mode("overwrite").parquet(f"{counter_path}/period={day.isoformat()}")
    return read_stage(spark, counter_path, DAILY_INC)
