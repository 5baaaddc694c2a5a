"""Streaming daily usage, idle state and load monitoring over a landing folder of loads.

Usage loads land under ``<landing>/LOAD_DATE=<day>/`` as any number of Parquet
files.  A file-source stream picks files up in arrival order; a micro-batch only
says which loads changed, and each of those is read again from all of its files, so
a load may be spread over several batches.  ``foreachBatch`` uses the same plan as
the batch job:

1. The loads' records are rolled up per load day, event day and key (map-side
   partial sums first, so a subscriber with a large share of the records costs a
   handful of rows) and restricted to the cohort.  These per-load rows are
   written with dynamic partition overwrite on (event day, load day).
2. Every event day the batch touched is recomputed from the per-load rows of
   that day (a partition-pruned read) and replaced in the result table, which is
   partitioned by event day; other days are not touched.
3. Optionally each key's set of active event days (bounded by the days of the
   span) is updated from the touched event days only, in a key-bucketed
   idle-state table that also holds the latest active day.

Every write is derived from data already on disk, so replaying a micro-batch
after a failure rewrites the same rows: nothing is lost or counted twice, and a
restarted stream resumes from its checkpoint at the first uncommitted load.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quietline import schemas
from quietline.functions.measures import is_active
from quietline.operators.usage import daily_usage, event_day, filter_usage, restrict_to_cohort
from quietline.params import USAGE_SOURCES, parse_date
from quietline.schemas import KEY, MEASURES
from quietline.sources.readers import conform
from quietline.sources.writers import written_values

IDLE_BUCKETS = 64
DAILY_COLUMNS = ["PERIOD", *KEY, *MEASURES]


@dataclass(frozen=True)
class StreamTables:
    """Tables and checkpoints of the usage streams under one root."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def loads(self) -> str:
        return self.path("usage_by_load")

    @property
    def daily(self) -> str:
        return self.path("usage_by_day")

    @property
    def idle_state(self) -> str:
        return self.path("idle_state")

    @property
    def monitor(self) -> str:
        return self.path("load_monitor")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def read_usage_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage records as a stream with the declared schema; ``LOAD_DATE`` comes from the folder names."""
    reader = spark.readStream.schema(schemas.USAGE).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _changed_loads(spark: SparkSession, batch: DataFrame, landing: str) -> DataFrame | None:
    """All records landed so far of the loads that a batch has files of; at most one load per day."""
    loads = [r[0] for r in batch.select("LOAD_DATE").distinct().collect()]
    if not loads:
        return None
    landed = spark.read.schema(schemas.USAGE).option("pathGlobFilter", "*.parquet").parquet(landing)
    return landed.where(F.col("LOAD_DATE").isin(*loads))


def _apply_usage_batch(spark, batch, landing: str, cohort, tables: StreamTables, sources, with_idle: bool) -> None:
    usage = _changed_loads(spark, batch, landing)
    if usage is None:
        return
    per_load = restrict_to_cohort(daily_usage(filter_usage(usage, sources)), cohort)
    # The event days this batch touches are gathered while writing (at most one per day of the span).
    touched = Observation(f"touched-{uuid.uuid4().hex[:8]}")
    named = per_load.withColumn("_day", F.coalesce(F.col("PERIOD").cast("string"), F.lit("none")))
    observed = named.observe(touched, F.collect_set("_day").alias("days")).drop("_day")
    (
        observed.hint("rebalance", "PERIOD")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("PERIOD", "LOAD_DATE")
        .parquet(tables.loads)
    )
    days = written_values(touched, "days", named, "_day")
    null_day = "none" in days
    days = [dt.date.fromisoformat(day) for day in days if day != "none"]
    if not days and not null_day:
        return
    in_days = F.col("PERIOD").isin(*days) if days else F.lit(False)
    if null_day:
        in_days = in_days | F.col("PERIOD").isNull()
    stored = spark.read.parquet(tables.loads)
    # Whole event-day partitions are recomputed from the per-load rows (the source
    # of truth), so the result table is never read while it is being replaced.
    totals = stored.where(in_days).groupBy("PERIOD", *KEY).agg(*[F.sum(m).alias(m) for m in MEASURES])
    (
        totals.select(*DAILY_COLUMNS)
        .hint("rebalance", "PERIOD")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("PERIOD")
        .parquet(tables.daily)
    )
    if with_idle:
        touched_days = spark.read.parquet(tables.daily).where(in_days & F.col("PERIOD").isNotNull())
        update_idle_state(spark, touched_days, tables)


def update_idle_state(spark: SparkSession, touched_days: DataFrame, tables: StreamTables) -> None:
    """Fold the recomputed totals of the touched event days into each key's set of active days.

    The state keeps, per key, its sorted active event days (at most one per day
    of the data span) and the latest of them, bucketed by a hash of the key.  A
    touched day is removed from the set and added back only if it is still
    active, so a late refund can turn a day idle again.  Only buckets holding a
    touched key are read and rewritten.
    """
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(IDLE_BUCKETS)).cast("int")
    changes = (
        touched_days.select(*KEY, "PERIOD", is_active().alias("_active"))
        .groupBy(*KEY)
        .agg(
            F.collect_list("PERIOD").alias("_touched"),
            F.collect_list(F.when(F.col("_active"), F.col("PERIOD"))).alias("_now_active"),
        )
        .withColumn("BUCKET", bucket)
        # Kept for the list of buckets and the merge; a lost block is recomputed from lineage.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        _merge_changes(spark, changes, tables)
    finally:
        changes.unpersist()


def _merge_changes(spark: SparkSession, changes: DataFrame, tables: StreamTables) -> None:
    buckets = [r[0] for r in changes.select("BUCKET").distinct().collect()]
    if not buckets:
        return
    old = _read_if_present(spark, tables.idle_state)
    empty = F.array().cast("array<date>")
    if old is None:
        merged = changes.select(*KEY, F.array_sort("_now_active").alias("ACTIVE_DAYS"), "BUCKET")
    else:
        old = old.where(F.col("BUCKET").isin(*buckets)).select(*KEY, "ACTIVE_DAYS", "BUCKET")
        joined = old.join(changes, [*KEY, "BUCKET"], "full_outer")
        days = F.when(F.col("_touched").isNull(), F.col("ACTIVE_DAYS")).otherwise(
            F.array_sort(
                F.array_union(
                    F.array_except(F.coalesce(F.col("ACTIVE_DAYS"), empty), F.col("_touched")),
                    F.col("_now_active"),
                )
            )
        )
        merged = joined.select(*KEY, days.alias("ACTIVE_DAYS"), "BUCKET")
    # Checkpointed to the shared folder, so the rewrite never reads files it replaces.
    merged = merged.withColumn("LAST_ACTIVE_DAY", F.array_max("ACTIVE_DAYS")).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("BUCKET")
        .parquet(tables.idle_state)
    )


def run_usage_stream(
    spark: SparkSession,
    landing: str,
    cohort: DataFrame,
    tables: StreamTables,
    with_idle: bool = False,
    max_files_per_trigger: int | None = None,
    sources=USAGE_SOURCES,
) -> None:
    """Process every load available in ``landing``, then stop; a later call resumes where this one ended."""
    keys = cohort.select(*KEY)
    # A batch only says which loads changed; their records are read once, from all files of the load.
    stream = read_usage_stream(spark, landing, max_files_per_trigger).select("LOAD_DATE")
    name = "usage_idle" if with_idle else "usage_daily"
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, _id: _apply_usage_batch(spark, batch, landing, keys, tables, sources, with_idle)
        )
        .option("checkpointLocation", tables.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_usage_result(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Current totals per event day and key, all loads received so far."""
    return conform(spark.read.parquet(tables.daily), schemas.LEDGER, what=tables.daily)


def idle_state_result(spark: SparkSession, tables: StreamTables, cohort: DataFrame, span_end) -> DataFrame:
    """Per cohort key: latest active day received so far and the idle days up to ``span_end``."""
    state = _read_if_present(spark, tables.idle_state)
    keys = cohort.select(*KEY)
    if state is None:
        joined = keys.withColumn("LAST_ACTIVE_DAY", F.lit(None).cast("date"))
    else:
        joined = keys.join(state.select(*KEY, "LAST_ACTIVE_DAY"), list(KEY), "left")
    return joined.select(
        *KEY,
        "LAST_ACTIVE_DAY",
        F.datediff(F.lit(span_end), F.col("LAST_ACTIVE_DAY")).alias("IDLE_DAYS"),
    )


def _profile_complete_loads(spark, landing: str, tables: StreamTables, complete_through) -> None:
    """Write the row of each complete load that has none yet; at most one day per load comes to the driver."""
    landed = spark.read.schema(schemas.USAGE).option("pathGlobFilter", "*.parquet").parquet(landing)
    days = {r[0] for r in landed.where("LOAD_DATE IS NOT NULL").select("LOAD_DATE").distinct().collect()}
    written = _read_if_present(spark, tables.monitor)
    done = {r[0] for r in written.select("LOAD_DATE").distinct().collect()} if written is not None else set()
    due = [d for d in days - done if d < max(days) or (complete_through is not None and d <= complete_through)]
    if not due:
        return
    usage = landed.where(F.col("LOAD_DATE").isin(*due))
    ev = event_day()
    per_subscriber = usage.groupBy("LOAD_DATE", "SUBS_KEY").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(ev < F.date_sub(F.col("LOAD_DATE"), 1), F.lit(1))).alias("_late"),
    )
    profile = per_subscriber.groupBy("LOAD_DATE").agg(
        F.sum("_rows").cast("bigint").alias("ROWS"),
        F.count("SUBS_KEY").alias("SUBSCRIBERS"),
        F.sum("_late").cast("bigint").alias("LATE_ROWS"),
        F.max(F.when(F.col("SUBS_KEY").isNotNull(), F.col("_rows"))).alias("_top"),
    )
    profile = profile.select(
        "ROWS",
        "SUBSCRIBERS",
        "LATE_ROWS",
        F.coalesce(F.col("_top") / F.col("ROWS"), F.lit(0.0)).alias("TOP_SHARE"),
        "LOAD_DATE",
    )
    (
        profile.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("LOAD_DATE")
        .parquet(tables.monitor)
    )


def run_load_monitor_stream(
    spark: SparkSession, landing: str, tables: StreamTables, max_files_per_trigger: int | None = None, complete_through=None
) -> None:
    """Profile each load once, when it is complete.

    Loads land in order of their day, so a load is complete when a later one has begun to land. The newest
    load has none after it; ``complete_through`` names the last day that the feed has closed.
    A file that lands later than that doesn't change its load's row.
    """
    closed = None if complete_through is None else parse_date(complete_through, "last complete load")
    stream = read_usage_stream(spark, landing, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda _batch, _id: _profile_complete_loads(spark, landing, tables, closed))
        .option("checkpointLocation", tables.checkpoint("load_monitor"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A day can be closed after its last file was taken up, which starts no batch.
    if closed is not None:
        _profile_complete_loads(spark, landing, tables, closed)


def load_monitor_result(spark: SparkSession, tables: StreamTables) -> DataFrame:
    df = spark.read.parquet(tables.monitor)
    return df.select("LOAD_DATE", "ROWS", "SUBSCRIBERS", "LATE_ROWS", "TOP_SHARE")
