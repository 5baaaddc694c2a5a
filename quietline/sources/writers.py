"""Stage-table sinks.

* :func:`overwrite_table` replaces a whole location.
* :func:`overwrite_days` replaces exactly the requested days of a day-partitioned
  table and keeps every other day, including clearing requested days whose new
  result is empty (dynamic partition overwrite alone would leave their old rows).

Writes go through Spark's commit protocol, so a lost executor only retries tasks
and a failed job leaves the previous files of untouched days in place.  Output is
rebalanced on the partition column so each day is written as a few well-sized
files instead of one small file per task and day.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietline.params import day_range, parse_date
from quietline.sources.readers import conform

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for one run's stage tables, under the shared folder."""
    return f"{shared_dir(spark)}/quietline/{label}-{uuid.uuid4().hex[:12]}"


def _arrange(df: DataFrame, day_col: str, keys) -> DataFrame:
    """Few files for each day. With ``keys`` the rows are dealt out that way already."""
    return df if keys else df.hint("rebalance", day_col)


@contextmanager
def _open_days(spark: SparkSession, keys):
    """With ``keys``, let tasks write a file for each of their days at once, so that Spark doesn't sort the rows by day.

    Spark sorts the rest of a task's rows once it has as many open files as the setting says, which the 31 days of a month don't reach.
    """
    before = spark.conf.get(OPEN_FILES, None)
    if keys:
        spark.conf.set(OPEN_FILES, "32")
    try:
        yield
    finally:
        if keys:
            spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)


def _key_encoding(keys) -> dict[str, str]:
    """Parquet options that keep sorted keys as differences. In a file of one day each key is new, so a dictionary only adds to them."""
    return {"parquet.writer.version": "v2"} | {f"parquet.enable.dictionary#{k}": "false" for k in keys} if keys else {}


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None, keys=None) -> None:
    """Replace everything at ``path`` with ``df``; optionally partition the files by one column.

    Give ``keys`` if each task of ``df`` has the days of one month and many keys, in the order of the keys, which
    makes small files: the rows are then neither shuffled nor sorted.
    """
    if partition_by:
        writer = _arrange(df, partition_by, keys).write.options(**_key_encoding(keys)).partitionBy(partition_by)
        writer = writer.option("partitionOverwriteMode", "static")
    else:
        writer = df.write
    with _open_days(df.sparkSession, keys):
        writer.mode("overwrite").parquet(path)


def overwrite_days(df: DataFrame, path: str, day_col: str, start, end, days=None, keys=None) -> list:
    """Replace days ``start``..``end`` of the table at ``path`` with ``df``; keep all other days.

    ``days`` narrows the request to some days of the range.  ``df`` may only hold
    rows of the requested days; a row outside them fails the write.  Requested
    days without new rows end empty.  Returns the days that were cleared because
    they had no new rows.  The set of written days is gathered while writing (it
    is bounded by the length of the range), so ``df`` is computed once.  ``keys`` are as in :func:`overwrite_table`.
    """
    start, end = parse_date(start, "start day"), parse_date(end, "end day")
    days = sorted(set(day_range(start, end)) & set(days)) if days is not None else day_range(start, end)
    if not days:
        return []
    in_range = F.col(day_col).between(F.lit(start), F.lit(end)) & F.col(day_col).isin(*days)
    guarded = df.withColumn(
        day_col,
        F.when(in_range, F.col(day_col)).otherwise(
            F.raise_error(F.lit(f"row outside the requested days {start}..{end} of {day_col}"))
        ),
    )
    written = Observation(f"days-{uuid.uuid4().hex[:8]}")
    observed = guarded.observe(written, F.collect_set(day_col).alias("days"))
    writer = _arrange(observed, day_col, keys).write.options(**_key_encoding(keys)).partitionBy(day_col)
    with _open_days(df.sparkSession, keys):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    present = set(written_values(written, "days", df, day_col))
    empty = [d for d in days if d not in present]
    if empty:
        spark = df.sparkSession
        data_schema = T.StructType([f for f in df.schema.fields if f.name != day_col])
        nothing = spark.createDataFrame([], data_schema)
        for d in empty:
            nothing.write.mode("overwrite").parquet(f"{path}/{day_col}={d.isoformat()}")
    return empty


def written_values(observation: Observation, name: str, df: DataFrame, column: str) -> list:
    """The distinct values of ``column`` that a write gathered as metric ``name``.

    A metric can be missing, for one when no task ran. The values are then taken from ``df``
    itself, so an unknown result is never read as an empty one.
    """
    try:
        found = observation.get.get(name)
    except Exception:
        found = None
    if found is None:
        return [r[0] for r in df.select(column).distinct().collect()]
    return list(found)


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stage table written by these sinks, in its declared column order."""
    return conform(spark.read.parquet(path), schema, what=path)
