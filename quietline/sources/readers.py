"""Parquet readers with declared schemas.

Every reader resolves the declared column names against the stored ones without
regard to case, casts to the declared types and fails on a missing column (a
silently NULL column would make every subscriber look idle).  Filters are written
on bare columns so that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietline import schemas
from quietline.params import add_months_first, day_range, parse_date

# Data files of a table folder; markers, logs and checksums beside them are skipped.
DATA_FILES = "*.{parq,parquet}"


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name, cast to the declared types.

    Stored text converted to a date or number goes through ``try_cast``: a
    malformed value becomes NULL, as it would in the tables' source system.
    """
    stored = {}
    for name in df.columns:
        stored.setdefault(name.lower(), name)
    missing = [f.name for f in schema.fields if f.name.lower() not in stored]
    if missing:
        raise ValueError(f"{what} lacks declared column(s) {', '.join(missing)}; found {df.columns}")
    columns = []
    for f in schema.fields:
        source = df[stored[f.name.lower()]]
        current = df.schema[stored[f.name.lower()]].dataType
        if current == f.dataType:
            columns.append(source.alias(f.name))
        elif isinstance(current, T.StringType):
            # Text that does not parse becomes NULL instead of failing the whole read.
            columns.append(source.try_cast(f.dataType).alias(f.name))
        else:
            columns.append(source.cast(f.dataType).alias(f.name))
    return df.select(*columns)


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    glob: str = DATA_FILES,
    recursive: bool = False,
) -> DataFrame:
    """Read the data files under ``path`` (markers, logs and checksums are skipped)."""
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return conform(reader.parquet(path), schema, what=path)


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType = schemas.SUBSCRIBER, glob: str = DATA_FILES
) -> DataFrame:
    """Read a whole table, every row unchanged, with its declared schema."""
    return read_declared(spark, path, schema, glob)


def _in_months(day: Column, months) -> Column:
    """``day`` falls in one of ``months`` (first days), as half-open ranges on the bare column."""
    cond = None
    for m in sorted(set(months)):
        part = (day >= F.lit(m)) & (day < F.lit(add_months_first(m, 1)))
        cond = part if cond is None else cond | part
    return cond


def scan_months(
    spark: SparkSession,
    path: str,
    anchor,
    offsets=(-3, -2),
    schema: T.StructType = schemas.SNAPSHOT,
    time_col: str = "TIME_KEY",
) -> DataFrame:
    """Read the monthly snapshot rows of the months at ``offsets`` from ``anchor``'s month.

    Any day of a month counts, so stray rows dated a month's last day are kept.
    Adds ``SNAPSHOT_MONTH``, the first day of the row's month.
    """
    anchor = parse_date(anchor, "anchor date")
    months = [add_months_first(anchor, k) for k in offsets]
    df = read_declared(spark, path, schema)
    return df.where(_in_months(F.col(time_col), months)).withColumn(
        "SNAPSHOT_MONTH", F.trunc(F.col(time_col), "MM")
    )


def check_days_present(df: DataFrame, day_col: str, start: dt.date, end: dt.date, what: str) -> None:
    """Fail, naming the first one, if a day of ``start``..``end`` has no row in ``df``.

    Only the distinct days come back to the driver, at most one per day of the range.
    """
    wanted = day_range(start, end)
    present = {
        r[0]
        for r in df.where(F.col(day_col).between(F.lit(start), F.lit(end)))
        .select(day_col)
        .distinct()
        .collect()
    }
    missing = [d for d in wanted if d not in present]
    if missing:
        more = f" and {len(missing) - 1} more" if len(missing) > 1 else ""
        raise FileNotFoundError(f"{what}: no rows for {day_col} {missing[0].isoformat()}{more}")


def scan_days(
    spark: SparkSession,
    path: str,
    start,
    end,
    schema: T.StructType = schemas.USAGE,
    day_col: str = "LOAD_DATE",
    allow_gaps: bool = False,
) -> DataFrame:
    """Read the loads ``start``..``end`` inclusive; a day with no rows is an error unless ``allow_gaps``."""
    start, end = parse_date(start, "start day"), parse_date(end, "end day")
    if start > end:
        raise ValueError(f"day range is reversed: {start} > {end}")
    df = read_declared(spark, path, schema)
    if not allow_gaps:
        check_days_present(df, day_col, start, end, what=path)
    return df.where(F.col(day_col).between(F.lit(start), F.lit(end)))


def scan_all_partitions(
    spark: SparkSession, path: str, schema: T.StructType = schemas.CHARGE
) -> DataFrame:
    """Read every data file under ``path`` as one table: one file, ``column=value`` folders or plain subfolders.

    Folders named ``column=value`` give the column back; other folder names mean nothing.
    """
    reader = spark.read.option("pathGlobFilter", DATA_FILES)
    everything = reader.option("recursiveFileLookup", "true").parquet(path)
    below = [name.split(path.rstrip("/").rsplit("/", 1)[-1], 1)[-1] for name in everything.inputFiles()]
    partitioned = any("=" in name.rsplit("/", 1)[0] for name in below)
    return read_declared(spark, path, schema, recursive=not partitioned)
