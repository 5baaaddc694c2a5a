"""Readers for tables kept as one folder per day (``ddMMyyyy``) or per month (``MM-yyyy``).

In this layout the date exists only in the folder name.  The readers list the
folders of the requested range explicitly, so a missing one fails with its name
instead of looking like a day without activity, and recover the date from each
file's path (``_metadata.file_path``) as a real column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietline.params import day_range, parse_date
from quietline.sources.readers import DATA_FILES, conform

DAY_FOLDER = ("%d%m%Y", "ddMMyyyy", r"(\d{8})")
MONTH_FOLDER = ("%m-%Y", "MM-yyyy", r"(\d{2}-\d{4})")


def _folder_date(python_fmt: str, spark_fmt: str, pattern: str) -> F.Column:
    name = F.regexp_extract(F.col("_metadata.file_path"), "/" + pattern + "/[^/]+$", 1)
    return F.to_date(name, spark_fmt)


def _read_folders(spark, root, folders, glob, schema, date_col, layout) -> DataFrame:
    paths = [f"{root.rstrip('/')}/{name}" for name in folders]
    try:
        raw = spark.read.option("pathGlobFilter", glob).parquet(*paths)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            missing = next((p for p in paths if p in str(exc)), None)
            raise FileNotFoundError(f"no folder for {missing or 'a requested period'} under {root}") from exc
        raise
    data_schema = T.StructType([f for f in schema.fields if f.name != date_col])
    body = conform(raw, data_schema, what=root)
    return body.select(_folder_date(*layout).alias(date_col), *data_schema.fieldNames()).select(
        *schema.fieldNames()
    )


def scan_day_folders(
    spark: SparkSession, root: str, start, end, schema: T.StructType, day_col: str = "LOAD_DATE", glob: str = DATA_FILES
) -> DataFrame:
    """Rows of the day folders ``start``..``end`` under ``root``, with ``day_col`` taken from the folder name."""
    start, end = parse_date(start, "start day"), parse_date(end, "end day")
    folders = [d.strftime(DAY_FOLDER[0]) for d in day_range(start, end)]
    return _read_folders(spark, root, folders, glob, schema, day_col, DAY_FOLDER)


def scan_month_folders(
    spark: SparkSession, root: str, months, schema: T.StructType, month_col: str = "SNAPSHOT_MONTH", glob: str = DATA_FILES
) -> DataFrame:
    """Rows of the given month folders under ``root``, with ``month_col`` (first day) from the folder name."""
    months = sorted({parse_date(m).replace(day=1) for m in months})
    folders = [m.strftime(MONTH_FOLDER[0]) for m in months]
    full = T.StructType(list(schema.fields) + [T.StructField(month_col, T.DateType())])
    return _read_folders(spark, root, folders, glob, full, month_col, MONTH_FOLDER)


def day_folder_name(day: dt.date) -> str:
    return parse_date(day).strftime(DAY_FOLDER[0])


def month_folder_name(month: dt.date) -> str:
    return parse_date(month).strftime(MONTH_FOLDER[0])
