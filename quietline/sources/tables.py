"""The five raw inputs of the dormancy job, read from one data folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quietline import schemas
from quietline.params import RunParams
from quietline.sources.folders import scan_day_folders, scan_month_folders
from quietline.sources.readers import read_declared, scan_all_partitions, scan_table

#: Data files of snapshot and dimension folders in the series layout; anything else beside them is skipped.
SERIES_FILES = "*.parq"


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table: ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """Snapshot, subscriber, price plan, usage and invoice-line DataFrames."""

    snapshot: DataFrame
    subscriber: DataFrame
    price_plan: DataFrame
    usage: DataFrame
    charges: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        def read(name: str) -> DataFrame:
            return scan_all_partitions(spark, table_path(data_dir, name), schemas.RAW_TABLES[name])

        return cls(
            snapshot=read("rtc_monthly"),
            subscriber=read("dim_subscriber"),
            price_plan=read("dim_price_plan"),
            usage=read("usage_cdr"),
            charges=read("fct_charge"),
        )

    @classmethod
    def from_series(cls, spark: SparkSession, root: str, params: RunParams) -> "RawTables":
        """The inputs of one run from tables kept as series of folders under ``root``.

        ``rtc_monthly`` has a folder per month (``MM-yyyy``) and ``usage_cdr`` one per load day
        (``ddMMyyyy``), whose files lack ``LOAD_DATE``; only the folders that the run needs are read, and a
        missing one is an error that names it. ``fct_charge`` has subfolders of any name, all of which
        are read. Each dimension is one folder.
        """
        snapshot = scan_month_folders(spark, f"{root}/rtc_monthly", [params.cohort_month], schemas.SNAPSHOT, glob=SERIES_FILES)
        return cls(
            snapshot=snapshot.select(*schemas.SNAPSHOT.fieldNames()),
            subscriber=scan_table(spark, f"{root}/dim_subscriber", schemas.SUBSCRIBER, SERIES_FILES),
            price_plan=scan_table(spark, f"{root}/dim_price_plan", schemas.PRICE_PLAN, SERIES_FILES),
            usage=scan_day_folders(spark, f"{root}/usage_cdr", *params.activity_loads, schemas.USAGE),
            charges=read_declared(spark, f"{root}/fct_charge", schemas.CHARGE, recursive=True),
        )
