"""Readers and writers: declared-schema Parquet scans, stage-table sinks and catalog publishing."""
from quietline.sources.folders import scan_day_folders, scan_month_folders
from quietline.sources.readers import (
    conform,
    read_declared,
    scan_all_partitions,
    scan_days,
    scan_months,
    scan_table,
)
from quietline.sources.tables import RawTables
from quietline.sources.writers import overwrite_days, overwrite_table, read_stage, shared_dir

__all__ = [
    "RawTables",
    "conform",
    "overwrite_days",
    "overwrite_table",
    "read_declared",
    "read_stage",
    "scan_all_partitions",
    "scan_day_folders",
    "scan_days",
    "scan_month_folders",
    "scan_months",
    "scan_table",
    "shared_dir",
]
