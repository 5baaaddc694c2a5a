"""Tables kept as one folder per day or per month, the date only in the folder name."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quietline import schemas
from quietline.sources.folders import day_folder_name, month_folder_name, scan_day_folders, scan_month_folders
from quietline.sources.readers import read_declared


def test_day_folders_give_back_the_load_day(spark, small_dir, scratch):
    usage = read_declared(spark, small_dir + "/usage_cdr.parquet", schemas.USAGE)
    days = [dt.date(2024, 1, d) for d in range(1, 5)]
    for d in days:
        usage.where(F.col("LOAD_DATE") == F.lit(d)).drop("LOAD_DATE").write.parquet(f"{scratch}/usage/{day_folder_name(d)}")
    got = scan_day_folders(spark, scratch + "/usage", days[0], days[-1], schemas.USAGE)
    assert got.columns == [f.name for f in schemas.USAGE.fields]
    want = usage.where(F.col("LOAD_DATE").between(F.lit(days[0]), F.lit(days[-1])))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    with pytest.raises(FileNotFoundError, match="05012024"):
        scan_day_folders(spark, scratch + "/usage", days[0], dt.date(2024, 1, 5), schemas.USAGE)


def test_month_folders_take_only_parq_files(spark, small_dir, scratch):
    snap = read_declared(spark, small_dir + "/rtc_monthly.parquet", schemas.SNAPSHOT)
    months = [dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
    import glob
    import os

    for m in months:
        folder = f"{scratch}/snap/{month_folder_name(m)}"
        snap.where(F.trunc("TIME_KEY", "MM") == F.lit(m)).coalesce(1).write.parquet(folder)
        for f in glob.glob(folder + "/*.parquet"):
            os.rename(f, f[: -len(".parquet")] + ".parq")
        with open(folder + "/load.log", "w") as fh:
            fh.write("made-up log line for the test\n")
    got = scan_month_folders(spark, scratch + "/snap", months, schemas.SNAPSHOT, glob="*.parq")
    assert got.count() == snap.where(F.trunc("TIME_KEY", "MM").isin(*months)).count()
    assert {r[0] for r in got.select("SNAPSHOT_MONTH").distinct().collect()} == set(months)
