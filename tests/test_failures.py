"""The job refuses input that would silently corrupt its answer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quietline import schemas
from quietline.params import RunParams
from quietline.plans import run, stages
from quietline.plans.run import StageLocations
from quietline.sources import readers
from quietline.sources.tables import RawTables
from tests import hand_case as case


def test_run_date_and_lookback_are_validated():
    with pytest.raises(ValueError, match="run date"):
        RunParams("2024-13-40")
    with pytest.raises(ValueError, match="run date"):
        RunParams(None)
    with pytest.raises(ValueError, match="look-back"):
        RunParams("2024-03-20", 0)
    with pytest.raises(ValueError, match="look-back"):
        RunParams("2024-03-20", -5)


def test_repeated_cohort_key_fails_before_writing(spark, scratch):
    raw = case.raw_tables(spark)
    doubled = RawTables(
        snapshot=raw.snapshot.unionByName(raw.snapshot.where("SUBS_KEY = 3")),
        subscriber=raw.subscriber,
        price_plan=raw.price_plan,
        usage=raw.usage,
        charges=raw.charges,
    )
    where = StageLocations(scratch + "/run")
    with pytest.raises(ValueError, match="SUBS_KEY=3"):
        run.write_subscriber_base(spark, doubled, RunParams("2024-03-07", 5), where)
    import os

    assert not os.path.exists(where.subs_base)


def test_missing_load_day_fails_naming_the_day(spark, scratch):
    raw = case.raw_tables(spark)
    where = StageLocations(scratch + "/run")
    params = RunParams("2024-03-07", 5)
    cohort = run.write_subscriber_base(spark, raw, params, where)
    with pytest.raises(FileNotFoundError, match="2024-03-04"):
        run.write_subscriber_activity(spark, raw, cohort, params, where)


def test_scan_days_rejects_gaps_and_reversed_ranges(spark, small_dir, scratch):
    path = scratch + "/usage"
    usage = readers.read_declared(spark, small_dir + "/usage_cdr.parquet", schemas.USAGE)
    usage.where(F.col("LOAD_DATE") != F.lit(dt.date(2023, 12, 5))).write.parquet(path)
    with pytest.raises(FileNotFoundError, match="2023-12-05"):
        readers.scan_days(spark, path, "2023-12-01", "2023-12-10")
    with pytest.raises(ValueError, match="reversed"):
        readers.scan_days(spark, path, "2023-12-10", "2023-12-01")
    assert readers.scan_days(spark, path, "2023-12-06", "2023-12-10").count() > 0


def test_declared_read_fails_on_missing_column_and_ignores_other_files(spark, small_dir, scratch):
    folder = scratch + "/subs"
    dim = spark.read.parquet(small_dir + "/dim_subscriber.parquet")
    dim.write.parquet(folder)
    with open(folder + "/notes.log", "w") as fh:
        fh.write("made-up marker file for the test\n")
    assert readers.scan_table(spark, folder, schemas.SUBSCRIBER).count() == dim.count()
    lowered = scratch + "/lower"
    dim.select([F.col(c).alias(c.lower()) for c in dim.columns]).write.parquet(lowered)
    assert readers.scan_table(spark, lowered, schemas.SUBSCRIBER).columns == [f.name for f in schemas.SUBSCRIBER.fields]
    missing = scratch + "/missing"
    dim.drop("SEGMENT_NAME").write.parquet(missing)
    with pytest.raises(ValueError, match="SEGMENT_NAME"):
        readers.scan_table(spark, missing, schemas.SUBSCRIBER)


def test_empty_cohort_gives_empty_counter(spark):
    raw = case.raw_tables(spark)
    plan = stages.dormancy_plan(raw, RunParams("2025-03-07", 5))
    assert plan.counter.count() == 0


def test_declared_read_accepts_parq_files_and_text_dates(spark, scratch):
    from pyspark.sql import types as T

    folder = scratch + "/snap"
    # Made-up rows with dates stored as text, one of them malformed.
    rows = [("2023-12-01", 1, 10, 1, "A"), ("2023-12-3x", 2, 20, 1, "S")]
    schema = "TIME_KEY string, SUBS_KEY bigint, BAN_KEY bigint, RTC_ACTIVE_IND int, DW_STATUS_KEY string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    import glob
    import os

    for f in glob.glob(folder + "/*.parquet"):
        os.rename(f, f[: -len(".parquet")] + ".parq")
    df = readers.read_declared(spark, folder, schemas.SNAPSHOT)
    assert isinstance(df.schema["TIME_KEY"].dataType, T.DateType)
    assert sorted((r["SUBS_KEY"], r["TIME_KEY"]) for r in df.collect()) == [(1, dt.date(2023, 12, 1)), (2, None)]
