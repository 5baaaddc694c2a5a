"""Stage-table writes: whole replacement, replacement of requested days, catalog publishing."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quietline import schemas
from quietline.functions.joins import deal_months
from quietline.params import RunParams
from quietline.plans.run import StageLocations, release_run
from quietline.sources.writers import overwrite_days, overwrite_table, read_stage

SCHEMA = "LOAD_DATE date, SUBS_KEY bigint, V double"


def _rows(spark, days_values):
    return spark.createDataFrame([(d, k, float(v)) for d, k, v in days_values], SCHEMA)


def _content(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("LOAD_DATE", "SUBS_KEY", "V").collect())


def test_overwrite_days_replaces_requested_days_and_keeps_others(spark, scratch):
    path = scratch + "/t"
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    overwrite_days(_rows(spark, [(d[0], 1, 1), (d[1], 1, 2), (d[2], 1, 3), (d[3], 1, 4)]), path, "LOAD_DATE", d[0], d[3])
    cleared = overwrite_days(_rows(spark, [(d[1], 2, 20), (d[3], 2, 40)]), path, "LOAD_DATE", d[1], d[3])
    assert cleared == [d[2]]
    assert _content(spark, path) == [(d[0], 1, 1.0), (d[1], 2, 20.0), (d[3], 2, 40.0)]
    # Writing the same rows again leaves the same content.
    overwrite_days(_rows(spark, [(d[1], 2, 20), (d[3], 2, 40)]), path, "LOAD_DATE", d[1], d[3])
    assert _content(spark, path) == [(d[0], 1, 1.0), (d[1], 2, 20.0), (d[3], 2, 40.0)]


def test_overwrite_days_with_nothing_to_write_clears_the_days(spark, scratch):
    path = scratch + "/t"
    d = [dt.date(2024, 1, i) for i in range(1, 4)]
    overwrite_days(_rows(spark, [(d[0], 1, 1), (d[1], 1, 2), (d[2], 1, 3)]), path, "LOAD_DATE", d[0], d[2])
    nothing = spark.createDataFrame([], SCHEMA)
    assert overwrite_days(nothing, path, "LOAD_DATE", d[1], d[2]) == d[1:]
    assert _content(spark, path) == [(d[0], 1, 1.0)]


def test_overwrite_days_rejects_rows_outside_the_range(spark, scratch):
    path = scratch + "/t"
    d = dt.date(2024, 1, 1)
    with pytest.raises(Exception, match="outside the requested days"):
        overwrite_days(_rows(spark, [(d, 1, 1), (dt.date(2024, 2, 1), 1, 1)]), path, "LOAD_DATE", d, d)


def test_overwrite_table_replaces_everything(spark, scratch):
    path = scratch + "/t"
    overwrite_table(_rows(spark, [(dt.date(2024, 1, 1), 1, 1)]), path)
    overwrite_table(_rows(spark, [(dt.date(2024, 1, 2), 2, 2)]), path)
    assert _content(spark, path) == [(dt.date(2024, 1, 2), 2, 2.0)]


def test_an_unknown_write_result_keeps_the_written_days(spark, scratch, monkeypatch):
    import datetime as dt

    from pyspark.sql import Observation

    from quietline.sources.writers import overwrite_days

    def missing(self):
        raise RuntimeError("no metrics")

    monkeypatch.setattr(Observation, "get", property(missing))
    day = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(day, 1)], "day date, n int")
    assert overwrite_days(df, scratch + "/t", "day", day, day + dt.timedelta(days=1)) == [day + dt.timedelta(days=1)]
    assert spark.read.parquet(scratch + "/t").count() == 1


def test_every_folder_layout_reads_the_same(spark, small_dir, scratch):
    from quietline.sources.readers import scan_all_partitions

    charges = scan_all_partitions(spark, small_dir + "/fct_charge.parquet")
    charges.write.partitionBy("CREATION_DATE_KEY").parquet(scratch + "/by_day")
    for k in range(2):
        charges.where(f"pmod(INVOICE_KEY, 2) = {k}").write.parquet(f"{scratch}/plain/part{k}")
    rows = sorted(map(repr, charges.collect()))
    assert rows
    assert sorted(map(repr, scan_all_partitions(spark, scratch + "/by_day").collect())) == rows
    assert sorted(map(repr, scan_all_partitions(spark, scratch + "/plain").collect())) == rows


def _counter(spark, first, n, ind):
    days = [dt.date(2024, 1, first + i) for i in range(n)]
    return spark.createDataFrame([(d, 1, 10, ind) for d in days], schemas.DAILY_INC)


def test_readers_keep_the_last_release_until_the_next_run_is_complete(spark, scratch):
    name = "released_" + os.path.basename(scratch).replace("-", "_")
    read = lambda: sorted((r["period"], r["ind"]) for r in spark.table(name).collect())
    first, second = (RunParams(day, 3) for day in ("2024-01-10", "2024-01-11"))
    old, new = StageLocations(scratch + "/old"), StageLocations(scratch + "/new")
    overwrite_table(_counter(spark, 2, 4, 1), old.daily_inc, partition_by="period")
    assert release_run(spark, name, first, old).columns == ["period", "subs_key", "ban_key", "ind"]
    released = read()
    assert [d.day for d, _ in released] == [2, 3, 4, 5]
    begun = spark.table(name)
    overwrite_table(_counter(spark, 3, 2, 2), new.daily_inc, partition_by="period")
    with pytest.raises(FileNotFoundError, match="run of 2024-01-11.*2024-01-05"):
        release_run(spark, name, second, new)
    assert read() == released
    overwrite_table(_counter(spark, 3, 4, 2), new.daily_inc, partition_by="period")
    for _ in range(2):
        release_run(spark, name, second, new)
        assert [(d.day, n) for d, n in read()] == [(3, 2), (4, 2), (5, 2), (6, 2)]
    assert sorted((r["period"], r["ind"]) for r in begun.collect()) == released


def test_days_of_keys_in_order_are_written_side_by_side_not_sorted(spark, scratch):
    path, before = scratch + "/inc", spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    for n in (31, 40):
        # Made-up keys in falling order, with a null: a sort would turn them round.
        rows = [(d, key, 10, i) for key in (3, 2, None) for i, d in enumerate(days[:n])]
        overwrite_table(spark.createDataFrame(rows, schemas.DAILY_INC).coalesce(1), path, partition_by="period", keys=("subs_key", "ban_key"))
        assert sorted(map(repr, read_stage(spark, path, schemas.DAILY_INC).collect())) == sorted(repr(Row(**dict(zip(schemas.DAILY_INC.names, r)))) for r in rows)
        assert [r[0] for r in spark.read.parquet(f"{path}/period={days[0]}").select("subs_key").collect()] == [3, 2, None]
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before


def test_months_are_dealt_out_in_the_order_of_their_keys(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    months = spark.range(200).select((199 - F.col("id")).alias("key"), F.when(F.col("id") % 2 == 0, F.lit(first)).otherwise(F.lit(last)).alias("month"))
    parts = deal_months(months, "month", ["key"], first, last, 2).rdd.glom().collect()
    assert len(parts) == 4 and sum(map(len, parts)) == 200
    assert all(len({r["month"] for r in part}) == 1 and part == sorted(part, key=lambda r: r["key"]) for part in parts)
