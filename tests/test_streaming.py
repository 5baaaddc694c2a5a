"""Streams over a landing folder of daily loads equal one batch pass, across a stop and resume."""

import datetime as dt

from pyspark.sql import functions as F

from quietline import schemas
from quietline.operators.usage import daily_usage, filter_usage, restrict_to_cohort
from quietline.streaming import usage_stream as us

D = [dt.date(2024, 1, i) for i in range(1, 7)]


def _usage_rows():
    # Made-up records: a busy subscriber, a late record, a refund, a NULL key, a NULL event time,
    # a charging-only source and an unaccepted source.
    def t(d, h=10):
        return dt.datetime.combine(d, dt.time(h))

    rows = [
        (D[0], 1, t(D[0]), 1, 10, "CHA", "V", 120, 0, 2, 1, 0.5),
        (D[0], 2, t(D[0]), 1, 10, "GPRS", "G", 0, 2097152, 2, 1, 0.25),
        (D[1], 3, t(D[0]), 1, 10, "PSA", "S", 0, 0, 2, 1, None),
        (D[1], 4, t(D[1]), 2, 20, "CHA", "V", 60, 0, 2, 1, -5.0),
        (D[2], 5, t(D[2]), 2, 20, "CHR", "V", 600, 0, 2, 1, 1.0),
        (D[2], 6, None, 2, 20, "CHA", "V", 60, 0, 2, 1, 0.0),
        (D[3], 7, t(D[0]), 1, 10, "ROAM", "M", 0, 0, 2, 1, 0.0),
        (D[3], 8, t(D[3]), None, 20, "CHA", "V", 60, 0, 2, 1, 0.0),
        (D[4], 9, t(D[4]), 3, 30, "TAP", "V", 60, 0, 2, 1, 0.0),
        (D[5], 10, t(D[5]), 2, 20, "POST", "S", 0, 0, 2, 1, 3.0),
    ]
    rows += [(D[4], 100 + i, t(D[4], i % 24), 1, 10, "CHA", "V", 30, 0, 1, 1, 0.25) for i in range(40)]
    return rows


def _land(spark, rows, landing):
    df = spark.createDataFrame(rows, schemas.USAGE)
    df.repartition("LOAD_DATE").write.mode("append").partitionBy("LOAD_DATE").parquet(landing)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_usage_and_idle_state_stream_resume(spark, scratch):
    rows = _usage_rows()
    cohort = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "SUBS_KEY bigint, BAN_KEY bigint")
    landing, tables = scratch + "/landing", us.StreamTables(scratch + "/stream")
    _land(spark, [r for r in rows if r[0] <= D[2]], landing)
    us.run_usage_stream(spark, landing, cohort, tables, with_idle=True, max_files_per_trigger=2)
    _land(spark, [r for r in rows if r[0] > D[2]], landing)
    us.run_usage_stream(spark, landing, cohort, tables, with_idle=True, max_files_per_trigger=2)
    # Running again with nothing new changes nothing.
    us.run_usage_stream(spark, landing, cohort, tables, with_idle=True, max_files_per_trigger=2)

    batch = restrict_to_cohort(daily_usage(filter_usage(spark.createDataFrame(rows, schemas.USAGE))), cohort)
    want = batch.groupBy("PERIOD", "SUBS_KEY", "BAN_KEY").agg(
        *[F.sum(m).alias(m) for m in schemas.MEASURES]
    )
    got = us.daily_usage_result(spark, tables)
    assert _rows(got) == _rows(want)

    state = {r["SUBS_KEY"]: r for r in us.idle_state_result(spark, tables, cohort, D[5]).collect()}
    assert state[1]["LAST_ACTIVE_DAY"] == D[4] and state[1]["IDLE_DAYS"] == 1
    assert state[2]["LAST_ACTIVE_DAY"] == D[5] and state[2]["IDLE_DAYS"] == 0
    assert state[4]["LAST_ACTIVE_DAY"] is None and state[4]["IDLE_DAYS"] is None


def test_load_monitor_stream(spark, scratch):
    rows = _usage_rows()
    landing, tables = scratch + "/landing", us.StreamTables(scratch + "/stream")
    _land(spark, rows[:5], landing)
    us.run_load_monitor_stream(spark, landing, tables, max_files_per_trigger=1)
    # The third load isn't complete: its second file lands with the later loads.
    assert sorted(r["LOAD_DATE"] for r in us.load_monitor_result(spark, tables).collect()) == D[:2]
    first = set(spark.read.parquet(tables.monitor).inputFiles())
    _land(spark, rows[5:], landing)
    us.run_load_monitor_stream(spark, landing, tables, max_files_per_trigger=1)
    assert sorted(r["LOAD_DATE"] for r in us.load_monitor_result(spark, tables).collect()) == D[:5]
    us.run_load_monitor_stream(spark, landing, tables, max_files_per_trigger=1, complete_through=D[5])
    # Rows of earlier loads were not written again.
    assert first <= set(spark.read.parquet(tables.monitor).inputFiles())
    got = {r["LOAD_DATE"]: r for r in us.load_monitor_result(spark, tables).collect()}
    assert sorted(got) == D
    busy = got[D[4]]
    assert busy["ROWS"] == 41 and busy["SUBSCRIBERS"] == 2 and busy["TOP_SHARE"] == 40 / 41
    assert got[D[2]]["ROWS"] == 2
    assert got[D[3]]["LATE_ROWS"] == 1 and got[D[3]]["SUBSCRIBERS"] == 1


def test_a_load_of_several_files_counts_whole_under_any_cap(spark, scratch):
    # Made-up load of ten one-minute calls in two files.
    day = D[0]
    rows = [(day, i, dt.datetime.combine(day, dt.time(9, i)), 1, 10, "CHA", "V", 60, 0, 2, 1, 0.0) for i in range(10)]
    landing = scratch + "/landing"
    for part in (rows[:5], rows[5:]):
        spark.createDataFrame(part, schemas.USAGE).coalesce(1).write.mode("append").partitionBy("LOAD_DATE").parquet(landing)
    cohort = spark.createDataFrame([(1, 10)], "SUBS_KEY bigint, BAN_KEY bigint")
    tables = us.StreamTables(scratch + "/stream")
    us.run_usage_stream(spark, landing, cohort, tables, with_idle=True, max_files_per_trigger=1)
    us.run_load_monitor_stream(spark, landing, tables, max_files_per_trigger=1, complete_through=day)
    assert [r["VOICE_DUR_MIN"] for r in us.daily_usage_result(spark, tables).collect()] == [10.0]
    assert [r["ROWS"] for r in us.load_monitor_result(spark, tables).collect()] == [10]
    assert us.idle_state_result(spark, tables, cohort, day).first()["LAST_ACTIVE_DAY"] == day


def test_a_batch_reads_only_load_days_and_sums_touched_days_once(spark, scratch, monkeypatch):
    seen = []
    loads, merge = us._changed_loads, us._merge_changes
    monkeypatch.setattr(us, "_changed_loads", lambda s, batch, landing: seen.append(batch.columns) or loads(s, batch, landing))
    monkeypatch.setattr(us, "_merge_changes", lambda s, changes, tables: seen.append(changes.is_cached) or merge(s, changes, tables))
    _land(spark, _usage_rows(), scratch + "/landing")
    cohort = spark.createDataFrame([(1, 10), (2, 20)], "SUBS_KEY bigint, BAN_KEY bigint")
    us.run_usage_stream(spark, scratch + "/landing", cohort, us.StreamTables(scratch + "/stream"), with_idle=True)
    assert seen == [["LOAD_DATE"], True]
