"""The idle counter against a brute-force count, on made-up rows with awkward cases."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quietline.operators.streaks import idle_days, idle_streak, previous_day

START, END = dt.date(2024, 2, 20), dt.date(2024, 3, 10)


def _brute(keys, active, start, end):
    out = {}
    for k in keys:
        last = start - dt.timedelta(days=1)
        day = start
        while day <= end:
            if (k, day) in active:
                last = day
            out[(k, day)] = (day - last).days
            day += dt.timedelta(days=1)
    return out


def _made_up_rows():
    rng = random.Random(7)
    keys = list(range(1, 40))
    rows = []
    for k in keys:
        for _ in range(rng.randint(0, 12)):
            rows.append((k, START + dt.timedelta(days=rng.randint(-10, 30))))
    rows += [(1, START), (1, START), (2, END), (3, None), (None, START), (99, START)]
    return keys, rows


def test_idle_days_equals_brute_force(spark):
    keys, rows = _made_up_rows()
    entities = spark.createDataFrame([(k,) for k in keys], "k bigint")
    active = spark.createDataFrame(rows, "k bigint, d date")
    got = {(r["k"], r["period"]): r["ind"] for r in idle_days(entities, active, ["k"], "d", START, END).collect()}
    wanted = _brute(keys, {(k, d) for k, d in rows if k is not None and d is not None}, START, END)
    assert got == wanted


def test_window_form_and_previous_day_agree(spark):
    keys, rows = _made_up_rows()
    active_set = {(k, d) for k, d in rows if k is not None and d is not None}
    days = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]
    grid = spark.createDataFrame([(k, d, (k, d) in active_set) for k in keys for d in days], "k bigint, d date, a boolean")
    got = {(r["k"], r["d"]): r["ind"] for r in idle_streak(grid, ["k"], "d", "a", START).collect()}
    assert got == _brute(keys, active_set, START, END)
    counter = idle_streak(grid, ["k"], "d", "a", START)
    prev = previous_day(counter, ["k"], day_col="d")
    assert prev.where((F.col("ind") != 0) & (F.col("ind") != F.col("PREV_IND") + 1)).count() == 0
    assert prev.where(F.col("d") == F.lit(START)).where(F.col("PREV_IND") != 0).count() == 0


def test_days_for_files_are_made_after_months_were_dealt_out(spark):
    entities = spark.range(50).withColumnRenamed("id", "k")
    active = spark.range(400).selectExpr("id % 40 AS k", "date_add(DATE '2023-12-20', cast(id * 7 % 90 AS int)) AS d")
    window = (entities, active, ["k"], "d", dt.date(2023, 12, 25), dt.date(2024, 3, 5))
    plain, dealt = idle_days(*window), idle_days(*window, slices=3)
    assert sorted(dealt.collect()) == sorted(plain.collect())
    assert dealt.rdd.getNumPartitions() == 4 * 3
    task = dealt.selectExpr("spark_partition_id() AS task", "trunc(period, 'MM') AS month").distinct()
    assert task.groupBy("task").count().where("count > 1").count() == 0
