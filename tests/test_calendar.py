"""Calendar table and small column helpers."""

import datetime as dt

from quietline.functions.dates import calendar_table
from quietline.operators.ledger import union_periods
from quietline.params import RunParams, add_months, days_in_month


def test_calendar_rows_across_a_leap_february(spark):
    rows = {r["DAY"]: r for r in calendar_table(spark, "2024-02-27", "2024-03-02", as_of="2024-03-01").collect()}
    assert sorted(rows) == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    feb29 = rows[dt.date(2024, 2, 29)]
    assert feb29["DAYS_IN_MONTH"] == 29 and feb29["MONTH_END"] == dt.date(2024, 2, 29)
    assert feb29["DAY_LABEL"] == "29022024" and feb29["MONTH_LABEL"] == "02-2024"
    assert feb29["DAYS_FROM_AS_OF"] == 1 and rows[dt.date(2024, 3, 2)]["DAYS_FROM_AS_OF"] == 1
    assert feb29["DAY_END"] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert rows[dt.date(2024, 3, 1)]["DAYS_IN_MONTH"] == 31
    assert feb29["DAY_3_MONTHS_BACK"] == dt.date(2023, 11, 29)


def test_month_arithmetic_clamps_to_month_end():
    assert add_months(dt.date(2024, 5, 31), -3) == dt.date(2024, 2, 29)
    assert days_in_month(dt.date(2023, 2, 10)) == 28
    p = RunParams("2024-05-31")
    assert p.cohort_month == dt.date(2024, 2, 1)
    assert p.as_of == dt.date(2024, 5, 26) and p.window_start == dt.date(2024, 1, 17)


def test_union_periods_matches_columns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    assert sorted(tuple(r) for r in union_periods(a, b).collect()) == [(1, "x"), (2, "y")]
