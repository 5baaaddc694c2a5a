"""Idle-day counters.

The counter of a key on day ``d`` is ``d`` minus the latest active day on or
before ``d``, or ``d`` minus the day before the window when there is none; it is
0 on active days and yesterday's value plus 1 otherwise.

:func:`idle_days` computes it without ever shuffling or sorting the dense
key-times-days grid: each key's active days (at most one per window day) are
gathered, joined to the entity table on the key, and the grid is generated after
the join from the runs between consecutive active days.  :func:`idle_streak`
is the same counter as a running maximum over a window, for a grid already at
hand; :func:`previous_day` attaches yesterday's value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quietline.functions.joins import deal_months, deal_out
from quietline.params import parse_date


def idle_days(
    entities: DataFrame,
    active: DataFrame,
    keys,
    day_col: str,
    start,
    end,
    out_day: str = "period",
    slices: int | None = None,
) -> DataFrame:
    """One row per entity key and day ``start``..``end``: ``out_day``, ``keys``, ``ind``.

    ``entities`` holds one row per key; ``active`` any number of (key, day) rows,
    repeats and days outside the window included.  With ``slices`` the result is laid out for
    files by day: each task has one month of one of so many slices of the keys.
    """
    keys = list(keys)
    start, end = parse_date(start, "start day"), parse_date(end, "end day")
    if start > end:
        raise ValueError(f"day range is reversed: {start} > {end}")
    day = F.col(day_col)
    # Distinct (key, day) pairs first: a hash aggregate with map-side combine, so a
    # key holding a large share of the rows reaches the shuffle as one row per day.
    pairs = active.where(day.between(F.lit(start), F.lit(end))).select(*keys, day_col).distinct()
    per_key = pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(day_col)).alias("_active"))
    base = entities.select(*keys).join(per_key, keys, "left").select(
        *keys, F.coalesce(F.col("_active"), F.array().cast("array<date>")).alias("_active"),
        F.lit(start).alias("_from"), F.lit(end).alias("_to"), F.lit(start - dt.timedelta(days=1)).alias("_last"),
    )
    if slices:
        base = _by_month(base, keys, start, end, slices)
    # Run i starts at anchor a_i (the last active day before the stretch, then each active day)
    # and ends the day before the next anchor (the day after the stretch for the last).
    anchors = F.concat(F.array("_last"), F.col("_active"))
    nexts = F.concat(F.slice(anchors, 2, F.size(anchors)), F.array(F.date_add("_to", 1)))
    runs = base.select(
        *keys, "_from",
        F.inline(F.zip_with(anchors, nexts, lambda a, n: F.struct(a.alias("a"), n.alias("n")))),
    )
    first = F.greatest("a", "_from")
    runs = runs.where(F.col("n") > first)
    days = runs.select(
        *keys, "a", F.explode(F.sequence(first, F.date_sub(F.col("n"), 1))).alias(out_day)
    )
    return days.select(out_day, *keys, F.datediff(F.col(out_day), F.col("a")).alias("ind"))


def _by_month(base: DataFrame, keys: list[str], start: dt.date, end: dt.date, slices: int) -> DataFrame:
    """Cut each key's window into months and deal those out, so that a month is shuffled as one row and not as its days."""
    month = F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end), F.expr("interval 1 month"))).alias("_month")
    cut = base.select("*", month).select(
        *keys, "_month", "_active", "_last", F.greatest("_month", "_from").alias("_from"), F.least(F.last_day("_month"), "_to").alias("_to")
    )
    before = F.array_max(F.filter("_active", lambda d: d < F.col("_from")))
    inside = F.filter("_active", lambda d: d.between(F.col("_from"), F.col("_to")))
    cut = cut.select(*keys, "_month", "_from", "_to", F.coalesce(before, "_last").alias("_last"), inside.alias("_active"))
    return deal_months(cut, "_month", keys, start, end, slices)


def idle_streak(grid: DataFrame, keys, day_col: str, active_col: str, start) -> DataFrame:
    """The counter over a gap-free grid of (key, day, active) rows, as a running maximum."""
    keys = list(keys)
    start = parse_date(start, "start day")
    w = Window.partitionBy(*keys).orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_active = F.max(F.when(F.col(active_col), F.col(day_col))).over(w)
    base = F.lit(start - dt.timedelta(days=1))
    return grid.select(
        day_col, *keys, F.datediff(F.col(day_col), F.coalesce(last_active, base)).alias("ind")
    )


def previous_day(counter: DataFrame, keys, day_col: str = "period", value: str = "ind", tasks: int | None = None) -> DataFrame:
    """Attach ``PREV_<value>``: the value on the calendar day before, 0 when that row is absent.

    The days are dealt out before they are sorted, unless they were made from a ledger that already is,
    into as many ``tasks``.
    """
    keys = list(keys)
    counter = deal_out(counter, keys, tasks)
    w = Window.partitionBy(*keys).orderBy(day_col)
    prev_day = F.lag(day_col).over(w)
    prev_value = F.lag(value).over(w)
    prev = F.when(F.datediff(F.col(day_col), prev_day) == 1, prev_value).otherwise(F.lit(0))
    return counter.select(day_col, *keys, value, prev.cast("int").alias(f"PREV_{value.upper()}"))
