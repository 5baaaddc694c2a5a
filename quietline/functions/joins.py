"""Join and shuffle helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side broadcast to every executor; larger ones are shuffled.
BROADCAST_MAX_ROWS = 1_000_000
# Keys whose days of one month a task holds and writes, one file for each day.
KEYS_PER_SLICE = 100_000
# Keys whose days a task sums, gathers or sorts in memory, about 100 KB for each key.
KEYS_PER_TASK = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the side is
    left to a shuffle join, so a dimension that grows never floods executors.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def deal_out(df: DataFrame, keys, tasks: int | None = None) -> DataFrame:
    """Shuffle ``df`` by ``keys`` for steps that make many rows of each or keep them in memory.

    Spark merges small partitions by their size before such a step, and leaves out a repartition that changes
    nothing. It does neither with a number of partitions of our own: ``tasks``, or twice the session's.
    """
    return df.repartition(tasks or _least_tasks(df), *keys)


def _least_tasks(df: DataFrame) -> int:
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_tasks(keys: DataFrame) -> int:
    """Into how many tasks to deal out the days of ``keys``, so that a task's memory doesn't grow with their number."""
    return max(_least_tasks(keys), 1 + keys.count() // KEYS_PER_TASK)


def deal_months(df: DataFrame, month: str, keys, first, last, slices: int) -> DataFrame:
    """Shuffle ``df`` so that each partition has one ``month`` of ``first``..``last`` and one of ``slices`` parts of the keys, in order.

    Months are sorted here, before their days are made, as there are far fewer of them.
    """
    number = lambda day: 12 * F.year(day) + F.month(day)
    months = 12 * (last.year - first.year) + last.month - first.month + 1
    place = (number(month) - number(F.lit(first))) * slices + F.pmod(F.xxhash64(*keys), F.lit(slices))
    return df.repartitionById(months * slices, place.cast("int")).sortWithinPartitions(*keys)


def key_slices(keys: DataFrame) -> int:
    """Into how many slices to cut a written table of ``keys`` so that a month of days of each fits one task."""
    return 1 + keys.count() // KEYS_PER_SLICE
