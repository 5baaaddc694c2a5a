"""Exact duplicates by a tree merge of sorted digest runs.

Every text becomes a digest. The digests are dealt into runs, each run is sorted and its equal
digests merged, and then groups of runs are merged again until one is left. So the copies of a
text are counted step by step, and a text that makes up a third of all rows never meets in one
task: each task passes on one row for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs at the start, and how many are merged into one in each round.
RUNS, FAN_IN = 64, 8


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: Column | str = "text", keep: str = "largest"
) -> DataFrame:
    """For every row of ``docs``: the copy of its text that stays, and how many copies there are.

    ``text`` is the column to compare, or an expression that normalises it; null counts as empty.
    Texts are equal when their SHA-256, their length and a second hash agree, which is checked in
    every merge. ``keep`` names the copy that stays: the ``largest`` or ``smallest`` id (null
    counts as smallest). Of rows that repeat the same id and text exactly one stays.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; an empty table gives
    an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.struct(F.length(text).alias("length"), F.xxhash64(text).alias("second")).alias("check"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    best = F.max if keep == "largest" else F.min
    runs = rows.select(
        "digest", "check", F.struct("id", "row").alias("best"), F.lit(1).cast("long").alias("copies"),
        F.pmod(F.xxhash64("row"), F.lit(RUNS)).alias("run"),
    )
    n = RUNS
    while n:
        runs = runs.groupBy("digest", "check", "run").agg(best("best").alias("best"), F.sum("copies").alias("copies"))
        runs, n = runs.withColumn("run", F.floor(F.col("run") / FAN_IN)), 0 if n == 1 else max(1, n // FAN_IN)
    return rows.join(runs, ["digest", "check"]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("best.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
