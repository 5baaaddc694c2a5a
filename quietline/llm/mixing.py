"""Mixing the sources of a corpus to target weights, by thresholds on a hash.

Each document has a fixed hash. A source that needs a part of its words takes the documents below
a threshold. Histograms of words by source and hash bucket show the bucket that holds the
threshold; only that bucket is then split further. Nothing is sorted, and a larger budget always
takes a superset of what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Bits of the hash that each of the nested histograms resolves.
LEVELS = (12, 12, 12)
_BITS = sum(LEVELS)
_WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words (null: 0). Sources in code-point order, null last,
    have the ``weights`` in turn and share the words of all documents; no source gets more than
    ``most`` times its own words, and what it can't use goes to the others by weight.

    Returns one row per row of ``docs``: id, source, ``size``, ``source_size``, ``target`` (words
    wanted of the source), ``copies`` (0 to ``most``) and ``taken`` (size times copies). The same
    documents always give the same mix. Rows that repeat id and text are taken or left together.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - _BITS).alias("point"),
    ).checkpoint()
    plan = _thresholds(sizes, _targets(sizes, weights, most)).checkpoint()
    chosen = sizes.join(plan, sizes["source"].eqNullSafe(plan["of"]))
    copies = F.col("whole") + F.coalesce((F.col("point") < F.col("threshold")).cast("long"), F.lit(0))
    return chosen.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"),
    )


def _targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Words wanted of each source; one row per source.

    With the sources in the order in which they reach their limits, the level (words per weight)
    is the one at which the first source stays below its own limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    ranked = sources.withColumn("place", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limits = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    filled = W.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = W.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing))
    levels = limits.withColumn("level", F.when(F.col("limit") >= level * F.col("weight"), level))
    target = F.least("limit", F.coalesce(F.max("level").over(everything), F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source how often all of it is taken, and the hash below which documents are taken once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    state = targets.select(
        F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("bucket"),
    )
    left = _BITS
    for bits in LEVELS:
        state = state.checkpoint()
        inside = sizes.join(
            state.select("of", F.col("bucket").alias("parent")),
            sizes["source"].eqNullSafe(F.col("of")) & (F.shiftright("point", left) == F.col("parent")),
        )
        left -= bits
        bars = inside.groupBy("of", F.shiftright("point", left).alias("bucket")).agg(F.sum("size").alias("words"))
        up_to = W.partitionBy("of").orderBy("bucket")
        crossing = (
            bars.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
            .join(state.select(F.col("of").alias("name"), "budget"), F.col("of").eqNullSafe(F.col("name")))
            .where("before <= budget AND before + words > budget")
            .select(F.col("of").alias("name"), F.col("bucket").alias("next"), "before", "words")
        )
        state = state.drop("words").join(crossing, F.col("of").eqNullSafe(F.col("name")), "left").select(
            "of", "source_size", "target", "whole", (F.col("budget") - F.coalesce("before", F.lit(0))).alias("budget"),
            F.coalesce("next", F.shiftleft("bucket", bits)).alias("bucket"), F.coalesce("words", F.lit(0)).alias("words"),
        )
    nearer = (F.col("budget") > F.col("words") / 2).cast("long")
    return state.select("of", "source_size", "target", "whole", (F.shiftleft(F.col("bucket") + nearer, left)).alias("threshold"))
