"""Licence notices in documents, found by diagonal voting.

Every run of three words of every text is hashed and joined to the places where the notices have
it. A notice that stands in a text puts its hits on one diagonal (place in the text minus place in
the notice). Where a diagonal has a hit, the notice's words that stand there in order are counted. An
added or missing word shifts the rest to a diagonal close by, so such neighbours are one span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

GRAM = 3
#: Phrases that count only where all their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Openings of common notices, which may differ in a few words, but not in those in capitals.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the GNU GENERAL public license version": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the GNU GENERAL public license": "gpl",
    "subject to the terms of the MOZILLA public license": "mpl",
    "licensed under the CREATIVE COMMONS ATTRIBUTION": "cc-by",
    "you may not use this file except in compliance with the license": "apache-2",
}
#: Words by which parts of one notice may shift, and the part of its words that has to be there in order.
SHIFT, COVERED = 3, 0.6
#: Of a longer notice that may differ, the first words count; each has a bit of a number.
_MOST = 62
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Where licence notices stand in each text, in words from 0.

    Words are runs of 0-9, letters and anything beyond ASCII, with A-Z lowered. Returns one row per
    row of ``docs``: id, ``n_words``, ``spans`` (label, first word, words, ``exact`` for a phrase,
    ``covered`` from 0 to 1; ordered by place). A null or empty text has no words and no spans.
    ``phrases`` and ``notices`` map texts of three words or more to labels; they are the caller's
    own short lists and go to every task. A notice counts only where all its words in capitals stand.
    """
    spark = docs.sparkSession
    # Two letters beyond ASCII have an ASCII letter as their lower case; they must not match one.
    text = F.lower(F.translate(F.coalesce(text_col, F.lit("")), "Kİ", "¤¤"))
    words = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.array_remove(F.split(text, _BETWEEN), "").alias("words"),
    ).withColumn("n_words", F.size("words"))
    templates = _templates(spark, phrases, notices)
    known = [r["hash"] for r in templates.select("hash").distinct().collect()]
    reach = max(len(text.split()) for text in [*phrases, *notices, ""]) + SHIFT
    gram = lambda i: F.struct(i.alias("place"), F.xxhash64(*[F.get("words", i + k) for k in range(GRAM)]).alias("hash"))
    runs = F.when(F.col("n_words") >= GRAM, F.transform(F.sequence(F.lit(0), F.col("n_words") - GRAM), gram))
    begin = lambda hit: F.greatest(F.lit(0), hit["place"] - reach)
    near = lambda hit: F.struct(
        hit["place"].alias("place"), hit["hash"].alias("hash"), begin(hit).alias("begin"),
        F.slice("words", begin(hit) + 1, F.lit(2 * reach)).alias("near"),
    )
    hits = F.transform(F.filter(runs, lambda run: run["hash"].isin(known)), near)
    rolled = words.select("id", "row", "n_words", F.explode_outer(hits).alias("hit")).select("id", "row", "n_words", "hit.*")
    votes = (
        rolled.join(F.broadcast(templates), "hash", "left")
        .withColumn("diagonal", F.col("place") - F.col("at")).withColumn("covered", F.when(F.col("exact"), 1.0).otherwise(_covered()))
        .groupBy("row", "id", "n_words", "template", "label", "exact", "runs", "diagonal")
        .agg(F.count("*").alias("votes"), F.max("covered").alias("covered"))
        .withColumn("found", F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise(F.coalesce(F.col("covered") >= COVERED, F.lit(False))))
    )
    # Texts stay without a span if nothing was found in them.
    votes = votes.select(
        "row", "id", "n_words", "runs", "covered", *[F.when(F.col("found"), F.col(c)).alias(c) for c in ("template", "label", "exact", "diagonal")]
    )
    along = W.partitionBy("row", "template").orderBy("diagonal")
    new = F.coalesce((F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT)).cast("int"), F.lit(1))
    merged = (
        votes.withColumn("new", new).withColumn("group", F.sum("new").over(along))
        .groupBy("row", "id", "n_words", "template", "label", "exact", "runs", "group")
        .agg(F.min("diagonal").alias("first"), F.max("covered").alias("covered"))
    )
    span = F.struct(
        F.greatest(F.col("first"), F.lit(0)).cast("long").alias("first"), (F.col("runs") + GRAM - 1).cast("long").alias("words"),
        "label", "exact", "covered",
    )
    return merged.groupBy("row", "id", "n_words").agg(
        F.sort_array(F.collect_list(F.when(F.col("template").isNotNull(), span))).alias("spans")
    ).select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "spans")


def _covered() -> Column:
    """Part of a notice's words that stand in order at its diagonal, 0 if one in capitals is missing.

    The longest common subsequence, worked out for all words of the notice at once: each has a bit.
    """
    begin = F.greatest(F.col("begin"), F.col("diagonal") - SHIFT)
    there = F.slice("near", begin - F.col("begin") + 1, F.col("diagonal") + F.col("length") + SHIFT - begin)
    every = F.expr("shiftleft(1L, length) - 1")

    def step(left: Column, word: Column) -> Column:
        same = left.bitwiseAND(F.coalesce(F.try_element_at("bits", word), F.lit(0).cast("long")))
        return (left + same).bitwiseOR(left - same).bitwiseAND(every)

    missing = F.bit_count(F.aggregate(there, every, step))
    named = F.size(F.array_except("names", there)) == 0
    return F.when(named, 1 - missing / F.col("length")).otherwise(0.0)


def _templates(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The hash of every run of words of each notice, with its place there."""
    given = [(text.split(), label, True) for text, label in phrases.items()] + [
        (text.split()[:_MOST], label, False) for text, label in notices.items()
    ]
    if short := [" ".join(words) for words, _, _ in given if len(words) < GRAM]:
        raise ValueError(f"notices of fewer than {GRAM} words: {short}")
    rows = []
    for k, (words, label, exact) in enumerate(given):
        plain, bits = words if exact else [w.lower() for w in words], {}
        names = [] if exact else [w.lower() for w in words if w.isupper()]
        for i, word in enumerate([] if exact else plain):
            bits[word] = bits.get(word, 0) | 1 << i
        rows += [
            (k, label, exact, len(words) - GRAM + 1, len(words), at, plain[at : at + GRAM], names, bits)
            for at in range(len(words) - GRAM + 1)
        ]
    schema = (
        "template int, label string, exact boolean, runs int, length int, at int, words array<string>, "
        "names array<string>, bits map<string, bigint>"
    )
    hashed = spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64(*[F.get("words", F.lit(k)) for k in range(GRAM)]))
    return hashed.drop("words")
