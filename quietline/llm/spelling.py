"""Groups of spelling variants: words one insertion, deletion or replacement apart, by variable-length grams.

One edit touches a short stretch of a word and leaves the text on both sides as it was. So a word is
decomposed into grams, each made of what an edit in one stretch can't affect: a head, a gap of about
a third of the word, and a tail. Two near words share the gram of the stretch that holds the edit,
which merges the lists of its head and its tail into one.

The gram dictionary counts how many words each gram has. Grams of a single word are pruned. Grams of
very many words are replaced by longer ones whose gap is a single character, so no list grows with
the vocabulary: what fits into the gap is limited by the alphabet. Near words have the same grams and
hence the same counts, so they take the same choice. The pairs left are verified by edit distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stretches per word at first, and the most words that their grams may have.
STRETCHES, LONG_LIST = 3, 32


def letter_runs(text: Column | str) -> Column:
    """The maximal runs of Latin letters of a text (A-Z, a-z and U+00C0 to U+00FF), with A-Z lowered.

    A null text gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The accepted form of every frequent word of ``words``, which has one row per occurrence.

    Words count from ``least_length`` code points and ``least_count`` occurrences on; null is no word.
    A word's ``form`` is its most frequent near word (the smallest in code-point order if several
    are), provided that it occurs at least ``ratio`` times as often; ``root`` follows forms to the
    last. ``least_length`` must be 3 or more and ``ratio`` above 1, so that forms never lead in a circle.

    Returns ``word``, ``form`` (or null), ``root``, ``n``, ``n_near`` and ``form_n``; an empty table
    gives an empty result.
    """
    if least_length < STRETCHES or ratio <= 1:
        raise ValueError("least_length must be 3 or more and ratio above 1")
    word = F.col(word_col)
    vocabulary = (
        words.where(F.char_length(word) >= least_length).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count).checkpoint()
    )
    pairs = near_pairs(vocabulary, least_length)
    both = pairs.union(pairs.select("peer", "peer_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("peer_n")).alias("less"), "peer")).alias("best"))
    joined = vocabulary.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    chosen = F.col("form_n") >= ratio * F.col("n")
    forms = joined.select(
        "word", F.when(chosen, F.col("best.peer")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_pairs(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """Each pair of distinct words of ``vocabulary`` (``word``, ``n``) one edit apart, once, the smaller one of a length first."""
    length = F.char_length("word")
    # A pair is looked for among grams of its shorter word's length, so a word takes part with two lengths.
    cut = lambda k: F.floor(k * F.col("length") / STRETCHES).cast("int")
    grams = (
        vocabulary.select("word", "n", length.alias("own"), F.explode(F.array(length - 1, length)).alias("length"))
        .where(F.col("length") >= least_length)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(STRETCHES - 1))).alias("k"))
        .select("word", "n", "own", "length", cut(F.col("k")).alias("start"), cut(F.col("k") + 1).alias("end"))
        .withColumn("gram", _gram(F.col("start"), F.col("end")))
    )
    dictionary = grams.groupBy("gram").agg(F.count("*").alias("words")).where("words > 1")
    counted = grams.join(dictionary, "gram")
    single = counted.where(F.col("words") > LONG_LIST).select(
        "word", "n", "own", "length", F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("start")
    )
    entries = counted.where(F.col("words") <= LONG_LIST).select("gram", "word", "n", "own", "length").union(
        single.select(_gram(F.col("start"), F.col("start") + 1), "word", "n", "own", "length")
    )
    other = entries.select("gram", F.col("word").alias("peer"), F.col("n").alias("peer_n"), F.col("own").alias("peer_own"))
    met = entries.where("own = length").join(other, "gram").where("peer_own > own OR (peer_own = own AND peer > word)")
    return met.where(F.levenshtein("word", "peer", 1) == 1).select("word", "n", "peer", "peer_n").distinct()


def _gram(start: Column, end: Column) -> Column:
    """Name of what is left of a word of about ``length`` characters when those from ``start`` to ``end`` are open."""
    tail = F.col("length") - end
    return F.xxhash64("length", start, end, F.left("word", start), F.when(tail > 0, F.right("word", tail)).otherwise(""))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``root`` from each word ends. Each round doubles the steps taken."""
    forms = forms.checkpoint()
    while True:
        following = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = forms.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = longer.checkpoint()
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        forms = longer.select("word", "root")
