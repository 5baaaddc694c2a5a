"""Removal of long word sequences that occur more than once, found by recompression.

Each text is a sequence of words. Every round names runs of equal symbols, then pairs: a hash puts each
symbol on the left or the right side, and a left one followed by a right one becomes one symbol. Names
are hashes of what they stand for, so all tasks give the same run or pair the same name. After a few
rounds two equal passages consist of the same symbols but for a few at their ends.

1. Every window of ``width`` words picks one symbol in it whose parse depends on nothing outside the
   window. Equal windows therefore pick the same symbol.
2. Consecutive windows with the same pick are a stretch. Stretches of one symbol that agree in all their
   words repeat as a whole. Where a symbol has stretches of several kinds, single windows may be equal.
3. Only there, the windows of one stretch of each kind are compared one by one.

Texts are only sent around if they hold a symbol that occurs twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietline.llm.shingles import mix, range_hashes, text_chunks, word_places
from quietline.sources.writers import new_run_dir

#: Rounds of naming; symbols then stand for about six words.
ROUNDS = 6
#: Words next to a symbol that are added to its name, since six words can be equal by chance.
CONTEXT = 8
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35, shape: Callable[[Column], Column] = lambda kept: kept
) -> DataFrame:
    """Each document without the words that a repeated window of ``width`` words covers.

    A window repeats when the same words in the same order also start anywhere else, be it in the same
    document. Words are runs of anything but ASCII white space and are compared unchanged. All windows
    are judged on the input. Null texts count as empty. A repeated row is a document of its own, so both
    rows lose the windows they share. Ids are whole numbers or null.

    Returns the id, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space;
    ``shape`` turns these into what is wanted of them, such as a digest, before the last shuffle. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("name", F.xxhash64("id", "text"))
    long_enough = docs.where(F.length("text") >= 2 * width - 1)
    stretches = long_enough.mapInArrow(
        lambda batches: _stretches(batches, width), "id long, name long, symbol long, content long, start int, windows int"
    )
    stretches = stored(stretches, "stretches")
    # Equal windows in a row are one stretch, named by the window itself; each of them counts.
    places = F.sum(F.when(F.col("symbol") == F.col("content"), F.col("windows")).otherwise(1))
    # Spark can split a very common symbol in a join whose sides are both read as they are, so what is counted is stored first.
    twice = stored(stretches.groupBy("symbol").agg(places.alias("places")).where("places > 1").select("symbol"), "shared_symbols")
    shared = stored(stretches.join(twice, "symbol", "left_semi"), "shared_stretches")
    kinds = shared.groupBy("symbol", "content").agg(places.alias("same"), F.min("name").alias("sample"))
    mixed = kinds.groupBy("symbol").agg((F.count("*") > 1).alias("mixed"))
    kinds = stored(kinds.join(mixed, "symbol").select("symbol", "content", "sample", (F.col("same") > 1).alias("whole"), "mixed"), "stretch_kinds")
    places = shared.join(kinds, ["symbol", "content"]).withColumn("compare", F.col("mixed") & (F.col("name") == F.col("sample")))
    places = places.where("whole OR compare").groupBy("id", "name").agg(F.collect_set(F.struct("start", "windows", "whole", "compare", "symbol")).alias("places"))
    suspects = stored(_with(long_enough, places, "inner"), "suspects")

    windows = suspects.where(F.exists("places", lambda p: p["compare"])).mapInArrow(
        lambda batches: _windows(batches, width), "id long, name long, symbol long, content long, start int, whole boolean"
    )
    equal = windows.groupBy("symbol", "content").agg(F.count("*").alias("times")).where("times > 1")
    single = windows.where("NOT whole").join(equal, ["symbol", "content"]).groupBy("id", "name").agg(F.collect_set("start").alias("starts"))
    whole = F.filter("places", lambda p: p["whole"]).alias("places")
    trimmed = _with(suspects.select("id", "name", "text", whole), single, "left").where("size(places) > 0 OR starts IS NOT NULL").select(
        "id", "name", _words_kept(width)("text", "places.start", "places.windows", "starts").alias("left")
    )
    trimmed = trimmed.select("id", "name", F.col("left.n").alias("n_left"), shape(F.col("left.kept")).alias("kept_left")).dropDuplicates(["id", "name"])
    nothing = F.array().cast("array<int>")
    everything = docs.select("id", "name", _words_kept(width)("text", nothing, nothing, nothing).alias("all"))
    everything = everything.select("id", "name", F.col("all.n").alias("n_words"), shape(F.col("all.kept")).alias("kept_all"))
    return _with(everything, trimmed, "left").select(
        F.col("id").alias(id_col), "n_words", (F.col("n_words") - F.coalesce("n_left", "n_words")).alias("n_removed"),
        F.coalesce("kept_left", "kept_all").alias("kept"),
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, compressed, and safe from lost executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was found for the same id and text."""
    found = found.withColumnsRenamed({"id": "found_id", "name": "found_name"})
    return docs.join(found, (F.col("name") == F.col("found_name")) & F.col("id").eqNullSafe(F.col("found_id")), how).drop("found_id", "found_name")


def _word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts with a 0 before and after each text, and where the texts begin (one more entry than texts)."""
    for data, offsets in text_chunks(texts):
        starts, ends = word_places(data, offsets)
        begins = np.searchsorted(starts, offsets)
        yield np.insert(range_hashes(data, starts, ends, _BYTES), begins, 0), begins + np.arange(1, len(begins) + 1)


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for words, begins in _word_hashes(batch["text"]):
            first, count, symbol, alone = picks(words, width)
            doc = np.searchsorted(begins, first, "right") - 1
            content = np.where(alone, symbol, range_hashes(np.arange(len(words)), first, first + count + width - 1, words))
            rows = pa.array(doc + done)
            done += len(begins) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(rows), batch["name"].take(rows), pa.array(symbol.view(np.int64)), pa.array(content.view(np.int64)),
                    pa.array((first - begins[doc]).astype(np.int32)), pa.array(count.astype(np.int32)),
                ],
                ["id", "name", "symbol", "content", "start", "windows"],
            )


def picks(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that pick the same symbol: first window, number of windows, symbol, and whether they stand for themselves.

    ``words`` has a 0 before and after each text. A window picks the symbol with the smallest hash, of equal ones
    the leftmost. One without a symbol that it determines, such as 35 equal words, stands for itself.
    """
    windows = np.arange(max(0, len(words) - width + 1))
    ends = np.concatenate(([0], np.cumsum(words == 0)))
    windows = windows[ends[windows + width] == ends[windows]]
    symbol, begin, end, low, high = parse(words)
    rank = mix(symbol * _ODD)
    at = np.searchsorted(low, windows)
    pick = np.full(len(windows), -1)
    live = np.arange(len(windows))
    while len(live):
        live = live[at[live] < len(low)]
        live = live[high[at[live]] <= windows[live] + width]
        old = pick[live]
        better = live[(old < 0) | (rank[at[live]] < rank[old])]
        pick[better] = at[better]
        at[live] += 1
    # The words before the symbol join its name, or those after it where the window lacks words before.
    more = np.clip((width - (end - begin)) // 2, 0, CONTEXT)
    alone = pick < 0
    later = windows > (begin - more)[pick]
    name = 2 * pick.astype(np.uint64) + later
    name[alone] = range_hashes(np.arange(len(words)), windows[alone], windows[alone] + width, words)
    changes = (name[1:] != name[:-1]) | (alone[1:] != alone[:-1]) | (windows[1:] != windows[:-1] + 1)
    new = np.flatnonzero(np.concatenate(([True], changes))[: len(pick)])
    first, count, name, pick, later, alone = windows[new], np.diff(np.append(new, len(windows))), name[new], pick[new], later[new], alone[new]
    known = pick[~alone]
    before, after = np.where(later[~alone], 0, more[known]), np.where(later[~alone], more[known], 0)
    around = range_hashes(np.arange(len(words)), begin[known] - before, end[known] + after, words)
    name[~alone] = mix(around + symbol[known] * _ODD + later[~alone])
    return first, count, name, alone


def parse(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after all rounds, where each begins and ends, and the range of words that its parse depends on."""
    at = np.arange(len(words))
    symbol, begin, end, low, high = words, at, at + 1, at, at + 1
    border = words == 0
    for number in range(ROUNDS):
        # Runs. That a neighbour differs is seen from its first word, or else only from all it depends on.
        new = np.concatenate(([True], (symbol[1:] != symbol[:-1]) | border[1:]))[: len(symbol)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(symbol))[: len(first)] - 1
        after, before = np.minimum(last + 1, len(symbol) - 1), np.maximum(first - 1, 0)
        like_after = words[np.minimum(end[last], len(words) - 1)] == words[begin[first]]
        like_before = words[np.maximum(begin[first] - 1, 0)] == words[end[last] - 1]
        high = np.maximum(high[last], np.where(like_after, high[after], end[last] + 1))
        low = np.minimum(low[first], np.where(like_before, low[before], begin[first] - 1))
        size = (last - first + 1).astype(np.uint64)
        symbol = np.where(size > 1, mix(symbol[first] + size * _ODD), symbol[first])
        begin, end, border = begin[first], end[last], border[first]
        # Pairs. A symbol that stays alone depends on the neighbour it could have joined.
        side = (mix(symbol + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        left, right = side & ~border, ~side & ~border
        joins = np.append(left[:-1] & right[1:], False)[: len(symbol)]
        joined = np.concatenate(([False], joins[:-1]))[: len(symbol)]
        after, before = np.minimum(np.arange(len(symbol)) + 1, len(symbol) - 1), np.maximum(np.arange(len(symbol)) - 1, 0)
        high = np.where(left, np.maximum(high, high[after]), high)
        low = np.where(right, np.minimum(low, low[before]), low)
        end = np.where(joins, end[after], end)
        symbol = np.where(joins, mix(symbol * _ODD + symbol[after]), symbol)
        symbol, begin, end, low, high, border = (x[~joined] for x in (symbol, begin, end, low, high, border))
    return tuple(x[~border] for x in (symbol, begin, end, low, high))


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Every single window of the stretches to compare."""
    for batch in batches:
        places = batch["places"].to_pylist()
        done = 0
        for words, begins in _word_hashes(batch["text"]):
            chosen = [(doc, p) for doc in range(len(begins) - 1) for p in places[done + doc] if p["compare"]]
            doc, count = np.array([d for d, _ in chosen], int), np.array([p["windows"] for _, p in chosen], int)
            first = np.array([p["start"] for _, p in chosen], int)
            stretch = np.repeat(np.arange(len(chosen)), count)
            start = first[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
            at = start + begins[doc[stretch]]
            content = range_hashes(np.arange(len(words)), at, at + width, words)
            rows = pa.array(doc[stretch] + done)
            done += len(begins) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(rows), batch["name"].take(rows), pa.array(np.array([p["symbol"] for _, p in chosen], np.int64)[stretch]),
                    pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(np.array([p["whole"] for _, p in chosen], bool)[stretch]),
                ],
                ["id", "name", "symbol", "content", "start", "whole"],
            )


def _words_kept(width: int):
    """Column function of a text, stretches of repeated windows and single ones: the words that none of them covers."""

    @F.pandas_udf("n long, kept string")
    def kept(text: pd.Series, starts: pd.Series, windows: pd.Series, single: pd.Series) -> pd.DataFrame:
        rows = []
        for t, first, count, alone in zip(text, starts, windows, single, strict=True):
            words = t.encode().split()
            if len(first) or (alone is not None and len(alone)):
                keep = np.ones(len(words), bool)
                for a, n in zip(first, count, strict=True):
                    keep[a : a + n + width - 1] = False
                for a in () if alone is None else alone:
                    keep[a : a + width] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n", "kept"])

    return kept
