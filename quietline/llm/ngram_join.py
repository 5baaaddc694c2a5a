"""Jaccard self-join of documents over their word n-grams.

1. Texts with the same n-gram set are one row. A 64-bit hash of the set names it.
2. Each set is dealt by hash into parts, more of them than two linked sets can differ in. So linked rows
   have at least one whole part in common, and rows that merely share a few n-grams hardly ever do.
   Rows with an equal part are tied to the first of them, never to each other.
3. What is tied falls into small families of near copies. Each family's block of the sparse matrix of
   documents and n-grams is multiplied with its transpose, which gives every overlap, and only a spanning
   forest of the links comes back, never the pairs.
4. In a large family every row is first multiplied with one row of it, the pivot. Rows that link with
   the pivot need no links among each other. Only the others go on, in sub-blocks of bounded size; and
   since one minus the overlap's share of the union is a metric, rows far from the pivot can't link
   with rows near it.

The links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quietline.llm.components import connected_components
from quietline.llm.shingles import mix, shingle_sets

#: N-grams taken as frequent: seen this often in all, and in one block of documents.
FREQUENT, FREQUENT_LOCAL = 16, 2
#: Size of the table of frequent n-grams that every task gets.
FREQUENT_MAX = 1 << 17
#: How often a set is dealt anew when too few of its parts hold several n-grams.
DEALS = 8
#: Most documents and n-grams in a sub-block of a family.
BLOCK_DOCS, BLOCK_NGRAMS = 512, 1_000_000
#: Bits that mark the documents whose texts are needed again.
ID_MARKS = 1 << 24

_COUNT_TOKENS = 4_000_000


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """Groups of documents linked by near-equal sets of word ``width``-grams.

    Two documents link when their sets' intersection is at least ``percent`` hundredths of the
    union. Returns one row per row of ``docs``: the id, ``n_shingles`` (set size) and
    ``component_id``, the least id reachable over links.

    A text shorter than ``width`` words has its whole word sequence as the one n-gram. Null texts
    and texts without words have none and link with nothing. Repeated rows are copies like any
    others. A row without an id gets the component of its text, or null when no row with an id has
    that text. Ids are whole numbers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = docs.mapInArrow(lambda batches: _scan(batches, width), "id long, n long, row long, ngram long, seen long").checkpoint()
    rows = scanned.where("seen IS NULL").select("id", "n", "row")
    classes = (
        rows.where("row IS NOT NULL").groupBy("row").agg(F.min("id").alias("id"), F.count("id").alias("copies"), F.min("n").alias("n"))
        .where("id IS NOT NULL")
    )
    families = connected_components(_candidates(docs, _frequent(scanned), width, percent))
    links = _family_links(docs, families, classes, width, percent)
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    named = classes.join(roots, classes["row"] == roots["node"], "left").select("row", "id", F.coalesce("root", "row").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component"))
    return rows.join(named.join(least, "root").select("row", "component"), "row", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _row_name(ngrams: np.ndarray) -> int:
    """A signed 64-bit hash of a set of n-grams."""
    total = np.bitwise_xor.reduce(mix(ngrams), keepdims=True) + mix(ngrams * np.uint64(3)).sum(keepdims=True)
    return int(mix(total + np.uint64(len(ngrams))).view(np.int64)[0])


def _scan(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size and row name, and the n-grams that several rows of a block share."""
    block: dict[int, np.ndarray] = {}
    held = 0
    for batch in batches:
        sizes, names = [], []
        for ngrams in shingle_sets(batch["text"], width):
            sizes.append(len(ngrams))
            names.append(_row_name(ngrams) if len(ngrams) else None)
            if names[-1] is not None and names[-1] not in block:
                block[names[-1]] = ngrams
                held += len(ngrams)
            if held > _COUNT_TOKENS:
                yield _shared(block)
                block, held = {}, 0
        nothing = pa.nulls(len(sizes), pa.int64())
        yield _batch(id=batch["id"], n=pa.array(sizes, pa.int64()), row=pa.array(names, pa.int64()), ngram=nothing, seen=nothing)
    if block:
        yield _shared(block)


def _shared(block: dict[int, np.ndarray]) -> pa.RecordBatch:
    """N-grams of several rows, and how many rows have them."""
    ngrams, counts = np.unique(np.concatenate(list(block.values())), return_counts=True)
    keep = counts >= FREQUENT_LOCAL
    nothing = pa.nulls(int(keep.sum()), pa.int64())
    return _batch(id=nothing, n=nothing, row=nothing, ngram=ngrams[keep].view(np.int64), seen=counts[keep].astype(np.int64))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()], list(columns))


def _frequent(scanned: DataFrame) -> np.ndarray:
    """The most frequent n-grams in ascending order.

    At most ``FREQUENT_MAX`` of them, so that every task can hold them; they only steer which parts are compared.
    """
    found = (
        scanned.where("seen IS NOT NULL").groupBy("ngram").agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= FREQUENT).orderBy(F.desc("seen"), "ngram").limit(FREQUENT_MAX).toArrow()
    )
    return np.sort(np.asarray(found["ngram"]).view(np.uint64))


def _candidates(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """Ties (a, b) that connect all rows with an equal part, at most one for each part of a row."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    parts = docs.select("text").mapInArrow(lambda batches: _row_parts(batches, shared.value, width, percent), "part long, row long")
    first = F.min("row").over(Window.partitionBy("part"))
    return parts.select(F.col("row").alias("a"), first.alias("b")).where("a <> b")


def _row_parts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The hashed parts of each row, once for each row and task."""
    seen: set[int] = set()
    for batch in batches:
        parts, names = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for ngrams in shingle_sets(batch["text"], width):
            if len(ngrams) and (name := _row_name(ngrams)) not in seen:
                seen.add(name)
                for found in set_parts(ngrams, frequent, percent):
                    parts.append(found)
                    names.append(np.full(len(found), name))
        yield _batch(part=np.concatenate(parts).view(np.int64), row=np.concatenate(names))


def set_parts(ngrams: np.ndarray, frequent: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Hashes of parts of a sorted set, of which any two different sets that link have one in common.

    Both sets of a pair are dealt into as many parts as the size of the larger one asks for, rounded up to
    a power of two. Of linked sets with ``m`` and ``n`` members at most ``differ`` members are not shared,
    so at most as many parts differ, and ``differ + 1`` parts of each are enough to see an equal one, taken
    in an order that depends on the parts alone. Those with the most rare n-grams come first, and parts of a
    single n-gram don't count, since common phrases would tie unrelated texts. A set with too few parts is
    dealt again; if that never helps, its first n-grams stand for themselves. Both sets of a pair take the
    same deals up to the first one that is good for either.
    """
    rare = np.ones(len(ngrams), np.int64)
    if len(frequent):
        rare[frequent[np.minimum(np.searchsorted(frequent, ngrams), len(frequent) - 1)] == ngrams] = 0
    n = len(ngrams)
    largest = 100 * n // percent
    for level in range(n.bit_length(), largest.bit_length() + 1):
        differ = (n + min(largest, (1 << level) - 1)) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        count = np.uint64(2 + (4 * (100 - percent) << level) // (3 * percent))
        for deal in range(DEALS):
            label = np.uint64(level * (DEALS + 1) + deal)
            dealt = mix(ngrams + label)
            order = np.argsort(dealt)
            dealt = dealt[order]
            part = (dealt >> np.uint64(32)) * count >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sizes = np.diff(np.append(starts, n))
            several = np.count_nonzero(sizes > 1)
            hashes = np.add.reduceat(mix(dealt), starts)
            order = np.lexsort((hashes, -sizes, -np.add.reduceat(rare[order], starts), sizes < 2))
            yield mix(hashes[order[: min(several, differ + 1)]] + label)
            if several > differ:
                break
        else:
            yield mix(ngrams[: n - (percent * n + 99) // 100 + 1] + np.uint64(level * (DEALS + 1) + DEALS))


def marked_documents(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents with an id of ``members``, and a few others whose ids share a mark with one.

    Most texts have no near copy. They are left out before a join on the id would shuffle and sort them all.
    The marks take the same small space whatever the number of documents.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_MARKS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    marks = members.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits"))
    return docs.join(F.broadcast(marks), (F.shiftright(slot, 6) == F.col("place")) & (F.getbit("bits", slot % 64) == 1), "left_semi")


def _parts(rows, n):
    """Into how many parts of bounded size to cut so many rows with so many n-grams."""
    return F.ceil(F.greatest(rows / BLOCK_DOCS, F.coalesce(n, F.lit(0)) / BLOCK_NGRAMS)).cast("int")


def _family_links(docs: DataFrame, families: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (node, peer) that connect the same rows as all links within the families do."""
    families = families.union(families.select(F.col("root").alias("node"), "root").distinct())
    members = families.join(classes, families["node"] == classes["row"]).drop("node")
    sizes = members.groupBy("root").agg(_parts(F.count("*"), F.sum("n")).alias("parts"), F.max(F.struct("copies", "row", "id", "n")).alias("pivot"))
    members = members.join(sizes, "root").select("root", "row", "id", "n", "parts").checkpoint()
    docs = marked_documents(docs, members)
    slices = members.where("parts > 1").withColumn("slice", F.pmod("row", "parts").cast("int"))
    pivots = sizes.where("parts > 1").select(
        "root", "pivot.row", "pivot.id", "pivot.n", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("slice")
    )
    near = (
        docs.join(slices.withColumn("pivot", F.lit(False)).union(pivots.withColumn("pivot", F.lit(True))), "id")
        .groupBy("root", "slice").applyInArrow(
            lambda table: _near_pivot(table, width, percent), "root long, row long, id long, n long, peer long, near int"
        ).checkpoint()
    )
    count = lambda which: _parts(F.count_if(which), F.sum(F.when(which, F.col("n"))))
    left = near.groupBy("root").agg(
        count(F.col("near") < 2).alias("others"), count(F.col("near") == 1).alias("middle"), count(F.col("near") == 2).alias("linked")
    )
    near = near.join(left, "root")
    others, middle, linked = (F.pmod("row", F.greatest(k, F.lit(1))).cast("int") for k in ("others", "middle", "linked"))
    every = lambda k, start=F.lit(0): F.explode(F.sequence(start, start + F.col(k) - 1))
    blocks = [
        members.where("parts = 1").select("root", "id", "row", F.lit(0).alias("kind"), F.lit(0).alias("part"), F.lit(0).alias("other")),
        near.where("near < 2").select("root", "id", "row", F.lit(1), others, every("others")),
        # Rows at a middle distance against those that link with the pivot, whose parts count on from theirs.
        near.where("near = 1 AND linked > 0").select("root", "id", "row", F.lit(2), middle, every("linked", F.col("middle"))),
        near.where("near = 2 AND middle > 0").select("root", "id", "row", F.lit(2), F.col("middle") + linked, every("middle")),
    ]
    dealt = blocks[0].union(blocks[1]).union(blocks[2]).union(blocks[3])
    dealt = docs.join(dealt, "id").select("root", "kind", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "row", "text")
    found = dealt.groupBy("root", "kind", "low", "high").applyInArrow(lambda table: _multiply_block(table, width, percent), "node long, peer long")
    return found.union(near.where("near = 2").select("row", "peer")).where("node <> peer")


def _sets(table: pa.Table, width: int) -> dict[int, tuple[np.ndarray, int]]:
    """The n-gram set of each row of ``table``, by name, and where in the table it stands. Other texts of the same id are passed over."""
    found: dict[int, tuple[np.ndarray, int]] = {}
    at = 0
    for chunk in table.to_batches():
        for ngrams, row in zip(shingle_sets(chunk["text"], width), chunk["row"].to_pylist(), strict=True):
            if row not in found and len(ngrams) and _row_name(ngrams) == row:
                found[row] = ngrams, at
            at += 1
    return found


def _near_pivot(table: pa.Table, width: int, percent: int) -> pa.Table:
    """How close each row is to the pivot: 2 if they link, 1 if it may link with a row that does, else 0."""
    sets = _sets(table, width)
    pivot = table.filter(table["pivot"])["row"][0].as_py()
    centre = sets[pivot][0]
    near = []
    for ngrams, _ in sets.values():
        overlap = int((centre[np.minimum(np.searchsorted(centre, ngrams), len(centre) - 1)] == ngrams).sum())
        union = len(centre) + len(ngrams) - overlap
        near.append(2 if 100 * overlap >= percent * union else int(100 * overlap >= (2 * percent - 100) * union))
    at = pa.array([k for _, k in sets.values()], pa.int64())
    rows = table.select(["root", "row", "id", "n"]).take(at)
    kept = rows.append_column("peer", pa.array([pivot] * len(at), pa.int64())).append_column("near", pa.array(near, pa.int32()))
    # The pivot itself stands in every slice and is returned by its own.
    return kept.filter(pa.compute.or_(pa.compute.not_equal(kept["row"], pivot), pa.scalar(_own_slice(table, pivot))))


def _own_slice(table: pa.Table, pivot: int) -> bool:
    return bool(pa.compute.any(pa.compute.and_(pa.compute.equal(table["row"], pivot), pa.compute.invert(table["pivot"]))).as_py())


def _multiply_block(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the two parts of a sub-block, or within it when both are the same: each row and the least row it reaches."""
    found = _sets(table, width)
    names = np.array(sorted(found), np.int64)
    sets = [found[i][0] for i in names.tolist()]
    parts = np.asarray(table["part"])[[found[i][1] for i in names.tolist()]] if found else np.empty(0, int)
    m, sizes = len(sets), np.array([len(x) for x in sets], np.int64)
    within = table["low"][0].as_py() == table["high"][0].as_py()
    tokens = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(m), sizes)
    order = np.argsort(tokens, kind="stable")
    column = np.empty(len(tokens), np.int64)
    column[order] = np.cumsum(np.concatenate(([0], tokens[order][1:] != tokens[order][:-1])))[: len(tokens)]
    starts = np.searchsorted(column[order], np.arange(column.max(initial=-1) + 2))
    rows, root = owner[order], np.arange(m)
    ends = np.cumsum(sizes)
    for i in range(m):
        mine = column[ends[i] - sizes[i] : ends[i]]
        mine = mine[starts[mine + 1] - starts[mine] > 1]
        if not len(mine):
            continue
        length = starts[mine + 1] - starts[mine]
        at = np.repeat(starts[mine] - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(length.sum())
        overlap = np.bincount(rows[at], minlength=m)
        linked = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        linked[i] = False
        if not within:
            linked &= parts != parts[i]
        linked = np.flatnonzero(linked)
        if len(linked):
            old = np.unique(root[np.append(linked, i)])
            root[np.isin(root, old)] = old[0]
    return pa.table({"node": names, "peer": names[root] if m else names})
