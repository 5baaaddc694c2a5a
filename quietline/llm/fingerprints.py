"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text is cut into paragraphs of a few words. A cut depends on the words around it alone, so an edit
moves no cut elsewhere. Each paragraph's digest is added to three cells of a small table. Subtracting
two versions' tables cancels what they share, and peeling cells that hold a single digest recovers what
differs. When peeling gets stuck, both tables are built again with four times the cells.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quietline.llm.shingles import mix, range_hashes, roll, word_places

#: Cells of a fingerprint, in three equal parts, and of the first try at a difference.
CELLS = 24
#: A paragraph begins where a run of RUN words has the smallest hash of SPAN runs in a row: about every
#: (SPAN + 1) / 2 words, and after SPAN words at the latest.
RUN, SPAN = 2, 5
_CHUNK_BYTES = 2_000_000
_RAW = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def compare_versions(text: Column | str, *others: Column | str) -> Column:
    """Fingerprints of versions of a text, and how like the first they are.

    Returns a struct: ``fingerprints`` (array<string>, the text's first), and for every other
    version ``likeness`` (shared part of all paragraphs, 0 to 1) and ``changed`` (how many digests
    differ). A paragraph counts as often as it occurs. Null is an empty text; two empty texts are alike. Equal texts have equal
    fingerprints.
    """

    @F.arrow_udf("fingerprints array<string>, likeness array<double>, changed array<int>")
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            columns = [c.fill_null("") for c in columns]
            size = np.cumsum(sum(pc.binary_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))
            names, like, changed, at = [], [], [], 0
            while at < len(size):
                to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _CHUNK_BYTES)))
                versions = [Paragraphs(c.slice(at, to - at)) for c in columns]
                tables = [v.table(CELLS) for v in versions]
                prints = [fingerprints(v, t) for v, t in zip(versions, tables, strict=True)]
                found = [differences(versions[0], v, tables[0].minus(t)) for v, t in zip(versions[1:], tables[1:], strict=True)]
                names += [list(x) for x in zip(*prints, strict=True)]
                like += np.stack([x[0] for x in found], 1).tolist() if found else [[]] * (to - at)
                changed += np.stack([x[1] for x in found], 1).tolist() if found else [[]] * (to - at)
                at = to
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.list_(pa.string())), pa.array(like, pa.list_(pa.float64())), pa.array(changed, pa.list_(pa.int32()))],
                ["fingerprints", "likeness", "changed"],
            )

    return compare(text, *others)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """``likeness`` and ``changed`` of two versions, from their stored fingerprints alone.

    Null if one of them is null or they differ by more than can be peeled; then :func:`compare_versions`
    finds it from the texts.
    """

    @F.arrow_udf("likeness double, changed int")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            known = pc.and_(*[c.is_valid() for c in columns]).to_numpy(zero_copy_only=False)
            (mine, old_table), (theirs, new_table) = (_read(c.filter(pa.array(known)).to_pylist()) for c in columns)
            table = old_table.minus(new_table)
            # Stored counts are kept to one byte, and so is their difference.
            table.count = table.count.astype(np.int8).astype(np.int64)
            _, owner, done = table.peel()
            changed = np.bincount(owner, minlength=len(mine))
            missing, values = np.ones(len(known), bool), np.zeros((2, len(known)))
            missing[known] = ~done
            values[:, known] = _likeness(mine + theirs, changed), changed
            yield pa.StructArray.from_arrays(
                [pa.array(values[0]), pa.array(values[1].astype(np.int32))], ["likeness", "changed"], mask=pa.array(missing)
            )

    return compare(old, new)


def _read(prints: list[str]) -> tuple[np.ndarray, Sketches]:
    """Number of paragraphs and cells of stored fingerprints."""
    kind = np.dtype([("whole", "<u8"), ("size", "<u4"), ("count", "u1", CELLS), ("sum", "<u8", CELLS), ("check", "<u4", CELLS)])
    rows, table = np.frombuffer(b"".join(map(base64.b64decode, prints)), kind), Sketches(0, CELLS)
    table.count, table.sum, table.check = (rows[name].ravel() for name in ("count", "sum", "check"))
    return rows["size"].astype(np.int64), table


class Paragraphs:
    """Digests of the texts' paragraphs and the text each is in; the same paragraph has a new digest each time it occurs."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        starts, ends = word_places(data, offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        cut = _cuts(range_hashes(data, starts, ends), owner)
        starts, owner = starts[cut], owner[cut]
        last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
        ends = np.where(last, offsets[owner + 1], np.append(starts[1:], 0)[: len(owner)])
        hashes = range_hashes(data, np.append(offsets[:-1], starts), np.append(offsets[1:], ends), _RAW)
        self.whole, digests = np.split(hashes, [len(texts)])
        order = np.lexsort((digests, owner))
        digests, self.owner = digests[order], owner[order]
        new = np.ones(len(digests), bool)
        new[1:] = (digests[1:] != digests[:-1]) | (self.owner[1:] != self.owner[:-1])
        place = np.arange(len(digests))
        earlier = place - np.maximum.accumulate(np.where(new, place, 0))
        self.digests = mix(digests + mix(earlier.astype(np.uint64)))
        self.count = np.bincount(self.owner, minlength=len(texts))

    def table(self, cells: int) -> Sketches:
        table = Sketches(len(self.count), cells)
        table.add(self.digests, self.owner, 1)
        return table


def _cuts(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words begin a paragraph. Gaps between the texts keep one from changing the cuts of another."""
    if not len(words):
        return np.empty(0, bool)
    at = np.arange(len(words)) + (owner + 1) * SPAN
    spaced = np.zeros(at[-1] + SPAN + RUN, np.uint64)
    spaced[at] = words
    runs = np.full(len(spaced), np.iinfo(np.uint64).max)
    runs[at] = roll(spaced, RUN)[at]
    mine, reach = runs[at], np.ones(len(at), np.int8)
    # Of equal runs the last one counts, so that repeated lines are cut too.
    for side, smaller in ((-1, np.greater_equal), (1, np.greater)):
        still = np.ones(len(at), bool)
        for k in range(1, SPAN):
            still &= smaller(runs[at + side * k], mine)
            reach += still
    cut = reach >= SPAN
    cut[0] = True
    cut[1:] |= owner[1:] != owner[:-1]
    return cut


class Sketches:
    """One table of cells for each text: how many digests a cell holds, their sum and the sum of their checks."""

    def __init__(self, texts: int, cells: int):
        self.part, self.cells = cells // 3, cells
        self.count = np.zeros(texts * cells, np.int64)
        self.sum, self.check = np.zeros(texts * cells, np.uint64), np.zeros(texts * cells, np.uint32)

    def minus(self, other: Sketches) -> Sketches:
        left = Sketches(0, self.cells)
        left.count, left.sum, left.check = self.count - other.count, self.sum - other.sum, self.check - other.check
        return left

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        factor = sign.astype(np.uint64)
        for k in range(3):
            place = mix(digests + np.uint64(k + 1)) % np.uint64(self.part)
            at = owner * self.cells + k * self.part + place.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.sum, at, digests * factor)
            np.add.at(self.check, at, _check(digests) * factor.astype(np.uint32))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests recovered, the text of each, and which texts' tables came out empty."""
        found, owners = [], []
        for _ in range(self.cells):
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digests = self.sum[at] * sign.astype(np.uint64)
            pure = self.check[at] * sign.astype(np.uint32) == _check(digests)
            if not pure.any():
                break
            at, digests, sign = at[pure] // self.cells, digests[pure], sign[pure]
            order = np.lexsort((digests, at))
            at, digests, sign = at[order], digests[order], sign[order]
            new = np.concatenate(([True], (digests[1:] != digests[:-1]) | (at[1:] != at[:-1])))
            found.append(digests[new]), owners.append(at[new])
            self.add(digests[new], at[new], -sign[new])
        empty = ~((self.count != 0) | (self.sum != 0)).reshape(-1, self.cells).any(axis=1)
        return np.concatenate([np.empty(0, np.uint64), *found]), np.concatenate([np.empty(0, np.int64), *owners]), empty


def _check(digests: np.ndarray) -> np.ndarray:
    return (mix(digests ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: Paragraphs, table: Sketches) -> list[str]:
    """Each text's hash, number of paragraphs and cells, as a string."""
    n = len(texts.count)
    cells = np.concatenate(
        [
            texts.whole.reshape(n, 1).view(np.uint8), texts.count.astype(np.uint32).reshape(n, 1).view(np.uint8),
            table.count.astype(np.uint8).reshape(n, -1), table.sum.reshape(n, -1).view(np.uint8),
            table.check.reshape(n, -1).view(np.uint8),
        ],
        axis=1,
    )
    return [base64.b64encode(row.tobytes()).decode() for row in cells]


def differences(old: Paragraphs, new: Paragraphs, table: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """Likeness and number of differing digests of each pair of texts; ``table`` is what their fingerprints differ by."""
    n = len(old.count)
    changed, todo = np.zeros(n, np.int64), np.arange(n)
    while True:
        _, owner, done = table.peel()
        changed[todo[done]] = np.bincount(owner, minlength=len(todo))[done]
        todo = todo[~done]
        if not len(todo):
            return _likeness(old.count + new.count, changed), changed
        place = np.full(n, -1)
        place[todo] = np.arange(len(todo))
        table = Sketches(len(todo), table.cells * 4)
        for texts, sign in ((old, 1), (new, -1)):
            here = place[texts.owner] >= 0
            table.add(texts.digests[here], place[texts.owner[here]], sign)


def _likeness(total: np.ndarray, changed: np.ndarray) -> np.ndarray:
    return np.where(total > 0, (total - changed) / np.maximum(1, total + changed), 1.0)
