"""Hashes of words and word shingles, computed for whole Arrow batches at once.

A word is a run of bytes other than ASCII white space, with A-Z lowered. Hashes are 64-bit
and the same on every machine, so they can be joined across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUE = _byte_values()
_IS_SPACE = np.isin(np.arange(256), SPACES)


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts ``data[offsets[i]:offsets[i + 1]]`` begin and end."""
    n = len(data)
    solid = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid & (cut[:n] | ~np.concatenate(([False], solid[:-1]))[:n]))
    ends = np.flatnonzero(solid & (cut[1:] | ~np.concatenate((solid[1:], [False]))[:n])) + 1
    return starts, ends


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Hash of each ``data[start:end]``; ``values`` has a number for every byte, here with A-Z lowered."""
    n = len(data)
    if n == 0:
        return np.zeros(len(starts), np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, n), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and where each text's words begin (one more entry than texts)."""
    starts, ends = word_places(data, offsets)
    return range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text of fewer than ``width`` words has one shingle, its whole word sequence; a null text
    or one without words has none.
    """
    for data, offsets in text_chunks(texts):
        words, bounds = word_hashes(data, offsets)
        rolled = roll(words, width)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            count = end - begin
            if count >= width:
                found = np.sort(rolled[begin : end - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif count:
                yield roll(words[begin:end], count) + np.uint64(count)
            else:
                yield np.empty(0, np.uint64)


def roll(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def text_chunks(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of runs of texts, each run at most ``size`` bytes or one text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
