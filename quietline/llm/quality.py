"""Quality of texts by a convolutional network over their bytes.

Filters slide over the bytes of overlapping chunks that cover the whole text. Each filter's largest
response in a chunk is kept; the largest and the mean over all chunks give one probability. A word
that repeats the word before it reads as a byte of its own, so that repetition can be seen locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietline.llm.labelled import fit_on_sample, labelled_sample
from quietline.llm.shingles import range_hashes, text_chunks, word_places

#: Labelled texts that a fit takes at most.
SAMPLE = 4_000
WIDTH, FILTERS = 6, 12
#: Bytes from the start of one chunk to the next; a chunk also has the next WIDTH - 1 bytes.
CHUNK = 256
_REPEATED = 1
EPOCHS, BATCH, RATE = 4, 32, 0.02


def _bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts' bytes, with those of repeated words replaced."""
    starts, ends = word_places(data, offsets)
    words = range_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right")
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    mark = np.zeros(len(data) + 1, np.int8)
    np.add.at(mark, starts[again], 1)
    np.add.at(mark, ends[again], -1)
    return np.where(np.cumsum(mark[:-1]) > 0, np.uint8(_REPEATED), data)


def _chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's chunks begin, and the first chunk of each text; an empty text has one."""
    count = np.maximum(1, -(-np.diff(offsets) // CHUNK))
    first = np.concatenate(([0], np.cumsum(count)))
    return np.repeat(offsets[:-1], count) + (np.arange(first[-1]) - np.repeat(first[:-1], count)) * CHUNK, first


def _responses(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each chunk, and its place. Bytes past a text's end read as 0."""
    place = starts[:, None] + np.arange(CHUNK)
    padded = np.append(data, np.zeros(CHUNK + WIDTH, np.uint8))
    total = np.zeros((*place.shape, tables.shape[2]), np.float32)
    for k in range(WIDTH):
        at = place + k
        total += tables[k][np.where(at < ends[:, None], padded[np.minimum(at, len(padded) - 1)], 0)]
    best = total.argmax(axis=1)
    return np.take_along_axis(total, best[:, None], 1)[:, 0], np.take_along_axis(place, best, 1)


def _pool(top: np.ndarray, first: np.ndarray) -> np.ndarray:
    top = np.maximum(top, 0)
    return np.concatenate((np.maximum.reduceat(top, first[:-1]), np.add.reduceat(top, first[:-1]) / np.diff(first)[:, None]), 1)


def fit_network(texts: list[str], labels: list[int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn the filters (a value for each place, byte and filter), the output weights and the bias. Without texts all scores are 0.5."""
    if not texts:
        return np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS), 0.0
    draw = np.random.default_rng(11)
    tables = draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    out, bias = draw.normal(0, 0.3, 2 * FILTERS), np.array([1.0])
    params = [tables, out, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    labels, step = np.asarray(labels, float), 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            raw = [texts[i].encode() for i in rows]
            data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
            data = _bytes(data, offsets)
            starts, first = _chunks(offsets)
            ends = np.repeat(offsets[1:], np.diff(first))
            top, place = _responses(data, starts, ends, tables)
            pooled = _pool(top, first)
            slope = (1 / (1 + np.exp(-np.clip(pooled @ out + bias, -30, 30))) - labels[rows]) / len(rows)
            back = slope[:, None] * out
            count = np.diff(first)
            grad = np.repeat(back[:, FILTERS:] / count[:, None], count, 0)
            largest = np.repeat(pooled[:, :FILTERS], count, 0) == top
            grad = (grad + np.repeat(back[:, :FILTERS], count, 0) * largest) * (top > 0)
            moved = np.zeros_like(tables)
            padded = np.append(data, np.zeros(CHUNK + WIDTH, np.uint8))
            for k in range(WIDTH):
                byte = np.where(place + k < ends[:, None], padded[np.minimum(place + k, len(padded) - 1)], 0)
                np.add.at(moved[k], (byte, np.arange(FILTERS)), grad)
            step += 1
            for p, g, (m, v) in zip(params, (moved, slope @ pooled, slope.sum(keepdims=True)), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tables, out, float(bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality"):
    """Fit on at most ``SAMPLE`` labelled documents; the result goes to :func:`quality_score`."""
    model = fit_on_sample(labelled_sample(docs, labels, label_col, SAMPLE), fit_network)
    return docs.sparkSession.sparkContext.broadcast(model)


def quality_score(text: Column | str, model) -> Column:
    """How likely each text is of good quality, from 0 to 1. All of the text counts; null is empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, out, bias = model.value
        for texts in batches:
            totals = []
            for data, offsets in text_chunks(texts):
                data = _bytes(data, offsets)
                starts, first = _chunks(offsets)
                ends = np.repeat(offsets[1:], np.diff(first))
                top = [_responses(data, starts[i : i + 512], ends[i : i + 512], tables)[0] for i in range(0, len(starts), 512)]
                totals.append(_pool(np.concatenate(top), first) @ out + bias)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *totals]), -30, 30))))

    return score(text)
