"""Toxicity of texts: logistic regression over hashed word n-grams and skip-grams.

It is fitted by FTRL-proximal steps. Every weight has its own learning rate, and the L1 term keeps
all weights at zero but those of telling words, so the model is small enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietline.llm.labelled import fit_on_sample, labelled_sample
from quietline.llm.shingles import mix, text_chunks, word_hashes

#: Labelled texts that a fit takes at most.
SAMPLE = 12_000
BITS = 20
ALPHA, BETA, L1, EPOCHS = 1.0, 1.0, 16.0, 4
#: Toxic texts are rare, so each counts this often in a fit.
TOXIC_WEIGHT = 3.0
#: Every so many labelled texts, one is kept out of the fit to place the bias: so that CUT parts toxic texts
#: from others, where a share of other texts above it counts ALARM_WEIGHT times as much as one of toxic texts below.
KEPT_OUT, CUT, ALARM_WEIGHT = 5, 0.7, 8.0


def _features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, pairs and pairs over one word between, and the text each is in."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, owners = [words], [owner]
    for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x9FB21C651E98DF25)):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(words[:-gap][same] * np.uint64(salt) + words[gap:][same]))
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def fit_ftrl(texts: list[str], labels: list[int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Indices and values of the weights that are not zero, and the bias. Without texts all scores are 0.5."""
    if not texts:
        return np.empty(0, np.int64), np.empty(0), 0.0
    everything, said = _rows(texts), np.asarray(labels)
    out = np.arange(len(texts)) % KEPT_OUT == 0
    index, values, bias = _ftrl([r for r, o in zip(everything, out, strict=True) if not o], said[~out].tolist())
    dense = np.zeros(1 << BITS)
    dense[index] = values
    sums = np.array([dense[r].sum() for r, o in zip(everything, out, strict=True) if o])
    return index, values, _placed_bias(sums, said[out], bias)


def _placed_bias(sums: np.ndarray, labels: np.ndarray, bias: float) -> float:
    """The bias that puts the best border between texts kept out of the fit at ``CUT``; ``bias`` if one kind is missing."""
    toxic, other = np.sort(sums[labels == 1]), np.sort(sums[labels != 1])
    if not len(toxic) or not len(other):
        return bias
    levels = np.unique(sums)
    borders = np.concatenate(([levels[0] - 1], (levels[1:] + levels[:-1]) / 2, [levels[-1] + 1]))
    missed = np.searchsorted(toxic, borders) / len(toxic)
    alarms = 1 - np.searchsorted(other, borders) / len(other)
    return float(np.log(CUT / (1 - CUT)) - borders[np.argmin(missed + ALARM_WEIGHT * alarms)])


def _rows(texts: list[str]) -> list[np.ndarray]:
    """The distinct features of each text."""
    rows = []
    for data, offsets in text_chunks(pa.array(texts, pa.string())):
        index, owner = _features(*word_hashes(data, offsets))
        order = np.argsort(owner, kind="stable")
        rows += [np.unique(x) for x in np.split(index[order], np.searchsorted(owner[order], np.arange(1, len(offsets) - 1)))]
    return rows


def _ftrl(rows: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray, float]:
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full(len(z), L1)
    penalty[-1] = 0.0

    def weights(at):
        big = np.abs(z[at]) > penalty[at]
        return np.where(big, -(z[at] - np.sign(z[at]) * penalty[at]) / ((BETA + np.sqrt(n[at])) / ALPHA), 0.0)

    draw = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(rows)):
            at = np.append(rows[i], 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            slope *= TOXIC_WEIGHT if labels[i] else 1.0
            grown = np.sqrt(n[at] + slope * slope)
            z[at] += slope - (grown - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[:-1])
    return kept, w[kept], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic"):
    """Fit on at most ``SAMPLE`` labelled documents; the result goes to :func:`toxicity_score`."""
    model = fit_on_sample(labelled_sample(docs, labels, label_col, SAMPLE), fit_ftrl)
    return docs.sparkSession.sparkContext.broadcast(model)


def toxicity_score(text: Column | str, model) -> Column:
    """How likely each text is toxic, from 0 to 1; a null text counts as empty and gets the base rate."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, values, bias = model.value
        dense = np.zeros(1 << BITS)
        dense[index] = values
        for texts in batches:
            sums = []
            for data, offsets in text_chunks(texts):
                at, owner = _features(*word_hashes(data, offsets))
                telling = dense[at] != 0
                pairs = np.unique(owner[telling] << BITS | at[telling])
                sums.append(np.bincount(pairs >> BITS, dense[pairs & ((1 << BITS) - 1)], minlength=len(offsets) - 1))
            total = np.concatenate([np.empty(0), *sums]) + bias
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)
