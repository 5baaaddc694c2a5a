"""Personal data in texts: exact patterns, and a character tagger for what they miss.

The tagger is a bidirectional LSTM with CRF transitions over characters. It learns from spans that
the patterns find in a bounded sample of texts, and from the same texts with those spans written the way
people hide them from patterns: ``ann (at) example.org``, ``10[.]0[.]0[.]7``, a phone number without its
plus sign. It reads overlapping windows; where windows disagree, the one that sees more context on both
sides of a character counts more.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietline.llm.labelled import fit_on_sample, labelled_sample

KINDS = ("email", "ip", "card", "phone")
#: Texts and windows that a fit takes at most; as many windows again come from the rewritten texts.
SAMPLE, WINDOWS = 3_000, 2_500
LENGTH, STRIDE = 64, 32
HIDDEN, EPOCHS, BATCH, RATE = 12, 8, 64, 0.02
#: Mean probability and length from which a span of the tagger counts.
SURE, SHORTEST = 0.9, 6
_TRIGGER = re.compile(r"[0-9@]|[(\[][aA][tT]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A later digit of the same run can't begin a match when the first can't.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _plausible(kind: int, found: str) -> bool:
    """Whether the numbers of a tagged span can be of its kind; the same limits hold for what the patterns find."""
    if kind == 1:
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and _is_address(".".join(parts))
    digits = _digits(found)
    return kind == 0 or (kind == 2 and 16 <= len(digits) <= 19 and _luhn(digits)) or (kind == 3 and 8 <= len(digits) <= 15)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) in characters, by kind and start."""
    if not _TRIGGER.search(text):
        return []
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if _is_address(m[0])]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _hidden(kind: int, found: str, draw: np.random.Generator) -> str:
    """A span of personal data in a form that its pattern misses."""
    pick = lambda *forms: forms[draw.integers(len(forms))]
    if kind == 0:
        return found.replace("@", pick("(at)", "[at]", " (at) ", " [at] ")).replace(".", pick(".", ".", "(dot)", " (dot) ", " [dot] "))
    if kind == 1:
        return found.replace(".", pick("[.]", "(.)", " . ", "[dot]"))
    if kind == 2:
        digits = _digits(found)
        return pick(".", "/", "_", " / ").join(digits[at : at + 4] for at in range(0, len(digits), 4))
    return pick("", "00", "00 ") + found[1:]


def hide_spans(text: str, spans: list[tuple[int, int, int]], draw: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """``text`` with its ``spans`` rewritten so that the patterns miss them, and where they stand then.

    Of spans that overlap, the first is rewritten and the others are dropped.
    """
    parts, moved, done, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start < done:
            continue
        hidden = _hidden(kind, text[start:end], draw)
        begin = length + start - done
        parts += [text[done:start], hidden]
        done, length = end, begin + len(hidden)
        moved.append((kind, begin, length))
    return "".join(parts) + text[done:], moved


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and characters of the windows that hold a digit, an @ or an "(at", without which no kind can be."""
    codes = np.frombuffer(text.lower().encode("utf-32-le") if len(text.lower()) == len(text) else text.encode("utf-32-le"), np.uint32)
    codes = np.pad(np.where(codes < 127, codes, 127).astype(np.uint8), (STRIDE, LENGTH))
    spelt = np.isin(codes[:-2], (40, 91)) & (codes[1:-1] == 97) & (codes[2:] == 116)
    telling = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64) | np.pad(spelt, (0, 2)))
    starts = np.unique(np.concatenate((telling // STRIDE, telling // STRIDE - 1))) * STRIDE
    return starts - STRIDE, codes[starts[:, None] + np.arange(LENGTH)]


class Tagger:
    """LSTM layers for both directions, tag scores and transitions, with their gradients."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        tags = len(KINDS) + 1
        make = lambda *shape: draw.normal(0, 0.15, shape)
        self.params = {"x0": make(128, 4 * HIDDEN), "x1": make(128, 4 * HIDDEN), "h0": make(HIDDEN, 4 * HIDDEN), "h1": make(HIDDEN, 4 * HIDDEN), "out": make(2 * HIDDEN, tags), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}

    def _layer(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(codes), HIDDEN))
        out, past = np.empty((codes.shape[1], len(codes), HIDDEN)), []
        for t in range(codes.shape[1]):
            gates = self.params[f"x{k}"][codes[:, t]] + h @ self.params[f"h{k}"]
            i, f, o = (1 / (1 + np.exp(-gates[:, j * HIDDEN : (j + 1) * HIDDEN] - (j == 1))) for j in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            past.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
        return out, [*past, (h, c)]

    def _scores(self, codes: np.ndarray):
        ahead, past0 = self._layer(codes, 0)
        back, past1 = self._layer(codes[:, ::-1], 1)
        both = np.concatenate((ahead, back[::-1]), 2)
        return both @ self.params["out"] + self.params["bias"], both, (past0, past1)

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log sums over all tag paths up to and from each character, and over whole paths."""
        move = self.params["move"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
            back[-t - 1] = _log_sum(move + (scores[-t] + back[-t])[:, None, :], 2)
        return ahead, back, _log_sum(ahead[-1], 1)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """For each window and character the probability of each tag."""
        ahead, back, total = self._sums(self._scores(codes)[0])
        return np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the true tag paths."""
        scores, both, pasts = self._scores(codes)
        ahead, back, total = self._sums(scores)
        n, move = len(codes), self.params["move"]
        slope = np.exp(ahead + back - total[:, None])
        truth = tags.T
        np.add.at(slope, (np.arange(len(truth))[:, None], np.arange(n), truth), -1)
        slope /= n
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores + back)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.add.at(pairs, (truth[:-1], truth[1:]), -1)
        grads = {"out": np.tensordot(both, slope, ((0, 1), (0, 1))), "bias": slope.sum((0, 1)), "move": pairs / n}
        inner = slope @ self.params["out"].T
        for k, (past, part) in enumerate(zip(pasts, (inner[:, :, :HIDDEN], inner[::-1, :, HIDDEN:]), strict=True)):
            order = codes if k == 0 else codes[:, ::-1]
            grads[f"x{k}"], grads[f"h{k}"] = np.zeros((128, 4 * HIDDEN)), np.zeros((HIDDEN, 4 * HIDDEN))
            dh = dc = np.zeros((n, HIDDEN))
            for t in range(codes.shape[1] - 1, -1, -1):
                h, c, i, f, o, g = past[t]
                now = np.tanh(past[t + 1][1])
                dh = dh + part[t]
                dc = dc + dh * o * (1 - now * now)
                gates = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g * g)), 1)
                np.add.at(grads[f"x{k}"], order[:, t], gates)
                grads[f"h{k}"] += h.T @ gates
                dh, dc = gates @ self.params[f"h{k}"].T, dc * f
        return grads


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _labelled_windows(texts: Iterable[tuple[str, list[tuple[int, int, int]]]]) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tags of the first ``WINDOWS`` windows of texts with their spans."""
    codes, tags, held = [np.empty((0, LENGTH), np.uint8)], [np.empty((0, LENGTH), int)], 0
    for text, spans in texts:
        starts, found = _windows(text)
        truth = np.zeros(len(text) + STRIDE + 2 * LENGTH, int)
        for kind, start, end in spans:
            truth[start + STRIDE : end + STRIDE] = kind + 1
        codes.append(found), tags.append(truth[starts[:, None] + STRIDE + np.arange(LENGTH)])
        held += len(found)
        if held >= WINDOWS:
            break
    return np.concatenate(codes)[:WINDOWS], np.concatenate(tags)[:WINDOWS]


def fit_tagger(texts: list[str], _labels: list[int] | None = None) -> Tagger | None:
    """Learn from the spans that the patterns find in ``texts``, as they are and hidden; without texts there is no tagger."""
    if not texts:
        return None
    tagger, draw, step = Tagger(), np.random.default_rng(3), 0
    known = [(text, pattern_spans(text)) for text in texts]
    plain = _labelled_windows(known)
    hidden = _labelled_windows(hide_spans(text, spans, draw) for text, spans in known if spans)
    codes, tags = (np.concatenate(x) for x in zip(plain, hidden, strict=True))
    moments = {k: (np.zeros_like(p), np.zeros_like(p)) for k, p in tagger.params.items()}
    for _ in range(EPOCHS):
        order = draw.permutation(len(codes))
        for at in range(0, len(order), BATCH):
            step += 1
            rows = order[at : at + BATCH]
            for k, g in tagger.gradients(codes[rows], tags[rows]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                tagger.params[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str], known: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """For each text the spans of the tagger that lie apart from its ``known`` ones."""
    spans, held, n_held = [], [], 0
    for text, own in zip(texts, known, strict=True):
        held.append((text, own, *_windows(text)) if _TRIGGER.search(text) else (text, own, (), ()))
        n_held += len(held[-1][2])
        if n_held >= 4096:
            spans += _decode(tagger, held)
            held, n_held = [], 0
    return spans + _decode(tagger, held)


def _decode(tagger: Tagger, held: list[tuple]) -> list[list[tuple[int, int, int]]]:
    codes = np.concatenate([np.empty((0, LENGTH), np.uint8), *[h[3] for h in held if len(h[2])]])
    odds = [tagger.probabilities(codes[at : at + 1024]) for at in range(0, len(codes), 1024)]
    odds = np.concatenate(odds) if odds else codes
    found, at = [], 0
    for text, known, starts, _ in held:
        found.append(_reconcile(odds[at : at + len(starts)], starts, text, known) if len(starts) else [])
        at += len(starts)
    return found


def _reconcile(odds: np.ndarray, starts: np.ndarray, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of one text from its windows; characters in no window stay untagged."""
    spots, place = np.unique((starts[:, None] + np.arange(LENGTH)).ravel(), return_inverse=True)
    weight = np.minimum(np.arange(1, LENGTH + 1), np.arange(LENGTH, 0, -1)).astype(float)
    votes = np.zeros((len(spots), len(KINDS) + 1))
    np.add.at(votes, place, (odds * weight[:, None]).reshape(-1, votes.shape[1]))
    votes /= votes.sum(1, keepdims=True)
    tags = np.where((spots >= 0) & (spots < len(text)), votes.argmax(1), 0)
    cuts = np.flatnonzero(np.concatenate(([True], (tags[1:] != tags[:-1]) | (spots[1:] != spots[:-1] + 1), [True])))
    spans, done = [], 0
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        start, end = int(spots[a]), int(spots[b - 1]) + 1
        if not tags[a] or start < done or b - a < SHORTEST or votes[a:b, tags[a]].mean() < SURE:
            continue
        # A span never cuts a word or number in two.
        while start > done and text[start - 1].isalnum() and text[start].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        done = end
        if _TRIGGER.search(text, start, end) and _plausible(tags[a] - 1, text[start:end]):
            if not any(start < e and s < end for _, s, e in known):
                spans.append((int(tags[a]) - 1, start, end))
    return sorted(spans)


def fit_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """Fit the tagger on at most ``SAMPLE`` texts that hold a digit or an @."""
    telling = docs.where(F.col(text_col).rlike("[0-9@]")).select(id_col, F.lit(1).alias("telling"))
    return docs.sparkSession.sparkContext.broadcast(fit_on_sample(labelled_sample(docs, telling, "telling", SAMPLE, id_col, text_col), fit_tagger))


def private_spans(text: Column | str, model) -> Column:
    """Personal data in a text column, as a struct of two arrays of ``(kind, start, end)``.

    ``exact`` has the spans of the patterns, ``tagged`` further ones of the tagger; both are in
    characters, end exclusive, ordered by kind as in ``KINDS`` and by start. A null text has none.
    """
    span = "array<struct<kind:int,start:int,end:int>>"

    @F.arrow_udf(f"exact {span}, tagged {span}")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        named = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        for texts in batches:
            texts = [text.as_py() or "" for text in texts]
            exact = [pattern_spans(text) for text in texts]
            tagged = tagged_spans(model.value, texts, exact) if model.value else [[] for _ in texts]
            yield pa.StructArray.from_arrays([pa.array(map(named, x), kind) for x in (exact, tagged)], ["exact", "tagged"])

    return find(text)
