"""Byte-level BPE over Arrow batches, with the merges of a rank file.

The ``tokenizers`` library works on characters, so every byte of a text stands for one printable
character while it merges. Texts are first split into pieces, and each piece is encoded on its own.
All texts of a batch are split at once, and of equal pieces only the first is merged. Decoding joins
the bytes of all tokens before reading them as UTF-8, since a character may be split over several
tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quietline.llm.shingles import mix, range_hashes, text_chunks

RANKS = "byte_bpe_50k.tiktoken"
#: Token ids of known pieces that a task remembers, and the bytes up to which a piece has a name by its hash.
REMEMBERED, NAMED_LENGTH = 2_000_000, 64
#: Bytes of text that are split at once.
_CHUNK_BYTES = 1 << 19
#: Kinds of characters, by which texts are split.
_KINDS = {1: r"\p{L}+", 2: r"\p{N}+", 3: r"\s+"}
_SPACE = 3
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def byte_characters() -> list[str]:
    """The character for each byte: itself where that is printable, else the next one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """A tokenizer for one rank file; it is small and is sent to the tasks whole."""

    def __init__(self, ranks: dict[bytes, int]):
        chars = byte_characters()
        name = lambda token: "".join(chars[b] for b in token)
        self.vocab = {name(token): rank for token, rank in ranks.items()}
        self.merges = [tuple(map(name, _halves(token, ranks))) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("vocab", "merges", "tokens")}

    def _start(self) -> None:
        from tokenizers import models

        self._kinds = character_kinds()
        self._model = models.BPE(vocab=self.vocab, merges=self.merges)
        self._chars = dict(enumerate(byte_characters()))
        self._serial = 0
        self._forget()

    def _forget(self) -> None:
        self._names, self._spans, self._ids = np.empty(0, np.uint64), np.empty((0, 2), np.int32), np.empty(0, np.int32)

    def _merge(self, piece: bytes) -> bytes:
        """Token ids of one piece, as the bytes of 32-bit numbers."""
        chars = piece.decode("latin-1").translate(self._chars)
        return np.array([token.id for token in self._model.tokenize(chars)], np.int32).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; strings of special tokens are ordinary text, and a null text is empty."""
        if not hasattr(self, "_names"):
            self._start()
        counts, ids = [np.zeros(1, np.int64)], [np.empty(0, np.int32)]
        for data, offsets in text_chunks(texts, _CHUNK_BYTES):
            starts = piece_starts(data, offsets, self._kinds)
            found, lengths = self._encode_pieces(data, starts)
            ends = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, offsets)]
            ids.append(found), counts.append(np.diff(ends))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each piece has."""
        ends, raw = np.append(starts[1:], len(data)), data.tobytes()
        size = ends - starts
        names = range_hashes(data, starts, ends, _BYTE_VALUE) + size.astype(np.uint64)
        long = np.flatnonzero(size > NAMED_LENGTH)  # rarely repeated, so each gets a name of its own
        names[long] = np.arange(self._serial, self._serial + len(long))
        self._serial += len(long)
        names, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self._ids) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._names, names)
        new = np.append(self._names, np.uint64(0))[at] != names
        new |= at == len(self._names)
        merged = [self._merge(raw[a:b]) for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
        length = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        spans = np.stack((len(self._ids) + np.cumsum(length) - length, length), 1)
        self._names, self._spans = np.insert(self._names, at[new], names[new]), np.insert(self._spans, at[new], spans, 0)
        self._ids = np.concatenate((self._ids, np.frombuffer(b"".join(merged), np.int32)))
        begin, lengths = self._spans[np.searchsorted(self._names, names)][which].astype(np.int64).T
        at = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self._ids[at], lengths

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the character of ``text`` in which it begins."""
        lengths = np.array([len(self.tokens[i]) for i in ids.tolist()], np.int64)
        character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
        return character[np.cumsum(lengths) - lengths].astype(np.int32)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of all tokens of each list together; a null list has none."""
        token = self.tokens.__getitem__
        return pa.array((b"".join(map(token, np.asarray(ids.values).tolist())) if ids.is_valid else b"" for ids in lists), pa.binary(), size=len(lists))


def character_kinds() -> np.ndarray:
    """For each code point whether it is a letter, a number, white space or anything else."""
    import regex

    every = np.arange(0x110000, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in _KINDS.items():
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """First bytes of the pieces of all texts ``data[offsets[i]:offsets[i + 1]]``.

    A piece is a run of letters, of numbers or of other signs, each with one space before it if there
    is one; or an English contraction; or white space, whose last character stands alone before a word.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(codes)
    begins = np.zeros(n + 4, bool)
    begins[np.searchsorted(places, offsets)] = True
    texts = begins.copy()
    kind = kinds[codes]
    begins[1:n] |= kind[1:] != kind[:-1]
    words = np.flatnonzero(begins[1:n] & ~texts[1:n] & (kind[1:] != _SPACE) & (kind[:-1] == _SPACE)) + 1
    begins[words - 1] = True
    begins[words] = codes[words - 1] != 32
    quotes = np.flatnonzero((codes == 39) & begins[:n])
    padded = np.append(codes, np.zeros(3, np.uint32))
    for letters in _CONTRACTIONS:
        here = quotes
        for k, letter in enumerate(letters, 1):
            here = here[(padded[here + k] == ord(letter)) & ~texts[here + k]]
        begins[here + 1] = False
        begins[here + len(letters) + 1] = True
    return places[begins[:n]]


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes a token: what is left when all earlier merges are done."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        found = [ranks.get(a + b, limit) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        at = found.index(min(found))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def load_bpe(spark: SparkSession, path: str | None = None):
    """Read a rank file on the driver and send the tokenizer to all tasks.

    ``path`` defaults to the 50k rank file in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return spark.sparkContext.broadcast(ByteBpe(read_ranks(path)))


def encode_text(text: Column | str, bpe) -> Column:
    """Token ids of a text column as ``array<int>``; a null text is empty. ``bpe`` comes from :func:`load_bpe`."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield bpe.value.encode(texts)

    return encode(text)


def token_starts(text: Column | str, ids: Column | str, bpe) -> Column:
    """Where each token begins in its text, in characters from 0, as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def starts(texts: pa.Array, ids: pa.Array) -> pa.Array:
        return _lists([bpe.value.starts(t.as_py() or "", np.array(i.as_py() or [], np.int32)) for t, i in zip(texts, ids, strict=True)])

    return starts(text, ids)


def decode_tokens(ids: Column | str, bpe) -> Column:
    """The UTF-8 bytes that a column of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield bpe.value.decode(lists)

    return decode(ids)


def round_trip(text: Column | str, bpe) -> Column:
    """``ids``, the token ids of a text column, and ``decoded``, the bytes they stand for, by one task for both."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = bpe.value.encode(texts)
            yield pa.StructArray.from_arrays([ids, bpe.value.decode(ids)], ["ids", "decoded"])

    return both(text)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))
