"""Texts as the operators see them: UTF-8 bytes in Arrow batches, and 64-bit word hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased where hashes are compared. A
NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
_SPACES = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the UTF-8 bytes of the text, so that no other column can clash."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that scatters close values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = np.arange(256)
LOWER = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)
_BYTE = mix(LOWER.astype(np.uint64) + np.uint64(1))
# Bytes that belong to words: all but white space, or letters, digits and non-ASCII only.
NO_SPACE = ~np.isin(_CODES, list(_SPACES))
ALPHANUMERIC = (_CODES >= 128) | np.array([chr(c).isalnum() for c in _CODES])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, _BASE))


def word_places(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[0::2], edges[1::2] - edges[0::2]


def _hash_slice(codes: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = in_word[codes]
    starts, lengths = word_places(inside)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _BASE))
    sums = np.add.reduceat(_BYTE[codes[inside]] * powers[place], first)
    return mix(sums + lengths.astype(np.uint64)), starts


def word_hashes(text: bytes, in_word: np.ndarray = NO_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word, hashed in slices to bound memory."""
    codes = np.frombuffer(text, np.uint8)
    if len(codes) <= SLICE_BYTES:
        return _hash_slice(codes, in_word)
    hashes, starts, at = [], [], 0
    while at < len(codes):
        end = min(len(codes), at + SLICE_BYTES)
        while end < len(codes) and in_word[codes[end]]:
            end += 1
        h, s = _hash_slice(codes[at:end], in_word)
        hashes.append(h)
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``SLICE_BYTES``; a longer text is a group of its own."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < SLICE_BYTES):
            size += len(texts[end]) + 1
            end += 1
        yield texts[at:end]
        at = end


def hashed_texts(texts: list[bytes], in_word: np.ndarray = NO_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text, many short texts hashed in one go."""
    for group in groups(texts):
        hashes, starts = word_hashes(b"\n".join(group), in_word)
        ends = np.cumsum([len(t) + 1 for t in group])
        yield from np.split(hashes, np.searchsorted(starts, ends)[:-1])


def slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, cut before white space, so that no word is split."""
    at = 0
    while len(text) - at > size:
        end = at + size
        while end < len(text) and NO_SPACE[text[end]]:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


class WordMemo(dict):
    """Remembers ``work(word)`` for short words, which recur; starts anew when it is full."""

    def __init__(self, work, limit: int = 300_000):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, word):
        value = self.work(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


class KnownWords(dict):
    """Codes of words; gathers the unknown words it is asked for in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: dict[bytes, bytearray] = {}

    def __missing__(self, word: bytes) -> bytearray:
        return self.new.setdefault(word, bytearray())


class WordCodes:
    """Codes texts word by word, for codes in which a word's ids do not depend on its neighbours.

    ``split`` cuts a text into words and ``encode`` maps a list of distinct
    words to their ids as little-endian 32-bit integers. Words recur, so
    their codes are remembered. At about ``limit`` of them, those
    not used for the longest time go.
    """

    def __init__(self, split: Callable[[bytes], list[bytes]], encode: Callable[[list[bytes]], list[bytes]], limit: int = 300_000):
        self.split, self.encode, self.limit = split, encode, limit
        self.known, self.older = KnownWords(), KnownWords()

    def _codes(self, texts: list[list[bytes]]) -> list[bytes]:
        # Each word is looked up once. An unknown one yields an empty bytearray, which is filled before the codes are joined.
        found, new = [list(map(self.known.__getitem__, words)) for words in texts], self.known.new
        if new:
            codes = {word: self.older[word] for word in new.keys() & self.older.keys()}
            words = list(new.keys() - codes.keys())
            codes.update(zip(words, self.encode(words), strict=True))
            for word, code in codes.items():
                new[word] += code
            if len(self.known) + len(codes) > self.limit // 2:
                self.older, self.known = self.known, KnownWords()
            self.known.update(codes)
            new.clear()
        return [b"".join(codes) for codes in found]

    def __call__(self, texts: list[bytes]) -> Iterator[bytes]:
        for group in groups(texts):
            if len(group[0]) > SLICE_BYTES:
                yield b"".join(self._codes([self.split(part)])[0] for part in slices(group[0]))
            else:
                yield from self._codes([self.split(text) for text in group])
