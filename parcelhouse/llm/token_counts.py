"""Token counts by byte-pair merging with a heap over a linked list.

For a word of n symbols the heap holds the adjacent pairs that have a merge
rule, lowest rank first and leftmost among equals. Popping a pair joins it,
relinks its neighbours and pushes the two new pairs. The count is n minus the
merges done; no token identifiers are made. Counts equal those of the
``tokenizers`` library for vocabularies that lower-case, split words by a pattern
and mark word ends, without added begin or end tokens. The strings of special
tokens inside a text count as one token each.

A NULL or empty text has 0 tokens. Repeated rows are counted each.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.llm.text import WordMemo, id_and_text, read_table, slices

VOCABULARY = "word_bpe_49k.json"


def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Merges that byte-pair encoding does on the symbols of one word."""
    rank_of, push, pop = ranks.get, heapq.heappush, heapq.heappop
    end = len(symbols)
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapq.heapify(heap)
    following, previous = [*range(1, end + 1)], [*range(-1, end - 1)]
    merges = 0
    while heap:
        _, i, pair = pop(heap)
        j = following[i]
        if j == end or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has been merged since
        symbols[i] = joined = pair[0] + pair[1]
        symbols[j] = ""
        merges += 1
        following[i] = k = following[j]
        if k < end:
            previous[k] = i
            new = joined, symbols[k]
            if (rank := rank_of(new)) is not None:
                push(heap, (rank, i, new))
        if (h := previous[i]) >= 0:
            new = symbols[h], joined
            if (rank := rank_of(new)) is not None:
                push(heap, (rank, h, new))
    return merges


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class TokenCounter:
    """Counts tokens of whole texts, white-space separated words being counted once and remembered."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.parts = regex.compile(split)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.letters = _byte_letters()
        self.of_part = WordMemo(self._count_part)
        self.of_word = WordMemo(self._count_word)

    def _count_part(self, part: str) -> int:
        symbols = [self.letters[b] for b in part.encode()]
        symbols[-1] += self.end
        return len(symbols) - merge_count(symbols, self.ranks)

    def _count_word(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        total = len(self.special.findall(text)) if "<" in text else 0
        for plain in self.special.split(text) if total else (text,):
            lower = plain.lower() if plain.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", plain)))
            if lower.isalpha():
                total += self.of_part[lower]
            else:
                total += sum(map(self.of_part.__getitem__, self.parts.findall(lower)))
        return total

    def count(self, text: bytes) -> int:
        return sum(sum(map(self.of_word.__getitem__, part.split())) for part in slices(text))


@cache
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _counts(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = counter(path)
    for batch in batches:
        texts = batch["text"].to_pylist()
        sizes = pa.array(map(len, texts), pa.int64())
        yield pa.record_batch([batch["doc_id"], sizes, pa.array(map(tokens.count, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row; ``vocabulary`` is a file that every executor can open."""
    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(partial(_counts, vocabulary), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Token count of every whole text of ``documents``, and whether it exceeds the context length."""
    counts = token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.withColumn("over_limit", counts.n_tokens > limit)
