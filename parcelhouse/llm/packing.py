"""Packing documents into training sequences by best-two-fit.

A document is its token ids and an end token. Documents longer than a
sequence are cut into full pieces and one rest; no other is cut. Pieces are
packed by length: a sequence takes the longest unpacked piece, then
again and again the longest that still fits. Then its shortest piece gives way to
two unpacked ones if these fill the widened gap more tightly, as long as that
helps.

Pieces are dealt by hash into groups of about ``GROUP_PIECES``, packed by one task
each. So no task grows with the data, and since only a group's last sequences
stay open, a group costs less than one sequence more than packing all pieces together.

An empty or NULL text is a document of one end token. Repeated rows are packed each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from parcelhouse.llm.text import WordCodes, id_and_text, read_table
from parcelhouse.session import materialize

VOCABULARY = "word_bpe_49k.json"
GROUP_PIECES = 2048
END_TOKEN = 0
_GROUP = "__packing_group"


# Most text is ASCII and the letters from À to ÿ, whose UTF-8 starts with C3. It is lower-cased and split byte by byte.
_CAPITALS = [*range(0x41, 0x5B), *range(0x80, 0x97), *range(0x98, 0x9F)]
_LOWER = bytes.maketrans(bytes(_CAPITALS), bytes(c + 32 for c in _CAPITALS))
# What the vocabulary takes as one word.
_PART = re.compile(rb"[a-z\xc3\x9f-\xbf]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\sa-z0-9\xc3\x9f-\xbf]+")
# Other characters and the starts of special tokens are left to the tokenizer, with the words that hold them.
_OTHER_WORDS = re.compile(rb"((?<!\S)(?=\S*?(?:[\xc2\xc4-\xff]|\xc3[\x97\xb7]|<\|))\S+)")
_USUAL_BYTES = bytes([*range(0x80), 0xC3, *range(0x80, 0xC0)])


def _split(text: bytes) -> list[bytes]:
    usual = text.isascii() or not (text.translate(None, _USUAL_BYTES) or b"\xc3\x97" in text or b"\xc3\xb7" in text)
    if usual and b"<|" not in text:
        return _PART.findall(text.translate(_LOWER))
    words = []
    for i, stretch in enumerate(_OTHER_WORDS.split(text)):
        if i % 2:
            words.append(b" " + stretch)  # the space tells them from parts and has no token
        else:
            words.extend(_PART.findall(stretch.translate(_LOWER)))
    return words


@cache
def _codes(path: str) -> WordCodes:
    """Codes words as little-endian ids, of two bytes each if the vocabulary is small enough."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_file(path)
    kind = _id_type(tokenizer.get_vocab_size())
    closing = np.zeros(tokenizer.get_vocab_size(), bool)
    closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(words: list[bytes]) -> list[bytes]:
        # All parts are coded as one text, far faster than one by one, and cut where a token closes a word.
        parts = [w for w in words if w[0] != 32]
        ids = np.array(tokenizer.encode_batch_fast([b" ".join(parts).decode()], add_special_tokens=False)[0].ids, kind)
        ends = ((np.flatnonzero(closing[ids]) + 1) * ids.itemsize).tolist()
        coded = ids.tobytes()
        known = {part: coded[start:end] for part, start, end in zip(parts, [0, *ends], ends, strict=False)}
        others = [w for w in words if w not in known]
        found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in others], add_special_tokens=False)
        known.update((w, np.array(e.ids, kind).tobytes()) for w, e in zip(others, found, strict=True))
        return [known[w] for w in words]

    codes = WordCodes(_split, encode, limit=600_000)
    codes.kind = kind
    return codes


def _id_type(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _pieces(path: str, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = _codes(path)
    end, size = np.array([END_TOKEN], codes.kind).tobytes(), codes.kind.itemsize
    for batch in batches:
        rows = []
        for at, ids in zip(batch["doc_id"].to_pylist(), codes(batch["text"].to_pylist()), strict=True):
            ids += end
            for i, start in enumerate(range(0, len(ids), size * limit)):
                piece = ids[start : start + size * limit]
                rows.append((at, i, i * limit, len(piece) // size, piece))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids"])


def _widened(ids: pa.Array, length: pa.Array) -> pa.Array:
    """Token ids of four bytes each, from ids of two or four; ``length`` counts them."""
    rows = ids.to_pylist()
    if sum(map(len, rows)) == 4 * sum(length.to_pylist()):
        return ids
    return pa.array([np.frombuffer(row, "<u2").astype("<u4").tobytes() for row in rows], pa.binary())


def _wide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", _widened(batch["ids"], batch["length"]))


_PIECE = "doc_id long, piece int, start long, length long, ids binary"


def _short_pieces(docs: DataFrame, vocabulary: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``token_pieces``, with ids of two bytes where the vocabulary allows it, to store and move half as much."""
    return id_and_text(docs, id_col, text_col).mapInArrow(partial(_pieces, vocabulary, limit), _PIECE)


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: documents as pieces of at most ``limit`` tokens.

    ``ids`` holds little-endian 32-bit token ids. The vocabulary must lower-case, split words as ``_PART`` does and
    mark their ends, and every executor must be able to open its file.
    """
    return _short_pieces(docs, vocabulary, limit, id_col, text_col).mapInArrow(_wide, _PIECE)


def best_two_fit(lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Sequences as lists of lengths; every given length is used once."""
    left = np.bincount(lengths, minlength=limit + 1)
    sizes = np.arange(limit + 1)
    at_most = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the longest unpacked length up to each size, or 0

    def change(size: int, by: int) -> None:
        left[size] += by
        if left[size] == max(by, 0):
            np.maximum.accumulate(np.where(left > 0, sizes, 0), out=at_most)

    sequences = []
    while longest := int(at_most[limit]):
        change(longest, -1)
        held, gap = [longest], limit - longest
        while size := int(at_most[gap]):
            change(size, -1)
            held.append(size)
            gap -= size
        while gap and len(held) > 1:
            room = gap + held[-1]
            first = np.flatnonzero(left[: room // 2 + 1])
            second = at_most[room - first]
            pairs = np.where((second > 0) & ((second != first) | (left[first] > 1)), first + second, 0)
            if pairs.max(initial=0) <= held[-1]:
                break
            best = int(pairs.argmax())
            a, b, out = int(first[best]), int(second[best]), held.pop()
            for size, by in ((a, -1), (b, -1), (out, 1)):
                change(size, by)
            held = sorted([*held, a, b], reverse=True)
            gap = room - a - b
        sequences.append(held)
    return sequences


def _place(group: pa.Table, limit: int) -> pa.Table:
    group = group.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
    lengths = group["length"].to_numpy()
    following = np.searchsorted(lengths, np.arange(limit + 1)).tolist()  # the next unplaced row of each length
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, held in enumerate(best_two_fit(lengths, limit), start=group[_GROUP][0].as_py() << 32):
        at = 0
        for size in held:
            row = following[size]
            following[size] += 1
            sequence[row], offset[row] = number, at
            at += size
    if "ids" in group.column_names:
        group = group.set_column(group.schema.get_field_index("ids"), "ids", _widened(group["ids"], group["length"]))
    return group.drop_columns([_GROUP]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_pieces(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    Needs the columns ``doc_id``, ``piece`` and ``length`` (1 to ``limit``); others ride along.
    """
    kept = materialize(pieces)
    count = max(1, -(-kept.count() // GROUP_PIECES))
    fields = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    grouped = kept.withColumn(_GROUP, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(count)))

    def place(group: pa.Table) -> pa.Table:
        return _place(group, limit)

    return grouped.groupBy(_GROUP).applyInArrow(place, fields)


def packed_sequences(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """``(sequence_id, ids)``: the training sequences themselves, from pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pack_pieces(pieces, limit).groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Each piece of each document with its token ids and its place in a training sequence."""
    return pack_pieces(_short_pieces(docs, vocabulary, limit), limit)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the whole ``documents`` table into sequences of 2048 tokens; of the token ids, their CRC-32 is given."""
    packed = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
