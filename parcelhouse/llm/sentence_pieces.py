"""SentencePiece encoding and decoding with a forward pass shared between words.

A text gets its spaces marked (``▁``) and is cut before every run of marks, which
no piece of the model crosses. A batch's distinct marked words are sorted, so
that they lie as in a depth-first walk of their trie: each word keeps the forward
states of the prefix that it shares with the word before and computes only the rest.

In a merge-based model a state's score is whether the segmentation can arise: a
piece may follow another only if merging the two together's letters gives back
exactly these two. Just one piece then ends each prefix, the path back from a word's
end is its encoding, and ids equal those of the ``sentencepiece`` library. Letters
without a piece become byte pieces.

NULL and empty texts have no pieces. Decoding reverses encoding, but for literal
marks in the text, which come back as spaces.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import re
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelhouse.llm.text import WordCodes, id_and_text, read_table

MODEL = "piece_bpe_32k.model"
MARK = "▁"


class PieceModel:
    """The pieces of a merge-based model with byte fallback, and encoding and decoding by them."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = pieces = [model.id_to_piece(i) for i in ids]
        self.lengths = [*map(len, pieces)]
        self.bytes = [i for i in ids if model.is_byte(i)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        sizes = defaultdict(set)
        for piece in self.ids:
            sizes[piece[-2:]].update((1, len(piece)))
        self.sizes = {end: sorted(of, reverse=True) for end, of in sizes.items()}  # of the pieces with these last two letters
        self.surface = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        broken = any("\n" in piece for piece in self.ids)
        self.words = re.compile(rb" *[^ ]+| +" if broken else rb" *[^ \n]+| +|\n")
        self.joins: dict[tuple[int | None, int], bool] = {}
        self.codes = WordCodes(self._marked_words, self._encode_words)

    def _marked_words(self, text: bytes) -> list[bytes]:
        return self.words.findall(text)

    def merged(self, text: str) -> list[str]:
        """Pieces by merging the best-scored adjacent pair, the leftmost among equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _text(self, code: int) -> str:
        return self.pieces[code] if code >= 0 else chr(~code)

    def _may_follow(self, before: int | None, code: int) -> bool:
        expected = [self._text(c) for c in (before, code) if c is not None]
        if len(self.joins) > 500_000:
            self.joins.clear()
        known = self.joins[before, code] = self.merged("".join(expected)) == expected
        return known

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """A piece's code is its id, or the complement of its code point for a letter without a piece."""
        texts = {w: w.decode("utf-8", "replace").replace(" ", MARK) for w in words}
        found: dict[str, bytes] = {}
        id_of, sizes, joined = self.ids.get, self.sizes.get, self.joins.get
        before, last = "", [None]  # last[n]: the piece that ends the first n letters
        for text in sorted(set(texts.values())):
            shared = len(os.path.commonprefix((before, text)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                for size in sizes(text[max(0, end - 2) : end], (1,)):
                    start = end - size
                    code = id_of(text[start:end]) if start >= 0 else None
                    if code is None:
                        if size > 1:
                            continue
                        code = ~ord(text[start])
                    follows = joined((last[start], code))
                    if follows or (follows is None and self._may_follow(last[start], code)):
                        last.append(code)
                        break
            before, end, path = text, len(text), array("I")
            while end:
                code = last[end]
                if code >= 0:
                    path.append(code)
                    end -= self.lengths[code]
                else:
                    path.extend([self.bytes[b] for b in reversed(chr(~code).encode())])
                    end -= 1
            found[text] = path[::-1].tobytes()
        return [found[texts[w]] for w in words]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.codes([b" " + t if t else t for t in texts])

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.surface.__getitem__, memoryview(ids).cast("I")))
        return text.decode("utf-8", "replace")[1:] if text[:1] == b" " else text.decode("utf-8", "replace")


@cache
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def piece_ids(text: str | Column, path: str) -> Column:
    """Ids of a text column as binary, little-endian 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(piece_model(path).encode(texts.to_pylist()), pa.binary())

    column = F.col(text) if isinstance(text, str) else text
    return encode.asNondeterministic()(F.coalesce(column.cast("string"), F.lit("")).cast("binary"))


def piece_text(ids: str | Column, path: str) -> Column:
    """The text of a binary column of ids."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(map(piece_model(path).decode, ids.to_pylist()), pa.string())

    return decode(F.coalesce(ids, F.lit(b"")))


def document_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every whole text of ``documents``, decodes the ids again and reports whether the text came back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    coded = id_and_text(read_table(spark, folder, "documents")).withColumn("ids", piece_ids("text", path))
    return coded.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        (F.length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        (piece_text("ids", path).cast("binary") == F.col("text")).alias("restored"),
    )
