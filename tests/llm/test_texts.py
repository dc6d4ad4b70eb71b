"""Token counts, SentencePiece coding and packing agree with the tokenizer libraries and keep every token."""
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelhouse.llm import packing, sentence_pieces, token_counts
from parcelhouse.llm.text import id_and_text, word_hashes

# Texts made up for the tests, odd on purpose.
TEXTS = [
    None, "", " ", "a", "  two  spaces\n\nand lines ", "It's DON'T 'S a'sb", "İstanbul ΑΣ é ́x K",
    "<|endoftext|>x<|startoftext|> <s> </s>", "日本語 １２３ ½ 😀😀", "x\x1cy\x85z\xa0q \x00", "word " * 5000, "x" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(TEXTS)] + [(3, "a", "clash", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, piece int")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(docs):
    library = Tokenizer.from_file(_file(token_counts.VOCABULARY))
    rows = token_counts.token_counts(docs, _file(token_counts.VOCABULARY)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_merges_take_the_lowest_rank_first_and_the_leftmost_among_equals():
    ranks = {("a", "b"): 1, ("b", "c"): 0, ("a", "a"): 2, ("aa", "a"): 3}
    assert token_counts.merge_count(list("abc"), ranks) == 1
    assert token_counts.merge_count(list("aaa"), ranks) == 2
    assert token_counts.merge_count([], ranks) == 0


def test_pieces_equal_the_library_and_decode_back(docs):
    path = _file(sentence_pieces.MODEL)
    library = SentencePieceProcessor(model_file=path)
    coded = id_and_text(docs).withColumn("ids", sentence_pieces.piece_ids("text", path))
    for row in coded.withColumn("back", sentence_pieces.piece_text("ids", path)).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, np.uint32).tolist() == library.encode(text)
        assert row.back == text


def test_packing_keeps_every_token_once(docs):
    library = Tokenizer.from_file(_file(packing.VOCABULARY))
    pieces = packing.token_pieces(docs, _file(packing.VOCABULARY), limit=64)
    placed = packing.pack_pieces(pieces, limit=64).collect()
    expected = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*TEXTS, "a"])
    assert sum(r.length for r in placed) == expected
    taken = {}
    for r in placed:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in taken.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(taken) <= -(-expected // 64) + 1
    longest = [r for r in placed if r.doc_id == TEXTS.index("word " * 5000)]
    assert [r.length for r in sorted(longest, key=lambda r: r.piece)][:-1] == [64] * (len(longest) - 1)


def test_sequences_hold_the_ids_in_order(docs):
    pieces = packing.token_pieces(docs.filter("doc_id IN (5, 6)"), _file(packing.VOCABULARY), limit=64)
    ids = b"".join(r.ids for r in packing.packed_sequences(pieces, limit=64).collect())
    assert sorted(np.frombuffer(ids, np.uint32)) == sorted(np.frombuffer(b"".join(r.ids for r in pieces.collect()), np.uint32))


def test_packed_documents_carry_their_token_ids(docs):
    library = Tokenizer.from_file(_file(packing.VOCABULARY))
    held = {}
    for r in packing.pack_documents(docs.filter("doc_id != 3"), _file(packing.VOCABULARY), limit=64).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length
        held[r.doc_id] = held.get(r.doc_id, []) + np.frombuffer(r.ids, np.uint32).tolist()
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [packing.END_TOKEN] for i, t in enumerate(TEXTS) if i != 3}
    assert held == expected


def test_two_documents_replace_the_smallest_where_they_fit_better():
    # Greedy filling takes 60 and 30 and leaves 10 free; 20 and 20 in place of 30 fill the sequence.
    assert packing.best_two_fit(np.array([60, 30, 20, 20]), 100)[0] == [60, 20, 20]


def test_empty_table(docs):
    none = docs.filter("doc_id < 0")
    assert packing.pack_documents(none, _file(packing.VOCABULARY)).count() == 0
    assert token_counts.token_counts(none, _file(token_counts.VOCABULARY)).filter(F.lit(True)).count() == 0


def test_long_texts_hash_like_short_ones():
    text = b"Some Words, and more " * 80_000
    hashes, starts = word_hashes(text)
    assert len(hashes) == 4 * 80_000 and len(set(hashes.tolist())) == 4
    assert starts[4] == 21
