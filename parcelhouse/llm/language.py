"""Languages of a document as a mixture, fitted by expectation-maximisation.

The model is one table of byte-trigram counts per language, summed over all
labelled texts. A word's likelihood under a language is that of its trigrams. A
document's words come from a mixture of languages: expectation-maximisation
finds the proportions of a given set of languages, starting from the single best one,
and the language that promises the steepest gain joins the set as long as
the log-likelihood rises by more than the penalty for one more proportion.
The document's language is the one with the largest proportion, which is its score.

NULL texts and texts without a letter are ``und`` with score 0, as is every text if
nothing is labelled. Ties go to the alphabetically first language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.text import ALPHANUMERIC, LOWER, SLICE_BYTES, groups, id_and_text, read_table, slices, word_places

PLACES = 1 << 14
# More distinct labels than this are not languages, and their table would be too large to broadcast.
MAX_LANGUAGES = 500
_LETTER = regex.compile(r"\p{L}")


def _trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed trigram around each byte of a word, and starts and lengths of the words."""
    codes = LOWER[np.frombuffer(b" " + text + b" ", np.uint8)]
    inside = ALPHANUMERIC[codes]
    codes = np.where(inside, codes, ord(" ")).astype(np.uint32)
    places = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(18)
    inside = inside[1:-1]
    starts, lengths = word_places(inside)
    return places[inside], starts, lengths


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            if lang not in counts:
                counts[lang] = np.zeros(PLACES, np.int64)
            for part in slices(text):
                counts[lang] += np.bincount(_trigrams(part)[0], minlength=PLACES)
    for lang, n in counts.items():
        place = np.flatnonzero(n)
        yield pa.record_batch([pa.array([lang] * len(place), pa.string()), pa.array(place, pa.int32()), pa.array(n[place])], ["lang", "place", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities, from every row of ``labelled(doc_id, text, lang)``."""
    texts = labelled.filter("lang IS NOT NULL").select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = texts.mapInArrow(_counted, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    rows = counts.limit(MAX_LANGUAGES * PLACES + 1).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} distinct language labels")
    table = np.full((len(languages), PLACES), 0.5)
    at = np.searchsorted(np.array(languages, object), rows["lang"].to_pylist()) if languages else []
    table[at, rows["place"].to_numpy()] += rows["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likelihoods: np.ndarray, penalty: float = 2.0, rounds: int = 20) -> np.ndarray:
    """Proportion of each language in a document, from its words' log-likelihoods (words by languages)."""
    words, languages = likelihoods.shape
    shares = np.zeros(languages)
    totals = likelihoods.sum(axis=0)
    chosen = [int(totals.argmax())]
    shares[chosen] = 1.0
    top = likelihoods.max(axis=1, keepdims=True)
    relative = np.exp(np.maximum(likelihoods - top, -60.0))
    mixed = relative[:, chosen[0]]
    reached = np.log(mixed).sum()
    needed = penalty * np.log(words + 1)
    while len(chosen) < languages and -reached > needed:  # 0 is the best that any set can reach
        gain = (relative / mixed[:, None]).mean(axis=0) - 1
        gain[chosen] = -1
        if gain.max() <= 0:
            break
        trial = [*chosen, int(gain.argmax())]
        part = relative[:, trial]
        share = np.full(len(trial), 1 / len(trial))
        for _ in range(rounds):
            joint = part * share
            share = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        new = part @ share
        if np.log(new).sum() - reached <= needed:
            break
        chosen, mixed, reached = trial, new, np.log(new).sum()
        shares[:] = 0
        shares[chosen] = share
    return shares


def _word_likelihoods(text: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places, starts, lengths = _trigrams(text)
    if not len(starts):
        return np.empty((0, len(table)), np.float32), starts
    first = np.cumsum(lengths) - lengths
    return np.stack([np.add.reduceat(of[places], first) for of in table], axis=1), starts


def _document_likelihoods(texts: list[bytes], table: np.ndarray) -> Iterator[np.ndarray]:
    for group in groups(texts):
        if len(group[0]) > SLICE_BYTES:
            yield np.concatenate([_word_likelihoods(part, table)[0] for part in slices(group[0])])
        else:
            words, starts = _word_likelihoods(b"\n".join(group), table)
            ends = np.cumsum([len(t) + 1 for t in group])
            yield from np.split(words, np.searchsorted(starts, ends)[:-1])


def language_mixtures(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)``: ``languages`` maps each language found to its proportion."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = model.value
        for batch in batches:
            texts, found = batch["text"].to_pylist(), []
            for text, words in zip(texts, _document_likelihoods(texts, table), strict=True):
                if not languages or not len(words) or not _LETTER.search(text.decode("utf-8", "replace")):
                    found.append(("und", 0.0, []))
                    continue
                shares = mixture(words)
                best = int(shares.argmax())
                found.append((languages[best], float(min(1.0, shares[best])), [(languages[i], float(shares[i])) for i in np.flatnonzero(shares)]))
            lang, score, shares = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "languages"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def held_out_fold(doc_id: Column) -> Column:
    """True for the fifth of all ids whose languages stay unseen."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every whole text of ``documents``, learned from the labelled training fold."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.filter(~held_out_fold(F.col("doc_id"))))
    found = language_mixtures(docs, spark.sparkContext.broadcast(model))
    return found.select("doc_id", held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
