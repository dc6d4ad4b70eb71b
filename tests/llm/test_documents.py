"""Document operators against brute force, planted cases and odd rows."""
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import language, minhash, quality, sharding, toxicity


def _docs(spark, texts, **more):
    rows = [(i, t, "en", f"host{i % 3}" if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_shingles", F.lit("clash"))


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts, percent):
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("block", [minhash.BLOCK, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(150)] for _ in range(12)]
    texts = [None, "", "  \n", "one two", "One  TWO", "a b c d e"]
    for words in base:
        for copy in range(9):  # near copies at many similarities, made up for the test
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    texts += [texts[-1]] * 5
    rows = minhash.near_duplicates(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == _components(texts, 85)


@pytest.mark.parametrize("percent", [60, 80])
def test_pairs_at_the_threshold_are_found(spark, percent):
    # Made-up pairs that share exactly as many five-word runs as the threshold asks for.
    shared, own = {60: (150, 50), 80: (160, 20)}[percent]
    texts = []
    for pair in range(60):
        start = [f"p{pair}w{i}" for i in range(shared + 4)]
        texts += [" ".join([*start, *(f"p{pair}{side}{i}" for i in range(own))]) for side in "ab"]
    rows = minhash.near_duplicates(_docs(spark, texts), percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


@pytest.mark.parametrize("percent", [50, 60, 70, 80, 85, 95])
def test_bands_miss_five_in_a_million_at_the_threshold(percent):
    bands, rows = minhash.bands_for(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 5e-6


def test_one_near_duplicate_stays(spark):
    docs = _docs(spark, ["a b c d e f", "A b c d e f", None, "other words in this text here"])
    kept = minhash.without_near_duplicates(docs.unionByName(docs.filter("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert minhash.without_near_duplicates(docs.filter("doc_id < 0")).count() == 0


def test_repeated_windows_are_counted_word_by_word(spark):
    texts = [None, "", "a b c d e f g h", "a b c d e f g h i " * 3, "x " * 30, "a b c d e f g h q a b c d e f g h", "l\nl\n \n \nm"]
    texts = [*texts, "# $5 <b> é"]
    found = _docs(spark, texts).select("doc_id", quality.text_measures(F.coalesce("text", F.lit(""))).alias("m")).select("doc_id", "m.*")
    for row in found.collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_bad_hosts_lose_their_documents_and_small_hosts_are_spared(spark):
    rows = [(i, "bad", i % 10 != 0) for i in range(100)] + [(100 + i, "good", False) for i in range(400)]
    rows += [(1000 + i, f"small{i}", i == 0) for i in range(5)] + [(2000, None, False)]
    judged = quality.judged_documents(spark.createDataFrame(rows, "doc_id long, host string, base_failed boolean"))
    kept = {r.doc_id for r in judged.filter("kept").collect()}
    assert kept == {*range(100, 500), 1001, 1002, 1003, 1004, 2000}


def test_passing_documents_keep_their_columns(spark):
    docs = _docs(spark, [None, " ".join(f"w{i}" for i in range(40)), "short"])
    passing = quality.passing_documents(docs)
    assert passing.columns == docs.columns and [r.doc_id for r in passing.collect()] == [1]
    assert quality.passing_documents(docs.filter("doc_id < 0")).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(3)
    texts = [None, ""] + ["x" * rng.randrange(2000) for _ in range(3000)] + ["copy " * 100] * 300
    rows = sharding.shard_documents(_docs(spark, texts), shards=8).collect()
    assert len(rows) == len(texts)
    shards = {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards.setdefault(r.shard, []).append(r)
    mean = sum(r.size for r in rows) / 8
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r.size for r in held) - mean) < 0.03 * mean + 2000
    assert sharding.shard_documents(_docs(spark, texts).filter("doc_id < 0")).count() == 0


def test_written_shards_hold_the_documents_with_their_slots(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", *("y" * rng.randrange(2000) for _ in range(1000))]
    docs = _docs(spark, texts).withColumns({"key": F.lit("clash"), "part": F.lit("clash")})
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=4)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.select(docs.columns).collect(), key=lambda r: r.doc_id) == docs.orderBy("doc_id").collect()
    places = sorted((r.shard, r.slot) for r in written.collect())
    counts = [sum(shard == s for s, _ in places) for shard in range(4)]
    assert places == [(shard, slot) for shard in range(4) for slot in range(counts[shard])]


def test_shards_read_back_match_their_labels(spark, tmp_path):
    docs = _docs(spark, [None, "", *("z" * i for i in range(500))])
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    docs.filter("doc_id < 0").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    labels = sharding.shard_documents(docs)
    found = sharding.document_shards(spark, str(tmp_path / "some"))
    assert sorted(found.select(labels.columns).collect()) == sorted(labels.collect())
    assert sharding.document_shards(spark, str(tmp_path / "none")).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    words = {"en": "the of and with that".split(), "fr": "les des que dans une".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(["en", "fr"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return spark.sparkContext.broadcast(language.train(docs))


def test_mixed_documents_name_both_languages(spark, languages):
    texts = [None, "123 ...", "the of that and with", "les dans une que des " * 30 + "the of and that with " * 10]
    found = {r.doc_id: r for r in language.language_mixtures(_docs(spark, texts), languages).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "en", "fr"]
    assert set(found[3].languages) == {"en", "fr"} and 0.6 < found[3].score < 0.9
    assert found[2].languages == {"en": 1.0}


def test_toxicity_separates_held_out_documents(spark):
    rng = random.Random(2)
    # Made-up documents; the word "zork" stands for an insult.
    toxic = [i % 4 == 0 for i in range(900)]
    texts = [" ".join(rng.choices([f"w{k}" for k in range(300)], k=40) + ["zork"] * t) for t in toxic]
    docs = _docs(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity.learned_toxicity(docs, labels).alias("score")).collect()
    wrong = [r for r in scored if (r.score >= 0.7) != (r.doc_id < 900 and toxic[min(r.doc_id, 899)])]
    assert len(scored) == 902 and not wrong
    unlabelled = docs.select(toxicity.learned_toxicity(docs, labels.filter("doc_id < 0")).alias("score"))
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_shards_keep_columns_named_like_theirs(spark, tmp_path):
    docs = _docs(spark, ["a", None, "bc"]).withColumns({"slot": F.lit("own"), "Shard": F.lit(7)})
    docs.write.parquet(str(tmp_path / "in" / "documents.parquet"))
    assert sharding.write_shards(docs, str(tmp_path / "shards")) == ("shard_", "slot_")
    assert {(r.slot, r.Shard) for r in spark.read.parquet(str(tmp_path / "shards")).collect()} == {("own", 7)}
    assert sorted(r.slot for r in sharding.document_shards(spark, str(tmp_path / "in")).collect())[0] == 0


def test_texts_that_share_an_id_are_not_lost(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (4, c)], "doc_id long, text string")
    kept = sorted(tuple(r) for r in minhash.without_near_duplicates(docs).collect())
    assert kept == [(1, a), (2, a), (2, b), (3, c)]
