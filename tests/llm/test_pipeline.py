"""The corpus pipeline removes toxic, poor and repeated documents and packs all others whole."""
import random

import corpus_pipeline


def _text(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def test_pipeline_keeps_and_packs_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    texts = {i: _text(rng, 60) for i in range(200)}
    texts |= {300 + i: _text(rng, 50) + " vile slur" * 5 for i in range(100)}  # made up as toxic for the test
    texts |= {500: texts[7], 501: "too short", 502: None, 503: "", 504: _text(rng, 5000)}
    rows = [(i, t, "en", f"site{i % 5}", "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(300 <= i < 400)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept == {*range(200), 504}
    assert sum(r.length for r in packed if r.doc_id == 504) > 5000
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
