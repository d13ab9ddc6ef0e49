"""The corpus stages on small rows: each one's decisions take effect."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.choice('abcdefgh')}{rng.choice('klmnop')}{rng.choice('qrstuv')}" for _ in range(n))
    clean = [text(60) for _ in range(40)]
    bench = text(20)
    texts = clean + [clean[0], clean[1] + " more", None, "123", text(10) + " " + bench]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for (_, stage), count in zip(corpus_pipeline.STAGES[:3], (43, 41, 40)):
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns and left.count() == count
    assert {r.doc_id for r in left.collect()} == set(range(40))
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert whole.columns == [*docs.columns, "shard", "slot"]
    assert {r.doc_id for r in whole.collect()} <= set(range(40))
    assert all("/shard=" in f for f in whole.inputFiles())


def test_copies_with_a_few_changed_words_are_dropped(spark, tmp_path):
    words = [f"word{i}" for i in range(100)]
    # Two of 100 words changed leave 86 of 106 shingles in common, 81 %; three leave 81 of 111, 73 %.
    changed = lambda *at: " ".join("other" if i in at else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, changed(30, 60)), (3, changed(20, 45, 75))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, str(tmp_path)).collect()} == {1, 3}
