"""All steps from documents to tokens on small made-up rows."""

import os
import random

import corpus_pipeline


def test_each_step_takes_effect(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    good, other, shared, item = make(120), make(120), make(60), make(12)
    near = good.split(" ")
    near[3] = "changed"
    rows = [(1, good), (2, " ".join(near)), (3, "too short"), (4, None), (5, ""), (6, other + "\n" + shared),
            (7, make(100) + "\n" + shared), (8, make(80) + " " + item + " " + make(80)), (9, "same words " * 200)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "clash") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, key string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {1, 6, 7}


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
