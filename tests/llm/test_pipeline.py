"""The whole corpus pipeline on a small made-up folder."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    text = lambda n=60: " ".join(rng.choice("harbour town ship old the of and to sea wind rain house road".split()) + str(rng.randint(0, 999)) for _ in range(n))
    passage, item = text(20), "How many crates of green apples did the old captain carry from the ship to the harbour market before noon?"
    good = [text() for _ in range(40)]
    # made up for the test: a text without words, a copy, a text with a passage of an earlier one, and one that holds a benchmark item
    texts = [*good, "", None, good[3], f"{text()} {passage}", f"{text()} {passage} {text()}", f"{text(10)} {item} {text(10)}"]
    docs = spark.createDataFrame([(k, t, len(t or ""), 0.5, "own") for k, t in enumerate(texts)], "doc_id long, text string, n_chars long, junk double, toxic string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [*range(40), 43, 44]
    assert all(got[k].text == good[k] for k in range(40))
    assert passage in got[43].text and passage not in got[44].text and got[44].n_tokens == len(got[44].ids) // 4
