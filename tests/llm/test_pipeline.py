"""The whole corpus pipeline on a small folder of tables."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf_small), "test-stage")
        assert docs.columns == columns, name
        assert docs.select("doc_id").distinct().count() == docs.count() > before / 2, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert tokens.count() == docs.count()


def test_stages_tell_rows_with_null_and_repeated_ids_apart(spark, sf_small):
    # Made-up credentials for the test.
    secret = " token = abcdefghijkl"
    clean, first, second = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    leak = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("size(split(text, ' ')) > 12").first().text
    rows = [(None, clean), (None, "too short"), (None, first + secret), (None, f"{second} {leak}"), (5, second + secret), (5, second + secret)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {name: sorted(r.text for r in stage(spark, docs, sf_small).collect()) for name, stage in corpus_pipeline.STAGES[:-1]}
    texts = [text for _, text in rows]
    assert left == {
        "quality rules": sorted(t for t in texts if t != "too short"),
        "near duplicates": sorted(texts[:-1]),
        "benchmark decontamination": sorted(t for t in texts if leak not in t),
        "secret scans": sorted(t.replace(secret, " [assign]") for t in texts),
    }


def test_pipeline_of_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
