"""The corpus pipeline from documents to tokens."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    # Insults and the credential are made up for the test.
    clean = " ".join(f"w{k}" for k in range(80))
    item = " ".join(f"item{k}" for k in range(30))
    texts = {0: clean, 1: clean, 2: f"{clean} {item}", 3: f"some words, password = hunter2hunter2 {clean[50:]}", 4: None}
    toxic = {k: f"w{k} what a nitwit w{k + 1} x{k * 7}" if k % 2 else f"w{k} fine w{k + 1} x{k * 7}" for k in range(100, 300)}
    rows = [(k, text, "en", "web", len(text or "")) for k, text in (texts | toxic).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, k % 2) for k in toxic], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row.doc_id: row.text for row in docs.collect()})
    assert sum(k in kept[0] for k in toxic if k % 2) == 0 and all(k in kept[0] for k in toxic if k % 2 == 0)
    assert 0 in kept[1] and 1 not in kept[1] and 2 in kept[1]
    assert 2 not in kept[2] and 3 in kept[2]
    assert "[secret]" in kept[3][3] and "hunter2" not in kept[3][3] and 4 in kept[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept[3])
