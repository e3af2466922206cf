import corpus_pipeline


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = [docs.select("doc_id").distinct().count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append(docs.select("doc_id").distinct().count())
    assert ids[0] == ids[1] > ids[2] >= ids[3] > ids[4] > 0


def test_whole_run_over_odd_rows(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert result.columns == ["doc_id", "token_ids", "decoded"]
    assert result.where("decoded IS NULL OR length(token_ids) % 4 <> 0").count() == 0 < result.count()
