import corpus_pipeline


def test_every_stage_gets_whole_texts_in_small_batches(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    usual = spark.conf.get(setting)
    note = lambda session, docs, folder: seen.append(session.conf.get(setting)) or docs
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", note), ("second", note)])
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 2
    assert seen == ["4m", "4m"] and spark.conf.get(setting) == usual
