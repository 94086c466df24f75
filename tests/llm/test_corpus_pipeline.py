import corpus_pipeline


def test_each_stage_keeps_columns_and_only_drops_documents(spark, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet").cache()
    before = {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, smoke_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert 0 < len(rows) <= len(before)
        assert len({r.doc_id for r in rows}) == len(rows) and all(before[r.doc_id] == r.text for r in rows)


def test_run(spark, smoke_dir):
    packed = corpus_pipeline.run(spark, smoke_dir)
    assert packed.count() > 0 and packed.where("length > 2048").isEmpty()
