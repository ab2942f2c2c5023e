"""The corpus pipeline on a small table."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.count() == before
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
