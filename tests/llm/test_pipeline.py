"""The corpus pipeline on a small folder of documents."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark, small_dir):
    docs = before = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, before, small_dir)
        assert docs.columns == before.columns and docs.schema.simpleString() == before.schema.simpleString()
    assert 0 < corpus_pipeline.run(spark, small_dir).count()
