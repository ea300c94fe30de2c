"""The corpus pipeline from documents to tokens."""

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left, columns = {r["doc_id"] for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= left, name
        assert len(ids) > 0.5 * len(left), name
        assert docs.columns == (["doc_id", "n_tokens", "ids"] if name == "tokens" else columns)
        left = set(ids)


def test_an_empty_table_goes_through(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
    assert docs.count() == 0
