import corpus_pipeline


def test_stages_keep_the_columns_and_lose_only_what_they_reject(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, mid_root), name)
        assert docs.columns == columns and 0.6 * rows < docs.count() <= rows
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_root).collect()
    assert {i for r in packed for i in r.doc_ids} == {r.doc_id for r in docs.select("doc_id").collect()}
