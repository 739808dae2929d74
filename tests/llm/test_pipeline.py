import corpus_pipeline


def test_pipeline_over_odd_documents(spark, odd_docs, tmp_path):
    """Every stage takes the columns, nulls and repeated rows of what the one before kept."""
    folder = str(tmp_path)
    odd_docs.selectExpr("*", "'xx' as lang", "'here' as source").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (5, 0, 0), (6, 1, 0), (9, 1, None), (99, 1, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    known = {r.doc_id for r in odd_docs.select("doc_id").collect()}
    assert set(packed.doc_id.dropna()) <= known and len(packed)
    assert (packed.doc_id == 6).sum() + (packed.doc_id == 1).sum() <= 1  # copies of one text
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]
