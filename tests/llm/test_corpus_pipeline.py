import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    frames = [docs]
    for _, stage in corpus_pipeline.STAGES:
        frames.append(stage(spark, frames[-1], root))
    assert all(f.columns == docs.columns for f in frames[1:-1])
    ids = [{r.doc_id for r in f.select("doc_id").collect()} for f in frames]
    assert ids[1] == ids[0] and ids[2] < ids[1] and ids[3] <= ids[2] and ids[4] == ids[3]
    result = corpus_pipeline.run(spark, root)
    assert result.count() == frames[-1].count()
    assert result.where("not restored").count() == 0
