import os

import corpus_pipeline


def test_stages_keep_their_promises(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.dtypes == docs.dtypes
        counts.append((docs.count(), out.count()))
        docs = out
    assert all(0 < after <= before for before, after in counts)
    assert counts[2][0] == counts[2][1]  # lines go, documents stay
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_run_writes_every_stage(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).count() > 0
