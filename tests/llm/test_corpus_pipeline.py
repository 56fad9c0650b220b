import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_has_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    columns, changed = docs.columns, 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns
        assert kept.select("doc_id").join(docs, "doc_id", "left_anti").count() == 0
        assert kept.exceptAll(docs).count() + docs.exceptAll(kept).count() > 0, name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_run_returns_the_last_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert {"doc_id", "sequence_id", "offset"} <= set(corpus_pipeline.run(spark, folder).columns)
