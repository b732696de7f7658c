import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, folder).checkpoint()
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before.count(), name
        assert left.join(before, "doc_id", "left_anti").isEmpty(), name
    packed = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in left.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    left = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, folder)
        assert left.count() == 0, name
