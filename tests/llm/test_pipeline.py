"""The stages in order over small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_end_in_sequences(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "stage")
        assert docs.columns == columns and 0.8 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.where("piece = 0").count() == before
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
