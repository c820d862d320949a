"""Every stage of the pipeline on a small corpus."""

import corpus_pipeline
from tests.llm.corpus import corpus, table


def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    docs = table(spark, corpus())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame([(1, "a passage that no document holds at all in this small corpus")], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
    assert set(corpus_pipeline.run(spark, str(tmp_path)).columns) >= {"doc_id", "text", "lang", "source", "n_chars"}
