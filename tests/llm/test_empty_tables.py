"""Classifiers and the pipeline on tables without rows."""

import corpus_pipeline
from vaultspark.llm import quality, toxicity
from vaultspark.session import new_workspace


def test_classifiers_without_labels(spark):
    schema = "doc_id bigint, text string"
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for docs in (spark.createDataFrame([], schema), spark.createDataFrame([(1, "Some text."), (2, None)], schema)):
        good, toxic = quality.with_quality(docs, quality.fit_quality(docs, labels)), toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels))
        assert [r.score for r in good.collect()] == [r.score for r in toxic.collect()] == [0.5] * docs.count()


def test_pipeline_on_empty_documents(spark):
    folder = new_workspace(spark, "t_empty")
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
