"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: the documents its
predecessor kept, and the folder of tables, which also holds the labels.
``run`` writes each stage's result to the shared folder before the next
one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm import mixing, ngram_join, packing, quality, repeated_text
from vaultspark.llm.batches import unused_name
from vaultspark.llm.queries import held_out
from vaultspark.session import join_path, new_workspace
from vaultspark.sources.tables import read_table

#: Documents scoring below this are dropped.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels").where(~held_out()))
    score = unused_name(docs.columns, "score")
    return quality.with_quality(docs, model).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, of the smallest id, of each group whose 5-word shingles are at least 80% alike.

    Ids may repeat or be null, so rows get keys of their own; they are
    stored with them, so that every later read finds the same keys.
    """
    columns, key = docs.columns, unused_name(docs.columns, "row_key")
    path = join_path(new_workspace(spark, "keyed_documents"), "documents")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    docs = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row_key"))
    groups = ngram_join.near_duplicates(docs.select(place.alias("place"), "text"), "place", shingle_words=5, percent=80)
    later = groups.where("place <> component_id").select(F.col("place.row_key").alias(key))
    return docs.join(later, key, "left_anti").select(*columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines and sentences that occur earlier in the corpus; documents with nothing left go."""
    cut = repeated_text.without_repeated_text(docs)
    kept = cut.where((F.size(cut.columns[-1]) == 0) | (F.trim("text") != "")).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources, weighed 3, 1, 2, share 150% of all words."""
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), total_share=1.5).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_text),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
