"""The corpus jobs with their production settings, as functions of ``(spark, folder of tables)``.

Each reads its whole table from the folder (``documents``, ``embeddings``,
``labels`` or ``conversations``) and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm import chat, language_id, mixing, ngram_join, packing, quality, repeated_bytes, repeated_text, token_alignment, toxicity, vector_dedup, vector_search
from vaultspark.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90% alike (Jaccard)."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def held_out() -> Column:
    """True for the fifth of the documents (by a checksum of the id) whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that shares 150% of all words among the sources, weighed 3, 1, 2."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), total_share=1.5)
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies", "doc.source")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that occur earlier in the corpus."""
    return repeated_text.without_repeated_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4096 words."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 100 == 0, k=10)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, repaired to legal turns and rendered for training."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that also start elsewhere in the corpus.

    ``removed`` lists the runs of bytes that go, as (start, end).
    """
    cut = repeated_bytes.without_repeated_bytes(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    spans = F.size("removed").cast("bigint")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``;
    left out, the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return token_alignment.alignment_counts(read_table(spark, data_dir, "documents"), *files)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those with a language (by a checksum of the id)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    named = language_id.with_language(docs.select("doc_id", "text"), language_id.fit_languages(docs.where(~kept_back)))
    return named.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score", "ambiguous")
