"""Ready-made queries over ``<folder>/documents.parquet`` and its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import infill, language_id, line_dedup, packing, perplexity, similarity_join, substring_dedup, token_counts, toxicity, vector_search, word_bpe
from ordermart.llm.frames import documents, tokenizer_file
from ordermart.session import run_dir


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded by the word BPE."""
    return word_bpe.encode_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), digests=True)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that three or more share; each stays in its largest doc_id."""
    kept = line_dedup.deduplicate_lines(documents(spark, folder), run_dir(spark, "line-index"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 13 words and more that a smaller doc_id has."""
    kept = substring_dedup.remove_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, perplexities and the quality verdict of all documents."""
    return perplexity.judge_quality(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of all documents."""
    return similarity_join.near_duplicates(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them; the others are held out."""
    found = language_id.identify_languages(documents(spark, folder), "crc32(cast(doc_id AS string)) % 4 <> 2")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learned from two thirds of the labels; the others are held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(documents(spark, folder), labels, "crc32(cast(doc_id AS string)) % 3 <> 1")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth vec_id."""
    return vector_search.top_inner_products(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 100 = 0")


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of all documents, with digests of the new texts and of the originals restored from them."""
    made = infill.fill_in_middle(documents(spark, folder))
    original = infill.restored(F.col("text"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they have more than 1024 tokens."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
