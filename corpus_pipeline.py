"""Prepare documents for training: quality rules, deduplication by line, text and passage, packing.

Each stage takes (spark, docs, folder) and returns documents with the same columns, except the
last, which returns packed token pieces. The first adds a unique row_id, by which the others match
rows: a doc_id may be NULL or repeated. ``run`` writes each stage's result to the shared folder and
reads it again for the next. Call single stages the same way: the second one removes the numbered rows that
the first one stored, unless its own input reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import documents, stored, tokenizer_file, written
from ordermart.llm.line_dedup import deduplicate_lines
from ordermart.llm.packing import pack_documents
from ordermart.llm.perplexity import judge_quality
from ordermart.llm.similarity_join import near_duplicates
from ordermart.llm.substring_dedup import remove_repeats
from ordermart.session import run_dir
from ordermart.sources.fs import remove_own

# Folders of numbered rows that this process has made.
_numbered: list[str] = []


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique row_id in the order of doc_id, then of the rows as read; NULL comes last.

    Sorting by position too lets a doc_id with very many rows go to several tasks. The result is
    stored, since reading the rows again could number them differently.
    """
    placed = docs.withColumn("row_id", F.monotonically_increasing_id())
    _numbered.append(run_dir(docs.sparkSession, "row-ids"))
    return written(placed.orderBy(F.asc_nulls_last("doc_id"), "row_id").withColumn("row_id", F.monotonically_increasing_id()), f"{_numbered[-1]}/rows")


def remove_numbered_rows(docs: DataFrame) -> None:
    """Remove the folders of :func:`with_row_ids` that ``docs`` does not read; each is a copy of all texts."""
    read = docs.inputFiles()
    for folder in [folder for folder in _numbered if not any(folder.rsplit("/", 1)[1] in file for file in read)]:
        remove_own(docs.sparkSession, folder)
        _numbered.remove(folder)


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` as the operators take them, each row a document of its own."""
    return docs.withColumn("doc_id", F.col("row_id")).drop("row_id")


def with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with their rows' new texts (doc_id, text), and n_chars to match."""
    joined = docs.drop("text", "n_chars").join(texts.select(F.col("doc_id").alias("row_id"), "text"), "row_id")
    return joined.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and their language's perplexity bands, with row_ids."""
    docs = with_row_ids(docs)
    return docs.join(judge_quality(by_row(docs)).where("kept").select(F.col("doc_id").alias("row_id")), "row_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that three or more share."""
    remove_numbered_rows(docs)
    return with_texts(docs, deduplicate_lines(by_row(docs), run_dir(spark, "line-index")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row by row_id, so the smallest doc_id, of each near-duplicate class."""
    return docs.join(near_duplicates(by_row(docs)).where("doc_id = class_id").select(F.col("doc_id").alias("row_id")), "row_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that a smaller row_id has."""
    return with_texts(docs, remove_repeats(by_row(docs)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces in sequences of at most 1024 tokens, with their documents' doc_id and row_id."""
    pieces = pack_documents(by_row(docs), tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("doc_id", "row_id")
    return pieces.join(docs.select("row_id", "doc_id"), "row_id").select("doc_id", *pieces.columns)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
