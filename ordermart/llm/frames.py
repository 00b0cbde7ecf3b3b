"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermart.session import run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


# Spark then deletes an action's shuffle files when it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to ``path`` and read back."""
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor re-reads files instead of repeating the work before them.
    """
    return written(df, f"{run_dir(df.sparkSession, label)}/rows")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """A text column as Python strings; NULL counts as empty."""
    return [text or "" for text in column.to_pylist()]


def text_groups(texts: list[str], characters: int, most: int = 1 << 30) -> Iterator[list[str]]:
    """Consecutive texts in groups of about so many characters, and at most ``most`` texts."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters or len(group) == most:
            yield group
            group, size = [], 0
    if group:
        yield group
