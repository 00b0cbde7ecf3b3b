"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

TableReader = Callable[[str], DataFrame]

# Compression of the stored tables. Most of their bytes are random hexadecimal ids, which zstd halves
# and Spark's default, snappy, cannot shorten.
COMPRESSION = "zstd"


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df``, whose rows are counted while it is written, and a function that gives their number afterwards.

    Write it once and as it is: tasks before a shuffle may run twice, and their rows would count twice.
    """
    written = Observation()
    return df.observe(written, F.count(F.lit(1)).alias("n_rows")), lambda: written.get["n_rows"]


def parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def parquet_folder(spark: SparkSession, folder: str) -> TableReader:
    """A reader of the tables of ``folder`` by name."""
    return lambda name: parquet_table(spark, folder, name)
