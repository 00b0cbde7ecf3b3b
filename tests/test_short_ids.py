"""Stored tables and shuffled rows stay small although most of their bytes are random ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordermart.functions.columns import with_short_ids
from ordermart.sources.catalog import Warehouse
from ordermart.sources.lake import snapshot_path, write_snapshot

HEX = "0123456789abcdef0123456789abcdef"

# Made-up ids at the edges of the short form: its length, its padding, and texts like the bytes of another id.
ODD_IDS = [
    None, "", "a", "a\0", "a\0\0", "x" * 14, "x" * 14 + "\0", "x" * 15, "x" * 15 + "\0", "x" * 16, "x" * 17,
    HEX, HEX.upper(), HEX + "0", HEX[:16], HEX[:31] + "g", "a" * 32, "6" * 32, "f" * 16, "é" * 16, "é" * 8,
]


def test_short_ids_give_every_text_back_and_keep_values_apart(spark):
    rows = spark.createDataFrame([(i, i, n) for n, i in enumerate(ODD_IDS * 2)], "order_id string, note string, n_id bigint")
    got = with_short_ids(lambda df: df.repartition(3, "order_id"), rows)
    assert got.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [(i, i, n) for n, i in enumerate(ODD_IDS * 2)]
    ids = rows.select("order_id")
    assert with_short_ids(lambda df: df.distinct(), ids).count() == len(ODD_IDS)
    joined = with_short_ids(lambda a, b: a.join(b, "order_id"), ids, ids)
    assert joined.count() == 4 * (len(ODD_IDS) - 1)


def test_hexadecimal_ids_are_shuffled_as_half_their_bytes(spark):
    seen = []

    def build(df):
        seen.extend(df.select(F.octet_length("order_id"), F.octet_length("note")).first())
        return df

    with_short_ids(build, spark.createDataFrame([(HEX, HEX)], "order_id string, note string"))
    assert seen == [16, 32]


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_random_ids_are_stored_in_little_more_than_half_their_length(spark, scratch_dir):
    n = 20000
    ids = spark.range(n, numPartitions=1).select(F.md5(F.col("id").cast("string")).alias("order_id"), F.lit("2024-05").alias("month"))
    write_snapshot(ids, f"{scratch_dir}/lake", "orders", "2024-05-01")
    wh = Warehouse.open(spark, f"t_{os.path.basename(scratch_dir).replace('-', '_')}", f"{scratch_dir}/wh")
    wh.publish_table(ids, "whole")
    wh.publish_partitions(ids, "by_month", "month")
    wh.publish_partitions(ids, "by_month_in_buckets", "month", buckets=("order_id", 2))
    wh.publish_bucketed(ids, "in_buckets", "order_id", 2)
    folders = [snapshot_path(f"{scratch_dir}/lake", "orders", "2024-05-01")]
    folders += [f"{scratch_dir}/wh/{t}" for t in ("whole", "by_month", "by_month_in_buckets", "in_buckets")]
    for folder in folders:
        assert 0 < _bytes(folder) < 0.7 * 32 * n, folder
