"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products from lookup tables, as in the method of the Four Russians. Each
vector is kept as bit planes: byte (p, g) holds bit p of the eight components of group g. An anchor has
a table for each group with the sum of its components over every subset of the eight. So one lookup
adds eight products of a bit plane, and planes are added up by doubling.

Anchors meet all vectors in tiles of one shard of vectors and one block of anchors. A first pass finds
each anchor's positives, a second one the negatives within the bounds that the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm.frames import stored

# The largest tile, and the part of it whose scores are held at once.
SHARD_ROWS, BLOCK_ANCHORS = 65_536, 16_384
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1024, 64

PACKED = "vec_id bigint, label int, vector array<bigint>, planes binary"


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Each row's bytes, plane by plane from the sign down, for rows of a multiple of eight integers."""
    bits = vectors[:, None, :] >> np.arange(planes - 1, -1, -1)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").reshape(len(vectors), -1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of each anchor's components over all subsets of each group: (group, subset, anchor)."""
    grouped = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(grouped), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + grouped[:, i, None]
    return sums


def inner_products(codes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores (anchor, row) of rows given by their bit planes (row, plane, group)."""
    scores = np.empty((sums.shape[2], len(codes)), sums.dtype)
    for first in range(0, len(codes), ROWS_AT_ONCE):
        own = codes[first : first + ROWS_AT_ONCE]
        total = np.zeros((len(own), sums.shape[2]), sums.dtype)
        found = np.empty_like(total)
        for plane in range(own.shape[1]):
            total <<= 1
            for group, table in enumerate(sums):
                np.take(table, own[:, plane, group], axis=0, out=found, mode="clip")
                total += found
            if plane == 0:
                # The highest bit of a two's complement counts negative.
                np.negative(total, out=total)
        scores[:, first : first + len(own)] = total.T
    return scores


def best(scores: np.ndarray, ids: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest eligible scores, ties by smaller id."""
    at = np.flatnonzero(eligible)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def packed_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows, one for each vec_id, with integer components and their bit planes."""
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), whole.alias("vector"))
    single = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "whole-vectors")
    width, low, high = single.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width, planes = -(-(width or 1) // 8) * 8, 1 + max(int(high or 0).bit_length(), (-int(low or 0) - 1).bit_length() if (low or 0) < 0 else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), width)
            codes = [row.tobytes() for row in bit_planes(matrix, planes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], ["vec_id", "label", "vector", "planes"])

    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    return stored(single.select("vec_id", "label", padded.alias("vector")).mapInArrow(run, PACKED), "packed-vectors")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the highest scoring rows of other labels within a band.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is an SQL condition on vec_id. Components
    become floor(scale * x), and scores are integer inner products with the anchor. An anchor's
    positives are its ``positives`` best other rows of the same label. A negative scores between
    ``band[0]`` and ``band[1]`` percent of the positive, so it is hard but unlikely to be mislabelled.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score; ties go to
    the smaller vec_id, and a pair without such rows has none in the result.

    Rows with a NULL vec_id or label, or with a NULL, NaN or infinite component, take no part. Shorter
    vectors count as zero in the components they lack. If a vec_id is repeated, its row with the
    smallest label, then vector, counts. Scores must stay below 2**62.
    """
    spark = vectors.sparkSession
    rows = packed_vectors(vectors, scale)
    n, n_anchors = rows.agg(F.count("*"), F.count_if(F.expr(is_anchor))).first()
    shards = max(-(-n // SHARD_ROWS), min(2 * spark.sparkContext.defaultParallelism, 1 + n // ROWS_AT_ONCE))
    blocks = 1 + n_anchors // BLOCK_ANCHORS

    def copies(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = rows.select("vec_id", "label", "planes", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), copies(blocks).alias("block"))
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    low, high = band

    def in_tiles(asked: DataFrame, choose: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
        """Rows that ``choose`` takes from the scores of each anchor of ``asked`` with each tile."""
        fields = [part.split()[0] for part in schema.split(", ")]

        def run(own: pa.Table, questions: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if own.num_rows and questions.num_rows:
                ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
                anchor_rows = questions.to_pylist()
                matrix = np.array([row["vector"] for row in anchor_rows])
                codes = np.frombuffer(b"".join(own["planes"].to_pylist()), np.uint8).reshape(len(ids), -1, matrix.shape[1] // 8)
                # No sum on the way exceeds the total of an anchor's components times the largest power.
                small = int(np.abs(matrix).sum(axis=1).max()) << codes.shape[1] < 1 << 31
                for first in range(0, len(matrix), ANCHORS_AT_ONCE):
                    part = matrix[first : first + ANCHORS_AT_ONCE].astype(np.int32 if small else np.int64)
                    for anchor, scores in zip(anchor_rows[first:], inner_products(codes, subset_sums(part)), strict=False):
                        found += choose(anchor, scores.astype(np.int64), ids, labels)
            columns = list(zip(*found, strict=True)) or [()] * len(fields)
            return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(fields, columns, strict=True)})

        spread = asked.withColumn("shard", copies(shards))
        return held.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInArrow(run, schema)

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        for i in best(scores, ids, (labels == anchor["anchor_label"]) & (ids != anchor["anchor_id"]), positives):
            yield anchor["anchor_id"], ids[i], scores[i]

    def other_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        other = labels != anchor["anchor_label"]
        for positive in anchor["positives"]:
            limit = positive["positive_score"]
            for i in best(scores, ids, other & (100 * scores >= low * limit) & (100 * scores <= high * limit), negatives):
                yield anchor["anchor_id"], positive["positive_id"], ids[i], limit, scores[i]

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = in_tiles(anchors, same_label, "anchor_id bigint, positive_id bigint, positive_score bigint").withColumn("place", place).where(F.col("place") <= positives)
    chosen = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # The second pass reads the positives twice over, so they are stored.
    asked = anchors.join(stored(chosen, "positives"), "anchor_id")
    found = in_tiles(asked, other_label, "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
