"""Exact search for the largest inner products, with a ball tree in every shard of the vectors.

A ball with centre c and radius r holds no vector whose inner product with q exceeds
q.c + |q| r. The search visits balls in descending order of that bound and leaves out those that
cannot reach a query's k-th best score so far. Queries are first answered in one shard; the k-th
score found there is shared with the search of all other shards as their starting limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm.frames import stored

# Vectors under one tree, queries searched together, and vectors in a leaf.
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
LEAF_ROWS = 256

FOUND = "query_id bigint, vec_id bigint, score bigint"


class Ball:
    """A node: the rows below it, their centre and radius, and two halves unless it is a leaf."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.centre = own.mean(axis=0)
        distance = np.linalg.norm(own - self.centre, axis=1)
        self.radius = float(distance.max())
        self.rows, self.halves = rows, []
        if len(rows) > LEAF_ROWS:
            far = own[distance.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            order = np.argpartition(own @ (far - other), len(rows) // 2)
            self.halves = [Ball(vectors, rows[part]) for part in (order[: len(rows) // 2], order[len(rows) // 2 :])]

    def bound(self, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No row scores above this; a little is added for rounding."""
        top = queries @ self.centre + lengths * self.radius
        return top + np.abs(top) * 1e-9 + 0.5


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of each query's k best rows with at least its limit; -inf fills missing places."""
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    limits, lengths = limits.copy(), np.linalg.norm(queries, axis=1)

    def visit(ball: Ball, open_queries: np.ndarray) -> None:
        open_queries = open_queries[ball.bound(queries[open_queries], lengths[open_queries]) >= limits[open_queries]]
        if not len(open_queries):
            return
        if ball.halves:
            for half in sorted(ball.halves, key=lambda b: -b.bound(queries[open_queries], lengths[open_queries]).mean()):
                visit(half, open_queries)
            return
        own = queries[open_queries] @ vectors[ball.rows].T
        own[query_ids[open_queries][:, None] == ids[ball.rows]] = -np.inf
        every = np.concatenate([scores[open_queries], own], axis=1)
        every_id = np.concatenate([found[open_queries], np.broadcast_to(ids[ball.rows], own.shape)], axis=1)
        best = np.lexsort((every_id, -every), axis=1)[:, :k]
        scores[open_queries] = np.take_along_axis(every, best, 1)
        found[open_queries] = np.take_along_axis(every_id, best, 1)
        limits[open_queries] = np.maximum(limits[open_queries], scores[open_queries, -1])

    visit(Ball(vectors, np.arange(len(ids))), np.arange(len(queries)))
    return scores, found


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row for each vec_id with its components times ``scale``, rounded down; rows with unusable components go."""
    usable = F.expr("vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.where(usable).select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` vectors with the largest integer inner product, among all other rows.

    ``vectors`` needs vec_id and embedding; ``is_query`` is an SQL condition on vec_id. Components
    become floor(scale * x). A vector with a NULL, NaN or infinite component takes no part, and
    neither does a NULL one; shorter vectors count as zero in the components they lack. If a vec_id is
    repeated, its smallest vector counts, once. Scores must stay below 2**53. Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    """
    rows = stored(scaled_vectors(vectors, scale), "scaled-vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if(F.expr(is_query)), F.max(F.size("vector"))).first()
    shards, blocks, width = 1 + n // SHARD_ROWS, 1 + n_queries // BLOCK_QUERIES, width or 0

    padded = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    held = padded.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = held.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("shard").alias("home"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))
    spread = held.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), width)

    def answer(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not own.num_rows or not asked.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        query_ids = asked["query_id"].to_numpy()
        scores, found = search(own["vec_id"].to_numpy(), matrix(own["vector"]), query_ids, matrix(asked["query"]), asked["limit"].to_numpy(), k)
        there = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(query_ids, there.sum(axis=1)), "vec_id": found[there], "score": scores[there].astype(np.int64)})

    def in_shards(asked: DataFrame) -> DataFrame:
        return spread.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(answer, FOUND)

    least = F.lit(float("-inf"))
    at_home = in_shards(queries.select("*", F.col("home").alias("shard"), least.alias("limit")))
    kth = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth"))
    everywhere = queries.join(kth, "query_id", "left").withColumn("limit", F.coalesce("kth", least))
    everywhere = everywhere.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return in_shards(everywhere).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
