"""Remove lines that repeat across documents, on an index that documents can enter and leave.

The index holds one exact reference per distinct line and document, split over shards by the
line's hash. Each shard also has a cuckoo filter of its repeated lines. Tasks ask the filters first, as
many at a time as fit in memory: they show that most lines are certainly not repeated, and only the
others are looked up in the exact table. Deleting documents lowers the counts and takes lines that are
no longer repeated out of the filters, so later results are as if the documents had never come.

The number of shards grows with the repeated lines. Each change ends by writing a small row of state,
with which a later session can open the index again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.cuckoo import CuckooFilter
from ordermart.llm.frames import stored, texts_of, written

REFERENCES = "doc_id bigint, high bigint, low bigint"
COUNTS = "high bigint, low bigint, n_docs bigint, last_doc bigint"
FILTERS = "shard int, tables array<binary>"

STATE = "step int, min_docs int, min_chars int, shards int, references array<string>, counts string, filters string"

# Bytes of filters that are sent to every task at once; the lines that pass then meet the next ones.
FILTER_BYTES = 64 << 20

# Repeated lines in a shard, on average, before the shards are doubled.
SHARD_LINES = 100_000


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """The 128-bit hash of each line's key, None for keys under ``min_chars`` code points.

    The key is the line without ASCII white space at both ends, A to Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in text.split("\n"):
        key = line.encode().strip().lower() if len(line) >= min_chars else b""
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return keys


def halves(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two signed 64-bit numbers."""
    return np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)


class LineIndex:
    """Which documents hold which lines; kept as Parquet under ``folder``.

    ``min_docs`` documents make a line a repeated one; lines under ``min_chars`` code points are
    never repeated. Rows without doc_id are not counted; rows with the same doc_id are one document.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, min_chars: int = 20, shards: int = 16):
        self.spark, self.folder = spark, folder
        self.min_docs, self.min_chars, self.shards = min_docs, min_chars, shards
        self.step = 0
        self.names: dict[str, list[str]] = {"references": [], "counts": [], "filters": []}
        self.references = spark.createDataFrame([], REFERENCES)
        self.counts = spark.createDataFrame([], COUNTS)
        self.filters = spark.createDataFrame([], FILTERS)

    @classmethod
    def opened(cls, spark: SparkSession, folder: str) -> LineIndex:
        """The index under ``folder`` as its last complete change left it."""
        state = spark.read.schema(STATE).parquet(f"{folder}/state-*").orderBy(F.desc("step")).first()
        index = cls(spark, folder, state["min_docs"], state["min_chars"], state["shards"])
        index.step = state["step"]
        index.names = {"references": state["references"], "counts": [state["counts"]], "filters": [state["filters"]]}
        read = lambda name, schema: spark.read.schema(schema).parquet(*(f"{folder}/{part}" for part in index.names[name]))
        index.references, index.counts, index.filters = read("references", REFERENCES), read("counts", COUNTS), read("filters", FILTERS)
        return index

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of ``docs`` (doc_id, text), whose doc_ids must not be in the index yet."""
        before = self.names["references"]
        new = self._write(self._references(docs).distinct(), "references")
        self.names["references"] = before + self.names["references"]
        self.references = self.references.unionByName(new) if before else new
        added = new.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if before:
            added = self.counts.unionByName(added).groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        self._advance(added)

    def delete(self, docs: DataFrame) -> None:
        """Take out all lines of the documents whose doc_id is in ``docs``."""
        gone = docs.select(F.col("doc_id").cast("bigint")).distinct()
        self.references = self._write(self.references.join(gone, "doc_id", "left_anti"), "references")
        self._advance(self.references.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """``docs`` without their repeated lines, each of which stays in its largest doc_id only.

        Returns doc_id, n_lines (before), n_dropped and text (lines that stay, joined by newlines).
        A NULL or empty text is one empty line.
        """
        docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        repeated = self.counts.where(F.col("n_docs") >= self.min_docs).select("high", "low", "last_doc")
        drops = (
            self._likely(docs)
            .join(repeated, ["high", "low"])
            .where("doc_id < last_doc")
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct("high", "low")).alias("drops"))
        )
        drops = stored(drops, "repeated-lines")
        min_chars = self.min_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text, drops in zip(texts_of(batch["text"]), batch["drops"].to_pylist(), strict=True):
                    lines, kept = text.count("\n") + 1, text
                    if drops:
                        gone = {np.array([d["high"], d["low"]]).tobytes() for d in drops}
                        stay = [line for line, key in zip(text.split("\n"), line_keys(text, min_chars), strict=True) if key not in gone]
                        kept = "\n".join(stay)
                        rows.append((lines, lines - len(stay), kept))
                    else:
                        rows.append((lines, 0, kept))
                lines, dropped, kept = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

        return docs.join(drops, "doc_id", "left").mapInArrow(run, "doc_id bigint, n_lines bigint, n_dropped bigint, text string")

    def _likely(self, docs: DataFrame) -> DataFrame:
        """The distinct lines of each row that may be repeated, as the filters of all shards tell."""
        size = F.aggregate("tables", F.lit(0).cast("bigint"), lambda n, table: n + F.length(table))
        groups: list[list[int]] = [[]]
        held = 0
        for shard, n in self.filters.select("shard", size).orderBy("shard").collect():
            if held + n > FILTER_BYTES and groups[-1]:
                groups.append([])
                held = 0
            groups[-1].append(shard)
            held += n
        lines = None
        for group in groups:
            others = {shard for own in groups if own is not group for shard in own}
            screen = {row["shard"]: row["tables"] for row in self.filters.where(F.col("shard").isin(group)).collect()}
            lines = self._references(docs, screen, others) if lines is None else self._screened(lines, screen, others)
            if len(groups) > 1:
                # Tasks then hold the filters of one group at a time.
                lines = stored(lines, "likely-lines")
        return lines

    def _screened(self, lines: DataFrame, screen: dict[int, list[bytes]], others: set[int]) -> DataFrame:
        """``lines`` (REFERENCES) that the filters may hold, and those of the ``others`` among the shards."""
        may_hold = self._screen(screen, others)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            test = may_hold()
            for batch in batches:
                keys = np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()], axis=1)
                yield batch.filter(pa.array(test(keys)))

        return lines.mapInArrow(run, REFERENCES)

    def _screen(self, screen: dict[int, list[bytes]], others: set[int]) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
        """For tasks: loads the filters, and returns a function that tells which keys may be repeated."""
        sent, shards = self.spark.sparkContext.broadcast(screen), self.shards

        def load() -> Callable[[np.ndarray], np.ndarray]:
            filters = {shard: CuckooFilter.loaded(tables) for shard, tables in sent.value.items()}
            open_shards = np.isin(np.arange(shards), list(others))

            def test(keys: np.ndarray) -> np.ndarray:
                owner = keys[:, 1] % shards
                likely = open_shards[owner]
                order = np.argsort(owner, kind="stable")
                bounds = np.searchsorted(owner[order], np.arange(shards + 1))
                for shard, held in filters.items():
                    own = order[bounds[shard] : bounds[shard + 1]]
                    likely[own] = held.may_hold(keys[own, 0])
                return likely

            return test

        return load

    def _references(self, docs: DataFrame, screen: dict[int, list[bytes]] | None = None, others: set[int] = frozenset()) -> DataFrame:
        """The distinct lines of each row; with ``screen``, only those that may be repeated."""
        min_chars = self.min_chars
        may_hold = None if screen is None else self._screen(screen, others)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            test = None if may_hold is None else may_hold()
            for batch in batches:
                found = [list(set(filter(None, line_keys(text, min_chars)))) for text in texts_of(batch["text"])]
                keys = halves([key for own in found for key in own])
                owners = np.repeat(np.arange(len(found)), [len(own) for own in found])
                if test is not None:
                    likely = test(keys)
                    keys, owners = keys[likely], owners[likely]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owners)), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc_id", "high", "low"])

        known = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
        return known.mapInArrow(run, REFERENCES)

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a table of the index; a change that was stopped half-way leaves only a table that no state names."""
        self.names[name] = [f"{name}-{self.step + 1}-{uuid.uuid4().hex[:8]}"]
        return written(rows, f"{self.folder}/{self.names[name][0]}")

    def _advance(self, counts: DataFrame) -> None:
        """Make ``counts`` the exact table, bring the filters in line with it, and write the new state."""
        old, self.counts = self.counts, self._write(counts, "counts")
        is_repeated = F.col("n_docs") >= self.min_docs
        now = self.counts.where(is_repeated).select("high", "low", F.lit(True).alias("repeated"))
        shards = self.shards
        n_repeated = now.count()
        while n_repeated > shards * SHARD_LINES:
            shards *= 2
        if self.step and shards == self.shards:
            was = old.where(is_repeated).select("high", "low")
            now = now.join(was, ["high", "low"], "left_anti").unionByName(was.join(now, ["high", "low"], "left_anti").withColumn("repeated", F.lit(False)))
            filters = self.filters
        else:
            filters = self.filters.limit(0)
        self.shards = shards
        changes = now.withColumn("shard", F.pmod("low", F.lit(shards)).cast("int"))

        def update(held: pa.Table, changed: pa.Table) -> pa.Table:
            keys, repeated = changed["high"].to_numpy(), changed["repeated"].to_numpy().astype(bool)
            shard = CuckooFilter.loaded(held["tables"][0].as_py()) if held.num_rows else CuckooFilter.sized(len(keys))
            shard.remove(keys[~repeated])
            shard.add(keys[repeated])
            number = (held if held.num_rows else changed)["shard"][0].as_py()
            return pa.table({"shard": pa.array([number], pa.int32()), "tables": pa.array([shard.saved()], pa.list_(pa.binary()))})

        self.filters = self._write(filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, FILTERS), "filters")
        self.step += 1
        state = (self.step, self.min_docs, self.min_chars, self.shards, self.names["references"], self.names["counts"][0], self.names["filters"][0])
        written(self.spark.createDataFrame([state], STATE).coalesce(1), f"{self.folder}/state-{self.step}-{uuid.uuid4().hex[:8]}")


def deduplicate_lines(docs: DataFrame, folder: str, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Index ``docs`` under ``folder`` (which must not exist) and remove their repeated lines."""
    index = LineIndex(docs.sparkSession, folder, min_docs, min_chars)
    index.insert(docs)
    return index.deduplicate(docs)
