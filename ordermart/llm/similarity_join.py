"""Groups of texts whose word shingles overlap, found by chosen paths.

A text is the set of its five-word shingles. Every run samples about one shingle of each set by a
hash that all sets share, so similar sets tend to choose the same one and meet in its bucket.
Buckets that stay large, as with a passage in many texts, are split again on further sampled
shingles. Small ones are compared in full. Runs are repeated until the expected recall is reached.

Within buckets, texts are compared by a sketch of 64 bytes, which leaves some room below the
threshold. Only groups that hold together by their sketches are then compared by their shingle sets,
which decide. So a set travels once, however many buckets it is in.

Texts with equal sets count as one in all comparisons. Large groups of texts that really are
similar are compared in blocks, spread over tasks, of which only one row per text comes back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import stored, texts_of
from ordermart.llm.substring_dedup import mixed, word_hashes

# Buckets above this size are split again, at most so many times; sets are compared in such blocks.
LARGE = 1000
SPLITS = 2

# A sketch has one bit for each of so many points on each of so many circles of hashes.
CIRCLES = 8
POINTS = 64

# Sketches may show a similarity lower than the true one by this much.
ROOM = 0.18

# Bytes of text whose shingles are hashed in one go, and shingles held as columns of a matrix.
HASHED_TOGETHER = 4 << 20
COLUMNS = 4096

# An odd number that tells circles and points apart.
BIT_STEP = 0x9E3779B97F4A7C15

COMPARED = "rep bigint, root bigint, links bigint"


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words, counts = word_hashes([text.encode() for text in texts], bits=64)
    sets, start = [], 0
    for n in counts.tolist():
        own = words[start : start + n]
        start += n
        length = min(size, n)
        hashes = np.full(n - length + 1 if n else 0, length, np.uint64)
        for i in range(length):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + own[i : i + len(hashes)]
        sets.append(np.unique(mixed(hashes)))
    return sets


def short(tokens: np.ndarray) -> np.ndarray:
    """A set with 32 bits per shingle, which is what travels between tasks.

    In one pair of long texts in thousands, two shingles then count as one.
    """
    return np.unique((tokens >> np.uint64(32)).astype(np.uint32))


def chosen(tokens: np.ndarray, path: int, share: float) -> np.ndarray:
    """The paths that go on from ``path`` with a token, each token with probability ``share`` / n."""
    scattered = mixed(tokens ^ np.uint64(path))
    return scattered[scattered <= np.uint64(min(1.0, share / max(1, len(tokens))) * (2**64 - 2048))]


def sketches(sets: list[np.ndarray]) -> list[bytes | None]:
    """A bit string per set; of two sets' bits, a share of (1 + Jaccard similarity) / 2 agree.

    Each circle scatters the tokens anew. A point stands for the first token at or after it, which
    two sets have in common as often as they are similar, and stores one bit of that token's hash.
    """
    tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)) * POINTS, [len(own) for own in sets])
    none, bits = np.uint64(2**64 - 1), []
    for circle in range(CIRCLES):
        scattered = mixed(tokens + np.uint64((circle + 1) * BIT_STEP % 2**64))
        least = np.full(len(sets) * POINTS, none)
        np.minimum.at(least, owner + (scattered // np.uint64(2**64 // POINTS)).astype(np.int64), scattered)
        after = np.minimum.accumulate(least.reshape(-1, POINTS)[:, ::-1], axis=1)[:, ::-1]
        nearest = np.where(after == none, after[:, :1], after)
        bits.append(mixed(nearest + np.arange(POINTS, dtype=np.uint64) * np.uint64(BIT_STEP)) & np.uint64(1))
    packed = np.packbits(np.concatenate(bits, axis=1).astype(np.uint8), axis=1)
    return [row.tobytes() if len(own) else None for row, own in zip(packed, sets, strict=True)]


def agreeing(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sketches, as rows of 64-bit numbers, allow for a similarity of ``threshold``."""
    differing = np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
    return differing <= CIRCLES * POINTS * (1 - threshold + ROOM) / 2


def set_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each batch with its texts' shingle sets, a few megabytes of text at a time."""
    for batch in batches:
        texts, first, held = texts_of(batch["text"]), 0, 0
        for i, text in enumerate(texts):
            held += len(text)
            if held >= HASHED_TOGETHER or i + 1 == len(texts):
                yield batch.slice(first, i + 1 - first), shingle_sets(texts[first : i + 1], size)
                first, held = i + 1, 0


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set on the left shares with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    sets = [*left, *right]
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    order = np.argsort(tokens, kind="stable")
    new = np.r_[True, tokens[order][1:] != tokens[order][:-1]]
    number = np.cumsum(new) - 1
    shared = np.bincount(number) > 1
    kept = shared[number]
    column, owner = (np.cumsum(shared) - 1)[number[kept]], owner[order][kept]
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        out += block[: len(left)] @ block[len(left) :].T
    return out


def similar_sets(left: list[bytes], right: list[bytes], threshold: float) -> np.ndarray:
    """Which sets on the left reach the similarity with which on the right."""
    sides = [[np.frombuffer(x, np.uint32) for x in side] for side in (left, right)]
    a, b = (np.array([len(own) for own in side], np.float64) for side in sides)
    common = overlaps(*sides)
    return common >= threshold * (a[:, None] + b - common) - 1e-6


def similar_sketches(left: list[bytes], right: list[bytes], threshold: float) -> np.ndarray:
    """Which texts on the left may reach the similarity with which on the right."""
    a, b = (np.frombuffer(b"".join(side), np.uint64).reshape(len(side), -1) for side in (left, right))
    return np.stack([agreeing(row, b, threshold) for row in a])


def linked(contents: list[bytes], blocks: np.ndarray, similar: Callable, threshold: float) -> np.ndarray:
    """Which pairs are similar; between two blocks if there are two, else all."""
    out = np.zeros((len(contents), len(contents)), bool)
    sides = [np.flatnonzero(blocks == b) for b in np.unique(blocks)]
    left, right = sides[0], sides[-1]
    out[np.ix_(left, right)] = similar([contents[i] for i in left], [contents[i] for i in right], threshold)
    out |= out.T
    np.fill_diagonal(out, False)
    return out


def compare_cells(members: DataFrame, contents: DataFrame, similar: Callable, threshold: float) -> DataFrame:
    """Compare all texts within each group of ``members`` (bucket, n, rep, copies).

    ``similar`` compares their ``contents`` (rep, content), which are sets or sketches. Returns for every text and cell its smallest linked text (``root``, through others if need be)
    and how many texts it links to there. Groups above LARGE are cut into blocks and each pair of
    blocks is a cell of its own.
    """
    blocks = F.ceil(F.col("n") / LARGE)
    spread = members.withColumn("block", F.pmod(F.xxhash64("rep"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), (blocks - 1).cast("bigint"))))
    cells = spread.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "rep", "copies")

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [rows[name].to_numpy() for name in ("bucket", "low", "high")]
        new = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
        reps, copies, blocks = (rows[name].to_numpy() for name in ("rep", "copies", "block"))
        content = rows["content"].to_pylist()
        found = []
        for a, b in zip(new, [*new[1:], len(reps)], strict=True):
            if b - a < 2 or (columns[1][a] != columns[2][a] and len(np.unique(blocks[a:b])) < 2):
                continue
            links = linked(content[a:b], blocks[a:b], similar, threshold)
            root, before = reps[a:b].copy(), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(links, root, np.iinfo(np.int64).max).min(axis=1))
            touched = links.any(axis=1)
            found.append((reps[a:b][touched], root[touched], (links @ copies[a:b])[touched]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)], ["rep", "root", "links"])

    keys = ["bucket", "low", "high"]
    rows = cells.join(contents, "rep").repartition(*keys).sortWithinPartitions(*keys)
    return rows.select(*keys, "block", "rep", "copies", "content").mapInArrow(whole_groups(compare, keys), COMPARED)


def whole_groups(function: Callable[[pa.Table], Iterator[pa.RecordBatch]], keys: list[str], bytes_at_once: int = 32 << 20) -> Callable:
    """Hand sorted rows to ``function`` in tables that never part the rows of a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            last = np.logical_and.reduce([batch[key].to_numpy() == batch[key][-1].as_py() for key in keys])
            first = len(batch) - int(last[::-1].argmin() or len(last)) if not last.all() else 0
            goes_on = first == 0 and held and all(held[-1][key][-1].as_py() == batch[key][0].as_py() for key in keys)
            if not goes_on and sum(x.nbytes for x in held) + batch.nbytes >= bytes_at_once:
                yield from function(pa.Table.from_batches([*held, batch.slice(0, first)]))
                held = []
                batch = batch.slice(first)
            held.append(batch)
        if held:
            yield from function(pa.Table.from_batches(held))

    return run


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, rep, copies) of buckets with two sets or more, with their size n.

    Of buckets with the same members one stays, unless they are to be split, which each does anew.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who")).where("n > 1")
    who = F.when(F.col("n") <= LARGE, F.col("who")).otherwise(F.col("bucket").cast("decimal(38,0)"))
    distinct = sizes.groupBy("n", who.alias("who")).agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    return members.join(distinct, "bucket").select("bucket", "n", "rep", "copies")


def components(edges: DataFrame) -> DataFrame:
    """(rep, root): the smallest member of each connected group of ``edges`` (rep, root < rep).

    Each round points every member, and the roots it connects, to the smallest of them.
    """
    edges = stored(edges.where("root < rep").distinct(), "links")
    while True:
        least = edges.groupBy("rep").agg(F.min("root").alias("least"), F.count("*").alias("n"))
        joined = edges.join(least, "rep")
        # Further roots of a member are tied to its smallest root.
        ties = joined.where("root > least").select(F.col("root").alias("rep"), F.col("least").alias("root"))
        stars = least.select("rep", F.col("least").alias("root"))
        above = stars.select(F.col("rep").alias("root"), F.col("root").alias("top"))
        lifted = stars.unionByName(ties).join(above, "root", "left").select("rep", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved"))
        edges = stored(lifted.groupBy("rep", "root").agg(F.max("moved").alias("moved")), "links")
        moved, rows, reps = edges.agg(F.count_if("moved"), F.count("*"), F.count_distinct("rep")).first()
        edges = edges.select("rep", "root")
        if not moved and rows == reps:
            return edges


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, recall: float = 0.9999) -> DataFrame:
    """Classes of near-duplicate texts among ``docs`` (doc_id, text).

    Two texts are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of at
    least ``threshold``; a class is a group connected by links. Returns doc_id, class_id (the
    smallest doc_id of the class) and n_links, the number of other rows linked to this one.
    Texts under ``shingle`` words are one shingle; NULL texts and texts without words link to
    nothing; rows without doc_id are left out; repeated rows are linked copies.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    # At the threshold a run makes a pair meet with probability 1 - 1/e at least.
    runs = math.ceil(-math.log(1 - recall))
    share = runs * (1 + threshold) / (2 * threshold)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in set_batches(batches, shingle):
            high = [int(own.sum(dtype=np.uint64).view(np.int64)) if len(own) else None for own in sets]
            low = [int(np.bitwise_xor.reduce(mixed(own)).view(np.int64)) if len(own) else None for own in sets]
            paths = [chosen(own, 0, share).view(np.int64) for own in sets]
            columns = [batch["doc_id"], pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(paths, pa.list_(pa.int64())), pa.array(sketches(sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "high", "low", "paths", "sketch"])

    described = stored(docs.mapInArrow(describe, "doc_id bigint, high bigint, low bigint, paths array<bigint>, sketch binary"), "shingle-paths")
    reps = described.where("high IS NOT NULL").groupBy("high", "low").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("paths").alias("paths"), F.min("sketch").alias("sketch"))
    reps = stored(reps, "shingle-sets")
    members = stored(shared_buckets(reps.select(F.explode("paths").alias("bucket"), "rep", "copies")), "buckets")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in set_batches(batches, shingle):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([short(own).tobytes() for own in sets], pa.binary())], ["rep", "content"])

    def sets_of(rows: DataFrame) -> DataFrame:
        """The shingle sets (rep, content) of the texts in ``rows`` (rep)."""
        wanted = stored(rows.select(F.col("rep").alias("doc_id")).distinct(), "wanted")
        # One row per doc_id, should it be repeated.
        return docs.join(wanted, "doc_id").mapInArrow(tokenise, "rep bigint, content binary").dropDuplicates(["rep"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [chosen(np.frombuffer(tokens, np.uint32).astype(np.uint64), bucket % 2**64, share / runs).view(np.int64) for bucket, tokens in zip(batch["bucket"].to_pylist(), batch["content"].to_pylist(), strict=True)]
            rows = pa.array(np.repeat(np.arange(len(paths)), [len(own) for own in paths]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *paths])), batch["rep"].take(rows), batch["copies"].take(rows)], ["bucket", "rep", "copies"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint64).reshape(len(batch), -1) for name in ("sketch", "other"))
                yield batch.select(["rep", "root"]).filter(pa.array(agreeing(a, b, threshold)))

    # Comparing each text with the first of its bucket settles most groups of copies, at any size.
    # Only buckets that still hold texts of different groups need more.
    first = members.groupBy("bucket").agg(F.min("rep").alias("root"))
    pairs = members.join(first, "bucket").where("root < rep").select("rep", "root").distinct()
    sketched = pairs.join(reps.select("rep", "sketch"), "rep").join(reps.select(F.col("rep").alias("root"), F.col("sketch").alias("other")), "root")
    groups = components(sketched.select("rep", "root", "sketch", "other").mapInArrow(alike, "rep bigint, root bigint"))
    grouped = members.join(groups, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    undecided = grouped.groupBy("bucket").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first < last").select("bucket")
    members = stored(members.join(undecided, "bucket").select(members.columns), "buckets")

    small, large = members.where(F.col("n") <= LARGE), members.where(F.col("n") > LARGE)
    if not large.isEmpty():
        sets = stored(sets_of(large), "shingles")
        for _ in range(SPLITS):
            again = large.join(sets, "rep").select("bucket", "rep", "copies", "content").mapInArrow(split, "bucket bigint, rep bigint, copies bigint")
            members = stored(shared_buckets(again), "buckets")
            small, large = small.unionByName(members.where(F.col("n") <= LARGE)), members.where(F.col("n") > LARGE)
        small = small.unionByName(large)
    links = compare_cells(small, reps.select("rep", F.col("sketch").alias("content")), similar_sketches, threshold)
    groups = components(groups.unionByName(links.select("rep", "root")))

    # The sets decide which texts of a group are linked.
    roots = groups.select("root").distinct().select(F.col("root").alias("rep"), "root")
    members = stored(groups.unionByName(roots).join(reps.select("rep", "copies"), "rep"), "groups")
    sized = members.join(members.groupBy("root").agg(F.count("*").alias("n")), "root").select(F.col("root").alias("bucket"), "n", "rep", "copies")
    links = stored(compare_cells(sized, sets_of(members), similar_sets, threshold), "set-links")
    classes = components(links.select("rep", "root"))
    known = reps.select("high", "low", "rep", "copies").join(classes, "rep", "left").join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
    return described.select("doc_id", "high", "low").join(known, ["high", "low"], "left").select(
        "doc_id",
        F.coalesce("root", "rep", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
    )
