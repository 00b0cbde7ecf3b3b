"""Pack tokenised documents into as few fixed-length sequences as possible.

Bin packing only depends on how many pieces there are of each length, and there are at most
``capacity`` lengths. So the driver plans on that histogram alone, whatever the number of
documents, and executors place the pieces:

1. Tokenise, cut longer documents, and store one row per piece.
2. Plan: Martello and Toth's dominance rules fix sets of pieces that are at least as good as any
   other set with the same piece; best fit decreasing packs the rest.
3. Number the pieces of each length (in salted groups, as one length may hold most pieces) and
   look up each number's place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm import byte_bpe
from ordermart.llm.frames import stored, text_groups, texts_of

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Characters whose texts are encoded in one go.
ENCODED_TOGETHER = 1_000_000

# Rows of one length that a single task numbers.
NUMBERED_TOGETHER = 100_000

#: A planned sequence pattern: (how many sequences, {piece length: pieces of it in each}).
Pattern = tuple[int, dict[int, int]]


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one with the remainder."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of every document: its place in the document and its ids' CRC-32."""
    end = byte_bpe.packed([end_id])
    with open(tokenizer, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(specification.value)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in text_groups(texts_of(batch["text"]), ENCODED_TOGETHER):
                rows = []
                for ids in encoder.encode_batch(texts):
                    doc_id, ids = next(doc_ids), ids + end
                    rows += [(doc_id, i, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)])) for i, (start, size) in enumerate(cut(len(ids) // 4, capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def fix_dominating_sets(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Remove from ``counts`` the pieces of sequences that dominance rules settle, and return those.

    For a piece of length w let v be the longest piece that fits beside it. No sequence with w is
    better than {w, v} if v fills it exactly, if no two pieces fit beside w, or if at most two
    fit and no pair is longer than v. A piece beside which nothing fits stays alone.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for w in sorted(counts, reverse=True):
            while counts[w] > 0:
                counts[w] -= 1
                sizes = sorted(length for length, n in counts.items() if n > 0)
                counts[w] += 1
                room = capacity - w
                at = bisect_left(sizes, room + 1)
                if not at:
                    fixed.append((counts[w], {w: 1}))
                    del counts[w]
                    changed = True
                    break
                v = sizes[at - 1]
                if v != room and not _pair_is_best(sizes, counts, w, v, room):
                    break
                n = counts[w] // 2 if v == w else min(counts[w], counts[v])
                fixed.append((n, {w: 2} if v == w else {w: 1, v: 1}))
                counts[w] -= n
                counts[v] -= n
                changed = True
        for length in [length for length, n in counts.items() if n <= 0]:
            del counts[length]
    return fixed


def _pair_is_best(sizes: list[int], counts: Counter[int], w: int, v: int, room: int) -> bool:
    """Whether v alone is as good beside w as any two pieces, and three never fit."""
    there = lambda length: counts[length] - (length == w)
    smallest = [length for length in sizes[:3] for _ in range(min(3, there(length)))][:3]
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return True
    if len(smallest) == 3 and sum(smallest) <= room:
        return False
    longest = 0
    for i, a in enumerate(sizes):
        at = bisect_left(sizes, room - a + 1, lo=i)
        b = sizes[at - 1] if at > i else 0
        if b == a and there(a) < 2:
            b = 0
        longest = max(longest, a + b if b else 0)
    return v >= longest


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Best fit decreasing on length counts; sequences with equal contents are kept as one group."""
    groups: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, group: Pattern) -> None:
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append(group)

    for w in sorted(counts, reverse=True):
        left = counts[w]
        while left:
            at = bisect_left(rooms, w)
            if at < len(rooms):
                room = rooms[at]
                n, contents = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, contents = capacity, {}
                n = max(1, left // (capacity // w))
            each = min(room // w, left)
            filled = min(n, left // each)
            if contents and filled < n:
                put(room, (n - filled, contents))
            put(room - each * w, (filled, contents | {w: contents.get(w, 0) + each}))
            left -= filled * each
    return [group for room in groups.values() for group in room]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for ``counts`` pieces of each length; the size depends on ``capacity`` alone."""
    left = Counter(counts)
    return fix_dominating_sets(left, capacity) + best_fit(left, capacity)


def places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first number, end, first sequence, offset, pieces of it in each) of a plan."""
    rows, numbered, sequence = [], Counter(), 0
    for n, contents in patterns:
        offset = 0
        for length, each in contents.items():
            rows.append((length, numbered[length], numbered[length] + n * each, sequence, offset, each))
            numbered[length] += n * each
            offset += length * each
        sequence += n
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with the sequence and the offset where each one goes.

    Every document ends with ``end_id``; only documents longer than ``capacity`` are cut. A NULL
    or empty text is the end token alone; repeated rows are packed each on its own; an empty table
    gives no rows. Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    salts = 1 + max(counts.values(), default=0) // NUMBERED_TOGETHER
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("row", F.row_number().over(within) - 1).join(firsts, ["length", "salt"]).withColumn("number", F.col("first") + F.col("row"))
    where = spark.createDataFrame(places(plan(counts, capacity)), "size bigint, lo bigint, hi bigint, sequence bigint, at bigint, each bigint")
    nth = F.col("number") - F.col("lo")
    return (
        numbered.join(F.broadcast(where), (F.col("length") == F.col("size")) & (F.col("number") >= F.col("lo")) & (F.col("number") < F.col("hi")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("sequence") + F.floor(nth / F.col("each"))).cast("bigint").alias("sequence_id"),
            (F.col("at") + nth % F.col("each") * F.col("length")).cast("bigint").alias("offset"),
        )
    )
