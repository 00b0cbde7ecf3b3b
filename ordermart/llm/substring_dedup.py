"""Remove passages that already occur in a document with a smaller doc_id.

Two documents share a passage where a window of ``window`` consecutive words of one also occurs in
the other. Windows are compared in buckets: each window goes to the bucket of its minimiser, the
word triple in it with the smallest hash. Consecutive windows with the same minimiser share most of
their words, so they travel together as one packed string of word hashes. In the bucket the
string is cut into its windows again, and sorting brings equal ones together.

Strings that one task has met before, as in copies of a document, are settled there: only the
smallest doc_id needs to travel. So a passage in a large part of all documents sends one row per
task to its bucket.

Some word triples are so common that their buckets would be too large for one task. A sample shows
which; their windows go to buckets of their own instead, by the hash of the whole window. The
sample decides only where windows are compared, so the result is the same without it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import stored, texts_of

# A run of consecutive windows of one document: ``words`` is empty if they are known repeats.
RUNS = "doc_id bigint, at int, n int, bucket bigint, words binary"
REPEATS = "doc_id bigint, at int, n int"

# Bytes of text hashed in one go, and rows of a bucket task compared in one go (whole buckets).
HASHED_TOGETHER = 4 << 20
COMPARED_TOGETHER = 200_000

# Runs that make a bucket too large for one task, and the share of documents in which they are counted.
LARGE_BUCKET = 1_000_000
SAMPLED = 0.01

# Odd multipliers of the polynomial hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over the whole range (wrapping arithmetic)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``values``, all from one running sum."""
    sums = np.r_[np.uint64(0), np.cumsum(values * powers(BASE, len(values)))]
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def word_hashes(texts: list[bytes], bits: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, of 32 or 64 bits, and the number of words per text."""
    joined = np.frombuffer(b"".join([text + b" " for text in texts]), np.uint8)
    space = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = slice_hashes(BYTE_VALUES[joined], starts, ends)
    counts = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])))
    return hashes if bits == 64 else (hashes >> np.uint64(32)).astype(np.uint32), counts


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each slice, one slice after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def window_runs(doc_ids: np.ndarray, texts: list[bytes], window: int, seed_words: int, large: np.ndarray) -> dict[str, np.ndarray]:
    """The texts' windows as runs with one minimiser; ``first`` is a run's place among all words.

    Windows whose minimiser is one of ``large`` go by the hash of all their words instead.
    """
    words, counts = word_hashes(texts)
    wide = words.astype(np.uint64)
    n = max(0, len(words) - window + 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :][:n])
    grams = wide[: len(words) - seed_words + 1].copy() if len(words) >= window else wide[:0]
    for i in range(1, seed_words):
        grams = grams * np.uint64(BASE) + wide[i : i + len(grams)]
    grams = mixed(grams)
    smallest = grams[:n].copy()
    for i in range(1, window - seed_words + 1):
        np.minimum(smallest, grams[i : i + n], out=smallest)
    smallest, own = smallest[inside], owner[inside]
    if len(large):
        split = np.flatnonzero(np.isin(smallest, large))
        smallest[split] = slice_hashes(wide + np.uint64(1), inside[split], inside[split] + window)
    new = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (own[1:] != own[:-1])][: len(inside)])
    lengths = np.diff(np.r_[new, len(inside)])
    first = inside[new]
    before = np.cumsum(counts) - counts
    return {
        "doc_id": doc_ids[own[new]],
        "at": first - before[own[new]],
        "n": lengths,
        "bucket": smallest[new].view(np.int64),
        "first": first,
        "content": slice_hashes(wide + np.uint64(1), first, first + lengths + window - 1),
        "words": words,
    }


def batch_runs(batch: pa.RecordBatch, window: int, seed_words: int, large: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The runs of a batch of documents; those that a smaller doc_id of the batch also has lose their words."""
    doc_ids = batch["doc_id"].to_numpy()
    parts, texts, size, since = [], [], 0, 0
    for i, text in enumerate(texts_of(batch["text"])):
        texts.append(text.encode())
        size += len(texts[-1])
        if size >= HASHED_TOGETHER or i + 1 == len(doc_ids):
            parts.append(window_runs(doc_ids[since : i + 1], texts, window, seed_words, large))
            texts, size, since = [], 0, i + 1
    if not parts:
        return
    content, doc = (np.concatenate([part[name] for part in parts]) for name in ("content", "doc_id"))
    order = np.lexsort((doc, content))
    groups = np.flatnonzero(np.r_[True, content[order][1:] != content[order][:-1]][: len(order)])
    smallest = np.empty_like(doc)
    smallest[order] = np.repeat(doc[order][groups], np.diff(np.r_[groups, len(order)]))
    settled, done = doc > smallest, 0
    for part in parts:
        known = settled[done : done + len(part["n"])]
        done += len(known)
        lengths = np.where(known, 0, part["n"] + window - 1)
        data = part["words"][gathered(part["first"], lengths)]
        offsets = np.r_[0, np.cumsum(4 * lengths)].astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(known), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        columns = [part["doc_id"], part["at"].astype(np.int32), part["n"].astype(np.int32), part["bucket"]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), packed], ["doc_id", "at", "n", "bucket", "words"])


def repeats_among(runs: pa.Table, window: int) -> pa.RecordBatch:
    """The stretches of windows in whole buckets that also occur in a smaller doc_id."""
    runs = runs.combine_chunks()
    doc, at, n = (runs[name].to_numpy() for name in ("doc_id", "at", "n"))
    lengths = pc.binary_length(runs["words"]).to_numpy() // 4
    words = np.frombuffer(b"".join(runs["words"].to_pylist()), np.uint32)
    open_runs = np.flatnonzero(lengths)
    firsts = (np.cumsum(lengths) - lengths)[open_runs]
    place = gathered(firsts, n[open_runs])
    owner = np.repeat(open_runs, n[open_runs])
    hashes = np.zeros(len(place), np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(BASE) + words[place + i]
    docs = doc[owner]
    order = np.argsort(mixed(hashes), kind="stable")
    ordered = hashes[order]
    groups = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(order)])
    sizes = np.diff(np.r_[groups, len(order)])
    shared = sizes > 1
    members = order[gathered(groups[shared], sizes[shared])]
    repeated = np.zeros(len(place), bool)
    if len(members):
        bounds = np.r_[0, np.cumsum(sizes[shared])[:-1]]
        smallest = np.repeat(np.minimum.reduceat(docs[members], bounds), sizes[shared])
        # The window of the smallest document that each member is compared with, word by word.
        lead = np.flatnonzero(docs[members] == smallest)
        model = members[lead[np.searchsorted(lead, np.repeat(bounds, sizes[shared]))]]
        equal = docs[members] > smallest
        for i in range(window):
            equal &= words[place[members] + i] == words[place[model] + i]
        repeated[members] = equal
    spot = at[owner] + gathered(np.zeros(len(open_runs), np.int64), n[open_runs])
    found = np.flatnonzero(repeated)
    new = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(owner[found]) != 0)][: len(found)])
    whole = lengths == 0
    columns = [
        np.r_[docs[found[new]], doc[whole]],
        np.r_[spot[found[new]], at[whole]].astype(np.int32),
        np.r_[np.diff(np.r_[new, len(found)]), n[whole]].astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "at", "n"])


def repeated_windows(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """doc_id, at, n: the n windows from word ``at`` on also occur in a smaller doc_id."""

    def cut_with(large: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from batch_runs(batch, window, seed_words, large)

        return cut

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            # The last bucket of a batch may go on in the next one.
            bucket = batch["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if rows + whole >= COMPARED_TOGETHER and whole:
                yield repeats_among(pa.Table.from_batches([*held, batch.slice(0, whole)]), window)
                held, rows, batch = [], 0, batch.slice(whole)
            held.append(batch)
            rows += len(batch)
        if rows:
            yield repeats_among(pa.Table.from_batches(held), window)

    docs = docs.where("doc_id IS NOT NULL")
    sizes = docs.sample(SAMPLED, seed=1).mapInArrow(cut_with(np.zeros(0, np.uint64)), RUNS).groupBy("bucket").count()
    # At most one bucket for every LARGE_BUCKET runs.
    large = np.array([row["bucket"] for row in sizes.where(F.col("count") >= LARGE_BUCKET * SAMPLED).select("bucket").collect()], np.int64).view(np.uint64)
    runs = docs.mapInArrow(cut_with(large), RUNS)
    return runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, REPEATS)


def remove_repeats(docs: DataFrame, window: int = 13, seed_words: int = 3) -> DataFrame:
    """Whole texts of ``docs`` (doc_id, text) without words of repeated windows.

    A word goes if a window of ``window`` words around it also starts in a document with a smaller
    doc_id, judged on the texts as given. Returns doc_id, n_words, n_removed and text (the other
    words, joined by one space). NULL texts have no words; texts without doc_id stay whole and
    repeat nothing; rows with one doc_id must have one text.

    ``seed_words`` is the length of minimisers. More words make smaller buckets for larger
    corpora, and shorter runs.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    repeats = stored(repeated_windows(docs, window, seed_words), "repeated-windows")
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(texts_of(batch["text"]), batch["spans"].to_pylist(), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                if spans:
                    covered = bytearray(len(words))
                    for span in spans:
                        length = span["n"] + window - 1
                        covered[span["at"] : span["at"] + length] = b"\1" * length
                    words = [word for word, gone in zip(words, covered, strict=True) if not gone]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(spans, "doc_id", "left").mapInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, text string")
