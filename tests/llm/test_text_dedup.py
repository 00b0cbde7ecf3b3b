"""Line and passage removal against plain Python versions, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ordermart.llm import line_dedup, substring_dedup
from ordermart.llm.cuckoo import CuckooFilter
from ordermart.llm.line_dedup import LineIndex, deduplicate_lines
from ordermart.llm.substring_dedup import BASE, batch_runs, mixed, remove_repeats, word_hashes

TEXTS = "doc_id bigint, text string, lang string, drops string, spans int"


def made_up_docs(seed: int, n: int = 60) -> list[tuple]:
    """Texts of a small vocabulary that share lines, passages and white space of all kinds."""
    rng = random.Random(seed)
    words = ["on", "the", "élan", "Über", "a", "x y", "rust", " ", "Σ", "tin."]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(12)]
    rows = []
    for i in range(n):
        text = "\n".join(rng.choice([str.upper, str, lambda x: f" \t{x}\r"])(rng.choice(lines)) if rng.random() < 0.7 else " ".join(rng.choices(words, k=rng.randint(0, 20))) for _ in range(rng.randint(1, 6)))
        rows.append((i, text, None, None, None))
    rows += [(n, None, "en", "x", 1), (n + 1, "", None, None, None), (n + 2, "\n\n", None, None, None), rows[3], rows[3], (None, rows[4][1], None, None, None), (n + 3, "w " * 3000, None, None, None), (n + 4, "w " * 2500, None, None, None)]
    return rows


def expected_lines(rows: list[tuple], min_docs: int = 3) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders: dict[str, set[int]] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and doc_id is not None:
                holders.setdefault(key(line), set()).add(doc_id)
    result = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def test_repeated_lines_stay_once(spark, scratch_dir):
    rows = made_up_docs(1)
    got = deduplicate_lines(spark.createDataFrame(rows, TEXTS), f"{scratch_dir}/index")
    assert sorted(map(tuple, got.collect()), key=str) == expected_lines(rows)


def test_index_of_several_sessions_and_filter_groups(spark, scratch_dir, monkeypatch):
    # Shards double, and filters are asked in several groups.
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", 300)
    rows = list({row[0]: row for row in made_up_docs(6) if row[0] is not None}.values())
    LineIndex(spark, f"{scratch_dir}/index", shards=2).insert(spark.createDataFrame(rows[:20], TEXTS))
    LineIndex.opened(spark, f"{scratch_dir}/index").insert(spark.createDataFrame(rows[20:], TEXTS))
    index = LineIndex.opened(spark, f"{scratch_dir}/index")
    assert index.shards > 2 and index.filters.count() > 2
    assert sorted(map(tuple, index.deduplicate(spark.createDataFrame(rows, TEXTS)).collect()), key=str) == expected_lines(rows)
    index.delete(spark.createDataFrame([(i,) for i in range(5, 45)], "doc_id bigint"))
    left = [row for row in rows if row[0] not in range(5, 45)]
    again = LineIndex.opened(spark, f"{scratch_dir}/index")
    assert sorted(map(tuple, again.deduplicate(spark.createDataFrame(left, TEXTS)).collect()), key=str) == expected_lines(left)


def test_deleted_documents_leave_no_trace(spark, scratch_dir):
    rows = list({row[0]: row for row in made_up_docs(2) if row[0] is not None}.values())
    first, second, gone = rows[:30], rows[30:], set(range(5, 45))
    index = LineIndex(spark, f"{scratch_dir}/index")
    for part in (first, second):
        index.insert(spark.createDataFrame(part, TEXTS))
    assert sorted(map(tuple, index.deduplicate(spark.createDataFrame(rows, TEXTS)).collect()), key=str) == expected_lines(rows)
    index.delete(spark.createDataFrame([(i,) for i in gone], "doc_id bigint"))
    left = [row for row in rows if row[0] not in gone]
    assert sorted(map(tuple, index.deduplicate(spark.createDataFrame(left, TEXTS)).collect()), key=str) == expected_lines(left)


def test_cuckoo_filter_finds_all_and_forgets():
    keys = np.random.default_rng(3).integers(-(2**63), 2**63, 6000)
    held = CuckooFilter.sized(1000)  # too small, so that further tables are needed
    held.add(keys[:3000])
    held = CuckooFilter.loaded(held.saved())
    assert held.may_hold(keys[:3000]).all()
    assert held.may_hold(keys[3000:]).mean() < 0.01
    held.remove(keys[:1500])
    assert held.may_hold(keys[1500:3000]).all()
    assert held.may_hold(keys[:1500]).mean() < 0.01


def expected_passages(rows: list[tuple], window: int) -> list[tuple]:
    split = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, *_ in rows]
    first: dict[tuple, int] = {}
    for doc_id, words in split:
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            content = tuple(words[i : i + window])
            first[content] = min(first.get(content, doc_id), doc_id)
    result = []
    for doc_id, words in split:
        gone = {j for i in range(len(words) - window + 1) if doc_id is not None and first[tuple(words[i : i + window])] < doc_id for j in range(i, i + window)}
        result.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=str)


def test_repeated_passages_go(spark):
    for seed, window in ((4, 13), (5, 4)):
        rows = made_up_docs(seed)
        got = remove_repeats(spark.createDataFrame(rows, TEXTS).repartition(5), window)
        assert sorted(map(tuple, got.collect()), key=str) == expected_passages(rows, window)


def test_common_word_triples_are_spread(spark, monkeypatch):
    # Made up for the test: all texts share the triple with the smallest hash, in different passages.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    passages = [" ".join([*rng.choices(words, k=10), "on the tin", *rng.choices(words, k=10)]) for _ in range(40)]
    rows = [(i, " ".join(rng.choices(passages, k=4)), None, None, None) for i in range(200)]
    table = spark.createDataFrame(rows, TEXTS)
    triple, _ = word_hashes([b"on the tin"])
    wide = triple.astype(np.uint64)
    own = mixed((wide[:1] * np.uint64(BASE) + wide[1:2]) * np.uint64(BASE) + wide[2:])
    runs = lambda large: batch_runs(pa.RecordBatch.from_pylist([{"doc_id": i, "text": text} for i, text, *_ in rows]), 13, 3, large)
    buckets = lambda large: Counter(bucket for batch in runs(large) for bucket in batch["bucket"].to_pylist())
    hot = int(own.view(np.int64)[0])
    assert buckets(np.zeros(0, np.uint64))[hot] > 0 and hot not in buckets(own)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1.0)
    monkeypatch.setattr(substring_dedup, "LARGE_BUCKET", 30)
    assert sorted(map(tuple, remove_repeats(table).collect()), key=str) == expected_passages(rows, 13)


def test_empty_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], TEXTS)
    assert remove_repeats(empty).count() == 0
    assert deduplicate_lines(empty, f"{scratch_dir}/index").count() == 0
