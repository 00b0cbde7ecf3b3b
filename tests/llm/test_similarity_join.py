"""Near-duplicate classes and links against all pairs, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from ordermart.llm import similarity_join
from ordermart.llm.similarity_join import near_duplicates

TEXTS = "doc_id bigint, text string, rep string, n int"


def made_up_docs() -> list[tuple]:
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    common = rng.choices(words, k=30)
    rows = []
    for group in range(25):
        base = rng.choices(words, k=rng.randint(40, 160)) + common
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 6])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rng.shuffle(rows)
    rows += [None, "", " \n", "one two", "one  two", "one two three", "x " * 4000]
    rows = [(i, text, None, None) for i, text in enumerate(rows)]
    return [*rows, rows[0], rows[0]]


def expected(rows: list[tuple], threshold: float) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    result = []
    for i, row in enumerate(rows):
        group, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - group
            group |= new
            todo += new
        result.append((row[0], min(rows[j][0] for j in group), len(near[i])))
    return sorted(result)


def test_all_links_are_found(spark, monkeypatch):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, TEXTS)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected(rows, 0.8)
    # With tiny buckets the same texts need splits and blocks.
    monkeypatch.setattr(similarity_join, "LARGE", 4)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected(rows, 0.8)


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 50), (101, 50), (101, 49)]
    got = dict(map(tuple, similarity_join.components(spark.createDataFrame(edges, "rep bigint, root bigint")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100: 49, 101: 49, 50: 49}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0


def test_sketches_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(3)
    for size in (12, 60, 3000):
        tokens = rng.integers(0, 2**63, 20 * size, dtype=np.uint64)
        # Made-up sets that share 8 of every 10 tokens, and sets that share none.
        shared, more, other = tokens[: size * 8 // 10], tokens[size : size + size // 10], tokens[2 * size : 2 * size + size // 10]
        left, right, far, empty = similarity_join.sketches([np.r_[shared, more], np.r_[shared, other], tokens[5 * size : 6 * size], tokens[:0]])
        assert empty is None
        assert similarity_join.similar_sketches([left], [left, right, far], 0.8).tolist() == [[True, True, False]]
