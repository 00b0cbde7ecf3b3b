"""The whole corpus pipeline, on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.test_scores import PARTS

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_null_and_repeated_ids_pass_all_stages(spark):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices(PARTS["aa"], k=6)) for _ in range(80)) for _ in range(64)]
    # Two rows without doc_id, two different texts under one doc_id, and two equal rows.
    ids = [None, None, 7, 7, *range(10, 70)]
    rows = [(doc_id, text, "aa", "made up", len(text)) for doc_id, text in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, rows[-1]], DOCUMENTS)
    expected = sorted(rows, key=str)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name.replace(" ", "-"))
        got = sorted((tuple(row) for row in docs.select("doc_id", "text", "lang", "source", "n_chars").collect()), key=str)
        equal_rows = name in ("quality rules", "line dedup")
        assert got == sorted([*rows, rows[-1]], key=str) if equal_rows else got == expected
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted({(row["row_id"], row["doc_id"]) for row in pieces}, key=str) == sorted(map(tuple, docs.select("row_id", "doc_id").collect()), key=str)
    assert len({(row["row_id"], row["piece"]) for row in pieces}) == len(pieces)


def test_null_empty_and_very_long_texts(spark):
    rng = random.Random(8)
    sentence = lambda n: " ".join("".join(rng.choices(PARTS["aa"], k=6)) for _ in range(n))
    texts = [*(sentence(80) for _ in range(64)), sentence(300_000), None, "", " " * 1_000_000]
    docs = spark.createDataFrame([(i, text, "aa", "made up", len(text or "")) for i, text in enumerate(texts)], DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name.replace(" ", "-"))
        # Texts without words fail the first stage; all others are unlike each other and stay whole.
        assert sorted((row["doc_id"], row["text"]) for row in docs.collect()) == list(enumerate(texts[:65]))
    if "TOKENIZER_DIR" in os.environ:
        assert corpus_pipeline.pack(spark, docs, "").select("doc_id").distinct().count() == 65


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[: None if "TOKENIZER_DIR" in os.environ else -1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name.replace(" ", "-"))
        assert docs.count() == 0
