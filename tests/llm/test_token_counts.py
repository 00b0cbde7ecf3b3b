"""Token counts against the tokenizers library on small made-up texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from ordermart.llm import token_counts
from tests.llm.test_tokens import TEXTS, odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def check(spark, tokenizer: str, texts: list[str | None]) -> None:
    library = Tokenizer.from_file(tokenizer)
    rows = [(i if i % 9 else None, text, None, None) for i, text in enumerate(texts)]
    got = sorted((tuple(row) for row in token_counts.count_tokens(spark.createDataFrame(rows, TEXTS), tokenizer, limit=20).collect()), key=str)
    want = []
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 20))
    assert got == sorted(want, key=str)


def test_counts_equal_library(spark, tokenizer):
    wide = ["a\n \nb", " \n", "\n ", "a 　b", "don't 've  we're", "x  y", " a", "a ", "....<|endoftext|>'s", "꟎࢏ new letters", "Ünïcode wörds, été", "中文字 русский 123٣४"]
    check(spark, tokenizer, [*odd_texts(), *wide, " " * 1_000_000 + "x", "longword" * 100_000, "same same same " * 300])


def test_rare_pre_tokens_are_joined(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_BYTES", 200)
    monkeypatch.setattr(token_counts, "SPLIT_BYTES", 300)
    check(spark, tokenizer, [*odd_texts()[:200], "rarely, rarely! (rarely) rarely rarely,", "rarely"])


def test_settled_characters_are_classed_alike(tokenizer):
    rules = token_counts.PreTokens(open(tokenizer, encoding="utf-8").read())
    settled = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)]) if token_counts.SETTLED.fullmatch(c)]
    text = "".join(f"a{c}1{c}." for c in settled)
    assert [text[a:b] for _, (a, b) in rules.tokenizer.pre_tokenizer.pre_tokenize_str(text)] == token_counts.SPLIT.findall(text)


def test_empty_table(spark, tokenizer):
    assert token_counts.count_tokens(spark.createDataFrame([], TEXTS), tokenizer).count() == 0
