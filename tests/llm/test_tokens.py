"""Packing and word BPE against the tokenizers library and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from ordermart.llm.packing import fix_dominating_sets, pack_documents, plan
from ordermart.llm.word_bpe import encode_documents

TEXTS = "doc_id bigint, text string, length string, salt int"


def odd_texts() -> list[str | None]:
    """Made-up texts with characters on which normalisers and split patterns differ."""
    rng = random.Random(1)
    letters = list("abcdsmtlrΣσé́\x1c\x85 ​1२😀.,!<|>İAB'\n\t") + [" "] * 12
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]
    return [None, "", " ", "  ", "a   b", "aaaaaaa AAAA aaab", "<|endoftext|>x <|startoftext|> y", "word " * 5000, "z" * 20000, *texts, texts[0], texts[0]]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_word_bpe_equals_library(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = [(i, text, None, None) for i, text in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, TEXTS)
    encoded = {i: library.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    decoded = {i: library.decode(ids, skip_special_tokens=False) for i, ids in encoded.items()}
    for row in encode_documents(docs, path).collect():
        assert (row["n_tokens"], bytes(row["ids"]), row["decoded"]) == (len(encoded[row["doc_id"]]), packed(encoded[row["doc_id"]]), decoded[row["doc_id"]])
    digest = encode_documents(docs, path, digests=True).where("doc_id = 5").first()
    assert digest["ids_sha256"] == hashlib.sha256(packed(encoded[5])).hexdigest()
    assert digest["decoded_sha256"] == hashlib.sha256(decoded[5].encode()).hexdigest()


def test_packing_keeps_all_tokens(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), " " * 1_000_000 + "x", "\n" * 1_000_000, "letters" * 100_000]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], TEXTS)
    rows = pack_documents(docs, path, capacity=64).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        pieces.setdefault(row["doc_id"], []).append(row)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, own in pieces.items():
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        own.sort(key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 64 for r in own[1:])
        for row in own:
            assert row["ids_crc32"] == zlib.crc32(packed(ids[row["start"] : row["start"] + row["length"]]))
    assert len(pieces) == len(texts)


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every arrangement."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                place(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_dominance_keeps_the_optimum():
    rng = random.Random(2)
    for _ in range(300):
        lengths = tuple(sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True))
        counts = Counter(lengths)
        fixed = sum(n for n, _ in fix_dominating_sets(counts, 20))
        rest = tuple(sorted(counts.elements(), reverse=True))
        assert fixed + (fewest(rest, 20) if rest else 0) == fewest(lengths, 20)


def test_plan_places_every_piece():
    rng = random.Random(3)
    counts = Counter(rng.choices(range(1, 1025), k=20000)) + Counter({300: 9000})
    got: Counter[int] = Counter()
    for n, contents in plan(dict(counts), 1024):
        assert n > 0 and sum(length * each for length, each in contents.items()) <= 1024
        for length, each in contents.items():
            got[length] += n * each
    assert got == counts


def test_empty_tables(spark, tokenizer_dir):
    empty = spark.createDataFrame([], TEXTS)
    assert pack_documents(empty, f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
    assert encode_documents(empty, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
