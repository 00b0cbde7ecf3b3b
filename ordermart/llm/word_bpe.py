"""Encode and decode texts with a lower-casing word BPE by a pair occurrence index.

Each task collects the distinct words of its texts and merges them all at once: an index maps
every pair of neighbouring symbols to all its positions, the merges are applied in ascending
rank, and only the pairs beside a merge are entered anew. A word of the whole batch is thus
encoded once, however often it occurs.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import struct
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.byte_bpe import byte_alphabet
from ordermart.llm.frames import text_groups, texts_of

ENCODED = "doc_id bigint, n_tokens bigint, ids binary, decoded string"
DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

# Spaced parts whose encodings a worker keeps between batches.
KEPT_PARTS = 300_000

# Characters whose new words are merged in one go.
ENCODED_TOGETHER = 10_000_000


class WordBpe:
    """The rules of one tokenizer file: word pattern, merges, and the words' end mark."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)))
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: token for token, i in (vocab | self.special).items()}
        by_byte = {b: c for c, b in byte_alphabet().items()}
        self.inner = np.array([vocab[by_byte[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[by_byte[b] + end] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges), strict=True))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        self.forget()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; -1 where the pair never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Token ids of all words (UTF-8 bytes, none empty), and where each word's ids end."""
        if not words:
            return np.array([], np.int64), []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        text = np.frombuffer(b"".join(words), np.uint8)
        # Two spare places at the end stand for "no neighbour".
        n = len(text)
        symbols = np.full(n + 2, -1, np.int64)
        symbols[:n] = self.inner[text]
        symbols[ends - 1] = self.last[text[ends - 1]]
        after, before = np.arange(1, n + 3), np.arange(-1, n + 1)
        after[ends - 1] = n
        before[ends - lengths] = n + 1
        after[n:] = n
        occurrences: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            """Add the pairs that start at ``positions`` to the index."""
            ranks = self.rank(symbols[positions], symbols[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True):
                if rank not in occurrences:
                    heapq.heappush(active, rank)
                occurrences[rank].append(positions[a:b])

        enter(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            at = occurrences.pop(rank)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            following = after[at]
            at = at[self.rank(symbols[at], symbols[following]) == rank]
            if not len(at):
                continue
            if symbols[at[0]] == symbols[after[at[0]]]:
                at = _apart(at, after)
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            before[n:] = n + 1
            previous = before[at]
            enter(np.unique(np.concatenate([at[after[at] < n], previous[previous < n]])))
        kept = np.flatnonzero(symbols[:n] >= 0)
        return symbols[kept], np.searchsorted(kept, ends).tolist()

    def words(self, part: str) -> list[bytes]:
        """The words of a text without special tokens, normalised, as UTF-8."""
        lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        return [word.encode() for word in self.pattern.findall(lowered)]

    def learn(self, parts: list[str]) -> None:
        """Encode spaced parts that are not known yet, all in one go."""
        split = [self.words(part) for part in parts]
        distinct = list(dict.fromkeys(chain.from_iterable(split)))
        ids, ends = self.merge(distinct)
        packed, tokens = ids.astype("<u4").tobytes(), list(map(self.tokens.__getitem__, ids.tolist()))
        word_ids, word_text, start = {}, {}, 0
        for word, end in zip(distinct, ends, strict=True):
            word_ids[word] = packed[4 * start : 4 * end]
            word_text[word] = " ".join(tokens[start:end])
            start = end
        self.ids.update(zip(parts, [b"".join([word_ids[w] for w in words]) for words in split], strict=True))
        self.decoded.update(zip(parts, [" ".join([word_text[w] for w in words]) for words in split], strict=True))

    def encode_batch(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """(packed ids, decoded text) of each text."""
        if len(self.ids) > KEPT_PARTS:
            self.forget()
        cut = [self._cut(text) for text in texts]
        self.learn(list(set().union(*cut).difference(self.ids)))
        return [(b"".join(map(self.ids.__getitem__, parts)), " ".join(filter(None, map(self.decoded.__getitem__, parts)))) for parts in cut]

    def forget(self) -> None:
        """Keep the special tokens only."""
        self.ids = {token: struct.pack("<I", i) for token, i in self.special.items()}
        self.decoded = {token: token for token in self.special}

    def _cut(self, text: str) -> list[str]:
        """The text between single spaces, with special tokens apart; no word spans a space."""
        if not self.special_pattern.search(text):
            return text.split(" ")
        parts, at = [], 0
        for match in self.special_pattern.finditer(text):
            parts += [*text[at : match.start()].split(" "), match[0]]
            at = match.end()
        return parts + text[at:].split(" ")


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the sorted starts of a pair of equal symbols, those that merge from left to right."""
    kept, used = [], -1
    for position in at.tolist():
        if position != used:
            kept.append(position)
            used = int(after[position])
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The tokenizer of a file, one per worker process."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode_documents(docs: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """Token ids of every whole text and the text that they decode to.

    ``docs`` needs doc_id and text; NULL and empty texts have no tokens. Returns doc_id, n_tokens,
    ids (little-endian unsigned 32-bit integers) and decoded, or with ``digests`` the SHA-256 of
    both, taken in the task so that the large values never leave it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            encoded = [pair for group in text_groups(texts_of(batch["text"]), ENCODED_TOGETHER) for pair in bpe.encode_batch(group)]
            ids, decoded = [i for i, _ in encoded], [d for _, d in encoded]
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            if digests:
                values = [pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()), pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())]
            else:
                values = [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, *values], ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, DIGESTS if digests else ENCODED)
