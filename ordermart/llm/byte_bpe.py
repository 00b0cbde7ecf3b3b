"""Byte-level BPE encoding of whole texts, reusing the ids of words already seen."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words whose ids a worker keeps; the memory of one worker stays near 150 MB.
KEPT_WORDS = 600_000

LONG_SPACE = 100_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def has_long_space(text: str) -> bool:
    """Whether the split pattern may give up on the text, as it does on some 400,000 white-space characters in a row."""
    return len(text) > LONG_SPACE and any(len(space) > LONG_SPACE for space in re.findall(r"\s++", text))


class ByteBpe:
    """Encodes batches of texts; each distinct word of a batch is encoded once.

    The split pattern never joins characters on both sides of a single space, so words between
    single spaces can be encoded apart. A text with two spaces in a row, or with the string of a
    special token, is encoded as a whole.
    """

    def __init__(self, specification: str):
        self.specification = specification
        spec = json.loads(specification)
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.sizes = np.zeros(1 + max(ranks.values()), np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if any(map(has_long_space, texts)):
            encoded = Tokenizer.from_str(self.specification).encode_batch(texts, add_special_tokens=False)
            return [packed(own.ids) for own in encoded]
        cut = [None if "  " in text or any(token in text for token in self.special) else text.split(" ") for text in texts]
        self.learn(list(set().union(*(words[1:] for words in cut if words)).difference(self.known)))
        return [
            packed(self.encoding.encode_ordinary(words[0])) + b"".join(map(self.known.__getitem__, words[1:])) if words else packed(self.encoding.encode(text, allowed_special="all"))
            for text, words in zip(texts, cut, strict=True)
        ]

    def learn(self, words: list[str]) -> None:
        """Encode new words, each after a space, as one text; the bytes of the tokens part them."""
        self.known[""] = packed(self.encoding.encode_ordinary(" "))
        words = [word for word in words if word]
        ids = np.array(self.encoding.encode_ordinary("".join([f" {word}" for word in words])), np.int64)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([1 + len(word.encode()) for word in words])) + 1
        joined, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = joined[start:end]
            start = end


@lru_cache(maxsize=2)
def load(specification: str) -> ByteBpe:
    """The encoder of a tokenizer, one per worker process."""
    return ByteBpe(specification)
