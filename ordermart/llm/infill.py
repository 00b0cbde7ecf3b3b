"""Rearrange texts for fill-in-the-middle training.

A text is cut into prefix, middle and suffix, and the middle moves to the end. Texts are handled as
UTF-8 bytes. An index of the characters of several bytes alone converts between byte and character
offsets; between two of them, both grow alike, so plain ASCII needs no index at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

CUT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, text string"

# Bytes of text after which a task passes on what it has.
HELD_BYTES = 8 << 20


class Offsets:
    """Byte and character offsets of one UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        # Bytes beyond one per character, before each entry and after the last.
        self.excess = np.r_[0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]

    def characters(self, at: int) -> int:
        """Characters before byte ``at``, which begins a character or ends the text."""
        return int(at - self.excess[np.searchsorted(self.starts, at)])

    def bytes(self, at: int) -> int:
        """Bytes before character ``at``."""
        return int(at + self.excess[np.searchsorted(self.starts - self.excess[:-1], at)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """The byte where each word ends, with the white space before it; white space left at the end is one more."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.r_[ends, len(data)] if len(data) else ends


def rearranged(text: bytes, doc_id: int | None, rate: int, suffix_first: int, seed: int, unit: str) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of the prefix, of the middle, new text) of one document."""
    data = np.frombuffer(text, np.uint8)
    offsets = Offsets(data)
    ends = word_ends(data) if unit == "words" else None
    n = offsets.characters(len(data)) if ends is None else len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    cuts = sorted((first % (n + 1), second % (n + 1)))
    a, b = (offsets.bytes(cut) for cut in cuts) if ends is None else (int(ends[cut - 1]) if cut else 0 for cut in cuts)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    before, through = offsets.characters(a), offsets.characters(b)
    if order % 100 < suffix_first:
        return n, "spm", before, through - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", before, through - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, unit: str = "words") -> DataFrame:
    """Whole texts of ``docs`` (doc_id, text), of which ``rate`` percent are rearranged.

    Both cuts fall after any number of units with equal chance: ``words`` (each with the white space
    before it) or ``characters``. They depend on ``seed`` and doc_id alone. Returns doc_id, n (units of
    the text), form, prefix_chars, middle_chars and text. The form is ``spm`` (suffix, prefix, middle)
    for ``suffix_first`` percent of the rearranged texts and ``psm`` for the others, each part after its
    mark; all other texts are ``plain`` and unchanged, with NULL for the characters.

    A NULL text counts as empty. Empty texts, and texts that hold a mark already, stay plain. Rows with
    the same doc_id are cut at the same draws; a NULL doc_id is drawn as an empty one.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unknown unit: {unit}")
    names = [part.split()[0] for part in CUT.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True):
                doc_id, text = doc_id.as_py(), text.as_py() or b""
                rows.append((doc_id, *rearranged(text, doc_id, rate, suffix_first, seed, unit)))
                held += len(text)
                if held >= HELD_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, CUT)


def restored(text: Column, form: Column) -> Column:
    """The original of a text that :func:`fill_in_middle` returned."""
    parts = F.split(text, "<[PSM]>")
    return F.when(form == "plain", text).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
