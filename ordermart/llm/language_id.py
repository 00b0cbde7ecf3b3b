"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram is its letters' vectors multiplied, the
first permuted twice and the second once, so that order counts. A text is the sum of its
trigrams' vectors, a language the sum of its texts' directions. A text belongs to the language
whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import stored, text_groups, texts_of

DIMENSIONS = 1024
UNKNOWN = "und"

# Characters whose trigrams are counted in one go.
COUNTED_TOGETHER = 2 << 20


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter; code 0 stands for anything between words."""
    return np.random.default_rng([7, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


ORDER = np.random.default_rng(11).permutation(DIMENSIONS)


def profiles(texts: list[str]) -> np.ndarray:
    """The vector of each text; all zeros if it has no letter."""
    codes = np.frombuffer("\n".join([*texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Lower-casing can change a text's length, so each text's own length is taken after it.
    ends = np.cumsum([len(text.lower()) + 1 for text in texts])
    letters = np.where(letter_table()[codes], codes, 0)
    kept = np.flatnonzero((letters > 0) | np.r_[True, letters[:-1] > 0])
    owner = np.searchsorted(ends, kept, side="right")
    alphabet, small = np.unique(letters[kept], return_inverse=True)
    small = np.r_[np.searchsorted(alphabet, 0), small, np.searchsorted(alphabet, 0)].astype(np.int64)
    middle = np.flatnonzero(alphabet[small[1:-1]] > 0)
    n = len(alphabet)
    keys = (small[middle] * n + small[middle + 1]) * n + small[middle + 2]
    if n**3 <= 1 << 24:
        seen = np.zeros(n**3, bool)
        seen[keys] = True
        trigrams = np.flatnonzero(seen)
        places = np.zeros(n**3, np.int64)
        places[trigrams] = np.arange(len(trigrams))
        which = places[keys]
    else:
        trigrams, which = np.unique(keys, return_inverse=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not len(trigrams):
        return out
    letter = np.stack([letter_vector(int(code)) for code in alphabet])
    once, twice = letter[:, ORDER], letter[:, ORDER][:, ORDER]
    step = max(1, (32 << 20) // (4 * len(texts)))
    for first in range(0, len(trigrams), step):
        own = trigrams[first : first + step]
        bound = (twice[own // n**2] * once[own // n % n] * letter[own % n]).astype(np.float32)
        there = (which >= first) & (which < first + step) if len(trigrams) > step else slice(None)
        counts = np.bincount(owner[middle][there] * len(own) + which[there] - first, minlength=len(texts) * len(own))
        out += counts.reshape(len(texts), len(own)).astype(np.float32) @ bound
    return out


def profile_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``profile`` in place of text: one signed byte per dimension, NULL without letters."""
    others = [name for name in docs.columns if name != "text"]
    schema = docs.select(*others, F.lit(None).cast("binary").alias("profile")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *map(profiles, text_groups(texts_of(batch["text"]), COUNTED_TOGETHER, 512))])
            largest = np.abs(vectors).max(axis=1, initial=0)
            rounded = np.rint(vectors * (127 / np.maximum(largest, 1))[:, None]).astype(np.int8)
            packed = pa.array([row.tobytes() if top else None for row, top in zip(rounded, largest, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), packed], [*others, "profile"])

    return docs.mapInArrow(run, schema)


def directions(profile: pa.Array) -> np.ndarray:
    """Profiles that are not NULL as rows of length 1."""
    vectors = np.frombuffer(b"".join(profile.drop_null().to_pylist()), np.int8).reshape(-1, DIMENSIONS).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def language_vectors(profiled: DataFrame) -> dict[str, np.ndarray]:
    """The direction of each language in ``profiled`` (lang, profile); one row per language is collected."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, rows = np.array(batch["lang"].to_pylist(), object), directions(batch["profile"])
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + rows[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "total"])

    parts = profiled.select("lang", "profile").where("lang IS NOT NULL AND profile IS NOT NULL").mapInArrow(add, "lang string, total array<double>")
    summed = parts.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda x: x["value"]).alias("total")).collect()
    return {row["lang"]: np.array(row["total"]) / max(np.linalg.norm(row["total"]), 1e-9) for row in sorted(rows)}


def identify_languages(docs: DataFrame, learn_from: str) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text, lang).

    ``learn_from`` is an SQL condition on doc_id: texts of those rows with a lang define the
    languages. Returns doc_id, learned (whether the row met the condition), lang_pred and score,
    the cosine (0 if negative). Texts without a letter, and all texts when there is nothing to
    learn from, get "und" and 0. Equal cosines go to the language first in the alphabet.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string"))
    profiled = stored(profile_documents(rows.withColumn("learned", F.coalesce(F.expr(learn_from), F.lit(False)))), "language-profiles")
    known = language_vectors(profiled.where("learned"))
    names = np.array([*known, UNKNOWN], object)
    vectors = np.stack([*known.values(), np.zeros(DIMENSIONS)]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there = np.flatnonzero(batch["profile"].is_valid().to_numpy(zero_copy_only=False))
            best, score = np.full(len(batch), len(known)), np.zeros(len(batch))
            if known and len(there):
                cosines = directions(batch["profile"]) @ vectors[:, :-1]
                best[there], score[there] = cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["learned"], pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "learned", "lang_pred", "score"])

    return profiled.select("doc_id", "learned", "profile").mapInArrow(run, "doc_id bigint, learned boolean, lang_pred string, score double")
