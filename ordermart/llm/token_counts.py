"""Count the tokens of whole texts without encoding them one by one.

A byte-level BPE splits a text into pre-tokens (a word with the space before it, digits, signs) and
encodes each by itself. So a text has as many tokens as its pre-tokens together, and each distinct
pre-token of the corpus needs to be encoded only once:

1. Spark counts the pre-tokens of all texts and encodes each distinct one.
2. Every text's pre-token frequencies are joined with these counts and summed. The commonest
   pre-tokens, up to a fixed size, go to every task, so no hot key is ever shuffled. The rare ones are
   joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.byte_bpe import SPLIT_PATTERN
from ordermart.llm.frames import stored

SPLIT = regex.compile(SPLIT_PATTERN)

# Characters that all Unicode versions in use class alike. Texts with others are split by the
# tokenizer itself, as it may know fewer letters than the regex module.
SETTLED = regex.compile(r"[\x00-\u0527\u05D0-\u07FF\u0900-\u0BFF\u0E00-\u1FFF\u2010-\u2070\u2100-\uA6FF\uAC00-\uFFFF\U0001F000-\U0001FAFF]*+")

# A word of Latin letters is a single pre-token, with the space before it.
LATIN_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"

# White space beside a space. Without it, no pre-token reaches over a space to the word before.
WHITE = r"[\s\v\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WIDE_SPACE = f" {WHITE}|{WHITE} "

# Bytes of pre-tokens that are sent to every task, with ENTRY_BYTES for each besides its text.
COMMON_BYTES, ENTRY_BYTES = 16 << 20, 16

# Bytes of text that are split together, and pre-tokens encoded in one call.
SPLIT_BYTES, ENCODED_TOGETHER = 16 << 20, 10_000

COUNTED = "pre_token string, n bigint, n_tokens bigint"
SUMMED = "row bigint, doc_id bigint, n_bytes bigint, n_common bigint, rare array<struct<pre_token:string,times:bigint>>"


class PreTokens:
    """The splitting rules of one tokenizer."""

    def __init__(self, specification: str):
        self.tokenizer = Tokenizer.from_str(specification)
        self.special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def split(self, text: str) -> list[str]:
        """All pre-tokens in order; the string of a special token is one of its own."""
        found, at = [], 0
        for match in self.special_pattern.finditer(text):
            found += [*self._split(text[at : match.start()]), match[0]]
            at = match.end()
        return found + self._split(text[at:])

    def _split(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """(where each text's words start, number of each word, distinct words) of all texts.

        A word begins with the space before it. A text with wide spaces or special tokens is one word.
        """
        whole = pc.match_substring_regex(texts, WIDE_SPACE)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        parts = split.flatten()
        coded = parts.dictionary_encode()
        numbers = coded.indices.to_numpy().astype(np.int64)
        numbers[starts] = len(coded.dictionary) + np.arange(len(texts))
        first = pc.if_else(whole, texts, parts.take(pa.array(starts)))
        return starts, numbers, pa.concat_arrays([pc.binary_join_element_wise(" ", coded.dictionary, ""), first])

    def pre_tokens(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """(number of the word, pre-token) of all words."""
        simple = pc.match_substring_regex(words, LATIN_WORD)
        alone = np.flatnonzero(simple)
        others = np.flatnonzero(pc.invert(simple))
        split = [self.split(word) for word in words.take(pa.array(others)).to_pylist()]
        owners = np.repeat(others, np.fromiter(map(len, split), np.int64, len(split)))
        return np.r_[alone, owners], pa.concat_arrays([words.take(pa.array(alone)), pa.array(chain.from_iterable(split), pa.string())])

    def sizes(self, pre_tokens: list[str]) -> list[int]:
        """The number of tokens of each pre-token."""
        return [len(encoded.ids) for encoded in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]


@lru_cache(maxsize=2)
def load(specification: str) -> PreTokens:
    """The rules of a tokenizer, one per worker process."""
    return PreTokens(specification)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SPLIT_BYTES of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SPLIT_BYTES)))
            yield batch.slice(first, last - first)
            first = last


def counted_pre_tokens(texts: DataFrame, specification) -> DataFrame:
    """Every distinct pre-token of the texts, how often it occurs, and its number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load(specification.value)
        for batch in slices(batches):
            _, numbers, words = rules.words(batch["text"])
            owners, pre_tokens = rules.pre_tokens(words)
            yield pa.RecordBatch.from_arrays([pre_tokens, pa.array(np.bincount(numbers, minlength=len(words))[owners])], ["pre_token", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load(specification.value)
        for batch in batches:
            for first in range(0, len(batch), ENCODED_TOGETHER):
                part = batch.slice(first, ENCODED_TOGETHER)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rules.sizes(part["pre_token"].to_pylist()), pa.int64())], ["pre_token", "n", "n_tokens"])

    found = texts.select("text").mapInArrow(count, "pre_token string, n bigint").where("n > 0")
    return found.groupBy("pre_token").agg(F.sum("n").alias("n")).mapInArrow(encode, COUNTED)


def common_from(counted: DataFrame) -> int:
    """The least power of two such that all pre-tokens with as many occurrences fit in COMMON_BYTES."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    room, least = COMMON_BYTES, 1 << 62
    for row in counted.groupBy(power).agg(F.sum(F.octet_length("pre_token") + ENTRY_BYTES).alias("size")).orderBy(F.desc("power")).collect():
        room -= row["size"]
        if room < 0:
            break
        least = 1 << row["power"]
    return least


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """The number of tokens of every whole text of ``docs`` (doc_id, text).

    ``tokenizer`` is the file of a byte-level BPE of the tokenizers library. Counts are those of its
    encoder without added tokens; the string of a special token within a text counts as one. Returns
    doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    There is one row for each row of ``docs``, also where doc_id is NULL or repeated. NULL and empty
    texts have no tokens.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as file:
        specification = context.broadcast(file.read())
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = stored(counted_pre_tokens(texts, specification), "pre-tokens")
    least = common_from(counted)
    common = context.broadcast(counted.where(F.col("n") >= least).select("pre_token", "n_tokens").toArrow().combine_chunks())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, known = load(specification.value), common.value["pre_token"]
        sizes = np.r_[common.value["n_tokens"].to_numpy(), 0]
        for batch in slices(batches):
            starts, numbers, words = rules.words(batch["text"])
            owners, pre_tokens = rules.pre_tokens(words)
            places = pc.fill_null(pc.index_in(pre_tokens, value_set=known), len(known)).to_numpy()
            in_word = np.bincount(owners, sizes[places], len(words)).astype(np.int64)
            sums = np.add.reduceat(in_word[numbers], starts)

            # Each text's words with rare pre-tokens, and how often it has them.
            rare = np.flatnonzero(places == len(known))
            rare = rare[np.argsort(owners[rare], kind="stable")]
            per_word = np.bincount(owners[rare], minlength=len(words))
            at = np.flatnonzero(per_word[numbers])
            pairs, times = np.unique((np.searchsorted(starts, at, "right") - 1) * len(words) + numbers[at], return_counts=True)
            text, word = pairs // len(words), pairs % len(words)
            # Word by word, the positions of its rare pre-tokens.
            n = per_word[word]
            position = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat((np.cumsum(per_word) - per_word)[word], n)
            left = pa.StructArray.from_arrays([pre_tokens.take(pa.array(rare[position])), pa.array(np.repeat(times, n))], ["pre_token", "times"])
            ends = np.cumsum(np.bincount(text, n, len(starts))).astype(np.int32)
            columns = [batch["row"], batch["doc_id"], batch["n_bytes"], pa.array(sums), pa.ListArray.from_arrays(pa.array(np.r_[np.int32(0), ends]), left)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_bytes", "n_common", "rare"])

    summed = stored(texts.withColumn("n_bytes", F.octet_length("text").cast("bigint")).mapInArrow(add_up, SUMMED), "common-tokens")
    rest = summed.select("row", F.inline("rare")).join(counted.where(F.col("n") < least), "pre_token")
    rest = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("n_tokens")).alias("n_rare"))
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return summed.join(rest, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
