"""Toxicity scores from a support vector machine on a gap-tolerant string kernel.

The kernel compares words by the letters they share in the same order: every subsequence of four
letters within seven counts, and each letter left out in between lowers its weight. So an insult
is recognised with other endings, and with letters dropped or put in.

Labels belong to whole texts, of which a few words at most are insults. Training therefore
alternates between choosing the words that speak most for each toxic text and fitting the machine
on them against words of harmless texts. Its features are the kernel values with landmark words,
whitened (Nyström's approximation). These are linear in a word's subsequences, so the fitted
machine becomes one table of subsequence weights, and scoring a text needs no kernel matrix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import text_groups, texts_of
from ordermart.llm.substring_dedup import mixed

LETTERS, SPREAD, DECAY = 4, 7, 0.6

# Subsequences are told apart by so many bits of a hash.
TABLE_BITS = 20

# The fit reads at most so many labelled texts of each kind, and compares with so many landmarks.
TRAINING_TEXTS = 1000
LANDMARKS = 200

SPACED_OUT = re.compile(r"(?<!\S)(?:[^\W_][\s.,*_-]{1,2}){2,}[^\W_](?!\w)")
NOT_LETTERS = re.compile(r"[\W\d_]+")

# Words, and their letters, whose subsequences are held at once.
WORDS_AT_ONCE, LETTERS_AT_ONCE = 10_000, 100_000

# A longer word, such as a text without spaces, counts as parts of so many letters that overlap a little.
LONGEST_WORD, OVERLAP = 1000, 20

# Words whose scores a worker keeps.
KEPT_WORDS = 1_000_000


def words_of(text: str) -> set[str]:
    """The distinct spaced words in lower case; letters that stand apart also form a word."""
    lowered = text.lower()
    words = {*lowered.split(), *(re.sub(r"[\W_]", "", run) for run in SPACED_OUT.findall(lowered))}
    for word in [word for word in words if len(word) > LONGEST_WORD]:
        words.remove(word)
        words.update(word[i : i + LONGEST_WORD] for i in range(0, len(word) - OVERLAP, LONGEST_WORD - OVERLAP))
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, hashed subsequence, weight) of all words, each word's weights of length 1.

    Signs and digits within a word are passed over. Both ends of a word count as letters.
    """
    marked = [f"^{NOT_LETTERS.sub('', word)}$" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) for word in marked], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, hashes, weights = [], [], []
    for rest in combinations(range(1, SPREAD), LETTERS - 1):
        n = max(0, len(codes) - rest[-1])
        start = np.flatnonzero(owner[:n] == owner[rest[-1] :])
        value = codes[start]
        for i in rest:
            value = value * np.uint64(0x1000193) + codes[start + i]
        owners.append(owner[start].astype(np.int32))
        hashes.append((mixed(value) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        weights.append(np.full(len(start), DECAY ** (rest[-1] + 1 - LETTERS), np.float32))
    owners, hashes, weights = map(np.concatenate, (owners, hashes, weights))
    norms = np.sqrt(np.bincount(owners, weights**2, len(words))).astype(np.float32)
    return owners, hashes, weights / norms[owners]


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """The machine's value for each word; the bias alone (0) for words without subsequences."""
    scores, first = np.zeros(len(words)), 0
    for own in text_groups(words, LETTERS_AT_ONCE, WORDS_AT_ONCE):
        owners, hashes, weights = subsequences(own)
        scores[first : first + len(own)] = np.bincount(owners, weights * table[hashes], len(own))
        first += len(own)
    return scores


def texts_with_each(texts: list[list[str]]) -> np.ndarray:
    """How many texts have each hashed subsequence."""
    count = np.zeros(1 << TABLE_BITS)
    for text in texts:
        own = np.zeros(1 << TABLE_BITS, bool)
        for words in text_groups(text, LETTERS_AT_ONCE, WORDS_AT_ONCE):
            own[subsequences(words)[1]] = True
        count += own
    return count


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of all words with all landmarks."""
    which, own, value = subsequences(landmarks)
    known, row = np.unique(own, return_inverse=True)
    features = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(features, (row, which), value)
    rows = np.full(1 << TABLE_BITS, len(known), np.int32)
    rows[known] = np.arange(len(known))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for first in range(0, len(words), 1000):
        owners, hashes, weights = subsequences(words[first : first + 1000])
        shared = np.flatnonzero(rows[hashes] < len(known))
        shared = shared[np.argsort(owners[shared], kind="stable")]
        if len(shared):
            starts = np.flatnonzero(np.diff(owners[shared], prepend=-1))
            out[first + owners[shared][starts]] = np.add.reduceat(features[rows[hashes[shared]]] * weights[shared, None], starts)
    return out.astype(np.float64)


def fit_machine(features: np.ndarray, signs: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps.

    Both signs have the same total weight.
    """
    x = np.c_[features, np.ones(len(features))]
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * cost * 100
    ridge = np.eye(x.shape[1])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        wrong = signs * (x @ w) < 1
        own = x[wrong] * share[wrong, None]
        new = np.linalg.solve(ridge + own.T @ x[wrong], own.T @ signs[wrong])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


class ToxicWords:
    """A fitted machine: weights of subsequences, and the logistic curve of a text's score."""

    def __init__(self, table: np.ndarray, slope: float, middle: float):
        self.table, self.slope, self.middle = table, slope, middle

    def score(self, strongest: np.ndarray) -> np.ndarray:
        """From the value of a text's strongest word to 0..1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (strongest - self.middle), -30, 30)))


def fit(toxic: list[set[str]], harmless: list[set[str]], rounds: int = 4) -> ToxicWords:
    """Learn from the distinct words of labelled texts."""
    toxic, harmless = ([sorted(words) for words in texts if words] for texts in (toxic, harmless))
    empty = np.zeros(1 << TABLE_BITS, np.float32)
    if not toxic or not harmless:
        return ToxicWords(empty, 1.0, 30.0)
    rng = np.random.default_rng(5)
    words = sorted({word for text in (*toxic, *harmless) for word in text})
    number = {word: i for i, word in enumerate(words)}
    texts = [np.array([number[word] for word in text]) for text in (*toxic, *harmless)]
    in_harmless = np.zeros(len(words), bool)
    in_harmless[np.concatenate(texts[len(toxic) :])] = True

    # To begin with, a subsequence speaks for toxicity by how many more toxic texts have it.
    seen = np.stack([texts_with_each(toxic), texts_with_each(harmless)])
    rates = (seen + 0.5) / (np.array([[len(toxic)], [len(harmless)]]) + 1)
    table = np.where(seen[0] >= min(3, len(toxic)), np.log(rates[0] / rates[1]), 0).clip(0)

    values = word_scores(words, table)
    pool = np.flatnonzero(in_harmless)
    for _ in range(rounds):
        values[in_harmless & (values > 0)] -= 1e-6
        chosen = np.unique([text[np.argmax(np.where(in_harmless[text], -np.inf, values[text]))] for text in texts[: len(toxic)]])
        chosen = chosen[~in_harmless[chosen]]
        if not len(chosen):
            return ToxicWords(empty, 1.0, 30.0)
        hard = pool[np.argsort(-values[pool], kind="stable")[:3000]]
        against = np.unique(np.r_[hard, rng.choice(pool, min(len(pool), 6000), replace=False)])
        landmarks = [words[i] for i in np.r_[rng.permutation(chosen)[: LANDMARKS // 2], hard[: LANDMARKS // 2]]]
        among = kernel(landmarks, landmarks)
        size, axes = np.linalg.eigh((among + among.T) / 2)
        good = size > 1e-6 * size.max()
        whiten = axes[:, good] / np.sqrt(size[good])
        picked = np.r_[chosen, against]
        signs = np.r_[np.ones(len(chosen)), -np.ones(len(against))]
        w, bias = fit_machine(kernel([words[i] for i in picked], landmarks) @ whiten, signs)
        table = np.zeros(1 << TABLE_BITS)
        which, own, weight = subsequences(landmarks)
        np.add.at(table, own, weight * (whiten @ w)[which])
        values = word_scores(words, table)

    strongest = np.array([values[text].max() for text in texts])
    high, low = np.median(strongest[: len(toxic)]), np.quantile(strongest[len(toxic) :], 0.99)
    # 0.5 lies midway between the harmless texts' highest words and the machine's margin.
    middle = (max(low, -1 - bias) + max(min(high, 1 - bias), low + 0.1)) / 2
    return ToxicWords(table.astype(np.float32), 8.0 / max(high - low, 0.2), float(middle))


def labelled_words(docs: DataFrame, labels: DataFrame, learn_from: str) -> tuple[list[set[str]], list[set[str]]]:
    """Distinct words of toxic and of harmless texts, at most TRAINING_TEXTS each.

    Texts are chosen by a hash of doc_id among the labels that meet the condition ``learn_from``.
    """
    marked = labels.where(F.expr(learn_from)).where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS) for kind in (1, 0)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(words_of(text)) for text in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    texts = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(run, "toxic int, words array<string>").collect()
    return [set(row["words"]) for row in rows if row["toxic"]], [set(row["words"]) for row in rows if not row["toxic"]]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every whole text of ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1); rows that meet the SQL condition ``learn_from`` are
    learned from, at most TRAINING_TEXTS of each label. Returns doc_id, learned (whether the
    condition holds), score (0 to 1) and predicted (1 from ``threshold`` on). A NULL or empty
    text, and every text when one of the labels is missing, scores close to 0. Every row gets a score of
    its own, also where doc_id is repeated; a doc_id with several labels counts as toxic if one says so.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    machine = docs.sparkSession.sparkContext.broadcast(fit(*labelled_words(docs, labels, learn_from)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = machine.value, {"": 0.0}
        for batch in batches:
            texts = [words_of(text) for text in texts_of(batch["text"])]
            if len(known) > KEPT_WORDS:
                known = {"": 0.0}
            new = list(set().union(*texts).difference(known))
            if new:
                known.update(zip(new, word_scores(new, fitted.table).tolist(), strict=True))
            score = fitted.score(np.array([max(map(known.__getitem__, words), default=-30.0) for words in texts], float))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["learned"], pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "learned", "score", "predicted"])

    marked = docs.withColumn("learned", F.coalesce(F.expr(learn_from), F.lit(False)))
    return marked.mapInArrow(run, "doc_id bigint, learned boolean, score double, predicted int")
