"""Quality rules: word and line statistics, and perplexity under a model of the text's language.

Each language has a character n-gram model with modified Kneser-Ney smoothing, counted by Spark
over all documents and all their characters, so it grows with the corpus. It is kept as sorted arrays
of n-gram hashes with their log probabilities, and of context hashes with their backoff weights. Large
models are cut into parts, each of which scores the characters that follow certain pairs of characters.

A document is rejected below its language's lower band of perplexity per character (text that
repeats itself or a template) or above its upper band per word (text full of signs or noise). Only
words with a letter or digit count there, so signs between words (menus) make a text harder too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm.frames import stored, texts_of
from ordermart.llm.substring_dedup import BASE, gathered, mixed, word_hashes

ORDER = 4
CODE_POINTS = 0x110000

# Bytes of model parts that are sent to every task at once; further parts pass over the documents in
# turn. A part has about a quarter of that.
MODEL_BYTES = 256 << 20
ENTRY_BYTES = 12

# Characters handled in one go.
TAKEN_TOGETHER = 1 << 20

# A text this much harder than its language's average is also tried with the other languages.
FOREIGN = 1.08

# The bands, in interquartile ranges from the median of log perplexity. Junk lies close below clean
# text per character, and noise far above it per word.
BELOW, ABOVE = 10.0, 7.5

SIGNS = "#*$%&|<>"
ENTRIES = "lang string, part int, is_chance boolean, hash bigint, value float"
PARTS = "lang string, part int, grams binary, chances binary, contexts binary, backoffs binary"
FITS = "doc_id bigint, text string, lang string, judged string, loss double, fit double, trial double, foreign boolean"
SCORES = "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, char_loss double, word_loss double"


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' characters, each text after ORDER - 1 newlines; where texts start; their lengths."""
    lead = "\n" * (ORDER - 1)
    lengths = np.array([len(text) for text in texts], np.int64)
    codes = np.frombuffer("".join([lead + text for text in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum(lengths + ORDER - 1) - lengths, lengths


def by_language(langs: list[str | None], texts: list[str]) -> Iterator[tuple[str, list[int]]]:
    """(language, row numbers) in groups of about TAKEN_TOGETHER characters; no language is ""."""
    groups: dict[str, list[int]] = {}
    sizes: dict[str, int] = {}
    for i, lang in enumerate(langs):
        lang = lang or ""
        groups.setdefault(lang, []).append(i)
        sizes[lang] = sizes.get(lang, 0) + len(texts[i])
        if sizes[lang] >= TAKEN_TOGETHER:
            yield lang, groups.pop(lang)
            del sizes[lang]
    yield from groups.items()


def count_grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct n-grams of the texts, as strings, and how often each occurs, in one or more portions.

    The characters of a portion are numbered, so that an n-gram is one whole number. NUL counts as U+FFFD.
    """
    codes, starts, lengths = code_points(texts)
    codes = np.where(codes == 0, 0xFFFD, codes)
    ends = gathered(starts, lengths)
    fits = int(np.count_nonzero(np.bincount(codes))) ** ORDER < 1 << 63
    step = len(ends) if fits else 4096
    for i in range(0, len(ends), max(step, 1)):
        own = ends[i : i + step]
        since = own[0] - ORDER + 1
        there = codes[since : own[-1] + 1]
        letters = np.flatnonzero(np.bincount(there))
        numbers = np.zeros(CODE_POINTS, np.int64)
        numbers[letters] = np.arange(len(letters))
        symbols = numbers[there]
        grams = np.zeros(len(own), np.int64)
        for back in range(ORDER - 1, -1, -1):
            grams = grams * len(letters) + symbols[own - since - back]
        grams, counts = np.unique(grams, return_counts=True)
        spelled = np.empty((len(grams), ORDER), np.uint32)
        for place in range(ORDER - 1, -1, -1):
            grams, digits = np.divmod(grams, len(letters))
            spelled[:, place] = letters[digits]
        yield spelled.view(f"<U{ORDER}")[:, 0], counts


def smoothed(counts: DataFrame) -> DataFrame:
    """lang, gram, context, chance and backoff for n-grams of every length, from those of length ORDER (lang, gram, n).

    ``chance`` is the smoothed probability of the last character after the others, ``backoff`` the
    weight that the context leaves to shorter ones. Shorter n-grams count the different characters seen
    before them. A context has at most as many rows as there are characters.
    """
    # Used twice below; stored, so that the texts are counted only once.
    counts = stored(counts, "language-counts")
    endings = F.explode(F.array(*(F.expr(f"right(gram, {n})") for n in range(2, ORDER + 1)))).alias("gram")
    shorter = counts.select("lang", endings).distinct().groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
    levels = counts.select("lang", "gram", "n").unionByName(shorter).withColumn("length", F.length("gram"))
    levels = stored(levels.withColumn("context", F.expr("left(gram, length - 1)")), "language-ngrams")
    # What modified Kneser-Ney smoothing takes off each count follows from how many n-grams occur 1 to 4 times.
    seen = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]
    part = "n1 / greatest(n1 + 2 * n2, 1)"
    off = [F.expr(f"least(greatest({k} - {k + 1} * {part} * n{k + 1} / greatest(n{k}, 1), 0.1D * {k}), 0.9D * {k})").alias(f"off{k}") for k in (1, 2, 3)]
    discounts = levels.groupBy("lang", "length").agg(*seen).select("lang", "length", *off)
    context = Window.partitionBy("lang", "context")
    taken = F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3"))
    shares = (
        levels.join(F.broadcast(discounts), ["lang", "length"])
        .withColumn("taken", taken)
        .withColumn("total", F.sum("n").over(context))
        .select("lang", "gram", "context", "length", "n", ((F.col("n") - F.col("taken")) / F.col("total")).alias("own"), (F.sum("taken").over(context) / F.col("total")).alias("backoff"))
    )
    shares = stored(shares, "language-shares")
    columns = ["lang", "gram", "context", "n", "backoff", "chance"]
    known = shares.where("length = 1").withColumn("chance", F.col("own") + F.col("backoff") / CODE_POINTS).select(columns)
    result = known
    for n in range(2, ORDER + 1):
        lower = known.select("lang", F.col("gram").alias("ending"), F.col("chance").alias("lower"))
        longer = shares.where(F.col("length") == n).withColumn("ending", F.expr("substring(gram, 2)"))
        known = longer.join(lower, ["lang", "ending"]).withColumn("chance", F.col("own") + F.col("backoff") * F.col("lower")).select(columns)
        result = result.unionByName(known)
    return stored(result, "language-chances")


def hashes(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` characters up to each of ``ends``."""
    found = np.zeros(len(ends), np.uint64)
    for back in range(length - 1, -1, -1):
        found *= np.uint64(BASE)
        found += codes[ends - back]
        found += np.uint64(1)
    return mixed(found)


def pair_parts(codes: np.ndarray, ends: np.ndarray, parts: int) -> np.ndarray:
    """The part of a model that scores what follows the two characters up to each of ``ends``."""
    return (hashes(codes, ends, 2) % np.uint64(parts)).astype(np.int64)


def language_models(docs: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Model parts (PARTS), counted over all ``docs`` (lang, text), and each language's mean loss per character.

    N-grams of one and two characters are in all parts of their language, longer ones in one part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            for lang, own in by_language(batch["lang"].to_pylist(), texts):
                for grams, n in count_grams([texts[i] for i in own]):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    known = smoothed(docs.mapInArrow(count, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    whole = F.length("gram") == ORDER
    # Every n-gram may bring one context.
    summary = known.groupBy("lang").agg((F.sum(F.when(whole, -F.col("n") * F.log("chance"))) / F.sum(F.when(whole, F.col("n")))).alias("average"), F.count("*").alias("entries")).collect()
    parts = {row["lang"]: 1 + 8 * ENTRY_BYTES * row["entries"] // MODEL_BYTES for row in summary}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch["lang"].to_pylist(), object), np.array(batch["text"].to_pylist(), object)
            is_chance, values = batch["is_chance"].to_numpy(zero_copy_only=False), batch["value"].to_numpy()
            lengths = np.array([len(text) for text in texts], np.int64)
            for lang, chance, length in sorted(set(zip(langs, is_chance.tolist(), lengths.tolist(), strict=True))):
                own = np.flatnonzero((langs == lang) & (is_chance == chance) & (lengths == length))
                codes = np.frombuffer("".join(texts[own]).encode("utf-32-le", "surrogatepass"), np.uint32)
                ends = np.arange(1, len(own) + 1) * length - 1
                n = parts[lang]
                if length - chance >= 2:
                    at, part = np.arange(len(own)), pair_parts(codes, ends - int(chance), n)
                else:
                    at, part = np.tile(np.arange(len(own)), n), np.repeat(np.arange(n), len(own))
                columns = [pa.array([lang] * len(at), pa.string()), pa.array(part.astype(np.int32)), pa.array([chance] * len(at)), pa.array(hashes(codes, ends, length)[at].view(np.int64)), pa.array(values[own][at])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "part", "is_chance", "hash", "value"])

    def gather(key: tuple, rows: pa.Table) -> pa.Table:
        is_chance, keys, values = rows["is_chance"].to_numpy(), rows["hash"].to_numpy().view(np.uint64), rows["value"].to_numpy()
        arrays = []
        for own in (np.flatnonzero(is_chance), np.flatnonzero(~is_chance)):
            own = own[np.argsort(keys[own])]
            arrays += [pa.array([keys[own].tobytes()], pa.binary()), pa.array([values[own].tobytes()], pa.binary())]
        return pa.table([pa.array([key[0].as_py()], pa.string()), pa.array([key[1].as_py()], pa.int32()), *arrays], names=["lang", "part", "grams", "chances", "contexts", "backoffs"])

    chances = known.select("lang", F.lit(True).alias("is_chance"), F.col("gram").alias("text"), F.log("chance").cast("float").alias("value"))
    backoffs = known.groupBy("lang", "context").agg(F.first("backoff").alias("backoff")).select("lang", F.lit(False).alias("is_chance"), F.col("context").alias("text"), F.log("backoff").cast("float").alias("value"))
    entries = chances.unionByName(backoffs).mapInArrow(hashed, ENTRIES)
    return stored(entries.groupBy("lang", "part").applyInArrow(gather, PARTS), "language-models"), {row["lang"]: row["average"] for row in summary}


class HashArray:
    """Values by 64-bit hash, in the order of the hashes."""

    def __init__(self, keys: bytes, values: bytes):
        self.keys = np.r_[np.frombuffer(keys, np.uint64), np.uint64(2**64 - 1)]
        self.values = np.r_[np.frombuffer(values, np.float32), np.float32(0)]
        bits = len(self.keys).bit_length()
        self.shift = np.uint64(64 - bits)
        # Where the hashes with each beginning start: as they are spread evenly, the hash sought is there or just after.
        self.starts = np.searchsorted(self.keys >> self.shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is there, and its value."""
        at = self.starts[sought >> self.shift]
        before = np.flatnonzero(self.keys[at] < sought)
        while len(before):
            at[before] += 1
            before = before[self.keys[at[before]] < sought[before]]
        return self.keys[at] == sought, self.values[at]


class ModelPart:
    """A part of a language's n-gram model as loaded from its row."""

    def __init__(self, row: dict, parts: int):
        self.lang, self.part, self.parts = row["lang"], row["part"], parts
        self.chances = HashArray(row["grams"], row["chances"])
        self.backoffs = HashArray(row["contexts"], row["backoffs"])

    def losses(self, texts: list[str]) -> np.ndarray:
        """Minus the log probability of those characters of each text that this part scores."""
        codes, starts, lengths = code_points(texts)
        codes = np.where(codes == 0, 0xFFFD, codes)
        ends = gathered(starts, lengths)
        chance = np.zeros(len(ends), np.float32)
        left = np.arange(len(ends)) if self.parts == 1 else np.flatnonzero(pair_parts(codes, ends - 1, self.parts) == self.part)
        for length in range(ORDER, 0, -1):
            found, values = self.chances.find(hashes(codes, ends[left], length))
            chance[left[found]] += values[found]
            left = left[~found]
            if not len(left):
                break
            known, weights = self.backoffs.find(hashes(codes, ends[left] - 1, length - 1))
            chance[left[known]] += weights[known]
        chance[left] -= np.float32(np.log(CODE_POINTS))
        sums = np.r_[0.0, np.cumsum(chance, dtype=np.float64)]
        ends = np.cumsum(lengths)
        return sums[ends - lengths] - sums[ends]


def text_statistics(texts: list[str]) -> np.ndarray:
    """Rows of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and words with a letter or digit."""
    codes, starts, lengths = code_points(texts)
    sums = lambda marks: np.r_[0, np.cumsum(marks)]
    per_text = lambda marks: sums(marks)[starts + lengths] - sums(marks)[starts]
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    signs = np.isin(codes, [ord(c) for c in SIGNS])
    lettered = np.zeros(CODE_POINTS, bool)
    there = np.flatnonzero(np.bincount(codes))
    lettered[there] = [chr(code).isalnum() for code in there]
    letters = sums(lettered[codes])
    begins = np.flatnonzero(~space & np.r_[True, space[:-1]])
    spoken = np.zeros(len(codes), bool)
    spoken[begins] = letters[np.r_[begins[1:], len(codes)][: len(begins)]] > letters[begins]
    words, n_words = word_hashes([text.encode() for text in texts], bits=64)
    n = max(0, len(words) - 2)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    windows = np.flatnonzero(owner[:n] == owner[2:])
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    keys = ((owner[windows] * multiplier + words[windows]) * multiplier + words[windows + 1]) * multiplier + words[windows + 2]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = windows[order[np.r_[False, same] | np.r_[same, False]]] if len(order) else windows
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[twice + i] = True
    ends = np.cumsum(n_words)
    repeated = sums(covered)[ends] - sums(covered)[ends - n_words]
    lines = []
    for text in texts:
        own = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        lines.append(len(own) - len(set(own)))
    return np.stack([n_words, lengths - per_text(space), per_text(signs), np.array(lines, np.int64), repeated, per_text(spoken)], axis=1)


def part_groups(models: DataFrame) -> list[list[tuple[str, int]]]:
    """Model parts (lang, part) in order, in groups of up to MODEL_BYTES, or a single larger one."""
    size = sum((F.length(name) for name in ("grams", "chances", "contexts", "backoffs")), F.lit(0).cast("bigint"))
    groups: list[list[tuple[str, int]]] = [[]]
    held = 0
    for lang, part, n in models.select("lang", "part", size).orderBy("lang", "part").collect():
        if held + n > MODEL_BYTES and groups[-1]:
            groups.append([])
            held = 0
        groups[-1].append((lang, part))
        held += n
    return groups


def score_documents(docs: DataFrame, models: DataFrame, averages: dict[str, float]) -> DataFrame:
    """Statistics and losses of every document (SCORES); ``lang`` is the language that it was judged by.

    Each group of model parts passes over all documents twice: for the texts of its own languages, then
    for foreign texts, which keep the best fit so far. So the groups do not change the result.
    Documents whose language has no model have no loss.
    """
    lang, zero = F.coalesce("lang", F.lit("")), F.lit(0.0)
    fitted = docs.select("doc_id", "text", lang.alias("lang"), lang.alias("judged"), zero.alias("loss"), zero.alias("fit"), zero.alias("trial"), F.lit(False).alias("foreign"))
    groups = part_groups(models)
    parts: dict[str, int] = {}
    for name, _ in (own for group in groups for own in group):
        parts[name] = parts.get(name, 0) + 1
    sent = []
    for group in groups:
        wanted = F.struct("lang", "part").isin([F.struct(F.lit(name), F.lit(part)) for name, part in group]) if len(groups) > 1 else F.lit(True)
        sent.append(docs.sparkSession.sparkContext.broadcast([row.asDict() for row in models.where(wanted).orderBy("lang", "part").collect()]))
    steps: list[Step] = []
    for step in (*(_fit_own(rows, parts) for rows in sent), _mark_foreign(averages), *(_fit_foreign(rows, parts, averages) for rows in sent)):
        steps.append(step)
        if len(sent) > 1:
            # Tasks then hold the model parts of one group at a time.
            fitted, steps = stored(fitted.mapInArrow(_in_turn(steps), FITS), "language-fits"), []
    return fitted.mapInArrow(_in_turn([*steps, _with_statistics]), SCORES)


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _in_turn(steps: list[Step]) -> Step:
    """All steps in one Python worker, where a call of mapInArrow for each would need one each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def _with(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with new values in some columns."""
    return pa.RecordBatch.from_arrays([columns.get(name, batch[name]) for name in batch.schema.names], batch.schema.names)


def _fit_own(rows, parts: dict[str, int]) -> Step:
    """Add to ``loss`` what these model parts score of their own language's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [ModelPart(row, parts[row["lang"]]) for row in rows.value]
        for batch in batches:
            texts = texts_of(batch["text"])
            loss = np.array(batch["loss"].to_pylist(), float)
            for lang, own in by_language(batch["lang"].to_pylist(), texts):
                for model in held:
                    if model.lang == lang:
                        loss[own] += model.losses([texts[i] for i in own])
            yield _with(batch, loss=pa.array(loss))

    return run


def _mark_foreign(averages: dict[str, float]) -> Step:
    """Enter each text's fit, its loss per character against the language's average, and mark bad fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual = np.array([averages.get(lang, 1.0) for lang in batch["lang"].to_pylist()], float)
            fit = batch["loss"].to_numpy() / np.maximum([len(text) for text in texts_of(batch["text"])], 1) / usual
            yield _with(batch, fit=pa.array(fit), foreign=pa.array(fit > FOREIGN))

    return run


def _fit_foreign(rows, parts: dict[str, int], averages: dict[str, float]) -> Step:
    """Try foreign texts with these model parts; a language that fits better after its last part is kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [ModelPart(row, parts[row["lang"]]) for row in rows.value]
        for batch in batches:
            texts = texts_of(batch["text"])
            judged = np.array(batch["judged"].to_pylist(), object)
            loss, fit, trial = (np.array(batch[name].to_pylist(), float) for name in ("loss", "fit", "trial"))
            some = np.flatnonzero(batch["foreign"].to_numpy(zero_copy_only=False))
            for _, group in by_language([None] * len(some), [texts[i] for i in some]):
                own = some[group]
                tried, lengths = [texts[i] for i in own], np.maximum([len(texts[i]) for i in own], 1)
                for model in held:
                    trial[own] += model.losses(tried)
                    if model.part == model.parts - 1:
                        new_fit = trial[own] / lengths / averages[model.lang]
                        at = own[new_fit < fit[own]]
                        loss[at], judged[at], fit[at] = trial[at], model.lang, new_fit[new_fit < fit[own]]
                        trial[own] = 0.0
            yield _with(batch, judged=pa.array(judged, pa.string()), loss=pa.array(loss), fit=pa.array(fit), trial=pa.array(trial))

    return run


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_texts = texts_of(batch["text"])
        for _, own in by_language([None] * len(all_texts), all_texts):
            texts = [all_texts[i] for i in own]
            rows = batch.take(pa.array(own))
            loss = rows["loss"].to_numpy()
            numbers = text_statistics(texts)
            columns = [rows["doc_id"], rows["judged"], *map(pa.array, numbers.T[:-1]), pa.array(loss / np.maximum([len(text) for text in texts], 1)), pa.array(loss / np.maximum(numbers[:, -1], 1))]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SCORES.split(", ")])


def base_failed(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Too few words, or too many of them in three-word windows that the text repeats."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics, perplexities and a verdict for every whole text of ``docs`` (doc_id, text, lang).

    Returns doc_id, the statistics, base_failed, kept, the language judged by, and char_perplexity
    and word_perplexity. ``kept`` is false if base_failed, or if a perplexity lies outside the
    language's band. The bands come from the documents that pass the base rules. NULL and empty
    texts have no words and fail; documents without lang form a language of their own.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string"))
    scored = stored(score_documents(docs, *language_models(docs)).withColumn("base_failed", base_failed()), "quality-scores")
    quartiles = lambda name: F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(name[:4])
    spread = lambda name: F.greatest(F.col(name)[2] - F.col(name)[0], 0.01 * F.col(name)[1])
    bands = (
        scored.where("NOT base_failed")
        .groupBy("lang")
        .agg(quartiles("char_loss"), quartiles("word_loss"))
        .select("lang", (F.col("char")[1] - BELOW * spread("char")).alias("lowest"), (F.col("word")[1] + ABOVE * spread("word")).alias("highest"))
    )
    fits = F.coalesce((F.col("char_loss") >= F.col("lowest")) & (F.col("word_loss") <= F.col("highest")), F.lit(False))
    return scored.join(F.broadcast(bands), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & fits).alias("kept"),
        "lang", F.exp("char_loss").alias("char_perplexity"), F.exp("word_loss").alias("word_perplexity"),
    )
