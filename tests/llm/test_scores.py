"""Quality, language and toxicity scores and vector search, on small made-up rows."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import pytest

from ordermart.llm import perplexity
from ordermart.llm.language_id import identify_languages
from ordermart.llm.perplexity import judge_quality
from ordermart.llm.toxicity import score_toxicity, words_of
from ordermart.llm.vector_search import top_inner_products

TEXTS = "doc_id bigint, text string, lang string, score double, toxic string"
PARTS = {"aa": ["ton", "ri", "sel", "ba", "mo"], "bb": ["kü", "zwe", "gar", "nix", "ol"]}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(n))


def rows_of(texts: list[tuple[str | None, str | None]]) -> list[tuple]:
    return [(i, text, lang, None, None) for i, (text, lang) in enumerate(texts)]


def test_statistics_and_bands(spark):
    rng = random.Random(1)
    texts = [(sentence(rng, lang, rng.randint(60, 200)), lang) for lang in ("aa", "bb") for _ in range(60)]
    noise = " ".join("".join(chr(rng.randint(33, 1000)) for _ in range(9)) for _ in range(100))
    odd = [(None, "aa"), ("", None), ("a b c a b c\n \nx\nx\n$| <#>", "aa"), ("same " * 200, "bb"), (sentence(rng, "aa", 80), None)]
    rows = rows_of([*texts, (noise, "aa"), *odd])
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame([*rows, rows[0]], TEXTS)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        words = (text or "").split(" ") if text and "\n" not in text else (text or "").split()
        words = [word for word in words if word]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert all(got[i]["kept"] for i in range(120))
    assert not any(got[i]["kept"] for i in range(120, 125))


def test_menus_are_rejected(spark):
    # The menus are made up for the test.
    rng = random.Random(6)
    listed = lambda lang, sign: sign.join("".join(rng.choices(PARTS[lang], k=4)) for _ in range(120))
    texts = [(listed(lang, " "), lang) for lang in ("aa", "bb") for _ in range(100)]
    menus = [(listed(lang, sign), lang) for lang in ("aa", "bb") for sign in (" | ", " » ")]
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows_of([*texts, *menus]), TEXTS)).collect()}
    assert all(got[i]["kept"] for i in range(200))
    assert not any(got[i]["kept"] or got[i]["base_failed"] for i in range(200, 204))


def kneser_ney_loss(texts: list[str], scored: str, order: int) -> float:
    """Minus the log probability of ``scored`` under a model of ``texts``, worked out from the definition."""
    lead = "\n" * (order - 1)
    counts = {order: Counter((lead + text)[i : i + order] for text in texts for i in range(len(text)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def taken(n: int, count: int) -> float:
        k = min(count, 3)
        having = Counter(counts[n].values())
        y = having[1] / max(having[1] + 2 * having[2], 1)
        return min(max(k - (k + 1) * y * having[k + 1] / max(having[k], 1), 0.1 * k), 0.9 * k)

    def chance(gram: str) -> float:
        if not gram:
            return 1 / 0x110000
        after = {key: count for key, count in counts[len(gram)].items() if key[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        total = sum(after.values())
        own = after[gram] - taken(len(gram), after[gram]) if gram in after else 0
        return own / total + sum(taken(len(gram), count) for count in after.values()) / total * chance(gram[1:])

    return -sum(math.log(chance((lead + scored)[i : i + order])) for i in range(len(scored)))


def test_perplexity_equals_its_definition(spark):
    rng = random.Random(10)
    texts = [sentence(rng, "aa", 6) for _ in range(5)] + ["ton\0x", "日本 ton"]
    docs = spark.createDataFrame(rows_of([(text, "aa") for text in texts]), TEXTS)
    models, averages = perplexity.language_models(docs)
    model = perplexity.ModelPart(models.first().asDict(), 1)
    clean = [text.replace("\0", "\ufffd") for text in texts]
    for text, loss in zip([*texts, "né tonri\n語", ""], model.losses([*texts, "né tonri\n語", ""]), strict=True):
        assert loss == pytest.approx(kneser_ney_loss(clean, text.replace("\0", "\ufffd"), perplexity.ORDER), rel=1e-4)
    assert averages["aa"] == pytest.approx(sum(kneser_ney_loss(clean, text, perplexity.ORDER) for text in clean) / sum(map(len, clean)), rel=1e-4)


def test_noise_among_thousands_of_characters_is_rejected(spark):
    # Made up for the test: words of two to four out of 3,000 characters, and the same characters at random.
    rng = random.Random(11)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    words = ["".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(2000)]
    clean = [" ".join(rng.choices(words, k=rng.randint(80, 160))) for _ in range(150)]
    noise = [" ".join("".join(rng.choices(letters, k=3)) for _ in range(100)) for _ in range(5)]
    got = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows_of([(text, "zz") for text in clean + noise]), TEXTS)).collect()}
    assert all(got[i] for i in range(150))
    assert not any(got[i] for i in range(150, 155))


def test_verdicts_do_not_depend_on_model_groups(spark, monkeypatch):
    rng = random.Random(5)
    texts = [(sentence(rng, lang, rng.randint(60, 200)), lang) for lang in ("aa", "bb") for _ in range(200)]
    swapped = [(sentence(rng, "bb", 90), "aa"), (sentence(rng, "aa", 90), "bb")]
    table = spark.createDataFrame(rows_of([*texts, *swapped, (None, "cc"), ("", "cc"), ("", None)]), TEXTS)
    together = sorted(judge_quality(table).collect())
    # Models of both languages then have several parts, and no two groups fit at once.
    monkeypatch.setattr(perplexity, "MODEL_BYTES", 15_000)
    apart = sorted(judge_quality(table).collect())
    assert len(perplexity.part_groups(perplexity.language_models(table)[0])) > 2
    for one, other in zip(together, apart, strict=True):
        assert one[:9] == other[:9]
        assert one[9:] == pytest.approx(other[9:], rel=1e-4)
    assert len(together) == len(texts) + 5
    assert [row["lang"] for row in together[400:402]] == ["bb", "aa"]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    texts = [(sentence(rng, lang, rng.randint(3, 40)), lang) for _ in range(60) for lang in ("aa", "bb")]
    rows = rows_of([*texts, (None, "aa"), ("12 !", "bb"), ("TONRI", None), ("x", "aa")])
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, TEXTS), "doc_id % 3 <> 0").collect()}
    assert all(got[i]["lang_pred"] == lang for i, (_, lang) in enumerate(texts))
    assert (got[120]["lang_pred"], got[121]["lang_pred"], got[122]["lang_pred"]) == ("und", "und", "aa")
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = identify_languages(spark.createDataFrame(rows, TEXTS), "doc_id < 0").first()
    assert (nothing["lang_pred"], nothing["score"], nothing["learned"]) == ("und", 0.0, False)


def test_altered_insults_are_found(spark):
    # The insults are made up for the test.
    rng = random.Random(3)
    insults = ["grumbolt", "flickwad"]
    texts = []
    for i in range(240):
        words = sentence(rng, "aa", 30).split()
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(insults)
        texts.append((" ".join(words), "aa"))
    altered = ["gru-mbolt", "grumxbolt", "flick.wad", "g r u m b o l t", "FLICKWADS"]
    texts += [(f"{sentence(rng, 'aa', 9)} {word} {sentence(rng, 'aa', 9)}", "aa") for word in altered]
    texts += [(None, None), ("", None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), None) for i in range(240)], "doc_id bigint, toxic int, text string")
    got = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(rows_of(texts), TEXTS), labels, "doc_id < 160").collect()}
    assert all(got[i]["predicted"] == int(i % 4 == 0) for i in range(240))
    assert [got[240 + i]["predicted"] for i in range(len(altered))] == [1] * len(altered)
    assert got[245]["predicted"] == got[246]["predicted"] == 0
    nothing = score_toxicity(spark.createDataFrame(rows_of(texts), TEXTS), labels.limit(0), "true")
    assert nothing.where("predicted = 1").count() == 0


def test_forms_and_very_long_words_are_scored(spark):
    started = time.monotonic()
    assert words_of("_" * 5000 + "ab" + " x_" * 5000)
    assert time.monotonic() - started < 5
    # Made up for the test: one word of a million letters, with an insult within.
    rng = random.Random(9)
    run = lambda n: "".join(rng.choices(PARTS["aa"], k=n))
    texts = [(f"{sentence(rng, 'aa', 20)} {'grumbolt' if i % 2 else ''}", "aa") for i in range(100)] + [(run(400_000), "aa"), (f"{run(200_000)}grumbolt{run(200_000)}", "aa"), ("_" * 100 + "ab", "aa")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, toxic int")
    rows = rows_of(texts)
    got = score_toxicity(spark.createDataFrame([*rows, rows[1]], TEXTS), labels, "true").orderBy("doc_id").collect()
    assert [r["predicted"] for r in got if r["doc_id"] in (0, 1, 102)] == [0, 1, 1, 0] and len(got) == len(rows) + 1


def test_top_products_equal_brute_force(spark):
    rng = random.Random(4)
    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(900)] + [[1.0] * 6] * 300 + [[1.0, 2.0]]
    rows = [(i, vector, 0, None) for i, vector in enumerate(vectors)]
    bad = [(5000, None, 0, None), (5010, [1.0, None], 0, None), (5020, [math.nan] * 6, 0, None), (5030, [math.inf] * 6, 0, None)]
    repeated = [rows[0], rows[0], rows[700], (30, [math.inf] * 6, 0, None)]
    table = spark.createDataFrame([*rows, *bad, *repeated], "vec_id bigint, embedding array<double>, shard int, score string")
    got: dict[int, list] = {}
    for r in top_inner_products(table, "vec_id % 10 = 0", k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    whole = [[math.floor(1024 * x) for x in vector] for vector in vectors]
    for q in range(0, len(vectors), 10):
        assert got.pop(q) == sorted((-sum(a * b for a, b in zip(whole[q], own, strict=False)), i) for i, own in enumerate(whole) if i != q)[:7]
    assert not got


def test_empty_tables(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert judge_quality(empty).count() == identify_languages(empty, "true").count() == 0
    assert score_toxicity(empty, spark.createDataFrame([], "doc_id bigint, toxic int"), "true").count() == 0
    assert top_inner_products(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "true").count() == 0
