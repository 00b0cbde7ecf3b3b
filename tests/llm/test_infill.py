"""Fill-in-the-middle texts against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ordermart.llm.infill import fill_in_middle, restored
from tests.llm.test_tokens import TEXTS, odd_texts

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int | None, text: str, unit: str) -> tuple:
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = WORDS.findall(text) if unit == "words" else list(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_texts_equal_plain_python_and_can_be_restored(spark, unit):
    texts = [*odd_texts(), "has a <M> mark", "<", "<P", "S><", " <S", "é" * 3000 + " 😀", "\n\n", "x" * 3_000_000, "हिन्दी पाठ 中文 字"]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [(None, "no id here", None, None), (7, "a second text under one id", None, None), rows[3], rows[3]]
    made = fill_in_middle(spark.createDataFrame(rows, TEXTS), unit=unit).withColumn("original", restored(F.col("text"), F.col("form")))
    got = sorted((tuple(row) for row in made.collect()), key=str)
    want = sorted(((doc_id, *expected(doc_id, text or "", unit), text or "") for doc_id, text, *_ in rows), key=str)
    assert got == want
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_rates_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"text number {i}", None, None) for i in range(50)], TEXTS)
    assert fill_in_middle(docs, rate=0).where("form <> 'plain'").count() == 0
    assert fill_in_middle(docs, rate=100, suffix_first=0).where("form = 'psm'").count() == 50
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="lines")
