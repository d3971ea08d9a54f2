"""Quality rules in a language with few documents, on made-up texts."""

from __future__ import annotations

import random

from portolan.llm import quality_rules


def test_rare_language_with_few_spaces(spark):
    pick = random.Random(2)
    word = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    text = lambda letters, low, high: " ".join(word(letters, pick.randint(low, high)) for _ in range(40))
    rows = [(i, text("abcdefghij", 3, 7), "en") for i in range(150)]
    rows += [(1000 + i, text("天地玄黃宇宙洪荒日月", 12, 25), "zh") for i in range(12)]
    rows += [(2000, " ".join(f"{word('天地玄黃', 9)}{'#$%' * 9}" for _ in range(40)), "zh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'web' as source")
    kept = {r.doc_id for r in quality_rules.judge(docs).filter("quality.kept").collect()}
    assert kept == {doc_id for doc_id, *_ in rows} - {2000}


def test_small_source_of_unusual_texts(spark):
    pick = random.Random(3)
    prose = lambda: " ".join(pick.choice(["river", "house", "green", "walks", "under", "stone"]) for _ in range(40))
    code = lambda: " ".join(f"x{pick.randint(1, 99)}=f({pick.choice('abc')});" for _ in range(40))
    rows = [(i, prose(), "en", "web") for i in range(200)] + [(1000 + i, code(), "en", "code") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality_rules.judge(docs).filter("NOT quality.kept").isEmpty()
