"""Repeated passages against a brute-force version, on made-up lines."""

from __future__ import annotations

import random

from portolan.llm import line_chunks


def expected(texts: list[str]) -> list[list[str]]:
    seen: dict[tuple, tuple] = {}
    out = []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            first = seen.setdefault(pair, (doc, i))
            if first[0] < doc or first[1] + 2 <= i:
                gone |= {i, i + 1}
        out.append([line for i, line in enumerate(lines) if i not in gone])
    return out


def test_every_repeated_passage_goes(spark):
    pick = random.Random(5)
    fresh = iter(f"line {i}" for i in range(10_000))
    own = lambda n: [next(fresh) for _ in range(n)]
    passages = [own(n) for n in (2, 2, 2, 3, 3, 4, 10)]
    texts = ["\n".join(own(3) + p + own(2)) for p in passages]
    texts += ["\n".join(own(pick.randint(1, 4)) + p + own(pick.randint(1, 4))) for p in passages]
    texts += ["x\nx\nx", "y\ny\ny\ny\ny", "\n".join(pick.choice("abc") for _ in range(60)), "alone"]
    rows = line_chunks.drop_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: r for r in rows}
    for i, (text, left) in enumerate(zip(texts, expected(texts))):
        assert (got[i].text, got[i].removed_lines) == ("\n".join(left), text.count("\n") + 1 - len(left))
    assert [got[7 + i].removed_lines for i in range(7)] == [len(p) for p in passages]


def test_blank_lines(spark):
    texts = ["a\n\n\n\n\nb\nc", "new\na\n\n\n\n\nb\nend", "p\n\n\n\nq"]
    rows = line_chunks.drop_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "new\nend", 2: texts[2]}


def test_a_heading_alone_is_no_passage(spark):
    texts = ["Introduction\n\nfirst text\nmore", "Introduction\n\nother text\nelse", None, "x\n\nIntroduction\n \nfirst text\n\ny"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "p\nq"), (None, "p\nq")], "doc_id long, text string")
    rows = line_chunks.drop_repeated(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: texts[1], 2: None, 3: "x\n\n\ny", None: "p\nq"}
