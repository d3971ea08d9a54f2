"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from portolan.llm import spelling


def edited_once(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Made-up words of few syllables, so that many are near each other, with their counts."""
    pick = random.Random(5)
    words = {"".join(pick.choice(["an", "na", "é", "ta", "o", "st", "ee"]) for _ in range(pick.randint(3, 6))) for _ in range(900)}
    words |= {"ß" * 400, "ß" * 399 + "a", "abcdef", "abcdeg"}
    return {w: pick.choice([2, 5, 6, 30, 31, 200]) for w in sorted(words)}


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_forms_equal_all_pairs(spark, vocabulary, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rows = spark.createDataFrame([(w, n, "x") for w, n in vocabulary.items()] + [(None, 9, "x")], "word string, times int, best string")
    got = {r.word: r for r in spelling.spelling_forms(rows.selectExpr("word", "best", "explode(sequence(1, times))")).collect()}
    words = {w: n for w, n in vocabulary.items() if len(w) >= 6 and n >= 5}
    assert set(got) == set(words)
    form = {}
    for word, n in words.items():
        near = [v for v in words if abs(len(v) - len(word)) < 2 and edited_once(word, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), form[word])
        assert got[word].form_n == (words[best] if form[word] else None)
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root


def test_tree_finds_all_points_in_reach():
    letters = np.random.default_rng(1).integers(ord("a"), ord("f"), (700, 9)).astype(np.uint32)
    bits = spelling.letter_bits(letters)
    trees = spelling.LetterTree(bits), spelling.LetterTree(bits[:50])
    found = {(a, b) for who, point in trees[0].within(trees[1], 2) for a, b in zip(who.tolist(), point.tolist())}
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :50])
    assert found == set(zip(*(side.tolist() for side in np.nonzero(apart <= 2))))


def test_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉ ÀB×c1x", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["ab", "cÉ", "Àb×c", "x"]
    assert spelling.spelling_forms(spelling.letter_runs(docs.limit(0))).count() == 0
