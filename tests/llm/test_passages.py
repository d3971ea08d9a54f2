"""Repeated passages of words against a search through all windows, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from portolan.llm import passages
from portolan.llm.fm_index import FmIndex
from portolan.llm.text import SLICE_BYTES


def test_matching_statistics():
    draw = np.random.default_rng(0)
    for _ in range(20):
        sizes = draw.integers(1, 30, draw.integers(1, 10))
        words, owners = draw.integers(0, draw.integers(1, 5), sizes.sum()), draw.integers(0, 6, len(sizes))
        index = FmIndex(words, sizes, owners)
        found = index.matching_statistics(owners)
        texts = [bytes(t.astype(np.uint8)) for t in np.split(words, np.cumsum(sizes)[:-1])]
        for i, text in enumerate(texts):
            smaller = [t for t, o in zip(texts, owners) if o < owners[i]]
            for at in range(len(text)):
                longest = max((k for k in range(len(text) - at + 1) if any(text[at:at + k] in t for t in smaller)), default=0)
                assert found[index.begin[i] + at] == longest


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(4)
    salad = lambda n: [f"w{pick.randint(0, 300)}é" for _ in range(n)]
    long, passage = salad(700), salad(70)
    rows = [long, [*long[:300], "other", *long[301:]], salad(40) + passage + salad(30), passage, salad(20) + passage[5:58], ["a"] * 400, ["a"] * 130 + salad(60)]
    rows += [[*long[:k], "changed", *long[k + 3:]] for k in (20, 90, 91, 350, 699)]
    found = [(i * 3 % 11 + i // 11 * 20, pick.choice([" ", "\n", "\t\t "]).join(r)) for i, r in enumerate(rows)]
    # Rows without an id or text, a repeated row, and one id with two texts.
    found += [(50, None), (51, ""), (52, " \n"), (None, " ".join(long[100:180])), found[1], (found[1][0], " ".join(salad(10) + long[200:290]))]
    return found


@pytest.mark.parametrize("shard_words", [passages.SHARD_WORDS, 1000, 1])
def test_removal_equals_search(spark, texts, shard_words):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, doc int, body string")
    got = sorted(map(tuple, passages.remove_repeated_passages(docs, shard_words=shard_words).collect()), key=str)
    order = lambda doc_id: -1 if doc_id is None else doc_id
    least: dict[tuple, int] = {}
    split = [(i, (t or "").split()) for i, t in texts]
    for doc_id, words in split:
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            least[window] = min(least.get(window, 99), order(doc_id))
    want = []
    for doc_id, words in split:
        gone = {k for at in range(len(words) - 49) if least[tuple(words[at:at + 50])] < order(doc_id) for k in range(at, at + 50)}
        want.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want, key=str)


def test_very_long_and_missing_texts(spark):
    long = "x" * 30 + " word" * (SLICE_BYTES // 4) + " " + "y" * (SLICE_BYTES + 5) + " end"
    hashes, borders = passages.word_hashes(pa.array([None, long, "", "word end"]))
    assert borders.tolist() == [0, 0, SLICE_BYTES // 4 + 3, SLICE_BYTES // 4 + 3, SLICE_BYTES // 4 + 5]
    assert len(set(hashes[1:-4].tolist())) == 1 and hashes[1] == hashes[-2] and hashes[-3] == hashes[-1]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated_passages(empty).count() == 0
