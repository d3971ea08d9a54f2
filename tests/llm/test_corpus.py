"""Corpus operators against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from portolan.llm import (
    bwt,
    decontamination,
    line_chunks,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    records,
    repeated_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, class_id string, spans string, key string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented word salad with copies, near copies, shared passages, null and empty texts."""
    pick = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    long = text(300)
    passage = text(25)
    lines = "\n".join(f"line {i}" for i in range(40))
    rows = [long, long, long.replace("word5 ", "other "), text(40) + "\n" + passage + "\nend " + text(30), passage, None, "", " \n ", "one two",
            text(60) + " " + passage, "x" * 60, "y" + "x" * 70, lines, "first\n" + lines]
    return [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "c", "s", "k") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_classes_of_equal_substrings():
    values = np.random.default_rng(0).integers(0, 3, 2000).astype(np.uint8)
    values[1000:1400] = values[:400]
    for length in (1, 5, 50):
        classes, twice, known = bwt.equal_substrings(values, length), np.tile(values, 2).tobytes(), {}
        assert all(known.setdefault(twice[i:i + length], c) == c for i, c in enumerate(classes))
        assert len(set(known.values())) == len(known)


def test_repeated_text(docs, texts, empty):
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_text.remove_repeated(docs).collect()}
    seen: dict[bytes, int] = {}
    for doc_id, text, *_ in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = [True] * 50
        assert got[doc_id] == (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    assert repeated_text.remove_repeated(empty).count() == 0


def test_repeated_text_of_rows_that_share_an_id(spark):
    once, other, shared = "a made-up text of its own " * 3, "something else that stands only here." * 3, "words that the first document has too " * 4
    rows = [(1, shared), (5, other + shared), (5, once * 2), (None, once), (None, None)]
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, len(shared)): 0, (5, len(other + shared)): len(shared), (5, len(once * 2)): len(once * 2), (None, len(once)): 0, (None, 0): 0}


def test_line_chunks(docs, texts, empty):
    rows = {r.doc_id: r for r in line_chunks.drop_repeated(docs).collect()}
    assert rows[1].text == texts[1][1] and rows[5].text is None  # one line is no multi-line chunk
    assert rows[13].removed_lines == 40 and rows[13].text == "first"  # the whole passage goes
    assert rows[12].text == texts[12][1] and rows[13].class_id == "c"
    assert line_chunks.drop_repeated(empty).count() == 0


def test_quality_rules(docs, texts, empty):
    for r in quality_rules.judge(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id][1] or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(hit))
        assert q.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words))
        assert q.kept == (not q.base_failed)  # all of these are alike
    assert quality_rules.judge(empty).count() == 0


def test_mix(docs, empty):
    taken = mixing.mix(docs, [3, 1, 2], 1.5, block_rows=4)
    rows = taken.collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(3), [3, 1, 2], 1.5, block_rows=4).collect()))
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mixing.repeat_documents(docs, taken).count() == sum(r.copies for r in rows)
    assert mixing.mix(empty, [1]).count() == 0


def test_rounding_keeps_words_and_chances():
    draw = np.random.default_rng(1)
    size = np.sort(draw.integers(1, 5000, 200))[::-1]
    rounds = np.array([np.round(mixing.round_pairs(np.full(200, 0.3), size, draw.random(200))) for _ in range(400)])
    assert abs(rounds @ size - 0.3 * size.sum()).max() < 5000
    assert abs(rounds.mean(axis=0) - 0.3).max() < 0.12


def test_near_duplicates(docs, empty):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [rows[i].class_id for i in range(5)] == [0, 0, 0, 3, 4]
    assert rows[0].n_links == rows[2].n_links == 1 and rows[5].n_links == 0
    assert near_duplicates.one_of_each(docs).filter("class_id = 'c'").count() == len(rows) - 3
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_decontamination(spark, docs, texts):
    item = " ".join(texts[4][1].split()[3:16]).replace("word", "WORD")
    items = spark.createDataFrame([(1, item), (2, "one two"), (3, None), (4, "never seen here")], "item_id long, text string")
    found = {r.key.id: r for r in decontamination.contamination(docs, items).collect()}
    assert {i for i, r in found.items() if r.n_hit} == {3, 4, 8, 9}
    assert found[4].n_hit == 13 and found[8]["items"] == ["2"] and found[5].n_words == 0
    assert decontamination.clean_documents(docs, items).count() == len(texts) - 4
    near = decontamination.PhraseIndex(docs, spark.createDataFrame([(1, "two one")], "item_id long, text string")).near(3)
    assert [r.key.id for r in near.collect()] == [8]


def test_personal_data(spark):
    # The name, address and card number are made up for this test.
    rows = [(i, f"{'filler ' * i}{i} call Zyxwa at zy@example.org now {i}") for i in range(4)]
    rows += [(i, f"filler text at number {i} now call") for i in range(10, 2500)] + [(9, None), (8, "4242 4242 4242 4242, 1.2.3.4.5")]
    found = {r.doc_id: r.spans for r in personal_data.detect(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.value) for s in found[1]] == [("term", "Zyxwa"), ("email", "zy@example.org")]
    assert [(s.kind, s.start, s.end) for s in found[8]] == [("card", 0, 19), ("ip", 21, 28)]
    assert found[9] == [] and found[10] == []


def test_token_records(docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = {r.doc_id: r for r in records.write_records(docs, f"{tmp_path}/r", path, file_bytes=2000).collect()}
    ids = {r.doc_id: r.ids for r in records.read_records(docs.sparkSession, f"{tmp_path}/r").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text, *_ in texts:
        assert ids[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (index[doc_id].start, index[doc_id].ids_crc32) == (start, zlib.crc32(np.array(ids[doc_id], "<u4").tobytes()))
        start += len(ids[doc_id])
    data = records.frame(7, np.arange(5, dtype=np.uint32), 2)
    with pytest.raises(ValueError):
        list(records.frames(data[:-3] + b"\0" + data[-2:]))


def test_tokens_across_windows(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    monkeypatch.setattr(records, "WINDOW_BYTES", 40)
    monkeypatch.setattr(records, "JOINED_PIECES", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts with odd white space, long words and a special token.
    rows = ["", None, " ", "  a  b", "\n\n c", "é ü   x", "a<|endoftext|> b", "日本 語 \u3000 z", "it's \t tab 12 34", "x" * 90, "one two three " * 20]
    tokenizer, encode = Tokenizer.from_file(path), records.PieceEncoder(path)
    for _ in range(2):  # the second time from memory
        assert [list(ids) for ids in encode(pa.array(rows))] == [tokenizer.encode(r or "", add_special_tokens=False).ids for r in rows]


def test_quality_model_on_unseen_texts():
    pick = random.Random(1)
    good = [" ".join(pick.choice(["river", "house", "green", "walks", "under"]) for _ in range(40)) for _ in range(60)]
    bad = [g.replace("r", "#").upper() for g in good]
    labels = np.array([1, 0] * 40)
    model = quality_model.fit([t for p in zip(good[:40], bad[:40]) for t in p], labels)
    import pyarrow as pa

    def odds(text: str) -> float:
        return float(model.weight[quality_model.features(pa.array([text]))[0]].mean() + model.bias)

    assert all(odds(g) > 0 > odds(b) for g, b in zip(good[40:], bad[40:]))


def test_main_text(spark):
    # Made-up pages.
    page = ('<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><article><h1>Head {0}</h1><p>Some &amp; more<br>text {0}.'
            '<p>Second</p><div class="comments"><p>I disagree</p></div></article><footer>Imprint</footer><script>"</p>"</script></body>')
    pages = spark.createDataFrame([(page.format(i),) for i in range(30)] + [(None,), ("",)], "html string")
    got = [r[0] for r in pages.select(main_text.extract("html", main_text.train(pages))).collect()]
    assert got == [f"Head {i}\nSome & more text {i}.\nSecond" for i in range(30)] + ["", ""]


def test_main_text_of_odd_pages(spark):
    # Made-up pages: a head that never ends, and a class that names what stands beside the article.
    page = ('<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><article><h1>Head {0}</h1><p>Some more text {0}.'
            '</article><footer>Imprint</footer></body>')
    model = main_text.train(spark.createDataFrame([(page.format(i),) for i in range(30)], "html string"))
    odd = [page.format(1).replace("</head><body>", ""), page.format(2).replace("<article>", "<article class='post with-sidebar'>"), "<head><title>only</title>"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in odd], "html string").coalesce(1).select(main_text.extract("html", model)).collect()]
    assert got == ["Head 1\nSome more text 1.", "Head 2\nSome more text 2.", ""]


def test_quality_model_with_clashing_columns(spark):
    rows = [(i, "green river under the house " * 5 if i % 2 else "## $$ ALL CAPS " * 5, i % 2) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows], "doc_id long, text string, label string, chosen string")
    labelled = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    model = quality_model.train(docs, labelled, label_col="quality")
    scores = docs.select("doc_id", model.score("text").alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scores)
