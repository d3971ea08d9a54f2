"""One document of each class where ids are missing or shared, on made-up texts."""

from __future__ import annotations

from portolan.llm import near_duplicates


def test_missing_and_shared_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b") + " more"), (None, text("c")), (5, text("c")),
            (7, text("d")), (7, text("e")), (7, text("e")), (8, text("e")), (None, None), (None, ""), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.one_of_each(docs).collect()]
    one_b = [r for r in kept if (r[1] or "").startswith("b")]
    assert len(one_b) == 1 and one_b[0] in rows
    expected = [rows[0], rows[4], rows[5], rows[6], *rows[9:]]
    assert sorted(map(str, kept)) == sorted(map(str, expected + one_b))
