"""Benchmark leaks in repeated rows, on made-up texts."""

from __future__ import annotations

from portolan.llm import decontamination


def test_leaks_in_repeated_rows(spark):
    passage = " ".join(f"term{i}" for i in range(12))
    rows = [(1, f"before {passage} after")] * 2 + [(None, passage)] * 3 + [(2, "tiny")] * 2 + [(3, "nothing of it")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, "tiny")], "item_id long, text string")
    found = decontamination.contamination(docs, items).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in found) == [(1, 1, ["8"]), (3, 0, []), (12, 12, ["7"]), (14, 12, ["7"])]
    assert [r.doc_id for r in decontamination.clean_documents(docs, items).collect()] == [3, 3]
