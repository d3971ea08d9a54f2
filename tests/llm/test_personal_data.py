"""Terms that give identifiers away; all names and addresses are made up for these tests."""

from __future__ import annotations

from portolan.llm import personal_data


def marked(spark, texts: list[str]) -> dict[int, list[tuple]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.kind, s.start, s.value) for s in r.spans] for r in personal_data.detect(docs).collect()}


def test_terms_are_marked_without_the_identifier(spark):
    texts = [f"{'filler ' * i}{i} call Zyxwa\\E( at zy@example.org now {i}" for i in range(4)]
    texts += ["é Zyxwa\\E( came, Zyxwa\\E( went"] + [f"filler text at number {i} now call" for i in range(2500)]
    found = marked(spark, texts)
    assert found[4] == [("term", 2, "Zyxwa\\E("), ("term", 17, "Zyxwa\\E(")]
    assert [kind for kind, *_ in found[0]] == ["term", "email"] and found[5] == []


def test_terms_in_a_small_table(spark):
    texts = [f"{i} call Zyxwa at zy@example.org now {i}" for i in range(4)] + [f"number {i} now call" for i in range(4)]
    found = marked(spark, texts)
    assert all([value for _, _, value in found[i]] == ["Zyxwa", "zy@example.org"] for i in range(4)) and found[5] == []


def test_terms_of_a_common_identifier(spark):
    texts = [f"{i} call Zyxwa at zy@example.org now {i}" for i in range(600)] + [f"number {i} now call" for i in range(400)]
    found = marked(spark, texts)
    assert all([value for _, _, value in found[i]] == ["Zyxwa", "zy@example.org"] for i in range(600)) and found[700] == []
