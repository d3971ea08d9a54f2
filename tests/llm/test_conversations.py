"""Repair of conversations against all edit sequences.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from portolan.llm import conversations


def cheapest(turns: list[tuple]) -> dict:
    """Best repair of one conversation by a search over all edits in order of cost and audit."""
    rows = [(r if r is not None else " ", t if t is not None else " ") for _, r, t in turns]
    seen, condition, faults = set(), [], [0, 0, 0]
    for row in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", row[1])
        fault = 0 if not words else 1 if row in seen else 2 if words[-1] not in ".!?" else 3
        seen.add(row)
        condition.append(fault)
        if fault < 3:
            faults[fault] += 1
    sound = lambda said: re.fullmatch(r"s?(ua)*u?", said) is not None
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, lines = heapq.heappop(heap)
        tail = said[-1:]
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", said):
            break
        if (at, tail) in done:
            continue
        done.add((at, tail))
        options = [("I", 5, role[0], f"{role}:") for role in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            options.append(("D", 2, "", None))
            if condition[at] > 1:
                extra = 5 * (condition[at] == 2)
                options += [("K", extra, role[:1] or "x", f"{role}:{text}")] + [("R", 1 + extra, r[0], f"{r}:{text}") for r in ("user", "assistant")]
        for letter, price, initial, line in options:
            if sound(said + initial):
                heapq.heappush(heap, (cost + price, audit + letter, at + (letter != "I"), said + initial, lines + ((line,) if line else ())))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for r, _ in rows]
    return dict(gaps=max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, blank=faults[0], duplicate=faults[1], truncated=faults[2],
                illegal=sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost=cost, audit=audit,
                repaired_sha256=hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def talks() -> dict[int | None, list[tuple]]:
    pick = random.Random(8)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", "", None], ["Yes.", "Why?", "cut off", "", " \n", None, "A. ", "B!", "ü\x1f."]
    found = {}
    for conversation in [*range(60), None]:
        steps = [i if pick.random() > 0.1 else None for i in range(pick.choice([1, 2, 3, 5, 9, 30]))]
        turns = [(t, pick.choice(roles), pick.choice(texts) if pick.random() < 0.4 else f"Text {pick.randint(0, 30)}.") for t in steps]
        # One row for each number, so that the order is plain.
        found[conversation] = sorted({t: (t, r, x) for t, r, x in turns}.values(), key=lambda t: (t[0] is not None, t[0]))
    found[3].append(found[3][-1])
    found[99] = []
    return found


@pytest.mark.parametrize("block_turns, partitions", [(256, 8), (256, 2), (3, 5), (1, 3)])
def test_repair_equals_search(spark, talks, block_turns, partitions):
    rows = [(c, t, r, x, "w") for c, turns in talks.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, whole string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.conv_id: r.asDict() for r in conversations.repair_report(turns, ids, block_turns).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert set(got) == set(talks)
    for conversation, said in talks.items():
        assert got[conversation] == dict(conv_id=conversation, **cheapest(said))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty, empty).count() == 0


def test_many_short_conversations_in_one_task(spark):
    turns = spark.range(15_000).selectExpr("id as conv_id", "explode(array(named_struct('turn', 0L, 'role', 'user', 'text', 'Why?'), "
                                           "named_struct('turn', 1L, 'role', 'assistant', 'text', 'So.'))) as t").select("conv_id", "t.*")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = conversations.repair_report(turns, turns.select("conv_id").distinct()).groupBy("cost", "audit").count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert [tuple(r) for r in found] == [(0, "KK", 15_000)]
