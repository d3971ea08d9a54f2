"""Repair of conversations that lost, repeated or mixed up turns.

A sound conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant.  The cheapest edits that lead there are found by dynamic programming
over four states (nothing yet, after a system, user or assistant turn), by divide and conquer:
costs from the front and from the back meet in the middle, the best state there splits the
conversation in two, and both halves go on alone.  No table of all turns and states is kept.

All turns are sorted across the cluster and cut into blocks.  A conversation inside one block is
repaired at once.  A longer one first yields the costs of each block from every state to every
other; from these follow the states between its blocks, which are then repaired side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import cut_lineage

BLOCK_TURNS = 256
BATCH_TURNS = 10_000  # turns whose blocks are repaired together

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; the last for keeping a truncated turn

_SPACE = " \t\n\v\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_TURN_AFTER = [_USER, _USER, _ASSISTANT, _USER]  # the state that a user or assistant turn leads to
_STATE_OF = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLE_OF = {_USER: "user", _ASSISTANT: "assistant"}
_FINE, _TRUNCATED, _UNUSABLE = range(3)
_NEVER = 1 << 40

#: What may happen up to and including one turn: inserted turns, then its own edit.  In the
#: order of their letters, so that comparing numbers compares audits.
EDITS = sorted("I" * inserted + edit for inserted in range(3) for edit in "DKR")
#: Turns that have to follow the last one, by state, and their cost.
ENDING = ["", "II", "I", ""]
_END_COST = np.array([INSERT * len(e) for e in ENDING])


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and edit that lead from state to state over a turn, by role and condition."""
    cost = np.full((12, 4, 4), _NEVER, np.int64)
    edit = np.zeros((12, 4, 4), np.int64)
    for role in range(4):  # 0: another role than the three
        for condition in (_FINE, _TRUNCATED, _UNUSABLE):
            for before in range(4):
                options, state = {}, before
                for inserted in range(3):
                    ways = [("D", state, DELETE)]
                    if condition != _UNUSABLE:
                        extra = UNFINISHED * (condition == _TRUNCATED)
                        ways.append(("R", _TURN_AFTER[state], REROLE + extra))
                        if role == (_TURN_AFTER[state]) or (role == _SYSTEM and state == _START):
                            ways.append(("K", role, extra))
                    for letter, after, price in ways:
                        found = (price + INSERT * inserted, EDITS.index("I" * inserted + letter))
                        options[after] = min(options.get(after, found), found)
                    state = _TURN_AFTER[state]
                for after, (price, number) in options.items():
                    cost[role * 3 + condition, before, after] = price
                    edit[role * 3 + condition, before, after] = number
    return cost, edit


_COST, _EDIT = _edit_tables()


def forward(turns: np.ndarray, begin: np.ndarray, end: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from ``entry`` to each state behind a stretch of turns, and the order of the audits.

    Audits of the same turns never are the start of one another, so the least audit of a
    longer stretch begins with the least one of each of its parts."""
    cost = np.full((len(begin), 4), _NEVER, np.int64)
    cost[np.arange(len(begin)), entry] = 0
    rank = np.zeros((len(begin), 4), np.int64)
    by_length = np.argsort(begin - end, kind="stable")
    lengths = (end - begin)[by_length]
    for step in range(int(lengths[0]) if len(lengths) else 0):
        live = by_length[: np.searchsorted(-lengths, -step, "left")]
        turn = turns[begin[live] + step]
        ways = (((cost[live][:, :, None] + _COST[turn]) * 4 + rank[live][:, :, None]) * 16 + _EDIT[turn]).min(axis=1)
        cost[live] = np.minimum(ways >> 6, _NEVER)
        audit = ways & 63
        rank[live] = (audit[:, None, :] < audit[:, :, None]).sum(axis=2)
    return cost, rank


def backward(turns: np.ndarray, begin: np.ndarray, end: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """Least cost from each state in front of a stretch of turns to ``leave`` behind it."""
    cost = np.full((len(begin), 4), _NEVER, np.int64)
    cost[np.arange(len(begin)), leave] = 0
    by_length = np.argsort(begin - end, kind="stable")
    lengths = (end - begin)[by_length]
    for step in range(int(lengths[0]) if len(lengths) else 0):
        live = by_length[: np.searchsorted(-lengths, -step, "left")]
        cost[live] = np.minimum((_COST[turns[end[live] - 1 - step]] + cost[live][:, None, :]).min(axis=2), _NEVER)
    return cost


def best_edits(turns: np.ndarray, begin: np.ndarray, end: np.ndarray, entry: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """Number of the edit of every turn, on the cheapest way of each stretch; ties: least audit."""
    edits = np.zeros(len(turns), np.int64)
    while len(begin):
        single = end - begin == 1
        at = begin[single]
        edits[at] = _EDIT[turns[at], entry[single], leave[single]]
        begin, end, entry, leave = (x[end - begin > 1] for x in (begin, end, entry, leave))
        middle = (begin + end) // 2
        cost, rank = forward(turns, begin, middle, entry)
        crossing = ((cost + backward(turns, middle, end, leave)) * 4 + rank).argmin(axis=1)
        begin, end = np.concatenate([begin, middle]), np.concatenate([middle, end])
        entry, leave = np.concatenate([entry, crossing]), np.concatenate([crossing, leave])
    return edits


@dataclass
class Block:
    """Consecutive turns of one conversation."""

    conversation: int | None
    number: int
    whole: bool = False
    roles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    turns: list[int] = field(default_factory=list)
    faults: list[int] = field(default_factory=lambda: [0, 0, 0])  # blank, duplicate, truncated

    def add(self, role: str, text: str, repeated: bool) -> None:
        words = text.strip(_SPACE)
        fault = 0 if not words else 1 if repeated else 2 if words[-1] not in ".!?" else None
        if fault is not None:
            self.faults[fault] += 1
        condition = {None: _FINE, 2: _TRUNCATED}.get(fault, _UNUSABLE)
        self.turns.append(_STATE_OF.get(role[:1], 0) * 3 + condition)
        self.roles.append(role)
        self.texts.append(text)


def _illegal(initials: list[str]) -> int:
    """Neighbours whose roles cannot follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def apply_edits(roles: list[str], texts: list[str], edits: list[str], state: int, ending: str = "") -> str | None:
    """The turns that the edits leave, as lines ``role:text``; None if there are none."""
    lines = []
    for role, text, edit in zip([*roles, ""], [*texts, ""], [*edits, ending]):
        for letter in edit:
            if letter == "D":
                continue
            if letter == "K":
                state = _STATE_OF[role[0]]
                lines.append(f"{role}:{text}")
            else:
                state = _TURN_AFTER[state]
                lines.append(f"{_ROLE_OF[state]}:{text if letter == 'R' else ''}")
    return "\n".join(lines) if lines else None


_PIECE = ("conv_id long, part int, block long, whole boolean, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired string")
_RAW = "roles array<string>, texts array<string>, turns binary, ways binary, first string, last string"


def _table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_PIECE_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("block", pa.int64()), ("whole", pa.bool_()),
                          *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
                          ("audit", pa.string()), ("repaired", pa.string())])
_RAW_ARROW = pa.schema([*_PIECE_ARROW, ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("turns", pa.binary()),
                        ("ways", pa.binary()), ("first", pa.string()), ("last", pa.string())])


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[list[Block]]:
    """Cut sorted turns into blocks, some thousand turns at a time."""
    ready, number, size = [], 0, 0
    current, before, several = None, None, True  # the first conversation may have begun elsewhere
    for batch in batches:
        for conversation, turn, role, text, digest, later in zip(*(batch.column(i).to_pylist() for i in range(6))):
            new = current is None or conversation != current.conversation
            if new or len(current.turns) == block_turns:
                if current is not None:
                    current.whole = new and not several
                    several = not new
                    ready.append(current)
                    size += len(current.turns)
                    if size >= BATCH_TURNS:
                        yield ready
                        ready, size = [], 0
                current, number = Block(conversation, number), number + 1
            this = (conversation, turn, digest)
            current.add(role, text, later or this == before)
            before = this
    if current is not None:
        yield [*ready, current]


def _first_pass(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Repair whole conversations; of the others, return each block with its costs."""
    part = TaskContext.get().partitionId()
    for blocks in _blocks(batches, block_turns):
        turns = np.array([t for b in blocks for t in b.turns])
        end = np.cumsum([len(b.turns) for b in blocks])
        begin = end - [len(b.turns) for b in blocks]
        whole = np.array([b.whole for b in blocks])
        cost, rank = forward(turns, begin[whole], end[whole], np.zeros(whole.sum(), np.int64))
        leave = ((cost + _END_COST) * 4 + rank).argmin(axis=1)
        total = iter((cost + _END_COST)[np.arange(len(leave)), leave].tolist())
        leaving = iter(leave.tolist())
        edits = best_edits(turns, begin[whole], end[whole], np.zeros(len(leave), np.int64), leave)
        split = np.flatnonzero(~whole)
        cost, rank = forward(turns, np.repeat(begin[split], 4), np.repeat(end[split], 4), np.tile(np.arange(4), len(split)))
        ways = iter(np.stack([cost, rank], axis=1).reshape(len(split), 4 * 2 * 4))
        rows = []
        for b, a, z in zip(blocks, begin, end):
            initials = [role[:1] for role in b.roles]
            row = dict(conv_id=b.conversation, part=part, block=b.number, whole=b.whole, illegal=_illegal(initials),
                       **dict(zip(("blank", "duplicate", "truncated"), b.faults)))
            if b.whole:
                done, ending = [EDITS[e] for e in edits[a:z]], ENDING[next(leaving)]
                row |= dict(cost=next(total), audit="".join(done) + ending, repaired=apply_edits(b.roles, b.texts, done, _START, ending))
            else:
                row |= dict(roles=b.roles, texts=b.texts, turns=np.array(b.turns, np.uint8).tobytes(), ways=next(ways).tobytes(),
                            first=initials[0], last=initials[-1])
            rows.append(row)
        yield _table(rows, _RAW_ARROW)


def _between_blocks(table: pa.Table) -> pa.Table:
    """States between the blocks of one conversation, on its cheapest repair."""
    table = table.sort_by([("part", "ascending"), ("block", "ascending")])
    ways = [np.frombuffer(w, np.int64).reshape(4, 2, 4) for w in table["ways"].to_pylist()]
    cost, rank, origins = np.array([0, _NEVER, _NEVER, _NEVER]), np.zeros(4, np.int64), []
    for way in ways:
        key = ((cost[:, None] + way[:, 0]) * 4 + rank[:, None]) * 4 + way[:, 1]
        origin = key.argmin(axis=0)
        best = key[origin, np.arange(4)]
        origins.append(origin)
        cost = np.minimum(best >> 4, _NEVER)
        rank = ((best & 15)[None] < (best & 15)[:, None]).sum(axis=1)
    leave = int(((cost + _END_COST) * 4 + rank).argmin())
    states = [leave]
    for origin in reversed(origins):
        states.append(int(origin[states[-1]]))
    states.reverse()
    last = table["last"].to_pylist()
    out = dict(part=table["part"], block=table["block"], entry=pa.array(states[:-1], pa.int32()), leave=pa.array(states[1:], pa.int32()),
               before=pa.array([None, *last[:-1]], pa.string()), final=pa.array([i == len(last) - 1 for i in range(len(last))]))
    return pa.table(out)


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair blocks whose states in front and behind are known."""
    for batch in batches:
        rows = batch.to_pylist()
        parts = [np.frombuffer(r["turns"], np.uint8) for r in rows]
        turns, end = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        begin = end - [len(p) for p in parts]
        entry, leave = (np.array([r[name] for r in rows]) for name in ("entry", "leave"))
        cost, _ = forward(turns, begin, end, entry)
        edits = best_edits(turns, begin, end, entry, leave)
        out = []
        for i, r in enumerate(rows):
            done, ending = [EDITS[e] for e in edits[begin[i]:end[i]]], ENDING[leave[i]] if r["final"] else ""
            border = r["before"] is not None and r["before"] + r["first"] not in ("su", "ua", "au")
            out.append({name: r[name] for name in _PIECE_ARROW.names}
                       | dict(illegal=r["illegal"] + border, cost=int(cost[i, leave[i]]) + INSERT * len(ending),
                              audit="".join(done) + ending, repaired=apply_edits(r["roles"], r["texts"], done, int(entry[i]), ending)))
        yield _table(out, _PIECE_ARROW)


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, nulls first, then by role and a digest of the text.  A
    turn without visible text is blank, one whose role and text stood before is a duplicate, and
    one that does not end in ``.``, ``!`` or ``?`` is truncated; the first that applies counts.
    Turns can be kept (K), given the role of user or assistant (R, 1), deleted (D, 2, a must for
    blank and duplicate ones) or inserted without text (I, 5); a truncated turn that stays costs
    5 more.  Of equally cheap repairs the one with the smallest audit is taken, the letters of
    its edits in order.  Null roles and texts read as one space; turns without a conv_id form
    one conversation.

    Returns conv_id, the counts blank, duplicate, truncated and illegal (neighbouring roles that
    cannot follow each other), cost, audit and repaired, lines ``role:text`` (null if no turn is
    left).  A very long conversation comes in several rows, ordered by part and block, with
    ``whole`` false.
    """
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("digest", F.md5(F.to_json(F.struct("role", "text")).cast("binary")))
    moment = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = (rows.groupBy("conv_id", "digest").agg(F.min(moment).alias("earliest"), F.count("*").alias("n")).filter("n > 1")
                .select(F.col("conv_id").alias("of"), F.col("digest").alias("same"), "earliest"))
    marked = (rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")
              .select("conv_id", "turn", "role", "text", "digest", F.coalesce(moment > F.col("earliest"), F.lit(False)).alias("later")))
    order = ["conv_id", "turn", "role", "digest"]
    first = cut_lineage(marked.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(partial(_first_pass, block_turns=block_turns), f"{_PIECE}, {_RAW}"))
    names = _PIECE_ARROW.names
    split = first.filter(~F.col("whole"))
    states = (split.select("conv_id", "part", "block", "ways", "last").groupBy("conv_id")
              .applyInArrow(_between_blocks, "part int, block long, entry int, leave int, before string, final boolean"))
    return first.filter("whole").select(names).unionByName(split.join(states, ["part", "block"]).mapInArrow(_second_pass, _PIECE))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its sorted parts, of which one is held at a time."""
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in sums), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    now = None

    def row() -> pa.RecordBatch:
        return _table([now | dict(audit="".join(audits), repaired_sha256=digest.hexdigest())], schema)

    for batch in batches:
        for piece in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            if now is None or piece["conv_id"] != now["conv_id"]:
                if now is not None:
                    yield row()
                now, audits, digest, begun = dict(conv_id=piece["conv_id"], **dict.fromkeys(sums, 0)), [], hashlib.sha256(), False
            now |= {name: now[name] + piece[name] for name in sums}
            audits.append(piece["audit"])
            if piece["repaired"] is not None:
                digest.update((("\n" if begun else "") + piece["repaired"]).encode())
                begun = True
    if now is not None:
        yield row()


def repair_report(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """What the repair did to each conversation, with a checksum of the text that it gives.

    One row for each conv_id of ``conversations``: gaps (turn numbers missing between the least
    and the greatest), blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.  One
    without turns has zeros, no edits and the checksum of an empty text.
    """
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast("long").alias("turn"))
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"))
    gaps = (every.unionByName(known).groupBy("conv_id")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")))
    pieces = repair(turns, block_turns)
    report = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    empty = F.lit(hashlib.sha256().hexdigest())
    whole = pieces.filter("whole").withColumn("repaired_sha256", F.sha2(F.coalesce("repaired", F.lit("")).cast("binary"), 256)).select(report)
    # A checksum runs through the text from start to end, so one task reads a long conversation in order.
    parts = (pieces.filter(~F.col("whole")).drop("whole").repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
             .mapInArrow(_joined, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"))
    found = whole.unionByName(parts).withColumnRenamed("conv_id", "of")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in report[1:6]]
    return (gaps.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", "gaps", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256")))
