"""Repairs conversations so that their turns alternate, with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in pairs.  A
turn can be kept, given the other speaker's role, or deleted, and empty turns can be inserted.
What is still possible depends only on who spoke last, so there are four states: nobody yet,
system, user, assistant.

The edits are found by divide and conquer.  The costs of reaching each state come forward to
the middle turn, the costs of finishing from it come back, and the two meet in the best state.
Both halves are then solved alone, so memory grows with the conversation and not with a table
of decisions.  Of equally cheap edits the least in ASCII order wins.  For that, the forward pass
ranks the states by the edits that lead to them: the edits up to a given turn always end with
that turn's own, so none begins another, and their order is settled where they first differ.

Turns are sorted over all tasks.  A conversation that lies in several of them is summed up task
by task as the cost from each state to each other, and the meeting states between the tasks
are chosen first.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from merchflow.llm.staging import staged
from merchflow.session import checkpoint_dir, ship_package, shuffle_partitions

NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, by the role's first letter.
SPEAKS = {NOBODY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Costs of keeping, giving a role, deleting and inserting; a truncated turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Inserts that end a conversation after each state.
ENDINGS = {NOBODY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: A turn's code is 4 * fault + initial.
INITIALS = "sua"
FAULTS = ("sound", "blank", "duplicate", "truncated")
#: Characters of repaired text in one row on their way to the hash.
PIECE = 1 << 20
_LARGEST = (1 << 63) - 1


def next_speaker(state: int) -> tuple[str, int]:
    """The role that an inserted or corrected turn takes, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def _turn_steps(code: int) -> dict[int, dict[int, tuple[int, str]]]:
    """For a turn's code the cheapest edits (cost, letters) from each state to each other."""
    fault, initial = FAULTS[code // 4], (INITIALS + " ")[code % 4]
    extra = TRUNCATED if fault == "truncated" else 0
    steps: dict[int, dict[int, tuple[int, str]]] = {}
    for start in SPEAKS:
        ways, state, before = [], start, ""
        for _ in range(3):
            cost = INSERT * len(before)
            ways.append((state, cost + DELETE, before + "D"))
            if fault in ("sound", "truncated"):
                if initial in SPEAKS[state]:
                    ways.append((SPEAKS[state][initial], cost + KEEP + extra, before + "K"))
                ways.append((next_speaker(state)[1], cost + REROLE + extra, before + "R"))
            state, before = next_speaker(state)[1], before + "I"
        steps[start] = {end: min((c, w) for e, c, w in ways if e == end) for end in {w[0] for w in ways}}
    return steps


STEPS = [_turn_steps(code) for code in range(4 * len(FAULTS))]


def advance(front: dict, steps: dict) -> tuple[dict, dict]:
    """The front after one more step, and the state that each of its states came from.

    A front gives for each state (cost, rank of the edits so far).
    """
    best: dict[int, tuple] = {}
    for state, (cost, rank) in front.items():
        for end, (more, edit) in steps[state].items():
            way = (cost + more, rank, edit, state)
            if end not in best or way < best[end]:
                best[end] = way
    order = sorted(best, key=lambda end: best[end][1:3])
    return {end: (best[end][0], rank) for rank, end in enumerate(order)}, {end: best[end][3] for end in best}


def forward(codes: bytes, start: int) -> dict:
    """Cost of reaching each state after ``codes``, and the rank of the edits that do."""
    front = {start: (0, 0)}
    for code in codes:
        front, _ = advance(front, STEPS[code])
    return front


def backward(codes: bytes, end: int) -> dict[int, int]:
    """Cost of getting from each state before ``codes`` to ``end``."""
    costs = {end: 0}
    for code in reversed(codes):
        costs = {state: min(c + costs[to] for to, (c, _) in ways.items() if to in costs)
                 for state, ways in STEPS[code].items() if any(to in costs for to in ways)}
    return costs


def edits(codes: bytes, start: int, end: int) -> str:
    """The cheapest edits that lead from ``start`` to ``end``, the least of equally cheap ones."""
    return _short_edits(codes, start, end) if len(codes) <= 12 else _split_edits(codes, start, end)


def _split_edits(codes: bytes, start: int, end: int) -> str:
    if len(codes) == 1:
        return STEPS[codes[0]][start][end][1]
    middle = len(codes) // 2
    there, back = forward(codes[:middle], start), backward(codes[middle:], end)
    meet = min((s for s in there if s in back), key=lambda s: (there[s][0] + back[s], there[s][1]))
    return edits(codes[:middle], start, meet) + edits(codes[middle:], meet, end)


_short_edits = lru_cache(maxsize=1 << 16)(_split_edits)


def last_state(front: dict) -> tuple[int, int]:
    """The state to end in, and the whole cost."""
    state = min(front, key=lambda s: (front[s][0] + INSERT * len(ENDINGS[s]), front[s][1]))
    return state, front[state][0] + INSERT * len(ENDINGS[state])


def audit_of(codes: bytes) -> tuple[str, int]:
    """The cheapest edits of a whole conversation, and their cost."""
    state, cost = last_state(forward(codes, NOBODY))
    return edits(codes, NOBODY, state) + ENDINGS[state], cost


class _Stretch:
    """The turns of one conversation that lie in one task, in order."""

    def __init__(self, part: int, conv_id: Any):
        self.part = part
        self.conv_id = conv_id
        self.codes = bytearray()
        self.low = self.high = None
        self.turns = 0
        self.rows: list[tuple[str, str, int]] = []

    def add(self, turn: int | None, role: str, text: str, copies: int, code: int) -> None:
        self.codes.append(code)
        self.codes += bytes([4 * FAULTS.index("blank" if code // 4 == 1 else "duplicate") + code % 4]) * (copies - 1)
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.turns += 1
        self.rows.append((role, text, copies))

    def figures(self) -> dict[str, Any]:
        """What stretches of one conversation are added up from."""
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        faults = np.bincount(codes // 4, minlength=4).tolist()
        return {"low": self.low, "high": self.high, "turns": self.turns, "faults": faults[1:],
                "illegal": illegal_pairs(codes % 4), "ends": [int(codes[0]) % 4, int(codes[-1]) % 4]}


def illegal_pairs(initials: np.ndarray) -> int:
    """Neighbours other than system and user, user and assistant, assistant and user."""
    pairs = initials[:-1].astype(np.int64) * 4 + initials[1:]
    return int((~np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])).sum())


def added_up(parts: list[dict[str, Any]]) -> dict[str, Any]:
    """The figures of a whole conversation from those of its stretches, in order."""
    out = dict(parts[0])
    for p in parts[1:]:
        joint = illegal_pairs(np.array([out["ends"][1], p["ends"][0]]))
        out["illegal"] += joint + p["illegal"]
        out["faults"] = [a + b for a, b in zip(out["faults"], p["faults"])]
        out["ends"] = [out["ends"][0], p["ends"][1]]
        out["turns"] += p["turns"] - (p["low"] is not None and p["low"] == out["high"])
        out["low"] = p["low"] if out["low"] is None else out["low"]
        out["high"] = out["high"] if p["high"] is None else p["high"]
    return out


def repaired_lines(rows: list[tuple[str, str, int]], audit: str, state: int) -> Iterator[str]:
    """``role:text`` of each turn that the edits leave."""
    at = 0

    def inserted() -> Iterator[str]:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            role, state = next_speaker(state)
            at += 1
            yield f"{role}:"

    for role, text, copies in rows:
        yield from inserted()
        if audit[at] == "K":
            state = SPEAKS[state][role[0]]
            yield f"{role}:{text}"
        elif audit[at] == "R":
            role, state = next_speaker(state)
            yield f"{role}:{text}"
        at += copies
    yield from inserted()


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = {c: pa.int64() for c in _COUNTS} | {"audit": pa.string(), "repaired_sha256": pa.string()}
_RESULT_DDL = ", ".join(f"{c} {'long' if c in _COUNTS else 'string'}" for c in _RESULT)


def _schema(key: pa.DataType, fields: dict[str, pa.DataType]) -> pa.Schema:
    return pa.schema([("conv_id", key), *fields.items()])


def _result(figures: dict[str, Any], cost: int) -> tuple:
    gaps = 0 if figures["low"] is None else figures["high"] - figures["low"] + 1 - figures["turns"]
    return min(gaps, _LARGEST), *figures["faults"], figures["illegal"], cost


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Stretch, bool]]:
    """The stretches of a task's sorted turns; those at its edges, marked true, may go on elsewhere."""
    now, first = None, True
    for batch in batches:
        for part, conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield now, first
                    first = False
                now = _Stretch(part, conv_id)
            now.add(*turn)
    if now is not None:
        yield now, True


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _solved(schema: pa.Schema):
    """Sorted turns to the results of whole conversations; those at the edges have a summary instead."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for stretch, edge in _stretches(batches):
            codes, figures = bytes(stretch.codes), stretch.figures()
            if edge:
                figures["steps"] = [[[end, *way] for end, way in forward(codes, start).items()] for start in SPEAKS]
                yield stretch.conv_id, *[None] * len(_RESULT), stretch.part, json.dumps(figures)
                continue
            audit, cost = audit_of(codes)
            digest = hashlib.sha256("\n".join(repaired_lines(stretch.rows, audit, NOBODY)).encode())
            yield stretch.conv_id, *_result(figures, cost), audit, digest.hexdigest(), stretch.part, None

    return lambda batches: _batches(rows(batches), schema)


def joined_up(parts: list[dict[str, Any]]) -> tuple[int, list[tuple[int, int]]]:
    """The whole cost, and the states in which each stretch of a conversation begins and ends."""
    front, came = {NOBODY: (0, 0)}, []
    for p in parts:
        steps = {start: {end: (cost, rank) for end, cost, rank in ways} for start, ways in enumerate(p["steps"])}
        front, origin = advance(front, steps)
        came.append(origin)
    state, cost = last_state(front)
    spans = []
    for origin in reversed(came):
        spans.append((origin[state], state))
        state = origin[state]
    return cost, spans[::-1]


def _pieces(spans: dict[tuple[int, Any], tuple[int, int, bool]], schema: pa.Schema):
    """The edits and the repaired text of the conversations at the edges, in pieces."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for stretch, edge in _stretches(batches):
            if not edge:
                continue
            start, end, last = spans[stretch.part, stretch.conv_id]
            audit = edits(bytes(stretch.codes), start, end) + (ENDINGS[end] if last else "")
            lines, size, n = [], 0, 0
            for line in repaired_lines(stretch.rows, audit, start):
                lines.append("\n" + line)
                size += len(line)
                if size > PIECE:
                    yield stretch.conv_id, stretch.part, n, "", "".join(lines)
                    lines, size, n = [], 0, n + 1
            yield stretch.conv_id, stretch.part, n, audit, "".join(lines)

    return lambda batches: _batches(rows(batches), schema, 1)


def _put_together(results: dict[Any, tuple], schema: pa.Schema):
    """Pieces in order to one row for each conversation; the text is hashed as it streams by."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pieces = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for conv_id, mine in groupby(pieces, key=lambda row: row[0]):
            audit, digest, begun = [], hashlib.sha256(), False
            for _conv, _part, _n, edit, text in mine:
                audit.append(edit)
                digest.update((text if begun else text[1:]).encode())
                begun = begun or bool(text)
            yield conv_id, *results[conv_id], "".join(audit), digest.hexdigest()

    return lambda batches: _batches(rows(batches), schema, 1)


def coded_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, copies, code): equal turns folded, with what is wrong with them."""
    some = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    folded = some.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    at = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    told = folded.where(~blank).select("conv_id", "role", F.sha2("text", 256).alias("digest"), at.alias("at"))
    retold = told.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "digest", "first")
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
            & (F.sha2("text", 256) == F.col("digest")))
    fault = (F.when(blank, FAULTS.index("blank"))
             .when(F.coalesce(at > F.col("first"), F.lit(False)), FAULTS.index("duplicate"))
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), FAULTS.index("truncated")).otherwise(0))
    letter = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    initial = F.when((F.length("role") == 0) | (letter == 0), len(INITIALS)).otherwise(letter - 1)
    return folded.join(retold, same, "left").select("conv_id", "turn", "role", "text", "copies",
                                                    (4 * fault + initial).cast("int").alias("code"))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and repair.

    Turns are taken by number, nulls first, and those with one number by role and text.  A turn's
    first fault counts: blank (no character but white space), duplicate (role and text stood
    before) or truncated (doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns must
    go.  Roles are told by their first letter.

    Returns gaps (numbers missing between the first and last turn), blank, duplicate, truncated,
    illegal (neighbours whose roles don't follow each other), the cost of the cheapest edits,
    audit (their initials: Keep, Rerole, Delete, Insert; of equally cheap ones the least), and the
    hash of the repaired turns as ``role:text`` lines.

    A null role or text counts as a space, a null conv_id is a conversation.  An empty role
    is never kept.  Repeated rows are duplicates.  Conversations named in ``conversations``
    (conv_id) but without turns have zeros, no edits and the hash of nothing.  Other columns are
    ignored, and no turns give no rows.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    # The prefix of the text splits even a turn with very many different texts over tasks.
    place = ["conv_id", "turn", "role"]
    ordered = (coded_turns(turns).repartitionByRange(shuffle_partitions(spark), *place, F.substring("text", 1, 32))
               .sortWithinPartitions(*place, "text").select(F.spark_partition_id().alias("part"), "*").checkpoint())
    key = to_arrow_type(turns.schema["conv_id"].dataType)
    name = turns.schema["conv_id"].dataType.simpleString()
    found = staged(ordered.mapInArrow(_solved(_schema(key, _RESULT | {"part": pa.int32(), "summary": pa.string()})),
                                      f"conv_id {name}, {_RESULT_DDL}, part int, summary string"), "conversations")
    # At most two rows for each task, whatever the number of conversations.
    split: dict[Any, list[tuple[int, dict]]] = {}
    for r in found.where("summary IS NOT NULL").select("conv_id", "part", "summary").collect():
        split.setdefault(r.conv_id, []).append((r.part, json.loads(r.summary)))
    spans, results = {}, {}
    for conv_id, parts in split.items():
        parts.sort(key=lambda p: p[0])
        cost, states = joined_up([p for _, p in parts])
        results[conv_id] = _result(added_up([p for _, p in parts]), cost)
        for i, ((part, _), (start, end)) in enumerate(zip(parts, states)):
            spans[part, conv_id] = (start, end, i == len(parts) - 1)
    pieces = {"part": pa.int32(), "n": pa.int32(), "audit": pa.string(), "text": pa.string()}
    joined = (ordered.mapInArrow(_pieces(spans, _schema(key, pieces)), f"conv_id {name}, part int, n int, audit string, text string")
              .repartition("conv_id").sortWithinPartitions("conv_id", "part", "n")
              .mapInArrow(_put_together(results, _schema(key, _RESULT)), f"conv_id {name}, {_RESULT_DDL}"))
    repaired = found.where("summary IS NULL").drop("part", "summary").unionByName(joined)
    if conversations is None:
        return repaired
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = {c: F.lit(0) for c in _COUNTS} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, v).alias(c) for c, v in nothing.items()])
