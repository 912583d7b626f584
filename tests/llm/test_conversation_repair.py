"""Conversation repair against a search that keeps every edit string.  The turns are made up."""

import hashlib
import random
import re

import pytest

from merchflow.llm import conversation_repair

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """(cost, edits, repaired lines) of (fault, role, text) rows, by trying every edit everywhere."""
    ways = {"": (0, "", ())}

    for fault, role, text in rows:
        after = {}
        for last, (cost, done, lines) in every_insert(ways):
            options = [(last, cost + 3, done + "D", lines)]
            if fault in (None, "truncated"):
                more = cost + (fault == "truncated")
                if role[:1] in NEXT[last] and role:
                    options.append((role[0], more, done + "K", (*lines, f"{role}:{text}")))
                new = "assistant" if last == "u" else "user"
                options.append((new[0], more + 2, done + "R", (*lines, f"{new}:{text}")))
            for state, *way in options:
                after[state] = min(after.get(state, tuple(way)), tuple(way))
        ways = after
    return min(w for s, w in every_insert(ways) if s in ("", "a"))


def every_insert(ways):
    """The states of ``ways`` with none to three turns inserted."""
    for last, (cost, done, lines) in ways.items():
        for _ in range(4):
            yield last, (cost, done, lines)
            role = "assistant" if last == "u" else "user"
            last, cost, done, lines = role[0], cost + 2, done + "I", (*lines, role + ":")


def plain(rows):
    """The whole result of one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, marked = set(), []
    for _t, role, text in rows:
        ink = text.strip(SPACE)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else None if ink[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((fault, role, text))
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, lines = cheapest(marked)
    count = [sum(f == k for f, _, _ in marked) for k in ("blank", "duplicate", "truncated")]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *count,
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations():
    rng = random.Random(12)
    rows = []
    for conv in range(120):
        turns = rng.randint(1, 14)
        for t in range(turns):
            role = rng.choice(["user", "assistant"] * 3 + ["system", None, "tool", "", "ursa"])
            text = rng.choice(["Yes.", "No", "Ünd? \n", "", " \t", None, f"Text {rng.random()}!", "a\nb.", "Yes."])
            rows += [(conv, rng.choice([t, t, t, t + 2, None]), role, text)] * rng.choice([1, 1, 1, 1, 2, 5])
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello.")]
    # One conversation with most of the turns, and a very long text.
    rows += [(500, t, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", f"Turn {t}.", f"Turn {t}", ""]))
             for t in range(3000)]
    return rows + [(501, 0, "user", "long " * 400_000 + "."), (501, 2 ** 62, "assistant", "x"), (501, -2 ** 62, "user", "y")]


SCHEMA = "conv_id long, turn long, role string, text string, code string, part string"


@pytest.mark.parametrize("shuffle", ["3", "40"])
def test_repairs_equal_a_full_search(spark, shuffle):
    rows = conversations()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    try:
        frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
        ids = spark.createDataFrame([(c,) for c in [*range(130), None, 500, 501, 3]], "conv_id long")
        got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair(frame, ids).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert set(got) == {*range(130), None, 500, 501}
    for conv, result in got.items():
        mine = [r[1:] for r in rows if r[0] == conv]
        assert result == (plain(mine) if mine else nothing), conv


def test_repaired_turns_alternate():
    rng = random.Random(4)
    for _ in range(300):
        codes = bytes(rng.randrange(16) for _ in range(rng.randint(1, 40)))
        rows = [({0: "system", 1: "user", 2: "assistant", 3: "tool"}[c % 4], "t", 1) for c in codes]
        audit, _ = conversation_repair.audit_of(codes)
        roles = "".join(line[0] for line in conversation_repair.repaired_lines(rows, audit, 0))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_no_turns(spark):
    assert conversation_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
