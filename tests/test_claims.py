"""Competing requests decided in blocks, against a plain replay."""

from __future__ import annotations

import random

import pytest

from merchflow.operators import claims as operator
from merchflow.operators.claims import settled_claims


@pytest.mark.parametrize("owned", [False, True])
def test_blocks_settle_as_one_replay(spark, owned):
    """Many small blocks compete for scarce keys; with owners, requests replace what their owner holds."""
    rng = random.Random(7)
    free = {k: rng.randint(-1, 30) for k in range(6)}
    held = {(o, k): rng.randint(0, 3) for o in range(25) for k in range(6)} if owned else {}
    claims, want, left, has, closed = [], {}, dict(free), dict(held), set()
    for request in range(300):
        owner, ends = (rng.randrange(25), rng.random() < 0.1) if owned else (None, False)
        needs = {k: 0 if ends else rng.randint(0, 4) for k in rng.sample(range(6), rng.randint(1, 3))}
        claims += [(request, owner, k, n, ends) for k, n in needs.items()]
        want[request] = owner not in closed and all(n - has.get((owner, k), 0) <= left[k] for k, n in needs.items())
        if want[request]:
            for k, n in needs.items():
                left[k] -= n - has.get((owner, k), 0)
                if owned:
                    has[owner, k] = n
            if ends:
                closed.add(owner)
    opening = [(None, k, n) for k, n in free.items()] + [(o, k, n) for (o, k), n in held.items()]
    got = settled_claims(spark.createDataFrame(claims, "request long, owner long, key long, need long, ends boolean"),
                         spark.createDataFrame(opening, "owner long, key long, amount long"), [], block_rows=60)
    assert {r.request: r.accepted for r in got.collect()} == want and not all(want.values())


def test_replays_grow_with_the_blocks_not_their_square(spark, monkeypatch):
    """Requests for one scarce key, larger and smaller in turn, keep every later block's estimate wrong."""
    replayed = []
    run = operator._replayed

    def counted(placed, starts, decisions):
        if not decisions:
            replayed.append(placed.select("block").distinct().count())
        return run(placed, starts, decisions)

    monkeypatch.setattr(operator, "_replayed", counted)
    needs = [(i, None, 1, 1 + i * 7 % 5, False) for i in range(240)]
    left, want = 400, {}
    for request, _, _, need, _ in needs:
        want[request] = need <= left
        left -= need * want[request]
    got = settled_claims(spark.createDataFrame(needs, "request long, owner long, key long, need long, ends boolean"),
                         spark.createDataFrame([(None, 1, 400)], "owner long, key long, amount long"), [], block_rows=20)
    assert {r.request: r.accepted for r in got.collect()} == want
    assert max(replayed) <= operator.BLOCKS_AT_ONCE


def test_one_block_is_replayed_once(spark, monkeypatch):
    """The opening amounts are all that the only block needs, so its decisions come from the first replay."""
    replays = []
    run = operator._replayed
    monkeypatch.setattr(operator, "_replayed", lambda *given: replays.append(given) or run(*given))
    claims = [(1, 5, 1, 3, False), (1, 5, 2, 1, False), (2, 6, 1, 3, False), (3, 5, 1, 0, True), (4, 6, 1, 3, False),
              (5, 5, None, 0, False), (6, None, 2, 1, False), (7, None, None, None, False)]
    opening = [(None, 1, 4), (None, 2, 1), (5, 2, 1), (6, 1, 1)]
    got = settled_claims(spark.createDataFrame(claims, "request long, owner long, key long, need long, ends boolean"),
                         spark.createDataFrame(opening, "owner long, key long, amount long"), [])
    assert {r.request: r.accepted for r in got.collect()} == {1: True, 2: False, 3: True, 4: True, 5: False, 6: True, 7: True}
    assert len(replays) == 1
