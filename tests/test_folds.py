"""Ordered folds and positions against plain sequential Python models."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from merchflow.operators import ordered_fold
from merchflow.operators.ordered_fold import KIND_ADD, KIND_SET, KIND_SKIP, KIND_TAKE, guarded_balances, state_machine
from merchflow.operators.positions import with_group_positions, with_positions


def _model_balances(rows, opening):
    """Sequential reference: rows are (key, t, id, kind, amount)."""
    bal = dict(opening)
    out = {}
    for key, _t, rid, kind, amount in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if key not in bal:
            continue
        before = bal[key]
        if kind == KIND_ADD:
            bal[key] += amount
            applied = True
        elif kind == KIND_TAKE:
            applied = amount <= bal[key]
            if applied:
                bal[key] -= amount
        elif kind == KIND_SET:
            applied = amount != bal[key]
            bal[key] = amount
        else:
            applied = None
        out[rid] = (key, applied, before, bal[key])
    return out


def _random_ledger(seed, n, keys, hot_share=0.4, kinds=(KIND_ADD, KIND_TAKE, KIND_TAKE, KIND_SKIP)):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rnd.random() < hot_share else rnd.randrange(keys)
        kind = rnd.choice(kinds)
        rows.append((key, rnd.randrange(200), i, kind, rnd.randrange(0, 30)))
    return rows


@pytest.mark.parametrize("partitions", [86, 12, None])
def test_guarded_fold_matches_sequential_model(spark, partitions):
    rows = _random_ledger(1, 600, 12)
    opening = {k: (k * 3) % 17 for k in range(11)} | {7: 5}
    df = spark.createDataFrame(rows, "key long, t long, rid long, kind int, amount long")
    op = spark.createDataFrame(list(opening.items()), "key long, opening long")
    got = guarded_balances(df, op, "key", ["t"], "rid", F.col("kind"), F.col("amount"), partitions=partitions)
    got = {r.rid: (r.key, r.applied, r.balance_before, r.balance_after) for r in got.collect()}
    assert got == _model_balances(rows, opening)


@pytest.mark.parametrize("partitions", [100, 3])
def test_counts_set_the_balance(spark, partitions):
    rows = _random_ledger(2, 900, 9, kinds=(KIND_ADD, KIND_TAKE, KIND_TAKE, KIND_TAKE) * 8 + (KIND_SET,))
    # The same count twice in a row, between rows that change nothing.
    rows += [(3, 300, 1000, KIND_SET, 7), (3, 301, 1001, KIND_SKIP, 1), (3, 302, 1002, KIND_SET, 7)]
    opening = {k: 10 for k in range(9)}
    df = spark.createDataFrame(rows, "key long, t long, rid long, kind int, amount long")
    op = spark.createDataFrame(list(opening.items()), "key long, opening long")
    got = guarded_balances(df, op, "key", ["t"], "rid", F.col("kind"), F.col("amount"), partitions=partitions)
    got = {r.rid: (r.key, r.applied, r.balance_before, r.balance_after) for r in got.collect()}
    assert got == _model_balances(rows, opening) and got[1002] == (3, False, 7, 7)


def test_refusals_in_every_task_cost_no_pass_each(spark, monkeypatch):
    """One key over 60 tasks, with refusals in each of them, settles in a few passes."""
    rnd = random.Random(9)
    rows = [(7, t, t, KIND_ADD if rnd.random() < 0.4 else KIND_TAKE, rnd.randint(1, 12)) for t in range(6000)]
    passes = []
    ends = ordered_fold._ends
    monkeypatch.setattr(ordered_fold, "_ends", lambda starts: passes.append(len(starts)) or ends(starts))
    df = spark.createDataFrame(rows, "key long, t long, rid long, kind int, amount long")
    op = spark.createDataFrame([(7, 40)], "key long, opening long")
    folded = guarded_balances(df, op, "key", ["t"], "rid", F.col("kind"), F.col("amount"), partitions=60)
    # In a union, Spark numbers the tasks of the second part after those of the first.
    got = folded.limit(0).repartition(7).unionByName(folded).collect()
    want = _model_balances(rows, {7: 40})
    assert {r.rid: (r.key, r.applied, r.balance_before, r.balance_after) for r in got} == want
    refused = {r.fold_position >> 33 for r in got if r.applied is False}
    assert len(refused) > 55 and 1 <= len(passes) <= 5


def test_guarded_fold_accept_refuse_accept(spark):
    df = spark.createDataFrame([(1, 1, 1, KIND_TAKE, 8), (1, 2, 2, KIND_TAKE, 5), (1, 3, 3, KIND_TAKE, 2)],
                               "key long, t long, rid long, kind int, amount long")
    op = spark.createDataFrame([(1, 10)], "key long, opening long")
    got = guarded_balances(df, op, "key", ["t"], "rid", F.col("kind"), F.col("amount"))
    assert [(r.applied, r.balance_after) for r in got.orderBy("rid").collect()] == [(True, 2), (False, 2), (True, 0)]


def _model_states(events, opening, in_store):
    from merchflow.operators.ordered_fold import _fsm_step

    state = dict(opening)
    out = {}
    for key, seq, req in sorted(events, key=lambda e: (e[0], e[1])):
        if key not in state:
            continue
        nxt = _fsm_step(state[key], req, in_store[key])
        out[seq] = (state[key], nxt is not None, nxt or state[key])
        state[key] = nxt or state[key]
    return out


@pytest.mark.parametrize("partitions", [60, None])
def test_state_machine_matches_sequential_model(spark, partitions):
    rnd = random.Random(3)
    reqs = ["Processing", "Cancelled", "Shipping", "Delivered", "Shipped", "delivered", "Confirmed"]
    opening = {k: rnd.choice(["Pending", "Confirmed", "Processing", "Shipping", "Delivered", "Returned"])
               for k in range(20)}
    in_store = {k: k % 3 == 0 for k in range(20)}
    events = [(7 if rnd.random() < 0.5 else rnd.randrange(22), s, rnd.choice(reqs)) for s in range(300)]
    ev = spark.createDataFrame([(k, s, r, in_store.get(k, False)) for k, s, r in events],
                               "key long, seq long, req string, in_store boolean")
    op = spark.createDataFrame(list(opening.items()), "key long, opening string")
    got = state_machine(ev, op, "key", ["seq"], "seq", "req", F.col("in_store"), partitions=partitions)
    got = {r.seq: (r.old_status, r.accepted, r.new_status) for r in got.collect()}
    assert got == _model_states(events, opening, in_store)


def test_positions_are_a_permutation_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(5), rnd.randrange(1000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, t long, id long")
    got = with_positions(df, [F.col("t").desc(), F.col("id").desc()]).toPandas()
    want = pd.DataFrame(rows, columns=["g", "t", "id"]).sort_values(["t", "id"], ascending=False)
    assert list(got.sort_values("position")["id"]) == list(want["id"])
    grouped = with_group_positions(df, "g", [F.col("t").desc(), F.col("id").desc()]).toPandas()
    for _g, part in grouped.groupby("g"):
        exp = part.sort_values(["t", "id"], ascending=False)["id"].tolist()
        assert part.sort_values("position")["id"].tolist() == exp
        assert sorted(part["position"]) == list(range(1, len(part) + 1))
