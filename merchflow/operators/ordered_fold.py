"""Ordered per-key folds that no single task has to hold a whole key for.

Three folds recur in the ledgers:

* a **guarded balance**: additions always apply, a withdrawal applies only if the current
  balance covers it (stock outs, point redemptions, dealer payments).  From 10, asks of 8,
  5 and 2 go accept, refuse, accept, so a running sum is not enough;
* a **count** in such a ledger sets the balance, and is refused if it changes nothing;
* a **state machine** over a small, closed set of states (order delivery status).

All are computed the same way:

1. Rows are sorted over all tasks by (key, time, id) and checkpointed.  A key with a third of
   all rows simply spans many tasks.
2. Only a task's first and last key can go on in other tasks.  For these two, the task sums
   up how it changes a starting value: the net change and the smallest start at which every
   withdrawal fits, or the end after a count, or the end for each start state.
3. Spark's driver chains these summaries, two for each task, to each task's starting values.
4. Every task folds its rows in one pass.

A withdrawal that is refused makes a task's end depend on its start in a way that no short
summary tells.  Such tasks are folded from an estimated start, all at once, and again only if
the end before them turns out otherwise.  Refusals make balances meet: two starts that once
lead to the same balance never part again.  So the estimates settle after a few passes,
however many tasks a key spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.operators.positions import with_positions
from merchflow.session import checkpoint_dir, ship_package, shuffle_partitions

KIND_SKIP = 0   # row leaves the balance alone
KIND_ADD = 1    # balance += amount, always applied
KIND_TAKE = 2   # balance -= amount when amount <= balance, else refused
KIND_SET = 3    # balance = amount, refused when it is that already

DEFAULT_CHUNK_ROWS = 1_000_000
MIN_CHUNK_ROWS = 50_000

#: Rows that a task can tell apart, so that (task, row) is one increasing number.
_ROW_BITS = 33


def in_chunks(rows: DataFrame, key: str, order: list[str], id_col: str, extra: list[F.Column],
              rows_per_chunk: int | None = None) -> DataFrame:
    """Number rows in (key, order, id) order and cut them into chunks of consecutive rows.

    ``extra`` are aliased payload columns carried along for the fold.  Without an explicit
    ``rows_per_chunk`` the chunk size spreads the rows over about four chunks per shuffle
    partition, capped at DEFAULT_CHUNK_ROWS so a task's memory stays bounded.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    sort_cols = [f"_o{i}" for i in range(len(order))]
    narrow = rows.select(F.col(key).cast("long").alias("_key"),
                         *[F.col(c).alias(a) for c, a in zip(order, sort_cols)],
                         F.col(id_col).cast("long").alias("_id"), *extra)
    payload = narrow.columns[len(order) + 2:]
    numbered = with_positions(narrow, [F.col("_key"), *[F.col(c) for c in sort_cols], F.col("_id")], name="_pos")
    if rows_per_chunk is None:
        total = numbered.agg(F.max("_pos")).first()[0] or 0
        rows_per_chunk = int(min(DEFAULT_CHUNK_ROWS, max(MIN_CHUNK_ROWS, -(-total // (4 * shuffle_partitions(spark))))))
    chunk = F.floor((F.col("_pos") - 1) / F.lit(rows_per_chunk)).cast("long").alias("_chunk")
    return numbered.select("_key", "_id", "_pos", chunk, *payload)


def _sorted_rows(rows: DataFrame, key: str, order: list[str], id_col: str, extra: list[F.Column],
                 partitions: int | None) -> DataFrame:
    """(_key, _id, ``extra``, _part) of ``rows``, sorted over all tasks by (key, order, id).

    ``_part`` numbers the tasks in order.  It is stored, as a later stage may number its tasks anew.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    places = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    narrow = rows.select(F.col(key).cast("long").alias("_key"), *places, F.col(id_col).cast("long").alias("_id"), *extra)
    by = ["_key", *[f"_o{i}" for i in range(len(order))], "_id"]
    return (narrow.repartitionByRange(partitions or shuffle_partitions(spark), *by).sortWithinPartitions(*by)
            .drop(*by[1:-1]).withColumn("_part", F.spark_partition_id()).checkpoint())


def _edge_runs(new_run: Callable[[int, Any], Any], schema: pa.Schema):
    """Sorted rows to the summaries of the task's first and last key.

    ``new_run(key, opening)`` starts a summary; its ``add(batch)`` takes rows and ``row()`` ends it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        part = 0
        for batch in batches:
            part = batch.column("_part")[0].as_py() if len(batch) else part
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            while len(keys):
                current = last or first
                if current is not None and current.key == keys[0]:
                    n = int(np.searchsorted(keys, keys[0], side="right"))
                    current.add(batch.slice(0, n))
                else:
                    # Keys between the first and the last begin and end here, so they are passed over.
                    n = int(np.searchsorted(keys, keys[0], side="right"))
                    if first is not None and n < len(keys):
                        n = int(np.searchsorted(keys, keys[-1]))
                    else:
                        begun = new_run(int(keys[0]), batch.column("opening")[0].as_py())
                        begun.add(batch.slice(0, n))
                        first, last = (begun, None) if first is None else (first, begun)
                batch, keys = batch.slice(n), keys[n:]
        yield pa.RecordBatch.from_pylist([{"part": part, "_key": edge.key} | edge.row()
                                          for edge in (first, last) if edge is not None], schema)

    return run


def _spans(edges: list[Any]) -> dict[int, list[Any]]:
    """The summaries of each key that lies in several tasks, in order."""
    spans: dict[int, list[Any]] = {}
    for e in sorted(edges, key=lambda e: e.part):
        spans.setdefault(e["_key"], []).append(e)
    return {key: runs for key, runs in spans.items() if len(runs) > 1}


# ----------------------------------------------------------------------------- guarded balance

def _balance_steps(kinds: list[int], amounts: list[int], balance: int) -> Iterator[tuple[bool | None, int]]:
    """For each row whether it applied, and the balance after it."""
    for kind, amount in zip(kinds, amounts):
        applied: bool | None = None
        if kind == KIND_ADD:
            applied = True
            balance += amount
        elif kind == KIND_TAKE:
            applied = amount <= balance
            if applied:
                balance -= amount
        elif kind == KIND_SET:
            applied = amount != balance
            balance = amount
        yield applied, balance


class _BalanceRun:
    """How the rows of one key in a task change the balance that they start from."""

    def __init__(self, key: int, opening: int):
        self.key, self.opening = key, opening
        self.net = self.need = 0
        self.end: int | None = None

    def add(self, rows: pa.RecordBatch) -> None:
        kinds, amounts = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("kind", "amount"))
        if self.end is None:
            counts = np.flatnonzero(kinds == KIND_SET)
            n = int(counts[0]) if len(counts) else len(kinds)
            take = kinds[:n] == KIND_TAKE
            moved = self.net + np.cumsum(np.where(take, -amounts[:n], np.where(kinds[:n] == KIND_ADD, amounts[:n], 0)))
            self.need = max(self.need, int(-moved[take].min(initial=0)))
            self.net = int(moved[-1]) if n else self.net
            if n == len(kinds):
                return
            self.end = int(amounts[n])
            kinds, amounts = kinds[n + 1:], amounts[n + 1:]
        for _applied, self.end in _balance_steps(kinds.tolist(), amounts.tolist(), self.end):
            pass

    def row(self) -> dict[str, int | None]:
        return {"opening": self.opening, "net": self.net, "need": self.need, "end": self.end}


def _ends(starts: dict[tuple[int, int], int]):
    """Sorted rows to the balances after those runs that ``starts`` names by task and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ends = None, {}
        for batch in batches:
            if part is None and len(batch):
                part = batch.column("_part")[0].as_py()
                ends = {key: start for (task, key), start in starts.items() if task == part}
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            for key in ends:
                low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
                rows = batch.slice(low, high - low)
                for _applied, ends[key] in _balance_steps(rows.column("kind").to_pylist(),
                                                          rows.column("amount").to_pylist(), ends[key]):
                    pass
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(ends), pa.int32()), pa.array(ends, pa.int64()),
                                          pa.array(ends.values(), pa.int64())], ["part", "_key", "end"])

    return run


def settled_starts(spans: dict[int, list[Any]],
                   ends_of: Callable[[dict[tuple[int, int], int]], dict[tuple[int, int], int]]
                   ) -> dict[tuple[int, int], int]:
    """The balance with which each task begins each key that lies in several.

    ``ends_of`` folds the given runs from the given starts.  It is asked again until every run
    has been folded from the end of the run before it.
    """
    told: dict[tuple[int, int], tuple[int, int]] = {}
    while True:
        starts, ask = {}, {}
        for key, runs in spans.items():
            balance = runs[0].opening
            for run in runs:
                at = (run.part, key)
                starts[at] = balance
                if run.end is not None:
                    balance = run.end
                elif balance >= run.need:
                    balance += run.net
                elif run is not runs[-1]:
                    if told.get(at, (None, 0))[0] != balance:
                        ask[at] = balance
                    balance = told[at][1] if at in told else max(balance + run.net, 0)
        if not ask:
            return starts
        told |= {at: (ask[at], end) for at, end in ends_of(ask).items()}


def _folded_balances(starts: dict[tuple[int, int], int], schema: pa.Schema):
    """Sorted rows with their outcome and the balances around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, balance, row = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            part = batch.column("_part")[0].as_py()
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            kinds, amounts = batch.column("kind").to_pylist(), batch.column("amount").to_pylist()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            applied, before, after = [], [], []
            for low, high in zip(cuts, cuts[1:]):
                if keys[low] != key:
                    key = int(keys[low])
                    balance = starts.get((part, key), batch.column("opening")[low].as_py())
                for done, end in _balance_steps(kinds[low:high], amounts[low:high], balance):
                    applied.append(done)
                    before.append(balance)
                    after.append(end)
                    balance = end
            place = (part << _ROW_BITS) + np.arange(row, row + len(keys))
            row += len(keys)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_key"), *[
                pa.array(c, f.type) for c, f in zip((applied, before, after, place), list(schema)[2:])]], schema=schema)

    return run


def guarded_balances(rows: DataFrame, opening: DataFrame, key: str, order: list[str], id_col: str,
                     kind: F.Column, amount: F.Column, partitions: int | None = None) -> DataFrame:
    """Fold ``rows`` per ``key`` in (order, id) order from ``opening`` balances.

    ``opening`` has columns (key, ``opening``); rows whose key has no opening balance are
    not folded.  ``kind`` is one of the KIND constants and ``amount`` a non-negative integer.
    Returns (id, key, applied, balance_before, balance_after, fold_position) per folded
    row; ``applied`` is null for skipped rows and false for refused ones, and
    ``fold_position`` orders the rows as they were applied.
    """
    begin = opening.select(key, F.coalesce("opening", F.lit(0)).cast("long").alias("opening"))
    ordered = _sorted_rows(rows.join(begin, key), key, order, id_col, [
        F.col("opening"), kind.cast("int").alias("kind"), amount.cast("long").alias("amount")], partitions)
    fields = ("part", "_key", "opening", "net", "need", "end")
    edges = ordered.mapInArrow(_edge_runs(_BalanceRun, pa.schema([(f, pa.int64()) for f in fields])),
                               ", ".join(f"{f} long" for f in fields)).collect()

    def ends_of(ask: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
        some = ordered.where(F.col("_part").isin(sorted({part for part, _ in ask})))
        return {(r.part, r["_key"]): r.end for r in some.mapInArrow(_ends(ask), "part int, _key long, end long").collect()}

    starts = settled_starts(_spans(edges), ends_of)
    schema = pa.schema([(id_col, pa.int64()), (key, pa.int64()), ("applied", pa.bool_()), ("balance_before", pa.int64()),
                        ("balance_after", pa.int64()), ("fold_position", pa.int64())])
    return ordered.mapInArrow(_folded_balances(starts, schema), f"{id_col} long, {key} long, applied boolean, "
                                                                "balance_before long, balance_after long, fold_position long")


# ----------------------------------------------------------------------------- state machine

def _fsm_step(state, requested, in_store):
    """Delivery state machine: the next state or None when the move is refused."""
    if state in ("Pending", "Confirmed") and requested in ("Processing", "Cancelled"):
        return requested
    if state == "Processing":
        if requested == "Cancelled":
            return requested
        if requested == "Delivered" and in_store:
            return requested
        if requested == "Shipping" and not in_store:
            return requested
    if state == "Shipping" and requested == "Delivered":
        return requested
    return None


STATES = ("Pending", "Confirmed", "Processing", "Shipping", "Delivered", "Cancelled")




class _StateRun:
    """The state in which the rows of one key in a task end, for every state they may start from."""

    def __init__(self, key: int, opening: str | None):
        self.key, self.opening = key, opening
        self.ends = list(STATES)

    def add(self, rows: pa.RecordBatch) -> None:
        for asked, in_store in zip(rows.column("requested").to_pylist(), rows.column("in_store").to_pylist()):
            self.ends = [_fsm_step(s, asked, bool(in_store)) or s for s in self.ends]

    def row(self) -> dict[str, Any]:
        return {"opening": self.opening, "ends": self.ends}


def _folded_states(starts: dict[tuple[int, int], str], schema: pa.Schema):
    """Sorted requests with the states around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            old, new, accepted = [], [], []
            for part, key, opening, asked, in_store in zip(*(
                    batch.column(c).to_pylist() for c in ("_part", "_key", "opening", "requested", "in_store"))):
                if key != now:
                    now, state = key, starts.get((part, key), opening)
                after = _fsm_step(state, asked, bool(in_store))
                old.append(state)
                accepted.append(after is not None)
                state = after or state
                new.append(state)
            yield pa.RecordBatch.from_arrays([
                batch.column("_id"), batch.column("_key"), pa.array(old, pa.string()),
                batch.column("requested").cast(pa.string()), pa.array(accepted, pa.bool_()), pa.array(new, pa.string())],
                schema=schema)

    return run


def state_machine(events: DataFrame, opening: DataFrame, key: str, order: list[str], id_col: str,
                  requested: str, in_store: F.Column, partitions: int | None = None) -> DataFrame:
    """Apply requested delivery statuses per ``key`` in (order, id) order.

    ``opening`` has (key, ``opening`` status); states outside the machine are final.  Returns
    (id, key, old_status, requested_status, accepted, new_status) per event of a known key.
    """
    ordered = _sorted_rows(events.join(opening.select(key, "opening"), key), key, order, id_col, [
        F.col("opening"), F.col(requested).alias("requested"), in_store.alias("in_store")], partitions)
    summary = pa.schema([("part", pa.int64()), ("_key", pa.int64()), ("opening", pa.string()),
                         ("ends", pa.list_(pa.string()))])
    edges = ordered.mapInArrow(_edge_runs(_StateRun, summary),
                               "part long, _key long, opening string, ends array<string>").collect()
    starts = {}
    for runs in _spans(edges).values():
        state = runs[0].opening
        for run in runs:
            starts[run.part, run["_key"]] = state
            state = run.ends[STATES.index(state)] if state in STATES else state
    schema = pa.schema([(id_col, pa.int64()), (key, pa.int64()), ("old_status", pa.string()),
                        ("requested_status", pa.string()), ("accepted", pa.bool_()), ("new_status", pa.string())])
    return ordered.mapInArrow(_folded_states(starts, schema), f"{id_col} long, {key} long, old_status string, "
                                                              "requested_status string, accepted boolean, new_status string")
