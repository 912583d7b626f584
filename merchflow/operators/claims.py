"""Deciding requests that compete for shared stock, in order, over many tasks.

A request claims amounts of several keys and is carried out only if all of them fit what is free;
a refused one leaves everything to later ones.  So neither running sums nor a fold per key tell
who is refused, and a decision may depend on any earlier one.

Requests are cut into blocks of consecutive ones, at most about ``BLOCK_ROWS`` rows each.  Every
task replays a block from an estimate of what is free before it.  What the blocks took gives the
next estimate, and the first blocks whose estimate was wrong are replayed again.  The first block starts
from the opening amounts, so every pass settles at least one more block, and the result is that of
replaying all requests one by one.  Between passes only the blocks' totals per key are kept, and those of
the blocks before the first wrong one, which are final, as one total.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchflow.session import checkpoint_dir, ship_package

BLOCK_ROWS = 2_000_000
#: Wrong blocks that one pass replays, the first ones.  Estimates for blocks far behind them are rarely
#: right, and replaying all of them in every pass would take work that grows with the square of the blocks.
BLOCKS_AT_ONCE = 4

_TOTALS = "part int, who long, what long, start long, change long"
_TOTALS_SCHEMA = pa.schema([("part", pa.int32()), *[(c, pa.int64()) for c in ("who", "what", "start", "change")]])
_DECISIONS_SCHEMA = pa.schema([("request", pa.int64()), ("accepted", pa.bool_())])


def _replay(cuts: list[int], keys: list[int], needs: list[int], holdings: list[int], doors: list[int],
            ends: list[bool], free: list[int], held: list[int]) -> list[bool]:
    """Whether each request is carried out; request i has the rows from ``cuts[i]`` to ``cuts[i + 1]``.

    ``keys`` are places in ``free``, which has what is left, or -1 for no key.  ``holdings`` are places in
    ``held``, which has what the row's owner holds of its key, and ``doors`` those of whether the owner is
    closed, or -1 for no owner.  ``free`` and ``held`` are brought up to date.
    """
    accepted = []
    for low, high in zip(cuts, cuts[1:]):
        wanted, taken, door = keys[low:high], needs[low:high], doors[low]
        if door >= 0:
            taken = [n - held[h] for n, h in zip(taken, holdings[low:high])]
        fits = door < 0 or not held[door]
        for k, n in zip(wanted, taken):
            if k >= 0 and n > free[k]:
                fits = False
                break
        accepted.append(fits)
        if fits:
            for row, k, n in zip(range(low, high), wanted, taken):
                if k >= 0:
                    free[k] -= n
                    if door >= 0:
                        held[holdings[row]] += n
            if ends[low] and door >= 0:
                held[door] = 1
    return accepted


def _replayed_block(claims: pa.Table, starts: pa.Table, decisions: bool) -> pa.Table:
    """A block's decisions, or how it changed every amount that it started from."""
    claims = claims.sort_by("place")
    shared = starts.filter(pc.is_null(starts["who"])).sort_by("what")
    own = starts.filter(pc.is_valid(starts["who"]))
    places, owners = shared["what"].to_numpy(), np.unique(own["who"].to_numpy())

    def placed(column: pa.ChunkedArray, among: np.ndarray) -> np.ndarray:
        known = pc.is_valid(column).to_numpy()
        return np.where(known, np.searchsorted(among, pc.fill_null(column, 0).to_numpy()), -1)

    def pairs(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
        return owner * (len(places) + 1) + key + 1

    held_pairs = pairs(placed(own["who"], owners), placed(own["what"], places))
    by_pair = np.argsort(held_pairs)
    owner, keys = placed(claims["owner"], owners), placed(claims["key"], places)

    def held_at(key: np.ndarray | int) -> list[int]:
        if not len(own):
            return [-1] * len(claims)
        at = np.searchsorted(held_pairs, pairs(np.maximum(owner, 0), key), sorter=by_pair)
        return np.where(owner < 0, -1, by_pair[np.minimum(at, len(own) - 1)]).tolist()

    free, held = shared["start"].to_numpy().tolist(), own["start"].to_numpy().tolist()
    requests = claims["request"].to_numpy()
    cuts = [0, *(np.flatnonzero(requests[1:] != requests[:-1]) + 1).tolist(), len(requests)]
    accepted = _replay(cuts, keys.tolist(), claims["need"].to_numpy().tolist(), held_at(keys), held_at(-1),
                       claims["ends"].to_numpy().tolist(), free, held)
    if decisions:
        return pa.table([requests[cuts[:-1]], accepted], schema=_DECISIONS_SCHEMA)
    before = pa.concat_tables([shared, own])
    after = np.array(free + held, np.int64)
    return pa.table([*(before[c] for c in ("part", "who", "what", "start")), after - before["start"].to_numpy()],
                    schema=_TOTALS_SCHEMA)


def settled_claims(claims: DataFrame, opening: DataFrame, order: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Decide requests one after the other in (``order``, request) order.

    ``claims``: request, owner, key, need, ends, and the columns of ``order``.  A request of an owner
    sets what the owner holds of each key, and after an accepted one that ``ends`` the owner, later
    ones are refused; without an owner it takes its needs.  A row without a key claims nothing.
    ``opening``: owner, key, amount; without an owner, the amount that is free, which each claimed
    key must have.  Returns request, accepted.
    """
    spark = claims.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    claims = claims.checkpoint()
    by = [*order, "request"]
    blocks = -(-claims.count() // block_rows) or 1
    placed = claims.repartitionByRange(blocks, *by).sortWithinPartitions(*by).select(
        F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place"),
        "request", "owner", "key", F.coalesce("need", F.lit(0)).alias("need"), "ends").checkpoint()

    def kept(df: DataFrame) -> DataFrame:
        """``df`` as the passes read it again; a single block takes one pass."""
        return df if blocks == 1 else df.checkpoint()

    # Columns have other names than in ``placed``: cogrouped frames must not share any.
    none, nothing = F.lit(None).cast("long"), F.lit(0).cast("long")
    used = F.array(F.struct(none.alias("who"), F.col("key").alias("what"),
                            F.when(F.col("owner").isNull(), -F.col("need")).otherwise(0).alias("change")),
                   F.struct(F.col("owner").alias("who"), F.col("key").alias("what"), nothing.alias("change")),
                   F.struct(F.col("owner").alias("who"), none.alias("what"), nothing.alias("change")))
    totals = kept(placed.select(F.col("block").alias("part"), F.inline(used)).where("who IS NOT NULL OR what IS NOT NULL")
                  .groupBy("part", "who", "what").agg(F.sum("change").alias("change"))
                  .select("part", "who", "what", none.alias("start"), "change"))
    given = kept(opening.select(F.lit(-1).alias("part"), F.col("owner").alias("who"), F.col("key").alias("what"),
                                none.alias("start"), F.col("amount").cast("long").alias("change")))
    along = Window.partitionBy("who", "what").orderBy("part")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    # What is free never falls below zero, unless it begins there.
    lowest = F.least(F.lit(0), F.first(F.when(F.col("part") == -1, F.col("change"))).over(
        along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summed = F.coalesce(F.sum("change").over(before), F.lit(0))
    final: list[DataFrame] = []
    while True:
        starts = kept(given.unionByName(totals).withColumn(
            "now", F.when(F.col("who").isNull(), F.greatest(summed, lowest)).otherwise(summed)).where("part >= 0"))
        wrong = [0] if blocks == 1 else sorted(
            r.part for r in starts.where("NOT start <=> now").select("part").distinct().collect())
        starts = starts.select("part", "who", "what", F.col("now").alias("start"), "change")
        # The first wrong block starts from the right amounts now, and nothing depends on what the last one takes.
        if not wrong or wrong == [blocks - 1]:
            return _replayed(placed, reduce(DataFrame.unionByName, final, starts), True)
        replayed, waiting = wrong[:BLOCKS_AT_ONCE], wrong[BLOCKS_AT_ONCE:]
        again, before_wrong = F.col("part").isin(replayed), F.col("part") < wrong[0]
        final.append(starts.where(before_wrong))
        given = given.unionByName(final[-1]).groupBy("who", "what").agg(F.sum("change").alias("change")).select(
            F.lit(-1).alias("part"), "who", "what", none.alias("start"), "change").checkpoint()
        totals = starts.where(~again & ~before_wrong).withColumn(
            "start", F.when(~F.col("part").isin(waiting), F.col("start"))).unionByName(_replayed(
            placed.where(F.col("block").isin(replayed)), starts.where(again), False)).checkpoint()


def _replayed(placed: DataFrame, starts: DataFrame, decisions: bool) -> DataFrame:
    return placed.groupBy("block").cogroup(starts.groupBy("part")).applyInArrow(
        lambda claims, starts: _replayed_block(claims, starts, decisions), "request long, accepted boolean" if decisions else _TOTALS)

