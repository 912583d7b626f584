"""Whole-order allocation against a sequential replay, plus a hand-worked case."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from merchflow.plans import allocation
from merchflow.sources.schemas import SCHEMAS


def _replay(folder):
    oh = pd.read_parquet(os.path.join(folder, "order_headers.parquet"))
    oi = pd.read_parquet(os.path.join(folder, "order_items.parquet"))
    pr = pd.read_parquet(os.path.join(folder, "products.parquet"))
    stock = dict(zip(pr.product_id, pr.stock_quantity))
    disc = set(pr.product_id[pr.status == "Discontinued"])
    dem = oi.merge(oh[["order_id", "ordered_at"]], on="order_id") \
        .groupby(["order_id", "ordered_at", "product_id"], as_index=False).quantity.sum()
    groups = {k: g for k, g in dem.groupby("order_id")}
    want = {}
    for oid in dem[["order_id", "ordered_at"]].drop_duplicates().sort_values(["ordered_at", "order_id"]).order_id:
        g = groups[oid]
        if any(p not in stock for p in g.product_id):
            want[oid] = (False, "unknown_product")
        elif any(p in disc for p in g.product_id):
            want[oid] = (False, "discontinued")
        elif any(q > stock[p] for p, q in zip(g.product_id, g.quantity)):
            want[oid] = (False, "insufficient_stock")
        else:
            for p, q in zip(g.product_id, g.quantity):
                stock[p] -= q
            want[oid] = (True, None)
    return want, stock


def test_allocation_matches_replay(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        want, stock = _replay(folder)
        got = allocation.allocate_order_stock(spark, folder).collect()
        assert {r.order_id: (r.accepted, r.reason) for r in got} == want
        closing = {r.product_id: r.closing_stock for r in allocation.allocation_closing_stock(spark, folder).collect()}
        assert closing == stock


def _orders(spark, rows):
    names = SCHEMAS["order_headers"].fieldNames()
    out = []
    for oid, hour in rows:
        r = dict.fromkeys(names)
        r.update(order_id=oid, ordered_at=dt.datetime(2025, 1, 1, hour))
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, SCHEMAS["order_headers"])


def test_refused_order_frees_stock_for_later_ones(spark):
    products = spark.createDataFrame(
        [(1, 10, "Available"), (2, 5, "Available"), (3, 5, "Discontinued")],
        "product_id long, stock_quantity int, status string")
    orders = _orders(spark, [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)])
    items = spark.createDataFrame(
        [(1, 1, 1, 8), (2, 2, 1, 5), (3, 2, 2, 1),   # order 2 needs 5 of product 1: only 2 left
         (4, 3, 1, 2), (5, 3, 2, 5),                 # order 3 fits exactly
         (6, 4, 3, 1), (7, 5, 9, 1)],                # discontinued, unknown
        "order_item_id long, order_id long, product_id long, quantity int")
    got = {r.order_id: (r.accepted, r.reason) for r in allocation.allocate(orders, items, products)[0].collect()}
    assert got == {1: (True, None), 2: (False, "insufficient_stock"), 3: (True, None),
                   4: (False, "discontinued"), 5: (False, "unknown_product")}


def test_scarce_stock_is_replayed_exactly(spark):
    """Every product is asked for more than it has."""
    import random

    rng = random.Random(4)
    stock = {p: rng.randint(0, 8) for p in range(1, 6)}
    lines = [(i, rng.randint(1, 23), rng.randint(1, 5), rng.randint(1, 2)) for i in range(40)]
    demand: dict[int, dict[int, int]] = {}
    for _, o, p, q in lines:
        demand.setdefault(o, {})[p] = demand.setdefault(o, {}).get(p, 0) + q
    left, want = dict(stock), {}
    for o in sorted(demand):
        want[o] = all(q <= left[p] for p, q in demand[o].items())
        if want[o]:
            for p, q in demand[o].items():
                left[p] -= q
    products = spark.createDataFrame([(p, n, "Available") for p, n in stock.items()],
                                     "product_id long, stock_quantity int, status string")
    items = spark.createDataFrame(lines, "order_item_id long, order_id long, product_id long, quantity int")
    decisions, closing = allocation.allocate(_orders(spark, [(o, o) for o in demand]), items, products)
    assert {r.order_id: r.accepted for r in decisions.collect()} == want
    assert {r.product_id: r.closing_stock for r in closing.collect()} == left


def test_allocation_matches_reference_sql(spark, small_dir):
    from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

    got = rows_of_spark(allocation.allocate_order_stock(spark, small_dir))
    assert same_bag(got, rows_of_duck(duck(small_dir), allocation.WHOLE_ORDER_REPLAY_SQL))
