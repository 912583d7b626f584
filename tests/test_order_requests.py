"""Order edits and cancellations carried out together, against a plain replay one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from merchflow.plans.order_requests import line_movements, of_requested_orders, process_order_requests, settle
from merchflow.sources.tables import Tables

OPEN = ("Pending", "Confirmed", "Processing")


def _replay(t: Tables):
    """Carry out every request in turn; returns accepted seqs, stock, debts and the orders' lines."""
    orders = {r.order_id: r.asDict() for r in t.order_headers.collect()}
    products = {r.product_id: r for r in t.products.collect()}
    stock = {k: r.stock_quantity for k, r in products.items()}
    dealers = {r.dealer_id: [r.debt_amount, r.total_revenue] for r in t.dealers.collect()}
    customers = {r.customer_id for r in t.customers.select("customer_id").collect()}
    lines = defaultdict(lambda: defaultdict(int))
    for r in t.order_items.collect():
        lines[r.order_id][r.product_id] += r.quantity
    accepted = set()
    for r in sorted(t.order_edit_requests.collect(), key=lambda r: r.seq):
        o = orders.get(r.order_id)
        if o is None or r.role not in ("sales", "admin", "manager"):
            continue
        status = o["delivery_status"]
        if r.action == "cancel":
            if status not in OPEN:
                continue
            want, total = {}, Decimal(0)
        else:
            allowed = (("customer_id", "shipping_address", "city", "note", "items") if status in OPEN else
                       ("tracking_code", "shipping_carrier", "note") if status == "Shipping" else
                       ("note",) if status == "Delivered" else ())
            given = [f for f in allowed if r[f] is not None]
            old = (r.requested_at - o["ordered_at"]).total_seconds() // 86400 > 30
            if not given or (old and r.role == "sales") or ("customer_id" in given and r.customer_id not in customers):
                continue
            if "items" not in given:
                accepted.add(r.seq)
                continue
            if not r["items"] or any(i.product_id not in products or products[i.product_id].status == "Discontinued"
                                     or i.quantity <= 0 for i in r["items"]):
                continue
            want, total = defaultdict(int), o["shipping_fee"] - o["loyalty_discount"]
            for i in r["items"]:
                want[i.product_id] += i.quantity
                total += i.quantity * (i.unit_price or products[i.product_id].selling_price)
            if total < 0:
                continue
        has, change = lines[r.order_id], total - o["total_amount"]
        dealer = dealers.get(o["dealer_id"]) if o["customer_type"] == "dealer" else None
        if any(n > stock[p] + has.get(p, 0) for p, n in want.items()) or (dealer and min(dealer) + change < 0):
            continue
        for p, n in has.items():
            if p in stock:
                stock[p] += n
        for p, n in want.items():
            stock[p] -= n
        if dealer:
            dealer[0], dealer[1] = dealer[0] + change, dealer[1] + change
        lines[r.order_id] = want
        if r.action == "edit":
            o["total_amount"] = total
        else:
            o["delivery_status"] = "Cancelled"
            if status == "Pending":
                del orders[r.order_id]
        accepted.add(r.seq)
    return accepted, stock, dealers, lines, orders


def test_requests_match_a_replay_one_by_one(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    accepted, stock, dealers, lines, orders = _replay(t)
    decided = process_order_requests(spark, mid_dir, str(tmp_path)).collect()
    assert len(decided) == t.order_edit_requests.count()
    assert {r.seq for r in decided if r.accepted} == accepted
    assert any(r.reason == "insufficient_stock_or_debt" for r in decided)

    def read(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert {r.product_id: r.stock_quantity for r in read("products").collect()} == stock
    assert {r.dealer_id: [r.debt_amount, r.total_revenue] for r in read("dealers").collect()} == dealers
    left = defaultdict(lambda: defaultdict(int))
    for r in read("order_items").collect():
        left[r.order_id][r.product_id] += r.quantity
    assert {k: dict(v) for k, v in left.items()} == {k: dict(v) for k, v in lines.items() if v}
    assert {r.order_id: (r.delivery_status, r.total_amount) for r in read("order_headers").collect()} == {
        k: (o["delivery_status"], o["total_amount"]) for k, o in orders.items()}
    assert {r.seq for r in read("audit_logs").collect()} == accepted
    # The ledger explains every change of stock.
    moved = defaultdict(int)
    for r in read("stock_transactions").collect():
        moved[r.product_id] += r.quantity if r.transaction_type == "Stock In" else -r.quantity
        assert r.seq in accepted and r.quantity > 0
    opening = {r.product_id: r.stock_quantity for r in t.products.collect()}
    assert {p: n for p, n in moved.items() if n} == {p: stock[p] - opening[p] for p in stock if stock[p] != opening[p]}


def test_lines_removed_and_added_move_stock(spark):
    """Order 1 has 3 units, gets 5, then 2, and is cancelled; order 2 only changes its note."""
    at = dt.datetime(2025, 5, 1)
    done = spark.createDataFrame(
        [(10, 1, False, True), (11, 1, False, True), (12, 1, True, False), (13, 2, False, False)],
        "seq long, order_id long, cancels boolean, replaces boolean").withColumns({
            "order_number": F.concat(F.lit("ORD-"), "order_id"), "user_id": F.lit(None).cast("long"), "requested_at": F.lit(at)})
    lines = spark.createDataFrame([(10, 7, 5), (11, 7, 1), (11, 8, 1)], "seq long, product_id long, quantity int")
    items = spark.createDataFrame([(1, 7, 3), (2, 7, 9)], "order_id long, product_id long, quantity int")
    got = sorted((r.seq, r.transaction_type, r.product_id, r.quantity) for r in line_movements(done, lines, items).collect())
    assert got == [(10, "Stock In", 7, 3), (10, "Stock Out", 7, 5), (11, "Stock In", 7, 5), (11, "Stock Out", 7, 1),
                   (11, "Stock Out", 8, 1), (12, "Stock In", 7, 1), (12, "Stock In", 8, 1)]


def test_competing_requests_are_settled_in_order(spark):
    """Order 1 gives back 5 of 10 units by its request 2, which request 3 needs and request 1 came too early for."""
    events = spark.createDataFrame([(1, 7, False), (2, 1, False), (3, 8, False), (4, 9, True), (5, 9, False)],
                                   "seq long, order_id long, cancels boolean")
    held = spark.createDataFrame([(1, 4, 10), (9, 4, 1)], "order_id long, key long, amount long")
    wanted = spark.createDataFrame([(1, 7, 4, 5), (2, 1, 4, 5), (3, 8, 4, 5), (5, 9, 4, 1)],
                                   "seq long, order_id long, key long, amount long")
    free = spark.createDataFrame([(4, 0)], "key long, amount long")
    got = {r.seq: r.accepted for r in settle(events, held, wanted, free).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: False}


def test_only_requested_orders_take_part(spark, mid_dir):
    """Deciding requests reads no other orders or lines; an unknown order among the requests adds none."""
    t = Tables(spark, mid_dir)
    some = t.order_headers.select("order_id").orderBy("order_id").limit(3).union(spark.range(-1, 0))
    named, few = of_requested_orders(t, some.union(some))
    wanted = {r.order_id for r in some.collect()}
    assert sorted(r.order_id for r in named.collect()) == sorted(wanted)
    assert {r.order_id for r in few.order_headers.collect()} == wanted - {-1}
    kept = {r.order_item_id for r in few.order_items.collect()}
    assert kept == {r.order_item_id for r in t.order_items.collect() if r.order_id in wanted}
