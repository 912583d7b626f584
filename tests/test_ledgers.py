"""Ledger jobs on the test tables against sequential replays written with pandas."""

from __future__ import annotations

import os

import pandas as pd

from merchflow.plans import dealers, loyalty, orders, stock

RECEIPTS = {"Stock In", "Production", "Returns", "Transfer"}


def _replay_stock(folder):
    mv = pd.read_parquet(os.path.join(folder, "stock_transactions.parquet")).drop_duplicates("stock_tx_id")
    pr = pd.read_parquet(os.path.join(folder, "products.parquet"))
    level = dict(zip(pr.product_id, pr.stock_quantity))
    out = {}
    for r in mv.sort_values(["created_at", "stock_tx_id"]).itertuples():
        if r.product_id not in level:
            out[r.stock_tx_id] = ("rejected", None, None)
            continue
        b = level[r.product_id]
        if r.quantity <= 0 or r.transaction_type not in RECEIPTS | {"Stock Out", "Adjustment"}:
            out[r.stock_tx_id] = ("rejected", b, b)
        elif r.transaction_type == "Adjustment":
            out[r.stock_tx_id] = ("skipped", b, b)
        elif r.transaction_type == "Stock Out":
            ok = r.quantity <= b
            level[r.product_id] = b - r.quantity if ok else b
            out[r.stock_tx_id] = ("accepted" if ok else "refused", b, level[r.product_id])
        else:
            level[r.product_id] = b + r.quantity
            out[r.stock_tx_id] = ("accepted", b, level[r.product_id])
    return out, level


def test_stock_levels_match_replay(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        want, level = _replay_stock(folder)
        got = stock.stock_movement_levels(spark, folder).toPandas()
        got = {r.stock_tx_id: (r.outcome, None if pd.isna(r.stock_before) else int(r.stock_before),
                               None if pd.isna(r.stock_after) else int(r.stock_after)) for r in got.itertuples()}
        assert got == want
        closing = {r.product_id: r.closing_stock for r in stock.stock_ledger_replay(spark, folder).collect()}
        assert closing == level


def _replay_points(folder):
    cu = pd.read_parquet(os.path.join(folder, "customers.parquet")).drop_duplicates("customer_id")
    lt = pd.read_parquet(os.path.join(folder, "loyalty_transactions.parquet")).drop_duplicates("transaction_id")
    bal = dict(zip(cu.customer_id, cu.loyalty_points_balance))
    seg = dict(zip(cu.customer_id, cu.segment))
    for r in lt.sort_values(["created_at", "transaction_id"]).itertuples():
        if r.customer_id not in bal:
            continue
        if r.action_type == "earn" and r.points_amount > 0:
            bal[r.customer_id] += r.points_amount
            b = bal[r.customer_id]
            seg[r.customer_id] = "VIP" if b >= 10000 else "Loyal" if b >= 3000 else seg[r.customer_id]
        elif r.action_type == "redeem" and r.points_amount < 0 and -r.points_amount <= bal[r.customer_id]:
            bal[r.customer_id] += r.points_amount
    return bal, seg


def test_loyalty_balances_match_replay(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        bal, seg = _replay_points(folder)
        got = loyalty.loyalty_balances(spark, folder).collect()
        assert {r.customer_id: (r.closing_balance, r.segment) for r in got} == \
            {k: (bal[k], seg[k]) for k in bal}


def test_debt_postings_match_replay(spark, mid_dir, odd_dir):
    types = {"Invoice", "Payment Received", "Credit Approved", "Adjustment", "Refund"}
    for folder in (mid_dir, odd_dir):
        de = pd.read_parquet(os.path.join(folder, "dealers.parquet"))
        dt = pd.read_parquet(os.path.join(folder, "debt_transactions.parquet")).drop_duplicates("debt_id")
        debt = {k: int(round(v * 100)) for k, v in zip(de.dealer_id, de.debt_amount)}
        want = {}
        for r in dt.sort_values(["created_at", "debt_id"]).itertuples():
            cents = int(round(r.amount * 100))
            if r.transaction_type not in types:
                want[r.debt_id] = (False, "bad_type")
            elif cents <= 0:
                want[r.debt_id] = (False, "bad_amount")
            elif r.dealer_id not in debt:
                want[r.debt_id] = (False, "unknown_dealer")
            elif r.transaction_type == "Payment Received" and cents > debt[r.dealer_id]:
                want[r.debt_id] = (False, "over_payment")
            else:
                if r.transaction_type == "Payment Received":
                    debt[r.dealer_id] -= cents
                elif r.transaction_type != "Credit Approved":
                    debt[r.dealer_id] += cents
                want[r.debt_id] = (True, None)
        got = dealers.post_debt_transactions(spark, folder).collect()
        assert {r.debt_id: (r.accepted, r.reason) for r in got} == want
        closing = {r.dealer_id: int(r.debt_amount * 100) for r in dealers.dealer_debt_balances(spark, folder).collect()}
        assert closing == debt


def test_delivery_transitions_match_replay(spark, mid_dir):
    from merchflow.operators.ordered_fold import _fsm_step

    oh = pd.read_parquet(os.path.join(mid_dir, "order_headers.parquet"))
    ev = pd.read_parquet(os.path.join(mid_dir, "status_events.parquet")).drop_duplicates("seq")
    state = dict(zip(oh.order_id, oh.delivery_status))
    store = dict(zip(oh.order_id, oh.sales_channel == "in_store"))
    want = {}
    for r in ev.sort_values("seq").itertuples():
        if r.order_id not in state:
            want[r.seq] = (None, False, None)
            continue
        nxt = _fsm_step(state[r.order_id], r.delivery_status, store[r.order_id])
        want[r.seq] = (state[r.order_id], nxt is not None, nxt or state[r.order_id])
        state[r.order_id] = nxt or state[r.order_id]
    got = orders.apply_delivery_transitions(spark, mid_dir).collect()
    assert {r.seq: (r.old_status, r.accepted, r.new_status) for r in got} == want
