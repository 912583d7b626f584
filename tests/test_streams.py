"""Streams equal the batch jobs however the ledger is split into micro-batches, across a restart."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from merchflow.plans import dealers, loyalty, orders, stock
from merchflow.streaming import ledgers as S
from tests.helpers import rows_of_spark, same_bag

MASTERS = ("categories", "products", "dealers", "promotions", "customers", "order_headers")


def _in_seq_arrival(table):
    """Status requests whose arrival time follows seq (rewritten for the test), the case in
    which the stream must equal the batch state machine."""
    import pyarrow as pa

    table = table.sort_by([("seq", "ascending")])
    arrival = pa.array([i * 1_000_000 for i in range(table.num_rows)], pa.int64()).cast(pa.timestamp("us"))
    return table.set_column(table.schema.get_field_index("received_at"), "received_at", arrival)


def _split_folder(src: str, ledger: str, order: list[str], parts: int) -> tuple[str, list]:
    """A scratch table folder whose ledger is cut into ``parts`` files in arrival order;
    only the first file is present at first, the rest are returned for later arrival."""
    work = tempfile.mkdtemp(prefix="merchflow-stream-test-")
    for name in MASTERS:
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(work, f"{name}.parquet"))
    rows = pq.read_table(os.path.join(src, f"{ledger}.parquet"))
    if ledger == "status_events":
        rows = _in_seq_arrival(rows)
    rows = rows.sort_by([(c, "ascending") for c in order])
    size = -(-rows.num_rows // parts)
    later = []
    for i in range(parts):
        chunk = rows.slice(i * size, size)
        path = os.path.join(work, f"{ledger}-{i:03d}.parquet")
        if i == 0:
            pq.write_table(chunk, path)
        else:
            later.append((chunk, path))
    return work, later


def _run_in_two_sessions(spark, job, src, ledger, order):
    work, later = _split_folder(src, ledger, order, 4)
    state = tempfile.mkdtemp(prefix="merchflow-stream-state-")
    job(spark, work, workdir=state, max_files=1)              # first file only
    base = os.path.getmtime(os.path.join(work, os.listdir(work)[0]))
    for i, (chunk, path) in enumerate(later, start=1):
        pq.write_table(chunk, path)
        os.utime(path, (base + 10 * i, base + 10 * i))   # files arrive in order
    return job(spark, work, workdir=state, max_files=1)       # restart: picks up the rest


def test_stock_stream_equals_batch(spark, small_dir):
    got = _run_in_two_sessions(spark, S.stream_stock_levels, small_dir, "stock_transactions",
                               ["created_at", "stock_tx_id"])
    want = stock.stock_ledger_replay(spark, small_dir)
    assert {r.product_id: (r.stock, r.sold_count, r.status) for r in got.collect()} == \
        {r.product_id: (r.closing_stock, r.sold_count, r.status) for r in want.collect()}


def test_loyalty_stream_equals_batch(spark, small_dir):
    got = _run_in_two_sessions(spark, S.stream_loyalty, small_dir, "loyalty_transactions",
                               ["created_at", "transaction_id"])
    want = loyalty.loyalty_balances(spark, small_dir)
    assert {r.customer_id: (r.balance, r.segment) for r in got.collect()} == \
        {r.customer_id: (r.closing_balance, r.segment) for r in want.collect()}


def test_debt_stream_equals_batch(spark, small_dir):
    got = _run_in_two_sessions(spark, S.stream_dealer_debt, small_dir, "debt_transactions",
                               ["created_at", "debt_id"])
    want = dealers.dealer_debt_balances(spark, small_dir)
    assert {r.dealer_id: (r.debt_amount, r.total_revenue, r.debt_status) for r in got.collect()} == \
        {r.dealer_id: (r.debt_amount, r.total_revenue, r.debt_status) for r in want.collect()}


def test_delivery_stream_in_seq_order_equals_batch(spark, small_dir):
    got = _run_in_two_sessions(spark, S.stream_delivery_status, small_dir, "status_events", ["seq"])
    changes = orders.delivery_changes(orders.Tables(spark, small_dir).order_headers,
                                      orders.Tables(spark, small_dir).status_events)
    final = orders.final_delivery_status(orders.Tables(spark, small_dir).order_headers, changes)
    assert {r.order_id: r.delivery_status for r in got.collect()} == \
        {r.order_id: r.delivery_status for r in final.collect()}


def test_keys_of_a_group_keep_their_own_state(spark, small_dir, monkeypatch):
    """All customers share three groups, over several micro-batches and a restart."""
    monkeypatch.setattr(S, "GROUPS", 3)
    got = _run_in_two_sessions(spark, S.stream_loyalty, small_dir, "loyalty_transactions",
                               ["created_at", "transaction_id"])
    want = loyalty.loyalty_balances(spark, small_dir)
    assert {r.customer_id: (r.balance, r.segment) for r in got.collect()} == \
        {r.customer_id: (r.closing_balance, r.segment) for r in want.collect()}


def test_audit_stream_has_each_source_row_once(spark, small_dir):
    got = _run_in_two_sessions(spark, S.stream_audit_trail, small_dir, "stock_transactions",
                               ["created_at", "stock_tx_id"])
    rows = got.where("source = 'stock'").collect()
    ids = [r.source_id for r in rows]
    assert len(ids) == len(set(ids))
    want = pd.read_parquet(os.path.join(small_dir, "stock_transactions.parquet"))["stock_tx_id"].nunique()
    assert len(ids) == want


def test_audit_stream_drops_late_repeats_without_state(spark, small_dir):
    """Rows that come again in a last file, months after the others, give no second audit row."""
    work, later = _split_folder(small_dir, "stock_transactions", ["created_at", "stock_tx_id"], 3)
    first = pq.read_table(os.path.join(work, "stock_transactions-000.parquet"))
    pq.write_table(pq.read_table(os.path.join(small_dir, "debt_transactions.parquet")),
                   os.path.join(work, "debt_transactions.parquet"))
    state = tempfile.mkdtemp(prefix="merchflow-stream-state-")
    for chunk, path in [*later, (first, os.path.join(work, "stock_transactions-repeat.parquet"))]:
        S.stream_audit_trail(spark, work, workdir=state)
        pq.write_table(chunk, path)
    got = S.stream_audit_trail(spark, work, workdir=state)
    assert got.count() == got.select("source", "source_id").distinct().count()
    want = sum(pd.read_parquet(os.path.join(small_dir, f"{n}.parquet"))[k].nunique()
               for n, k in (("stock_transactions", "stock_tx_id"), ("debt_transactions", "debt_id")))
    assert got.count() == want and not os.path.exists(f"{state}/checkpoint/state")


@pytest.mark.parametrize("events", [S.stock_level_events, S.loyalty_events, S.debt_events, S.delivery_events])
def test_streams_join_no_static_table(spark, small_dir, events, capsys):
    events(spark, small_dir).explain("extended")
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("name", ["stream_stock_levels", "stream_loyalty"])
def test_stream_queries_run_on_table_folder(spark, small_dir, name):
    assert getattr(S, name)(spark, small_dir).count() > 0


def test_late_delivery_request_is_refused(spark):
    from merchflow.sources.schemas import SCHEMAS

    import datetime as dt

    work = tempfile.mkdtemp(prefix="merchflow-stream-late-")
    orders_row = dict.fromkeys(SCHEMAS["order_headers"].fieldNames())
    orders_row.update(order_id=1, delivery_status="Pending", sales_channel="online")
    spark.createDataFrame([tuple(orders_row[k] for k in SCHEMAS["order_headers"].fieldNames())],
                          SCHEMAS["order_headers"]).write.parquet(os.path.join(work, "order_headers.parquet"))
    t = dt.datetime(2025, 1, 1)
    # Made-up requests: seq 2 arrives first, then seq 1 (late), then a repeat of seq 2.
    ev = [(2, 1, "Processing", 1, t, t), (1, 1, "Cancelled", 1, t, t + dt.timedelta(hours=1)),
          (2, 1, "Processing", 1, t, t + dt.timedelta(hours=2))]
    pq.write_table(spark.createDataFrame(ev, SCHEMAS["status_events"]).toArrow(),
                   os.path.join(work, "status_events.parquet"))
    state = tempfile.mkdtemp(prefix="merchflow-stream-state-")
    got = S.stream_delivery_status(spark, work, workdir=state).collect()
    assert [(r.order_id, r.delivery_status, r.last_seq) for r in got] == [(1, "Processing", 2)]
    assert sorted((r.row_id, r.reason) for r in S.stream_rejects(spark, state).collect()) == \
        [(1, "repeat_or_late"), (2, "repeat_or_late")]


@pytest.mark.parametrize("job,sql", [
    (S.stream_stock_levels, S.STREAM_STOCK_SQL), (S.stream_loyalty, S.STREAM_POINTS_SQL),
    (S.stream_dealer_debt, S.STREAM_DEBT_SQL), (S.stream_delivery_status, S.STREAM_DELIVERY_SQL),
    (S.stream_audit_trail, S.STREAM_AUDIT_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_reference_sql(spark, odd_dir, job, sql):
    from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

    assert same_bag(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))


def test_ledger_in_a_folder_of_part_files(spark, small_dir):
    work = tempfile.mkdtemp(prefix="merchflow-stream-parts-test-")
    for name in ("products", "stock_transactions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    assert same_bag(rows_of_spark(S.stream_stock_levels(spark, work)),
                    rows_of_spark(S.stream_stock_levels(spark, small_dir)))


@pytest.mark.parametrize("events", [S.stock_level_events, S.loyalty_events, S.debt_events, S.delivery_events])
def test_state_function_is_called_by_group(spark, small_dir, events, capsys):
    """One call per key would take hours with millions of keys."""
    events(spark, small_dir).explain("extended")
    assert "_group" in capsys.readouterr().out
