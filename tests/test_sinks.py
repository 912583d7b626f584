"""Table-store load: masters replaced, facts appended by month, reruns never double rows;
JSON export keeps nested values and nulls."""

from __future__ import annotations

import json
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from merchflow.plans import loyalty, nightly, orders
from merchflow.sources import sinks
from merchflow.sources.tables import Tables


def _rows(path):
    return pq.ParquetDataset(path).read().num_rows


def test_each_night_leaves_its_audit_row(spark, mid_dir):
    target = tempfile.mkdtemp(prefix="merchflow-close-test-")
    for night in ("2025-12-30 23:59:59", "2025-12-31 23:59:59", "2025-12-31 23:59:59"):
        closed = orders.close_business_day(spark, mid_dir, as_of=night, target=target).count()
    assert closed > 0 and _rows(f"{target}/audit_logs") == 2
    assert _rows(f"{target}/loyalty_earns") == _rows(f"{target}/delivery_audit") == 2 * closed


def test_closing_closed_orders_changes_nothing(spark, mid_dir):
    orders_table = Tables(spark, mid_dir).order_headers
    target = tempfile.mkdtemp(prefix="merchflow-close-test-")
    closed = orders.run_day_close(orders_table, target).count()
    again = spark.read.parquet(f"{target}/orders")
    assert closed > 0 and orders.run_day_close(again, f"{target}/next").count() == 0
    assert _rows(f"{target}/audit_logs") == 1 and _rows(f"{target}/loyalty_earns") == closed
    # The same folder, night and orders: nothing to close, and what the first run wrote stays.
    copy = sinks.written(again, f"{target}/copy")
    assert orders.run_day_close(copy, target).count() == orders.close_day_with_points(copy, target).count() == 0
    assert _rows(f"{target}/audit_logs") == 1 and _rows(f"{target}/loyalty_earns") == closed


def test_repeated_nightly_run_adds_nothing(spark, small_dir):
    target = tempfile.mkdtemp(prefix="merchflow-nightly-test-")
    sizes = []
    for _ in range(2):
        figures = nightly.nightly_roll_forward(spark, small_dir, target=target).first()
        sizes.append({name: _rows(f"{target}/{name}") for name in (
            "order_headers", "products", "dealers", "loyalty_transactions", "audit_logs")})
    assert sizes[0] == sizes[1] and sizes[0]["loyalty_transactions"] == figures.new_deliveries > 0
    stored = Tables(spark, small_dir)
    for name in ("order_headers", "products", "dealers"):
        closing = spark.read.parquet(f"{target}/{name}")
        assert closing.dtypes == getattr(stored, name).dtypes and closing.count() == getattr(stored, name).count()


def test_second_backfill_finds_nothing(spark, small_dir):
    target = tempfile.mkdtemp(prefix="merchflow-backfill-test-")
    assert loyalty.backfill_loyalty(spark, small_dir, target).count() > 0
    ledger = spark.read.parquet(f"{target}/loyalty_transactions")
    assert loyalty.missing_earns(Tables(spark, small_dir).order_headers, ledger).count() == 0
    assert ledger.count() == ledger.select("transaction_id").distinct().count()


def test_json_documents_keep_nulls_and_nesting(spark):
    df = spark.createDataFrame([(1, None, [(2, "x")])], "id long, note string, items array<struct<k:long,v:string>>")
    doc = json.loads(sinks.json_documents(df).first().document)
    assert doc == {"id": 1, "note": None, "items": [{"k": 2, "v": "x"}]}


def test_jobs_at_once_all_end_before_a_failure_is_raised(spark, tmp_path):
    def fails():
        raise ValueError("no such order")

    assert sinks.all_at_once(spark, lambda: spark.range(3).count(), lambda: spark.range(5).count()) == [3, 5]
    with pytest.raises(ValueError, match="no such order"):
        sinks.all_at_once(spark, fails, lambda: spark.range(7).write.parquet(f"{tmp_path}/rows"))
    assert _rows(f"{tmp_path}/rows") == 7
