"""Reports against independent DuckDB SQL over the same tables, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from merchflow.plans import reports
from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

CASES = [
    (reports.dashboard_kpis, reports.DASHBOARD_SQL),
    (reports.revenue_monthly, reports.MONTHLY_LIVE_REVENUE_SQL),
    (reports.revenue_by_channel, reports.CHANNEL_REVENUE_SQL),
    (reports.revenue_by_product, reports.PRODUCT_REVENUE_SQL),
    (reports.customer_segments, reports.SEGMENT_MIX_SQL),
    (reports.customer_rfm, reports.CUSTOMER_RFM_SQL),
    (reports.top_customers, reports.TOP_SPENDERS_SQL),
    (reports.low_stock_summary, reports.STOCK_SUMMARY_SQL),
    (reports.inventory_alerts, reports.STOCK_ALERTS_SQL),
    (reports.customer_stats, reports.CUSTOMER_ORDER_STATS_SQL),
    (reports.order_return_status, reports.RETURN_LABELS_SQL),
    (reports.distinct_delivery_statuses, reports.DELIVERY_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert same_bag(got, want)


def test_half_up_means_are_exact(spark):
    from pyspark.sql import functions as F

    from merchflow.functions.numeric import half_up_ratio

    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3),
                                (Decimal("0.05"), 10)], "s decimal(22,2), n long")
    out = df.select(half_up_ratio(F.col("s"), F.col("n"), 2, "decimal(16,2)").alias("m")).collect()
    assert [r.m for r in out] == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.01")]


def test_dashboard_on_empty_tables(spark):
    from merchflow.sources.schemas import SCHEMAS

    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("order_headers", "customers", "products", "dealers")}
    row = reports.dashboard(empty["order_headers"], empty["customers"], empty["products"], empty["dealers"]).collect()[0]
    assert row.revenue_today == 0 and row.orders_today == 0 and row.total_customers == 0
    assert row.new_customers_today is None and row.overdue_dealers is None


def test_monthly_cut_keeps_the_cut_month(spark):
    from merchflow.sources.schemas import SCHEMAS

    base = dict.fromkeys(SCHEMAS["order_headers"].fieldNames())
    rows = []
    for i, (ts, status) in enumerate([(dt.datetime(2024, 12, 31, 23, 59, 58), "Delivered"),
                                      (dt.datetime(2024, 12, 31, 23, 59, 59), "Delivered"),
                                      (dt.datetime(2025, 6, 1), "Cancelled"),
                                      (dt.datetime(2025, 6, 1), "Returned"),
                                      (dt.datetime(2025, 6, 2), "Pending")]):
        r = dict(base, order_id=i, ordered_at=ts, delivery_status=status, total_amount=Decimal("10.00"),
                 shipping_fee=Decimal("1.00"))
        rows.append(tuple(r[k] for k in SCHEMAS["order_headers"].fieldNames()))
    df = spark.createDataFrame(rows, SCHEMAS["order_headers"])
    got = {r.month: (r.orders, r.revenue) for r in reports.monthly_revenue(df).collect()}
    assert got == {"2024-12": (1, Decimal("10.00")), "2025-06": (1, Decimal("10.00"))}
