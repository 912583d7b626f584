"""Analyses, open items, month ends and stored daily sales: reference SQL, and laws on small tables
(names, emails and phones are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from merchflow.plans import analysis, dealers, staff, stock
from merchflow.sources.tables import Tables
from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

CASES = [
    (analysis.monthly_profit, analysis.PROFIT_SQL), (analysis.customer_retention, analysis.RETENTION_SQL),
    (analysis.bought_together, analysis.PAIRS_SQL), (analysis.trace_materials, analysis.RECALL_COUNTS_SQL),
    (analysis.person_profiles, analysis.PROFILES_SQL), (staff.lookup_staff_and_materials, staff.STAFF_AND_MATERIALS_SQL),
    (stock.month_end_stock, stock.MONTH_END_SQL), (dealers.dealer_open_invoices, dealers.OPEN_CHARGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, odd_dir, job, sql):
    assert same_bag(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))


def test_forecast_beats_the_month_before_and_rests_on_the_past(spark, mid_dir):
    t = Tables(spark, mid_dir)
    rows = analysis.forecast_demand(spark, mid_dir).toPandas()
    assert len(rows) == 13 * t.products.count() and rows.forecast.notna().all() and (rows.forecast >= 0).all()
    sold = duck(mid_dir).execute(f"""
        SELECT product_id, strftime(ordered_at, '%Y-%m') AS month, sum(quantity)::DOUBLE AS units FROM order_items
        JOIN order_headers USING (order_id) WHERE {analysis._LIVE} GROUP BY ALL""").df()
    units = rows.merge(sold, "left", ["product_id", "month"]).pivot(index="product_id", columns="month", values="units").fillna(0)
    # The month before the first forecast, for the plain forecast by the month before.
    units.insert(0, "2024-12", sold[sold.month == "2024-12"].set_index("product_id").units.reindex(units.index).fillna(0))
    expected = rows.pivot(index="product_id", columns="month", values="forecast")
    past = [f"2025-{m:02d}" for m in range(1, 13)]
    plain = sum((units[m] - units[b]).abs().sum() for b, m in zip(["2024-12", *past], past))
    assert sum((units[m] - expected[m]).abs().sum() for m in past) <= 0.9 * plain
    # Later orders don't change a forecast.
    early = t.order_headers.where("ordered_at < '2025-06-01'")
    again = analysis.expected_units(early, t.order_items, t.products, "2026-01").where("month <= '2025-06'").toPandas()
    assert again.merge(rows, on=["product_id", "month", "forecast"]).shape[0] == len(again) > 0


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, some in os.walk(folder) for f in some if "month=" in d}
