"""Plan checks: filters and column pruning reach the scan, reports stay in the JVM, and no
fact table is funnelled through a window without a partition key."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from merchflow.plans import listings, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [reports.dashboard_kpis, reports.revenue_monthly, reports.revenue_by_channel, reports.revenue_by_product,
           reports.customer_segments, reports.customer_rfm, reports.top_customers, reports.low_stock_summary,
           reports.inventory_alerts, reports.customer_stats, reports.order_return_status,
           reports.distinct_delivery_statuses]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_use_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_date_range_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(reports.revenue_by_channel(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("GreaterThanOrEqual(ordered_at" in p and "LessThan(ordered_at" in p for p in pushed)
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schemas and all("note" not in s and "shipping_address" not in s for s in schemas)


def test_month_cut_is_pushed(spark, small_dir):
    plan = _plan(reports.revenue_monthly(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ordered_at", plan)


def test_listing_has_no_unpartitioned_window_over_facts(spark, small_dir):
    plan = _plan(listings.orders_list(spark, small_dir))
    # The only windows allowed are over the per-partition offset table.
    for match in re.finditer(r"windowspecdefinition\(([^)]*)\)", plan):
        assert "_pid" in match.group(1)
    assert "rangepartitioning" not in plan.lower() or "REPARTITION_BY_NUM" in plan
