"""Listings against independent DuckDB SQL over the same tables, on clean and odd tables."""

from __future__ import annotations

import pytest

from merchflow.plans import listings as L
from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

CASES = [
    (L.orders_list, L.ORDER_LISTING_SQL), (L.order_detail, L.ORDER_DETAIL_SQL),
    (L.order_lines, L.LINES_WITH_PRICES_SQL), (L.customers_list, L.CUSTOMER_LISTING_SQL),
    (L.customer_search, L.CUSTOMER_SEARCH_SQL), (L.customer_orders, L.CUSTOMER_ORDER_HISTORY_SQL),
    (L.loyalty_history, L.POINTS_HISTORY_SQL), (L.products_list, L.PRODUCT_LISTING_SQL),
    (L.dealers_list, L.DEALER_LISTING_SQL), (L.dealer_orders, L.DEALER_ORDER_HISTORY_SQL),
    (L.debt_history, L.DEBT_LEDGER_HISTORY_SQL), (L.stock_movements, L.MOVEMENT_LISTING_SQL),
    (L.promotions_list, L.PROMOTION_LISTING_SQL), (L.promotions_active, L.ACTIVE_PROMOTIONS_SQL),
    (L.returns_list, L.RETURN_LISTING_SQL), (L.return_detail, L.RETURN_DETAIL_SQL),
    (L.categories_list, L.CATEGORY_LISTING_SQL), (L.lookup_by_keys, L.PRODUCT_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listing_matches_reference_sql(spark, odd_dir, job, sql):
    assert same_bag(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))


def test_filters_and_search(spark, mid_dir):
    got = L.orders_list(spark, mid_dir, sales_channel="in_store", search="  NGUYEN ").collect()
    assert got and all(r.customer_name is not None for r in got)
    assert sorted(r.position for r in got) == list(range(1, len(got) + 1))
    assert all(r.page == (r.position + 19) // 20 for r in got)
    big = L.customers_list(spark, mid_dir, limit=1000).agg({"page": "max"}).first()[0]
    assert big == -(-L.customers_list(spark, mid_dir).count() // 100)
