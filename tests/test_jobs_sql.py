"""Quality, order, stock, dealer, returns, audit and master-data jobs against independent
DuckDB SQL, on the odd tables (nulls, repeated rows, repeated keys) and at sf0.01."""

from __future__ import annotations

import pytest

from merchflow.plans import (audit, dealers, listings, loyalty, masterdata, nightly, order_requests, orders, placement,
                             quality, returns, staff, stock)
from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

CASES = [
    (quality.check_order_constraints, quality.ORDER_CONSTRAINT_VIOLATIONS_SQL),
    (quality.check_foreign_keys, quality.BROKEN_REFERENCES_SQL),
    (quality.check_unique, quality.DUPLICATE_KEYS_SQL),
    (masterdata.customer_master, masterdata.FIRST_PER_EMAIL_SQL),
    (orders.order_totals, orders.RECOMPUTED_TOTALS_SQL),
    (orders.derive_payments, orders.PAYMENT_TERMS_SQL),
    (orders.price_order_lines, orders.PRICED_LINES_SQL),
    (orders.apply_promotions, orders.PROMOTION_QUOTES_SQL),
    (orders.resolve_dealer_buyers, orders.DEALER_BUYERS_SQL),
    (orders.close_business_day, orders.DAY_CLOSE_SQL),
    (orders.close_day_loyalty, orders.CLOSE_POINTS_SQL),
    (orders.assign_order_numbers, orders.ORDER_NUMBERS_SQL),
    (stock.receive_stock, stock.RECEIPTS_SQL),
    (stock.restore_stock, stock.RESTORED_LEVELS_SQL),
    (stock.restock_returns, stock.RETURN_RECEIPTS_SQL),
    (dealers.dealer_order_postings, dealers.ORDER_POSTINGS_SQL),
    (returns.request_returns, returns.REQUEST_CHECKS_SQL),
    (returns.approve_returns, returns.REFUND_APPROVALS_SQL),
    (audit.audit_stock_movements, audit.STOCK_MOVEMENT_AUDIT_SQL),
    (audit.audit_debt_transactions, audit.DEBT_POSTING_AUDIT_SQL),
    (loyalty.backfill_loyalty, loyalty.MISSING_EARNS_SQL),
    (stock.stock_movement_levels, stock.MOVEMENT_LEVELS_SQL),
    (stock.stock_ledger_replay, stock.CLOSING_STOCK_SQL),
    (stock.low_stock_crossings, stock.CROSSINGS_SQL),
    (dealers.post_debt_transactions, dealers.POSTING_DECISIONS_SQL),
    (dealers.dealer_debt_balances, dealers.CLOSING_DEBT_SQL),
    (loyalty.redeem_points, loyalty.REDEMPTIONS_SQL),
    (loyalty.loyalty_balances, loyalty.POINTS_BALANCES_SQL),
    (orders.apply_delivery_transitions, orders.DELIVERY_DECISIONS_SQL),
    (orders.accrue_loyalty, orders.POINT_ACCRUALS_SQL),
    (orders.audit_delivery_changes, orders.DELIVERY_AUDIT_SQL),
    (order_requests.cancel_orders, order_requests.STALE_CANCELLATIONS_SQL),
    (placement.resolve_retail_buyers, placement.RETAIL_BUYERS_SQL),
    (orders.validate_order_requests, orders.REQUEST_CHECKS_SQL),
    (audit.audit_payment_changes, audit.PAYMENT_CHANGE_AUDIT_SQL),
    (stock.adjust_stock, stock.COUNT_ADJUSTMENTS_SQL),
    (staff.users_list, staff.STAFF_LISTING_SQL),
    (loyalty.loyalty_after_deliveries, loyalty.BALANCES_AFTER_DELIVERIES_SQL),
    (quality.load_tables, quality.TABLE_PROFILE_SQL),
    (masterdata.soft_delete, masterdata.SOFT_DELETES_SQL),
    (masterdata.set_status, masterdata.STATUS_SYNC_SQL),
    (placement.resolve_guest_buyers, placement.GUEST_BUYERS_SQL),
    (quality.check_constraints, quality.CONSTRAINT_VIOLATIONS_SQL),
    (returns.advance_returns, returns.RETURN_PROGRESS_SQL),
    (audit.audit_return_events, audit.RETURN_EVENT_AUDIT_SQL),
    (masterdata.patch_categories, masterdata.CATEGORY_TIDY_SQL),
    (masterdata.insert_rows, masterdata.INSERTS_SQL),
    (staff.audit_sessions, staff.SESSION_AUDIT_SQL),
    (listings.raw_materials_list, listings.MATERIAL_LISTING_SQL),
    (listings.listing_totals, listings.LISTING_TOTALS_SQL),
    (stock.reconcile_order_stock, stock.ORDER_STOCK_DIFFERENCES_SQL),
    (masterdata.lookup_master_data, masterdata.MASTER_LOOKUP_SQL),
    (masterdata.load_unique_rows, masterdata.UNIQUE_LOAD_SQL),
    (nightly.nightly_roll_forward, nightly.NIGHTLY_FIGURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, odd_dir, job, sql):
    assert same_bag(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))
