"""Declared schemas of the twelve operational tables and of the registers beside them.

Keys are 64-bit, quantities and points 32-bit, money exact decimals in VND and every
event time a business-local ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()


def _dec(p: int, s: int = 2) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", L), ("category_name", S), ("description", S)),
    "products": _schema(
        ("product_id", L), ("category_id", L), ("product_name", S), ("sku", S),
        ("cost_price", _dec(12)), ("selling_price", _dec(12)), ("stock_quantity", I),
        ("sold_count", I), ("description", S), ("status", S), ("visibility", S),
        ("ingredients", S), ("tags", S), ("created_at", TS), ("updated_at", TS),
    ),
    "dealers": _schema(
        ("dealer_id", L), ("dealer_name", S), ("region", S), ("city", S),
        ("contact_person", S), ("phone_number", S), ("email", S), ("wholesale_tier", S),
        ("payment_terms", S), ("total_revenue", _dec(18)), ("debt_amount", _dec(18)),
        ("credit_limit", _dec(18)), ("debt_status", S), ("partner_status", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "promotions": _schema(
        ("promotion_id", L), ("promotion_name", S), ("discount_rate", _dec(10)),
        ("promo_type", S), ("start_date", D), ("end_date", D), ("status", S),
    ),
    "customers": _schema(
        ("customer_id", L), ("full_name", S), ("email", S), ("phone_number", S),
        ("customer_type", S), ("gender", S), ("date_of_birth", D), ("address", S),
        ("city", S), ("segment", S), ("loyalty_points_balance", I), ("created_at", TS),
    ),
    "order_headers": _schema(
        ("order_id", L), ("customer_id", L), ("dealer_id", L), ("user_id", L),
        ("order_number", S), ("customer_type", S), ("sales_channel", S), ("platform", S),
        ("delivery_status", S), ("payment_status", S), ("payment_method", S),
        ("payment_confirmed", B), ("invoice_number", S), ("invoice_status", S),
        ("shipping_carrier", S), ("tracking_code", S), ("shipping_address", S), ("city", S),
        ("total_amount", _dec(12)), ("shipping_fee", _dec(12)), ("loyalty_discount", _dec(12)),
        ("note", S), ("ordered_at", TS), ("updated_at", TS),
    ),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
        ("unit_price", _dec(12)), ("subtotal", _dec(12)),
    ),
    "status_events": _schema(
        ("seq", L), ("order_id", L), ("delivery_status", S), ("user_id", L),
        ("event_at", TS), ("received_at", TS),
    ),
    "stock_transactions": _schema(
        ("stock_tx_id", L), ("product_id", L), ("user_id", L), ("transaction_type", S),
        ("quantity", I), ("warehouse", S), ("reference_id", S), ("note", S), ("created_at", TS),
    ),
    "loyalty_transactions": _schema(
        ("transaction_id", L), ("customer_id", L), ("order_id", L), ("action_type", S),
        ("points_amount", I), ("description", S), ("created_at", TS),
    ),
    "debt_transactions": _schema(
        ("debt_id", L), ("dealer_id", L), ("user_id", L), ("transaction_type", S),
        ("amount", _dec(18)), ("status", S), ("note", S), ("created_at", TS),
    ),
    "return_requests": _schema(
        ("return_id", L), ("order_id", L), ("sales_channel", S), ("return_type", S),
        ("reason", S), ("status", S), ("refund_amount", _dec(15)), ("requested_at", TS),
        ("approved_at", TS), ("completed_at", TS), ("note", S), ("created_at", TS),
        ("updated_at", TS),
    ),
}

# Tables whose rows may repeat exactly; the key column identifies a copy.
REPEATABLE_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "status_events": "seq",
    "stock_transactions": "stock_tx_id",
    "loyalty_transactions": "transaction_id",
    "debt_transactions": "debt_id",
    "staff_events": "event_id",
}

# Master tables are replaced whole on load; the rest are appended, partitioned by month.
MASTER_TABLES = ("categories", "products", "dealers", "promotions", "customers")
FACT_MONTH_COLUMN: dict[str, str] = {
    "order_headers": "ordered_at",
    "order_items": "ordered_at",
    "status_events": "event_at",
    "stock_transactions": "created_at",
    "loyalty_transactions": "created_at",
    "debt_transactions": "created_at",
    "return_requests": "requested_at",
}

TABLE_NAMES = tuple(SCHEMAS)

# Registers and request feeds that their own jobs read; the table store doesn't hold them.
REGISTER_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("entry_id", L), ("snapshot_on", D), ("user_id", L), ("full_name", S), ("email", S), ("role", S),
        ("status", S), ("office", S), ("last_login_at", TS), ("created_at", TS),
    ),
    "raw_materials": _schema(
        ("material_id", L), ("material_name", S), ("origin", S), ("supplier_name", S), ("quantity", _dec(12, 3)),
        ("unit", S), ("status", S), ("import_date", D), ("expiry_date", D), ("created_at", TS), ("updated_at", TS),
    ),
    "staff_events": _schema(
        ("event_id", L), ("user_id", L), ("event", S), ("return_id", L), ("return_status", S), ("event_at", TS),
    ),
    "order_edit_requests": _schema(
        ("seq", L), ("action", S), ("order_id", L), ("user_id", L), ("role", S), ("requested_at", TS),
        ("customer_id", L), ("shipping_address", S), ("city", S), ("tracking_code", S), ("shipping_carrier", S),
        ("note", S),
        ("items", T.ArrayType(_schema(("product_id", L), ("quantity", I), ("unit_price", _dec(12))))),
    ),
}
