"""Data-quality checks: declared constraints, key uniqueness, references, table loading.

Each check is a single scan that returns the violations as rows; nothing is repaired.
A rule whose test evaluates to null passes, as a SQL CHECK does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.text import fold_key
from merchflow.operators.single_rows import side_by_side
from merchflow.sources.schemas import REPEATABLE_KEYS, SCHEMAS, TABLE_NAMES
from merchflow.sources.sinks import default_target, written
from merchflow.sources.tables import Tables, read_table

# Closed domains of the order tables.
ORDER_DOMAINS = {
    "customer_type": ("retail", "dealer", "guest", "marketplace"),
    "sales_channel": ("in_store", "online", "marketplace", "dealer"),
    "platform": ("website", "shopee", "tiktok", "lazada", "physical_store", "dealer_portal"),
    "delivery_status": ("Pending", "Confirmed", "Processing", "Shipping", "Delivered", "Cancelled"),
    "payment_status": ("Paid", "Unpaid", "Pending", "Credit", "Handled_by_Platform", "Refunded"),
    "payment_method": ("Cash", "Card", "COD", "Bank Transfer", "Momo", "VNPay", "Invoice", "Credit Terms",
                       "Handled_by_Platform"),
    "invoice_status": ("Not Generated", "Generated", "Issued", "Paid", "Void"),
}


def _domain(col: str, values) -> Column:
    return ~F.col(col).isin(*values)


def _too_long(col: str, n: int) -> Column:
    return F.length(col) > n


def _negative(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c) < 0)
    return cond


def _lengths(**limits: int) -> list[tuple[str, Column]]:
    return [(f"{c}_length", _too_long(c, n)) for c, n in limits.items()]


def _not_null(*cols: str) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNull()) for c in cols]


def order_header_rules() -> list[tuple[str, Column]]:
    rules = [(f"{c}_domain", _domain(c, v)) for c, v in ORDER_DOMAINS.items()]
    rules.append(("order_number_length", _too_long("order_number", 30)))
    rules.append(("money_range", _negative("total_amount", "shipping_fee", "loyalty_discount")))
    return rules


def order_item_rules() -> list[tuple[str, Column]]:
    return [("quantity_range", F.col("quantity") <= 0), ("unit_price_range", F.col("unit_price") <= 0),
            ("subtotal_range", F.col("subtotal") <= 0)]


def all_rules() -> dict[str, list[tuple[str, Column]]]:
    """Every declared rule of every table: NOT NULL, lengths, domains, ranges, cross-column checks."""
    return {
        "categories": _not_null("category_name") + [("category_name_length", _too_long("category_name", 100))],
        "products": _not_null("category_id", "product_name", "sku", "cost_price", "selling_price", "stock_quantity",
                              "sold_count", "status", "visibility", "created_at", "updated_at") + [
            ("product_name_length", _too_long("product_name", 150)),
            ("sku_length", _too_long("sku", 50)),
            ("cost_price_range", F.col("cost_price") < 0),
            ("selling_price_range", F.col("selling_price") <= 0),
            ("stock_quantity_range", F.col("stock_quantity") < 0),
            ("sold_count_range", F.col("sold_count") < 0),
            ("status_domain", _domain("status", ("Available", "Out of Stock", "Discontinued"))),
            ("visibility_domain", _domain("visibility", ("Visible", "Hidden"))),
        ],
        "dealers": _not_null("dealer_name", "wholesale_tier", "payment_terms", "total_revenue", "debt_amount",
                             "credit_limit", "debt_status", "partner_status", "created_at", "updated_at")
        + _lengths(dealer_name=150, region=100, city=100, contact_person=100, phone_number=20, email=100,
                   wholesale_tier=30, payment_terms=50) + [
            ("money_range", _negative("total_revenue", "debt_amount", "credit_limit")),
            ("debt_status_domain", _domain("debt_status", ("Stable", "Warning", "Overdue"))),
            ("partner_status_domain", _domain("partner_status", ("Active", "Inactive", "Suspended"))),
        ],
        "promotions": _not_null("promotion_name", "discount_rate", "promo_type", "start_date", "end_date", "status") + [
            ("promotion_name_length", _too_long("promotion_name", 150)),
            ("promo_type_domain", _domain("promo_type", ("percentage", "fixed"))),
            ("status_domain", _domain("status", ("Active", "Inactive", "Expired"))),
            ("date_order", F.col("end_date") < F.col("start_date")),
        ],
        "customers": _not_null("full_name", "email", "customer_type", "segment", "loyalty_points_balance", "created_at")
        + _lengths(full_name=100, email=100, phone_number=20, gender=10, city=100) + [
            ("customer_type_domain", _domain("customer_type", ORDER_DOMAINS["customer_type"])),
            ("segment_domain", _domain("segment", ("New", "Loyal", "VIP", "Whale", "At-risk", "Wholesale"))),
            ("loyalty_points_range", F.col("loyalty_points_balance") < 0),
        ],
        "order_headers": _not_null("customer_id", "order_number", "customer_type", "sales_channel", "platform",
                                   "delivery_status", "payment_status", "payment_confirmed", "invoice_status",
                                   "total_amount", "shipping_fee", "loyalty_discount", "ordered_at", "updated_at")
        + _lengths(invoice_number=50, shipping_carrier=50, tracking_code=100, city=100) + order_header_rules(),
        "order_items": _not_null("order_id", "product_id", "quantity", "unit_price", "subtotal") + order_item_rules(),
        "status_events": _not_null("order_id", "delivery_status", "event_at"),
        "stock_transactions": _not_null("product_id", "user_id", "transaction_type", "quantity", "warehouse",
                                        "created_at") + [
            ("transaction_type_domain", _domain("transaction_type", ("Stock In", "Stock Out", "Transfer",
                                                                      "Production", "Returns", "Adjustment"))),
            ("quantity_range", F.col("quantity") <= 0),
            ("warehouse_length", _too_long("warehouse", 100)),
            ("reference_id_length", _too_long("reference_id", 50)),
            ("note_length", _too_long("note", 255)),
        ],
        "loyalty_transactions": _not_null("customer_id", "action_type", "points_amount", "created_at") + [
            ("action_type_domain", _domain("action_type", ("earn", "redeem"))),
            ("points_sign", ((F.col("action_type") == "earn") & (F.col("points_amount") <= 0))
             | ((F.col("action_type") == "redeem") & (F.col("points_amount") >= 0))),
            ("description_length", _too_long("description", 200)),
        ],
        "debt_transactions": _not_null("dealer_id", "user_id", "transaction_type", "amount", "status", "created_at") + [
            ("transaction_type_domain", _domain("transaction_type", ("Invoice", "Payment Received", "Credit Approved",
                                                                      "Adjustment", "Refund"))),
            ("amount_range", F.col("amount") <= 0),
            ("status_domain", _domain("status", ("Completed", "Pending", "Cancelled"))),
            ("note_length", _too_long("note", 255)),
        ],
        "return_requests": _not_null("order_id", "sales_channel", "return_type", "reason", "status") + [
            ("return_type_domain", _domain("return_type", ("partial", "full"))),
            ("status_domain", _domain("status", ("pending", "approved", "processing", "completed", "rejected"))),
            ("reason_length", _too_long("reason", 500)),
            ("sales_channel_length", _too_long("sales_channel", 20)),
        ],
    }


def violations(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, broken rule) in a single scan: explode the names of failed rules."""
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                     F.explode(failed).alias("rule"))


def order_constraint_violations(orders: DataFrame, items: DataFrame) -> DataFrame:
    return violations(orders, "order_headers", "order_id", order_header_rules()).unionByName(
        violations(items, "order_items", "order_item_id", order_item_rules()))


def check_order_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and order lines that break the declared domains, ranges and lengths."""
    t = Tables(spark, folder)
    return order_constraint_violations(t.order_headers, t.order_items)


def constraint_violations(t: Tables) -> DataFrame:
    out = None
    for table, rules in all_rules().items():
        key = SCHEMAS[table].fields[0].name
        v = violations(t.distinct(table), table, key, rules)
        out = v if out is None else out.unionByName(v)
    return out


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every table that breaks a declared NOT NULL, length, domain, range or
    cross-column rule (exact repeated rows reported once)."""
    return constraint_violations(Tables(spark, folder))


# ----------------------------------------------------------------------------- uniqueness

UNIQUE_TEXT_KEYS = {
    "categories": "category_name",
    "products": "sku",
    "customers": "email",
    "order_headers": "order_number",
}
UNIQUE_TABLES = ("categories", "products", "dealers", "promotions", "customers", "order_headers", "order_items",
                 "stock_transactions", "loyalty_transactions", "debt_transactions", "return_requests")


def _key_groups(df: DataFrame, table: str, column: str, text: bool) -> DataFrame:
    key = fold_key(column) if text else F.col(column)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(key.alias("_k"))
        .agg(F.min(F.col(column).cast("string")).alias("key_value"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "row_count")
    )


def duplicate_keys(t: Tables) -> DataFrame:
    """Key values held by more than one stored row (exact repeats count separately)."""
    out = None
    for table in UNIQUE_TABLES:
        raw = t.raw(table)
        parts = [_key_groups(raw, table, SCHEMAS[table].fields[0].name, False)]
        if table in UNIQUE_TEXT_KEYS:
            parts.append(_key_groups(raw, table, UNIQUE_TEXT_KEYS[table], True))
        for p in parts:
            out = p if out is None else out.unionByName(p)
    return out


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and unique key values held by more than one row, text compared as the
    source database does (case, accents and trailing spaces ignored)."""
    return duplicate_keys(Tables(spark, folder))


# ----------------------------------------------------------------------------- references

# (child table, column, parent table, parent key)
REFERENCES = (
    ("products", "category_id", "categories", "category_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "dealer_id", "dealers", "dealer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("loyalty_transactions", "customer_id", "customers", "customer_id"),
    ("loyalty_transactions", "order_id", "order_headers", "order_id"),
    ("stock_transactions", "product_id", "products", "product_id"),
    ("debt_transactions", "dealer_id", "dealers", "dealer_id"),
    ("return_requests", "order_id", "order_headers", "order_id"),
)


def broken_references(t: Tables) -> DataFrame:
    """Child rows whose reference has no parent row.

    References and parent keys are grouped by value first, so no task sorts the many rows of a
    popular parent; only the values without a parent, which are stored, go back to the child rows.
    """
    lost = []
    for number, (child, column, parent, pkey) in enumerate(REFERENCES):
        asked = t.raw(child).where(F.col(column).isNotNull()).select(F.col(column).alias("value"), F.lit(False).alias("known"))
        lost.append(asked.union(t.raw(parent).select(pkey, F.lit(True))).groupBy("value").agg(F.max("known").alias("known"))
                    .where("NOT known").select(F.lit(number).alias("reference"), "value"))
    missing = written(reduce(DataFrame.unionByName, lost), default_target(t.spark, "missing-parents"))
    found = []
    for number, (child, column, _parent, _pkey) in enumerate(REFERENCES):
        row_id = SCHEMAS[child].fields[0].name
        rows = t.raw(child).select(F.col(row_id).alias("row_id"), F.col(column).alias("missing_value")).join(
            missing.where(F.col("reference") == number).select(F.col("value").alias("missing_value")), "missing_value")
        found.append((rows.dropDuplicates(["row_id"]) if child in REPEATABLE_KEYS else rows).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "row_id", "missing_value"))
    return reduce(DataFrame.unionByName, found)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References whose parent row is missing, for every declared reference."""
    return broken_references(Tables(spark, folder))


# ----------------------------------------------------------------------------- loading

def table_profile(spark: SparkSession, folder: str, register: bool = True) -> DataFrame:
    """Read every table with its declared schema (failing on a missing or retyped column),
    optionally register it as a temporary view, and report its row counts."""
    out = None
    for name in TABLE_NAMES:
        df = read_table(spark, folder, name, verify=True)
        if register:
            df.createOrReplaceTempView(name)
        key = SCHEMAS[name].fields[0].name
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(key).isNull()).alias("null_key_rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        one = side_by_side(counts, distinct).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows", "null_key_rows")
        out = one if out is None else out.unionByName(one)
    return out


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed load of the twelve tables with a per-table profile (rows, distinct rows, null keys)."""
    return table_profile(spark, folder)


# ----------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the tables registered as views by name.

ORDER_CONSTRAINT_VIOLATIONS_SQL = """
WITH o AS (SELECT * FROM order_headers), i AS (SELECT * FROM order_items)
SELECT 'order_headers' AS table_name, order_id AS row_id, rule FROM (
  SELECT order_id, unnest([
    CASE WHEN customer_type NOT IN ('retail','dealer','guest','marketplace') THEN 'customer_type_domain' END,
    CASE WHEN sales_channel NOT IN ('in_store','online','marketplace','dealer') THEN 'sales_channel_domain' END,
    CASE WHEN platform NOT IN ('website','shopee','tiktok','lazada','physical_store','dealer_portal')
         THEN 'platform_domain' END,
    CASE WHEN delivery_status NOT IN ('Pending','Confirmed','Processing','Shipping','Delivered','Cancelled')
         THEN 'delivery_status_domain' END,
    CASE WHEN payment_status NOT IN ('Paid','Unpaid','Pending','Credit','Handled_by_Platform','Refunded')
         THEN 'payment_status_domain' END,
    CASE WHEN payment_method NOT IN ('Cash','Card','COD','Bank Transfer','Momo','VNPay','Invoice','Credit Terms',
                                     'Handled_by_Platform') THEN 'payment_method_domain' END,
    CASE WHEN invoice_status NOT IN ('Not Generated','Generated','Issued','Paid','Void') THEN 'invoice_status_domain' END,
    CASE WHEN length(order_number) > 30 THEN 'order_number_length' END,
    CASE WHEN total_amount < 0 OR shipping_fee < 0 OR loyalty_discount < 0 THEN 'money_range' END]) AS rule
  FROM o) WHERE rule IS NOT NULL
UNION ALL
SELECT 'order_items', order_item_id, rule FROM (
  SELECT order_item_id, unnest([
    CASE WHEN quantity <= 0 THEN 'quantity_range' END,
    CASE WHEN unit_price <= 0 THEN 'unit_price_range' END,
    CASE WHEN subtotal <= 0 THEN 'subtotal_range' END]) AS rule FROM i) WHERE rule IS NOT NULL
"""

BROKEN_REFERENCES_SQL = """
SELECT 'products' AS table_name, 'category_id' AS column_name, product_id AS row_id, category_id AS missing_value
  FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'order_headers', 'customer_id', order_id, customer_id FROM order_headers
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'order_headers', 'dealer_id', order_id, dealer_id FROM order_headers
  WHERE dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers)
UNION ALL SELECT 'order_items', 'order_id', order_item_id, order_id FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL SELECT 'order_items', 'product_id', order_item_id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT DISTINCT 'loyalty_transactions', 'customer_id', transaction_id, customer_id FROM loyalty_transactions
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT DISTINCT 'loyalty_transactions', 'order_id', transaction_id, order_id FROM loyalty_transactions
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL SELECT DISTINCT 'stock_transactions', 'product_id', stock_tx_id, product_id FROM stock_transactions
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT DISTINCT 'debt_transactions', 'dealer_id', debt_id, dealer_id FROM debt_transactions
  WHERE dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers)
UNION ALL SELECT 'return_requests', 'order_id', return_id, order_id FROM return_requests
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers)
"""


def _text_key_sql(col: str) -> str:
    return f"rtrim(lower(strip_accents(replace(replace({col}, 'đ', 'd'), 'Đ', 'D'))), ' ')"


def _dup_sql(table: str, col: str, text: bool) -> str:
    key = _text_key_sql(col) if text else col
    return (f"SELECT '{table}' AS table_name, '{col}' AS key_column, min(CAST({col} AS VARCHAR)) AS key_value, "
            f"count(*) AS row_count FROM {table} WHERE {col} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [_dup_sql(t, c, False) for t, c in (
        ("categories", "category_id"), ("products", "product_id"), ("dealers", "dealer_id"),
        ("promotions", "promotion_id"), ("customers", "customer_id"), ("order_headers", "order_id"),
        ("order_items", "order_item_id"), ("stock_transactions", "stock_tx_id"),
        ("loyalty_transactions", "transaction_id"), ("debt_transactions", "debt_id"),
        ("return_requests", "return_id"))]
    + [_dup_sql(t, c, True) for t, c in (
        ("categories", "category_name"), ("products", "sku"), ("customers", "email"),
        ("order_headers", "order_number"))])

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"count(*) FILTER (WHERE {SCHEMAS[name].fields[0].name} IS NULL) AS null_key_rows FROM {name}"
    for name in TABLE_NAMES)

# The declared rules as SQL conditions (a row breaks a rule when its condition is true).
_SQL_RULES = {
    "categories": [("category_name_not_null", "category_name IS NULL"),
                   ("category_name_length", "length(category_name) > 100")],
    "products": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "category_id", "product_name", "sku", "cost_price", "selling_price", "stock_quantity", "sold_count", "status",
        "visibility", "created_at", "updated_at")] + [
        ("product_name_length", "length(product_name) > 150"), ("sku_length", "length(sku) > 50"),
        ("cost_price_range", "cost_price < 0"), ("selling_price_range", "selling_price <= 0"),
        ("stock_quantity_range", "stock_quantity < 0"), ("sold_count_range", "sold_count < 0"),
        ("status_domain", "status NOT IN ('Available', 'Out of Stock', 'Discontinued')"),
        ("visibility_domain", "visibility NOT IN ('Visible', 'Hidden')")],
    "dealers": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "dealer_name", "wholesale_tier", "payment_terms", "total_revenue", "debt_amount", "credit_limit", "debt_status",
        "partner_status", "created_at", "updated_at")] + [
                ("dealer_name_length", "length(dealer_name) > 150"), ("region_length", "length(region) > 100"),
                ("city_length", "length(city) > 100"), ("contact_person_length", "length(contact_person) > 100"),
                ("email_length", "length(email) > 100"), ("wholesale_tier_length", "length(wholesale_tier) > 30"),
                ("payment_terms_length", "length(payment_terms) > 50"),
                ("money_range", "total_revenue < 0 OR debt_amount < 0 OR credit_limit < 0"),
                ("debt_status_domain", "debt_status NOT IN ('Stable', 'Warning', 'Overdue')"),
                ("partner_status_domain", "partner_status NOT IN ('Active', 'Inactive', 'Suspended')"),
                ("phone_number_length", "length(phone_number) > 20")],
    "promotions": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "promotion_name", "discount_rate", "promo_type", "start_date", "end_date", "status")] + [
        ("promotion_name_length", "length(promotion_name) > 150"),
        ("promo_type_domain", "promo_type NOT IN ('percentage', 'fixed')"),
        ("status_domain", "status NOT IN ('Active', 'Inactive', 'Expired')"),
        ("date_order", "end_date < start_date")],
    "customers": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "full_name", "email", "customer_type", "segment", "loyalty_points_balance", "created_at")] + [
                  ("gender_length", "length(gender) > 10"), ("city_length", "length(city) > 100"),
                  ("full_name_length", "length(full_name) > 100"), ("email_length", "length(email) > 100"),
                  ("phone_number_length", "length(phone_number) > 20"),
                  ("customer_type_domain", "customer_type NOT IN ('retail', 'dealer', 'guest', 'marketplace')"),
                  ("segment_domain", "segment NOT IN ('New', 'Loyal', 'VIP', 'Whale', 'At-risk', 'Wholesale')"),
                  ("loyalty_points_range", "loyalty_points_balance < 0")],
    "order_headers": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "customer_id", "order_number", "customer_type", "sales_channel", "platform", "delivery_status", "payment_status",
        "payment_confirmed", "invoice_status", "total_amount", "shipping_fee", "loyalty_discount", "ordered_at",
        "updated_at")] + [
                      ("invoice_number_length", "length(invoice_number) > 50"), ("city_length", "length(city) > 100"),
                      ("shipping_carrier_length", "length(shipping_carrier) > 50"),
                      ("tracking_code_length", "length(tracking_code) > 100"),
                      ("customer_type_domain", "customer_type NOT IN ('retail', 'dealer', 'guest', 'marketplace')"),
                      ("sales_channel_domain", "sales_channel NOT IN ('in_store', 'online', 'marketplace', 'dealer')"),
                      ("platform_domain", "platform NOT IN ('website', 'shopee', 'tiktok', 'lazada', 'physical_store', "
                                          "'dealer_portal')"),
                      ("delivery_status_domain", "delivery_status NOT IN ('Pending', 'Confirmed', 'Processing', "
                                                 "'Shipping', 'Delivered', 'Cancelled')"),
                      ("payment_status_domain", "payment_status NOT IN ('Paid', 'Unpaid', 'Pending', 'Credit', "
                                                "'Handled_by_Platform', 'Refunded')"),
                      ("payment_method_domain", "payment_method NOT IN ('Cash', 'Card', 'COD', 'Bank Transfer', "
                                                "'Momo', 'VNPay', 'Invoice', 'Credit Terms', 'Handled_by_Platform')"),
                      ("invoice_status_domain", "invoice_status NOT IN ('Not Generated', 'Generated', 'Issued', "
                                                "'Paid', 'Void')"),
                      ("order_number_length", "length(order_number) > 30"),
                      ("money_range", "total_amount < 0 OR shipping_fee < 0 OR loyalty_discount < 0")],
    "order_items": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "order_id", "product_id", "quantity", "unit_price", "subtotal")] + [
        ("quantity_range", "quantity <= 0"), ("unit_price_range", "unit_price <= 0"),
        ("subtotal_range", "subtotal <= 0")],
    "status_events": [(f"{c}_not_null", f"{c} IS NULL") for c in ("order_id", "delivery_status", "event_at")],
    "stock_transactions": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "product_id", "user_id", "transaction_type", "quantity", "warehouse", "created_at")] + [
        ("transaction_type_domain", "transaction_type NOT IN ('Stock In', 'Stock Out', 'Transfer', 'Production', "
                                    "'Returns', 'Adjustment')"),
        ("quantity_range", "quantity <= 0"), ("warehouse_length", "length(warehouse) > 100"),
        ("reference_id_length", "length(reference_id) > 50"), ("note_length", "length(note) > 255")],
    "loyalty_transactions": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "customer_id", "action_type", "points_amount", "created_at")] + [
        ("action_type_domain", "action_type NOT IN ('earn', 'redeem')"),
        ("points_sign", "(action_type = 'earn' AND points_amount <= 0) OR (action_type = 'redeem' AND points_amount >= 0)"),
        ("description_length", "length(description) > 200")],
    "debt_transactions": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "dealer_id", "user_id", "transaction_type", "amount", "status", "created_at")] + [
        ("transaction_type_domain", "transaction_type NOT IN ('Invoice', 'Payment Received', 'Credit Approved', "
                                    "'Adjustment', 'Refund')"),
        ("amount_range", "amount <= 0"), ("status_domain", "status NOT IN ('Completed', 'Pending', 'Cancelled')"),
        ("note_length", "length(note) > 255")],
    "return_requests": [(f"{c}_not_null", f"{c} IS NULL") for c in (
        "order_id", "sales_channel", "return_type", "reason", "status")] + [
        ("return_type_domain", "return_type NOT IN ('partial', 'full')"),
        ("status_domain", "status NOT IN ('pending', 'approved', 'processing', 'completed', 'rejected')"),
        ("reason_length", "length(reason) > 500"), ("sales_channel_length", "length(sales_channel) > 20")],
}

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {SCHEMAS[table].fields[0].name} AS row_id, '{rule}' AS rule "
    f"FROM (SELECT DISTINCT * FROM {table}) WHERE coalesce({cond}, false)"
    for table, rules in _SQL_RULES.items() for rule, cond in rules)
