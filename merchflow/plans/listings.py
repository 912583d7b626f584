"""Filtered, searchable, paged listings and keyed lookups.

Filters are optional exact equalities combined with AND (``None`` means no filter).  Free
text search matches a trimmed term inside any of the named columns ignoring case and
accents.  Instead of returning one page, a listing returns every matching row with its
1-based ``position`` in the listing order and its ``page``, so any page is a cheap filter
on the result; positions come from a distributed range sort (``operators.positions``),
never from a window without a partition key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.rules import DEFAULT_AS_OF, paging
from merchflow.functions.text import fold, fold_key, search_any
from merchflow.operators.positions import with_pages
from merchflow.plans.reports import return_labels
from merchflow.sources.tables import Tables


def _where_equal(df: DataFrame, **filters) -> DataFrame:
    for column, value in filters.items():
        if value is not None and value != "":
            df = df.where(F.col(column) == F.lit(value))
    return df


def _where(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def _date(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _date_filter(df: DataFrame, column: str, date_from, date_to) -> DataFrame:
    lo, hi = _date(date_from), _date(date_to)
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
    if hi is not None:
        nxt = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
        df = df.where(F.col(column) < F.lit(nxt).cast("timestamp_ntz"))
    return df


def _keys(df: DataFrame, column: str, keys) -> DataFrame:
    """Restrict to a caller-given key list (None means every key)."""
    if keys is None:
        return df
    return df.where(F.col(column).isin(list(keys)))


def _newest(time_col: str, key: str) -> list[Column]:
    return [F.col(time_col).desc_nulls_last(), F.col(key).desc()]


# ----------------------------------------------------------------------------- orders

def order_listing(orders: DataFrame, customers: DataFrame, dealers: DataFrame, returns: DataFrame,
                  delivery_status=None, payment_status=None, sales_channel=None, platform=None,
                  customer_type=None, customer_id=None, date_from=None, date_to=None,
                  search: str | None = None, limit: int = 20) -> DataFrame:
    o = _where_equal(orders, delivery_status=delivery_status, payment_status=payment_status,
                     sales_channel=sales_channel, platform=platform, customer_type=customer_type,
                     customer_id=customer_id)
    o = _date_filter(o, "ordered_at", date_from, date_to)
    cust = customers.select("customer_id", F.col("full_name").alias("_cname"), F.col("phone_number").alias("_cphone"))
    dlr = dealers.select("dealer_id", "dealer_name", "contact_person")
    joined = (
        o.select("order_id", "order_number", "customer_id", "dealer_id", "delivery_status", "payment_status",
                 "total_amount", "ordered_at")
        .join(cust, "customer_id", "left")
        .join(dlr, "dealer_id", "left")
    )
    joined = _where(joined, search_any(["order_number", "_cname", "_cphone", "dealer_name", "contact_person"], search))
    labelled = joined.join(return_labels(joined.select("order_id"), returns), "order_id", "left")
    rows = labelled.select(
        "order_id", "order_number",
        F.coalesce("dealer_name", "_cname").alias("customer_name"),
        F.col("_cphone").alias("customer_phone"),
        "delivery_status", "payment_status", "total_amount", "ordered_at", "return_status",
    )
    return with_pages(rows, _newest("ordered_at", "order_id"), limit)


def orders_list(spark: SparkSession, folder: str, delivery_status=None, payment_status=None,
                sales_channel=None, platform=None, customer_type=None, customer_id=None,
                date_from=None, date_to=None, search: str | None = None, limit: int = 20) -> DataFrame:
    """Searchable order listing with buyer, dealer and return status, newest first, paged."""
    t = Tables(spark, folder)
    return order_listing(t.order_headers, t.customers, t.dealers, t.return_requests, delivery_status,
                         payment_status, sales_channel, platform, customer_type, customer_id,
                         date_from, date_to, search, limit)


def _line_structs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product name and SKU, nested per order and sorted by line id."""
    lines = items.join(products.select("product_id", "product_name", "sku"), "product_id", "left")
    entry = F.struct(
        F.col("order_item_id"), F.col("product_id"), F.col("product_name"), F.col("sku"),
        F.col("quantity"), F.col("unit_price"), F.col("subtotal"),
    )
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_list(entry)).alias("_items"))


def _empty_if_null(col: str, items_type) -> Column:
    return F.coalesce(F.col(col), F.array().cast(items_type))


def order_details(orders: DataFrame, items: DataFrame, customers: DataFrame, dealers: DataFrame,
                  products: DataFrame, order_ids=None) -> DataFrame:
    o = _keys(orders, "order_id", order_ids).select(
        "order_id", "order_number", "delivery_status", "total_amount", "customer_id", "dealer_id")
    nested = _line_structs(items.join(o.select("order_id"), "order_id", "left_semi"), products)
    items_type = nested.schema["_items"].dataType
    return (
        o.join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
        .join(dealers.select("dealer_id", "dealer_name"), "dealer_id", "left")
        .join(nested, "order_id", "left")
        .select("order_id", "order_number", "delivery_status", "total_amount", "customer_name", "dealer_name",
                _empty_if_null("_items", items_type).alias("items"))
    )


def order_detail(spark: SparkSession, folder: str, order_ids=None) -> DataFrame:
    """Orders with buyer and dealer fields and their lines nested as an array."""
    t = Tables(spark, folder)
    return order_details(t.order_headers, t.order_items, t.customers, t.dealers, t.products, order_ids)


def lines_with_prices(items: DataFrame, products: DataFrame, order_ids=None) -> DataFrame:
    return (
        _keys(items, "order_id", order_ids)
        .join(products.select("product_id", "product_name", "sku",
                                          F.col("selling_price").alias("current_price")), "product_id")
        .select("order_item_id", "order_id", "product_id", "product_name", "sku", "quantity", "unit_price",
                "subtotal", "current_price")
    )


def order_lines(spark: SparkSession, folder: str, order_ids=None) -> DataFrame:
    """Order lines with product name, SKU and the current list price beside the price paid."""
    t = Tables(spark, folder)
    return lines_with_prices(t.order_items, t.products, order_ids)


# ----------------------------------------------------------------------------- customers

def customer_listing(customers: DataFrame, segment=None, customer_type=None, city=None,
                     search: str | None = None, limit: int = 20) -> DataFrame:
    c = _where_equal(customers, segment=segment, customer_type=customer_type)
    if city is not None and city != "":
        c = c.where(fold_key("city") == fold_key(F.lit(city)))
    c = _where(c, search_any(["full_name", "email", "phone_number"], search))
    rows = c.select("customer_id", "full_name", "email", "phone_number", "customer_type", "city", "segment",
                    "loyalty_points_balance", "created_at")
    return with_pages(rows, _newest("created_at", "customer_id"), limit)


def customers_list(spark: SparkSession, folder: str, segment=None, customer_type=None, city=None,
                   search: str | None = None, limit: int = 20) -> DataFrame:
    """Searchable customer listing, newest first, paged."""
    return customer_listing(Tables(spark, folder).customers, segment, customer_type, city, search, limit)


DEFAULT_TERMS = ("lan", "090", "nguyen", "  ")


def search_customers(customers: DataFrame, terms=DEFAULT_TERMS, per_term: int = 20) -> DataFrame:
    """Many quick-search terms in one pass.

    The term list is a caller parameter (a handful of strings), so it is broadcast and each
    customer row is tested against every term; the first ``per_term`` matches per term are
    kept with a ranking window that Spark limits per partition before its shuffle.
    """
    spark = customers.sparkSession
    term_df = spark.createDataFrame([(t, t.strip()) for t in terms], "term string, _needle string") \
        .where(F.length("_needle") > 0).withColumn("_fneedle", fold(F.col("_needle")))
    c = customers.select("customer_id", "full_name", "phone_number", "email")
    hay = [fold(F.col(x)) for x in ("phone_number", "full_name", "email")]
    cond = F.lit(False)
    for h in hay:
        cond = cond | F.coalesce(F.contains(h, F.col("_fneedle")), F.lit(False))
    matched = c.join(F.broadcast(term_df), cond, "inner")  # caller-sized list
    w = Window.partitionBy("term").orderBy(F.col("phone_number").desc_nulls_last(), F.col("full_name"),
                                           F.col("customer_id"))
    return (
        matched.withColumn("term_rank", F.row_number().over(w))
        .where(F.col("term_rank") <= per_term)
        .select("term", "customer_id", "full_name", "phone_number", "email", "term_rank")
    )


def customer_search(spark: SparkSession, folder: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Quick customer lookup for many terms at once: up to 20 matches per term."""
    return search_customers(Tables(spark, folder).customers, terms)


def customer_order_history(orders: DataFrame, customer_ids=None, limit: int = 20) -> DataFrame:
    rows = _keys(orders, "customer_id", customer_ids).select(
        "customer_id", "order_id", "order_number", "sales_channel", "delivery_status", "payment_status",
        "total_amount", "ordered_at")
    return with_pages(rows, _newest("ordered_at", "order_id"), limit, group="customer_id")


def customer_orders(spark: SparkSession, folder: str, customer_ids=None, limit: int = 20) -> DataFrame:
    """Each customer's full order history, newest first, paged per customer."""
    return customer_order_history(Tables(spark, folder).order_headers, customer_ids, limit)


def points_history(ledger: DataFrame, orders: DataFrame, customer_ids=None, limit: int = 20) -> DataFrame:
    rows = (
        _keys(ledger, "customer_id", customer_ids)
        .join(orders.select("order_id", "order_number"), "order_id", "left")
        .select("transaction_id", "customer_id", "action_type", "points_amount", "description", "order_id",
                "order_number", "created_at")
    )
    return with_pages(rows, _newest("created_at", "transaction_id"), limit, group="customer_id")


def loyalty_history(spark: SparkSession, folder: str, customer_ids=None, limit: int = 20) -> DataFrame:
    """Each customer's points ledger with order numbers, newest first, paged per customer."""
    t = Tables(spark, folder)
    return points_history(t.loyalty_transactions, t.order_headers, customer_ids, limit)


# ----------------------------------------------------------------------------- catalogue

PRODUCT_SORTS = ("product_name", "selling_price", "stock_quantity", "sold_count", "created_at")


def product_listing(products: DataFrame, categories: DataFrame, category_id=None, status=None,
                    visibility=None, search: str | None = None, sort: str = "created_at",
                    order: str = "DESC", limit: int = 20) -> DataFrame:
    p = _where_equal(products, category_id=category_id, status=status, visibility=visibility)
    p = _where(p, search_any(["product_name", "sku", "tags", "ingredients"], search))
    rows = p.join(categories.select("category_id", "category_name"), "category_id", "left").select(
        "product_id", "category_id", "category_name", "product_name", "sku", "selling_price", "stock_quantity",
        "sold_count", "status", "visibility", "created_at")
    key = sort if sort in PRODUCT_SORTS else "created_at"
    sort_col = fold(F.col(key)) if key == "product_name" else F.col(key)
    desc = str(order).upper() != "ASC"
    keys = [sort_col.desc_nulls_last(), F.col("product_id").desc()] if desc else \
        [sort_col.asc_nulls_first(), F.col("product_id").asc()]
    return with_pages(rows, keys, limit)


def products_list(spark: SparkSession, folder: str, category_id=None, status=None, visibility=None,
                  search: str | None = None, sort: str = "created_at", order: str = "DESC",
                  limit: int = 20) -> DataFrame:
    """Searchable product catalogue with category, sortable, paged."""
    t = Tables(spark, folder)
    return product_listing(t.products, t.categories, category_id, status, visibility, search, sort, order, limit)


def category_listing(categories: DataFrame) -> DataFrame:
    return with_pages(categories.select("category_id", "category_name", "description"),
                      [fold(F.col("category_name")).asc_nulls_first(), F.col("category_id")]).drop("page")


def categories_list(spark: SparkSession, folder: str) -> DataFrame:
    """All product categories by name (case and accents ignored)."""
    return category_listing(Tables(spark, folder).categories)


def product_lookup(products: DataFrame, categories: DataFrame, items: DataFrame,
                   movements: DataFrame) -> DataFrame:
    keys = items.select("product_id").union(movements.select("product_id")).distinct()
    found = products.select("product_id", "product_name", "sku", "status", "category_id", F.lit(True).alias("_hit"))
    return (
        keys.join(found, "product_id", "left")
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .select("product_id", F.coalesce("_hit", F.lit(False)).alias("found"), "product_name", "sku", "status",
                "category_name")
    )


def lookup_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Products for every id referenced by order lines and stock movements; misses flagged."""
    t = Tables(spark, folder)
    return product_lookup(t.products, t.categories, t.order_items, t.stock_transactions)


# ----------------------------------------------------------------------------- dealers

def dealer_listing(dealers: DataFrame, debt_status=None, partner_status=None, region=None,
                   wholesale_tier=None, search: str | None = None, limit: int = 20) -> DataFrame:
    d = _where_equal(dealers, debt_status=debt_status, partner_status=partner_status, region=region,
                     wholesale_tier=wholesale_tier)
    d = _where(d, search_any(["dealer_name", "contact_person", "email", "phone_number"], search))
    rows = d.select("dealer_id", "dealer_name", "region", "city", "wholesale_tier", "credit_limit", "debt_amount",
                    F.col("debt_amount").alias("outstanding_debt"), "debt_status", "partner_status")
    return with_pages(rows, [fold(F.col("dealer_name")).asc_nulls_first(), F.col("dealer_id")], limit)


def dealers_list(spark: SparkSession, folder: str, debt_status=None, partner_status=None, region=None,
                 wholesale_tier=None, search: str | None = None, limit: int = 20) -> DataFrame:
    """Searchable dealer listing with outstanding debt, by name, paged."""
    return dealer_listing(Tables(spark, folder).dealers, debt_status, partner_status, region, wholesale_tier,
                          search, limit)


def dealer_order_history(orders: DataFrame, customers: DataFrame, dealer_ids=None, limit: int = 20) -> DataFrame:
    o = _keys(orders.where(F.col("dealer_id").isNotNull()), "dealer_id", dealer_ids)
    rows = o.join(customers.select("customer_id", F.col("full_name").alias("customer_name"),
                                   F.col("phone_number").alias("customer_phone")), "customer_id", "left").select(
        "dealer_id", "order_id", "order_number", "delivery_status", "payment_status", "total_amount", "ordered_at",
        "customer_name", "customer_phone")
    return with_pages(rows, _newest("ordered_at", "order_id"), limit, group="dealer_id")


def dealer_orders(spark: SparkSession, folder: str, dealer_ids=None, limit: int = 20) -> DataFrame:
    """Each dealer's orders with buyer name and phone, newest first, paged per dealer."""
    t = Tables(spark, folder)
    return dealer_order_history(t.order_headers, t.customers, dealer_ids, limit)


def debt_ledger_history(ledger: DataFrame, dealer_ids=None, limit: int = 20) -> DataFrame:
    rows = _keys(ledger, "dealer_id", dealer_ids).select(
        "debt_id", "dealer_id", "transaction_type", "amount", "status", "note", "user_id", "created_at")
    return with_pages(rows, _newest("created_at", "debt_id"), limit, group="dealer_id")


def debt_history(spark: SparkSession, folder: str, dealer_ids=None, limit: int = 20) -> DataFrame:
    """Each dealer's debt ledger (also the invoice listing), newest first, paged per dealer."""
    return debt_ledger_history(Tables(spark, folder).debt_transactions, dealer_ids, limit)


# ----------------------------------------------------------------------------- stock, promotions

def movement_listing(movements: DataFrame, products: DataFrame, product_id=None, transaction_type=None,
                     warehouse=None, date_from=None, date_to=None, limit: int = 20) -> DataFrame:
    m = _where_equal(movements, product_id=product_id, transaction_type=transaction_type)
    if warehouse is not None and warehouse != "":
        m = m.where(fold_key("warehouse") == fold_key(F.lit(warehouse)))
    m = _date_filter(m, "created_at", date_from, date_to)
    rows = m.join(products.select("product_id", "product_name", "sku"), "product_id").select(
        "stock_tx_id", "product_id", "product_name", "sku", "transaction_type", "quantity", "warehouse",
        "reference_id", "note", "user_id", "created_at")
    return with_pages(rows, _newest("created_at", "stock_tx_id"), limit)


def stock_movements(spark: SparkSession, folder: str, product_id=None, transaction_type=None, warehouse=None,
                    date_from=None, date_to=None, limit: int = 20) -> DataFrame:
    """Filtered stock ledger with product name and SKU, newest first, paged."""
    t = Tables(spark, folder)
    return movement_listing(t.stock_transactions, t.products, product_id, transaction_type, warehouse,
                            date_from, date_to, limit)


def promotion_listing(promotions: DataFrame, status=None, promo_type=None, limit: int = 20) -> DataFrame:
    rows = _where_equal(promotions, status=status, promo_type=promo_type).select(
        "promotion_id", "promotion_name", "discount_rate", "promo_type", "start_date", "end_date", "status")
    return with_pages(rows, _newest("start_date", "promotion_id"), limit)


def promotions_list(spark: SparkSession, folder: str, status=None, promo_type=None, limit: int = 20) -> DataFrame:
    """Promotions filtered by status and type, latest start first, paged."""
    return promotion_listing(Tables(spark, folder).promotions, status, promo_type, limit)


def active_promotions(promotions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = (dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of).date()
    active = promotions.where((F.col("status") == "Active") & (F.col("start_date") <= F.lit(day))
                              & (F.col("end_date") >= F.lit(day)))
    # Promotions are a small register; a single ordered window over it is cheap.
    w = Window.orderBy(F.col("discount_rate").desc(), F.col("promotion_id"))
    return active.select("promotion_id", "promotion_name", "discount_rate", "promo_type", "start_date",
                         "end_date", F.row_number().over(w).alias("discount_rank"))


def promotions_active(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Promotions active on the day of ``as_of``, largest rate first."""
    return active_promotions(Tables(spark, folder).promotions, as_of)


# ----------------------------------------------------------------------------- returns

def return_listing(returns: DataFrame, orders: DataFrame, customers: DataFrame, order_id=None, status=None,
                   return_type=None, sales_channel=None, limit: int = 20) -> DataFrame:
    r = _where_equal(returns, order_id=order_id, status=status, return_type=return_type,
                     sales_channel=sales_channel)
    rows = (
        r.join(orders.select("order_id", "order_number", F.col("total_amount").alias("order_total"), "customer_id"),
               "order_id")
        .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
        .select("return_id", "order_id", "order_number", "order_total", "customer_name", "sales_channel",
                "return_type", "reason", "status", "refund_amount", "created_at")
    )
    return with_pages(rows, _newest("created_at", "return_id"), limit)


def returns_list(spark: SparkSession, folder: str, order_id=None, status=None, return_type=None,
                 sales_channel=None, limit: int = 20) -> DataFrame:
    """Return requests with order number, total and customer name, newest first, paged."""
    t = Tables(spark, folder)
    return return_listing(t.return_requests, t.order_headers, t.customers, order_id, status, return_type,
                          sales_channel, limit)


def return_details(returns: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                   customers: DataFrame, return_ids=None) -> DataFrame:
    r = _keys(returns, "return_id", return_ids).join(
        orders.select("order_id", "order_number", F.col("total_amount").alias("order_total"), "customer_id"),
        "order_id")
    nested = _line_structs(items.join(r.select("order_id"), "order_id", "left_semi"), products)
    items_type = nested.schema["_items"].dataType
    return (
        r.join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
        .join(nested, "order_id", "left")
        .select("return_id", "order_id", "order_number", "order_total", "customer_name", "return_type", "status",
                "refund_amount", _empty_if_null("_items", items_type).alias("order_items"))
    )


def return_detail(spark: SparkSession, folder: str, return_ids=None) -> DataFrame:
    """Return requests with their order's fields and every line of the order nested."""
    t = Tables(spark, folder)
    return return_details(t.return_requests, t.order_headers, t.order_items, t.products, t.customers, return_ids)


# ----------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the listings at their default parameters, over the
# tables registered as views by name.  Positions come from a plain ``row_number``.


def _fold_sql(col: str) -> str:
    return f"lower(strip_accents(replace(replace({col}, 'đ', 'd'), 'Đ', 'D')))"


_DISTINCT_CUSTOMERS = "(SELECT DISTINCT * FROM customers)"

ORDER_LISTING_SQL = f"""
WITH r AS (SELECT order_id, count(*) FILTER (WHERE return_type = 'full') AS f FROM return_requests GROUP BY 1),
x AS (
  SELECT o.order_id, o.order_number, coalesce(d.dealer_name, c.full_name) AS customer_name,
         c.phone_number AS customer_phone, o.delivery_status, o.payment_status, o.total_amount, o.ordered_at,
         CASE WHEN r.order_id IS NULL THEN 'None' WHEN r.f > 0 THEN 'Fully Returned' ELSE 'Partial Returned' END
           AS return_status
  FROM order_headers o LEFT JOIN {_DISTINCT_CUSTOMERS} c ON c.customer_id = o.customer_id
  LEFT JOIN dealers d ON d.dealer_id = o.dealer_id LEFT JOIN r ON r.order_id = o.order_id)
SELECT *, row_number() OVER (ORDER BY ordered_at DESC, order_id DESC) AS position,
       CAST(ceil(row_number() OVER (ORDER BY ordered_at DESC, order_id DESC) / 20) AS BIGINT) AS page
FROM x
"""

CUSTOMER_LISTING_SQL = f"""
SELECT customer_id, full_name, email, phone_number, customer_type, city, segment, loyalty_points_balance, created_at,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM {_DISTINCT_CUSTOMERS} WINDOW w AS (ORDER BY created_at DESC, customer_id DESC)
"""

CUSTOMER_SEARCH_SQL = f"""
WITH t AS (SELECT unnest(['lan', '090', 'nguyen', '  ']) AS term),
m AS (
  SELECT t.term, c.customer_id, c.full_name, c.phone_number, c.email
  FROM t JOIN {_DISTINCT_CUSTOMERS} c
    ON length(trim(t.term)) > 0 AND (
       contains({_fold_sql('c.phone_number')}, {_fold_sql('trim(t.term)')})
    OR contains({_fold_sql('c.full_name')}, {_fold_sql('trim(t.term)')})
    OR contains({_fold_sql('c.email')}, {_fold_sql('trim(t.term)')})))
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY phone_number DESC NULLS LAST, full_name, customer_id)
                 AS INTEGER) AS term_rank FROM m)
WHERE term_rank <= 20
"""

CUSTOMER_ORDER_HISTORY_SQL = """
SELECT customer_id, order_id, order_number, sales_channel, delivery_status, payment_status, total_amount, ordered_at,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM order_headers WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id DESC)
"""

POINTS_HISTORY_SQL = """
SELECT l.transaction_id, l.customer_id, l.action_type, l.points_amount, l.description, l.order_id, o.order_number,
       l.created_at, row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM (SELECT DISTINCT * FROM loyalty_transactions) l LEFT JOIN order_headers o ON o.order_id = l.order_id
WINDOW w AS (PARTITION BY l.customer_id ORDER BY l.created_at DESC, l.transaction_id DESC)
"""

PRODUCT_LISTING_SQL = """
SELECT p.product_id, p.category_id, c.category_name, p.product_name, p.sku, p.selling_price, p.stock_quantity,
       p.sold_count, p.status, p.visibility, p.created_at,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
WINDOW w AS (ORDER BY p.created_at DESC, p.product_id DESC)
"""

DEALER_LISTING_SQL = f"""
SELECT dealer_id, dealer_name, region, city, wholesale_tier, credit_limit, debt_amount, debt_amount AS outstanding_debt,
       debt_status, partner_status, row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM dealers WINDOW w AS (ORDER BY {_fold_sql('dealer_name')}, dealer_id)
"""

DEALER_ORDER_HISTORY_SQL = f"""
SELECT o.dealer_id, o.order_id, o.order_number, o.delivery_status, o.payment_status, o.total_amount, o.ordered_at,
       c.full_name AS customer_name, c.phone_number AS customer_phone,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM order_headers o LEFT JOIN {_DISTINCT_CUSTOMERS} c ON c.customer_id = o.customer_id
WHERE o.dealer_id IS NOT NULL
WINDOW w AS (PARTITION BY o.dealer_id ORDER BY o.ordered_at DESC, o.order_id DESC)
"""

DEBT_LEDGER_HISTORY_SQL = """
SELECT debt_id, dealer_id, transaction_type, amount, status, note, user_id, created_at,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM (SELECT DISTINCT * FROM debt_transactions)
WINDOW w AS (PARTITION BY dealer_id ORDER BY created_at DESC, debt_id DESC)
"""

MOVEMENT_LISTING_SQL = """
SELECT m.stock_tx_id, m.product_id, p.product_name, p.sku, m.transaction_type, m.quantity, m.warehouse,
       m.reference_id, m.note, m.user_id, m.created_at,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM (SELECT DISTINCT * FROM stock_transactions) m JOIN products p ON p.product_id = m.product_id
WINDOW w AS (ORDER BY m.created_at DESC, m.stock_tx_id DESC)
"""

PROMOTION_LISTING_SQL = """
SELECT promotion_id, promotion_name, discount_rate, promo_type, start_date, end_date, status,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM promotions WINDOW w AS (ORDER BY start_date DESC, promotion_id DESC)
"""

ACTIVE_PROMOTIONS_SQL = """
SELECT promotion_id, promotion_name, discount_rate, promo_type, start_date, end_date,
       CAST(row_number() OVER (ORDER BY discount_rate DESC, promotion_id) AS INTEGER) AS discount_rank
FROM promotions
WHERE status = 'Active' AND start_date <= DATE '2025-12-31' AND end_date >= DATE '2025-12-31'
"""

RETURN_LISTING_SQL = f"""
SELECT r.return_id, r.order_id, o.order_number, o.total_amount AS order_total, c.full_name AS customer_name,
       r.sales_channel, r.return_type, r.reason, r.status, r.refund_amount, r.created_at,
       row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 20) AS BIGINT) AS page
FROM return_requests r JOIN order_headers o ON o.order_id = r.order_id
LEFT JOIN {_DISTINCT_CUSTOMERS} c ON c.customer_id = o.customer_id
WINDOW w AS (ORDER BY r.created_at DESC, r.return_id DESC)
"""

CATEGORY_LISTING_SQL = f"""
SELECT category_id, category_name, description,
       row_number() OVER (ORDER BY {_fold_sql('category_name')}, category_id) AS position
FROM categories
"""

PRODUCT_LOOKUP_SQL = """
WITH k AS (SELECT product_id FROM order_items UNION SELECT product_id FROM stock_transactions)
SELECT k.product_id, p.product_id IS NOT NULL AS found, p.product_name, p.sku, p.status, c.category_name
FROM k LEFT JOIN products p ON p.product_id = k.product_id LEFT JOIN categories c ON c.category_id = p.category_id
"""

LINES_WITH_PRICES_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name, p.sku, i.quantity, i.unit_price, i.subtotal,
       p.selling_price AS current_price
FROM order_items i JOIN products p ON p.product_id = i.product_id
"""

ORDER_DETAIL_SQL = f"""
WITH lines AS (
  SELECT i.order_id, list(struct_pack(order_item_id := i.order_item_id, product_id := i.product_id,
                                      product_name := p.product_name, sku := p.sku, quantity := i.quantity,
                                      unit_price := i.unit_price, subtotal := i.subtotal)
                          ORDER BY i.order_item_id) AS items
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id GROUP BY i.order_id)
SELECT o.order_id, o.order_number, o.delivery_status, o.total_amount, c.full_name AS customer_name, d.dealer_name,
       coalesce(lines.items, []) AS items
FROM order_headers o LEFT JOIN {_DISTINCT_CUSTOMERS} c ON c.customer_id = o.customer_id
LEFT JOIN dealers d ON d.dealer_id = o.dealer_id LEFT JOIN lines ON lines.order_id = o.order_id
"""

RETURN_DETAIL_SQL = f"""
WITH lines AS (
  SELECT i.order_id, list(struct_pack(order_item_id := i.order_item_id, product_id := i.product_id,
                                      product_name := p.product_name, sku := p.sku, quantity := i.quantity,
                                      unit_price := i.unit_price, subtotal := i.subtotal)
                          ORDER BY i.order_item_id) AS items
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id GROUP BY i.order_id)
SELECT r.return_id, r.order_id, o.order_number, o.total_amount AS order_total, c.full_name AS customer_name,
       r.return_type, r.status, r.refund_amount, coalesce(lines.items, []) AS order_items
FROM return_requests r JOIN order_headers o ON o.order_id = r.order_id
LEFT JOIN {_DISTINCT_CUSTOMERS} c ON c.customer_id = o.customer_id LEFT JOIN lines ON lines.order_id = r.order_id
"""


# ----------------------------------------------------------------------------- raw materials

MATERIAL_STATUS_ORDER = ("Critical", "Stable", "Warning")


def raw_material_listing(materials: DataFrame, status=None, search: str | None = None,
                         limit: int = 20) -> DataFrame:
    """Raw-material register (material_id, material_name, origin, supplier_name, quantity,
    unit, status, import_date, expiry_date) filtered by status, searched by name, supplier
    or origin, ordered by status alphabetically and then by name (case and accents
    ignored), paged."""
    m = _where_equal(materials, status=status)
    m = _where(m, search_any(["material_name", "supplier_name", "origin"], search))
    return with_pages(m, [F.col("status").asc_nulls_first(), fold(F.col("material_name")).asc_nulls_first(),
                          F.col("material_id")], limit)


def raw_materials_list(spark: SparkSession, folder: str, status=None, search: str | None = None,
                       limit: int = 20) -> DataFrame:
    """The raw-material register by status and name, paged."""
    return raw_material_listing(Tables(spark, folder).raw_materials, status, search, limit)


def listing_totals(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Rows and pages of every paged listing without filters; an empty one has 0 of both."""
    t = Tables(spark, folder)
    listings = {
        "orders": t.order_headers, "customers": t.customers, "products": t.products, "dealers": t.dealers,
        "promotions": t.promotions, "raw_materials": t.raw_materials,
        "stock_movements": t.stock_transactions.join(t.products, "product_id", "left_semi"),
        "returns": t.return_requests.join(t.order_headers, "order_id", "left_semi"),
    }
    totals = [rows.agg(F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("listing"), "total")
              for name, rows in listings.items()]
    return reduce(DataFrame.unionByName, totals).withColumn("pages", paging(F.col("total"), limit))


LISTING_TOTALS_SQL = """
SELECT listing, total, CAST(ceil(total / 20) AS BIGINT) AS pages FROM (
  SELECT 'orders' AS listing, count(*) AS total FROM order_headers
  UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT * FROM customers)
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'dealers', count(*) FROM dealers
  UNION ALL SELECT 'promotions', count(*) FROM promotions
  UNION ALL SELECT 'raw_materials', count(*) FROM raw_materials
  UNION ALL SELECT 'stock_movements', count(*) FROM (SELECT DISTINCT * FROM stock_transactions)
            WHERE product_id IN (SELECT product_id FROM products)
  UNION ALL SELECT 'returns', count(*) FROM return_requests WHERE order_id IN (SELECT order_id FROM order_headers))
"""

MATERIAL_LISTING_SQL = """
SELECT *, CAST(ceil(position / 20) AS BIGINT) AS page FROM (
  SELECT *, row_number() OVER (ORDER BY status, rtrim(replace(strip_accents(lower(material_name)), 'đ', 'd')),
                               material_id) AS position FROM raw_materials)
"""
