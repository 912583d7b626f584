"""Revenue, customer and stock reports.

Every report reads only the columns it needs (pruned at the parquet scan), filters facts
before joining them, aggregates before joining dimensions, and keeps dimension joins to
tables whose size the data promises to be bounded (categories, products, dealers) as
broadcasts.  Top-k reports use ``orderBy(...).limit(k)``, which Spark executes as a
distributed take-ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.numeric import half_up_ratio
from merchflow.functions.rules import DEFAULT_AS_OF, POLICY, as_timestamp, day_range, is_live
from merchflow.operators.single_rows import side_by_side
from merchflow.sources.tables import Tables


def _as_of(as_of) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def _dates(as_of, days, date_from, date_to) -> tuple[dt.date, dt.date]:
    day = _as_of(as_of).date()
    lo = date_from if date_from is not None else day - dt.timedelta(days=days)
    hi = date_to if date_to is not None else day
    lo = dt.date.fromisoformat(lo) if isinstance(lo, str) else lo
    hi = dt.date.fromisoformat(hi) if isinstance(hi, str) else hi
    return lo, hi


# ----------------------------------------------------------------------------- dashboard

def dashboard(orders: DataFrame, customers: DataFrame, products: DataFrame, dealers: DataFrame,
              as_of=DEFAULT_AS_OF, low_stock: int = POLICY.low_stock) -> DataFrame:
    """One-row operations dashboard; one conditional aggregate per table (one scan each)."""
    now = _as_of(as_of)
    today = now.date()
    month_start = today.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    live = is_live()
    in_today = day_range("ordered_at", today, today)
    in_month = day_range("ordered_at", month_start, next_month - dt.timedelta(days=1))
    money = "decimal(22,2)"

    o = orders.agg(
        F.coalesce(F.sum(F.when(live & in_today, F.col("total_amount"))), F.lit(0)).cast(money).alias("revenue_today"),
        F.count_if(live & in_today).alias("orders_today"),
        F.coalesce(F.sum(F.when(live & in_month, F.col("total_amount"))), F.lit(0)).cast(money).alias("revenue_month"),
        F.count_if(live & in_month).alias("orders_month"),
        F.count_if(F.col("delivery_status") == "Pending").alias("pending_orders"),
    )
    created_today = day_range("created_at", today, today)
    c = customers.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.when(F.count(F.lit(1)) > 0,
               F.count_distinct(F.when(created_today, F.col("customer_id")))).alias("new_customers_today"),
    )
    p = products.agg(
        F.count_if((F.col("stock_quantity") <= low_stock) & (F.col("status") != "Discontinued"))
        .alias("low_stock_products"),
    )
    active = F.col("partner_status") == "Active"
    d = dealers.agg(
        F.coalesce(F.sum(F.when(active, F.col("debt_amount"))), F.lit(0)).cast("decimal(28,2)")
        .alias("total_dealer_debt"),
        F.when(F.count_if(active) > 0, F.count_if(active & (F.col("debt_status") == "Overdue")))
        .alias("overdue_dealers"),
    )
    return side_by_side(o, c, p, d).select(
        "revenue_today", "orders_today", "revenue_month", "orders_month", "total_customers",
        "new_customers_today", "pending_orders", "low_stock_products", "total_dealer_debt", "overdue_dealers")


def dashboard_kpis(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row dashboard: today's and this month's live revenue, customers, stock, dealer debt."""
    t = Tables(spark, folder)
    return dashboard(t.order_headers, t.customers, t.products, t.dealers, as_of)


# ----------------------------------------------------------------------------- revenue

def monthly_revenue(orders: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Live revenue per calendar month since ``as_of`` minus ``months`` months (same time of day)."""
    cut = as_timestamp(_as_of(as_of)) - F.make_ym_interval(F.lit(0), F.lit(int(months)))
    return (
        orders.where(is_live() & (F.col("ordered_at") >= cut))
        .groupBy(F.date_format("ordered_at", "yyyy-MM").alias("month"))
        .agg(
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("shipping_fee").cast("decimal(22,2)").alias("shipping_revenue"),
        )
        .orderBy("month")
    )


def revenue_monthly(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Live revenue, orders and shipping revenue per month over the last ``months`` months."""
    return monthly_revenue(Tables(spark, folder).order_headers, as_of, months)


def channel_revenue(orders: DataFrame, date_from, date_to) -> DataFrame:
    agg = (
        orders.where(is_live() & day_range("ordered_at", date_from, date_to))
        .groupBy("sales_channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    )
    return agg.withColumn(
        "avg_order_value", half_up_ratio(F.col("revenue"), F.col("orders"), 2, "decimal(16,2)")
    ).orderBy(F.col("revenue").desc(), F.col("sales_channel"))


def revenue_by_channel(spark: SparkSession, folder: str, date_from=None, date_to=None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live orders, revenue and average order value per channel (default: last 30 days)."""
    lo, hi = _dates(as_of, 30, date_from, date_to)
    return channel_revenue(Tables(spark, folder).order_headers, lo, hi)


def product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame,
                    date_from, date_to, limit: int = 20) -> DataFrame:
    live_ids = orders.where(is_live() & day_range("ordered_at", date_from, date_to)).select("order_id")
    per_product = (
        items.join(live_ids, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units_sold"),
             F.sum("subtotal").cast("decimal(22,2)").alias("revenue"))
    )
    cats = categories.select("category_id", "category_name")
    return (
        per_product.join(products.select("product_id", "product_name", "sku", "category_id"),
                         "product_id")
        .join(cats, "category_id", "left")
        .select("product_id", "product_name", "sku", "category_name", "units_sold", "revenue")
        .orderBy(F.col("revenue").desc(), F.col("product_id"))
        .limit(int(limit))
    )


def revenue_by_product(spark: SparkSession, folder: str, date_from=None, date_to=None, limit: int = 20,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top products by line revenue of live orders (default: last 30 days, top 20)."""
    t = Tables(spark, folder)
    lo, hi = _dates(as_of, 30, date_from, date_to)
    return product_revenue(t.order_headers, t.order_items, t.products, t.categories, lo, hi, limit)


# ----------------------------------------------------------------------------- customers

def segment_mix(customers: DataFrame) -> DataFrame:
    per = customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("count"), F.sum("loyalty_points_balance").alias("_points"))
    total = F.sum("count").over(Window.partitionBy())  # over one row per segment value
    return (
        per.withColumn("_total", total)
        .select(
            "segment", "count",
            half_up_ratio(F.col("count") * 100, F.col("_total"), 2, "decimal(5,2)").alias("percentage"),
            half_up_ratio(F.col("_points"), F.col("count"), 1, "decimal(14,1)").alias("avg_loyalty_points"),
        )
        .orderBy(F.col("count").desc(), F.col("segment"))
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count, share and mean points per segment."""
    return segment_mix(Tables(spark, folder).customers)


def rfm(customers: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    day = _as_of(as_of).date()
    per = (
        orders.where(is_live())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("frequency"),
             F.sum("total_amount").cast("decimal(22,2)").alias("monetary"),
             F.max("ordered_at").alias("last_order_at"))
    )
    return (
        customers.select("customer_id", "full_name", "email", "segment", "loyalty_points_balance")
        .join(per, "customer_id")
        .select(
            "customer_id", "full_name", "email", "segment", "loyalty_points_balance",
            F.datediff(F.lit(day), F.to_date("last_order_at")).alias("recency_days"),
            "frequency", "monetary",
            half_up_ratio(F.col("monetary"), F.col("frequency"), 2, "decimal(16,2)").alias("avg_order_value"),
            "last_order_at",
        )
        .orderBy(F.col("monetary").desc(), F.col("customer_id"))
        .limit(int(limit))
    )


def customer_rfm(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    """Recency, frequency and monetary value of customers with live orders; top by spend."""
    t = Tables(spark, folder)
    return rfm(t.customers, t.order_headers, as_of, limit)


def top_spenders(customers: DataFrame, orders: DataFrame, date_from, date_to, limit: int = 10) -> DataFrame:
    per = (
        orders.where(is_live() & day_range("ordered_at", date_from, date_to))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"))
    )
    return (
        customers.select("customer_id", "full_name", "email", "phone_number", "segment")
        .join(per, "customer_id")
        .orderBy(F.col("total_spent").desc(), F.col("customer_id"))
        .limit(int(limit))
    )


def top_customers(spark: SparkSession, folder: str, date_from=None, date_to=None, limit: int = 10,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers with the highest live spend (default: last 90 days, top 10)."""
    t = Tables(spark, folder)
    lo, hi = _dates(as_of, 90, date_from, date_to)
    return top_spenders(t.customers, t.order_headers, lo, hi, limit)


def order_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    per = (
        orders.where(F.col("delivery_status") != "Cancelled")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
             F.max("ordered_at").alias("last_order_at"))
    )
    return (
        customers.select("customer_id", "full_name", "email", "segment")
        .join(per, "customer_id", "left")
        .select(
            "customer_id", "full_name", "email", "segment",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce("total_spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
            "last_order_at",
        )
    )


def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with order count, spend and last order time (all but cancelled orders)."""
    t = Tables(spark, folder)
    return order_stats(t.customers, t.order_headers)


# ----------------------------------------------------------------------------- stock

def stock_summary(products: DataFrame) -> DataFrame:
    sellable = products.where(F.col("status") != "Discontinued")
    q = F.col("stock_quantity")

    def bucket(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return sellable.agg(
        bucket(q == 0).alias("out_of_stock"),
        bucket(q.between(1, POLICY.critical_stock)).alias("critical"),
        bucket(q.between(POLICY.critical_stock + 1, POLICY.low_stock)).alias("warning"),
    )


def low_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of sellable products out of stock, critical (1-10) and warning (11-20)."""
    return stock_summary(Tables(spark, folder).products)


def alert_level(stock) -> "F.Column":
    return (F.when(stock == 0, "Critical").when(stock <= POLICY.critical_stock, "High").otherwise("Medium"))


def stock_alerts(products: DataFrame, categories: DataFrame, threshold: int = POLICY.low_stock) -> DataFrame:
    return (
        products.where((F.col("status") != "Discontinued") & (F.col("stock_quantity") <= threshold))
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .select("product_id", "product_name", "sku", "stock_quantity", "status", "category_name",
                alert_level(F.col("stock_quantity")).alias("alert_level"))
        .orderBy("stock_quantity", "product_id")
    )


def inventory_alerts(spark: SparkSession, folder: str, threshold: int = POLICY.low_stock) -> DataFrame:
    """Sellable products at or below the stock threshold with category and alert level."""
    t = Tables(spark, folder)
    return stock_alerts(t.products, t.categories, threshold)


# ----------------------------------------------------------------------------- orders

def return_labels(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """'None', 'Fully Returned' or 'Partial Returned' for every order."""
    per = returns.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max((F.col("return_type") == "full").cast("int")).alias("_full"))
    return orders.select("order_id").join(per, "order_id", "left").select(
        "order_id",
        F.when(F.col("_n").isNull(), "None").when(F.col("_full") == 1, "Fully Returned")
        .otherwise("Partial Returned").alias("return_status"),
    )


def order_return_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return status label of every order from its return requests."""
    t = Tables(spark, folder)
    return return_labels(t.order_headers, t.return_requests)


def delivery_status_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders")).orderBy("delivery_status")


def distinct_delivery_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery status values present in orders (legacy values included) with their counts."""
    return delivery_status_counts(Tables(spark, folder).order_headers)


# ----------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of what the reports return at the default parameters
# (as_of 2025-12-31 23:59:59), over the tables registered as views by name.  Averages
# round half up in integers so they do not depend on floating point.

_LIVE = "delivery_status NOT IN ('Cancelled', 'Returned')"
_CUSTOMERS = "(SELECT DISTINCT * FROM customers)"

MONTHLY_LIVE_REVENUE_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       count(*) AS orders, CAST(sum(shipping_fee) AS DECIMAL(22,2)) AS shipping_revenue
FROM order_headers
WHERE {_LIVE} AND ordered_at >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 12 MONTH
GROUP BY 1 ORDER BY 1
"""

CHANNEL_REVENUE_SQL = f"""
WITH a AS (
  SELECT sales_channel, count(*) AS orders, sum(total_amount) AS revenue,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
  FROM order_headers
  WHERE {_LIVE} AND CAST(ordered_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  GROUP BY sales_channel)
SELECT sales_channel, orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100 AS DECIMAL(16,2)) AS avg_order_value
FROM a ORDER BY revenue DESC, sales_channel
"""

PRODUCT_REVENUE_SQL = f"""
SELECT i.product_id, p.product_name, p.sku, c.category_name, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.subtotal) AS DECIMAL(22,2)) AS revenue
FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id LEFT JOIN categories c ON c.category_id = p.category_id
WHERE o.{_LIVE} AND CAST(o.ordered_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
GROUP BY ALL ORDER BY revenue DESC, i.product_id LIMIT 20
"""

SEGMENT_MIX_SQL = f"""
WITH c AS {_CUSTOMERS}, s AS (
  SELECT segment, count(*) AS cnt, sum(loyalty_points_balance) AS pts FROM c GROUP BY segment),
t AS (SELECT sum(cnt) AS total FROM s)
SELECT segment, cnt AS count,
       CAST(((2 * 10000 * cnt + total) // (2 * total)) / 100 AS DECIMAL(5,2)) AS percentage,
       CAST(sign(pts) * ((2 * 10 * abs(pts) + cnt) // (2 * cnt)) / 10 AS DECIMAL(14,1)) AS avg_loyalty_points
FROM s, t ORDER BY count DESC, segment
"""

CUSTOMER_RFM_SQL = f"""
WITH o AS (
  SELECT customer_id, count(*) AS frequency, sum(total_amount) AS monetary, max(ordered_at) AS last_order_at
  FROM order_headers WHERE {_LIVE} GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.email, c.segment, c.loyalty_points_balance,
       CAST(DATE '2025-12-31' - CAST(o.last_order_at AS DATE) AS INTEGER) AS recency_days,
       o.frequency, CAST(o.monetary AS DECIMAL(22,2)) AS monetary,
       CAST(sign(o.monetary) * ((2 * abs(CAST(o.monetary * 100 AS HUGEINT)) + o.frequency) // (2 * o.frequency)) / 100
            AS DECIMAL(16,2)) AS avg_order_value,
       o.last_order_at
FROM {_CUSTOMERS} c JOIN o ON o.customer_id = c.customer_id
ORDER BY monetary DESC, customer_id LIMIT 50
"""

TOP_SPENDERS_SQL = f"""
WITH o AS (
  SELECT customer_id, count(*) AS orders, sum(total_amount) AS total_spent FROM order_headers
  WHERE {_LIVE} AND CAST(ordered_at AS DATE) BETWEEN DATE '2025-10-02' AND DATE '2025-12-31'
  GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.email, c.phone_number, c.segment, o.orders,
       CAST(o.total_spent AS DECIMAL(22,2)) AS total_spent
FROM {_CUSTOMERS} c JOIN o ON o.customer_id = c.customer_id
ORDER BY total_spent DESC, customer_id LIMIT 10
"""

STOCK_SUMMARY_SQL = """
SELECT CAST(sum(CASE WHEN stock_quantity = 0 THEN 1 ELSE 0 END) AS BIGINT) AS out_of_stock,
       CAST(sum(CASE WHEN stock_quantity BETWEEN 1 AND 10 THEN 1 ELSE 0 END) AS BIGINT) AS critical,
       CAST(sum(CASE WHEN stock_quantity BETWEEN 11 AND 20 THEN 1 ELSE 0 END) AS BIGINT) AS warning
FROM products WHERE status <> 'Discontinued'
"""

STOCK_ALERTS_SQL = """
SELECT p.product_id, p.product_name, p.sku, p.stock_quantity, p.status, c.category_name,
       CASE WHEN p.stock_quantity = 0 THEN 'Critical' WHEN p.stock_quantity <= 10 THEN 'High' ELSE 'Medium' END
         AS alert_level
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
WHERE p.status <> 'Discontinued' AND p.stock_quantity <= 20
ORDER BY p.stock_quantity, p.product_id
"""

CUSTOMER_ORDER_STATS_SQL = f"""
WITH o AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s, max(ordered_at) AS last_order_at
  FROM order_headers WHERE delivery_status <> 'Cancelled' GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.email, c.segment, coalesce(o.n, 0) AS total_orders,
       CAST(coalesce(o.s, 0) AS DECIMAL(22,2)) AS total_spent, o.last_order_at
FROM {_CUSTOMERS} c LEFT JOIN o ON o.customer_id = c.customer_id
"""

RETURN_LABELS_SQL = """
SELECT o.order_id,
       CASE WHEN r.n IS NULL THEN 'None' WHEN r.full > 0 THEN 'Fully Returned' ELSE 'Partial Returned' END
         AS return_status
FROM order_headers o LEFT JOIN (
  SELECT order_id, count(*) AS n, count(*) FILTER (WHERE return_type = 'full') AS full
  FROM return_requests GROUP BY order_id) r ON r.order_id = o.order_id
"""

DELIVERY_STATUS_COUNTS_SQL = """
SELECT delivery_status, count(*) AS orders FROM order_headers GROUP BY delivery_status ORDER BY delivery_status
"""

DASHBOARD_SQL = f"""
SELECT
  (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM order_headers
     WHERE {_LIVE} AND CAST(ordered_at AS DATE) = DATE '2025-12-31') AS revenue_today,
  (SELECT count(*) FROM order_headers WHERE {_LIVE} AND CAST(ordered_at AS DATE) = DATE '2025-12-31')
     AS orders_today,
  (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM order_headers
     WHERE {_LIVE} AND CAST(ordered_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS revenue_month,
  (SELECT count(*) FROM order_headers
     WHERE {_LIVE} AND CAST(ordered_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS orders_month,
  (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE
            count(DISTINCT CASE WHEN CAST(created_at AS DATE) = DATE '2025-12-31' THEN customer_id END) END
     FROM customers) AS new_customers_today,
  (SELECT count(*) FROM order_headers WHERE delivery_status = 'Pending') AS pending_orders,
  (SELECT count(*) FROM products WHERE stock_quantity <= 20 AND status <> 'Discontinued') AS low_stock_products,
  (SELECT CAST(coalesce(sum(debt_amount), 0) AS DECIMAL(28,2)) FROM dealers WHERE partner_status = 'Active')
     AS total_dealer_debt,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE debt_status = 'Overdue') END
     FROM dealers WHERE partner_status = 'Active') AS overdue_dealers
"""
