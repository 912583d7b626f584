"""Analyses over the whole order history: profit, retention, baskets, demand, people, recalls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.numeric import half_up_ratio
from merchflow.functions.rules import is_live
from merchflow.functions.text import fold
from merchflow.plans.masterdata import merged_customers
from merchflow.sources.sinks import default_target, written
from merchflow.sources.tables import Tables, month_of

MONEY = "decimal(28,2)"


# ----------------------------------------------------------------------------- profit

def profit_by_month(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Gross profit per month and channel; refunds count when and where they were completed."""
    live = orders.where(is_live()).select("order_id", month_of("ordered_at").alias("month"), "sales_channel",
                                          "shipping_fee", "loyalty_discount")
    keys = ["month", "sales_channel"]
    heads = live.groupBy(*keys).agg(F.sum("shipping_fee").alias("shipping"), F.sum("loyalty_discount").alias("discounts"))
    cost = F.coalesce("cost_price", F.lit(0)) * F.col("quantity")
    lines = (items.select("order_id", "product_id", "quantity", "subtotal")
             .join(products.select("product_id", "cost_price"), "product_id", "left")
             .groupBy("order_id").agg(F.sum("subtotal").alias("sales"), F.sum(cost).alias("cost_of_goods"))
             .join(live.select("order_id", *keys), "order_id")
             .groupBy(*keys).agg(F.sum("sales").alias("sales"), F.sum("cost_of_goods").alias("cost_of_goods")))
    refunds = (returns.where("status = 'completed' AND refund_amount IS NOT NULL AND completed_at IS NOT NULL")
               .select("order_id", month_of("completed_at").alias("month"), "refund_amount")
               .join(orders.select("order_id", "sales_channel"), "order_id")
               .groupBy(*keys).agg(F.sum("refund_amount").alias("refunds")))
    both = heads.unionByName(lines, allowMissingColumns=True).unionByName(refunds, allowMissingColumns=True)
    sums = both.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in (
        "sales", "shipping", "discounts", "cost_of_goods", "refunds")])
    return sums.withColumn("gross_profit", F.expr("sales + shipping - discounts - cost_of_goods - refunds").cast(MONEY))


def monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, shipping, discounts, cost of goods, refunds and gross profit per month and channel."""
    t = Tables(spark, folder)
    return profit_by_month(t.order_headers, t.order_items, t.products, t.return_requests)


# ----------------------------------------------------------------------------- retention

def cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and month after it: who came back, and what they spent."""
    number = F.year("ordered_at") * 12 + F.month("ordered_at") - 1
    months = orders.where(is_live()).groupBy("customer_id", number.alias("month")).agg(F.sum("total_amount").alias("spent"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = (months.join(first, "customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(22,2)").alias("revenue")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    name = F.concat(F.lpad(F.floor(F.col("cohort") / 12).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad((F.col("cohort") % 12 + 1).cast("string"), 2, "0"))
    return active.join(sizes, "cohort").select(
        name.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_size",
        "active_customers", half_up_ratio(F.col("active_customers") * 100, F.col("cohort_size"), 2, "decimal(5,2)")
        .alias("retention_pct"), "revenue")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month's newcomers ordered in every month after."""
    return cohorts(Tables(spark, folder).order_headers)


# ----------------------------------------------------------------------------- baskets

def product_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Products that share a basket, and how much more often than by chance."""
    lines = items.select("order_id", "product_id").join(orders.where(is_live()).select("order_id"), "order_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    pairs = (baskets.select(F.posexplode("products").alias("place", "product_a"), "products")
             .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.count()
    a, b = (single.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products bought in one order, with its lift."""
    t = Tables(spark, folder)
    return product_pairs(t.order_headers, t.order_items)


# ----------------------------------------------------------------------------- demand

#: Months before a forecast that it rests on, and past months that are forecast as proof.
HISTORY_MONTHS = 12
PROOF_MONTHS = 12


def expected_units(orders: DataFrame, items: DataFrame, products: DataFrame, month: str) -> DataFrame:
    """Units of each product expected in ``month`` and in the months before it.

    The forecast is the median of the twelve months before: a bulk order of a dealer moves a
    mean for a year, but hardly a median, which also has the smallest absolute error.
    """
    coming = dt.date.fromisoformat(f"{month}-01")
    back = HISTORY_MONTHS + PROOF_MONTHS
    number = coming.year * 12 + coming.month - 1
    ago = F.lit(number) - (F.year("ordered_at") * 12 + F.month("ordered_at") - 1)
    recent = orders.where(is_live() & (F.col("ordered_at") < F.lit(coming))
                          & (F.col("ordered_at") >= F.add_months(F.lit(coming), -back))).select("order_id", ago.alias("ago"))
    units = items.select("order_id", "product_id", "quantity").join(recent, "order_id").groupBy("product_id").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("quantity"))), F.lit(0)) for i in range(1, back + 1)])
        .alias("units"))
    nothing = F.array_repeat(F.lit(0).cast("long"), back)
    known = products.select("product_id").join(units, "product_id", "left").select(
        "product_id", F.coalesce("units", nothing).alias("units"),
        F.explode(F.sequence(F.lit(0), F.lit(PROOF_MONTHS))).alias("before"))
    history = F.sort_array(F.slice("units", F.col("before") + 1, HISTORY_MONTHS))
    middle = HISTORY_MONTHS // 2
    return known.select(
        "product_id", F.date_format(F.add_months(F.lit(coming), -F.col("before")), "yyyy-MM").alias("month"),
        ((history[middle - 1] + history[middle]) / 2).alias("forecast"))


def forecast_demand(spark: SparkSession, folder: str, month: str = "2026-01") -> DataFrame:
    """Units that each product will sell in ``month``, with the twelve months before as proof."""
    t = Tables(spark, folder)
    return expected_units(t.order_headers, t.order_items, t.products, month)


# ----------------------------------------------------------------------------- people

def profiles(customers: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per person: the records, points, live orders and returns of all their customer ids."""
    people = merged_customers(customers).select("customer_id", "master_id")
    back = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("returns"))
    live = is_live()
    bought = orders.join(back, "order_id", "left").groupBy("customer_id").agg(
        F.count_if(live).alias("orders"), F.sum(F.when(live, F.col("total_amount"))).alias("total_spent"),
        F.max(F.when(live, F.col("ordered_at"))).alias("last_order_at"), F.sum("returns").alias("returns"))
    points = customers.select("customer_id", F.col("loyalty_points_balance").alias("points"))

    def total(column: str, kind: str = "long") -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    return people.join(points, "customer_id").join(bought, "customer_id", "left").groupBy("master_id").agg(
        F.count(F.lit(1)).alias("records"), total("points"), total("orders"), total("total_spent", "decimal(22,2)"),
        F.max("last_order_at").alias("last_order_at"), total("returns"))


def person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spending, points and returns of every real person, however often they are recorded."""
    t = Tables(spark, folder)
    return profiles(t.customers, t.order_headers, t.return_requests)


# ----------------------------------------------------------------------------- recalls

def recall_list(materials: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders with a product that contains a material, per material, order and product."""
    contains = materials_in_products(materials, products)
    delivered = orders.where(F.col("delivery_status") == "Delivered").select("order_id", "customer_id")
    sold = items.groupBy("order_id", "product_id").agg(F.sum("quantity").cast("long").alias("units")).join(delivered, "order_id")
    return contains.join(sold, "product_id").select("material_id", "order_id", "product_id", "customer_id", "units")


def _name_key(name: F.Column) -> F.Column:
    return fold(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def materials_in_products(materials: DataFrame, products: DataFrame) -> DataFrame:
    """(material_id, product_id) for every material named among a product's ingredients."""
    parts = products.select("product_id", F.explode(F.split("ingredients", ",")).alias("part")).select(
        "product_id", _name_key(F.col("part")).alias("name")).where("name <> ''").distinct()
    return materials.select("material_id", _name_key(F.col("material_name")).alias("name")).join(parts, "name") \
        .select("material_id", "product_id")


def traced(materials: DataFrame, products: DataFrame, recalls: DataFrame) -> DataFrame:
    """Products, orders, customers and units per material, from the recall list."""
    made = materials_in_products(materials, products).groupBy("material_id").agg(F.count(F.lit(1)).alias("products"))
    # An order has one customer, so orders and then customers are counted without a distinct.
    per_order = recalls.groupBy("material_id", "customer_id", "order_id").agg(F.sum("units").alias("units"))
    per_customer = per_order.groupBy("material_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
    reached = per_customer.groupBy("material_id").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("units").alias("units"))
    return materials.select("material_id").join(made, "material_id", "left").join(reached, "material_id", "left").select(
        "material_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("products", "orders", "customers", "units")])


def trace_materials(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Who received products with each raw material; writes the recall list to ``target``."""
    t = Tables(spark, folder)
    recalls = written(recall_list(t.raw_materials, t.products, t.order_headers, t.order_items),
                      f"{target or default_target(spark, 'trace-materials')}/recall_list")
    return traced(t.raw_materials, t.products, recalls)


# ----------------------------------------------------------------------------- reference SQL

_LIVE = "delivery_status NOT IN ('Cancelled', 'Returned')"

PROFIT_SQL = f"""
WITH p AS (
  SELECT strftime(ordered_at, '%Y-%m') AS month, sales_channel, 0 AS sales, shipping_fee AS shipping,
         loyalty_discount AS discounts, 0 AS cost, 0 AS refunds FROM order_headers WHERE {_LIVE}
  UNION ALL
  SELECT strftime(ordered_at, '%Y-%m'), sales_channel, subtotal, 0, 0, quantity * coalesce(cost_price, 0), 0
  FROM order_items JOIN order_headers USING (order_id) LEFT JOIN products USING (product_id) WHERE {_LIVE}
  UNION ALL
  SELECT strftime(completed_at, '%Y-%m'), o.sales_channel, 0, 0, 0, 0, refund_amount
  FROM return_requests r JOIN order_headers o USING (order_id)
  WHERE r.status = 'completed' AND refund_amount IS NOT NULL AND completed_at IS NOT NULL)
SELECT month, sales_channel, sum(sales) AS sales, sum(shipping) AS shipping, sum(discounts) AS discounts,
       sum(cost) AS cost_of_goods, sum(refunds) AS refunds,
       sum(sales) + sum(shipping) - sum(discounts) - sum(cost) - sum(refunds) AS gross_profit
FROM p GROUP BY ALL
"""

RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, date_trunc('month', ordered_at) AS m, total_amount FROM order_headers WHERE {_LIVE}),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY ALL),
s AS (SELECT c, count(*) AS size FROM f GROUP BY ALL)
SELECT strftime(c, '%Y-%m') AS cohort_month, datediff('month', c, m) AS months_since, any_value(size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       CAST(floor(20000 * count(DISTINCT customer_id) / any_value(size) / 2 + 0.5) / 100 AS DECIMAL(5,2)) AS retention_pct,
       sum(total_amount) AS revenue
FROM o JOIN f USING (customer_id) JOIN s USING (c) GROUP BY c, m
"""

PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items JOIN order_headers USING (order_id) WHERE {_LIVE}),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y USING (order_id)
      WHERE x.product_id < y.product_id GROUP BY ALL)
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_together, na.n AS orders_a, nb.n AS orders_b,
       p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = p.a JOIN n nb ON nb.product_id = p.b
"""

RECALL_COUNTS_SQL = """
WITH k AS (
  SELECT DISTINCT material_id, product_id
  FROM (SELECT product_id, unnest(string_split(ingredients, ',')) AS part FROM products) JOIN raw_materials
    ON replace(strip_accents(lower(trim(part))), 'đ', 'd') = replace(strip_accents(lower(trim(material_name))), 'đ', 'd')
  WHERE trim(part) <> ''),
s AS (SELECT material_id, order_id, customer_id, quantity FROM k JOIN order_items USING (product_id)
      JOIN order_headers USING (order_id) WHERE delivery_status = 'Delivered')
SELECT material_id, (SELECT count(*) FROM k WHERE k.material_id = m.material_id) AS products,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, coalesce(sum(s.quantity), 0) AS units
FROM raw_materials m LEFT JOIN s USING (material_id) GROUP BY material_id
"""

PROFILES_SQL = f"""
WITH RECURSIVE c AS (SELECT DISTINCT customer_id, lower(trim(email)) AS e, loyalty_points_balance AS points,
    regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^84', '0') AS p FROM customers),
l AS (SELECT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b ON a.e = b.e AND a.e <> ''
      UNION SELECT a.customer_id, b.customer_id FROM c a JOIN c b ON a.p = b.p AND a.p <> ''),
r AS (SELECT customer_id AS a, customer_id AS b FROM c UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
m AS (SELECT a AS customer_id, min(b) AS master_id FROM r GROUP BY ALL),
o AS (SELECT customer_id, count(*) FILTER ({_LIVE}) AS orders, sum(total_amount) FILTER ({_LIVE}) AS spent,
             max(ordered_at) FILTER ({_LIVE}) AS last, sum(n) AS returns
      FROM order_headers LEFT JOIN (SELECT order_id, count(*) AS n FROM return_requests GROUP BY ALL) USING (order_id)
      GROUP BY ALL)
SELECT master_id, count(*) AS records, sum(points) AS points, coalesce(sum(orders), 0) AS orders,
       coalesce(sum(spent), 0) AS total_spent, max(last) AS last_order_at, coalesce(sum(returns), 0) AS returns
FROM m JOIN c USING (customer_id) LEFT JOIN o USING (customer_id) GROUP BY ALL
"""
