"""Whole-order stock allocation: replaying orders against opening stock.

An order is accepted only if every product it asks for still has enough stock, and then
all its demand is deducted together; a refused order deducts nothing.  Orders couple
products, so a per-product fold is not enough: they go through ``operators.claims``.

Products with stock for all that is asked of them refuse nobody, so they are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.claims import settled_claims
from merchflow.sources.sinks import default_target
from merchflow.sources.tables import Tables


def allocate(orders: DataFrame, items: DataFrame, products: DataFrame):
    """Return (decisions, closing_stock).

    decisions: order_id, accepted, reason ('unknown_product', 'discontinued',
    'insufficient_stock' or null) for every order with at least one line.
    closing_stock: product_id, closing_stock for every product.
    """
    o = orders.select("order_id", "ordered_at")
    demand = items.join(o, "order_id").groupBy("order_id", "ordered_at", "product_id") \
        .agg(F.sum("quantity").cast("long").alias("demand"))
    p = products.select("product_id", F.col("stock_quantity").cast("long").alias("stock"),
                        (F.col("status") == "Discontinued").alias("_disc"), F.lit(True).alias("_known"))
    flagged = demand.join(p, "product_id", "left").checkpoint()
    static = flagged.groupBy("order_id").agg(
        F.max(F.col("_known").isNull().cast("int")).alias("_unknown"),
        F.max(F.coalesce(F.col("_disc"), F.lit(False)).cast("int")).alias("_disc"))
    static_reason = F.when(F.col("_unknown") == 1, "unknown_product").when(F.col("_disc") == 1, "discontinued")
    static = static.select("order_id", static_reason.alias("_static")).checkpoint()
    live = flagged.join(static.where(F.col("_static").isNull()), "order_id", "left_semi")

    # A product with stock for all that is asked of it refuses nobody.
    short = live.groupBy("product_id").agg(F.sum(F.greatest("demand", F.lit(0))).alias("_asked"),
                                           F.max("stock").alias("_stock")).where("_asked > _stock").checkpoint()
    nobody = F.lit(None).cast("long").alias("owner")
    claims = live.join(short, "product_id", "left_semi").select(
        "ordered_at", F.col("order_id").alias("request"), nobody, F.col("product_id").alias("key"),
        F.col("demand").alias("need"), F.lit(False).alias("ends"))
    opening = short.select(nobody, F.col("product_id").alias("key"), F.col("_stock").alias("amount"))
    refused = settled_claims(claims, opening, ["ordered_at"]).where("NOT accepted").select(
        F.col("request").alias("order_id"), F.lit("insufficient_stock").alias("_short"))
    reason = F.coalesce("_static", "_short")
    decisions = static.join(refused, "order_id", "left").select(
        "order_id", reason.isNull().alias("accepted"), reason.alias("reason")).checkpoint()
    taken = flagged.join(decisions.where("accepted"), "order_id", "left_semi") \
        .groupBy("product_id").agg(F.sum("demand").alias("_taken"))
    closing = products.select("product_id", "stock_quantity").join(taken, "product_id", "left").select(
        "product_id", (F.col("stock_quantity") - F.coalesce("_taken", F.lit(0))).cast("long").alias("closing_stock"))
    return decisions, closing


def allocate_order_stock(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replay stored orders as placement requests against opening stock, all lines at once;
    the closing stock per product is written beside the decisions."""
    t = Tables(spark, folder)
    out = target or default_target(spark, "allocate-order-stock")
    decisions, closing = allocate(t.order_headers, t.order_items, t.products)
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    closing.write.mode("overwrite").parquet(f"{out}/closing_stock")
    return spark.read.parquet(f"{out}/decisions")


def allocation_closing_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Closing stock per product after the whole-order allocation replay."""
    t = Tables(spark, folder)
    _decisions, closing = allocate(t.order_headers, t.order_items, t.products)
    return closing


# Sequential replay in DuckDB: one recursion step per order in time order, carrying the
# stock of every product as a list indexed by product rank.
WHOLE_ORDER_REPLAY_SQL = """
WITH RECURSIVE p AS (
  SELECT product_id, stock_quantity, status, row_number() OVER (ORDER BY product_id) AS ix FROM products),
dem AS (
  SELECT i.order_id, o.ordered_at, i.product_id, sum(i.quantity) AS q
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id GROUP BY ALL),
req AS (
  SELECT dem.order_id, dem.ordered_at,
         bool_or(p.product_id IS NULL) AS unknown, bool_or(coalesce(p.status = 'Discontinued', false)) AS disc,
         list(struct_pack(ix := p.ix, q := dem.q)) AS lines
  FROM dem LEFT JOIN p ON p.product_id = dem.product_id GROUP BY dem.order_id, dem.ordered_at),
ranked AS (SELECT *, row_number() OVER (ORDER BY ordered_at, order_id) AS rn FROM req),
s AS (
  SELECT CAST(0 AS BIGINT) AS rn, (SELECT list(CAST(stock_quantity AS BIGINT) ORDER BY ix) FROM p) AS stock,
         CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS VARCHAR) AS reason
  UNION ALL
  SELECT ranked.rn,
         CASE WHEN d.reason IS NULL
              THEN list_transform(s.stock, lambda v, i: v - coalesce(list_sum(
                     list_transform(list_filter(ranked.lines, lambda l: l.ix = i), lambda l: l.q)), 0))
              ELSE s.stock END,
         ranked.order_id, d.reason
  FROM s JOIN ranked ON ranked.rn = s.rn + 1,
       LATERAL (SELECT CASE WHEN ranked.unknown THEN 'unknown_product' WHEN ranked.disc THEN 'discontinued'
                            WHEN NOT list_bool_and(list_transform(ranked.lines, lambda l: l.q <= s.stock[l.ix]))
                              THEN 'insufficient_stock' END AS reason) d)
SELECT order_id, reason IS NULL AS accepted, reason FROM s WHERE rn > 0
"""
