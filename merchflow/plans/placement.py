"""Placing and cancelling orders in bulk, and resolving who buys.

``place_orders`` composes the request checks into one all-or-nothing decision per order:
shape, buyer, line pricing, total, dealer invoice, then whole-order stock allocation among
the orders that passed everything else.  Each rejected order carries the first rule it
failed.  Only accepted orders produce order rows, lines, stock deductions and invoices.
Requests are two tables: headers (one row per request, ``order_id`` as its sequence) and
lines (order_id, product_id, quantity, optional unit_price override).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.rules import DEFAULT_AS_OF, as_timestamp
from merchflow.functions.text import fold_key
from merchflow.plans.allocation import allocate
from merchflow.plans.orders import line_prices, number_columns, payment_columns, request_checks
from merchflow.plans.stock import restored_levels
from merchflow.session import checkpoint_dir
from merchflow.sources.sinks import default_target
from merchflow.sources.tables import Tables


def _as_of(as_of) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def place(headers: DataFrame, lines: DataFrame, customers: DataFrame, dealers: DataFrame,
          products: DataFrame) -> dict[str, DataFrame]:
    """Decide every request and derive what accepted ones write.

    Returns ``decisions`` (order_id, accepted, reason, total, order_number, payment_method,
    payment_status), ``orders``, ``lines``, ``stock_out`` and ``invoices``.
    """
    checkpoint_dir(headers.sparkSession)
    cust = customers.select("customer_id", F.col("customer_type").alias("_ctype"), F.lit(True).alias("_ck"))
    dlr = dealers.select("dealer_id", F.lit(True).alias("_dk"))
    shape = request_checks(headers, lines, (
        "customer_id", "dealer_id", "user_id", "sales_channel", "payment_method", "payment_confirmed", "shipping_fee",
        "loyalty_discount", "ordered_at"))
    buyer = F.col("buyer_type")
    buyer_reason = (
        F.when((buyer == "dealer") & F.col("_dk").isNull(), "unknown_dealer")
        .when((buyer == "guest") & F.col("_ck").isNotNull() & (F.col("_ctype") != "guest"), "email_in_use")
        .when((buyer != "dealer") & (buyer != "guest") & F.col("_ck").isNull(), "unknown_customer"))
    priced = line_prices(lines, products)
    barred = F.col("line_status").isin("unknown_product", "discontinued")
    per_order = priced.groupBy("order_id").agg(
        F.min_by("line_status", F.when(barred, F.col("order_item_id"))).alias("_line_reason"),
        F.sum("line_subtotal").alias("_lines_total"))
    h = shape.join(per_order, "order_id", "left").join(cust, "customer_id", "left").join(dlr, "dealer_id", "left")
    total = (F.coalesce(F.col("_lines_total"), F.lit(0)) + F.col("shipping_fee") - F.col("loyalty_discount")) \
        .cast("decimal(22,2)")
    static = F.coalesce(
        F.col("reason"), buyer_reason, F.col("_line_reason"),
        F.when(total < 0, F.lit("negative_total")),
        F.when((buyer == "dealer") & (total == 0), F.lit("zero_invoice")))
    method, _allowed, status = payment_columns()
    number, invoice = number_columns()
    # Every output needs the judged orders, so they are worked out once.
    h = h.withColumns({"_total": total, "_static": static, "customer_type": buyer}).select(
        "order_id", "dealer_id", "customer_id", "user_id", "ordered_at", "buyer_type", "_total", "_static",
        method.alias("_pm"), status.alias("_ps"), number.alias("_number"), invoice.alias("_invoice")).checkpoint()

    candidates = h.where(F.col("_static").isNull()).select("order_id", "ordered_at")
    decisions, _closing = allocate(candidates, lines, products)
    stock_fail = decisions.where(~F.col("accepted")).select("order_id", F.col("reason").alias("_stock_reason"))
    final_reason = F.coalesce(F.col("_static"), F.col("_stock_reason"))
    accepted = final_reason.isNull()
    decided = h.join(stock_fail, "order_id", "left").select(
        "order_id", accepted.alias("accepted"), final_reason.alias("reason"), F.col("_total").alias("total"),
        *[F.when(accepted, F.col(c)).alias(name) for c, name in (
            ("_number", "order_number"), ("_pm", "payment_method"), ("_ps", "payment_status"), ("_invoice", "invoice_number"))],
        "dealer_id", "customer_id", "user_id", "ordered_at", "buyer_type").checkpoint()
    ok = decided.where("accepted")
    placed_lines = priced.join(ok.select("order_id"), "order_id", "left_semi").select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("price").alias("unit_price"),
        F.col("line_subtotal").cast("decimal(12,2)").alias("subtotal"))
    stock_out = placed_lines.join(ok.select("order_id", "order_number", "user_id"), "order_id").select(
        "product_id", F.coalesce("user_id", F.lit(1)).cast("long").alias("user_id"),
        F.lit("Stock Out").alias("transaction_type"), "quantity", F.lit("HCM Warehouse").alias("warehouse"),
        F.col("order_number").alias("reference_id"))
    invoices = ok.where(F.col("buyer_type") == "dealer").select(
        "dealer_id", F.coalesce("user_id", F.lit(1)).cast("long").alias("user_id"),
        F.lit("Invoice").alias("transaction_type"), F.col("total").cast("decimal(18,2)").alias("amount"),
        F.col("invoice_number").alias("note"), F.col("ordered_at").alias("created_at"))
    orders_out = ok.select("order_id", "order_number", "customer_id", "dealer_id", "user_id", "buyer_type",
                           F.lit("Pending").alias("delivery_status"), "payment_method", "payment_status",
                           "invoice_number", F.col("total").alias("total_amount"), "ordered_at")
    return {"decisions": decided.select("order_id", "accepted", "reason", "total", "order_number", "payment_method",
                                        "payment_status"),
            "orders": orders_out, "lines": placed_lines, "stock_out": stock_out, "invoices": invoices}


def requests_from_history(orders: DataFrame) -> DataFrame:
    """Stored orders read back as placement requests (their lines are the request lines)."""
    return orders.select("order_id", "customer_id", "dealer_id", "user_id", "customer_type", "sales_channel",
                         "platform", "payment_method", "payment_confirmed", "shipping_address", "city",
                         "shipping_fee", "loyalty_discount", "note", "ordered_at")


def place_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replay stored orders as placement requests: all or nothing per order, with the first
    failed rule for every rejected one.  Writes the accepted ``orders``, their ``lines``, the
    ``stock_out`` movements and the dealer ``invoices`` under ``target``."""
    t = Tables(spark, folder)
    out = target or default_target(spark, "placed-orders")
    placed = place(requests_from_history(t.order_headers), t.order_items, t.customers, t.dealers, t.products)
    for name, rows in placed.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.schema(placed["decisions"].schema).parquet(f"{out}/decisions")


# ----------------------------------------------------------------------------- cancellations

OPEN_STATUSES = ("Pending", "Confirmed", "Processing")


def cancel(orders: DataFrame, items: DataFrame, products: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Cancel through the delete route: only open orders; their lines are removed, stock is
    restored, dealer invoices are reversed with a Payment Received for the total; Pending
    orders are deleted and the others marked Cancelled."""
    o = orders.select("order_id", "delivery_status", "dealer_id", "user_id", "total_amount", "order_number")
    r = requests.select("order_id").distinct().join(o, "order_id", "left")
    reason = F.when(F.col("delivery_status").isNull(), "unknown_order") \
        .when(~F.col("delivery_status").isin(*OPEN_STATUSES), "not_cancellable")
    decided = r.select("order_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                       F.when(reason.isNull(), F.when(F.col("delivery_status") == "Pending", "deleted")
                              .otherwise("cancelled")).alias("outcome"),
                       "dealer_id", "user_id", "total_amount", "order_number")
    ok = decided.where("accepted")
    removed = items.join(ok.select("order_id"), "order_id", "left_semi") \
        .join(products.select("product_id"), "product_id", "left_semi")
    reversals = ok.where(F.col("dealer_id").isNotNull() & (F.col("total_amount") != 0)).select(
        "order_id", "dealer_id", F.coalesce("user_id", F.lit(1)).cast("long").alias("user_id"),
        F.lit("Payment Received").alias("transaction_type"), F.col("total_amount").cast("decimal(18,2)").alias("amount"),
        F.concat(F.lit("Reversal of "), F.col("order_number")).alias("note"))
    return {"decisions": decided.select("order_id", "accepted", "reason", "outcome"),
            "restored": restored_levels(removed, products), "reversals": reversals}


def stale_open_orders(orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Open orders placed more than ``days`` days before ``as_of``: the clean-up requests."""
    cut = as_timestamp(_as_of(as_of) - dt.timedelta(days=days))
    return orders.where(F.col("delivery_status").isin(*OPEN_STATUSES) & (F.col("ordered_at") < cut)) \
        .select("order_id")


# ----------------------------------------------------------------------------- buyers

def guest_buyers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve guest requests (seq, customer_email, customer_name): reuse the guest holding
    the email, refuse an email a non-guest holds, otherwise create one guest per new email
    (the earliest request creates it; later ones reuse it).  A missing email is made up
    from the request's seq; a missing name becomes 'Guest Customer'."""
    email = F.coalesce(F.col("customer_email"), F.concat(F.lit("guest_"), F.col("seq"), F.lit("@guest.invalid")))
    r = requests.withColumn("_email", email).withColumn("_k", fold_key(F.col("_email")))
    owners = customers.select(fold_key("email").alias("_k"), "customer_id", "customer_type").groupBy("_k").agg(
        F.min(F.when(F.col("customer_type") == "guest", F.col("customer_id"))).alias("_guest"),
        F.min(F.when(F.col("customer_type") != "guest", F.col("customer_id"))).alias("_other"))
    top = customers.agg(F.max("customer_id")).first()[0] or 0
    j = r.join(owners, "_k", "left")
    creator = j.where(F.col("_guest").isNull() & F.col("_other").isNull()).groupBy("_k").agg(
        F.min("seq").alias("_creator"))
    j = j.join(creator, "_k", "left")
    outcome = (F.when(F.col("_guest").isNotNull(), "reuse").when(F.col("_other").isNotNull(), "rejected")
               .when(F.col("seq") == F.col("_creator"), "create").otherwise("reuse_new"))
    cid = (F.when(F.col("_guest").isNotNull(), F.col("_guest"))
           .when(F.col("_other").isNull(), F.lit(int(top)) + F.col("_creator")))
    return j.select("seq", F.col("_email").alias("email"),
                    F.coalesce("customer_name", F.lit("Guest Customer")).alias("full_name"),
                    outcome.alias("outcome"), cid.cast("long").alias("customer_id"),
                    F.when(F.col("_guest").isNull() & F.col("_other").isNotNull(), F.lit("email_in_use"))
                    .alias("reason"))


def resolve_guest_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Guest buyers of stored guest orders resolved by email: reuse, create or refuse."""
    t = Tables(spark, folder)
    cust = t.customers.select("customer_id", F.col("email").alias("customer_email"),
                              F.col("full_name").alias("customer_name"))
    requests = t.order_headers.where(F.col("customer_type") == "guest").select(
        F.col("order_id").alias("seq"), "customer_id").join(cust, "customer_id", "left").drop("customer_id")
    return guest_buyers(requests, t.customers)


def retail_buyers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve retail requests (seq, customer_id?, customer_name?, customer_email?,
    customer_phone?): a given id must exist and its type becomes retail (last request
    wins); without an id, any contact detail creates a Loyal customer; with none, reject."""
    known = customers.select("customer_id", F.col("customer_type").alias("_old_type"), F.lit(True).alias("_known"))
    top = customers.agg(F.max("customer_id")).first()[0] or 0
    j = requests.join(known, "customer_id", "left")
    has_contact = (F.coalesce(F.length(F.trim("customer_name")), F.lit(0))
                   + F.coalesce(F.length(F.trim("customer_email")), F.lit(0))
                   + F.coalesce(F.length(F.trim("customer_phone")), F.lit(0))) > 0
    outcome = (F.when(F.col("customer_id").isNotNull(),
                      F.when(F.col("_known").isNotNull(), "existing").otherwise("rejected"))
               .when(has_contact, "create").otherwise("rejected"))
    reason = (F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), "unknown_customer")
              .when(F.col("customer_id").isNull() & ~has_contact, "no_buyer_details"))
    return j.select("seq", F.when(F.col("customer_id").isNotNull(), F.col("customer_id"))
                    .when(has_contact, F.lit(int(top)) + F.col("seq")).cast("long").alias("customer_id"),
                    outcome.alias("outcome"), reason.alias("reason"),
                    F.coalesce(F.col("_old_type") != "retail", F.lit(False)).alias("type_changed"),
                    F.when(outcome == "create", F.lit("Loyal")).alias("new_segment"))


def resolve_retail_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Retail buyers of stored retail orders: existing customers (type set to retail) or refusals."""
    t = Tables(spark, folder)
    requests = t.order_headers.where(F.col("customer_type") == "retail").select(
        F.col("order_id").alias("seq"), "customer_id", F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("string").alias("customer_email"), F.lit(None).cast("string").alias("customer_phone"))
    return retail_buyers(requests, t.customers)


# ----------------------------------------------------------------------------- reference SQL

RETAIL_BUYERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_type FROM customers)
SELECT o.order_id AS seq, o.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'rejected' ELSE 'existing' END AS outcome,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' END AS reason,
       coalesce(c.customer_type <> 'retail', false) AS type_changed, CAST(NULL AS VARCHAR) AS new_segment
FROM order_headers o LEFT JOIN c ON c.customer_id = o.customer_id
WHERE o.customer_type = 'retail'
"""

GUEST_BUYERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
r AS (SELECT o.order_id AS seq, coalesce(c.email, 'guest_' || o.order_id || '@guest.invalid') AS email,
             coalesce(c.full_name, 'Guest Customer') AS full_name
      FROM order_headers o LEFT JOIN c ON c.customer_id = o.customer_id WHERE o.customer_type = 'guest'),
rk AS (SELECT *, rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS k FROM r),
owners AS (SELECT rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS k,
                  min(customer_id) FILTER (WHERE customer_type = 'guest') AS g,
                  min(customer_id) FILTER (WHERE customer_type <> 'guest') AS o
           FROM c GROUP BY 1),
top AS (SELECT max(customer_id) AS top FROM c),
j AS (SELECT rk.*, owners.g, owners.o FROM rk LEFT JOIN owners ON owners.k = rk.k),
cr AS (SELECT k, min(seq) AS creator FROM j WHERE g IS NULL AND o IS NULL GROUP BY k)
SELECT j.seq, j.email, j.full_name,
       CASE WHEN j.g IS NOT NULL THEN 'reuse' WHEN j.o IS NOT NULL THEN 'rejected'
            WHEN j.seq = cr.creator THEN 'create' ELSE 'reuse_new' END AS outcome,
       CASE WHEN j.g IS NOT NULL THEN j.g WHEN j.o IS NULL THEN top.top + cr.creator END AS customer_id,
       CASE WHEN j.g IS NULL AND j.o IS NOT NULL THEN 'email_in_use' END AS reason
FROM j LEFT JOIN cr ON cr.k = j.k, top
"""


def _placement_sql() -> str:
    from merchflow.plans.orders import ORDER_NUMBERS_SQL, PAYMENT_TERMS_SQL, REQUEST_CHECKS_SQL

    return f"""
WITH RECURSIVE shape AS ({REQUEST_CHECKS_SQL}), pay AS ({PAYMENT_TERMS_SQL}), num AS ({ORDER_NUMBERS_SQL}),
c AS (SELECT DISTINCT customer_id, customer_type FROM customers),
pl AS (SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, p.product_id AS known, p.status,
              CASE WHEN i.unit_price IS NULL OR i.unit_price = 0 THEN p.selling_price ELSE i.unit_price END AS price
       FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id),
lf AS (SELECT order_id, arg_min(CASE WHEN known IS NULL THEN 'unknown_product' ELSE 'discontinued' END,
                                order_item_id) AS line_reason
       FROM pl WHERE known IS NULL OR status = 'Discontinued' GROUP BY order_id),
ls AS (SELECT order_id, sum(CAST(CAST(price AS DECIMAL(12,2)) * quantity AS DECIMAL(22,2))) AS lines_total
       FROM pl GROUP BY order_id),
h AS (
  SELECT o.order_id, o.ordered_at, shape.reason AS vreason, shape.buyer_type,
         CASE WHEN shape.buyer_type = 'dealer' AND d.dealer_id IS NULL THEN 'unknown_dealer'
              WHEN shape.buyer_type = 'guest' AND c.customer_id IS NOT NULL AND c.customer_type <> 'guest'
                THEN 'email_in_use'
              WHEN shape.buyer_type NOT IN ('dealer', 'guest') AND c.customer_id IS NULL THEN 'unknown_customer'
         END AS breason,
         lf.line_reason,
         CAST(coalesce(ls.lines_total, 0) + o.shipping_fee - o.loyalty_discount AS DECIMAL(22,2)) AS total
  FROM order_headers o JOIN shape ON shape.order_id = o.order_id LEFT JOIN c ON c.customer_id = o.customer_id
  LEFT JOIN dealers d ON d.dealer_id = o.dealer_id LEFT JOIN lf ON lf.order_id = o.order_id
  LEFT JOIN ls ON ls.order_id = o.order_id),
st AS (SELECT *, coalesce(vreason, breason, line_reason, CASE WHEN total < 0 THEN 'negative_total' END,
                          CASE WHEN buyer_type = 'dealer' AND total = 0 THEN 'zero_invoice' END) AS static
       FROM h),
p2 AS (SELECT product_id, stock_quantity, row_number() OVER (ORDER BY product_id) AS ix FROM products),
dem AS (SELECT pl.order_id, p2.ix, sum(pl.quantity) AS q
        FROM pl JOIN st ON st.order_id = pl.order_id AND st.static IS NULL JOIN p2 ON p2.product_id = pl.product_id
        GROUP BY ALL),
ranked AS (SELECT dem.order_id, st.ordered_at, list(struct_pack(ix := dem.ix, q := dem.q)) AS lines,
                  row_number() OVER (ORDER BY st.ordered_at, dem.order_id) AS rn
           FROM dem JOIN st ON st.order_id = dem.order_id GROUP BY dem.order_id, st.ordered_at),
s AS (
  SELECT CAST(0 AS BIGINT) AS rn, (SELECT list(CAST(stock_quantity AS BIGINT) ORDER BY ix) FROM p2) AS stock,
         CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS BOOLEAN) AS fits
  UNION ALL
  SELECT ranked.rn,
         CASE WHEN f.fits THEN list_transform(s.stock, lambda v, i: v - coalesce(list_sum(
                list_transform(list_filter(ranked.lines, lambda l: l.ix = i), lambda l: l.q)), 0))
              ELSE s.stock END,
         ranked.order_id, f.fits
  FROM s JOIN ranked ON ranked.rn = s.rn + 1,
       LATERAL (SELECT list_bool_and(list_transform(ranked.lines, lambda l: l.q <= s.stock[l.ix])) AS fits) f),
fin AS (SELECT st.*, coalesce(st.static, CASE WHEN NOT s.fits THEN 'insufficient_stock' END) AS final
        FROM st LEFT JOIN s ON s.order_id = st.order_id AND s.rn > 0)
SELECT fin.order_id, fin.final IS NULL AS accepted, fin.final AS reason, fin.total,
       CASE WHEN fin.final IS NULL THEN num.order_number END AS order_number,
       CASE WHEN fin.final IS NULL THEN pay.payment_method END AS payment_method,
       CASE WHEN fin.final IS NULL THEN pay.payment_status END AS payment_status
FROM fin JOIN num ON num.order_id = fin.order_id JOIN pay ON pay.order_id = fin.order_id
"""


PLACEMENT_SQL = _placement_sql()
