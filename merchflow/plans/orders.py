"""Order processing: the delivery state machine, the nightly close, and the checks an
order request goes through (shape, pricing, totals, payment, numbering, promotions,
buyer resolution).

Where the source application handled one request at a time, these jobs take a table of
requests; historical orders stand in for requests where a job validates or re-derives
what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.json import json_object
from merchflow.functions.rules import (CHANNEL_METHODS, CHANNEL_PLATFORM, DEFAULT_AS_OF, as_timestamp,
                                       earn_points)
from merchflow.functions.text import fold_key
from merchflow.operators.ordered_fold import state_machine
from merchflow.sources.sinks import append_run, default_target, written
from merchflow.sources.tables import Tables


def _as_of(as_of) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


# ----------------------------------------------------------------------------- delivery

def delivery_changes(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every distinct status request decided by the state machine, in seq order per order.

    Returns (seq, order_id, old_status, requested_status, accepted, new_status, event_at,
    user_id); requests for unknown orders are refused with null statuses.
    """
    opening = orders.select("order_id", F.col("delivery_status").alias("opening"))
    channel = orders.select("order_id", (F.col("sales_channel") == "in_store").alias("_in_store"))
    known = events.join(channel, "order_id")
    decided = state_machine(known, opening, "order_id", ["seq"], "seq", "delivery_status",
                            F.coalesce(F.col("_in_store"), F.lit(False)))
    unknown = events.join(orders.select("order_id"), "order_id", "left_anti").select(
        "seq", "order_id", F.lit(None).cast("string").alias("old_status"),
        F.col("delivery_status").alias("requested_status"), F.lit(False).alias("accepted"),
        F.lit(None).cast("string").alias("new_status"))
    return decided.unionByName(unknown).join(events.select("seq", "event_at", "user_id"), "seq")


def run_delivery_requests(orders: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Decide the requests once, then write from that one decision: orders with their
    final status, refused requests as rejects, points accruals for new deliveries and the
    delivery audit rows.  Returns the decisions as written."""
    spark = orders.sparkSession
    delivery_changes(orders, events).write.mode("overwrite").parquet(f"{target}/decisions")
    changes = spark.read.parquet(f"{target}/decisions")
    final_delivery_status(orders, changes).write.mode("overwrite").parquet(f"{target}/orders")
    changes.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{target}/rejects")
    point_accruals(orders, changes).write.mode("overwrite").parquet(f"{target}/loyalty_accruals")
    delivery_audit(changes).write.mode("overwrite").parquet(f"{target}/audit_logs")
    return changes.select("seq", "order_id", "old_status", "requested_status", "accepted", "new_status")


def apply_delivery_transitions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the delivery-status request stream through the order state machine; writes the
    updated orders, the rejects, the points accruals and the delivery audit rows."""
    t = Tables(spark, folder)
    return run_delivery_requests(t.order_headers, t.status_events,
                                 target or default_target(spark, "delivery-transitions"))


def final_delivery_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the delivery status left by the last accepted change."""
    last = changes.where("accepted").groupBy("order_id").agg(
        F.max_by("new_status", "seq").alias("_final"), F.max_by("event_at", "seq").alias("_at"))
    return orders.join(last, "order_id", "left").select(
        *[F.coalesce("_final", "delivery_status").alias(c) if c == "delivery_status"
          else F.coalesce("_at", "updated_at").alias(c) if c == "updated_at" else F.col(c) for c in orders.columns])


def point_accruals(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """One earn per accepted change into Delivered, for the order's customer at the request time."""
    delivered = changes.where(F.col("accepted") & (F.col("new_status") == "Delivered"))
    return delivered.join(
        orders.select("order_id", "customer_id", "total_amount", "loyalty_discount", "order_number"), "order_id"
    ).select(
        "order_id", "customer_id", earn_points(F.col("total_amount"), F.col("loyalty_discount")).alias("points_amount"),
        F.col("event_at").alias("created_at"),
        F.concat(F.lit("Points earned from order "), F.col("order_number")).alias("description"), "seq",
    )


def accrue_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty points earned by orders that the status stream moves into Delivered."""
    t = Tables(spark, folder)
    return point_accruals(t.order_headers, delivery_changes(t.order_headers, t.status_events)).drop("seq")


def delivery_audit(changes: DataFrame) -> DataFrame:
    """Audit rows for accepted delivery changes (no user, JSON details, Medium for cancels)."""
    ok = changes.where("accepted")
    return ok.select(
        "seq", "order_id", F.lit(None).cast("long").alias("user_id"), F.lit("Orders").alias("module"),
        F.when(F.col("new_status") == "Cancelled", "Medium").otherwise("Normal").alias("risk_level"),
        F.concat(F.lit("Delivery status changed: "), F.col("old_status"), F.lit(" → "), F.col("new_status"))
        .alias("action"),
        json_object(("order_id", F.col("order_id")), ("old_status", F.col("old_status")),
                    ("new_status", F.col("new_status"))).alias("details"),
        F.col("event_at").alias("created_at"),
    )


def audit_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit row for every delivery change the state machine accepts."""
    t = Tables(spark, folder)
    return delivery_audit(delivery_changes(t.order_headers, t.status_events))


# ----------------------------------------------------------------------------- nightly close

def _closes(orders: DataFrame) -> Column:
    return ((F.col("sales_channel") == "in_store") & (F.col("payment_status") == "Paid")
            & ~F.col("delivery_status").isin("Delivered", "Cancelled"))


def day_close(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status changes of the nightly close: paid in-store orders still open become Delivered."""
    return orders.where(_closes(orders)).select(
        "order_id", F.col("delivery_status").alias("old_status"), F.lit("Delivered").alias("new_status"),
        as_timestamp(_as_of(as_of)).alias("updated_at"))


def close_audit_row(closed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The one summary audit row of a close (no row when nothing closed)."""
    n = F.count(F.lit(1))
    return closed.agg(n.alias("_n")).where(F.col("_n") > 0).select(
        F.lit(None).cast("long").alias("user_id"), F.lit("Orders").alias("module"),
        F.lit("Normal").alias("risk_level"),
        F.concat(F.lit("In-store batch finalization completed: "), F.col("_n"), F.lit(" orders")).alias("action"),
        json_object(("batch_count", F.col("_n")), ("batch_type", F.lit("in_store_eod"))).alias("details"),
        as_timestamp(_as_of(as_of)).alias("created_at"))


def run_day_close(orders: DataFrame, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write what the close changes and return its status changes.

    ``orders`` is replaced.  The summary audit row, the earn rows and the delivery audit
    rows are appended under the close's time, so repeating a night adds nothing.  A close of
    orders that are closed already changes nothing, and leaves the rows of the first.
    """
    run, at = str(_as_of(as_of)).replace(":", "").replace(" ", "T"), as_timestamp(_as_of(as_of))
    changes = written(day_close(orders, as_of), default_target(orders.sparkSession, "day-close"))
    append_run(changes, f"{target}/status_changes", run)
    updated = orders.join(changes.select("order_id", F.lit(True).alias("_closed")), "order_id", "left").select(
        *[F.when(F.col("_closed"), F.lit("Delivered")).otherwise(F.col(c)).alias(c) if c == "delivery_status"
          else F.when(F.col("_closed"), at).otherwise(F.col(c)).alias(c)
          if c == "updated_at" else F.col(c) for c in orders.columns])
    updated.write.mode("overwrite").parquet(f"{target}/orders")
    append_run(close_audit_row(changes, as_of), f"{target}/audit_logs", run)
    closed = orders.join(changes.select("order_id"), "order_id", "left_semi")
    append_run(closed.select(
        "order_id", "customer_id", F.lit("earn").alias("action_type"),
        earn_points(F.col("total_amount"), F.col("loyalty_discount")).alias("points_amount"),
        F.concat(F.lit("Points earned from order "), F.col("order_number")).alias("description"),
        at.alias("created_at")), f"{target}/loyalty_earns", run)
    append_run(delivery_audit(changes.select(
        "order_id", F.col("order_id").alias("seq"), "old_status", "new_status", F.lit(True).alias("accepted"),
        at.alias("event_at"))), f"{target}/delivery_audit", run)
    return changes


def close_business_day(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Nightly close: mark paid in-store orders Delivered; write orders, points and audit rows."""
    return run_day_close(Tables(spark, folder).order_headers, target or default_target(spark, "close-business-day"),
                         as_of)


def close_points(orders: DataFrame) -> DataFrame:
    closed = orders.where(_closes(orders))
    return closed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_closed"),
        F.sum(earn_points(F.col("total_amount"), F.col("loyalty_discount"))).cast("long").alias("points_earned"))


def close_day_with_points(orders: DataFrame, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly close and return the points that each customer earns from it."""
    changes = run_day_close(orders, target, as_of)
    return close_points(orders.join(changes.select("order_id"), "order_id", "left_semi"))


def close_day_loyalty(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Points each customer earns from the orders the nightly close delivers; writes the
    closed orders, the earn rows and the delivery audit rows."""
    return close_day_with_points(Tables(spark, folder).order_headers,
                                 target or default_target(spark, "close-day-loyalty"), as_of)


# ----------------------------------------------------------------------------- request checks

_WS = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def js_trim(col: Column) -> Column:
    """Trim every kind of white space, as the request layer did (Spark's trim strips spaces only)."""
    return F.regexp_replace(col, _WS, "")


def request_checks(orders: DataFrame, items: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Whether each order request is well formed, why not, and its buyer type; ``kept`` columns are passed on."""
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if((F.col("product_id") <= 0) | (F.col("quantity") <= 0)).alias("_bad"))
    o = orders.join(lines, "order_id", "left")
    channel = F.col("sales_channel")
    default_platform = F.create_map(*[F.lit(x) for kv in CHANNEL_PLATFORM.items() for x in kv])[channel]
    platform = F.coalesce(F.col("platform"), default_platform)
    address = js_trim(F.col("shipping_address"))
    reason = (
        F.when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, "no_items")
        .when(F.col("_bad") > 0, "bad_item")
        .when((F.col("shipping_fee") < 0) | (F.col("loyalty_discount") < 0), "bad_amount")
        .when(~F.coalesce(channel.isin(*CHANNEL_PLATFORM), F.lit(False)), "bad_channel")
        .when(~F.coalesce(platform == default_platform, F.lit(False)), "bad_platform")
        .when((channel != "in_store") & (F.coalesce(F.length(address), F.lit(0)) == 0), "no_address")
    )
    buyer = (F.when(F.col("customer_type").isNotNull(), F.col("customer_type"))
             .when(F.col("dealer_id").isNotNull(), "dealer").when(F.col("customer_id").isNotNull(), "retail")
             .otherwise("guest"))
    return o.select("order_id", reason.isNull().alias("valid"), reason.alias("reason"), buyer.alias("buyer_type"), *kept)


def validate_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Shape checks of order requests (built from stored orders and their lines) and buyer type."""
    t = Tables(spark, folder)
    return request_checks(t.order_headers, t.order_items)


def line_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line by itself with its price and what is wrong with its product."""
    p = products.select("product_id", F.lit(True).alias("_known"), "status", "stock_quantity", "selling_price")
    lines = items.join(p, "product_id", "left")
    status = (F.when(F.col("_known").isNull(), "unknown_product").when(F.col("status") == "Discontinued", "discontinued")
              .when(F.col("quantity") > F.col("stock_quantity"), "insufficient_stock").otherwise("ok"))
    price = F.when(F.col("unit_price").isNull() | (F.col("unit_price") == 0), F.col("selling_price")) \
        .otherwise(F.col("unit_price")).cast("decimal(12,2)")
    return lines.select("order_item_id", "order_id", "product_id", "quantity", status.alias("line_status"),
                        price.alias("price"), (price * F.col("quantity")).cast("decimal(22,2)").alias("line_subtotal"))


def priced_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    priced = line_prices(items, products)
    per_order = priced.groupBy("order_id").agg(F.min((F.col("line_status") == "ok").cast("int")).alias("_ok"))
    return priced.join(per_order, "order_id").select(
        "order_item_id", "order_id", "product_id", "line_status", "price", "line_subtotal",
        (F.col("_ok") == 1).alias("order_ok"))


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Price each requested line (override or list price) and flag lines that cannot be sold."""
    t = Tables(spark, folder)
    return priced_lines(t.order_items, t.products)


def recomputed_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.groupBy("order_id").agg(F.sum("subtotal").alias("_lines"))
    lines_total = F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(22,2)")
    total = (lines_total + F.col("shipping_fee") - F.col("loyalty_discount")).cast("decimal(22,2)")
    return orders.join(lines, "order_id", "left").select(
        "order_id", lines_total.alias("lines_total"), total.alias("total"), (total < 0).alias("rejected"),
        (total == F.col("total_amount")).alias("matches_stored"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals recomputed from lines, fee and discount, compared with the stored total."""
    t = Tables(spark, folder)
    return recomputed_totals(t.order_headers, t.order_items)


def payment_columns() -> tuple[Column, Column, Column]:
    """An order's derived payment method, whether its channel allows it, and the payment status."""
    channel, ctype = F.col("sales_channel"), F.col("customer_type")
    method = (F.when(channel == "marketplace", F.lit("Handled_by_Platform"))
              .when(F.col("payment_method").isNull() & (ctype == "dealer"), F.lit("Invoice"))
              .otherwise(F.col("payment_method")))
    allowed = F.lit(False)
    for ch, methods in CHANNEL_METHODS.items():
        allowed = allowed | ((channel == ch) & method.isin(*methods))
    method_ok = method.isNull() | F.coalesce(allowed, F.lit(False))
    status = (F.when(channel == "marketplace", "Handled_by_Platform")
              .when((ctype == "dealer") & method.isin("Invoice", "Credit Terms"), "Credit")
              .when((channel == "in_store") & method.isin("Cash", "Card"), "Paid")
              .when(method == "Bank Transfer", F.when(F.col("payment_confirmed"), "Paid").otherwise("Pending"))
              .otherwise("Unpaid"))
    return method, method_ok, status


def payment_terms(orders: DataFrame) -> DataFrame:
    method, method_ok, status = payment_columns()
    return orders.select("order_id", method.alias("payment_method"), method_ok.alias("method_ok"),
                         status.alias("payment_status"),
                         F.coalesce(status == F.col("payment_status"), F.lit(False)).alias("matches_stored"))


def derive_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method and status derived from channel, buyer type and confirmation."""
    return payment_terms(Tables(spark, folder).order_headers)


def number_columns() -> tuple[Column, Column]:
    """An order's number and, for dealers, its invoice number.

    ``ORD-<UTC yyyyMMddHHmmss>-<suffix>``; the suffix is the order id in base 36, so numbers
    are unique and a rerun gives the same ones.
    """
    utc = F.col("ordered_at") - F.expr("INTERVAL 7 HOURS")
    base36 = F.conv(F.col("order_id").cast("string"), 10, 36)
    suffix = F.when(F.length(base36) >= 7, base36).otherwise(F.lpad(base36, 7, "0"))  # lpad would truncate
    number = F.concat(F.lit("ORD-"), F.date_format(utc, "yyyyMMddHHmmss"), F.lit("-"), suffix)
    return number, F.when(F.col("customer_type") == "dealer", F.concat(F.lit("INV-"), number))


def order_numbers(orders: DataFrame) -> DataFrame:
    number, invoice = number_columns()
    return orders.select(
        "order_id", number.alias("order_number"), invoice.alias("invoice_number"),
        F.when(F.col("customer_type") == "dealer", "Generated").otherwise("Not Generated").alias("invoice_status"))


def assign_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Order and invoice numbers for orders treated as newly placed."""
    return order_numbers(Tables(spark, folder).order_headers)


def promotion_quotes(quotes: DataFrame, promotions: DataFrame) -> DataFrame:
    """Quote each (promotion_id, order_total, day) against the promotion register."""
    p = promotions.select("promotion_id", "discount_rate", "promo_type", "start_date", "end_date", "status",
                          F.lit(True).alias("_known"))
    q = quotes.join(p, "promotion_id", "left")
    total, rate = F.col("order_total"), F.col("discount_rate")
    ok = (F.col("_known").isNotNull() & (total != 0) & (F.col("status") == "Active")
          & (F.col("start_date") <= F.col("day")) & (F.col("day") <= F.col("end_date")))
    ok = F.coalesce(ok, F.lit(False))
    discount = F.when(F.col("promo_type") == "percentage", F.round(total * rate / 100, 2)) \
        .when(F.col("promo_type") == "fixed", F.least(rate, total))
    discount = F.when(ok, discount).cast("decimal(22,2)")
    return q.select("order_id", "promotion_id", ok.alias("accepted"), discount.alias("discount_amount"),
                    (total - discount).cast("decimal(22,2)").alias("final_total"))


def apply_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion quotes built from orders: promotion 1 + (order_id mod P) on the order's day."""
    t = Tables(spark, folder)
    n = t.promotions.count()
    quotes = t.order_headers.select(
        "order_id", (F.lit(1) + F.pmod(F.col("order_id"), F.lit(max(n, 1)))).cast("long").alias("promotion_id"),
        F.col("total_amount").alias("order_total"), F.to_date("ordered_at").alias("day"))
    return promotion_quotes(quotes, t.promotions)


# ----------------------------------------------------------------------------- buyers

def dealer_buyers(dealers: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer each dealer buys under: dealer-type customers matching email, phone or name.

    The OR of three equalities is planned as three equi-joins against the (bounded) dealer
    register and a union, instead of a nested-loop join.
    """
    c = customers.where(F.col("customer_type") == "dealer").select(
        "customer_id", fold_key("email").alias("_e"), fold_key("phone_number").alias("_p"),
        fold_key("full_name").alias("_n"))
    d = dealers.select("dealer_id", fold_key("email").alias("_e"), fold_key("phone_number").alias("_p"),
                       fold_key("dealer_name").alias("_n"))
    matches = None
    for k in ("_e", "_p", "_n"):
        m = c.where(F.col(k).isNotNull()).join(d.where(F.col(k).isNotNull()).select("dealer_id", k), k) \
            .select("dealer_id", "customer_id")
        matches = m if matches is None else matches.unionByName(m)
    per = matches.groupBy("dealer_id").agg(F.max("customer_id").alias("customer_id"),
                                           F.count_distinct("customer_id").alias("candidates"))
    return dealers.select("dealer_id").join(per, "dealer_id", "left").select(
        "dealer_id", "customer_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def resolve_dealer_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer record each dealer buys under, highest matching id winning."""
    t = Tables(spark, folder)
    return dealer_buyers(t.dealers, t.customers)


# ----------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the tables registered as views by name.

RECOMPUTED_TOTALS_SQL = """
WITH l AS (SELECT order_id, sum(subtotal) AS s FROM order_items GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS lines_total,
       CAST(coalesce(l.s, 0) + o.shipping_fee - o.loyalty_discount AS DECIMAL(22,2)) AS total,
       coalesce(l.s, 0) + o.shipping_fee - o.loyalty_discount < 0 AS rejected,
       coalesce(l.s, 0) + o.shipping_fee - o.loyalty_discount = o.total_amount AS matches_stored
FROM order_headers o LEFT JOIN l ON l.order_id = o.order_id
"""

PAYMENT_TERMS_SQL = """
WITH m AS (
  SELECT *, CASE WHEN sales_channel = 'marketplace' THEN 'Handled_by_Platform'
                 WHEN payment_method IS NULL AND customer_type = 'dealer' THEN 'Invoice'
                 ELSE payment_method END AS method
  FROM order_headers),
s AS (
  SELECT *, CASE WHEN sales_channel = 'marketplace' THEN 'Handled_by_Platform'
                 WHEN customer_type = 'dealer' AND method IN ('Invoice', 'Credit Terms') THEN 'Credit'
                 WHEN sales_channel = 'in_store' AND method IN ('Cash', 'Card') THEN 'Paid'
                 WHEN method = 'Bank Transfer' THEN CASE WHEN payment_confirmed THEN 'Paid' ELSE 'Pending' END
                 ELSE 'Unpaid' END AS derived
  FROM m)
SELECT order_id, method AS payment_method,
       method IS NULL OR coalesce(
         (sales_channel = 'in_store' AND method IN ('Cash', 'Card'))
      OR (sales_channel = 'online' AND method IN ('COD', 'Bank Transfer', 'Card', 'Momo', 'VNPay'))
      OR (sales_channel = 'dealer' AND method IN ('Invoice', 'Credit Terms', 'Bank Transfer'))
      OR (sales_channel = 'marketplace' AND method = 'Handled_by_Platform'), false) AS method_ok,
       derived AS payment_status, coalesce(derived = payment_status, false) AS matches_stored
FROM s
"""

PRICED_LINES_SQL = """
WITH x AS (
  SELECT i.order_item_id, i.order_id, i.product_id,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product' WHEN p.status = 'Discontinued' THEN 'discontinued'
              WHEN i.quantity > p.stock_quantity THEN 'insufficient_stock' ELSE 'ok' END AS line_status,
         CAST(CASE WHEN i.unit_price IS NULL OR i.unit_price = 0 THEN p.selling_price ELSE i.unit_price END
              AS DECIMAL(12,2)) AS price, i.quantity
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id)
SELECT order_item_id, order_id, product_id, line_status, price, CAST(price * quantity AS DECIMAL(22,2)) AS line_subtotal,
       bool_and(line_status = 'ok') OVER (PARTITION BY order_id) AS order_ok
FROM x
"""

PROMOTION_QUOTES_SQL = """
WITH n AS (SELECT count(*) AS p FROM promotions),
q AS (SELECT o.order_id, 1 + (o.order_id % n.p) AS promotion_id, o.total_amount AS t, CAST(o.ordered_at AS DATE) AS day
      FROM order_headers o, n),
j AS (SELECT q.*, p.promotion_id IS NOT NULL AND q.t <> 0 AND p.status = 'Active'
                  AND p.start_date <= q.day AND q.day <= p.end_date AS ok, p.promo_type, p.discount_rate AS r
      FROM q LEFT JOIN promotions p ON p.promotion_id = q.promotion_id),
d AS (SELECT *, CASE WHEN coalesce(ok, false) THEN
                  CASE WHEN promo_type = 'percentage' THEN round(t * r / 100, 2)
                       WHEN promo_type = 'fixed' THEN least(r, t) END END AS disc FROM j)
SELECT order_id, promotion_id, coalesce(ok, false) AS accepted, CAST(disc AS DECIMAL(22,2)) AS discount_amount,
       CAST(t - disc AS DECIMAL(22,2)) AS final_total
FROM d
"""

DEALER_BUYERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id,
             rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS e,
             rtrim(lower(strip_accents(replace(replace(phone_number, 'đ', 'd'), 'Đ', 'D'))), ' ') AS p,
             rtrim(lower(strip_accents(replace(replace(full_name, 'đ', 'd'), 'Đ', 'D'))), ' ') AS n
           FROM customers WHERE customer_type = 'dealer'),
d AS (SELECT dealer_id,
             rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS e,
             rtrim(lower(strip_accents(replace(replace(phone_number, 'đ', 'd'), 'Đ', 'D'))), ' ') AS p,
             rtrim(lower(strip_accents(replace(replace(dealer_name, 'đ', 'd'), 'Đ', 'D'))), ' ') AS n
      FROM dealers),
m AS (SELECT d.dealer_id, c.customer_id FROM d JOIN c ON c.e = d.e OR c.p = d.p OR c.n = d.n)
SELECT d.dealer_id, max(m.customer_id) AS customer_id, count(DISTINCT m.customer_id) AS candidates
FROM d LEFT JOIN m ON m.dealer_id = d.dealer_id GROUP BY d.dealer_id
"""

DAY_CLOSE_SQL = """
SELECT order_id, delivery_status AS old_status, 'Delivered' AS new_status, TIMESTAMP '2025-12-31 23:59:59' AS updated_at
FROM order_headers
WHERE sales_channel = 'in_store' AND payment_status = 'Paid' AND delivery_status NOT IN ('Delivered', 'Cancelled')
"""

CLOSE_POINTS_SQL = """
SELECT customer_id, count(*) AS orders_closed,
       CAST(sum(greatest(1, CAST(floor((total_amount - loyalty_discount) * 0.0001) AS BIGINT))) AS BIGINT)
         AS points_earned
FROM order_headers
WHERE sales_channel = 'in_store' AND payment_status = 'Paid' AND delivery_status NOT IN ('Delivered', 'Cancelled')
GROUP BY customer_id
"""

ORDER_NUMBERS_SQL = """
SELECT order_id, 'ORD-' || strftime(ordered_at - INTERVAL 7 HOUR, '%Y%m%d%H%M%S') || '-' ||
       upper(to_base(order_id, 36, 7)) AS order_number,
       CASE WHEN customer_type = 'dealer' THEN 'INV-ORD-' || strftime(ordered_at - INTERVAL 7 HOUR, '%Y%m%d%H%M%S')
            || '-' || upper(to_base(order_id, 36, 7)) END AS invoice_number,
       CASE WHEN customer_type = 'dealer' THEN 'Generated' ELSE 'Not Generated' END AS invoice_status
FROM order_headers
"""

# The delivery state machine per order, one recursion step per distinct request in seq order.
_DELIVERY_REPLAY_CTE = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM status_events),
m AS (SELECT e.*, row_number() OVER (PARTITION BY e.order_id ORDER BY e.seq) AS rn, o.sales_channel = 'in_store' AS st
      FROM e JOIN order_headers o ON o.order_id = e.order_id),
r AS (
  SELECT order_id, CAST(0 AS BIGINT) AS rn, delivery_status AS state, CAST(NULL AS BIGINT) AS seq,
         CAST(NULL AS VARCHAR) AS old, CAST(NULL AS VARCHAR) AS req, CAST(NULL AS BOOLEAN) AS ok
  FROM order_headers
  UNION ALL
  SELECT m.order_id, m.rn,
         CASE WHEN ok_move THEN m.delivery_status ELSE r.state END, m.seq, r.state, m.delivery_status, ok_move
  FROM r JOIN (SELECT * FROM m) m ON m.order_id = r.order_id AND m.rn = r.rn + 1,
       LATERAL (SELECT coalesce(
         (r.state IN ('Pending', 'Confirmed') AND m.delivery_status IN ('Processing', 'Cancelled'))
      OR (r.state = 'Processing' AND m.delivery_status = 'Cancelled')
      OR (r.state = 'Processing' AND m.delivery_status = 'Delivered' AND m.st)
      OR (r.state = 'Processing' AND m.delivery_status = 'Shipping' AND NOT m.st)
      OR (r.state = 'Shipping' AND m.delivery_status = 'Delivered'), false) AS ok_move) x)
"""

DELIVERY_DECISIONS_SQL = _DELIVERY_REPLAY_CTE + """
SELECT e.seq, e.order_id, r.old AS old_status, e.delivery_status AS requested_status,
       coalesce(r.ok, false) AS accepted, r.state AS new_status
FROM e LEFT JOIN r ON r.seq = e.seq
"""

POINT_ACCRUALS_SQL = _DELIVERY_REPLAY_CTE + """
SELECT o.order_id, o.customer_id,
       CAST(greatest(1, floor((o.total_amount - o.loyalty_discount) * 0.0001)) AS INTEGER) AS points_amount,
       e.event_at AS created_at, 'Points earned from order ' || o.order_number AS description
FROM r JOIN e ON e.seq = r.seq JOIN order_headers o ON o.order_id = r.order_id
WHERE r.ok AND r.state = 'Delivered'
"""

DELIVERY_AUDIT_SQL = _DELIVERY_REPLAY_CTE + """
SELECT r.seq, r.order_id, CAST(NULL AS BIGINT) AS user_id, 'Orders' AS module,
       CASE WHEN r.state = 'Cancelled' THEN 'Medium' ELSE 'Normal' END AS risk_level,
       'Delivery status changed: ' || r.old || ' → ' || r.state AS action,
       '{"order_id": ' || r.order_id || ', "old_status": "' || r.old || '", "new_status": "' || r.state || '"}'
         AS details,
       e.event_at AS created_at
FROM r JOIN e ON e.seq = r.seq WHERE r.ok
"""

REQUEST_CHECKS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, count(*) FILTER (WHERE product_id <= 0 OR quantity <= 0) AS bad
           FROM order_items GROUP BY order_id),
x AS (
  SELECT o.*, l.n, l.bad,
         CASE o.sales_channel WHEN 'in_store' THEN 'physical_store' WHEN 'online' THEN 'website'
                              WHEN 'dealer' THEN 'dealer_portal' END AS default_platform,
         length(regexp_replace(o.shipping_address, '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g'))
           AS address_length
  FROM order_headers o LEFT JOIN l ON l.order_id = o.order_id),
y AS (
  SELECT order_id,
         CASE WHEN coalesce(n, 0) = 0 THEN 'no_items' WHEN bad > 0 THEN 'bad_item'
              WHEN shipping_fee < 0 OR loyalty_discount < 0 THEN 'bad_amount'
              WHEN sales_channel IS NULL OR sales_channel NOT IN ('in_store', 'online', 'dealer') THEN 'bad_channel'
              WHEN coalesce(platform, default_platform) <> default_platform THEN 'bad_platform'
              WHEN sales_channel <> 'in_store' AND coalesce(address_length, 0) = 0 THEN 'no_address' END AS reason,
         CASE WHEN customer_type IS NOT NULL THEN customer_type WHEN dealer_id IS NOT NULL THEN 'dealer'
              WHEN customer_id IS NOT NULL THEN 'retail' ELSE 'guest' END AS buyer_type
  FROM x)
SELECT order_id, reason IS NULL AS valid, reason, buyer_type FROM y
"""
