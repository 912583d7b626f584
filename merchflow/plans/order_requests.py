"""Carrying out order edits and cancellations together, in request order.

A replacement of lines needs stock, and a lower total or a cancellation needs dealer debt and
revenue to take back, so requests of different orders compete.  All three are treated alike:
an order *holds* an amount of each resource (units of a product; minus its total for its
dealer's debt and revenue), a request sets new holdings, and it is carried out only if they
fit what the other orders leave.

Resources that cannot run short are left out; the others go through ``operators.claims``.

Requests concern few of all orders.  These and their lines are written aside first, so that the
large tables are read for them once and again only where they are written anew.
"""

from __future__ import annotations

from copy import copy
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.rules import DEFAULT_AS_OF, as_timestamp
from merchflow.operators.claims import settled_claims
from merchflow.operators.positions import with_positions
from merchflow.plans.dealers import debt_status
from merchflow.plans.editing import (PRE_SHIPPING, cancellation_audit, decide_edits, edit_audit, edited_orders,
                                     supplied_fields)
from merchflow.plans.placement import stale_open_orders
from merchflow.sources.sinks import all_at_once, default_target, written
from merchflow.sources.tables import Tables

SENDER_ROLES = ("sales", "admin", "manager")
BEFORE_ALL = -(2 ** 62)


def _cents(amount) -> F.Column:
    return (amount * 100).cast("long")


def _product(col="product_id") -> F.Column:
    return F.col(col) * 4


def _dealer_keys() -> F.Column:
    """Resource keys of a dealer's debt and revenue."""
    return F.array(F.col("dealer_id") * 4 + 1, F.col("dealer_id") * 4 + 2)


def of_requested_orders(t: Tables, requests: DataFrame) -> tuple[DataFrame, Tables]:
    """The ids of the orders that ``requests`` name, and the tables with only these orders and their lines."""
    def kept(df: DataFrame, name: str) -> DataFrame:
        return written(df, default_target(spark, name))

    spark = requests.sparkSession
    named = kept(requests.select("order_id").distinct(), "requested-order-ids")
    few = copy(t)
    few.order_headers, few.order_items = all_at_once(
        spark, lambda: kept(t.order_headers.join(named, "order_id", "left_semi"), "requested-orders"),
        lambda: kept(t.order_items.join(named, "order_id", "left_semi"), "requested-order-items"))
    return named, few


def new_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """The priced lines that edits ask for (list price where none or 0 is given), with what is wrong with them."""
    p = products.select("product_id", "status", "selling_price", F.lit(True).alias("_known"))
    lines = requests.where("action = 'edit'").select("seq", "order_id", F.posexplode("items").alias("line", "i")) \
        .select("seq", "order_id", "line", "i.*").join(p, "product_id", "left")
    price = F.when(F.coalesce("unit_price", F.lit(0)) == 0, F.col("selling_price")).otherwise(F.col("unit_price"))
    wrong = (F.when(F.col("_known").isNull(), "unknown_product").when(F.col("status") == "Discontinued", "discontinued")
             .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)) | (price <= 0), "bad_item"))
    return lines.select("seq", "order_id", "line", "product_id", "quantity", price.cast("decimal(12,2)").alias("unit_price"),
                        (price * F.col("quantity")).cast("decimal(12,2)").alias("subtotal"), wrong.alias("wrong"))


def checked_requests(t: Tables, requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Every request with the first rule it breaks by itself, its changed fields and its new total."""
    asked = supplied_fields(requests).withColumn(
        "set_fields", F.when(F.col("items").isNotNull(), F.array_append("set_fields", F.lit("items")))
        .otherwise(F.col("set_fields")))
    edits = decide_edits(t.order_headers, asked).select("seq", "fields", F.col("reason").alias("_edit_reason"))
    per = lines.groupBy("seq").agg(F.min_by("wrong", F.when(F.col("wrong").isNotNull(), F.col("line"))).alias("_wrong"),
                                   F.sum("subtotal").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    o = t.order_headers.select(
        "order_id", "order_number", "delivery_status", "shipping_fee", "loyalty_discount", "total_amount",
        F.when(F.col("customer_type") == "dealer", F.col("dealer_id")).alias("dealer_id"))
    known = t.customers.select("customer_id", F.lit(True).alias("_customer"))
    dealers = t.dealers.select("dealer_id", F.lit(True).alias("_dealer"))
    r = (requests.drop("items").join(o, "order_id", "left").join(edits, "seq", "left").join(per, "seq", "left")
         .join(known, "customer_id", "left").join(dealers, "dealer_id", "left"))
    replaces = F.coalesce(F.array_contains("fields", "items"), F.lit(False))
    total = (F.col("_sum") + F.col("shipping_fee") - F.col("loyalty_discount")).cast("decimal(14,2)")
    cancels = F.col("action") == "cancel"
    reason = (
        F.when(~F.col("role").isin(*SENDER_ROLES), "not_permitted")
        .when(F.col("delivery_status").isNull(), "unknown_order")
        .when(cancels, F.when(~F.col("delivery_status").isin(*PRE_SHIPPING), "not_cancellable"))
        .when(F.col("_edit_reason").isNotNull(), F.col("_edit_reason"))
        .when(F.array_contains("fields", "customer_id") & F.col("_customer").isNull(), "unknown_customer")
        .when(replaces, F.when(F.col("_n").isNull(), "no_items").when(F.col("_wrong").isNotNull(), F.col("_wrong"))
              .when(total < 0, "negative_total")))
    return r.select(
        *[c for c in requests.columns if c != "items"], "order_number", "delivery_status", "total_amount",
        F.when(F.col("_dealer"), F.col("dealer_id")).alias("dealer_id"), F.coalesce("fields", F.array().cast("array<string>"))
        .alias("fields"), cancels.alias("cancels"), replaces.alias("replaces"), F.col("_n").alias("items"),
        F.when(cancels, F.lit(0)).when(replaces, total).cast("decimal(14,2)").alias("new_total"), reason.alias("reason"))


def settle(events: DataFrame, held: DataFrame, wanted: DataFrame, free: DataFrame) -> DataFrame:
    """Decide competing requests in ``seq`` order.

    ``events``: seq, order_id, cancels.  ``held``: order_id, key, amount that the order holds
    before any request.  ``wanted``: seq, order_id, key, amount after the request (0 where it
    names none).  ``free``: key, amount nobody holds.  Returns seq, accepted; a request after
    an accepted cancellation of its order is refused.
    """
    orders = events.select("order_id").distinct()
    known = held.join(orders, "order_id", "left_semi").select(
        "order_id", "key", F.lit(BEFORE_ALL).alias("seq"), "amount").unionByName(wanted).checkpoint()
    steps = events.select("order_id", "seq").unionByName(orders.withColumn("seq", F.lit(BEFORE_ALL)))
    rows = known.select("order_id", "key").distinct().join(steps, "order_id").join(
        known, ["order_id", "key", "seq"], "left").select(
        "order_id", "key", "seq", F.coalesce("amount", F.lit(0)).cast("long").alias("need")).checkpoint()
    most = rows.groupBy("order_id", "key").agg(
        F.max("need").alias("_most"), F.max(F.when(F.col("seq") == BEFORE_ALL, F.col("need"))).alias("_first"))
    short = most.groupBy("key").agg(F.sum("_most").alias("_most"), F.sum("_first").alias("_first")) \
        .join(free, "key").where(F.col("_most") > F.col("amount") + F.col("_first")).select("key", "amount") \
        .checkpoint()
    before = F.col("seq") == BEFORE_ALL
    claims = events.join(rows.where(~before).join(short.select("key"), "key", "left_semi").drop("order_id"), "seq", "left").select(
        F.col("seq").alias("request"), F.col("order_id").alias("owner"), "key", "need", F.col("cancels").alias("ends"))
    opening = short.select(F.lit(None).cast("long").alias("owner"), "key", "amount").unionByName(
        rows.where(before).join(short.select("key"), "key", "left_semi").select(F.col("order_id").alias("owner"), "key", F.col("need").alias("amount")))
    return settled_claims(claims, opening, []).withColumnRenamed("request", "seq")


def decide_requests(t: Tables, requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Every request with whether it is carried out, and else why not."""
    checked = checked_requests(t, requests, lines).checkpoint(eager=True)
    events = checked.where(F.col("reason").isNull() & (F.col("cancels") | F.col("replaces")))
    on_dealers = t.order_headers.where("customer_type = 'dealer'").join(t.dealers.select("dealer_id"), "dealer_id",
                                                                         "left_semi")
    held = t.order_items.groupBy("order_id", _product().alias("key")).agg(F.sum("quantity").alias("amount")).unionByName(
        on_dealers.select("order_id", F.explode(_dealer_keys()).alias("key"), (-_cents(F.col("total_amount"))).alias("amount")))
    wanted = lines.join(events.where("replaces").select("seq"), "seq", "left_semi") \
        .groupBy("seq", "order_id", _product().alias("key")).agg(F.sum("quantity").alias("amount")).unionByName(
        events.where("dealer_id IS NOT NULL").select("seq", "order_id", F.explode(_dealer_keys()).alias("key"),
                                                     (-_cents(F.col("new_total"))).alias("amount")))
    free = t.products.select(_product().alias("key"), F.col("stock_quantity").cast("long").alias("amount")).unionByName(
        t.dealers.select(F.inline(F.array(*[
            F.struct(_dealer_keys()[i].alias("key"), _cents(F.col(c)).alias("amount"))
            for i, c in enumerate(("debt_amount", "total_revenue"))]))))
    settled = settle(events.select("seq", "order_id", "cancels"), held, wanted, free)
    d = checked.join(settled, "seq", "left").withColumn("_ok", F.coalesce("accepted", F.col("reason").isNull()))
    ended = d.where("_ok AND cancels").select("order_id", F.col("seq").alias("_end"))
    late = F.coalesce(F.col("seq") > F.col("_end"), F.lit(False))
    d = d.join(ended, "order_id", "left").withColumn("reason", F.when(F.col("reason") == "not_permitted", F.col("reason"))
                                                     .when(late, "order_closed").when(F.col("reason").isNotNull(), F.col("reason"))
                                                     .when(~F.col("_ok"), "insufficient_stock_or_debt"))
    return d.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "outcome", F.when(F.col("accepted"), F.when(~F.col("cancels"), "edited")
                          .when(F.col("delivery_status") == "Pending", "deleted").otherwise("cancelled"))).drop("_ok", "_end")


def carry_out(t: Tables, requests: DataFrame, target: str) -> DataFrame:
    """Decide ``requests`` and write what they leave behind under ``target``: ``order_headers``,
    ``order_items``, ``products``, ``dealers``, the ``stock_transactions`` and
    ``debt_transactions`` posted, and the ``audit_logs``.  Returns the decisions as written."""
    spark = requests.sparkSession
    lines, (named, few) = all_at_once(
        spark, lambda: written(new_lines(requests, t.products), default_target(spark, "requested-lines")),
        lambda: of_requested_orders(t, requests))
    decided = written(decide_requests(few, requests, lines), f"{target}/decisions")
    done = decided.where("accepted")
    ended = done.where("cancels").select("order_id", "outcome")
    last = done.where("replaces").groupBy("order_id").agg(F.max("seq").alias("seq"),
                                                           F.max_by("new_total", "seq").alias("_total"))

    def order_headers() -> None:
        edited = edited_orders(few.order_headers, done.where("NOT cancels")).join(
            last.select("order_id", "_total"), "order_id", "left").join(ended, "order_id", "left")
        changed = edited.where("outcome IS NULL OR outcome <> 'deleted'").select(
            *[F.when(F.col("outcome") == "cancelled", "Cancelled").otherwise(F.col(c)).alias(c) if c == "delivery_status"
              else F.coalesce(F.col("_total").cast("decimal(12,2)"), F.col(c)).alias(c) if c == "total_amount" else F.col(c)
              for c in t.order_headers.columns])
        t.order_headers.join(named, "order_id", "left_anti").select(changed.columns).unionByName(changed) \
            .write.mode("overwrite").parquet(f"{target}/order_headers")

    kept = last.join(ended, "order_id", "left_anti").select("seq")
    (top,), numbered = all_at_once(
        spark, lambda: t.order_items.agg(F.max("order_item_id")).first(),
        lambda: with_positions(lines.join(kept, "seq", "left_semi"), [F.col("seq"), F.col("line")], "_n"))

    def order_items() -> None:
        added = numbered.select((F.col("_n") + (top or 0)).alias("order_item_id"), "order_id", "product_id", "quantity",
                                "unit_price", "subtotal")
        emptied = last.select("order_id").union(ended.select("order_id")).distinct()
        t.order_items.join(emptied, "order_id", "left_anti").select(added.columns).unionByName(added) \
            .write.mode("overwrite").parquet(f"{target}/order_items")

    def stock() -> None:
        items = few.order_items.join(t.products.select("product_id"), "product_id", "left_semi")
        moves = written(line_movements(done, lines, items), f"{target}/stock_transactions")
        _closing_products(t.products, moves).write.mode("overwrite").parquet(f"{target}/products")

    def debts() -> None:
        postings = written(dealer_postings(done), f"{target}/debt_transactions")
        _closing_dealers(t.dealers, postings).write.mode("overwrite").parquet(f"{target}/dealers")

    def audit_logs() -> None:
        counts = few.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
        edit_audit(few.order_headers.join(counts, "order_id", "left"), done.where("NOT cancels")).unionByName(
            cancellation_audit(few.order_headers, done.where("cancels").select("seq", "order_id", "accepted", "outcome"))) \
            .join(done.select("seq", "user_id", F.col("requested_at").alias("created_at")), "seq") \
            .write.mode("overwrite").parquet(f"{target}/audit_logs")

    all_at_once(spark, order_headers, order_items, stock, debts, audit_logs)
    return decided


def line_movements(done: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Stock ledger rows of accepted requests: each takes back the lines that its order had, from the
    request before it or from ``items``, and books out its own."""
    steps = done.where("cancels OR replaces").select(
        "seq", "order_id", "order_number", "user_id", "requested_at",
        F.lag("seq").over(Window.partitionBy("order_id").orderBy("seq")).alias("_before"))
    asked = lines.select(F.col("seq").alias("_seq"), "product_id", "quantity")
    back = steps.where("_before IS NULL").join(items.select("order_id", "product_id", "quantity"), "order_id").unionByName(
        steps.join(asked, F.col("_before") == F.col("_seq")).drop("_seq"))
    out = steps.join(asked, F.col("seq") == F.col("_seq")).drop("_seq")
    return reduce(DataFrame.unionByName, [rows.select(
        "seq", "product_id", F.coalesce("user_id", F.lit(1)).cast("long").alias("user_id"), F.lit(kind).alias("transaction_type"),
        "quantity", F.lit("HCM Warehouse").alias("warehouse"), F.col("order_number").alias("reference_id"), F.lit(note).alias("note"),
        F.col("requested_at").alias("created_at"))
        for rows, kind, note in ((back, "Stock In", "Order line removed"), (out, "Stock Out", "Order line added"))])


def dealer_postings(done: DataFrame) -> DataFrame:
    """What accepted requests post to dealers: the change of the order's total, if any."""
    w = Window.partitionBy("order_id").orderBy("seq")
    change = F.col("new_total") - F.coalesce(F.lag("new_total").over(w), F.col("total_amount"))
    note = F.concat(F.lit("Order "), F.col("order_number"), F.when(F.col("cancels"), " cancelled/deleted")
                    .otherwise(" edited"))
    return done.where("dealer_id IS NOT NULL AND (cancels OR replaces)").withColumn("_change", change) \
        .where("_change <> 0").select(
        "seq", "order_id", "dealer_id", "user_id",
        F.when(F.col("_change") > 0, "Adjustment").otherwise("Payment Received").alias("transaction_type"),
        F.abs("_change").cast("decimal(18,2)").alias("amount"), note.alias("note"),
        F.col("requested_at").alias("created_at"))


def _closing_products(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Products after ``moves``.  Stock that comes back makes a product Available again, Discontinued
    ones too, as in ``stock.restore_stock``; without any stock it is Out of Stock."""
    signed = F.when(F.col("transaction_type") == "Stock In", F.col("quantity")).otherwise(-F.col("quantity"))
    per = moves.groupBy("product_id").agg(F.sum(signed).alias("_back"))
    back = F.coalesce("_back", F.lit(0))
    stock = F.col("stock_quantity") + back
    new = {"stock_quantity": stock.cast("int"), "sold_count": F.greatest(F.col("sold_count") - back, F.lit(0)).cast("int"),
           "status": F.when(F.col("_back").isNull(), F.col("status")).when(stock == 0, "Out of Stock").otherwise("Available")}
    return products.join(per, "product_id", "left").select(
        *[new[c].alias(c) if c in new else F.col(c) for c in products.columns])


def _closing_dealers(dealers: DataFrame, postings: DataFrame) -> DataFrame:
    signed = F.when(F.col("transaction_type") == "Adjustment", F.col("amount")).otherwise(-F.col("amount"))
    per = postings.groupBy("dealer_id").agg(F.sum(signed).alias("_change"))
    debt = F.col("debt_amount") + F.coalesce("_change", F.lit(0))
    new = {"debt_amount": debt.cast("decimal(18,2)"),
           "total_revenue": (F.col("total_revenue") + F.coalesce("_change", F.lit(0))).cast("decimal(18,2)"),
           "debt_status": F.when(F.col("_change").isNull(), F.col("debt_status"))
           .otherwise(debt_status(debt, F.col("credit_limit")))}
    return dealers.join(per, "dealer_id", "left").select(
        *[new[c].alias(c) if c in new else F.col(c) for c in dealers.columns])


def process_order_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Carry out the requested edits and cancellations in request order; write the resulting
    orders, lines, stock, dealers, postings and audit rows and return the decisions."""
    t = Tables(spark, folder)
    return carry_out(t, t.order_edit_requests, target or default_target(spark, "order-requests")).select(
        "seq", "order_id", "action", "accepted", "reason", "outcome", "fields", "new_total")


def _requests(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` in the shape of stored requests; what they lack counts as not supplied."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in t.order_edit_requests.schema])


def edit_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Carry out the requested edits, of header fields and of lines, in request order; write what
    they leave behind and return the decisions."""
    t = Tables(spark, folder)
    asked = t.order_edit_requests.where("action = 'edit'")
    return carry_out(t, asked, target or default_target(spark, "order-edits")).select(
        "seq", "order_id", "role", "delivery_status", "fields", "accepted", "reason", "new_total")


def audit_order_edits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Audit rows of all edits, cancellations and deletions that were carried out."""
    t = Tables(spark, folder)
    out = target or default_target(spark, "order-requests")
    carry_out(t, t.order_edit_requests, out)
    return spark.read.parquet(f"{out}/audit_logs")


def replace_order_items(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Carry out the requested line replacements alone, in request order against shared stock and
    dealer debt; write what they leave behind and return the decisions."""
    t = Tables(spark, folder)
    asked = t.order_edit_requests.where("action = 'edit' AND size(items) > 0").select(
        "seq", "action", "order_id", "user_id", "role", "requested_at", "items")
    return carry_out(t, _requests(t, asked), target or default_target(spark, "line-replacements")).select(
        "seq", "order_id", "accepted", "reason", F.col("total_amount").alias("old_total"), "new_total")


def cancel_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30,
                  target: str | None = None) -> DataFrame:
    """Cancel open orders left untouched for more than 30 days, by order id: delete Pending ones,
    mark the rest Cancelled, remove their lines, restore stock and reverse dealer postings.  An
    order stays where its dealer has less debt or revenue than the reversal takes."""
    t = Tables(spark, folder)
    stale = t.order_headers.join(stale_open_orders(t.order_headers, as_of, days), "order_id", "left_semi").select(
        F.col("order_id").alias("seq"), F.lit("cancel").alias("action"), "order_id",
        F.coalesce("user_id", F.lit(1)).cast("long").alias("user_id"), F.lit("admin").alias("role"),
        as_timestamp(as_of).alias("requested_at"))
    return carry_out(t, _requests(t, stale), target or default_target(spark, "cancellations")).select(
        "order_id", "accepted", "reason", "outcome")


# Cancellations of one dealer's orders in turn; debt and revenue fall together, so the smaller one decides.
STALE_CANCELLATIONS_SQL = """
WITH RECURSIVE c AS (
  SELECT o.order_id, o.delivery_status, o.total_amount, d.dealer_id,
         row_number() OVER (PARTITION BY d.dealer_id ORDER BY o.order_id) AS rn
  FROM order_headers o LEFT JOIN dealers d ON d.dealer_id = o.dealer_id AND o.customer_type = 'dealer'
  WHERE o.delivery_status IN ('Pending', 'Confirmed', 'Processing')
    AND o.ordered_at < TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY),
r AS (
  SELECT dealer_id, CAST(0 AS BIGINT) AS rn, CAST(least(debt_amount, total_revenue) AS DECIMAL(28,2)) AS room,
         CAST(NULL AS BIGINT) AS order_id, true AS fits FROM dealers
  UNION ALL
  SELECT c.dealer_id, c.rn, CAST(CASE WHEN c.total_amount <= r.room THEN r.room - c.total_amount ELSE r.room END
                                 AS DECIMAL(28,2)), c.order_id, c.total_amount <= r.room
  FROM r JOIN c ON c.dealer_id = r.dealer_id AND c.rn = r.rn + 1)
SELECT c.order_id, coalesce(r.fits, true) AS accepted,
       CASE WHEN NOT r.fits THEN 'insufficient_stock_or_debt' END AS reason,
       CASE WHEN coalesce(r.fits, true) THEN CASE WHEN c.delivery_status = 'Pending' THEN 'deleted' ELSE 'cancelled' END
       END AS outcome
FROM c LEFT JOIN r ON r.order_id = c.order_id
"""
