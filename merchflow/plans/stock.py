"""Stock ledger: replaying movements against opening stock, receipts, restores, alerts.

Master rows hold opening stock; the movement ledger holds later movements.  Outbound
movements are guarded (refused when they do not fit), so levels come from the ordered
fold in ``operators.ordered_fold`` rather than a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.functions.rules import POLICY, RECEIPT_TYPES
from merchflow.operators.ordered_fold import KIND_ADD, KIND_SET, KIND_SKIP, KIND_TAKE, guarded_balances
from merchflow.sources.sinks import default_target
from merchflow.sources.tables import Tables

MOVE_TYPES = ("Stock Out", "Adjustment") + RECEIPT_TYPES


def movement_outcomes(movements: DataFrame, products: DataFrame, counts: F.Column | None = None) -> DataFrame:
    """Every distinct movement with its outcome and the product's stock before and after.

    Movements for which ``counts`` is true set the stock to their quantity.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    m = movements.join(known, "product_id", "left")
    q, tt = F.col("quantity"), F.col("transaction_type")
    bad = F.col("_known").isNull() | (q <= 0) | ~tt.isin(*MOVE_TYPES)
    kind = (F.when(F.lit(False) if counts is None else counts, KIND_SET).when(bad, KIND_SKIP)
            .when(tt == "Stock Out", KIND_TAKE).when(tt.isin(*RECEIPT_TYPES), KIND_ADD).otherwise(KIND_SKIP))
    opening = products.select("product_id", F.col("stock_quantity").alias("opening"))
    folded = guarded_balances(m.where(F.col("_known").isNotNull()), opening, "product_id", ["created_at"],
                              "stock_tx_id", kind, F.greatest(q, F.lit(0)))
    outcome = (F.when(bad, "rejected").when(tt == "Adjustment", "skipped")
               .when(F.col("applied") == F.lit(False), "refused").otherwise("accepted"))
    return (
        m.join(folded.drop("product_id"), "stock_tx_id", "left")
        .select("stock_tx_id", "product_id", "transaction_type", "quantity", "created_at",
                outcome.alias("outcome"), F.col("balance_before").alias("stock_before"),
                F.col("balance_after").alias("stock_after"), "fold_position")
    )


def movement_levels(movements: DataFrame, products: DataFrame) -> DataFrame:
    return movement_outcomes(movements, products).select(
        "stock_tx_id", "product_id", "outcome", "stock_before", "stock_after")


def stock_movement_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per movement: applied, refused, skipped or rejected, with stock before and after."""
    t = Tables(spark, folder)
    return movement_levels(t.stock_transactions, t.products)


def closing_stock(movements: DataFrame, products: DataFrame) -> DataFrame:
    return stock_after(movement_outcomes(movements, products), products)


def stock_after(moves: DataFrame, products: DataFrame) -> DataFrame:
    """Closing stock, sold count and status per product from decided movements."""
    out = F.col("transaction_type") == "Stock Out"
    per = moves.where(F.col("stock_after").isNotNull()).groupBy("product_id").agg(
        F.max_by("stock_after", "fold_position").alias("_closing"),
        F.sum(F.when(out & (F.col("outcome") == "accepted"), F.col("quantity")).otherwise(0)).alias("_sold"),
        F.count_if(out & (F.col("outcome") == "accepted")).alias("accepted_out"),
        F.count_if(out & (F.col("outcome") == "refused")).alias("refused_out"),
    )
    p = products.select("product_id", "stock_quantity", "sold_count", "status")
    closing = F.coalesce("_closing", F.col("stock_quantity")).cast("long")
    return p.join(per, "product_id", "left").select(
        "product_id",
        closing.alias("closing_stock"),
        (F.col("sold_count") + F.coalesce("_sold", F.lit(0))).cast("long").alias("sold_count"),
        F.coalesce("accepted_out", F.lit(0)).cast("long").alias("accepted_out"),
        F.coalesce("refused_out", F.lit(0)).cast("long").alias("refused_out"),
        F.when(F.col("status") == "Discontinued", "Discontinued").when(closing == 0, "Out of Stock")
        .otherwise("Available").alias("status"),
    )


def stock_ledger_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Closing stock and sold count per product from opening stock and the movement ledger."""
    t = Tables(spark, folder)
    return closing_stock(t.stock_transactions, t.products)


def crossings(movements: DataFrame, products: DataFrame, threshold: int = POLICY.low_stock) -> DataFrame:
    moves = movement_outcomes(movements, products)
    names = products.select("product_id", "product_name")
    after = F.col("stock_after")
    return (
        moves.where((F.col("outcome") == "accepted") & (F.col("stock_before") > threshold) & (after <= threshold))
        .join(names, "product_id")
        .select(
            "stock_tx_id", "product_id", after.alias("stock_after"),
            F.when(after == 0, "Critical").when(after <= POLICY.critical_stock, "High").otherwise("Medium")
            .alias("risk_level"),
            F.concat(F.when(after == 0, F.lit("Out of stock: ")).otherwise(F.lit("Low stock alert: ")),
                     F.col("product_name")).alias("action"),
            F.lit("Inventory").alias("module"),
        )
    )


def low_stock_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised when replayed stock falls from above 20 to 20 or below."""
    t = Tables(spark, folder)
    return crossings(t.stock_transactions, t.products)


def receipts(movements: DataFrame, products: DataFrame) -> DataFrame:
    r = movements.where(F.col("transaction_type").isin(*RECEIPT_TYPES))
    known = products.select("product_id", F.lit(True).alias("_known"))
    r = r.join(known, "product_id", "left")
    ok = F.col("_known").isNotNull() & (F.col("quantity") > 0)
    per = r.groupBy("product_id").agg(
        F.sum(F.when(ok, F.col("quantity")).otherwise(0)).cast("long").alias("_received"),
        F.count_if(~ok).alias("_rejected"))
    received = F.coalesce("_received", F.lit(0)).cast("long")
    return products.select("product_id", "stock_quantity", "status").join(per, "product_id", "left").select(
        "product_id", received.alias("received"), (F.col("stock_quantity") + received).cast("long").alias("new_stock"),
        F.when((F.col("status") == "Out of Stock") & (received > 0), "Available").otherwise(F.col("status"))
        .alias("status"),
        F.coalesce("_rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def receive_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Post receipts: add accepted quantities, flip Out of Stock to Available, count rejects."""
    t = Tables(spark, folder)
    return receipts(t.stock_transactions, t.products)


def removed_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of cancelled orders whose product is known."""
    cancelled = orders.where(F.col("delivery_status") == "Cancelled").select("order_id", "order_number", "user_id")
    return (items.join(cancelled, "order_id")
            .join(products.select("product_id"), "product_id", "left_semi"))


def restore_ledger_rows(lines: DataFrame) -> DataFrame:
    """One Stock In movement per removed line, by the order's user (1 when unknown)."""
    return lines.select(
        "product_id", F.coalesce("user_id", F.lit(1)).cast("long").alias("user_id"),
        F.lit("Stock In").alias("transaction_type"), "quantity", F.lit("HCM Warehouse").alias("warehouse"),
        F.col("order_number").alias("reference_id"), F.lit("Order line removed").alias("note"),
        F.col("order_item_id"))


def restored_levels(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("restored"))
    return per.join(products.select("product_id", "stock_quantity", "sold_count"), "product_id").select(
        "product_id", "restored", (F.col("stock_quantity") + F.col("restored")).cast("long").alias("new_stock"),
        F.greatest(F.col("sold_count") - F.col("restored"), F.lit(0)).cast("long").alias("new_sold"),
        F.lit("Available").alias("status"))


def restore_stock(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Give back stock for lines of cancelled orders; the Stock In rows are written to ``target``."""
    t = Tables(spark, folder)
    lines = removed_lines(t.order_headers, t.order_items, t.products)
    restore_ledger_rows(lines).write.mode("overwrite").parquet(
        f"{target or default_target(spark, 'restore-stock')}/stock_in")
    return restored_levels(lines, t.products)


def return_receipts(returns: DataFrame, items: DataFrame) -> DataFrame:
    done = returns.where(F.col("status") == "completed").select("return_id", "order_id")
    return done.join(items.select("order_item_id", "order_id", "product_id", "quantity"), "order_id").select(
        "return_id", "order_item_id", "product_id", "quantity", F.lit("Stock In").alias("transaction_type"),
        F.lit("HCM Warehouse").alias("warehouse"), F.concat(F.lit("RR-"), F.col("return_id")).alias("reference_id"))


def restock_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Stock In rows for every line of each completed return's order, at full quantity."""
    t = Tables(spark, folder)
    return return_receipts(t.return_requests, t.order_items)


# ----------------------------------------------------------------------------- reference SQL

RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stock_transactions
           WHERE transaction_type IN ('Stock In', 'Production', 'Returns', 'Transfer')),
a AS (SELECT r.product_id, sum(CASE WHEN r.quantity > 0 THEN r.quantity ELSE 0 END) AS rec,
             count(*) FILTER (WHERE r.quantity <= 0) AS rej
      FROM r JOIN products p ON p.product_id = r.product_id GROUP BY r.product_id)
SELECT p.product_id, CAST(coalesce(a.rec, 0) AS BIGINT) AS received,
       CAST(p.stock_quantity + coalesce(a.rec, 0) AS BIGINT) AS new_stock,
       CASE WHEN p.status = 'Out of Stock' AND coalesce(a.rec, 0) > 0 THEN 'Available' ELSE p.status END AS status,
       CAST(coalesce(a.rej, 0) AS BIGINT) AS rejected
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

RESTORED_LEVELS_SQL = """
WITH r AS (SELECT i.product_id, sum(i.quantity) AS q
           FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
           WHERE o.delivery_status = 'Cancelled' GROUP BY i.product_id)
SELECT p.product_id, CAST(r.q AS BIGINT) AS restored, CAST(p.stock_quantity + r.q AS BIGINT) AS new_stock,
       CAST(greatest(p.sold_count - r.q, 0) AS BIGINT) AS new_sold, 'Available' AS status
FROM r JOIN products p ON p.product_id = r.product_id
"""

RETURN_RECEIPTS_SQL = """
SELECT r.return_id, i.order_item_id, i.product_id, i.quantity, 'Stock In' AS transaction_type,
       'HCM Warehouse' AS warehouse, 'RR-' || r.return_id AS reference_id
FROM return_requests r JOIN order_items i ON i.order_id = r.order_id WHERE r.status = 'completed'
"""


# ----------------------------------------------------------------------------- stock counts

def is_count() -> F.Column:
    """Adjustments that can set the stock: they have a note and no negative count."""
    return ((F.col("transaction_type") == "Adjustment") & (F.col("quantity") >= 0)
            & (F.coalesce(F.length(F.trim("note")), F.lit(0)) > 0))


def count_adjustments(counts: DataFrame, levels: DataFrame, products: DataFrame) -> DataFrame:
    """Decide stock counts (count_id, product_id, new_quantity, note) by the stock each
    product had just before the count; refuse a missing note, a negative count or a count
    that changes nothing.  Accepted counts log an Adjustment of the absolute difference,
    noted 'Adjusted from A to B. <note>'.  A count of zero means Out of Stock; other counts
    leave a Discontinued product as it is."""
    j = counts.join(levels.select(F.col("stock_tx_id").alias("count_id"), "stock_before"), "count_id", "left") \
        .join(products.select("product_id", "status"), "product_id", "left")
    before, new = F.col("stock_before"), F.col("new_quantity")
    reason = (F.when(F.col("stock_before").isNull(), "unknown_product")
              .when(F.coalesce(F.length(F.trim("note")), F.lit(0)) == 0, "missing_note")
              .when(new < 0, "negative_count").when(new == before, "no_change"))
    ok = reason.isNull()
    return j.select(
        "count_id", "product_id", before.alias("stock_before"), new.alias("counted"), ok.alias("accepted"),
        reason.alias("reason"), F.when(ok, F.abs(new - before)).alias("adjustment_quantity"),
        F.when(ok, F.concat(F.lit("Adjusted from "), before, F.lit(" to "), new, F.lit(". "), F.col("note")))
        .alias("ledger_note"),
        F.when(ok, F.when(new == 0, "Out of Stock").when(F.col("status") == "Discontinued", "Discontinued")
               .otherwise("Available")).alias("status_after"))


def adjust_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock counts read from the Adjustment rows of the ledger (their quantity is the
    counted level), replayed in order with all other movements, which start from the last count."""
    t = Tables(spark, folder)
    counts = t.stock_transactions.where(F.col("transaction_type") == "Adjustment").select(
        F.col("stock_tx_id").alias("count_id"), "product_id", F.col("quantity").alias("new_quantity"), "note")
    return count_adjustments(counts, movement_outcomes(t.stock_transactions, t.products, is_count()), t.products)


# Replay of the movement ledger per product, one recursion step per movement.
_STOCK_REPLAY_CTE = """
WITH RECURSIVE m AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.product_id ORDER BY s.created_at, s.stock_tx_id) AS rn,
         CASE WHEN s.quantity <= 0 OR s.transaction_type NOT IN
                   ('Stock Out', 'Adjustment', 'Stock In', 'Production', 'Returns', 'Transfer') THEN 'rejected'
              WHEN s.transaction_type = 'Adjustment' THEN 'skipped'
              WHEN s.transaction_type = 'Stock Out' THEN 'out' ELSE 'in' END AS kind
  FROM (SELECT DISTINCT * FROM stock_transactions) s JOIN products p ON p.product_id = s.product_id),
r AS (
  SELECT product_id, CAST(0 AS BIGINT) AS rn, CAST(stock_quantity AS BIGINT) AS stock,
         CAST(NULL AS BIGINT) AS stock_tx_id, CAST(NULL AS BIGINT) AS before, CAST(NULL AS VARCHAR) AS outcome
  FROM products
  UNION ALL
  SELECT m.product_id, m.rn,
         CASE WHEN m.kind = 'in' THEN r.stock + m.quantity
              WHEN m.kind = 'out' AND m.quantity <= r.stock THEN r.stock - m.quantity ELSE r.stock END,
         m.stock_tx_id, r.stock,
         CASE WHEN m.kind = 'out' THEN CASE WHEN m.quantity <= r.stock THEN 'accepted' ELSE 'refused' END
              WHEN m.kind = 'in' THEN 'accepted' ELSE m.kind END
  FROM r JOIN m ON m.product_id = r.product_id AND m.rn = r.rn + 1)
"""

MOVEMENT_LEVELS_SQL = _STOCK_REPLAY_CTE + """
SELECT s.stock_tx_id, s.product_id, coalesce(r.outcome, 'rejected') AS outcome, r.before AS stock_before,
       r.stock AS stock_after
FROM (SELECT DISTINCT * FROM stock_transactions) s LEFT JOIN r ON r.stock_tx_id = s.stock_tx_id
"""

CLOSING_STOCK_SQL = _STOCK_REPLAY_CTE + """
, last AS (SELECT product_id, arg_max(stock, rn) AS closing FROM r GROUP BY product_id),
outs AS (SELECT m.product_id,
                sum(CASE WHEN r.outcome = 'accepted' THEN m.quantity ELSE 0 END) AS sold,
                count(*) FILTER (WHERE r.outcome = 'accepted') AS acc,
                count(*) FILTER (WHERE r.outcome = 'refused') AS ref
         FROM m JOIN r ON r.stock_tx_id = m.stock_tx_id WHERE m.kind = 'out' GROUP BY m.product_id)
SELECT p.product_id, last.closing AS closing_stock, CAST(p.sold_count + coalesce(outs.sold, 0) AS BIGINT) AS sold_count,
       coalesce(outs.acc, 0) AS accepted_out, coalesce(outs.ref, 0) AS refused_out,
       CASE WHEN p.status = 'Discontinued' THEN 'Discontinued' WHEN last.closing = 0 THEN 'Out of Stock'
            ELSE 'Available' END AS status
FROM products p JOIN last ON last.product_id = p.product_id LEFT JOIN outs ON outs.product_id = p.product_id
"""

CROSSINGS_SQL = _STOCK_REPLAY_CTE + """
SELECT r.stock_tx_id, r.product_id, r.stock AS stock_after,
       CASE WHEN r.stock = 0 THEN 'Critical' WHEN r.stock <= 10 THEN 'High' ELSE 'Medium' END AS risk_level,
       CASE WHEN r.stock = 0 THEN 'Out of stock: ' ELSE 'Low stock alert: ' END || p.product_name AS action,
       'Inventory' AS module
FROM r JOIN products p ON p.product_id = r.product_id
WHERE r.outcome = 'accepted' AND r.before > 20 AND r.stock <= 20
"""

# The same replay, in which noted counts set the stock.
_REPLAY_WITH_COUNTS_CTE = _STOCK_REPLAY_CTE.replace(
    "CASE WHEN s.quantity <= 0 OR",
    "CASE WHEN s.transaction_type = 'Adjustment' AND s.quantity >= 0 AND length(trim(s.note)) > 0 THEN 'count'\n"
    "              WHEN s.quantity <= 0 OR").replace(
    "CASE WHEN m.kind = 'in' THEN r.stock + m.quantity",
    "CASE WHEN m.kind = 'count' THEN m.quantity WHEN m.kind = 'in' THEN r.stock + m.quantity")

COUNT_ADJUSTMENTS_SQL = _REPLAY_WITH_COUNTS_CTE + """
, c AS (SELECT DISTINCT stock_tx_id AS count_id, product_id, quantity AS new_quantity, note
        FROM stock_transactions WHERE transaction_type = 'Adjustment'),
j AS (SELECT c.*, r.before AS stock_before,
             CASE WHEN r.before IS NULL THEN 'unknown_product'
                  WHEN coalesce(length(trim(c.note)), 0) = 0 THEN 'missing_note'
                  WHEN c.new_quantity < 0 THEN 'negative_count'
                  WHEN c.new_quantity = r.before THEN 'no_change' END AS reason
      FROM c LEFT JOIN r ON r.stock_tx_id = c.count_id)
SELECT count_id, j.product_id, stock_before, new_quantity AS counted, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN abs(new_quantity - stock_before) END AS adjustment_quantity,
       CASE WHEN reason IS NULL THEN 'Adjusted from ' || stock_before || ' to ' || new_quantity || '. ' || note END
         AS ledger_note,
       CASE WHEN reason IS NULL THEN CASE WHEN new_quantity = 0 THEN 'Out of Stock' WHEN p.status = 'Discontinued'
                                             THEN 'Discontinued' ELSE 'Available' END END AS status_after
FROM j LEFT JOIN products p ON p.product_id = j.product_id
"""


# ----------------------------------------------------------------------------- month ends

def stock_by_month(movements: DataFrame, products: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Received, issued and closing stock of every product at each month end, and its value at cost."""
    moved = movement_outcomes(movements, products).where("outcome = 'accepted'")
    out = F.col("transaction_type") == "Stock Out"
    start = F.to_date(F.lit(f"{first_month}-01"))
    # What moved before the first month counts as its opening stock.
    month = F.when(F.col("created_at") >= start, F.trunc("created_at", "month"))
    per = moved.groupBy("product_id", month.alias("month")).agg(
        F.sum(F.when(~out, F.col("quantity")).otherwise(0)).alias("received"),
        F.sum(F.when(out, F.col("quantity")).otherwise(0)).alias("issued"))
    before = per.where("month IS NULL").select("product_id", (F.col("received") - F.col("issued")).alias("_before"))
    months = F.explode(F.sequence(start, F.to_date(F.lit(f"{last_month}-01")), F.expr("INTERVAL 1 MONTH")))
    grid = products.select("product_id", "stock_quantity", "cost_price", months.alias("month")).join(
        per, ["product_id", "month"], "left").join(before, "product_id", "left")
    received, issued = (F.coalesce(c, F.lit(0)).cast("long") for c in ("received", "issued"))
    # One product has one row for each month here, however many movements it had.
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = (F.col("stock_quantity") + F.coalesce("_before", F.lit(0)) + F.sum(received - issued).over(so_far)).cast("long")
    return grid.select(
        "product_id", F.date_format("month", "yyyy-MM").alias("month"), received.alias("received"), issued.alias("issued"),
        closing.alias("closing_stock"), (closing * F.col("cost_price")).cast("decimal(28,2)").alias("stock_value"))


def month_end_stock(spark: SparkSession, folder: str, first_month: str = "2024-01", last_month: str = "2025-12") -> DataFrame:
    """Stock and stock value of every product at each month end, quiet months included."""
    t = Tables(spark, folder)
    return stock_by_month(t.stock_transactions, t.products, first_month, last_month)


MONTH_END_SQL = _STOCK_REPLAY_CTE + """
, d AS (SELECT m.product_id, date_trunc('month', m.created_at) AS mon,
               sum(CASE WHEN m.kind = 'in' THEN m.quantity ELSE 0 END) AS rec,
               sum(CASE WHEN m.kind = 'out' THEN m.quantity ELSE 0 END) AS iss
        FROM m JOIN r USING (stock_tx_id) WHERE r.outcome = 'accepted' GROUP BY ALL),
g AS (SELECT product_id, stock_quantity, cost_price, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01',
             INTERVAL 1 MONTH)) AS mon FROM products)
SELECT g.product_id, strftime(mon, '%Y-%m') AS month, coalesce(rec, 0) AS received, coalesce(iss, 0) AS issued,
       stock_quantity + sum(coalesce(rec, 0) - coalesce(iss, 0)) OVER w AS closing_stock,
       cost_price * (stock_quantity + sum(coalesce(rec, 0) - coalesce(iss, 0)) OVER w) AS stock_value
FROM g LEFT JOIN d USING (product_id, mon) WINDOW w AS (PARTITION BY g.product_id ORDER BY mon)
"""


# ----------------------------------------------------------------------------- reconciliation

def order_stock_differences(orders: DataFrame, items: DataFrame, movements: DataFrame) -> DataFrame:
    """Per order number and product, what was ordered and what the ledger booked out, where they differ.

    A Stock In that names the order takes back what a Stock Out booked.  Both sides are
    summed before they are joined, so a best-seller adds one row per order.
    """
    ordered = (items.join(orders.select("order_id", "order_number"), "order_id")
               .groupBy("order_number", "product_id").agg(F.sum("quantity").alias("_ordered")))
    sign = F.when(F.col("transaction_type") == "Stock Out", 1).otherwise(-1)
    booked = (movements.where(F.col("transaction_type").isin("Stock Out", "Stock In"))
              .groupBy(F.col("reference_id").alias("order_number"), "product_id")
              .agg(F.sum(F.col("quantity") * sign).alias("_booked"))
              .join(orders.select("order_number"), "order_number", "left_semi"))
    wanted, sent = F.coalesce("_ordered", F.lit(0)), F.coalesce("_booked", F.lit(0))
    finding = (F.when(F.col("_booked").isNull(), "unbooked").when(F.col("_ordered").isNull(), "unordered")
               .when(sent < wanted, "short").otherwise("over"))
    return ordered.join(booked, ["order_number", "product_id"], "full_outer").where(wanted != sent).select(
        "order_number", "product_id", wanted.alias("ordered"), sent.alias("booked"), finding.alias("finding"))


def reconcile_order_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between order lines and the stock booked out for them."""
    t = Tables(spark, folder)
    return order_stock_differences(t.order_headers, t.order_items, t.stock_transactions)


ORDER_STOCK_DIFFERENCES_SQL = """
WITH o AS (
  SELECT order_number, product_id, sum(quantity) AS q FROM order_items JOIN order_headers USING (order_id) GROUP BY ALL),
b AS (
  SELECT reference_id AS order_number, product_id,
         sum(CASE transaction_type WHEN 'Stock Out' THEN quantity ELSE -quantity END) AS q
  FROM (SELECT DISTINCT * FROM stock_transactions)
  WHERE transaction_type IN ('Stock Out', 'Stock In') AND reference_id IN (SELECT order_number FROM order_headers)
  GROUP BY ALL)
SELECT order_number, product_id, coalesce(o.q, 0) AS ordered, coalesce(b.q, 0) AS booked,
       CASE WHEN b.q IS NULL THEN 'unbooked' WHEN o.q IS NULL THEN 'unordered' WHEN b.q < o.q THEN 'short'
            ELSE 'over' END AS finding
FROM o FULL JOIN b USING (order_number, product_id) WHERE coalesce(o.q, 0) <> coalesce(b.q, 0)
"""
