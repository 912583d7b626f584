"""The nightly run: the day's feeds applied to orders, stock and dealers, then the day close.

The feeds are decided first and written; every closing table, ledger row and audit row is
derived from those written decisions, so a lost executor never decides anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.rules import DEFAULT_AS_OF, POLICY, as_timestamp, earn_points
from merchflow.operators.single_rows import side_by_side
from merchflow.plans.audit import AUDIT_COLUMNS, debt_posting_audit, stock_movement_audit
from merchflow.plans.dealers import CLOSING_DEBT_SQL, MONEY, debt_after, decided_postings
from merchflow.plans.orders import (DELIVERY_DECISIONS_SQL, close_audit_row, day_close, delivery_audit,
                                    delivery_changes, final_delivery_status)
from merchflow.plans.stock import CLOSING_STOCK_SQL, movement_outcomes, stock_after
from merchflow.sources.sinks import append_run, default_target, written
from merchflow.sources.tables import Tables


def _with_values(rows: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``changes`` (one row per key) in place of their own."""
    new = changes.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in changes.columns if c != key])
    return rows.join(new, key).select(
        *[F.col(f"_new_{f.name}").cast(f.dataType).alias(f.name) if f"_new_{f.name}" in new.columns else F.col(f.name)
          for f in rows.schema])


def roll_forward(t: Tables, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the status, stock and dealer feeds, close the in-store day and write the result.

    Under ``target``: the closing ``order_headers``, ``products`` and ``dealers`` are replaced;
    ``loyalty_transactions`` gets an earn row per new delivery and ``audit_logs`` the audit rows
    of all changes, both under the run's time, so repeating a night adds nothing.  Returns one
    row of key figures; sums of nothing are 0.
    """
    run, at = str(as_of).replace(":", "").replace(" ", "T"), as_timestamp(as_of)
    moves = written(delivery_changes(t.order_headers, t.status_events), f"{target}/decisions/deliveries")
    stock = written(movement_outcomes(t.stock_transactions, t.products), f"{target}/decisions/stock")
    debts = written(decided_postings(t.dealers, t.debt_transactions), f"{target}/decisions/debts")

    requested = final_delivery_status(t.order_headers, moves)
    closes = written(day_close(requested, as_of), f"{target}/decisions/day_close")
    closed = requested.join(closes.select("order_id", F.lit(True).alias("_closed")), "order_id", "left")
    orders = written(closed.select(
        *[F.when(F.col("_closed"), F.lit("Delivered")).otherwise(F.col(c)).alias(c) if c == "delivery_status"
          else F.when(F.col("_closed"), at).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
          for c in requested.columns]), f"{target}/order_headers")
    levels = stock_after(stock, t.products).withColumnRenamed("closing_stock", "stock_quantity")
    products = written(_with_values(t.products, "product_id", levels.select(
        "product_id", "stock_quantity", "sold_count", "status")), f"{target}/products")
    dealers = written(_with_values(t.dealers, "dealer_id", debt_after(t.dealers, debts).drop("accepted_postings")),
                       f"{target}/dealers")

    open_before = t.order_headers.where("delivery_status <> 'Delivered'").select("order_id")
    delivered = orders.where("delivery_status = 'Delivered'").join(open_before, "order_id", "left_semi")
    last = t.loyalty_transactions.agg(F.max("transaction_id")).first()[0] or 0
    points = earn_points(F.col("total_amount"), F.col("loyalty_discount"))
    append_run(delivered.select(
        (F.col("order_id") + last).alias("transaction_id"), "customer_id", "order_id",
        F.lit("earn").alias("action_type"), points.alias("points_amount"),
        F.concat(F.lit("Points earned from order "), F.col("order_number")).alias("description"),
        F.col("updated_at").alias("created_at")), f"{target}/loyalty_transactions", run)
    append_run(_audit_rows(t, moves, stock, debts, closes, as_of), f"{target}/audit_logs", run)

    earned = delivered.agg(F.count(F.lit(1)).alias("new_deliveries"),
                           F.coalesce(F.sum(points), F.lit(0)).cast("long").alias("points_earned"))
    pending = orders.agg(F.count_if(F.col("delivery_status") == "Pending").alias("pending_orders"))
    low = products.where((F.col("stock_quantity") <= POLICY.low_stock) & (F.col("status") != "Discontinued")).agg(
        F.count(F.lit(1)).alias("low_stock_products"))
    debt = dealers.where("partner_status = 'Active'").agg(
        F.coalesce(F.sum("debt_amount"), F.lit(0)).cast(MONEY).alias("total_dealer_debt"))
    return side_by_side(pending, earned, low, debt)


def _audit_rows(t: Tables, moves: DataFrame, stock: DataFrame, debts: DataFrame, closes: DataFrame,
                as_of) -> DataFrame:
    """Audit rows of the accepted changes of all feeds, of each closed order, and of the close."""
    closed = closes.select("order_id", F.col("order_id").alias("seq"), "old_status", "new_status",
                           F.lit(True).alias("accepted"), F.col("updated_at").alias("event_at"))
    applied = t.stock_transactions.join(stock.where("outcome = 'accepted'").select("stock_tx_id"), "stock_tx_id",
                                        "left_semi")
    posted = t.debt_transactions.join(debts.where("accepted").select("debt_id"), "debt_id", "left_semi")
    rows = [delivery_audit(moves), delivery_audit(closed), stock_movement_audit(applied), debt_posting_audit(posted),
            close_audit_row(closes, as_of)]
    out = rows[0].select(*AUDIT_COLUMNS)
    for more in rows[1:]:
        out = out.unionByName(more.select(*AUDIT_COLUMNS))
    return out


def nightly_roll_forward(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Apply the day's feeds and the day close; report pending orders, new deliveries and their
    points, products low on stock and the debt of active dealers."""
    return roll_forward(Tables(spark, folder), target or default_target(spark, "nightly"), as_of)


NIGHTLY_FIGURES_SQL = f"""
WITH moved AS (SELECT order_id, max_by(new_status, seq) AS status FROM ({DELIVERY_DECISIONS_SQL})
               WHERE accepted GROUP BY order_id),
fed AS (SELECT o.*, coalesce(m.status, o.delivery_status) AS fed_status
        FROM order_headers o LEFT JOIN moved m ON m.order_id = o.order_id),
final AS (SELECT *, CASE WHEN sales_channel = 'in_store' AND payment_status = 'Paid' AND fed_status <> 'Cancelled'
                         THEN 'Delivered' ELSE fed_status END AS final_status FROM fed),
new AS (SELECT greatest(1, floor((total_amount - loyalty_discount) / 10000)) AS points FROM final
        WHERE final_status = 'Delivered' AND delivery_status <> 'Delivered')
SELECT (SELECT count(*) FROM final WHERE final_status = 'Pending') AS pending_orders,
       (SELECT count(*) FROM new) AS new_deliveries,
       (SELECT CAST(coalesce(sum(points), 0) AS BIGINT) FROM new) AS points_earned,
       (SELECT count(*) FROM ({CLOSING_STOCK_SQL}) c JOIN products p ON p.product_id = c.product_id
        WHERE c.closing_stock <= 20 AND p.status <> 'Discontinued') AS low_stock_products,
       (SELECT CAST(coalesce(sum(c.debt_amount), 0) AS DECIMAL(28,2)) FROM ({CLOSING_DEBT_SQL}) c
        JOIN dealers d ON d.dealer_id = c.dealer_id WHERE d.partner_status = 'Active') AS total_dealer_debt
"""
