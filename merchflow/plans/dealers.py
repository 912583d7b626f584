"""Dealer debt: ordered postings, closing balances and status, postings implied by orders.

Invoices, adjustments and refunds add to debt; a received payment subtracts and is
refused when it exceeds the current debt; a credit approval changes nothing.  Money is
folded in exact integer cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.rules import DEBT_ADD_TYPES, DEBT_TYPES, POLICY
from merchflow.operators.ordered_fold import KIND_ADD, KIND_SKIP, KIND_TAKE, guarded_balances, in_chunks
from merchflow.operators.running import running_totals
from merchflow.sources.tables import Tables

MONEY = "decimal(28,2)"


def _cents(col: Column) -> Column:
    return (col * 100).cast("long")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(30,0)") / 100).cast(MONEY)


def debt_status(debt: Column, limit: Column) -> Column:
    return (F.when(debt > limit * F.lit(POLICY.overdue_share).cast("decimal(2,1)"), "Overdue")
            .when(debt > limit * F.lit(POLICY.warning_share).cast("decimal(2,1)"), "Warning")
            .otherwise("Stable"))


def decided_postings(dealers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every distinct posting with accepted, reason and the debt after it (cents)."""
    known = dealers.select("dealer_id", F.lit(True).alias("_known"))
    rows = ledger.join(known, "dealer_id", "left")
    tt, amount = F.col("transaction_type"), F.col("amount")
    pre = (F.when(~F.coalesce(tt.isin(*DEBT_TYPES), F.lit(False)), "bad_type")
           .when(amount <= 0, "bad_amount").when(F.col("_known").isNull(), "unknown_dealer"))
    rows = rows.withColumn("_pre", pre)
    kind = (F.when(F.col("_pre").isNotNull(), KIND_SKIP).when(tt.isin(*DEBT_ADD_TYPES), KIND_ADD)
            .when(tt == "Payment Received", KIND_TAKE).otherwise(KIND_SKIP))
    opening = dealers.select("dealer_id", _cents(F.col("debt_amount")).alias("opening"))
    folded = guarded_balances(rows.where(F.col("_known").isNotNull()), opening, "dealer_id", ["created_at"],
                              "debt_id", kind, F.greatest(_cents(amount), F.lit(0)))
    reason = F.coalesce(F.col("_pre"), F.when(F.col("applied") == F.lit(False), F.lit("over_payment")))
    return rows.join(folded.drop("dealer_id"), "debt_id", "left").select(
        "debt_id", "dealer_id", "transaction_type", "amount", reason.isNull().alias("accepted"),
        reason.alias("reason"), F.col("balance_after").alias("_debt_after"), "fold_position")


def posting_decisions(dealers: DataFrame, ledger: DataFrame) -> DataFrame:
    return decided_postings(dealers, ledger).select(
        "debt_id", "dealer_id", "accepted", "reason", _money(F.col("_debt_after")).alias("debt_after"))


def post_debt_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each dealer posting decided in order; payments above the current debt refused."""
    t = Tables(spark, folder)
    return posting_decisions(t.dealers, t.debt_transactions)


def closing_debt(dealers: DataFrame, ledger: DataFrame) -> DataFrame:
    return debt_after(dealers, decided_postings(dealers, ledger))


def debt_after(dealers: DataFrame, d: DataFrame) -> DataFrame:
    """Closing debt, revenue and status per dealer from decided postings."""
    per = d.where(F.col("_debt_after").isNotNull()).groupBy("dealer_id").agg(
        F.max_by("_debt_after", "fold_position").alias("_closing"),
        F.sum(F.when(F.col("accepted") & (F.col("transaction_type") == "Invoice"), F.col("amount"))
              .otherwise(0)).alias("_invoiced"),
        F.count_if("accepted").alias("accepted_postings"))
    debt = F.coalesce(_money(F.col("_closing")), F.col("debt_amount")).cast(MONEY)
    postings = F.coalesce("accepted_postings", F.lit(0)).cast("long")
    return dealers.join(per, "dealer_id", "left").select(
        "dealer_id", debt.alias("debt_amount"),
        (F.col("total_revenue") + F.coalesce("_invoiced", F.lit(0))).cast(MONEY).alias("total_revenue"),
        F.when(postings > 0, debt_status(debt, F.col("credit_limit"))).otherwise(F.col("debt_status"))
        .alias("debt_status"),
        postings.alias("accepted_postings"))


def dealer_debt_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing debt, revenue and status per dealer from opening balances and accepted postings."""
    t = Tables(spark, folder)
    return closing_debt(t.dealers, t.debt_transactions)


def order_postings(orders: DataFrame, dealers: DataFrame) -> DataFrame:
    """One Invoice per dealer order not cancelled; refused for a zero amount or unknown dealer."""
    known = dealers.select("dealer_id", F.lit(True).alias("_known"))
    o = orders.where(F.col("dealer_id").isNotNull() & (F.col("delivery_status") != "Cancelled"))
    return o.join(known, "dealer_id", "left").select(
        "order_id", "dealer_id", F.lit("Invoice").alias("transaction_type"), F.col("total_amount").alias("amount"),
        F.col("ordered_at").alias("created_at"),
        (F.col("_known").isNotNull() & (F.col("total_amount") != 0)).alias("accepted"))


def dealer_order_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger postings implied by dealer orders: one invoice per order for its total."""
    t = Tables(spark, folder)
    return order_postings(t.order_headers, t.dealers)


# ----------------------------------------------------------------------------- reference SQL

ORDER_POSTINGS_SQL = """
SELECT o.order_id, o.dealer_id, 'Invoice' AS transaction_type, o.total_amount AS amount, o.ordered_at AS created_at,
       d.dealer_id IS NOT NULL AND o.total_amount <> 0 AS accepted
FROM order_headers o LEFT JOIN dealers d ON d.dealer_id = o.dealer_id
WHERE o.dealer_id IS NOT NULL AND o.delivery_status <> 'Cancelled'
"""

# Replay of the debt ledger per dealer in integer cents, one recursion step per posting.
_DEBT_REPLAY_CTE = """
WITH RECURSIVE t AS (
  SELECT d.*, CAST(round(d.amount * 100) AS BIGINT) AS cents,
         CASE WHEN d.transaction_type IS NULL OR d.transaction_type NOT IN
                   ('Invoice', 'Payment Received', 'Credit Approved', 'Adjustment', 'Refund') THEN 'bad_type'
              WHEN d.amount <= 0 THEN 'bad_amount'
              WHEN d.dealer_id NOT IN (SELECT dealer_id FROM dealers) THEN 'unknown_dealer' END AS pre
  FROM (SELECT DISTINCT * FROM debt_transactions) d),
m AS (SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY created_at, debt_id) AS rn FROM t
      WHERE dealer_id IN (SELECT dealer_id FROM dealers)),
r AS (
  SELECT dealer_id, CAST(0 AS BIGINT) AS rn, CAST(round(debt_amount * 100) AS BIGINT) AS debt,
         CAST(NULL AS BIGINT) AS debt_id, CAST(NULL AS VARCHAR) AS reason
  FROM dealers
  UNION ALL
  SELECT m.dealer_id, m.rn,
         CASE WHEN m.pre IS NOT NULL THEN r.debt
              WHEN m.transaction_type IN ('Invoice', 'Adjustment', 'Refund') THEN r.debt + m.cents
              WHEN m.transaction_type = 'Payment Received' AND m.cents <= r.debt THEN r.debt - m.cents
              ELSE r.debt END,
         m.debt_id,
         coalesce(m.pre, CASE WHEN m.transaction_type = 'Payment Received' AND m.cents > r.debt
                              THEN 'over_payment' END)
  FROM r JOIN m ON m.dealer_id = r.dealer_id AND m.rn = r.rn + 1)
"""

POSTING_DECISIONS_SQL = _DEBT_REPLAY_CTE + """
SELECT t.debt_id, t.dealer_id, coalesce(r.reason, t.pre) IS NULL AS accepted, coalesce(r.reason, t.pre) AS reason,
       CAST(r.debt / 100 AS DECIMAL(28,2)) AS debt_after
FROM t LEFT JOIN r ON r.debt_id = t.debt_id
"""

CLOSING_DEBT_SQL = _DEBT_REPLAY_CTE + """
, last AS (SELECT dealer_id, arg_max(debt, rn) AS debt FROM r GROUP BY dealer_id),
acc AS (SELECT m.dealer_id, count(*) AS n,
               sum(CASE WHEN m.transaction_type = 'Invoice' THEN m.amount ELSE 0 END) AS invoiced
        FROM m JOIN r ON r.debt_id = m.debt_id WHERE r.reason IS NULL GROUP BY m.dealer_id)
SELECT d.dealer_id, CAST(last.debt / 100 AS DECIMAL(28,2)) AS debt_amount,
       CAST(d.total_revenue + coalesce(acc.invoiced, 0) AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN coalesce(acc.n, 0) = 0 THEN d.debt_status
            WHEN last.debt * 10 > round(d.credit_limit * 100) * 9 THEN 'Overdue'
            WHEN last.debt * 10 > round(d.credit_limit * 100) * 6 THEN 'Warning' ELSE 'Stable' END AS debt_status,
       coalesce(acc.n, 0) AS accepted_postings
FROM dealers d JOIN last ON last.dealer_id = d.dealer_id LEFT JOIN acc ON acc.dealer_id = d.dealer_id
"""


# ----------------------------------------------------------------------------- statements

def monthly_statements(dealers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per dealer and month with postings that counted: opening debt, what moved it, closing debt."""
    counted = decided_postings(dealers, ledger).where("accepted").join(
        ledger.select("debt_id", F.date_format("created_at", "yyyy-MM").alias("month")), "debt_id")

    def total(*types: str) -> Column:
        return F.sum(F.when(F.col("transaction_type").isin(*types), F.col("amount")).otherwise(0)).cast(MONEY)

    months = counted.groupBy("dealer_id", "month").agg(
        total("Invoice").alias("invoiced"), total("Payment Received").alias("received"),
        total("Adjustment", "Refund").alias("charged"),
        _money(F.max_by("_debt_after", "fold_position")).alias("closing_debt"), F.count(F.lit(1)).alias("postings"))
    opening = F.col("closing_debt") - F.col("invoiced") - F.col("charged") + F.col("received")
    return months.select("dealer_id", "month", opening.cast(MONEY).alias("opening_debt"), "invoiced", "received",
                         "charged", "closing_debt", "postings")


def dealer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly account statement of every dealer."""
    t = Tables(spark, folder)
    return monthly_statements(t.dealers, t.debt_transactions)


# ----------------------------------------------------------------------------- open items

def open_charges(dealers: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """Charges still unpaid once accepted payments have settled each dealer's oldest ones.

    A payment never exceeds what is open when it arrives, so it is enough to hold a dealer's
    payments in all against the running total of their charges.
    """
    decided = decided_postings(dealers, ledger).where("accepted")
    charges = decided.where(F.col("transaction_type").isin(*DEBT_ADD_TYPES)).join(
        ledger.select("debt_id", "created_at"), "debt_id").select(
        "dealer_id", F.lit("posting").alias("source"), F.col("debt_id").alias("source_id"), "amount", "created_at")
    opening = dealers.where("debt_amount > 0").select(
        "dealer_id", F.lit("opening").alias("source"), F.col("dealer_id").alias("source_id"),
        F.col("debt_amount").alias("amount"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    # Nulls come first, so the opening debt is the oldest charge.
    placed = in_chunks(charges.unionByName(opening), "dealer_id", ["created_at"], "source_id", [
        F.col("dealer_id"), F.col("source"), F.col("source_id"), F.col("amount"), F.col("created_at")])
    summed = running_totals(placed, "dealer_id", {"_charged": F.col("amount")}, inclusive=True)
    paid = decided.where("transaction_type = 'Payment Received'").groupBy("dealer_id").agg(F.sum("amount").alias("_paid"))
    unpaid = F.least(F.col("amount"), F.col("_charged") - F.coalesce("_paid", F.lit(0))).cast("decimal(18,2)")
    return summed.join(paid, "dealer_id", "left").where(unpaid > 0).select(
        "source", "source_id", "dealer_id", F.col("amount").cast("decimal(18,2)").alias("amount"),
        unpaid.alias("open_amount"), F.date_diff(F.to_date(F.lit(as_of)), F.to_date("created_at")).alias("days_open"))


def dealer_open_invoices(spark: SparkSession, folder: str, as_of: str = "2025-12-31") -> DataFrame:
    """Each dealer's unpaid charges, and for how many days they have been open."""
    t = Tables(spark, folder)
    return open_charges(t.dealers, t.debt_transactions, as_of)


OPEN_CHARGES_SQL = _DEBT_REPLAY_CTE + """
, ok AS (SELECT m.* FROM m JOIN r USING (debt_id) WHERE r.reason IS NULL),
c AS (SELECT 'opening' AS source, dealer_id AS source_id, dealer_id, debt_amount AS amount, CAST(NULL AS TIMESTAMP) AS created_at
      FROM dealers WHERE debt_amount > 0
      UNION ALL SELECT 'posting', debt_id, dealer_id, amount, created_at FROM ok
      WHERE transaction_type IN ('Invoice', 'Adjustment', 'Refund')),
s AS (SELECT c.*, sum(amount) OVER (PARTITION BY dealer_id ORDER BY created_at NULLS FIRST, source_id ROWS UNBOUNDED PRECEDING)
             - coalesce((SELECT sum(amount) FROM ok WHERE ok.dealer_id = c.dealer_id
                         AND transaction_type = 'Payment Received'), 0) AS unpaid FROM c)
SELECT source, source_id, dealer_id, amount, least(amount, unpaid) AS open_amount,
       datediff('day', created_at, DATE '2025-12-31') AS days_open
FROM s WHERE unpaid > 0
"""
