"""Loyalty points: balances and segments, guarded redemptions, accruals and backfill.

Earn rows always apply; a redemption applies only when the running balance covers it, so
balances come from the guarded fold.  After each earn the balance decides the segment:
at least 10,000 points is VIP, at least 3,000 Loyal, otherwise the segment is kept (so the
thresholds also move Whale or Wholesale customers).  Redemptions never change a segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.rules import POLICY, earn_points
from merchflow.operators.ordered_fold import KIND_ADD, KIND_SKIP, KIND_TAKE, guarded_balances
from merchflow.plans.orders import delivery_changes, point_accruals
from merchflow.sources.sinks import append_run, default_target
from merchflow.sources.tables import Tables


def _valid(ledger: DataFrame) -> DataFrame:
    a, p = F.col("action_type"), F.col("points_amount")
    return ledger.where(((a == "earn") & (p > 0)) | ((a == "redeem") & (p < 0)))


def _fold_points(moves: DataFrame, customers: DataFrame, order: list[str], id_col: str) -> DataFrame:
    """Fold earn/redeem rows of known customers; returns the rows with their outcome."""
    opening = customers.select("customer_id", F.col("loyalty_points_balance").alias("opening"))
    kind = F.when(F.col("action_type") == "earn", KIND_ADD).when(F.col("action_type") == "redeem", KIND_TAKE) \
        .otherwise(KIND_SKIP)
    folded = guarded_balances(moves, opening, "customer_id", order, id_col, kind, F.abs(F.col("points_amount")))
    return moves.join(folded.drop("customer_id"), id_col)


def _segment_after(balance) -> F.Column:
    return F.when(balance >= POLICY.vip_points, "VIP").when(balance >= POLICY.loyal_points, "Loyal")


def closing_points(customers: DataFrame, folded: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Per customer: closing balance and segment from folded rows, plus ``extra`` aggregates."""
    extra = extra or {}
    earn = F.col("action_type") == "earn"
    redeem = F.col("action_type") == "redeem"
    seg = F.when(earn, _segment_after(F.col("balance_after")))
    per = folded.groupBy("customer_id").agg(
        F.max_by("balance_after", "fold_position").alias("_closing"),
        F.max_by(seg, F.when(seg.isNotNull(), F.col("fold_position"))).alias("_segment"),
        F.sum(F.when(earn, F.col("points_amount")).otherwise(0)).cast("long").alias("earned"),
        F.sum(F.when(redeem & F.col("applied"), -F.col("points_amount")).otherwise(0)).cast("long").alias("redeemed"),
        F.count_if(redeem & ~F.col("applied")).alias("refused_redemptions"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    c = customers.select("customer_id", "loyalty_points_balance", "segment")
    return c.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce("_closing", "loyalty_points_balance").cast("long").alias("closing_balance"),
        F.coalesce("_segment", "segment").alias("segment"),
        F.coalesce("earned", F.lit(0)).cast("long").alias("earned"),
        F.coalesce("redeemed", F.lit(0)).cast("long").alias("redeemed"),
        F.coalesce("refused_redemptions", F.lit(0)).cast("long").alias("refused_redemptions"),
        *extra.keys(),
    )


def points_balances(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    folded = _fold_points(_valid(ledger), customers, ["created_at"], "transaction_id")
    return closing_points(customers, folded)


def loyalty_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing points balance and segment per customer, redemptions guarded."""
    t = Tables(spark, folder)
    return points_balances(t.customers, t.loyalty_transactions)


def redemptions(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    folded = _fold_points(_valid(ledger), customers, ["created_at"], "transaction_id")
    return folded.where(F.col("action_type") == "redeem").select(
        "transaction_id", "customer_id", (-F.col("points_amount")).alias("points"),
        F.col("applied").alias("accepted"), F.col("balance_after"))


def redeem_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each redemption decided in order against the customer's running balance."""
    t = Tables(spark, folder)
    return redemptions(t.customers, t.loyalty_transactions)


def missing_earns(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Earn rows for Delivered orders that no earn row credits yet (balances untouched)."""
    credited = ledger.where(F.col("action_type") == "earn").select("order_id").where(F.col("order_id").isNotNull())
    return (
        orders.where(F.col("delivery_status") == "Delivered")
        .join(credited, "order_id", "left_anti")
        .select("order_id", "customer_id", F.lit("earn").alias("action_type"),
                earn_points(F.col("total_amount"), F.col("loyalty_discount")).alias("points_amount"),
                F.concat(F.lit("Points earned from order "), F.col("order_number")).alias("description"),
                F.col("ordered_at").alias("created_at"))
    )


def backfill_loyalty(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Missing earn rows for already Delivered orders.

    Writes the loyalty ledger with these rows appended, under ids after its own; a backfill
    of the written ledger finds nothing more.
    """
    t = Tables(spark, folder)
    out = f"{target or default_target(spark, 'backfill-loyalty')}/loyalty_transactions"
    ledger = t.loyalty_transactions
    rows = missing_earns(t.order_headers, ledger)
    last = ledger.agg(F.max("transaction_id")).first()[0] or 0
    append_run(ledger, out, "ledger")
    append_run(rows.withColumn("transaction_id", F.col("order_id") + last).select(ledger.columns), out, "backfill")
    written = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ledger.schema)
    return (spark.read.schema(f"{written}, run string").parquet(out).where("run = 'backfill'").select(rows.columns))


def balances_after_deliveries(customers: DataFrame, orders: DataFrame, events: DataFrame,
                              ledger: DataFrame) -> DataFrame:
    """Delivery requests, then accruals for new deliveries, folded with the points ledger.

    Ledger rows come before accruals at the same time; ids of the two sources are kept
    apart by interleaving (2*id for the ledger, 2*seq+1 for accruals).
    """
    accruals = point_accruals(orders, delivery_changes(orders, events)).select(
        "customer_id", F.lit("earn").alias("action_type"), "points_amount", "created_at",
        F.lit(1).alias("_src"), (F.col("seq") * 2 + 1).alias("_uid"), F.col("points_amount").alias("_accrued"))
    rows = _valid(ledger).select("customer_id", "action_type", "points_amount", "created_at",
                                 F.lit(0).alias("_src"), (F.col("transaction_id") * 2).alias("_uid"),
                                 F.lit(0).alias("_accrued"))
    folded = _fold_points(rows.unionByName(accruals), customers, ["created_at", "_src"], "_uid")
    return closing_points(customers, folded, {"accrued": F.sum("_accrued").cast("long")}).select(
        "customer_id", "closing_balance", "segment", F.coalesce("accrued", F.lit(0)).cast("long").alias("accrued"))


def loyalty_after_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Closing points per customer after applying delivery requests and accruing their points."""
    t = Tables(spark, folder)
    return balances_after_deliveries(t.customers, t.order_headers, t.status_events, t.loyalty_transactions)


# ----------------------------------------------------------------------------- reference SQL

MISSING_EARNS_SQL = """
SELECT o.order_id, o.customer_id, 'earn' AS action_type,
       CAST(greatest(1, floor((o.total_amount - o.loyalty_discount) * 0.0001)) AS INTEGER) AS points_amount,
       'Points earned from order ' || o.order_number AS description, o.ordered_at AS created_at
FROM order_headers o
WHERE o.delivery_status = 'Delivered'
  AND o.order_id NOT IN (SELECT order_id FROM loyalty_transactions WHERE action_type = 'earn' AND order_id IS NOT NULL)
"""

# Replay of the points ledger per customer, one recursion step per ledger row.
_POINTS_REPLAY_CTE = """
WITH RECURSIVE c AS (SELECT DISTINCT customer_id, loyalty_points_balance, segment FROM customers),
m AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.customer_id ORDER BY l.created_at, l.transaction_id) AS rn
  FROM (SELECT DISTINCT * FROM loyalty_transactions) l
  WHERE l.customer_id IN (SELECT customer_id FROM c)
    AND ((l.action_type = 'earn' AND l.points_amount > 0) OR (l.action_type = 'redeem' AND l.points_amount < 0))),
r AS (
  SELECT customer_id, CAST(0 AS BIGINT) AS rn, CAST(loyalty_points_balance AS BIGINT) AS bal, segment AS seg,
         CAST(NULL AS BIGINT) AS transaction_id, CAST(NULL AS BOOLEAN) AS ok
  FROM c
  UNION ALL
  SELECT m.customer_id, m.rn,
         CASE WHEN m.action_type = 'earn' THEN r.bal + m.points_amount
              WHEN -m.points_amount <= r.bal THEN r.bal + m.points_amount ELSE r.bal END,
         CASE WHEN m.action_type = 'earn' AND r.bal + m.points_amount >= 10000 THEN 'VIP'
              WHEN m.action_type = 'earn' AND r.bal + m.points_amount >= 3000 THEN 'Loyal' ELSE r.seg END,
         m.transaction_id,
         m.action_type = 'earn' OR -m.points_amount <= r.bal
  FROM r JOIN m ON m.customer_id = r.customer_id AND m.rn = r.rn + 1)
"""

REDEMPTIONS_SQL = _POINTS_REPLAY_CTE + """
SELECT m.transaction_id, m.customer_id, -m.points_amount AS points, r.ok AS accepted, r.bal AS balance_after
FROM m JOIN r ON r.transaction_id = m.transaction_id WHERE m.action_type = 'redeem'
"""

POINTS_BALANCES_SQL = _POINTS_REPLAY_CTE + """
, last AS (SELECT customer_id, arg_max(bal, rn) AS bal, arg_max(seg, rn) AS seg FROM r GROUP BY customer_id),
sums AS (SELECT m.customer_id,
                sum(CASE WHEN m.action_type = 'earn' THEN m.points_amount ELSE 0 END) AS earned,
                sum(CASE WHEN m.action_type = 'redeem' AND r.ok THEN -m.points_amount ELSE 0 END) AS redeemed,
                count(*) FILTER (WHERE m.action_type = 'redeem' AND NOT r.ok) AS refused
         FROM m JOIN r ON r.transaction_id = m.transaction_id GROUP BY m.customer_id)
SELECT last.customer_id, last.bal AS closing_balance, last.seg AS segment,
       CAST(coalesce(sums.earned, 0) AS BIGINT) AS earned, CAST(coalesce(sums.redeemed, 0) AS BIGINT) AS redeemed,
       coalesce(sums.refused, 0) AS refused_redemptions
FROM last LEFT JOIN sums ON sums.customer_id = last.customer_id
"""

BALANCES_AFTER_DELIVERIES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM status_events),
dm AS (SELECT e.*, row_number() OVER (PARTITION BY e.order_id ORDER BY e.seq) AS rn, o.sales_channel = 'in_store' AS st
       FROM e JOIN order_headers o ON o.order_id = e.order_id),
dr AS (
  SELECT order_id, CAST(0 AS BIGINT) AS rn, delivery_status AS state, CAST(NULL AS BIGINT) AS seq,
         CAST(NULL AS BOOLEAN) AS ok
  FROM order_headers
  UNION ALL
  SELECT dm.order_id, dm.rn, CASE WHEN x.ok THEN dm.delivery_status ELSE dr.state END, dm.seq, x.ok
  FROM dr JOIN dm ON dm.order_id = dr.order_id AND dm.rn = dr.rn + 1,
       LATERAL (SELECT coalesce(
         (dr.state IN ('Pending', 'Confirmed') AND dm.delivery_status IN ('Processing', 'Cancelled'))
      OR (dr.state = 'Processing' AND dm.delivery_status = 'Cancelled')
      OR (dr.state = 'Processing' AND dm.delivery_status = 'Delivered' AND dm.st)
      OR (dr.state = 'Processing' AND dm.delivery_status = 'Shipping' AND NOT dm.st)
      OR (dr.state = 'Shipping' AND dm.delivery_status = 'Delivered'), false) AS ok) x),
c AS (SELECT DISTINCT customer_id, loyalty_points_balance, segment FROM customers),
acc AS (
  SELECT o.customer_id, 'earn' AS action_type,
         CAST(greatest(1, floor((o.total_amount - o.loyalty_discount) * 0.0001)) AS BIGINT) AS points_amount,
         e.event_at AS created_at, 1 AS src, dr.seq * 2 + 1 AS uid
  FROM dr JOIN e ON e.seq = dr.seq JOIN order_headers o ON o.order_id = dr.order_id
  WHERE dr.ok AND dr.state = 'Delivered'),
led AS (
  SELECT customer_id, action_type, CAST(points_amount AS BIGINT) AS points_amount, created_at, 0 AS src,
         transaction_id * 2 AS uid
  FROM (SELECT DISTINCT * FROM loyalty_transactions)
  WHERE (action_type = 'earn' AND points_amount > 0) OR (action_type = 'redeem' AND points_amount < 0)),
m AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.customer_id ORDER BY a.created_at, a.src, a.uid) AS rn
  FROM (SELECT * FROM led UNION ALL SELECT * FROM acc) a WHERE a.customer_id IN (SELECT customer_id FROM c)),
r AS (
  SELECT customer_id, CAST(0 AS BIGINT) AS rn, CAST(loyalty_points_balance AS BIGINT) AS bal, segment AS seg FROM c
  UNION ALL
  SELECT m.customer_id, m.rn,
         CASE WHEN m.action_type = 'earn' THEN r.bal + m.points_amount
              WHEN -m.points_amount <= r.bal THEN r.bal + m.points_amount ELSE r.bal END,
         CASE WHEN m.action_type = 'earn' AND r.bal + m.points_amount >= 10000 THEN 'VIP'
              WHEN m.action_type = 'earn' AND r.bal + m.points_amount >= 3000 THEN 'Loyal' ELSE r.seg END
  FROM r JOIN m ON m.customer_id = r.customer_id AND m.rn = r.rn + 1),
last AS (SELECT customer_id, arg_max(bal, rn) AS bal, arg_max(seg, rn) AS seg FROM r GROUP BY customer_id),
accrued AS (SELECT customer_id, sum(points_amount) AS pts FROM acc GROUP BY customer_id)
SELECT last.customer_id, last.bal AS closing_balance, last.seg AS segment,
       CAST(coalesce(accrued.pts, 0) AS BIGINT) AS accrued
FROM last LEFT JOIN accrued ON accrued.customer_id = last.customer_id
"""
