"""Returns workflow: validating requests, approving refunds, advancing status, restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.rules import RETURN_WINDOW_DAYS
from merchflow.plans.orders import js_trim
from merchflow.sources.tables import Tables

RETURN_CHANNELS = ("in_store", "online", "dealer", "marketplace")
DAY_MICROS = 86_400_000_000


def whole_days(start: str, end: str) -> F.Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return F.floor(micros / F.lit(DAY_MICROS)).cast("long")


def request_checks(returns: DataFrame, orders: DataFrame, windows: dict | None = None) -> DataFrame:
    windows = windows or RETURN_WINDOW_DAYS
    o = orders.select("order_id", "delivery_status", "ordered_at", F.lit(True).alias("_known"))
    r = returns.join(o, "order_id", "left").withColumn("days_since_order", whole_days("ordered_at", "requested_at"))
    ch = F.col("sales_channel")
    reason_text = js_trim(F.col("reason"))
    window = F.create_map(*[F.lit(x) for kv in windows.items() for x in kv])[ch]
    code = (
        F.when(~F.coalesce(ch.isin(*RETURN_CHANNELS), F.lit(False)), "bad_channel")
        .when(~F.coalesce(F.col("return_type").isin("partial", "full"), F.lit(False)), "bad_type")
        .when(F.coalesce(F.length(reason_text), F.lit(0)).between(1, 500) == F.lit(False), "bad_reason")
        .when(F.col("_known").isNull(), "unknown_order")
        .when(F.col("delivery_status") != "Delivered", "not_delivered")
        .when(ch == "marketplace", "marketplace")
        .when(F.col("days_since_order") > window, "window")
    )
    return r.select("return_id", code.isNull().alias("accepted"), code.alias("reason_code"), "days_since_order")


def request_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Validate return requests: type, reason, order state, channel and return window."""
    t = Tables(spark, folder)
    return request_checks(t.return_requests, t.order_headers)


def refund_approvals(returns: DataFrame, orders: DataFrame) -> DataFrame:
    proposals = returns.where(F.col("refund_amount").isNotNull())
    o = orders.select("order_id", "total_amount")
    ok = F.coalesce((F.col("refund_amount") >= 0) & (F.col("refund_amount") <= F.col("total_amount")), F.lit(False))
    return proposals.join(o, "order_id", "left").select(
        "return_id", "order_id", "refund_amount", ok.alias("approved"),
        F.when(ok, F.col("approved_at")).alias("approved_at"))


def approve_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Approve each proposed refund that lies between 0 and its order's total."""
    t = Tables(spark, folder)
    return refund_approvals(t.return_requests, t.order_headers)


# Allowed steps of a return: action -> (from status, to status).
RETURN_STEPS = {"approve": ("pending", "approved"), "process": ("approved", "processing"),
                "complete": ("processing", "completed"), "reject": ("pending", "rejected")}


def advance(returns: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply return actions in order per return, starting from each request's status.

    ``events`` has (return_id, seq, action, refund_amount?, reason?).  An action applies
    when the return is in its 'from' status; approval also needs 0 <= refund <= the
    order total and rejection a non-blank reason.  The few actions of one return are
    folded inside its row (sorted array, ``aggregate``), so no task ever holds more than
    one return's steps.
    """
    totals = orders.select("order_id", F.col("total_amount").alias("_total"))
    ev = events.join(returns.select("return_id", "order_id"), "return_id").join(totals, "order_id", "left")
    step = F.struct(F.col("seq"), F.col("action"), F.col("refund_amount"), F.col("reason"), F.col("_total"))
    per = ev.groupBy("return_id").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
    start = returns.select("return_id", F.col("status").alias("_start"))
    rows = start.join(per, "return_id")

    def fold(acc, s):
        cur = acc["status"]
        frm = F.create_map(*[F.lit(x) for k, (a, _b) in RETURN_STEPS.items() for x in (k, a)])[s["action"]]
        to = F.create_map(*[F.lit(x) for k, (_a, b) in RETURN_STEPS.items() for x in (k, b)])[s["action"]]
        refund_ok = F.coalesce((s["refund_amount"] >= 0) & (s["refund_amount"] <= s["_total"]), F.lit(False))
        reason_ok = F.coalesce(F.length(js_trim(s["reason"])) > 0, F.lit(False))
        why = (F.when(frm.isNull(), "unknown_action").when(cur != frm, "wrong_status")
               .when((s["action"] == "approve") & ~refund_ok, "bad_refund")
               .when((s["action"] == "reject") & ~reason_ok, "no_reason"))
        new = F.when(why.isNull(), to).otherwise(cur)
        entry = F.struct(s["seq"].alias("seq"), s["action"].alias("action"), cur.alias("from_status"),
                         new.alias("to_status"), why.isNull().alias("accepted"), why.alias("reason"))
        return F.struct(new.alias("status"), F.concat(acc["log"], F.array(entry)).alias("log"))

    log_type = "array<struct<seq:long,action:string,from_status:string,to_status:string,accepted:boolean," \
               "reason:string>>"
    init = F.struct(F.col("_start").alias("status"), F.array().cast(log_type).alias("log"))
    done = rows.select("return_id", F.aggregate("_steps", init, fold).alias("_r"))
    return done.select("return_id", F.inline("_r.log"))


def lifecycle_actions(returns: DataFrame) -> DataFrame:
    """The actions each stored request went through after creation, as a replayable table."""
    s = F.col("status")
    acts = F.array(
        F.struct(F.lit(1).alias("n"), F.when(s.isin("approved", "processing", "completed"), "approve").alias("action")),
        F.struct(F.lit(2).alias("n"), F.when(s.isin("processing", "completed"), "process").alias("action")),
        F.struct(F.lit(3).alias("n"), F.when(s == "completed", "complete").alias("action")),
        F.struct(F.lit(4).alias("n"), F.when(s == "rejected", "reject").alias("action")),
    )
    return returns.select("return_id", "refund_amount", F.coalesce("note", "reason").alias("reason"),
                          F.inline(acts)).where(F.col("action").isNotNull()).select(
        "return_id", (F.col("return_id") * 10 + F.col("n")).alias("seq"), "action", "refund_amount", "reason")


def advance_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each request's recorded steps from pending through the return state machine."""
    t = Tables(spark, folder)
    pending = t.return_requests.withColumn("status", F.lit("pending"))
    return advance(pending, lifecycle_actions(t.return_requests), t.order_headers)


# ----------------------------------------------------------------------------- reference SQL

REQUEST_CHECKS_SQL = """
WITH x AS (
  SELECT r.*, o.order_id AS known, o.delivery_status AS st,
         CAST(floor(date_diff('microsecond', o.ordered_at, r.requested_at) / 86400000000) AS BIGINT) AS days,
         length(regexp_replace(r.reason, '^\\s+|\\s+$', '', 'g')) AS rl
  FROM return_requests r LEFT JOIN order_headers o ON o.order_id = r.order_id),
y AS (
  SELECT return_id, days,
         CASE WHEN sales_channel IS NULL OR sales_channel NOT IN ('in_store', 'online', 'dealer', 'marketplace')
                THEN 'bad_channel'
              WHEN return_type IS NULL OR return_type NOT IN ('partial', 'full') THEN 'bad_type'
              WHEN coalesce(rl, 0) NOT BETWEEN 1 AND 500 THEN 'bad_reason'
              WHEN known IS NULL THEN 'unknown_order'
              WHEN st <> 'Delivered' THEN 'not_delivered'
              WHEN sales_channel = 'marketplace' THEN 'marketplace'
              WHEN days > CASE sales_channel WHEN 'in_store' THEN 7 WHEN 'online' THEN 14 WHEN 'dealer' THEN 30 END
                THEN 'window' END AS code
  FROM x)
SELECT return_id, code IS NULL AS accepted, code AS reason_code, days AS days_since_order FROM y
"""

REFUND_APPROVALS_SQL = """
SELECT r.return_id, r.order_id, r.refund_amount,
       coalesce(r.refund_amount >= 0 AND r.refund_amount <= o.total_amount, false) AS approved,
       CASE WHEN coalesce(r.refund_amount >= 0 AND r.refund_amount <= o.total_amount, false) THEN r.approved_at END
         AS approved_at
FROM return_requests r LEFT JOIN order_headers o ON o.order_id = r.order_id
WHERE r.refund_amount IS NOT NULL
"""

RETURN_PROGRESS_SQL = """
WITH r AS (
  SELECT q.return_id, q.status,
         coalesce(q.refund_amount >= 0 AND q.refund_amount <= o.total_amount, false) AS refund_ok,
         coalesce(length(regexp_replace(coalesce(q.note, q.reason), '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '',
                                        'g')) > 0, false) AS reason_ok
  FROM return_requests q LEFT JOIN order_headers o ON o.order_id = q.order_id),
steps AS (
  SELECT return_id, return_id * 10 + 1 AS seq, 'approve' AS action, 'pending' AS from_status,
         CASE WHEN refund_ok THEN 'approved' ELSE 'pending' END AS to_status, refund_ok AS accepted,
         CASE WHEN NOT refund_ok THEN 'bad_refund' END AS reason
  FROM r WHERE status IN ('approved', 'processing', 'completed')
  UNION ALL
  SELECT return_id, return_id * 10 + 2, 'process', CASE WHEN refund_ok THEN 'approved' ELSE 'pending' END,
         CASE WHEN refund_ok THEN 'processing' ELSE 'pending' END, refund_ok,
         CASE WHEN NOT refund_ok THEN 'wrong_status' END
  FROM r WHERE status IN ('processing', 'completed')
  UNION ALL
  SELECT return_id, return_id * 10 + 3, 'complete', CASE WHEN refund_ok THEN 'processing' ELSE 'pending' END,
         CASE WHEN refund_ok THEN 'completed' ELSE 'pending' END, refund_ok,
         CASE WHEN NOT refund_ok THEN 'wrong_status' END
  FROM r WHERE status = 'completed'
  UNION ALL
  SELECT return_id, return_id * 10 + 4, 'reject', 'pending', CASE WHEN reason_ok THEN 'rejected' ELSE 'pending' END,
         reason_ok, CASE WHEN NOT reason_ok THEN 'no_reason' END
  FROM r WHERE status = 'rejected')
SELECT * FROM steps
"""
