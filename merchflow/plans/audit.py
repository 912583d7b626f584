"""Audit trail derived from the ledgers and workflow tables.

Each function maps source rows to ``audit_logs``-shaped rows (user, module, action,
risk level, details, time) with the message formats and risk rules of the source
application.  All are single-pass projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.json import json_object
from merchflow.functions.rules import POLICY
from merchflow.operators.positions import with_pages
from merchflow.plans.orders import delivery_audit, delivery_changes, payment_columns
from merchflow.sources.tables import Tables

AUDIT_COLUMNS = ("user_id", "module", "action", "risk_level", "details", "created_at")


def stock_movement_audit(movements: DataFrame) -> DataFrame:
    ref = F.coalesce(F.col("reference_id"), F.lit("N/A"))
    risk = (F.when(F.col("transaction_type") == "Adjustment", "High")
            .when(F.col("quantity") >= POLICY.large_stock_move, "Medium").otherwise("Normal"))
    return movements.select(
        "stock_tx_id", "user_id", F.lit("Inventory").alias("module"),
        F.concat(F.col("transaction_type"), F.lit(" recorded for product_id="), F.col("product_id")).alias("action"),
        risk.alias("risk_level"),
        F.concat(F.lit("product_id="), F.col("product_id"), F.lit(" | qty="), F.col("quantity"),
                 F.lit(" | warehouse="), F.col("warehouse"), F.lit(" | ref="), ref).alias("details"),
        "created_at")


def audit_stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """One Inventory audit row per distinct stock movement."""
    return stock_movement_audit(Tables(spark, folder).stock_transactions)


def debt_posting_audit(ledger: DataFrame) -> DataFrame:
    tt = F.col("transaction_type")
    risk = (F.when(tt.isin("Adjustment", "Refund"), "High")
            .when(F.col("amount") > F.lit(POLICY.large_debt_amount).cast("decimal(18,2)"), "Medium")
            .otherwise("Normal"))
    return ledger.select(
        "debt_id", "user_id", F.lit("Finance").alias("module"),
        F.concat(F.lit("Dealer debt transaction: "), tt).alias("action"), risk.alias("risk_level"),
        F.concat(F.lit("dealer_id="), F.col("dealer_id"), F.lit(" | type="), tt, F.lit(" | amount="),
                 F.col("amount").cast("decimal(18,2)").cast("string")).alias("details"),
        "created_at")


def audit_debt_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One Finance audit row per distinct dealer debt posting."""
    return debt_posting_audit(Tables(spark, folder).debt_transactions)


def payment_change_audit(orders: DataFrame) -> DataFrame:
    """Finance audit rows for payment-status corrections.

    Re-deriving each order's payment status from its channel, buyer type and confirmation
    gives the status the order should hold; where it differs from the stored one, the
    correction is a payment-status change and is logged (High when it becomes Refunded).
    """
    _method, _allowed, status = payment_columns()
    changed = orders.select("order_id", "user_id", "total_amount", "updated_at", F.col("payment_status").alias("_old"),
                            status.alias("_new")).where(F.col("_old") != F.col("_new"))
    return changed.select(
        "order_id", "user_id", F.lit("Finance").alias("module"),
        F.concat(F.lit("Payment status updated: "), F.col("_old"), F.lit(" → "), F.col("_new")).alias("action"),
        F.when(F.col("_new") == "Refunded", "High").otherwise("Normal").alias("risk_level"),
        F.concat(F.lit("order_id="), F.col("order_id"), F.lit(" | amount="), F.col("total_amount").cast("string"))
        .alias("details"),
        F.col("updated_at").alias("created_at"))


def audit_payment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Finance audit rows for orders whose payment status is corrected to the derived one."""
    return payment_change_audit(Tables(spark, folder).order_headers)


def return_lifecycle(returns: DataFrame) -> DataFrame:
    """Status changes a return went through, read from its stored status and timestamps.

    Every request was created pending; approved, processing and completed requests passed
    through approval; processing and completed ones through processing; completed ones
    were completed at ``completed_at``; rejected ones were rejected from pending.
    """
    s = F.col("status")
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("none").alias("old"), F.lit("pending").alias("new"),
                 F.coalesce("created_at", "requested_at").alias("at")),
        F.struct(F.lit(2).alias("step"), F.when(s.isin("approved", "processing", "completed"), "pending").alias("old"),
                 F.lit("approved").alias("new"), F.coalesce("approved_at", "updated_at").alias("at")),
        F.struct(F.lit(3).alias("step"), F.when(s.isin("processing", "completed"), "approved").alias("old"),
                 F.lit("processing").alias("new"),
                 F.coalesce(F.when(s == "completed", F.col("completed_at")), F.col("updated_at")).alias("at")),
        F.struct(F.lit(4).alias("step"), F.when(s == "completed", "processing").alias("old"),
                 F.lit("completed").alias("new"), F.coalesce("completed_at", "updated_at").alias("at")),
        F.struct(F.lit(5).alias("step"), F.when(s == "rejected", "pending").alias("old"),
                 F.lit("rejected").alias("new"), F.col("updated_at").alias("at")),
    )
    return returns.select("return_id", "order_id", "return_type", "reason", "refund_amount",
                          F.inline(steps)).where(F.col("old").isNotNull())


_APP_ACTIONS = {"pending": "Return request created: ", "approved": "Return approved: ",
                "processing": "Return processing: ", "completed": "Return completed: ",
                "rejected": "Return rejected: "}


def return_event_audit(returns: DataFrame) -> DataFrame:
    """Two rows per return event: the database trigger's (no user) and the application's.

    The request table records no acting staff member, so the application's row carries a
    null user as well.
    """
    ev = return_lifecycle(returns)
    created = F.col("step") == 1
    trigger_action = F.when(created, F.concat(F.lit("Return request created: "), F.col("return_id"))).otherwise(
        F.concat(F.lit("Return status changed: "), F.col("old"), F.lit(" → "), F.col("new")))
    trigger_details = F.when(created, json_object(("order_id", F.col("order_id")),
                                                  ("return_type", F.col("return_type")),
                                                  ("reason", F.col("reason")))).otherwise(
        json_object(("return_id", F.col("return_id")), ("order_id", F.col("order_id")),
                    ("refund_amount", F.col("refund_amount"))))
    app_action = F.concat(F.create_map(*[F.lit(x) for kv in _APP_ACTIONS.items() for x in kv])[F.col("new")],
                          F.col("return_id"))
    app_details = F.concat(F.lit('{"return_id": '), F.col("return_id"), F.lit(', "changes": [{"field": "status", '
                                                                              '"from": "'),
                           F.col("old"), F.lit('", "to": "'), F.col("new"), F.lit('"}]}'))
    trig = ev.select("return_id", F.lit("trigger").alias("source"), F.lit(None).cast("long").alias("user_id"),
                     F.lit("Returns").alias("module"), trigger_action.alias("action"),
                     F.lit("Normal").alias("risk_level"), trigger_details.alias("details"),
                     F.col("at").alias("created_at"), "step")
    app = ev.select("return_id", F.lit("application").alias("source"), F.lit(None).cast("long").alias("user_id"),
                    F.lit("Returns").alias("module"), app_action.alias("action"),
                    F.when(F.col("new") == "completed", "High").otherwise("Normal").alias("risk_level"),
                    app_details.alias("details"), F.col("at").alias("created_at"), "step")
    return trig.unionByName(app)


def audit_return_events(spark: SparkSession, folder: str) -> DataFrame:
    """Two audit rows per return creation or status change, completion High."""
    return return_event_audit(Tables(spark, folder).return_requests)


def audit_trail(t: Tables) -> DataFrame:
    """The derived audit log: delivery, payment, stock, debt and return events in one table."""
    cols = list(AUDIT_COLUMNS)
    parts = [
        delivery_audit(delivery_changes(t.order_headers, t.status_events)).select(*cols),
        payment_change_audit(t.order_headers).select(*cols),
        stock_movement_audit(t.stock_transactions).select(*cols),
        debt_posting_audit(t.debt_transactions).select(*cols),
        return_event_audit(t.return_requests).select(*cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_listing(trail: DataFrame, module=None, risk_level=None, user_id=None, date_from=None, date_to=None,
                  limit: int = 20) -> DataFrame:
    """Audit rows filtered by module, risk level, user and date range, newest first, paged.

    Rows have no stored id, so the listing orders by time and then by the row's content,
    which makes the order total and repeatable.
    """
    import datetime as dt

    a = trail
    for c, v in (("module", module), ("risk_level", risk_level), ("user_id", user_id)):
        if v is not None and v != "":
            a = a.where(F.col(c) == F.lit(v))
    if date_from is not None:
        a = a.where(F.col("created_at") >= F.lit(dt.datetime.combine(
            dt.date.fromisoformat(str(date_from)), dt.time())).cast("timestamp_ntz"))
    if date_to is not None:
        a = a.where(F.col("created_at") < F.lit(dt.datetime.combine(
            dt.date.fromisoformat(str(date_to)) + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    keyed = a.withColumn("log_key", F.xxhash64("module", "action", "details", "created_at", "user_id"))
    return with_pages(keyed, [F.col("created_at").desc_nulls_last(), F.col("module"), F.col("action"),
                              F.col("details"), F.col("log_key")], limit)


def audit_log_list(spark: SparkSession, folder: str, module=None, risk_level=None, user_id=None, date_from=None,
                   date_to=None, limit: int = 20) -> DataFrame:
    """Derived audit rows filtered by module, risk, user and dates, newest first, paged."""
    return audit_listing(audit_trail(Tables(spark, folder)), module, risk_level, user_id, date_from, date_to, limit)


# ----------------------------------------------------------------------------- reference SQL

STOCK_MOVEMENT_AUDIT_SQL = """
SELECT stock_tx_id, user_id, 'Inventory' AS module,
       transaction_type || ' recorded for product_id=' || product_id AS action,
       CASE WHEN transaction_type = 'Adjustment' THEN 'High' WHEN quantity >= 500 THEN 'Medium' ELSE 'Normal' END
         AS risk_level,
       'product_id=' || product_id || ' | qty=' || quantity || ' | warehouse=' || warehouse || ' | ref=' ||
         coalesce(reference_id, 'N/A') AS details,
       created_at
FROM (SELECT DISTINCT * FROM stock_transactions)
"""

DEBT_POSTING_AUDIT_SQL = """
SELECT debt_id, user_id, 'Finance' AS module, 'Dealer debt transaction: ' || transaction_type AS action,
       CASE WHEN transaction_type IN ('Adjustment', 'Refund') THEN 'High' WHEN amount > 100000000 THEN 'Medium'
            ELSE 'Normal' END AS risk_level,
       'dealer_id=' || dealer_id || ' | type=' || transaction_type || ' | amount=' || CAST(amount AS VARCHAR) AS details,
       created_at
FROM (SELECT DISTINCT * FROM debt_transactions)
"""


# ----------------------------------------------------------------------------- staff and sessions

def session_audit(events: DataFrame, users: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Security rows for session events (user_id, event 'login'/'logout', at, email?) and the
    last login time per staff member.  Returns (audit rows, last logins)."""
    ev = events.where(F.col("event").isin("login", "logout"))
    if users is not None:
        ev = ev.join(users.select("user_id", F.col("email").alias("_email")), "user_id", "left")
        email = F.coalesce(F.col("email"), F.col("_email")) if "email" in events.columns else F.col("_email")
    else:
        email = F.col("email") if "email" in events.columns else F.lit(None).cast("string")
    rows = ev.select("user_id", F.lit("Security").alias("module"),
                     F.when(F.col("event") == "login", "User login").otherwise("User logout").alias("action"),
                     F.lit("Normal").alias("risk_level"), F.concat(F.lit("email="), email).alias("details"),
                     F.col("at").alias("created_at"))
    last = ev.where(F.col("event") == "login").groupBy("user_id").agg(F.max("at").alias("last_login_at"))
    return rows, last


def user_change_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users audit rows from two snapshots of the staff register (user_id, email, role, status):
    creation; a role change (High, and it hides a simultaneous status change); a status
    change (Medium when the member became inactive); deletion (Security, Critical, with no
    acting user since the member no longer exists)."""
    b = before.select("user_id", *[F.col(c).alias(f"_b_{c}") for c in ("email", "role", "status")],
                      F.lit(True).alias("_in_b"))
    a = after.select("user_id", *[F.col(c).alias(f"_a_{c}") for c in ("email", "role", "status")],
                     F.lit(True).alias("_in_a"))
    j = b.join(a, "user_id", "full_outer")
    created = F.col("_in_b").isNull()
    deleted = F.col("_in_a").isNull()
    role_changed = ~created & ~deleted & ~F.col("_b_role").eqNullSafe(F.col("_a_role"))
    status_changed = ~created & ~deleted & ~F.col("_b_status").eqNullSafe(F.col("_a_status"))
    action = (F.when(created, F.lit("User account created"))
              .when(deleted, F.lit("User account permanently deleted"))
              .when(role_changed, F.concat(F.lit("User role changed: "), F.col("_b_role"), F.lit(" → "),
                                           F.col("_a_role")))
              .when(status_changed, F.concat(F.lit("User status changed: "), F.col("_b_status"), F.lit(" → "),
                                             F.col("_a_status"))))
    risk = (F.when(created, "Normal").when(deleted, "Critical").when(role_changed, "High")
            .when(F.col("_a_status") == "inactive", "Medium").otherwise("Normal"))
    details = (F.when(created, F.concat(F.lit("email="), F.col("_a_email"), F.lit(" | role="), F.col("_a_role")))
               .when(deleted, F.concat(F.lit("email="), F.col("_b_email"), F.lit(" | role="), F.col("_b_role")))
               .otherwise(F.concat(F.lit("user_id="), F.col("user_id"), F.lit(" | email="), F.col("_a_email"))))
    return j.where(action.isNotNull()).select(
        F.when(deleted, F.lit(None).cast("long")).otherwise(F.col("user_id")).alias("user_id"),
        F.col("user_id").alias("subject_user_id"),
        F.when(deleted, "Security").otherwise("Users").alias("module"), action.alias("action"),
        risk.alias("risk_level"), details.alias("details"))

PAYMENT_CHANGE_AUDIT_SQL = """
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
SELECT order_id, user_id, 'Finance' AS module, 'Payment status updated: ' || payment_status || ' → ' || derived AS action,
       CASE WHEN derived = 'Refunded' THEN 'High' ELSE 'Normal' END AS risk_level,
       'order_id=' || order_id || ' | amount=' || CAST(total_amount AS VARCHAR) AS details, updated_at AS created_at
FROM s WHERE payment_status <> derived
"""

RETURN_EVENT_AUDIT_SQL = """
WITH ev AS (
  SELECT return_id, order_id, return_type, reason, refund_amount, 1 AS step, 'none' AS old, 'pending' AS new,
         coalesce(created_at, requested_at) AS ts
  FROM return_requests
  UNION ALL
  SELECT return_id, order_id, return_type, reason, refund_amount, 2, 'pending', 'approved',
         coalesce(approved_at, updated_at)
  FROM return_requests WHERE status IN ('approved', 'processing', 'completed')
  UNION ALL
  SELECT return_id, order_id, return_type, reason, refund_amount, 3, 'approved', 'processing',
         coalesce(CASE WHEN status = 'completed' THEN completed_at END, updated_at)
  FROM return_requests WHERE status IN ('processing', 'completed')
  UNION ALL
  SELECT return_id, order_id, return_type, reason, refund_amount, 4, 'processing', 'completed',
         coalesce(completed_at, updated_at)
  FROM return_requests WHERE status = 'completed'
  UNION ALL
  SELECT return_id, order_id, return_type, reason, refund_amount, 5, 'pending', 'rejected', updated_at
  FROM return_requests WHERE status = 'rejected')
SELECT return_id, 'trigger' AS source, CAST(NULL AS BIGINT) AS user_id, 'Returns' AS module,
       CASE WHEN step = 1 THEN 'Return request created: ' || return_id
            ELSE 'Return status changed: ' || old || ' → ' || new END AS action,
       'Normal' AS risk_level,
       CASE WHEN step = 1 THEN '{"order_id": ' || order_id || ', "return_type": ' || coalesce(to_json(return_type)::VARCHAR, 'null')
                               || ', "reason": ' || coalesce(to_json(reason)::VARCHAR, 'null') || '}'
            ELSE '{"return_id": ' || return_id || ', "order_id": ' || order_id || ', "refund_amount": '
                 || coalesce(CAST(refund_amount AS VARCHAR), 'null') || '}' END AS details,
       ts AS created_at, step
FROM ev
UNION ALL
SELECT return_id, 'application', NULL, 'Returns',
       CASE new WHEN 'pending' THEN 'Return request created: ' WHEN 'approved' THEN 'Return approved: '
                WHEN 'processing' THEN 'Return processing: ' WHEN 'completed' THEN 'Return completed: '
                WHEN 'rejected' THEN 'Return rejected: ' END || return_id,
       CASE WHEN new = 'completed' THEN 'High' ELSE 'Normal' END,
       '{"return_id": ' || return_id || ', "changes": [{"field": "status", "from": "' || old || '", "to": "' || new
         || '"}]}',
       ts, step
FROM ev
"""
