"""Editing orders after placement: what may change in which status, and the audit trail of edits.

Edits are a table (seq, order_id, role, set_fields, and the new values), which
``supplied_fields`` makes from stored requests.  What an edit may
change depends on the order's delivery status:

* Pending, Confirmed, Processing: customer, shipping address, city, payment method (the
  payment status is derived again), note, and the lines (see ``order_requests``);
* Shipping: tracking code, carrier and note;
* Delivered: the note only;
* Cancelled and any other status: nothing.

Orders older than 30 whole days can only be edited by an admin or a manager.  A
confirmation flag counts only together with a payment method.  An edit that sets no
column its order allows is rejected.  Per order and column the last accepted edit wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchflow.functions.json import json_value
from merchflow.functions.rules import DEFAULT_AS_OF, POLICY, as_timestamp
from merchflow.plans.orders import payment_columns

PRE_SHIPPING = ("Pending", "Confirmed", "Processing")
EDITABLE = {
    "pre_shipping": ("customer_id", "shipping_address", "city", "payment_method", "note", "items"),
    "shipping": ("tracking_code", "shipping_carrier", "note"),
    "delivered": ("note",),
}
EDIT_COLUMNS = ("customer_id", "shipping_address", "city", "payment_method", "payment_confirmed", "note",
                "tracking_code", "shipping_carrier")
PRIVILEGED_ROLES = ("admin", "manager")


def _mode(status: Column) -> Column:
    return (F.when(status.isin(*PRE_SHIPPING), "pre_shipping").when(status == "Shipping", "shipping")
            .when(status == "Delivered", "delivered").when(status == "Cancelled", "closed").otherwise("unknown"))


def _allowed(mode: Column) -> Column:
    return (F.when(mode == "pre_shipping", F.array(*[F.lit(c) for c in EDITABLE["pre_shipping"]]))
            .when(mode == "shipping", F.array(*[F.lit(c) for c in EDITABLE["shipping"]]))
            .when(mode == "delivered", F.array(*[F.lit(c) for c in EDITABLE["delivered"]]))
            .otherwise(F.array().cast("array<string>")))


def decide_edits(orders: DataFrame, edits: DataFrame, as_of=DEFAULT_AS_OF,
                 lock_days: int = POLICY.edit_lock_days) -> DataFrame:
    """Every edit with its outcome and the columns it actually changes (``fields``).

    An order's age counts up to the edit's ``requested_at`` if there is one, else to ``as_of``.
    """
    now = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    o = orders.select("order_id", "order_number", "delivery_status", "ordered_at")
    e = edits.join(o, "order_id", "left")
    mode = _mode(F.col("delivery_status"))
    age = F.floor(F.expr("timestampdiff(MICROSECOND, ordered_at, ts_now)") / F.lit(86_400_000_000))
    e = e.withColumn("ts_now", F.col("requested_at") if "requested_at" in edits.columns else as_timestamp(now)).withColumn("_mode", mode).withColumn("_age", age)
    fields = F.array_intersect(F.filter(F.col("set_fields"), lambda f: f != "payment_confirmed"), _allowed(mode))
    reason = (F.when(F.col("delivery_status").isNull(), "unknown_order")
              .when(F.col("_mode") == "closed", "order_closed").when(F.col("_mode") == "unknown", "not_editable")
              .when((F.col("_age") > lock_days) & ~F.coalesce(F.col("role").isin(*PRIVILEGED_ROLES), F.lit(False)),
                    "too_old")
              .when(F.size(fields) == 0, "nothing_to_change"))
    return e.select("seq", "order_id", "order_number", "role", "delivery_status", fields.alias("fields"),
                    reason.isNull().alias("accepted"), reason.alias("reason"),
                    *[c for c in EDIT_COLUMNS if c in edits.columns])


def edited_orders(orders: DataFrame, decided: DataFrame) -> DataFrame:
    """Orders with accepted edits applied (last edit per column wins) and the payment status
    derived again where the method changed."""
    ok = decided.where("accepted")
    cols = [c for c in EDIT_COLUMNS if c in decided.columns and c != "payment_confirmed"]
    latest = ok.groupBy("order_id").agg(*[
        F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains("fields", c), F.col("seq")))
        .alias(f"_e_{c}") for c in cols],
        *([F.max_by(F.struct(F.col("payment_confirmed").alias("v")),
                    F.when(F.array_contains("fields", "payment_method"), F.col("seq"))).alias("_e_payment_confirmed")]
          if "payment_confirmed" in decided.columns else []))
    merged = orders.join(latest, "order_id", "left")
    out = []
    for c in orders.columns:
        if f"_e_{c}" in merged.columns:
            out.append(F.when(F.col(f"_e_{c}").isNotNull(), F.col(f"_e_{c}.v")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    patched = merged.select(*out, F.col("_e_payment_method").isNotNull().alias("_method_changed")
                            if "_e_payment_method" in merged.columns else F.lit(False).alias("_method_changed"))
    _method, _allowed, status = payment_columns()
    return patched.select(*[F.when(F.col("_method_changed"), status).otherwise(F.col(c)).alias(c)
                            if c == "payment_status" else F.col(c) for c in orders.columns])


def edit_audit(orders: DataFrame, decided: DataFrame) -> DataFrame:
    """One Orders audit row per accepted edit: every column it supplies with the value before
    it (after earlier edits of the same order) and after it; Medium for Delivered orders.
    ``items`` stands for the number of lines, where both tables have it."""
    ok = decided.where("accepted")
    cols = [c for c in (*EDIT_COLUMNS, "items") if c in decided.columns and c != "payment_confirmed"]
    changes = ok.select("seq", "order_id", "order_number", "delivery_status", F.explode("fields").alias("field"),
                        F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))]).alias("_vals"))
    changes = changes.withColumn("to", F.col("_vals")[F.col("field")])
    stored = orders.select("order_id", F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
                           .alias("_old"))
    w = Window.partitionBy("order_id", "field").orderBy("seq")
    changes = changes.join(stored, "order_id").withColumn(
        "from", F.when(F.row_number().over(w) == 1, F.col("_old")[F.col("field")]).otherwise(F.lag("to").over(w)))
    entry = F.concat(F.lit('{"field": '), json_value(F.col("field")), F.lit(', "from": '), json_value(F.col("from")),
                     F.lit(', "to": '), json_value(F.col("to")), F.lit("}"))
    per_edit = changes.groupBy("seq", "order_id", "order_number", "delivery_status").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("field", entry.alias("json")))),
                                 lambda s: s["json"]), ", ").alias("_changes"))
    return per_edit.select(
        "seq", "order_id", F.lit("Orders").alias("module"),
        F.concat(F.lit("Order updated: "), F.col("order_number")).alias("action"),
        F.when(F.col("delivery_status") == "Delivered", "Medium").otherwise("Normal").alias("risk_level"),
        F.concat(F.lit('{"order_id": '), F.col("order_id"), F.lit(', "changes": ['), F.col("_changes"),
                 F.lit("]}")).alias("details"))


def cancellation_audit(orders: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Audit rows of accepted cancellations: deleting a Pending order is High, cancelling
    a confirmed or processing one Medium."""
    c = cancellations.where("accepted").join(orders.select("order_id", "order_number", "delivery_status"), "order_id")
    deleted = F.col("outcome") == "deleted"
    detail = F.when(deleted, F.concat(F.lit('{"order_id": '), F.col("order_id"),
                                      F.lit(', "changes": [{"field": "deleted", "from": "active", "to": "removed"}]}')))\
        .otherwise(F.concat(F.lit('{"order_id": '), F.col("order_id"),
                            F.lit(', "changes": [{"field": "delivery_status", "from": '),
                            json_value(F.col("delivery_status")), F.lit(', "to": "Cancelled"}]}')))
    return c.select(
        "seq" if "seq" in c.columns else F.lit(None).cast("long").alias("seq"), "order_id", F.lit("Orders").alias("module"),
        F.concat(F.when(deleted, F.lit("Order deleted: ")).otherwise(F.lit("Order cancelled: ")), F.col("order_number"))
        .alias("action"), F.when(deleted, "High").otherwise("Medium").alias("risk_level"), detail.alias("details"))


# ----------------------------------------------------------------------------- stored requests

def supplied_fields(requests: DataFrame) -> DataFrame:
    """Stored edit requests with ``set_fields``: the header columns that each supplies."""
    cols = [c for c in EDIT_COLUMNS if c in requests.columns]
    return requests.where("action = 'edit'").withColumn(
        "set_fields", F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in cols])))
