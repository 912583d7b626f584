"""Order edits, line replacement and staff/session audits on small tables built here
(the staff emails below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from merchflow.plans import audit, editing, listings, order_requests
from merchflow.sources.schemas import REGISTER_SCHEMAS, SCHEMAS
from merchflow.sources.tables import Tables

NOW = dt.datetime(2025, 12, 31, 12)


def _orders(spark):
    names = SCHEMAS["order_headers"].fieldNames()
    rows = []
    for oid, status, age, channel, dealer in [(1, "Pending", 2, "online", None), (2, "Shipping", 3, "online", None),
                                              (3, "Delivered", 40, "in_store", None),
                                              (4, "Cancelled", 1, "online", None),
                                              (5, "Pending", 1, "dealer", 9)]:
        r = dict.fromkeys(names)
        r.update(order_id=oid, order_number=f"ORD-{oid}", delivery_status=status, sales_channel=channel,
                 ordered_at=NOW - dt.timedelta(days=age), payment_method="COD", payment_status="Unpaid",
                 payment_confirmed=False, customer_type="retail", dealer_id=dealer, note="n0",
                 shipping_fee=Decimal("10.00"), loyalty_discount=Decimal("0.00"), total_amount=Decimal("110.00"))
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, SCHEMAS["order_headers"])


EDIT_SCHEMA = ("seq long, order_id long, role string, set_fields array<string>, payment_method string, "
               "payment_confirmed boolean, note string, tracking_code string")


def test_edit_policy(spark):
    orders = _orders(spark)
    edits = spark.createDataFrame([
        (1, 1, "sales", ["payment_method", "payment_confirmed"], "Bank Transfer", True, None, None),
        (2, 1, "sales", ["note"], None, None, "first", None),
        (3, 1, "sales", ["note"], None, None, "second", None),
        (4, 2, "sales", ["tracking_code", "payment_method"], "Card", None, None, "T1"),
        (5, 3, "sales", ["note"], None, None, "late", None),
        (6, 3, "manager", ["note", "tracking_code"], None, None, "ok", "T2"),
        (7, 4, "admin", ["note"], None, None, "x", None),
        (8, 2, "sales", ["payment_confirmed"], None, True, None, None),
        (9, 99, "admin", ["note"], None, None, "x", None),
    ], EDIT_SCHEMA)
    decided = editing.decide_edits(orders, edits, NOW)
    got = {r.seq: (r.accepted, r.reason, r.fields) for r in decided.collect()}
    assert got == {1: (True, None, ["payment_method"]), 2: (True, None, ["note"]), 3: (True, None, ["note"]),
                   4: (True, None, ["tracking_code"]), 5: (False, "too_old", ["note"]),
                   6: (True, None, ["note"]), 7: (False, "order_closed", []), 8: (False, "nothing_to_change", []),
                   9: (False, "unknown_order", [])}
    after = {r.order_id: r for r in editing.edited_orders(orders, decided).collect()}
    assert (after[1].payment_method, after[1].payment_status, after[1].note) == ("Bank Transfer", "Paid", "second")
    assert after[2].tracking_code == "T1" and after[2].payment_method == "COD"
    rows = {r.seq: r for r in editing.edit_audit(orders, decided).collect()}
    assert rows[3].details == '{"order_id": 1, "changes": [{"field": "note", "from": "first", "to": "second"}]}'
    assert rows[6].risk_level == "Medium" and rows[2].risk_level == "Normal"


def test_line_replacement(spark, tmp_path):
    orders = _orders(spark).withColumn("customer_type", F.when(F.col("order_id") == 5, "dealer").otherwise("retail"))
    products = spark.createDataFrame(
        [(1, 3, 0, "Available", Decimal("50.00")), (2, 0, 0, "Available", Decimal("5.00"))],
        "product_id long, stock_quantity int, sold_count int, status string, selling_price decimal(12,2)")
    items = spark.createDataFrame(
        [(1, 5, 1, 2, Decimal("50.00"), Decimal("100.00")), (2, 1, 2, 1, Decimal("5.00"), Decimal("5.00"))],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), subtotal decimal(12,2)")
    dealers = spark.createDataFrame(
        [(9, Decimal("0.00"), Decimal("0.00"), Decimal("900.00"), "Stable")],
        "dealer_id long, debt_amount decimal(18,2), total_revenue decimal(18,2), credit_limit decimal(18,2), debt_status string")
    shape = REGISTER_SCHEMAS["order_edit_requests"]
    asked = [dict(seq=10, order_id=5, items=[(1, 5, None)]), dict(seq=11, order_id=1, items=[(2, 2, None)]),
             dict(seq=12, order_id=2, items=[(1, 1, None)]), dict(seq=13, order_id=1, items=[(1, 1, None)])]
    requests = spark.createDataFrame(
        [tuple((dict.fromkeys(shape.names) | dict(action="edit", role="admin", user_id=1, requested_at=NOW) | r)[n]
               for n in shape.names) for r in asked], shape)
    tables = SimpleNamespace(order_headers=orders, order_items=items, products=products, dealers=dealers,
                             customers=spark.createDataFrame([(1,)], "customer_id long"), order_edit_requests=requests)
    got = {r.seq: (r.accepted, r.reason) for r in order_requests.carry_out(tables, requests, str(tmp_path)).collect()}
    short = (False, "insufficient_stock_or_debt")   # the first request took the last unit that the last one asks for
    assert got == {10: (True, None), 11: short, 12: (False, "nothing_to_change"), 13: short}
    posting = spark.read.parquet(f"{tmp_path}/debt_transactions").collect()
    assert [(p.transaction_type, p.amount) for p in posting] == [("Adjustment", Decimal("150.00"))]


def test_staff_and_session_audits(spark):
    before = spark.createDataFrame([(1, "a@x.test", "sales", "active"), (2, "b@x.test", "sales", "active"),
                                    (3, "c@x.test", "sales", "active")], "user_id long, email string, role string, "
                                                                         "status string")
    after = spark.createDataFrame([(1, "a@x.test", "admin", "inactive"), (2, "b@x.test", "sales", "inactive"),
                                   (4, "d@x.test", "finance", "active")], "user_id long, email string, role string, "
                                                                          "status string")
    got = {r.subject_user_id: (r.module, r.action, r.risk_level) for r in
           audit.user_change_audit(before, after).collect()}
    assert got == {1: ("Users", "User role changed: sales → admin", "High"),
                   2: ("Users", "User status changed: active → inactive", "Medium"),
                   3: ("Security", "User account permanently deleted", "Critical"),
                   4: ("Users", "User account created", "Normal")}
    ev = spark.createDataFrame([(1, "login", NOW, "a@x.test"), (1, "logout", NOW, "a@x.test"),
                                (1, "login", NOW + dt.timedelta(days=1), "a@x.test"), (2, "noise", NOW, None)],
                               "user_id long, event string, at timestamp_ntz, email string")
    rows, last = audit.session_audit(ev)
    assert sorted(r.action for r in rows.collect()) == ["User login", "User login", "User logout"]
    assert [(r.user_id, r.last_login_at) for r in last.collect()] == [(1, NOW + dt.timedelta(days=1))]


def test_raw_material_listing_order(spark):
    m = spark.createDataFrame([(1, "Trà xanh", "VN", "S1", "Stable"), (2, "bạc hà", "VN", "S2", "Warning"),
                               (3, "Bơ", "VN", "Đà Lạt Farm", "Critical"), (4, "an", "VN", "S3", "Stable")],
                              "material_id long, material_name string, origin string, supplier_name string, "
                              "status string")
    got = [r.material_id for r in listings.raw_material_listing(m).orderBy("position").collect()]
    assert got == [3, 4, 1, 2]
    found = [r.material_id for r in listings.raw_material_listing(m, search="da lat").collect()]
    assert found == [3]


def test_stored_requests(spark, mid_dir, tmp_path):
    """Every request is decided once, and accepted edits show in the written orders."""
    t = Tables(spark, mid_dir)
    asked = {r.seq: r for r in t.order_edit_requests.collect()}
    orders = {r.order_id: r for r in t.order_headers.collect()}
    got = order_requests.edit_orders(spark, mid_dir, f"{tmp_path}/edits").collect()
    fields = ("customer_id", "shipping_address", "city", "note", "tracking_code", "shipping_carrier", "items")
    supplies = {s: {f for f in fields if r[f] is not None} for s, r in asked.items() if r.action == "edit"}
    assert sorted(r.seq for r in got) == sorted(supplies)
    after = {r.order_id: r for r in spark.read.parquet(f"{tmp_path}/edits/order_headers").collect()}
    assert after.keys() == orders.keys()
    expected = {}
    for r in sorted((r for r in got if r.accepted), key=lambda r: r.seq):
        assert set(r.fields) <= supplies[r.seq]
        expected |= {(r.order_id, f): asked[r.seq][f] for f in r.fields if f != "items"}
        expected |= {(r.order_id, "total_amount"): r.new_total for f in r.fields if f == "items"}
    assert expected and all(after[o][f] == v for (o, f), v in expected.items())
    late = [r for r in got if r.reason == "too_old"]
    assert late and all((asked[r.seq].requested_at - orders[r.order_id].ordered_at).days > 30 for r in late)

    audit_rows = order_requests.audit_order_edits(spark, mid_dir, f"{tmp_path}/all").collect()
    carried_out = spark.read.parquet(f"{tmp_path}/all/decisions").where("accepted").collect()
    assert sorted(r.seq for r in audit_rows) == sorted(r.seq for r in carried_out)
    only_lines = {r.seq for r in carried_out if list(r.fields) == ["items"]}
    assert only_lines and only_lines <= {r.seq for r in audit_rows if r.action.startswith("Order updated")}
    gone = [r for r in audit_rows if r.action.startswith("Order deleted")]
    assert all(r.risk_level == "High" and orders[r.order_id].delivery_status == "Pending" for r in gone)
    assert len({r.order_id for r in gone}) == len(gone)

    lines = order_requests.replace_order_items(spark, mid_dir, f"{tmp_path}/lines").collect()
    assert sorted(r.seq for r in lines) == sorted(s for s, r in asked.items() if r["items"])
    written = spark.read.parquet(f"{tmp_path}/lines/order_items")
    last = {r.order_id: r.seq for r in sorted((r for r in lines if r.accepted), key=lambda r: r.seq)}
    got = {o: sorted((r.product_id, r.quantity) for r in written.where(F.col("order_id") == o).collect())
           for o in list(last)[:3]}
    assert got == {o: sorted((i.product_id, i.quantity) for i in asked[last[o]]["items"]) for o in got}
    assert written.count() == written.select("order_item_id").distinct().count()
