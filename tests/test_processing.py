"""Order placement, cancellation, buyer resolution and master-data maintenance on small
tables built here (names, emails and phones are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from merchflow.plans import masterdata, placement, stock
from merchflow.sources.schemas import REGISTER_SCHEMAS, SCHEMAS
from merchflow.sources.tables import Tables


def _table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    out = []
    for r in rows:
        full = dict.fromkeys(names)
        full.update(r)
        out.append(tuple(full[n] for n in names))
    return spark.createDataFrame(out, SCHEMAS[name])


T0 = dt.datetime(2025, 3, 1, 10)


def _world(spark):
    products = _table(spark, "products", [
        dict(product_id=1, stock_quantity=5, status="Available", selling_price=Decimal("100.00"), sku="A"),
        dict(product_id=2, stock_quantity=5, status="Discontinued", selling_price=Decimal("50.00"), sku="B"),
        dict(product_id=3, stock_quantity=0, status="Available", selling_price=Decimal("10.00"), sku="a "),
    ])
    customers = _table(spark, "customers", [
        dict(customer_id=1, email="guest@x.test", customer_type="guest", full_name="G"),
        dict(customer_id=2, email="Member@X.test", customer_type="retail", full_name="M"),
    ])
    dealers = _table(spark, "dealers", [dict(dealer_id=1, dealer_name="D", debt_amount=Decimal("0.00"))])
    base = dict(shipping_fee=Decimal("0.00"), loyalty_discount=Decimal("0.00"), payment_confirmed=False,
                shipping_address="1 Street", platform=None)
    orders = _table(spark, "order_headers", [
        dict(base, order_id=1, customer_id=2, sales_channel="online", ordered_at=T0),
        dict(base, order_id=2, customer_id=2, sales_channel="online", ordered_at=T0 + dt.timedelta(hours=1)),
        dict(base, order_id=3, customer_id=2, sales_channel="marketplace", ordered_at=T0),
        dict(base, order_id=4, customer_id=2, sales_channel="online", ordered_at=T0),
        dict(base, order_id=5, customer_id=2, sales_channel="online", ordered_at=T0,
             loyalty_discount=Decimal("1000.00")),
        dict(base, order_id=6, dealer_id=1, customer_id=2, customer_type="dealer", sales_channel="dealer",
             ordered_at=T0 + dt.timedelta(hours=2)),
        dict(base, order_id=7, customer_id=99, sales_channel="online", ordered_at=T0),
    ])
    items = spark.createDataFrame(
        [(1, 1, 1, 4, None), (2, 2, 1, 2, None), (3, 3, 1, 1, None), (4, 4, 2, 1, None), (5, 5, 1, 1, None),
         (6, 6, 1, 1, Decimal("90.00")), (7, 7, 1, 1, None)],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2)")
    return products, customers, dealers, orders, items


def test_place_orders_first_failed_rule(spark):
    products, customers, dealers, orders, items = _world(spark)
    out = placement.place(placement.requests_from_history(orders), items, customers, dealers, products)
    got = {r.order_id: (r.accepted, r.reason) for r in out["decisions"].collect()}
    assert got == {1: (True, None), 2: (False, "insufficient_stock"), 3: (False, "bad_channel"),
                   4: (False, "discontinued"), 5: (False, "negative_total"), 6: (True, None),
                   7: (False, "unknown_customer")}
    assert sorted(r.order_id for r in out["lines"].collect()) == [1, 6]
    assert sum(r.quantity for r in out["stock_out"].collect()) == 5
    inv = out["invoices"].collect()
    assert len(inv) == 1 and inv[0].amount == Decimal("90.00")


def test_cancel_only_open_orders(spark):
    products, _c, _d, orders, items = _world(spark)
    orders = orders.withColumn("delivery_status", F.when(F.col("order_id") == 1, "Pending")
                               .when(F.col("order_id") == 2, "Processing").otherwise("Delivered")) \
        .withColumn("total_amount", F.lit(Decimal("10.00")).cast("decimal(12,2)"))
    req = spark.createDataFrame([(1,), (2,), (3,), (42,)], "order_id long")
    out = placement.cancel(orders, items, products, req)
    got = {r.order_id: (r.accepted, r.reason, r.outcome) for r in out["decisions"].collect()}
    assert got == {1: (True, None, "deleted"), 2: (True, None, "cancelled"), 3: (False, "not_cancellable", None),
                   42: (False, "unknown_order", None)}
    assert {r.product_id: r.restored for r in out["restored"].collect()} == {1: 6}


def test_guest_buyers(spark):
    _p, customers, _d, _o, _i = _world(spark)
    req = spark.createDataFrame(
        [(10, "GUEST@x.test ", None), (11, "member@x.test", "M"), (12, "new@x.test", None),
         (13, "new@x.test", None), (14, None, None)],
        "seq long, customer_email string, customer_name string")
    got = {r.seq: (r.outcome, r.customer_id, r.reason) for r in placement.guest_buyers(req, customers).collect()}
    assert got == {10: ("reuse", 1, None), 11: ("rejected", None, "email_in_use"), 12: ("create", 14, None),
                   13: ("reuse_new", 14, None), 14: ("create", 16, None)}


def test_retail_buyers(spark):
    _p, customers, _d, _o, _i = _world(spark)
    req = spark.createDataFrame(
        [(1, 1, None, None, None), (2, 2, None, None, None), (3, 77, None, None, None),
         (4, None, " ", None, "0900"), (5, None, None, " ", None)],
        "seq long, customer_id long, customer_name string, customer_email string, customer_phone string")
    got = {r.seq: (r.outcome, r.customer_id, r.reason, r.type_changed)
           for r in placement.retail_buyers(req, customers).collect()}
    assert got == {1: ("existing", 1, None, True), 2: ("existing", 2, None, False),
                   3: ("rejected", 77, "unknown_customer", False), 4: ("create", 6, None, False),
                   5: ("rejected", None, "no_buyer_details", False)}


def test_patches_absent_kept_null_cleared_empty_rejected(spark):
    _p, customers, _d, _o, _i = _world(spark)
    patches = spark.createDataFrame(
        [(2, 1, ["city"], "Hue", None), (2, 2, ["full_name"], None, None), (2, 3, [], None, None),
         (1, 4, ["email"], None, None), (9, 5, ["city"], "X", None)],
        "customer_id long, seq long, set_fields array<string>, city string, full_name string")
    decided, patched = masterdata.apply_patches(customers, patches, "customers")
    assert {r.seq: r.reason for r in decided.collect()} == {1: None, 2: None, 3: "empty_patch", 4: "empty_patch",
                                                            5: "unknown_key"}
    rows = {r.customer_id: (r.city, r.full_name, r.email) for r in patched.collect()}
    assert rows == {1: (None, "G", "guest@x.test"), 2: ("Hue", None, "Member@X.test")}


def test_status_last_request_wins(spark):
    products, *_ = _world(spark)
    req = spark.createDataFrame([(1, "Out of Stock", 2), (1, "Available", 3), (1, "Gone", 4), (2, "Available", 1)],
                                "product_id long, status string, seq long")
    d = masterdata.apply_status_changes(products, req, "products")
    assert {r.seq: (r.accepted, r.effective) for r in d.collect()} == {2: (True, False), 3: (True, True),
                                                                      4: (False, False), 1: (True, True)}
    assert {r.product_id: r.status for r in masterdata.updated_rows(products, d, "product_id").collect()} == \
        {1: "Available", 2: "Available", 3: "Available"}


def test_duplicate_sku_is_soft_deleted(spark):
    products, *_ = _world(spark)
    got = masterdata.soft_delete_products(products, masterdata.duplicate_skus(products)).where("deleted").collect()
    assert [(r.product_id, r.status, r.visibility) for r in got] == [(3, "Discontinued", "Hidden")]


def test_promotion_inserts(spark):
    promos = spark.createDataFrame([(5,)], "promotion_id long")
    req = spark.createDataFrame(
        [(1, "Tet", Decimal("10.00"), "percentage", dt.date(2026, 1, 1), dt.date(2026, 1, 5), None),
         (2, "Bad", Decimal("10.00"), "percentage", dt.date(2026, 2, 1), dt.date(2026, 1, 5), None),
         (3, "Big", Decimal("50000.00"), "fixed", dt.date(2026, 1, 1), dt.date(2026, 1, 5), None)],
        "seq long, promotion_name string, discount_rate decimal(10,2), promo_type string, start_date date, "
        "end_date date, status string")
    got = {r.seq: (r.promotion_id, r.accepted, r.reason, r.status)
           for r in masterdata.insert_promotions(promos, req).collect()}
    assert got == {1: (6, True, None, "Active"), 2: (7, False, "end_before_start", "Active"),
                   3: (8, True, None, "Active")}


def test_stock_counts(spark):
    levels = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, 7), (5, 0)], "stock_tx_id long, stock_before long")
    counts = spark.createDataFrame([(1, 1, 0, "broken"), (2, 1, 7, "recount"), (3, 1, 9, " "), (4, 2, 3, "found"),
                                    (5, 1, 3, "found")],
                                   "count_id long, product_id long, new_quantity int, note string")
    products = spark.createDataFrame([(1, "Out of Stock"), (2, "Discontinued")], "product_id long, status string")
    got = {r.count_id: (r.accepted, r.reason, r.adjustment_quantity, r.status_after)
           for r in stock.count_adjustments(counts, levels, products).collect()}
    assert got == {1: (True, None, 5, "Out of Stock"), 2: (False, "no_change", None, None),
                   3: (False, "missing_note", None, None), 4: (True, None, 4, "Discontinued"),
                   5: (True, None, 3, "Available")}


def test_counts_build_on_earlier_counts(spark):
    """Counted 7 twice: one adjustment, then nothing to change.  Sales go on from the count."""
    moves = [(1, "Adjustment", 7, "shelf"), (2, "Adjustment", 7, "again"), (3, "Stock Out", 4, None),
             (4, "Stock Out", 4, None), (5, "Adjustment", 3, "check"), (6, "Adjustment", 9, " "), (7, "Stock Out", 3, None),
             (8, "Adjustment", 0, "empty"), (9, "Adjustment", 2, "found")]
    movements = spark.createDataFrame([(i, 1, kind, q, note, dt.datetime(2025, 1, i)) for i, kind, q, note in moves],
                                      "stock_tx_id long, product_id long, transaction_type string, quantity int, note string, "
                                      "created_at timestamp_ntz")
    products = spark.createDataFrame([(1, 10, "Available")], "product_id long, stock_quantity int, status string")
    counts = movements.where("transaction_type = 'Adjustment'").selectExpr(
        "stock_tx_id AS count_id", "product_id", "quantity AS new_quantity", "note")
    levels = stock.movement_outcomes(movements, products, stock.is_count())
    got = {r.count_id: (r.stock_before, r.reason, r.adjustment_quantity)
           for r in stock.count_adjustments(counts, levels, products).collect()}
    assert got == {1: (10, None, 3), 2: (7, "no_change", None), 5: (3, "no_change", None), 6: (3, "missing_note", None),
                   8: (0, "no_change", None), 9: (0, None, 2)}


def test_insert_unique_by_folded_text(spark):
    existing = spark.createDataFrame([(1, "Sữa rửa mặt"), (2, "Dầu gội")], "category_id long, category_name string")
    req = spark.createDataFrame([(10, "SUA RUA MAT "), (11, "Kem dưỡng"), (12, "kem duong"), (13, " "),
                                 (14, "Toner")], "seq long, category_name string")
    got = {r.seq: (r.accepted, r.reason, r.category_id)
           for r in masterdata.insert_unique(existing, req, "categories").collect()}
    assert got == {10: (False, "duplicate_category_name", None), 11: (True, None, 13),
                   12: (False, "duplicate_category_name", None), 13: (False, "missing_category_name", None),
                   14: (True, None, 16)}


def test_new_raw_materials(spark):
    """Ingredients without a material are registered once; a request without its names is refused."""
    materials = spark.createDataFrame([], REGISTER_SCHEMAS["raw_materials"]).unionByName(spark.createDataFrame(
        [(4, "Sả chanh")], "material_id long, material_name string"), allowMissingColumns=True)
    products = spark.createDataFrame([("SA CHANH, Gừng ,, gừng",), (None,), ("Hoa hồng",)], "ingredients string")
    asked = masterdata.unregistered_ingredients(products, materials)
    more = spark.createDataFrame([(9, " ", "Huế", "S"), (10, "Tỏi", None, "S")],
                                 "seq long, material_name string, origin string, supplier_name string")
    got = {(r.material_id, r.material_name, r.unit, r.reason)
           for r in masterdata.insert_materials(materials, asked.unionByName(more)).collect()}
    assert got == {(5, "Gừng", "kg", None), (6, "Hoa hồng", "kg", None), (13, " ", "kg", "missing_material_name"),
                   (14, "Tỏi", "kg", "missing_origin")}


def test_soft_delete_users(spark):
    users = spark.createDataFrame([(1, "active"), (2, "active")], "user_id long, status string")
    got = masterdata.soft_delete_users(users, spark.createDataFrame([(2,), (9,)], "user_id long")).collect()
    assert sorted((r.user_id, r.status, r.deleted) for r in got) == [(1, "active", False), (2, "inactive", True)]


def test_order_numbers_stay_unique_for_large_ids(spark):
    from merchflow.plans.orders import order_numbers

    ids = [35, 36 ** 7 - 1, 36 ** 7, 2 * 36 ** 7, 2 * 36 ** 7 + 1]
    df = spark.createDataFrame([(i, dt.datetime(2025, 1, 1, 8), "dealer") for i in ids],
                               "order_id long, ordered_at timestamp_ntz, customer_type string")
    got = {r.order_id: r.order_number for r in order_numbers(df).collect()}
    assert len(set(got.values())) == len(ids)
    assert got[35] == "ORD-20250101010000-000000Z"



def test_place_orders_matches_reference_sql(spark, small_dir, tmp_path):
    from tests.helpers import duck, rows_of_duck, rows_of_spark, same_bag

    got = rows_of_spark(placement.place_orders(spark, small_dir, str(tmp_path)))
    assert same_bag(got, rows_of_duck(duck(small_dir), placement.PLACEMENT_SQL))
    written = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("decisions", "orders", "lines", "stock_out")}
    accepted = {r.order_id for r in written["decisions"].where("accepted").collect()}
    assert accepted == {r.order_id for r in written["orders"].collect()} == {r.order_id for r in written["lines"].collect()}
    assert written["stock_out"].count() == written["lines"].count()


def test_patches_tidy_all_master_tables(spark, mid_dir, tmp_path):
    """Names are stored with single spaces only, and every reported value is the one stored."""
    changes = masterdata.patch_rows(spark, mid_dir, str(tmp_path)).collect()
    assert changes and all(r.accepted and r.old_value != r.new_value for r in changes)
    names = {"customers": "full_name", "products": "product_name", "dealers": "dealer_name",
             "promotions": "promotion_name"}
    for table, column in names.items():
        before = {r[0]: r[1] for r in getattr(Tables(spark, mid_dir), table).select(masterdata.KEYS[table], column).collect()}
        after = {r[0]: r[1] for r in spark.read.parquet(f"{tmp_path}/{table}").select(masterdata.KEYS[table], column).collect()}
        assert after == {k: " ".join(v.replace("\u200b", "").replace("\ufeff", "").split()) for k, v in before.items()}
        assert {r.row_id: r.new_value for r in changes if (r.table_name, r.column_name) == (table, column)} == {
            k: v for k, v in after.items() if v != before[k]}
