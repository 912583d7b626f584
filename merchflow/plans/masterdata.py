"""Master-data maintenance: inserts with uniqueness, partial updates, status changes.

Requests are tables ordered by a unique ``seq``.  Where several requests touch the same
row, the last one by ``seq`` wins per column (``max_by``), and the outcome of every request
is returned alongside the updated rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.rules import DEFAULT_AS_OF, as_timestamp
from merchflow.functions.text import fold_key
from merchflow.operators.components import smallest_reachable
from merchflow.operators.positions import with_positions
from merchflow.plans.staff import register_on
from merchflow.sources.sinks import default_target
from merchflow.sources.store import Load
from merchflow.sources.tables import Tables


def first_per_email(customers: DataFrame) -> DataFrame:
    """Insert decisions for customers taken in ascending id: the first row per email
    (case, accents and trailing spaces ignored) is accepted, later ones are duplicates."""
    keyed = customers.select("customer_id", "email", fold_key("email").alias("_ekey"))
    kept = keyed.groupBy("_ekey").agg(F.min("customer_id").alias("kept_customer_id"))
    decided = keyed.join(kept, "_ekey", "left")
    accepted = F.col("customer_id") == F.col("kept_customer_id")
    return decided.select(
        "customer_id", "email",
        F.coalesce(accepted, F.lit(True)).alias("accepted"),
        F.when(~accepted, F.lit("duplicate_email")).alias("reason"),
        F.coalesce("kept_customer_id", "customer_id").alias("kept_customer_id"),
    )


def load_customer_master(customers: DataFrame, target: str) -> DataFrame:
    """Write accepted customers as the master table and the rest to a quarantine table;
    return the decisions as written."""
    spark = customers.sparkSession
    decisions = first_per_email(customers)
    decisions.write.mode("overwrite").parquet(f"{target}/decisions")
    written = spark.read.parquet(f"{target}/decisions")
    ok = written.where("accepted").select("customer_id")
    customers.join(ok, "customer_id", "left_semi").write.mode("overwrite").parquet(f"{target}/customers")
    customers.join(ok, "customer_id", "left_anti").join(
        written.select("customer_id", "reason", "kept_customer_id"), "customer_id"
    ).write.mode("overwrite").parquet(f"{target}/customers_quarantine")
    return written


def customer_master(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load customers as inserts: one customer per email, later duplicates quarantined."""
    return load_customer_master(Tables(spark, folder).customers, target or default_target(spark, "customer-master"))




# ----------------------------------------------------------------------------- unique inserts

# The text column each table keeps unique, compared ignoring case, accents and trailing spaces.
UNIQUE_BY = {"customers": ("customer_id", "email"), "products": ("product_id", "sku"),
             "categories": ("category_id", "category_name"), "users": ("user_id", "email")}


def insert_unique(existing: DataFrame, requests: DataFrame, table: str) -> DataFrame:
    """Insert requests (seq, the unique column, other columns) into ``table``.

    A request whose unique value is missing, already held by an existing row, or held by an
    earlier request in ``seq`` order is rejected as a duplicate; accepted rows get keys after
    the current maximum.  Returns every request with ``accepted``, ``reason`` and its new key.
    """
    key, col = UNIQUE_BY[table]
    held = existing.select(fold_key(col).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_held", F.lit(True))
    r = requests.withColumn("_k", fold_key(col))
    first = r.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.min("seq").alias("_first"))
    j = r.join(held, "_k", "left").join(first, "_k", "left")
    reason = (F.when(F.col("_k").isNull() | (F.length(F.trim(F.col(col))) == 0), "missing_" + col)
              .when(F.col("_held").isNotNull(), "duplicate_" + col)
              .when(F.col("seq") != F.col("_first"), "duplicate_" + col))
    return j.select(*requests.columns, reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.when(reason.isNull(), _next_keys(existing, key)).alias(key))


def soft_delete_users(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Staff named in ``keys`` become inactive (their rows stay); returns every member with
    ``deleted`` for the ones touched."""
    hit = keys.select("user_id").distinct().withColumn("_hit", F.lit(True))
    u = users.join(hit, "user_id", "left")
    gone = F.coalesce(F.col("_hit"), F.lit(False))
    return u.select(*[F.when(gone, F.lit("inactive")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
                      for c in users.columns], gone.alias("deleted"))


# ----------------------------------------------------------------------------- status changes

STATUS_DOMAINS = {
    "products": ("product_id", ("Available", "Out of Stock", "Discontinued")),
    "promotions": ("promotion_id", ("Active", "Inactive", "Expired")),
}


def apply_status_changes(rows: DataFrame, requests: DataFrame, table: str) -> DataFrame:
    """Set ``status`` from requests (key, status, seq); the last valid request per key wins.

    Returns every request with ``accepted``/``reason`` ('unknown_key', 'bad_status') and
    whether it is the one that took effect, plus the updated rows via ``updated_rows``.
    """
    key, domain = STATUS_DOMAINS[table]
    known = rows.select(key, F.lit(True).alias("_known"))
    r = requests.join(known, key, "left")
    reason = F.when(F.col("_known").isNull(), "unknown_key").when(~F.coalesce(F.col("status").isin(*domain),
                                                                               F.lit(False)), "bad_status")
    decided = r.select(key, "seq", "status", reason.isNull().alias("accepted"), reason.alias("reason"))
    last = decided.where("accepted").groupBy(key).agg(F.max("seq").alias("_last"))
    return decided.join(last, key, "left").withColumn("effective", F.coalesce(F.col("seq") == F.col("_last"),
                                                                              F.lit(False))).drop("_last")


def updated_rows(rows: DataFrame, decisions: DataFrame, key: str) -> DataFrame:
    """Rows with the status of their effective request applied."""
    eff = decisions.where("effective").select(key, F.col("status").alias("_new"))
    return rows.join(eff, key, "left").select(
        *[F.coalesce("_new", "status").alias("status") if c == "status" else F.col(c) for c in rows.columns])


def status_sync_requests(products: DataFrame, promotions: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Status corrections the stored data calls for: sellable products whose status
    disagrees with their stock, and active/expired promotions whose status disagrees with
    their dates on the day of ``as_of``."""
    day = (as_of or DEFAULT_AS_OF)
    day = (dt.datetime.fromisoformat(day) if isinstance(day, str) else day).date()
    p_status = F.when(F.col("stock_quantity") == 0, "Out of Stock").otherwise("Available")
    prod = products.where(F.col("status") != "Discontinued").where(F.col("status") != p_status).select(
        "product_id", p_status.alias("status"), F.col("product_id").alias("seq"))
    expired = F.col("end_date") < F.lit(day)
    running = (F.col("start_date") <= F.lit(day)) & ~expired
    want = F.when(expired, "Expired").when(running & (F.col("status") == "Expired"), "Active")
    promo = promotions.where(want.isNotNull() & (want != F.col("status"))).select(
        "promotion_id", want.alias("status"), F.col("promotion_id").alias("seq"))
    return prod, promo


def set_status(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Status changes for products and promotions, last request per key winning; the requests are
    the corrections that stored stock levels and promotion dates call for.

    Writes both tables with their new statuses to the store ``target``.
    """
    t = Tables(spark, folder)
    load = Load(spark, target or default_target(spark, "statuses"))
    decisions = []
    for name, rows, requests in zip(STATUS_DOMAINS, (t.products, t.promotions), status_sync_requests(t.products, t.promotions)):
        key, _domain = STATUS_DOMAINS[name]
        decided = apply_status_changes(rows, requests, name)
        load.replace(name, updated_rows(rows, decided, key))
        decisions.append(decided.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "seq", "status",
                                        "accepted", "reason", "effective"))
    load.commit()
    return reduce(DataFrame.unionByName, decisions)


# ----------------------------------------------------------------------------- soft delete

def soft_delete_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Products named in ``keys`` become Discontinued and Hidden; returns every product with
    ``deleted`` set for the ones touched (unknown keys are ignored)."""
    hit = keys.select("product_id").distinct().withColumn("_hit", F.lit(True))
    p = products.join(hit, "product_id", "left")
    gone = F.coalesce(F.col("_hit"), F.lit(False))
    return p.select(
        *[F.when(gone, F.lit("Discontinued")).otherwise(F.col(c)).alias(c) if c == "status"
          else F.when(gone, F.lit("Hidden")).otherwise(F.col(c)).alias(c) if c == "visibility" else F.col(c)
          for c in products.columns], gone.alias("deleted"))


def duplicate_skus(products: DataFrame) -> DataFrame:
    """Products whose SKU repeats an earlier product's SKU (case, accents and trailing
    spaces ignored): the later copies, to be delisted."""
    keyed = products.select("product_id", fold_key("sku").alias("_k"))
    first = keyed.groupBy("_k").agg(F.min("product_id").alias("_first"))
    return keyed.join(first, "_k").where(F.col("product_id") != F.col("_first")).select("product_id")


def repeated_accounts(users: DataFrame) -> DataFrame:
    """Active staff whose email an earlier active account has (case, accents, trailing spaces ignored)."""
    keyed = users.where("status = 'active'").select("user_id", fold_key("email").alias("_k"))
    first = keyed.groupBy("_k").agg(F.min("user_id").alias("_first"))
    return keyed.join(first, "_k").where(F.col("user_id") != F.col("_first")).select("user_id")


def soft_delete(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Soft-delete what is recorded twice: products that repeat an earlier SKU become Discontinued
    and Hidden, staff accounts that repeat an earlier email inactive.

    Writes both tables to the store ``target`` and returns the rows that went.
    """
    t = Tables(spark, folder)
    staff = register_on(t.users)
    products = soft_delete_products(t.products, duplicate_skus(t.products))
    users = soft_delete_users(staff, repeated_accounts(staff))
    load = Load(spark, target or default_target(spark, "soft-delete"))
    load.replace("products", products.drop("deleted"))
    load.replace("users", users.drop("deleted"))
    load.commit()
    return products.where("deleted").select(F.lit("products").alias("table_name"), F.col("product_id").alias("row_id"),
                                            F.col("sku").alias("key_value"), "status", "visibility").unionByName(
        users.where("deleted").select(F.lit("users").alias("table_name"), F.col("user_id").alias("row_id"),
                                      F.col("email").alias("key_value"), "status",
                                      F.lit(None).cast("string").alias("visibility")))


# ----------------------------------------------------------------------------- inserts

DEALER_DEFAULTS = {"wholesale_tier": "Tier 1", "payment_terms": "Net 30", "credit_limit": 0, "total_revenue": 0,
                   "debt_amount": 0, "debt_status": "Stable", "partner_status": "Active"}
DEALER_OPTIONAL = ("region", "city", "contact_person", "phone_number", "email")


def _blank_to_null(col: str) -> F.Column:
    return F.when(F.length(F.trim(F.col(col))) == 0, F.lit(None)).otherwise(F.col(col))


def _next_keys(table: DataFrame, key: str) -> F.Column:
    """New keys continue after the table's current maximum (a scalar), offset by ``seq``."""
    top = table.agg(F.max(key)).first()[0] or 0
    return (F.lit(int(top)) + F.col("seq")).cast("long")


def insert_dealers(dealers: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """New dealer rows from requests (seq, dealer_name, optional fields): keys continue after
    the current maximum in ``seq`` order, defaults filled, blank optional strings null.
    A request without a name is rejected."""
    ok = F.coalesce(F.length(F.trim(F.col("dealer_name"))) > 0, F.lit(False))
    return requests.select(
        _next_keys(dealers, "dealer_id").alias("dealer_id"), F.col("dealer_name"),
        *[_blank_to_null(c).alias(c) for c in DEALER_OPTIONAL],
        *[F.lit(v).alias(k) for k, v in DEALER_DEFAULTS.items()],
        as_timestamp(as_of).alias("created_at"), as_timestamp(as_of).alias("updated_at"),
        ok.alias("accepted"), F.when(~ok, F.lit("missing_name")).alias("reason"), "seq")


def insert_promotions(promotions: DataFrame, requests: DataFrame) -> DataFrame:
    """New promotions (seq, promotion_name, discount_rate, promo_type, start_date, end_date,
    status default Active); an end before the start, a missing name or an unknown type is
    rejected.  Percentages above 100 are rejected; fixed amounts are not capped."""
    reason = (F.when(F.coalesce(F.length(F.trim("promotion_name")), F.lit(0)) == 0, "missing_name")
              .when(~F.coalesce(F.col("promo_type").isin("percentage", "fixed"), F.lit(False)), "bad_type")
              .when(F.col("end_date") < F.col("start_date"), "end_before_start")
              .when((F.col("promo_type") == "percentage") & (F.col("discount_rate") > 100), "rate_above_100"))
    return requests.select(
        _next_keys(promotions, "promotion_id").alias("promotion_id"), "promotion_name",
        F.coalesce("discount_rate", F.lit(0)).cast("decimal(10,2)").alias("discount_rate"),
        F.coalesce("promo_type", F.lit("percentage")).alias("promo_type"), "start_date", "end_date",
        F.coalesce("status", F.lit("Active")).alias("status"),
        reason.isNull().alias("accepted"), reason.alias("reason"), "seq")


def unregistered_dealer_buyers(customers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Dealer-type customers that match no registered dealer by email, phone or name, as
    dealer sign-up requests (one per customer, in customer order)."""
    keys = dealers.select(fold_key("email").alias("_e"), fold_key("phone_number").alias("_p"),
                          fold_key("dealer_name").alias("_n"))
    c = customers.where(F.col("customer_type") == "dealer").select(
        "customer_id", "full_name", "email", "phone_number", "city", "address",
        fold_key("email").alias("_e"), fold_key("phone_number").alias("_p"), fold_key("full_name").alias("_n"))
    for k in ("_e", "_p", "_n"):
        c = c.join(keys.select(k).where(F.col(k).isNotNull()).distinct(), k, "left_anti")
    return c.select(F.col("customer_id").alias("seq"), F.col("full_name").alias("dealer_name"),
                    F.lit(None).cast("string").alias("region"), "city",
                    F.col("full_name").alias("contact_person"), "phone_number", "email")


def renewal_requests(promotions: DataFrame, as_of=None) -> DataFrame:
    """Next year's edition of every promotion that ran in the year of ``as_of``."""
    day = as_of or DEFAULT_AS_OF
    year = (dt.datetime.fromisoformat(day) if isinstance(day, str) else day).year
    return promotions.where(F.year("start_date") == year).select(
        F.col("promotion_id").alias("seq"), "promotion_name", "discount_rate", "promo_type",
        F.add_months("start_date", 12).alias("start_date"), F.add_months("end_date", 12).alias("end_date"),
        F.lit("Active").alias("status"))


MATERIAL_DEFAULTS = {"quantity": 0, "unit": "kg", "status": "Stable"}


def insert_materials(materials: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New raw materials from requests (seq, material_name, origin, supplier_name): defaults filled;
    a request that lacks one of the three names is rejected."""
    lacks = [F.when(F.coalesce(F.length(F.trim(c)), F.lit(0)) == 0, f"missing_{c}")
             for c in ("material_name", "origin", "supplier_name")]
    reason = F.coalesce(*lacks)
    now = as_timestamp(as_of)
    new = {"material_id": _next_keys(materials, "material_id"), "created_at": now, "updated_at": now} | {
        c: F.lit(v) for c, v in MATERIAL_DEFAULTS.items()}
    return requests.select(
        *[new.get(f.name, F.col(f.name) if f.name in requests.columns else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in materials.schema], reason.isNull().alias("accepted"), reason.alias("reason"), "seq")


def unregistered_ingredients(products: DataFrame, materials: DataFrame) -> DataFrame:
    """Ingredients that products name but the register lacks, as requests with an unknown origin."""
    def key(name: str) -> F.Column:
        return fold_key(F.trim(name))

    named = products.select(F.explode(F.split("ingredients", ",")).alias("part")).where(F.trim("part") != "") \
        .groupBy(key("part").alias("_k")).agg(F.min(F.trim("part")).alias("material_name"))
    missing = named.join(materials.select(key("material_name").alias("_k")), "_k", "left_anti")
    return with_positions(missing, [F.col("_k")], "seq").select(
        "seq", "material_name", F.lit("Unknown").alias("origin"), F.lit("Unknown").alias("supplier_name"))


def insert_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Inserts with defaults and new keys: dealers for unregistered wholesale buyers, next year's
    promotions, and raw materials for unregistered ingredients.

    Writes the three tables with their new rows to the store ``target``; returns one row per
    request with its new key and outcome.
    """
    t = Tables(spark, folder)
    load = Load(spark, target or default_target(spark, "inserts"))
    outcomes = []
    for name, held, new, label in (
            ("dealers", t.dealers, insert_dealers(t.dealers, unregistered_dealer_buyers(t.customers, t.dealers),
                                                  DEFAULT_AS_OF), "dealer_name"),
            ("promotions", t.promotions, insert_promotions(t.promotions, renewal_requests(t.promotions)), "promotion_name"),
            ("raw_materials", t.raw_materials, insert_materials(t.raw_materials, unregistered_ingredients(
                t.products, t.raw_materials)), "material_name")):
        rows = new.where("accepted").select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in held.schema])
        load.replace(name, held.unionByName(rows))
        outcomes.append(new.select(F.lit(name).alias("table_name"), F.col(held.columns[0]).alias("new_id"), "seq",
                                   F.col(label).alias("name"), "accepted", "reason"))
    load.commit()
    return reduce(DataFrame.unionByName, outcomes)


# ----------------------------------------------------------------------------- patches

# Columns each table lets a patch change (emails, balances and keys are never patchable).
PATCHABLE = {
    "customers": ("full_name", "phone_number", "customer_type", "gender", "date_of_birth", "address", "city",
                  "segment"),
    "products": ("category_id", "product_name", "sku", "cost_price", "selling_price", "description", "visibility",
                 "ingredients", "tags"),
    "dealers": ("dealer_name", "region", "city", "contact_person", "phone_number", "email", "wholesale_tier",
                "payment_terms", "credit_limit", "partner_status"),
    "promotions": ("promotion_name", "discount_rate", "promo_type", "start_date", "end_date"),
}
KEYS = {"customers": "customer_id", "products": "product_id", "dealers": "dealer_id", "promotions": "promotion_id",
        "categories": "category_id"}


def apply_patches(rows: DataFrame, patches: DataFrame, table: str, keep_blank: bool = False) -> tuple:
    """Partial updates: patches carry (key, seq, set_fields array, new values).

    Per column the last patch (by seq) that names it wins, an explicit null clears the
    column, a column no patch names keeps its value.  A patch naming no patchable column
    is rejected.  With ``keep_blank`` a null or empty value keeps the old one instead.
    Returns (decisions, patched rows).
    """
    key = KEYS[table]
    allowed = PATCHABLE.get(table, tuple(c for c in rows.columns if c != key))
    names = [c for c in allowed if c in patches.columns]
    settable = F.filter(F.col("set_fields"), lambda f: f.isin(*names))
    known = rows.select(key, F.lit(True).alias("_known"))
    p = patches.join(known, key, "left")
    reason = F.when(F.col("_known").isNull(), "unknown_key").when(F.size(settable) == 0, "empty_patch")
    decided = p.select(key, "seq", reason.isNull().alias("accepted"), reason.alias("reason"))
    good = p.where(reason.isNull())

    def value(c):
        v = F.col(c)
        if keep_blank:
            return F.when(v.isNull() | (F.trim(v.cast("string")) == ""), F.lit(None)).otherwise(v)
        return v

    latest = good.groupBy(key).agg(*[
        F.max_by(F.struct(value(c).alias("v")), F.when(F.array_contains("set_fields", c), F.col("seq")))
        .alias(f"_p_{c}") for c in names])
    merged = rows.join(latest, key, "left")
    cols = []
    for c in rows.columns:
        if c in names:
            new = F.col(f"_p_{c}.v")
            if keep_blank:
                cols.append(F.coalesce(new, F.col(c)).alias(c))
            else:
                cols.append(F.when(F.col(f"_p_{c}").isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return decided, merged.select(*cols)


def tidy_customer_patches(customers: DataFrame) -> DataFrame:
    """Clean-up patches the stored customers call for: names with doubled, zero-width or
    padding spaces, and city names written in a spelling other than the most common one
    for the same place (case, accents and spacing ignored)."""
    from pyspark.sql import Window

    spaced = F.trim(F.regexp_replace(F.regexp_replace("full_name", "[\u200B\uFEFF]", ""), "\\s+", " "))
    place = F.regexp_replace(fold_key(F.trim("city")), "[^a-z0-9]", "")
    counts = customers.where(F.col("city").isNotNull()).groupBy(place.alias("_place"), "city") \
        .agg(F.count(F.lit(1)).alias("_n"))
    best = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("_place").orderBy(F.col("_n").desc(), F.col("city")))).where("_r = 1") \
        .select("_place", F.col("city").alias("_canon"))
    c = customers.withColumn("_place", place).join(best, "_place", "left")
    fields = F.filter(F.array(F.when(spaced != F.col("full_name"), F.lit("full_name")),
                              F.when(F.col("_canon") != F.col("city"), F.lit("city"))), lambda x: x.isNotNull())
    return c.select("customer_id", F.col("customer_id").alias("seq"), fields.alias("set_fields"),
                    spaced.alias("full_name"), F.col("_canon").alias("city")).where(F.size("set_fields") > 0)


# Text columns of the other tables whose spacing is cleaned up; optional ones left blank become null.
TIDY_COLUMNS = {
    "products": ("product_name", "description", "ingredients", "tags"),
    "dealers": ("dealer_name", "region", "city", "contact_person"),
    "promotions": ("promotion_name",),
}


def tidy_spacing_patches(rows: DataFrame, table: str) -> DataFrame:
    """Clean-up patches for doubled, zero-width and padding spaces; a blank text is cleared."""
    def tidy(c):
        return F.nullif(F.trim(F.regexp_replace(F.regexp_replace(c, "[\u200B\uFEFF]", ""), "\\s+", " ")), F.lit(""))

    cols = TIDY_COLUMNS[table]
    fields = F.array_compact(F.array(*[F.when(~tidy(c).eqNullSafe(F.col(c)), F.lit(c)) for c in cols]))
    return rows.select(KEYS[table], F.col(KEYS[table]).alias("seq"), fields.alias("set_fields"),
                       *[tidy(c).alias(c) for c in cols]).where(F.size("set_fields") > 0)


def patched_values(before: DataFrame, after: DataFrame, decided: DataFrame, patches: DataFrame, table: str) -> DataFrame:
    """One row per patched column: the decision, and the column's old and new value as text."""
    key, cols = KEYS[table], [c for c in PATCHABLE[table] if c in patches.columns]

    def values(df, name):
        return df.select(key, F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))]).alias(name))

    asked = patches.select(key, "seq", F.explode("set_fields").alias("column_name"))
    return asked.join(decided, [key, "seq"]).join(values(before, "_old"), key).join(values(after, "_new"), key).select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "seq", "column_name", "accepted", "reason",
        F.col("_old")[F.col("column_name")].alias("old_value"), F.col("_new")[F.col("column_name")].alias("new_value"))


def patch_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Partial updates of allow-listed columns of customers, products, dealers and promotions,
    from the clean-up patches the data calls for (spacing, blank texts, city spelling).  Writes
    the patched tables under ``target``; one row per patched column, old and new value."""
    t = Tables(spark, folder)
    out, changes = target or default_target(spark, "patches"), None
    for table in ("customers", *TIDY_COLUMNS):
        rows = getattr(t, table)
        patches = tidy_customer_patches(rows) if table == "customers" else tidy_spacing_patches(rows, table)
        decided, patched = apply_patches(rows, patches, table)
        patched.write.mode("overwrite").parquet(f"{out}/{table}")
        after = spark.read.schema(rows.schema).parquet(f"{out}/{table}")
        found = patched_values(rows, after, decided, patches, table)
        changes = found if changes is None else changes.unionByName(found)
    return changes


def tidy_category_patches(categories: DataFrame) -> DataFrame:
    """Whitespace clean-up patches for category names and descriptions; a value that comes
    out empty is sent as empty so that it keeps the old one."""
    name = F.trim(F.regexp_replace("category_name", "\\s+", " "))
    desc = F.trim(F.regexp_replace("description", "\\s+", " "))
    return categories.select("category_id", F.col("category_id").alias("seq"),
                             F.array(F.lit("category_name"), F.lit("description")).alias("set_fields"),
                             name.alias("category_name"), desc.alias("description"))


def patch_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category patches where a null or empty value keeps the old one (whitespace clean-up)."""
    cats = Tables(spark, folder).categories
    decided, patched = apply_patches(cats, tidy_category_patches(cats), "categories", keep_blank=True)
    return decided.join(patched, "category_id").select("category_id", "seq", "accepted", "reason", "category_name",
                                                       "description")


# ----------------------------------------------------------------------------- reference SQL

FIRST_PER_EMAIL_SQL = """
WITH c AS (SELECT DISTINCT customer_id, email,
             rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS k FROM customers),
f AS (SELECT k, min(customer_id) AS kept FROM c GROUP BY k)
SELECT c.customer_id, c.email, c.customer_id = f.kept AS accepted,
       CASE WHEN c.customer_id <> f.kept THEN 'duplicate_email' END AS reason, f.kept AS kept_customer_id
FROM c JOIN f ON f.k = c.k
"""

SOFT_DELETES_SQL = """
WITH k AS (
  SELECT 'products' AS t, product_id AS id, sku AS v, 'Discontinued' AS status, 'Hidden' AS visibility FROM products
  UNION ALL SELECT 'users', user_id, email, 'inactive', NULL FROM users
  WHERE status = 'active' AND snapshot_on = (SELECT max(snapshot_on) FROM users)),
f AS (SELECT *, min(id) OVER (PARTITION BY t, rtrim(lower(strip_accents(replace(replace(v, 'đ', 'd'), 'Đ', 'D'))), ' ')) AS first
      FROM k)
SELECT t AS table_name, id AS row_id, v AS key_value, status, visibility FROM f WHERE id <> first
"""

STATUS_SYNC_SQL = """
SELECT 'products' AS table_name, product_id AS row_id, product_id AS seq,
       CASE WHEN stock_quantity = 0 THEN 'Out of Stock' ELSE 'Available' END AS status,
       true AS accepted, CAST(NULL AS VARCHAR) AS reason, true AS effective
FROM products
WHERE status <> 'Discontinued' AND status <> CASE WHEN stock_quantity = 0 THEN 'Out of Stock' ELSE 'Available' END
UNION ALL
SELECT 'promotions', promotion_id, promotion_id, w, true, NULL, true
FROM (SELECT *, CASE WHEN end_date < DATE '2025-12-31' THEN 'Expired'
                     WHEN start_date <= DATE '2025-12-31' AND status = 'Expired' THEN 'Active' END AS w
      FROM promotions)
WHERE w IS NOT NULL AND w <> status
"""

CATEGORY_TIDY_SQL = """
WITH t AS (
  SELECT category_id, category_name AS old_name, description AS old_description,
         trim(regexp_replace(category_name, '\\s+', ' ', 'g')) AS new_name,
         trim(regexp_replace(description, '\\s+', ' ', 'g')) AS new_description
  FROM categories)
SELECT category_id, category_id AS seq, true AS accepted, CAST(NULL AS VARCHAR) AS reason,
       CASE WHEN new_name IS NULL OR new_name = '' THEN old_name ELSE new_name END AS category_name,
       CASE WHEN new_description IS NULL OR new_description = '' THEN old_description ELSE new_description END
         AS description
FROM t
"""

INSERTS_SQL = """
WITH d AS (SELECT rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS e,
                  rtrim(lower(strip_accents(replace(replace(phone_number, 'đ', 'd'), 'Đ', 'D'))), ' ') AS p,
                  rtrim(lower(strip_accents(replace(replace(dealer_name, 'đ', 'd'), 'Đ', 'D'))), ' ') AS n
           FROM dealers),
c AS (SELECT DISTINCT customer_id, full_name,
             rtrim(lower(strip_accents(replace(replace(email, 'đ', 'd'), 'Đ', 'D'))), ' ') AS e,
             rtrim(lower(strip_accents(replace(replace(phone_number, 'đ', 'd'), 'Đ', 'D'))), ' ') AS p,
             rtrim(lower(strip_accents(replace(replace(full_name, 'đ', 'd'), 'Đ', 'D'))), ' ') AS n
      FROM customers WHERE customer_type = 'dealer'),
u AS (SELECT * FROM c
      WHERE (c.e IS NULL OR c.e NOT IN (SELECT e FROM d WHERE e IS NOT NULL))
        AND (c.p IS NULL OR c.p NOT IN (SELECT p FROM d WHERE p IS NOT NULL))
        AND (c.n IS NULL OR c.n NOT IN (SELECT n FROM d WHERE n IS NOT NULL))),
dtop AS (SELECT max(dealer_id) AS top FROM dealers),
ptop AS (SELECT max(promotion_id) AS top FROM promotions),
pr AS (SELECT promotion_id AS seq, promotion_name, discount_rate, promo_type,
              start_date + INTERVAL 12 MONTH AS start_date, end_date + INTERVAL 12 MONTH AS end_date
       FROM promotions WHERE year(start_date) = 2025)
SELECT 'dealers' AS table_name, dtop.top + u.customer_id AS new_id, u.customer_id AS seq, u.full_name AS name,
       coalesce(length(trim(u.full_name)) > 0, false) AS accepted,
       CASE WHEN NOT coalesce(length(trim(u.full_name)) > 0, false) THEN 'missing_name' END AS reason
FROM u, dtop
UNION ALL
SELECT 'promotions', ptop.top + pr.seq, pr.seq, pr.promotion_name, r IS NULL, r
FROM pr, ptop, LATERAL (SELECT
  CASE WHEN coalesce(length(trim(pr.promotion_name)), 0) = 0 THEN 'missing_name'
       WHEN pr.promo_type IS NULL OR pr.promo_type NOT IN ('percentage', 'fixed') THEN 'bad_type'
       WHEN pr.end_date < pr.start_date THEN 'end_before_start'
       WHEN pr.promo_type = 'percentage' AND pr.discount_rate > 100 THEN 'rate_above_100' END AS r) x
UNION ALL
SELECT 'raw_materials', (SELECT max(material_id) FROM raw_materials) + seq, seq, name, true, NULL
FROM (SELECT min(trim(part)) AS name, row_number() OVER (ORDER BY k) AS seq
      FROM (SELECT part, rtrim(replace(strip_accents(lower(trim(part))), 'đ', 'd')) AS k
            FROM (SELECT unnest(string_split(ingredients, ',')) AS part FROM products) WHERE trim(part) <> '')
      WHERE k NOT IN (SELECT rtrim(replace(strip_accents(lower(trim(material_name))), 'đ', 'd')) FROM raw_materials)
      GROUP BY k)
"""


# ----------------------------------------------------------------------------- lookups, loads, merges

def master_lookup(table: DataFrame, keys: DataFrame, table_name: str, name: str, status: str | None = None,
                  debt: str | None = None) -> DataFrame:
    """Rows of one master table for distinct non-null ``keys`` (key), missing ones included."""
    held = table.select(
        F.col(table.columns[0]).alias("key"), F.lit(True).alias("_held"), F.col(name).alias("name"),
        (F.col(status) if status else F.lit(None).cast("string")).alias("status"),
        (F.col(debt) if debt else F.lit(None)).cast("decimal(18,2)").alias("outstanding_debt"))
    return keys.where("key IS NOT NULL").distinct().join(held, "key", "left").select(
        F.lit(table_name).alias("table_name"), "key", F.coalesce("_held", F.lit(False)).alias("found"), "name",
        "status", "outstanding_debt")


def lookup_master_data(spark: SparkSession, folder: str, dealer_ids: list[int] | None = None,
                       promotion_ids: list[int] | None = None, category_ids: list[int] | None = None) -> DataFrame:
    """Dealers, promotions and categories by key; by default every key that the other tables name."""
    t = Tables(spark, folder)

    def keys(given: list[int] | None, *sources: DataFrame) -> DataFrame:
        if given is not None:
            return spark.createDataFrame([(k,) for k in given], "key long")
        return reduce(DataFrame.union, sources).toDF("key")

    return (master_lookup(t.dealers, keys(dealer_ids, t.order_headers.select("dealer_id"),
                                          t.debt_transactions.select("dealer_id")),
                          "dealers", "dealer_name", "partner_status", "debt_amount")
            .unionByName(master_lookup(t.promotions, keys(promotion_ids, t.promotions.select("promotion_id")),
                                       "promotions", "promotion_name", "status"))
            .unionByName(master_lookup(t.categories, keys(category_ids, t.products.select("category_id")),
                                       "categories", "category_name")))


def load_unique_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load categories, products and the latest staff register; the first row of each name, SKU or email stays.

    Writes accepted rows as master tables and the others to ``<table>_quarantine`` under ``target``.
    """
    t = Tables(spark, folder)
    out = target or default_target(spark, "unique-load")
    tables = {"categories": (t.categories, "category_name"), "products": (t.products, "sku"),
              "users": (register_on(t.users), "email")}
    decisions = []
    for name, (rows, column) in tables.items():
        row_id = rows.columns[0]
        keyed = rows.withColumn("_key", fold_key(column))
        first = keyed.where("_key IS NOT NULL").groupBy("_key").agg(F.min(row_id).alias("_kept"))
        decided = keyed.join(first, "_key", "left").drop("_key").withColumn("_kept", F.coalesce("_kept", row_id))
        path = f"{out}/decided/{name}"
        decided.write.mode("overwrite").parquet(path)
        decided = spark.read.schema(decided.schema).parquet(path)
        accepted = F.col(row_id) == F.col("_kept")
        decided.where(accepted).drop("_kept").write.mode("overwrite").parquet(f"{out}/{name}")
        decided.where(~accepted).withColumnRenamed("_kept", "kept_id").write.mode("overwrite").parquet(
            f"{out}/{name}_quarantine")
        decisions.append(decided.select(
            F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), F.col(column).alias("key_value"),
            accepted.alias("accepted"), F.when(~accepted, "duplicate").alias("reason"), F.col("_kept").alias("kept_id")))
    return reduce(DataFrame.unionByName, decisions)


def merged_customers(customers: DataFrame) -> DataFrame:
    """Every customer's surviving record: the lowest id reachable over shared emails and phone numbers.

    Each customer is linked to the lowest id with the same email or number, never to all of them.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace(F.regexp_replace("phone_number", "[^0-9]", ""), "^84", "0")
    marks = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), email.alias("mark")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("mark")))).alias("_m")).select("customer_id", "_m.*")
    marks = marks.where("mark <> ''")
    lowest = marks.groupBy("kind", "mark").agg(F.min("customer_id").alias("b"))
    links = marks.join(lowest, ["kind", "mark"]).select(F.col("customer_id").alias("a"), "b")
    master = F.coalesce("component", "customer_id")
    mapped = customers.select("customer_id").distinct().join(
        smallest_reachable(links).withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", master.alias("master_id"))
    return mapped.join(mapped.groupBy("master_id").agg(F.count(F.lit(1)).alias("records")), "master_id").select(
        "customer_id", "master_id", "records")


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """People recorded as several customers, and the one record of each that survives."""
    return merged_customers(Tables(spark, folder).customers)


MASTER_LOOKUP_SQL = """
WITH k AS (
  SELECT DISTINCT 'dealers' AS t, dealer_id AS key FROM (SELECT dealer_id FROM order_headers UNION ALL
                                                         SELECT dealer_id FROM debt_transactions)
  UNION ALL SELECT DISTINCT 'promotions', promotion_id FROM promotions
  UNION ALL SELECT DISTINCT 'categories', category_id FROM products)
SELECT t AS table_name, key, coalesce(d.dealer_id, p.promotion_id, c.category_id) IS NOT NULL AS found,
       coalesce(dealer_name, promotion_name, category_name) AS name, coalesce(partner_status, p.status) AS status,
       debt_amount AS outstanding_debt
FROM k LEFT JOIN dealers d ON t = 'dealers' AND d.dealer_id = key
LEFT JOIN promotions p ON t = 'promotions' AND p.promotion_id = key
LEFT JOIN categories c ON t = 'categories' AND c.category_id = key
WHERE key IS NOT NULL
"""

UNIQUE_LOAD_SQL = """
WITH r AS (
  SELECT 'categories' AS table_name, category_id AS row_id, category_name AS key_value FROM categories
  UNION ALL SELECT 'products', product_id, sku FROM products
  UNION ALL SELECT 'users', entry_id, email FROM users WHERE snapshot_on = (SELECT max(snapshot_on) FROM users)),
k AS (
  SELECT *, min(row_id) OVER (PARTITION BY table_name, rtrim(replace(strip_accents(lower(key_value)), 'đ', 'd'))) AS kept_id
  FROM r)
SELECT table_name, row_id, key_value, row_id = kept_id AS accepted,
       CASE WHEN row_id <> kept_id THEN 'duplicate' END AS reason, kept_id FROM k
"""
