"""The staff register: its listing, and audit rows of its changes and of staff sessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.positions import with_pages
from merchflow.plans.audit import session_audit, user_change_audit
from merchflow.sources.sinks import default_target
from merchflow.sources.tables import Tables


def register_on(users: DataFrame, snapshot_on=None) -> DataFrame:
    """The register's rows of one snapshot day, by default the latest."""
    day = snapshot_on or users.agg(F.max("snapshot_on")).first()[0]
    return users.where(F.col("snapshot_on") == F.lit(day))


def users_list(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Staff in the latest register, without credentials or update times, by user id, paged."""
    rows = register_on(Tables(spark, folder).users).select(
        "user_id", "full_name", "email", "role", "status", "office", "last_login_at", "created_at")
    return with_pages(rows, [F.col("user_id")], limit)


def audit_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Staff created, deleted or changed in role or status between the first and last register."""
    users = Tables(spark, folder).users
    first = users.agg(F.min("snapshot_on")).first()[0]
    return user_change_audit(register_on(users, first), register_on(users))


def audit_sessions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Security audit rows of logins and logouts; failed logins leave none.

    Writes each member's last login to ``last_logins`` under ``target``.
    """
    t = Tables(spark, folder)
    events = t.staff_events.select("user_id", "event", F.col("event_at").alias("at"))
    rows, last = session_audit(events, register_on(t.users))
    last.write.mode("overwrite").parquet(f"{target or default_target(spark, 'sessions')}/last_logins")
    return rows


def found_by_key(keys: DataFrame, rows: DataFrame, table: str, key: str, name: str) -> DataFrame:
    """For each distinct key whether ``rows`` has it, with its name and status."""
    held = rows.select(F.col(key).alias("key"), F.lit(True).alias("_held"), F.col(name).alias("name"), "status")
    return keys.toDF("key").where("key IS NOT NULL").distinct().join(held, "key", "left").select(
        F.lit(table).alias("table_name"), "key", F.coalesce("_held", F.lit(False)).alias("found"), "name", "status")


def lookup_staff_and_materials(spark: SparkSession, folder: str, user_ids: list[int] | None = None,
                               material_ids: list[int] | None = None) -> DataFrame:
    """Staff in the latest register and raw materials by key, missing keys included.

    By default all staff that orders, ledgers, requests and logs name, and all materials.
    """
    t = Tables(spark, folder)
    if user_ids is None:
        naming = (t.order_headers, t.status_events, t.stock_transactions, t.debt_transactions, t.staff_events,
                  t.order_edit_requests)
        users = reduce(DataFrame.union, [rows.select("user_id").distinct() for rows in naming])
    else:
        users = spark.createDataFrame([(i,) for i in user_ids], "user_id long")
    materials = t.raw_materials.select("material_id") if material_ids is None else spark.createDataFrame(
        [(i,) for i in material_ids], "material_id long")
    staff = register_on(t.users).groupBy("user_id").agg(
        F.max_by("full_name", "entry_id").alias("full_name"), F.max_by("status", "entry_id").alias("status"))
    return found_by_key(users, staff, "users", "user_id", "full_name").unionByName(
        found_by_key(materials, t.raw_materials, "raw_materials", "material_id", "material_name"))


# ----------------------------------------------------------------------------- reference SQL

STAFF_AND_MATERIALS_SQL = """
WITH k AS (SELECT user_id FROM order_headers UNION SELECT user_id FROM status_events
           UNION SELECT user_id FROM stock_transactions UNION SELECT user_id FROM debt_transactions
           UNION SELECT user_id FROM staff_events UNION SELECT user_id FROM order_edit_requests),
u AS (SELECT user_id, arg_max(full_name, entry_id) AS name, arg_max(status, entry_id) AS status FROM users
      WHERE snapshot_on = (SELECT max(snapshot_on) FROM users) GROUP BY ALL)
SELECT 'users' AS table_name, k.user_id AS key, u.user_id IS NOT NULL AS found, name, status
FROM k LEFT JOIN u USING (user_id) WHERE k.user_id IS NOT NULL
UNION ALL SELECT 'raw_materials', material_id, true, material_name, status FROM raw_materials
"""

STAFF_LISTING_SQL = """
SELECT user_id, full_name, email, role, status, office, last_login_at, created_at,
       row_number() OVER (ORDER BY user_id) AS position,
       CAST(ceil(row_number() OVER (ORDER BY user_id) / 20) AS BIGINT) AS page
FROM users WHERE snapshot_on = (SELECT max(snapshot_on) FROM users)
"""

SESSION_AUDIT_SQL = """
SELECT e.user_id, 'Security' AS module, CASE event WHEN 'login' THEN 'User login' ELSE 'User logout' END AS action,
       'Normal' AS risk_level, 'email=' || u.email AS details, event_at AS created_at
FROM (SELECT DISTINCT * FROM staff_events) e
LEFT JOIN (SELECT * FROM users WHERE snapshot_on = (SELECT max(snapshot_on) FROM users)) u USING (user_id)
WHERE event IN ('login', 'logout')
"""
