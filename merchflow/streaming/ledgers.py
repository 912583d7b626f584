"""Ledgers kept current from streams of ledger rows.

Each stream reads a ledger table as files, and the master rows with the opening balances as
another stream of files, so that these are read once and not joined in every micro-batch.  It
keeps a state per key with ``applyInPandasWithState``: the balance and the (time, id) of the
last row applied.  Keys are dealt over a fixed number of groups whose states are kept together,
because a call of the function costs far more than the few rows of most keys.
Rows arrive in ascending (time, id); a row at or
before the last applied one is a repeat or arrives late and goes to the rejects output
instead of changing anything, so only a constant-size state per key is kept.  Every
micro-batch appends, per touched key, a snapshot of its state with an increasing version,
plus one row per reject, to a file sink; the checkpoint makes a restart neither lose nor
repeat rows.  The current ledger is the latest snapshot per key, falling back to the
opening values.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from merchflow.functions.rules import DEBT_ADD_TYPES, DEBT_TYPES, POLICY, RECEIPT_TYPES
from merchflow.operators.ordered_fold import _fsm_step
from merchflow.plans.dealers import CLOSING_DEBT_SQL
from merchflow.plans.loyalty import POINTS_BALANCES_SQL
from merchflow.plans.stock import CLOSING_STOCK_SQL
from merchflow.session import checkpoint_dir, ship_package
from merchflow.sources.schemas import SCHEMAS
from merchflow.sources.tables import Tables

EVENTS = ("kind string, key long, row_id long, reason string, version long, "
          "v1 long, v2 long, s1 string")


def ledger_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a stream of files (new files are new rows); the table may
    be single files or folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_to_sink(events: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now into an append-only file sink, then stop."""
    q = (events.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


#: What a column holds in rows that don't have it.  Nulls would turn integers into floats in pandas.
_NOTHING = {"bigint": "0L", "int": "0", "boolean": "false", "string": "''", "timestamp_ntz": "TIMESTAMP_NTZ'1970-01-01'"}


def with_openings(rows: DataFrame, openings: DataFrame) -> DataFrame:
    """Ledger rows and opening rows in one stream; ``_opening`` tells them apart."""
    def shaped(df: DataFrame, opening: bool) -> DataFrame:
        types = dict(openings.dtypes) | dict(rows.dtypes)
        return df.select(F.lit(opening).alias("_opening"), *[
            F.col(c) if c in df.columns else F.expr(_NOTHING[t]).alias(c) for c, t in types.items()])

    return shaped(rows, False).unionByName(shaped(openings, True))


def _values(column: pd.Series) -> list:
    """Plain values of a column; times in microseconds."""
    return (column.astype("datetime64[us]").astype("int64") if column.dtype.kind == "M" else column).tolist()


_EVENT_COLUMNS = ("kind", "key", "row_id", "reason", "version", "v1", "v2", "s1")
_INT_COLUMNS = {"key", "row_id", "version", "v1", "v2"}


def _events(rows: list[tuple]) -> Iterator[pd.DataFrame]:
    # Integer columns are built as nullable int64 directly: going through float64 (what
    # pandas does for a list with None) would round ids above 2**53.
    cols = list(zip(*rows)) if rows else [()] * len(_EVENT_COLUMNS)
    yield pd.DataFrame({name: pd.array(list(values), dtype="Int64" if name in _INT_COLUMNS else "string")
                        for name, values in zip(_EVENT_COLUMNS, cols)})


#: Groups of keys.  A stream's checkpoint holds one state for each, so the number must stay as it is.
GROUPS = 4096
NEVER = -(1 << 62)


def folded_stream(rows: DataFrame, openings: DataFrame, key: str, order: list[str], fields: dict[str, str],
                  begin: Callable[..., tuple], step: Callable[..., tuple[tuple, str | None]],
                  shown: Callable[..., tuple], unknown: str) -> DataFrame:
    """Fold a ledger stream per ``key`` in ``order``, whose last column is the row's id.

    A key's state has the ``fields`` (name to type).  ``begin`` makes it from the key's opening row,
    ``step`` gives the state after a ledger row and why the row was refused, if it was, and ``shown``
    the (v1, v2, s1) to publish.  Rows of keys without an opening row are refused as ``unknown``.
    Both frames have the key first; ``begin`` and ``step`` get the other columns in their order.
    """
    opening_columns, row_columns = openings.columns[1:], rows.columns[1:]

    def run(group: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, known = 0, {}
        if state.exists:
            version, keys, *held = state.get
            known = dict(zip(keys, zip(*held)))
        pdf = pd.concat(list(pdfs), ignore_index=True)

        def records(part: pd.DataFrame, columns: list[str]) -> Iterator[tuple[Any, ...]]:
            return zip([None] * len(part) if group[0] is None else part[key].tolist(), *(_values(part[c]) for c in columns))

        for k, *values in records(pdf[pdf["_opening"]], opening_columns):
            if k not in known:
                known[k] = begin(*values)
        out, touched = [], {}
        arrived = pdf[~pdf["_opening"]].sort_values([key, *order], kind="stable")
        for (k, *values), row_id in zip(records(arrived, row_columns), arrived[order[-1]].tolist()):
            reason: str | None = unknown
            if k in known:
                known[k], reason = step(known[k], *values)
                touched[k] = None
            if reason:
                out.append(("reject", k, row_id, reason, None, None, None, None))
        version += 1
        out += [("state", k, None, None, version, *shown(*known[k])) for k in touched]
        if known:
            state.update((version, list(known), *(list(field) for field in zip(*known.values()))))
        if out:
            yield from _events(out)

    group = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    held = "".join(f", {name} array<{kind}>" for name, kind in fields.items())
    return with_openings(rows, openings).withColumn("_group", group).groupBy("_group").applyInPandasWithState(
        run, EVENTS, f"version long, keys array<long>{held}", "append", GroupStateTimeout.NoTimeout)


# ----------------------------------------------------------------------------- stock

def _stock_step(state: tuple, t: int, rid: int, tt: str, q: int) -> tuple[tuple, str | None]:
    stock, sold, status, last_t, last_id = state
    if (t, rid) <= (last_t, last_id):
        return state, "repeat_or_late"
    reason = None
    if q <= 0 or tt not in ("Stock Out", "Adjustment", *RECEIPT_TYPES):
        reason = "rejected"
    elif tt == "Stock Out":
        if q <= stock:
            stock, sold = stock - q, sold + q
        else:
            reason = "insufficient_stock"
    elif tt != "Adjustment":
        stock += q
    return (stock, sold, status, t, rid), reason


def _stock_shown(stock: int, sold: int, status: str, _t: int, _id: int) -> tuple[int, int, str]:
    return stock, sold, "Discontinued" if status == "Discontinued" else "Out of Stock" if stock == 0 else "Available"


def stock_level_events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    products = ledger_stream(spark, folder, "products").select(
        "product_id", F.col("stock_quantity").alias("_open_stock"), F.col("sold_count").alias("_open_sold"),
        F.col("status").alias("_open_status"))
    moves = ledger_stream(spark, folder, "stock_transactions", max_files).select(
        "product_id", "created_at", "stock_tx_id", "transaction_type", F.coalesce("quantity", F.lit(0)).alias("quantity"))
    return folded_stream(
        moves, products, "product_id", ["created_at", "stock_tx_id"],
        {"stock": "long", "sold": "long", "status": "string", "last_t": "long", "last_id": "long"},
        lambda stock, sold, status: (stock, sold, status, NEVER, NEVER), _stock_step, _stock_shown, "unknown_product")


def current_stock(products: DataFrame, sink_rows: DataFrame) -> DataFrame:
    latest = sink_rows.where(F.col("kind") == "state").groupBy("key").agg(
        F.max_by(F.struct("v1", "v2", "s1"), "version").alias("_s"))
    return products.join(latest, products["product_id"] == latest["key"], "left").select(
        "product_id", F.coalesce("_s.v1", F.col("stock_quantity").cast("long")).alias("stock"),
        F.coalesce("_s.v2", F.col("sold_count").cast("long")).alias("sold_count"),
        F.coalesce("_s.s1", F.when(F.col("status") == "Discontinued", "Discontinued")
                   .when(F.col("stock_quantity") == 0, "Out of Stock").otherwise("Available")).alias("status"))


def _workdir(spark: SparkSession, name: str, workdir: str | None) -> str:
    return workdir or f"{checkpoint_dir(spark).rstrip('/')}/merchflow-streams/{name}-{uuid.uuid4().hex[:12]}"


def stream_stock_levels(spark: SparkSession, folder: str, workdir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stock, sold count and status per product kept current from the movement stream."""
    ship_package(spark)
    work = _workdir(spark, "stock", workdir)
    run_to_sink(stock_level_events(spark, folder, max_files), f"{work}/events", f"{work}/checkpoint")
    return current_stock(Tables(spark, folder).products, spark.read.parquet(f"{work}/events"))


# ----------------------------------------------------------------------------- loyalty

def _points_step(state: tuple, t: int, rid: int, action: str, p: int) -> tuple[tuple, str | None]:
    bal, seg, last_t, last_id = state
    if (t, rid) <= (last_t, last_id):
        return state, "repeat_or_late"
    reason = None
    if action == "earn" and p > 0:
        bal += p
        seg = "VIP" if bal >= POLICY.vip_points else "Loyal" if bal >= POLICY.loyal_points else seg
    elif action == "redeem" and p < 0:
        if -p <= bal:
            bal += p
        else:
            reason = "insufficient_points"
    else:
        reason = "ignored"
    return (bal, seg, t, rid), reason


def loyalty_events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    customers = ledger_stream(spark, folder, "customers").select(
        "customer_id", F.col("loyalty_points_balance").alias("_open_points"), F.col("segment").alias("_open_segment"))
    rows = ledger_stream(spark, folder, "loyalty_transactions", max_files).select(
        "customer_id", "created_at", "transaction_id", "action_type",
        F.coalesce("points_amount", F.lit(0)).alias("points_amount"))
    return folded_stream(
        rows, customers, "customer_id", ["created_at", "transaction_id"],
        {"balance": "long", "segment": "string", "last_t": "long", "last_id": "long"},
        lambda points, segment: (points, segment, NEVER, NEVER), _points_step,
        lambda balance, segment, _t, _id: (balance, None, segment), "unknown_customer")


def current_points(customers: DataFrame, sink_rows: DataFrame) -> DataFrame:
    latest = sink_rows.where(F.col("kind") == "state").groupBy("key").agg(
        F.max_by(F.struct("v1", "s1"), "version").alias("_s"))
    return customers.join(latest, customers["customer_id"] == latest["key"], "left").select(
        "customer_id", F.coalesce("_s.v1", F.col("loyalty_points_balance").cast("long")).alias("balance"),
        F.coalesce("_s.s1", F.col("segment")).alias("segment"))


def stream_loyalty(spark: SparkSession, folder: str, workdir: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Points balance and segment per customer kept current from the points ledger stream."""
    ship_package(spark)
    work = _workdir(spark, "loyalty", workdir)
    run_to_sink(loyalty_events(spark, folder, max_files), f"{work}/events", f"{work}/checkpoint")
    return current_points(Tables(spark, folder).customers, spark.read.parquet(f"{work}/events"))


# ----------------------------------------------------------------------------- dealer debt

def _status(debt: int, limit: int) -> str:
    # Compare in cents with integer arithmetic: debt > 0.9 * limit  <=>  10 * debt > 9 * limit.
    if 10 * debt > 9 * limit:
        return "Overdue"
    if 10 * debt > 6 * limit:
        return "Warning"
    return "Stable"


def _debt_step(state: tuple, t: int, rid: int, tt: str, cents: int) -> tuple[tuple, str | None]:
    debt, revenue, limit, status, last_t, last_id = state
    if (t, rid) <= (last_t, last_id):
        return state, "repeat_or_late"
    reason = ("bad_type" if tt not in DEBT_TYPES else "bad_amount" if cents <= 0
              else "over_payment" if tt == "Payment Received" and cents > debt else None)
    if reason is None:
        if tt == "Payment Received":
            debt -= cents
        elif tt in DEBT_ADD_TYPES:
            debt += cents
            if tt == "Invoice":
                revenue += cents
        status = _status(debt, limit)
    return (debt, revenue, limit, status, t, rid), reason


def debt_events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    dealers = ledger_stream(spark, folder, "dealers").select(
        "dealer_id", (F.col("debt_amount") * 100).cast("long").alias("_open_debt"),
        (F.col("total_revenue") * 100).cast("long").alias("_open_revenue"),
        (F.col("credit_limit") * 100).cast("long").alias("_limit"), F.col("debt_status").alias("_open_status"))
    rows = ledger_stream(spark, folder, "debt_transactions", max_files).select(
        "dealer_id", "created_at", "debt_id", "transaction_type",
        F.coalesce((F.col("amount") * 100).cast("long"), F.lit(0)).alias("_cents"))
    return folded_stream(
        rows, dealers, "dealer_id", ["created_at", "debt_id"],
        {"debt": "long", "revenue": "long", "credit_limit": "long", "status": "string", "last_t": "long", "last_id": "long"},
        lambda debt, revenue, limit, status: (debt, revenue, limit, status, NEVER, NEVER), _debt_step,
        lambda debt, revenue, _limit, status, _t, _id: (debt, revenue, status), "unknown_dealer")


def current_debt(dealers: DataFrame, sink_rows: DataFrame) -> DataFrame:
    latest = sink_rows.where(F.col("kind") == "state").groupBy("key").agg(
        F.max_by(F.struct("v1", "v2", "s1"), "version").alias("_s"))
    money = "decimal(28,2)"
    return dealers.join(latest, dealers["dealer_id"] == latest["key"], "left").select(
        "dealer_id",
        F.coalesce((F.col("_s.v1").cast("decimal(30,0)") / 100).cast(money), F.col("debt_amount").cast(money))
        .alias("debt_amount"),
        F.coalesce((F.col("_s.v2").cast("decimal(30,0)") / 100).cast(money), F.col("total_revenue").cast(money))
        .alias("total_revenue"),
        F.coalesce("_s.s1", "debt_status").alias("debt_status"))


def stream_dealer_debt(spark: SparkSession, folder: str, workdir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Debt, revenue and status per dealer kept current from the stream of postings."""
    ship_package(spark)
    work = _workdir(spark, "debt", workdir)
    run_to_sink(debt_events(spark, folder, max_files), f"{work}/events", f"{work}/checkpoint")
    return current_debt(Tables(spark, folder).dealers, spark.read.parquet(f"{work}/events"))


# ----------------------------------------------------------------------------- delivery status

def _delivery_step(state: tuple, seq: int, asked: str) -> tuple[tuple, str | None]:
    # Late: a request with a higher seq has already taken effect.  A repeat of a refused
    # request is decided again against an unchanged status, so it changes nothing either.
    status, in_store, last_applied = state
    if last_applied is not None and seq <= last_applied:
        return state, "repeat_or_late"
    after = _fsm_step(status, asked, in_store)
    return (state, "refused_transition") if after is None else ((after, in_store, seq), None)


def delivery_events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    # Delivered, cancelled and returned orders never move again, so they need no state.
    orders = ledger_stream(spark, folder, "order_headers").where(
        F.col("delivery_status").isin("Pending", "Confirmed", "Processing", "Shipping")).select(
        "order_id", F.col("delivery_status").alias("_open_status"),
        F.coalesce(F.col("sales_channel") == "in_store", F.lit(False)).alias("_in_store"))
    rows = ledger_stream(spark, folder, "status_events", max_files).select(
        "order_id", "seq", "delivery_status", "received_at")
    return folded_stream(
        rows, orders, "order_id", ["received_at", "seq"],
        {"status": "string", "in_store": "boolean", "last_applied": "long"},
        lambda status, in_store: (status, in_store, None), lambda state, seq, asked, _at: _delivery_step(state, seq, asked),
        lambda status, _in_store, last_applied: (last_applied, None, status), "unknown_or_closed_order")


def current_delivery(orders: DataFrame, sink_rows: DataFrame) -> DataFrame:
    latest = sink_rows.where(F.col("kind") == "state").groupBy("key").agg(
        F.max_by(F.struct("v1", "s1"), "version").alias("_s"))
    return orders.join(latest, orders["order_id"] == latest["key"], "left").select(
        "order_id", F.coalesce("_s.s1", "delivery_status").alias("delivery_status"),
        F.col("_s.v1").alias("last_seq"))


def stream_delivery_status(spark: SparkSession, folder: str, workdir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Order delivery status kept current from the request stream, exactly once across restarts."""
    ship_package(spark)
    work = _workdir(spark, "delivery", workdir)
    run_to_sink(delivery_events(spark, folder, max_files), f"{work}/events", f"{work}/checkpoint")
    return current_delivery(Tables(spark, folder).order_headers, spark.read.parquet(f"{work}/events"))


# ----------------------------------------------------------------------------- audit trail

def audit_events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Audit rows of both ledgers as they stream in, one per source row id."""
    stock = ledger_stream(spark, folder, "stock_transactions", max_files).select(
        F.lit("stock").alias("source"), F.col("stock_tx_id").alias("source_id"), "user_id",
        F.lit("Inventory").alias("module"),
        F.concat(F.col("transaction_type"), F.lit(" recorded for product_id="), F.col("product_id")).alias("action"),
        F.when(F.col("transaction_type") == "Adjustment", "High")
        .when(F.col("quantity") >= POLICY.large_stock_move, "Medium").otherwise("Normal").alias("risk_level"),
        "created_at")
    debt = ledger_stream(spark, folder, "debt_transactions", max_files).select(
        F.lit("debt").alias("source"), F.col("debt_id").alias("source_id"), "user_id",
        F.lit("Finance").alias("module"),
        F.concat(F.lit("Dealer debt transaction: "), F.col("transaction_type")).alias("action"),
        F.when(F.col("transaction_type").isin("Adjustment", "Refund"), "High")
        .when(F.col("amount") > F.lit(POLICY.large_debt_amount).cast("decimal(18,2)"), "Medium")
        .otherwise("Normal").alias("risk_level"),
        "created_at")
    return stock.unionByName(debt)


def _append_new(sink: str):
    """Writes a micro-batch's rows that ``sink`` doesn't hold yet into the batch's own partition.

    A repeated row has the time of the first, so only the sink's months that the batch touches
    are read.  A batch that runs again after a stop replaces its own rows.  Nothing is remembered
    between batches, so memory doesn't grow with the trail, and a repeat is found however late.
    """

    def write(batch: DataFrame, number: int) -> None:
        key = ["source", "source_id"]
        rows = batch.dropDuplicates(key).withColumn("month", F.date_format("created_at", "yyyy-MM")).persist()
        if number > 0:
            months = [r.month for r in rows.select("month").distinct().collect()]
            held = batch.sparkSession.read.schema("source string, source_id long, month string, batch long").parquet(sink) \
                .where(F.col("month").isin(months) & (F.col("batch") < number))
            rows_left = rows.join(held, key, "left_anti")
        else:
            rows_left = rows
        rows_left.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(sink)
        rows.unpersist()

    return write


def stream_audit_trail(spark: SparkSession, folder: str, workdir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Audit rows appended as stock movements and debt postings stream in, without duplicates."""
    work = _workdir(spark, "audit", workdir)
    events = audit_events(spark, folder, max_files)
    (events.writeStream.foreachBatch(_append_new(f"{work}/audit")).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.schema)
    return spark.read.schema(f"{columns}, month string, batch long").parquet(f"{work}/audit").select(*events.columns)


def stream_rejects(spark: SparkSession, workdir: str) -> DataFrame:
    """The rejects output of a ledger stream run in ``workdir``: repeated, late and refused
    rows with their reason (key, row_id, reason)."""
    return spark.read.parquet(f"{workdir}/events").where(F.col("kind") == "reject").select("key", "row_id", "reason")


# ----------------------------------------------------------------------------- reference SQL
# Final states of the streams over a table folder read as one arrival, in DuckDB.

STREAM_DELIVERY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM status_events),
m AS (SELECT e.*, row_number() OVER (PARTITION BY e.order_id ORDER BY e.received_at, e.seq) AS rn,
             o.sales_channel = 'in_store' AS st
      FROM e JOIN order_headers o ON o.order_id = e.order_id),
r AS (
  SELECT order_id, CAST(0 AS BIGINT) AS rn, delivery_status AS state, CAST(NULL AS BIGINT) AS last_seq
  FROM order_headers
  UNION ALL
  SELECT m.order_id, m.rn, CASE WHEN x.ok THEN m.delivery_status ELSE r.state END,
         CASE WHEN x.ok THEN m.seq ELSE r.last_seq END
  FROM r JOIN m ON m.order_id = r.order_id AND m.rn = r.rn + 1,
       LATERAL (SELECT (r.last_seq IS NULL OR m.seq > r.last_seq) AND coalesce(
         (r.state IN ('Pending', 'Confirmed') AND m.delivery_status IN ('Processing', 'Cancelled'))
      OR (r.state = 'Processing' AND m.delivery_status = 'Cancelled')
      OR (r.state = 'Processing' AND m.delivery_status = 'Delivered' AND m.st)
      OR (r.state = 'Processing' AND m.delivery_status = 'Shipping' AND NOT m.st)
      OR (r.state = 'Shipping' AND m.delivery_status = 'Delivered'), false) AS ok) x)
SELECT order_id, arg_max(state, rn) AS delivery_status, arg_max(last_seq, rn) AS last_seq FROM r GROUP BY order_id
"""

STREAM_AUDIT_SQL = """
SELECT 'stock' AS source, stock_tx_id AS source_id, user_id, 'Inventory' AS module,
       transaction_type || ' recorded for product_id=' || product_id AS action,
       CASE WHEN transaction_type = 'Adjustment' THEN 'High' WHEN quantity >= 500 THEN 'Medium' ELSE 'Normal' END
         AS risk_level, created_at
FROM (SELECT DISTINCT * FROM stock_transactions)
UNION ALL
SELECT 'debt', debt_id, user_id, 'Finance', 'Dealer debt transaction: ' || transaction_type,
       CASE WHEN transaction_type IN ('Adjustment', 'Refund') THEN 'High' WHEN amount > 100000000 THEN 'Medium'
            ELSE 'Normal' END, created_at
FROM (SELECT DISTINCT * FROM debt_transactions)
"""

STREAM_STOCK_SQL = f"SELECT product_id, closing_stock AS stock, sold_count, status FROM ({CLOSING_STOCK_SQL})"
STREAM_POINTS_SQL = f"SELECT customer_id, closing_balance AS balance, segment FROM ({POINTS_BALANCES_SQL})"
STREAM_DEBT_SQL = f"SELECT dealer_id, debt_amount, total_revenue, debt_status FROM ({CLOSING_DEBT_SQL})"
