"""Writing results: the table store load, outputs of single runs, and JSON export."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.session import checkpoint_dir
from merchflow.sources.schemas import FACT_MONTH_COLUMN, MASTER_TABLES, TABLE_NAMES
from merchflow.sources.store import Load
from merchflow.sources.tables import read_table

UNKNOWN_MONTH = "__unknown__"


def default_target(spark: SparkSession, job: str) -> str:
    """A new folder for one run's output under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/merchflow-output/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that what builds on it never computes it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def all_at_once(spark: SparkSession, *jobs: Callable) -> list:
    """Run jobs that do not need one another together, so that short ones use the cores that others leave idle.

    All of them end before this does.  Returns what they return, or raises the first failure.
    """
    def inheriting(job: Callable) -> Callable:
        """``job`` with the caller's job group and tags; without pinned threads there is nothing to hand on."""
        wrap = inheritable_thread_target(spark)
        return job if wrap is spark else wrap(job)

    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheriting(job)) for job in jobs]
    return [job.result() for job in running]


def _replace_partitions(df: DataFrame, path: str, *names: str) -> None:
    """Write ``df``, replacing only the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path)


def append_run(df: DataFrame, path: str, run: str) -> None:
    """Append the rows of one run; repeating the run replaces its own rows."""
    _replace_partitions(df.withColumn("run", F.lit(run)), path, "run")


def load_store(spark: SparkSession, folder: str, target: str, batch: str | None = None) -> DataFrame:
    """Load the twelve typed tables into the store ``target`` and report the rows of each.

    Master tables are replaced whole; fact and ledger tables are appended by calendar month
    of their event time.  Order lines take their order's month (``__unknown__`` for lines of
    unknown orders).  All tables become visible together.  Without a ``batch`` name, input
    files that the store holds already are skipped.
    """
    checkpoint_dir(spark)
    load = Load(spark, target)
    months = read_table(spark, folder, "order_headers").select(
        "order_id", F.date_format("ordered_at", "yyyy-MM").alias("month"))

    def with_month(name: str, rows: DataFrame) -> DataFrame:
        if name == "order_items":
            return rows.join(months, "order_id", "left").fillna(UNKNOWN_MONTH, "month").select(*rows.columns, "month")
        return rows.withColumn("month", F.date_format(FACT_MONTH_COLUMN[name], "yyyy-MM"))

    counts = None
    for name in TABLE_NAMES:
        rows = read_table(spark, folder, name)
        if name in MASTER_TABLES:
            load.replace(name, rows)
        elif batch is None:
            load.append_files(name, rows, partial(with_month, name))
        else:
            load.append_batch(name, with_month(name, rows), F.col("month"), batch)
        c = rows.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), F.lit("overwrite" if name in MASTER_TABLES else "append").alias("mode"),
            "rows_written")
        counts = c if counts is None else counts.unionByName(c)
    load.commit()
    return counts


def write_tables(spark: SparkSession, folder: str, target: str | None = None, batch: str | None = None) -> DataFrame:
    """Bulk-load the typed tables into a table store (masters replaced, facts appended by month)."""
    return load_store(spark, folder, target or default_target(spark, "table-store"), batch)


# ----------------------------------------------------------------------------- JSON

def json_documents(df: DataFrame) -> DataFrame:
    """One JSON document per row; nested arrays and structs kept, null fields written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("document"))


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, nulls included."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def export_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order details (lines nested) as JSON documents, the payload downstream consumers read."""
    from merchflow.plans.listings import order_detail

    return json_documents(order_detail(spark, folder))
