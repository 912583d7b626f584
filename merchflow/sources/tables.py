"""Reading the operational tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.sources.schemas import REGISTER_SCHEMAS, REPEATABLE_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or stores it with an unreadable type."""


def _check_file_schema(spark: SparkSession, name: str, path: str) -> None:
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in (SCHEMAS | REGISTER_SCHEMAS)[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema (no inference, no casts).

    With ``verify`` the file footer is compared with the declaration first, so a missing or
    retyped column fails loudly instead of reading as nulls.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if verify:
        _check_file_schema(spark, name, path)
    return spark.read.schema((SCHEMAS | REGISTER_SCHEMAS)[name]).parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder.

    ``raw`` gives the table as stored; attribute access gives the table with exact repeated
    rows collapsed (for tables that may repeat rows, by their identifying key, which the
    data promises is equivalent to comparing whole rows).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def distinct(self, name: str) -> DataFrame:
        df = self.raw(name)
        key = REPEATABLE_KEYS.get(name)
        return df.dropDuplicates([key]) if key else df

    categories = cached_property(lambda self: self.raw("categories"))
    products = cached_property(lambda self: self.raw("products"))
    dealers = cached_property(lambda self: self.raw("dealers"))
    promotions = cached_property(lambda self: self.raw("promotions"))
    customers = cached_property(lambda self: self.distinct("customers"))
    order_headers = cached_property(lambda self: self.raw("order_headers"))
    order_items = cached_property(lambda self: self.raw("order_items"))
    status_events = cached_property(lambda self: self.distinct("status_events"))
    stock_transactions = cached_property(lambda self: self.distinct("stock_transactions"))
    loyalty_transactions = cached_property(lambda self: self.distinct("loyalty_transactions"))
    debt_transactions = cached_property(lambda self: self.distinct("debt_transactions"))
    return_requests = cached_property(lambda self: self.raw("return_requests"))
    users = cached_property(lambda self: self.raw("users"))
    raw_materials = cached_property(lambda self: self.raw("raw_materials"))
    staff_events = cached_property(lambda self: self.distinct("staff_events"))
    order_edit_requests = cached_property(lambda self: self.raw("order_edit_requests"))


def month_of(col: str):
    """Calendar month ``yyyy-MM`` of a timestamp column, the partition value of fact tables."""
    return F.date_format(F.col(col), "yyyy-MM")
