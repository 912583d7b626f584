"""JSON text built from columns, in the ``{"key": value, ...}`` layout the audit trail uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(col: Column) -> Column:
    """A column's value as a JSON literal (strings quoted and escaped, null as null)."""
    return F.when(col.isNull(), F.lit("null")).otherwise(
        F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1))


def json_object(*pairs: tuple[str, Column]) -> Column:
    """``{"k1": v1, "k2": v2}`` with the keys in the given order."""
    parts = []
    for i, (key, value) in enumerate(pairs):
        parts.append(F.lit(("" if i == 0 else ", ") + f'"{key}": '))
        parts.append(json_value(value))
    return F.concat(F.lit("{"), *parts, F.lit("}"))
