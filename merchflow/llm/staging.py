"""Intermediate tables in the cluster's shared folder.

Writing a result that several later steps read cuts its lineage: an executor lost later
costs a reread, not a recomputation of everything before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.session import checkpoint_dir

#: Most rows of a side table that is sent whole to every executor (24 bytes a row or so).
BROADCAST_ROWS = 200_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder, and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark narrow ``df`` for broadcast if it has at most ``rows`` rows now; else Spark shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
