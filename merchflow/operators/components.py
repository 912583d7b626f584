"""Connected components of a graph too large for one machine.

Links are rewritten in rounds until every node points straight at the smallest node it can
reach.  Each round links a node's larger neighbours, then its smaller ones, to the smallest
of them, which shortens long chains by a factor in every round.  Minima are aggregated
before they are joined back, so a node with millions of links is no single task's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.session import checkpoint_dir


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a, b) with each node's neighbours tied to the smallest node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = links.join(least, "a").where(F.col("b") > F.col("a") if larger else F.lit(True))
    out = tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node it reaches: (node, component), from ``links`` (a, b).

    Nodes are compared by value; links may repeat, point either way or to the node itself.
    Nodes without a link to another node, and links with a null end, give no row.
    """
    spark = links.sparkSession
    base = f"{checkpoint_dir(spark).rstrip('/')}/components-{uuid.uuid4().hex}"
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, step = None, 0
    while True:
        now.write.parquet(f"{base}/{step}")
        now = spark.read.schema(now.schema).parquet(f"{base}/{step}")
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(hash(a, b))")).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = _to_smallest(_to_smallest(both, larger=True), larger=False)
