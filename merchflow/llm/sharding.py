"""Record placement by weighted rendezvous hashing.

Every shard draws a score for a record from the record's key and the shard's number; the
best score wins.  A new shard changes no other shard's score, so it takes over the records
that it wins and no others move.  A shard of twice the weight wins twice the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.llm.staging import broadcast_if_small, documents, staged

SHARDS = 24
#: Parts of a shard that are numbered side by side.
LANES = 1024


def winning_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that wins ``key`` (a 64-bit hash of the record's key)."""
    def cost(shard: int, weight: float) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5
        return -F.log(draw / float(1 << 53)) / F.lit(float(weight))

    return F.array_min(F.array(*[F.struct(cost(i, w).alias("cost"), F.lit(i).alias("shard"))
                                 for i, w in enumerate(weights) if w > 0]))["shard"]


def record_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A record's stable key: its id, or its text where it has no id."""
    return F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))


def with_slots(placed: DataFrame, order: list[str], lanes: int = LANES) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a new column ``slot``.

    A shard is numbered in lanes by a hash of ``order``; each lane starts where the one
    before it ends.  Only rows that agree in all of ``order`` must share a lane.
    """
    dealt = placed.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(lanes)).cast("int"))
    sizes = dealt.groupBy("shard", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_lane").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(broadcast_if_small(starts), ["shard", "_lane"])
            .withColumn("slot", (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_lane", "_within", "_start"))


def write_shards(docs: DataFrame, path: str, weights: list[float]) -> None:
    """Write ``docs`` to one folder per shard under ``path``, which must not exist yet."""
    docs.withColumn("shard", winning_shard(record_key(), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more.

    Null texts have no bytes; rows without an id are placed by their text.
    """
    docs = documents(spark, folder)
    key = record_key()
    narrow = staged(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        winning_shard(key, [1.0] * SHARDS).alias("shard"),
        winning_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard")), "placed-documents")
    return with_slots(narrow, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
