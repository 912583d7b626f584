"""Exact de-duplication over an extendible-hash index on shared files.

The index holds one entry per distinct text: its 64-bit key, a digest, the document that
stays and the number of copies.  Entries lie in buckets named by the leading bits of their
keys.  A directory of ``2**DIRECTORY_BITS`` slots says which bucket each slot belongs to;
a bucket over its capacity is split by one more bit, and the others stay as they are.

Spark deals the entries out by key.  Texts that share a key are chained: grouping compares
their bytes, so a collision of keys never merges two texts.  Copies are folded before they
are shuffled, so a text that makes up a third of the corpus travels once per input task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import documents
from merchflow.session import checkpoint_dir

#: Slots of the directory (a power of two), and distinct texts a bucket holds before it splits.
DIRECTORY_BITS = 12
BUCKET_CAPACITY = 2_000_000


def _slot(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int")


def bucket_directory(slot_sizes: dict[int, int], capacity: int) -> list[tuple[int, str]]:
    """(slot, bucket) for every slot; a bucket is the bits that its keys begin with.

    Starts from one bucket and splits whatever holds more than ``capacity`` entries, until
    it fits or the directory has no more bits.
    """
    waiting, out = [("", list(range(1 << DIRECTORY_BITS)))], []
    while waiting:
        bits, slots = waiting.pop()
        if len(slots) > 1 and sum(slot_sizes.get(s, 0) for s in slots) > capacity:
            half = len(slots) // 2
            waiting += [(bits + "0", slots[:half]), (bits + "1", slots[half:])]
        else:
            out += [(s, f"b{bits}") for s in slots]
    return out


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) under ``path``, one folder per bucket, and return it.

    Columns: bucket, key, text_sha256, keep_id, group_size.
    """
    spark = docs.sparkSession
    entries = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("key", F.xxhash64("text"))
               .groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries.write.parquet(f"{path}/entries")
    entries = spark.read.schema(entries.schema).parquet(f"{path}/entries")
    sizes = {r[0]: r[1] for r in entries.groupBy(_slot("key")).count().collect()}
    directory = spark.createDataFrame(bucket_directory(sizes, capacity), "slot int, bucket string")
    (entries.withColumn("slot", _slot("key")).join(F.broadcast(directory), "slot").drop("slot")
     .repartition("bucket", F.shiftrightunsigned("key", 40) % 16)
     .write.partitionBy("bucket").parquet(f"{path}/buckets"))
    return spark.read.schema("key long, text_sha256 string, keep_id " + docs.schema["doc_id"].dataType.simpleString()
                             + ", group_size long, bucket string").parquet(f"{path}/buckets")


def mark_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY, path: str | None = None) -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays.  A null text equals an empty one.
    A null doc_id loses to any other.  Rows that repeat the winning doc_id with the same
    text all count as kept.  Other columns are not looked at and come back unchanged, save
    those named like a result, which it replaces.  ``path`` names a new folder for the
    index; by default it lies under the checkpoint folder.
    """
    path = path or f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/text-index-{uuid.uuid4().hex}"
    index = build_index(docs, path, capacity).select(
        F.col("key").alias("_key"), F.col("text_sha256").alias("_digest"), F.col("keep_id").alias("_keep"),
        F.col("group_size").alias("_size"))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({"_key": F.xxhash64(text), "_digest": F.sha2(text, 256)})
    found = keyed.join(index, ["_key", "_digest"])
    return found.withColumns({"keep_id": F.col("_keep"), "group_size": F.col("_size"),
                              "kept": F.col("doc_id").eqNullSafe(F.col("_keep")),
                              "text_sha256": F.col("_digest")}).drop("_key", "_digest", "_keep", "_size")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The same result in DuckDB.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
