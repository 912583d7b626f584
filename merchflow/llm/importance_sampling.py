"""A quality sample of a corpus by importance resampling.

Two bag-of-n-grams models with hashed n-grams are counted: one over the documents known to
be good, one over all documents.  A document's weight is the ratio of its chances under the
two.  Adding Gumbel noise to the log weights and keeping the largest draws a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import documents, staged
from merchflow.llm.textarrays import mixed, prefix_sums, row_groups, slice_hashes, text_bytes
from merchflow.operators.positions import with_positions
from merchflow.session import ship_package

BUCKETS = 1 << 14
#: Share of the documents that the sample keeps.
SHARE = 0.8

_KIND = np.full(256, 3, np.uint8)  # 0 white space, 1 letters, 2 digits, 3 other signs
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def ngram_buckets(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every token and pair of neighbouring tokens.

    Tokens are runs of letters, digits or other signs; their case counts.
    """
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:len(data)] = kind[1:] != kind[:-1]
    edge[offs] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    word = kind[starts] > 0 if len(data) else np.zeros(0, bool)
    starts, ends = starts[word], ends[word]
    text = np.searchsorted(offs, starts, side="right") - 1
    one = slice_hashes(prefix_sums(data), starts, ends)
    pair = np.flatnonzero(text[1:] == text[:-1])
    two = mixed(one[pair] * np.uint64(0x9E3779B97F4A7C15) + one[pair + 1])
    return np.r_[text, text[pair]], (np.r_[one, two] >> np.uint64(50)).astype(np.int64) % BUCKETS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to the number of n-grams in each bucket, over the whole task."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        data, offs = text_bytes(batch.column("text"))
        for lo, hi in row_groups(offs):
            _, bucket = ngram_buckets(data[offs[lo]:offs[hi]], offs[lo:hi + 1] - offs[lo])
            counts += np.bincount(bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS)
    for bucket, n in (texts.select(F.coalesce("text", F.lit("")).alias("text"))
                      .mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def _weighed(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offs = text_bytes(batch.column("text"))
            out = np.zeros(batch.num_rows)
            for lo, hi in row_groups(offs):
                text, bucket = ngram_buckets(data[offs[lo]:offs[hi]], offs[lo:hi + 1] - offs[lo])
                out[lo:hi] = np.bincount(text, ratio[bucket], minlength=hi - lo)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(out)],
                                             ["doc_id", "row", "log_weight"])

    return run


def log_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, row, log_weight) of every row of ``docs``; ``target`` holds the good documents' ``text``.

    Null texts count as empty and weigh 1; without n-grams in ``target`` all rows do.  ``row``
    is a hash of the row's id and text.
    """
    ship_package(docs.sparkSession)
    raw, good = bucket_counts(docs), bucket_counts(target)
    table = np.stack([raw, good if good.any() else raw]) + 1
    share = table / table.sum(axis=1, keepdims=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_weighed(np.log(share[1] / share[0])), f"doc_id {kind}, row long, log_weight double")


def gumbel(row: Column, seed: int = 0) -> Column:
    """Gumbel noise that a row's hash and the seed decide, so that a rerun draws the same sample."""
    draw = (F.shiftrightunsigned(F.xxhash64(row, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(draw))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """The sampled rows' (doc_id, log_weight, sample_rank), rank 1 first.

    Keeps ``share`` of all rows, rounded up, by the largest noisy weights.
    """
    key = F.col("log_weight") + gumbel(F.col("row"), seed)
    noisy = staged(log_weights(docs, target).withColumn("_key", key), "log-weights")
    keep = -int(-noisy.count() * share // 1)
    ranked = with_positions(noisy, [F.desc("_key"), F.col("row")], "sample_rank")
    return ranked.where(F.col("sample_rank") <= keep).select("doc_id", "log_weight", "sample_rank")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble those labelled as good.

    Only the count of good texts needs the labels, so texts are shuffled once, in the same
    way however many labels there are.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return resample(docs, docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi"))
