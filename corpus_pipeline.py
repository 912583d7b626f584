"""Cleans a document corpus and packs it into training sequences, stage by stage.

``run`` applies the stages in order.  Each stage's result is written as Parquet under the
shared checkpoint folder and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm import decontamination, exact_dedup, packing, simhash_dedup, toxicity
from merchflow.llm.staging import staged


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, whose other columns may have any names."""
    names = {c: f"document {c}" for c in docs.columns if c not in ("doc_id", "text")}
    return step(docs.withColumnsRenamed(names)).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the toxicity threshold, by a model fitted on the folder's labels."""
    model = toxicity.fit_on_labels(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _beside(docs, lambda d: toxicity.without_toxic(d, model))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return _beside(docs, lambda d: exact_dedup.mark_copies(d).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    stays = (simhash_dedup.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select("doc_id").distinct())
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["doc_id"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _beside(docs, lambda d: decontamination.without_leaks(d, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents, with their token ids, that fill the training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
