"""Licence notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is joined with the places where licence
templates have the same pair.  A pair at word ``d`` of the document and ``t`` of a template
votes for the diagonal ``d - t``, where the template would begin.  A template that stands
there word for word gets a vote from each of its pairs; inserted or missing words spread the
votes over neighbouring diagonals, which are merged.  Votes only say where to look: a span is
verified by the share of the template's words that stand on its diagonals.

Everything runs in Spark's own expressions.  The templates are constants of this module, so
their side of the join is small whatever the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.llm.staging import documents, staged

#: Short phrases that count only word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that may have a few words changed, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Words that tell a licence's notices from others; those that a notice has must stand there unchanged.
NAMING = {"mit": "mit", "apache-2.0": "apache 2", "lgpl": "lesser", "mpl-2.0": "mozilla", "cc-by-nc-4.0": "nc 4",
          "cc-by-sa-4.0": "sa 4"}
#: Share of a notice's words that a span must have, and how far its diagonals may lie apart.
NOTICE_SHARE = 0.75
SHIFT = 3

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and non-ASCII signs.

    ``lower`` also folds non-ASCII letters, which changes neither where words end nor
    whether one equals a template's.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _templates(spark: SparkSession) -> DataFrame:
    """(pair, template, place, notice): where each template has each pair of words, and all its words."""
    rows = [(i, text.split()) for i, text in enumerate([*PHRASES, *NOTICES])]
    pairs = [(i, t, a, b, w) for i, w in rows for t, (a, b) in enumerate(zip(w, w[1:]))]
    return spark.createDataFrame(pairs, "template int, place int, a string, b string, notice array<string>").select(
        F.xxhash64("a", "b").alias("pair"), "template", "place", F.col("a").alias("_a"), F.col("b").alias("_b"), "notice")


def license_spans(docs: DataFrame) -> DataFrame:
    """(row, template, first_word, share) of every notice found in ``docs`` (row, text).

    One row per place where a phrase stands, and per span with enough of a notice.
    """
    spark = docs.sparkSession
    words = docs.select("row", words_of(F.col("text")).alias("words"))
    pairs = (words.select("row", "words", F.posexplode("words").alias("at", "word"))
             .select("row", "words", "at", "word", F.get("words", F.col("at") + 1).alias("next"))
             .withColumn("pair", F.xxhash64("word", "next")))
    texts = [t.split() for t in [*PHRASES, *NOTICES]]
    labels = [*PHRASES.values(), *NOTICES.values()]
    diagonal = F.col("at") - F.col("place")
    # One bit for each of the template's words that stands on the diagonal.
    standing = reduce(Column.bitwiseOR, [
        F.when(F.get("words", diagonal + k) == F.get("notice", F.lit(k)), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
        for k in range(max(map(len, texts)))])
    votes = staged(pairs.join(F.broadcast(_templates(spark)), "pair")
                   .where((F.col("word") == F.col("_a")) & (F.col("next") == F.col("_b")))
                   .select("row", "template", diagonal.alias("diagonal"), standing.alias("standing")), "license-votes")
    n_phrases = len(PHRASES)
    size = F.element_at(F.array(*[F.lit(len(t)) for t in texts]), F.col("template") + 1)
    naming = F.element_at(F.array(*[
        F.lit(sum(1 << k for k, w in enumerate(t) if w in NAMING.get(label, "").split())).cast("long")
        for t, label in zip(texts, labels)]), F.col("template") + 1)
    # Repeated rows share a key; as bits, their words count once.
    diagonals = votes.groupBy("row", "template", "diagonal").agg(F.bit_or("standing").alias("standing"))
    phrases = diagonals.where((F.col("template") < n_phrases) & (F.bit_count("standing") == size)).select(
        "row", "template", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("share"))
    # Diagonals at most SHIFT apart are one span; its words are counted once each.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT).cast("int"), F.lit(1))
    spans = (diagonals.where(F.col("template") >= n_phrases).withColumn("new", apart)
             .withColumn("span", F.sum("new").over(order)).groupBy("row", "template", "span")
             .agg(F.min("diagonal").alias("first_word"),
                  F.bit_or("standing").alias("standing"))
             .withColumn("share", F.bit_count("standing") / size)
             .where((F.col("share") >= NOTICE_SHARE) & (F.col("standing").bitwiseAND(naming) == naming))
             .select("row", "template", F.greatest("first_word", F.lit(0)).alias("first_word"), "share"))
    return phrases.unionByName(spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its doc_id, words, phrases and labels.

    ``n_base`` counts the places of PHRASES, ``first_word`` and ``last_word`` are the first
    and last of them (null without any).  ``labels`` also has those of NOTICES; ``score`` is
    the largest share of a notice or phrase found, 0 without any.  Null texts have no words.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    named = F.array(*[F.lit(x) for x in [*PHRASES.values(), *NOTICES.values()]])
    label = F.element_at(named, F.col("template") + 1)
    base = F.col("template") < len(PHRASES)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(labels), ",")

    found = license_spans(texts.select("row", "text")).groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, label))).alias("base_labels"), joined(F.collect_set(label)).alias("labels"),
        F.max("share").alias("score"))
    counted = texts.select("doc_id", "row", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    return scan(documents(spark, folder))
