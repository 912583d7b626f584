"""Corpus operators against brute force, on small rows built here, odd rows included.

The texts are made up for these tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from merchflow.llm import (decontamination, exact_dedup, importance_sampling, license_scan, packing, sharding,
                           simhash_dedup, suffix_dedup, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string, slot string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeglmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def corpus() -> list[tuple]:
    """Distinct, copied, edited, empty, null and very long texts; columns that clash with results."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(30)]
    shared = sentence(rng, 40)
    texts += [texts[0], texts[0], texts[1] + " More", shared + " x", "y " + shared, None, None, "", " \n", "é" * 30,
              sentence(rng, 9000), "aaaa " * 300, "No. " * 3]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "k", "r", "s") for i, t in enumerate(texts)]
    return rows + [(None, "no id here", None, None, None, None, None), rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffixes_show_all_repeats():
    rng = random.Random(1)
    for length in (1, 3, 8, 20) * 12:
        texts = [bytes(rng.choice(b"aab") for _ in range(rng.randint(0, 70))) for _ in range(4)]
        texts.append(texts[0] + b"x" + texts[0])
        seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
        want = [[i for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1] for t in texts]
        assert [x.tolist() for x in suffix_dedup.repeated_windows(texts, length)] == want


@pytest.mark.parametrize("shard_contexts", [1, 4096])
def test_repeated_strings_go(docs, shard_contexts):
    length = 60
    rows = [(r[0], (r[1] or "").encode()) for r in corpus()]
    seen = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    want = []
    for doc_id, t in rows:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want.append((doc_id, len(t), int(gone.sum()), spans, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    got = suffix_dedup.remove_repeats(docs, length, shard_contexts).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got if r[0] is not None) == sorted(w for w in want if w[0] is not None)
    assert len(got) == len(want)


def test_largest_id_of_equal_texts_stays(docs, spark, small_dir):
    got = exact_dedup.mark_copies(docs, capacity=5).collect()
    groups: dict[str, list] = {}
    for r in corpus():
        groups.setdefault(r[1] or "", []).append(r[0])
    assert len(got) == len(corpus())
    for r in got:
        members = groups[r.text or ""]
        keep = max((m for m in members if m is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), r.doc_id == keep)
        assert r.lang is None or r.source is not None or r.row == "r"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, small_dir).collect())) == \
        sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())


def test_overfull_buckets_split():
    slots = 1 << exact_dedup.DIRECTORY_BITS
    directory = dict(exact_dedup.bucket_directory({0: 9, 1: 9, slots - 1: 5}, 10))
    assert len(directory) == slots
    assert directory[0] != directory[1] and directory[slots // 2] == directory[slots - 1] == "b1"


def test_new_shard_only_takes(spark):
    rows = spark.range(4000).select("id", sharding.winning_shard(sharding.F.xxhash64("id"), [1, 1, 2]).alias("a"),
                                    sharding.winning_shard(sharding.F.xxhash64("id"), [1, 1, 2, 1]).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in rows)
    shares = Counter(r.a for r in rows)
    assert 1800 < shares[2] < 2200 and 850 < shares[0] < 1150


def test_slots_have_no_gaps(docs):
    placed = docs.drop("slot").withColumn("shard", sharding.winning_shard(sharding.record_key(), [1.0] * 3))
    slots: dict[int, list] = {}
    for r in sharding.with_slots(placed, ["doc_id", "text"], lanes=4).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sum(map(len, slots.values())) == len(corpus())


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 3, 20])
def test_components_of_near_fingerprints(docs, distance):
    rows = [(r[0], fingerprint(r[1])) for r in corpus()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= distance:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((i, f, first[g]) for (i, f), g in zip(rows, group))
    got = simhash_dedup.near_duplicates(docs, distance=distance).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


def test_thresholds_meet_the_pigeonhole_condition():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, 64)).astype(float)
    for distance in (0, 3, 9):
        for n in (500, 10 ** 9):
            plan = simhash_dedup.plan_parts(bits.T @ bits * n / 500, n, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
            assert sorted(b for part, _ in plan for b in part) == list(range(64))


@pytest.mark.parametrize("targets", [None, {"s1": 0.7, "s2": 0.1}])
def test_every_token_is_packed_once(docs, targets):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    spaces = "".join(f"a{chr(c)}b {chr(c)} c" for c in (*range(33), *range(127, 161), 0x1680, *range(0x2000, 0x2030), 0x205F, 0x3000))
    more = [(900, spaces, None, "s1", None, None, None), (901, "a\x1cb", None, "s2", None, None, None),
             (902, "x<|endoftext|>y <|endoftext|> | <|ENDOFTEXT|>", None, "s1", None, None, None)]
    want = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in corpus() + more}
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]).union(docs.sparkSession.createDataFrame(more, SCHEMA)), packing.default_tokenizer(), targets, width=64)
    rows = pieces.collect()
    by_doc: dict = {}
    for r in rows:
        assert bytes(r.ids) == want[r.doc_id][r.start:r.start + r.length].tobytes()
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(want[r.doc_id])
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
    for doc_id, spans in by_doc.items():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans]).tolist()[:-1]]
        assert sum(n for _, n in spans) == len(want[doc_id])
    sizes = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces).collect()}
    total = sum(map(len, want.values()))
    assert set(by_doc) == set(want) and sorted(sizes) == list(range(-(-total // 64)))
    assert all(n == 64 for s, n in sizes.items() if s < len(sizes) - 1)


@pytest.mark.parametrize("slice_tokens", [500, 1 << 25])
def test_many_sources_keep_their_shares(spark, monkeypatch, slice_tokens):
    monkeypatch.setattr(packing, "QUEUES", 1)
    monkeypatch.setattr(packing, "SLICE_TOKENS", slice_tokens)
    rows = [(100 * s + i, "one two three", f"s{s}") for s, n in enumerate((90, 60, 60, 30, 15)) for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)

    def early(targets, share):
        """Tokens of each source in the first ``share`` of the sequences, and in all."""
        pieces = packing.pack(frame, packing.default_tokenizer(), targets, width=20).collect()
        spots = [r.sequence_id * 20 + r.offset + k for r in pieces for k in range(r.length)]
        assert sorted(spots) == list(range(len(spots)))
        last = share * max(r.sequence_id for r in pieces)
        return (Counter({s: sum(r.length for r in pieces if r.doc_id // 100 == s and r.sequence_id < last) for s in range(5)}),
                Counter({s: sum(r.length for r in pieces if r.doc_id // 100 == s) for s in range(5)}))

    some, total = early(None, 0.5)
    assert all(0.4 < some[s] / total[s] < 0.6 for s in range(5))
    some, _ = early({"s4": 0.5, "s3": 0.5}, 0.1)
    assert some[3] > 0 and abs(some[3] - some[4]) <= 2 and some[0] == some[1] == some[2] == 0


def test_mixture_keeps_target_shares():
    mixture = packing.Mixture([7000, 2000, 1000, 3])
    for tokens in range(100, 10_000, 100):
        assert all(abs(g - tokens * t / 10_003) < 3 for g, t in zip(mixture.given(tokens), mixture.totals))


def test_changed_questions_are_found(spark):
    item = ("A train with 120 seats leaves Boston for Denver with 80 people aboard and stops in Denver "
            "where 25 people get off so how many of the 120 seats are free")
    changed = item.replace("120", "300").replace("80", "95").replace("Denver", "Oslo")
    mixed_up = changed.replace("the 300", "the 77").replace("in Oslo", "in Paris")
    docs = spark.createDataFrame(
        [(1, f"Hello there. {item}?"), (2, f"Some words first and then {changed}, and more."), (3, mixed_up),
         (4, sentence(random.Random(3), 200)), (5, None), (6, ""), (7, "12 " * 50), (8, "one two three")],
        "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "one two three"), (14, "1 2 3 4 5 6 7 8 9")],
                                  "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.changed_tokens for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert set(got) == {(1, 10), (2, 10), (8, 13)}
    assert got[1, 10] == 0 and got[2, 10] >= 5
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {3, 4, 5, 6, 7}


def test_each_occurrence_of_a_question_counts(spark):
    item = ("A train with 120 seats leaves Boston for Denver with 80 people aboard and stops in Denver "
            "where 25 people get off so how many of the 120 seats are free")
    later = "then a train with 300 seats leaves Oslo for Bergen with 95 people"
    docs = spark.createDataFrame([(1, f"{item}, {later}"), (2, f"{later}, {item}"), (3, later)], "doc_id long, text string")
    bench = spark.createDataFrame([(10, item)], "item_id int, text string")
    got = {r.doc_id: r.changed_tokens for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got.get(1) == got.get(2) == 0


def test_names_that_begin_sentences_are_replaced(spark):
    item = "Tom has 5 apples and 3 pears. Tom gives 2 apples away. Tom eats 1. How many are left?"
    docs = spark.createDataFrame(
        [(1, item), (2, "So: " + item.replace("Tom", "Ann").replace("5", "7")),
         (3, item.replace("Tom has", "Ann has").replace("Tom eats", "Eve eats").replace("3", "4")),
         (4, "This is photosynthesis"), (5, "What is photosynthesis?")], "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, "What is photosynthesis?")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.changed_tokens for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(1, 10): 0, (2, 10): 4, (5, 11): 0}


def test_short_items_and_items_of_numbers_are_found_verbatim(spark):
    items = {1: "Compute 12 + 34 + 56 + 78 + 90", 2: "What is 3 + 4 * 5 - 6 / 2 + 7?", 3: "Define entropy",
             4: "小明有五个苹果，吃了两个，还剩几个？", 5: "แมวกินปลา"}
    texts = {1: "Now compute 12 + 34 + 56 + 78 + 90.", 2: "Exam: what is 3 + 4 * 5 - 6 / 2 + 7? Good", 3: "Please define entropy.",
             4: "问题：小明有五个苹果，吃了两个，还剩几个？答案是三个。", 5: "เมื่อวานแมวกินปลาแล้ว", 6: "Compute 13 + 34 + 56 + 78 + 90",
             7: "小明有一只猫。", 8: "Define energy"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id int, text string")
    got = decontamination.benchmark_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.changed_tokens) for r in got} == {(i, i, 0) for i in items}


def test_license_phrases_and_notices(spark):
    texts = ["All rights reserved. (c) CC-BY, cc by! all rights  RESERVED", None, "", "general public", "by cc",
             "x Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:7] for r in license_scan.scan(docs).collect()}
    assert got[0] == (11, 4, 0, 8, "cc-by,reserved", "cc-by,reserved")
    assert got[1] == got[2] == (0, 0, None, None, "", "") and got[3][1] == got[4][1] == 0
    assert got[5][1] == 0 and got[5][5] == "mit"
    assert got[6] == (12, 1, 7, 7, "gpl", "gpl,gpl-3.0")


def test_notices_with_a_changed_word(spark):
    texts = {"Licensed under the Apache Licence, Version 2.0": "apache-2.0", "Released under the MIT licence": "mit",
             "Licensed under the GNU Lesser General Public Licence": "lgpl", "Licensed with CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
             "Licensed with CC BY-SA 4.0": "cc-by,cc-by-sa-4.0", "Released under the Apache license": "",
             "Licensed under the Apache license, version 1.1": "", "Licensed under the GNU General Public License": "gpl"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_url_rules_and_templates(spark):
    urls = {1: "HTTP://A.Example.NET/en/1?x", 2: "http://b.net", 3: "http://b.net/x#y", 4: None, 5: "no scheme",
            6: "http://x.example.com/de/5", 7: "http://x.org/fr/", 8: "http://notexample.com/de/1",
            9: "http://h.com?u=://z.net/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge(pages, url_filter.RULES).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("b.net", "", None, "allow"),
                   3: ("b.net", "/x", "net/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("x.example.com", "/de/5", "example.com/de/", "block"), 7: ("x.org", "/fr/", "org/fr/", "allow"),
                   8: ("notexample.com", "/de/1", None, "allow"), 9: ("h.com", "", None, "allow")}


def test_bad_templates_reject_unlabelled_pages(spark):
    names = [sentence(random.Random(i), 1) + str(i) for i in range(60)]
    rows = [("h", f"/spam/{n}x", 1 if i % 2 else None) for i, n in enumerate(names)] + \
           [("h", f"/news/{n}x", 0 if i % 2 else None) for i, n in enumerate(names)]
    got = url_filter.template_verdicts(spark.createDataFrame(rows, "host string, path string, bad int")).collect()
    assert {(r["shape"][0], r.verdict) for r in got} == {("spam", "block"), ("news", "allow")}


def test_toxic_words_are_learned(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, mid_dir).join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    ranks = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert ranks > 0.75 and sum(c >= 0.3 for c in clean) <= 0.05 * len(clean)


def test_lexicon_does_not_depend_on_tasks(spark):
    """An entry's clean texts count in tasks without toxic ones too.  The words are made up."""
    texts = spark.createDataFrame([(f"some words {i} grumf", int(i == 0)) for i in range(10)], "text string, toxic int")
    found = [{r.entry: (r.toxic, r.n) for r in texts.coalesce(1).repartition(n).mapInArrow(
        toxicity._entry_counts, "entry long, toxic long, n long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).collect()} for n in (1, 8)]
    assert found[0] == found[1] and found[0][toxicity.word_entries("grumf")[0]] == (1, 10)


@pytest.mark.parametrize("toxic_share", [0.5, 0.7])
def test_toxic_words_are_learned_from_balanced_labels(spark, toxic_share):
    """The toxic words are made up."""
    rng = random.Random(8)
    bad = [f"{a}{b}zork" for a in "fhkp" for b in "aiou"]
    rows = [(" ".join([sentence(rng, 30), *(rng.sample(bad, 4) if i < 400 * toxic_share else [])]),
             int(i < 400 * toxic_share)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(model.score(" ".join([sentence(rng, 30), *rng.sample(bad, 4)])) >= toxicity.THRESHOLD for _ in range(20))
    assert all(model.score(sentence(rng, 30)) < toxicity.THRESHOLD for _ in range(20))


def test_label_model_finds_the_good_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    good = [np.where(rng.random(4000) < 0.9, truth, ~truth).astype(int) for _ in range(4)]
    noise = rng.integers(0, 2, 4000)
    posterior, weights = toxicity.label_model(np.c_[(*good, noise, noise, noise)], 0.2)
    assert ((posterior > 0.5) == truth).mean() > 0.95
    assert weights[-1] < 0.5 < weights[0]


def test_sample_prefers_the_target(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(("red", "green", "blue", "old", "new")) for _ in range(40)), i % 2 == 0)
            for i in range(200)] + [(i, "$$ !! " * 30, False) for i in range(200, 260)]
    rows += [(None, None, None), (300, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    good = frame.where("good")
    got = importance_sampling.resample(frame, good, share=0.75).collect()
    assert len(got) == 197 and sorted(r.sample_rank for r in got) == list(range(1, 198))
    assert not {r.doc_id for r in got} & set(range(200, 260))
    again = importance_sampling.resample(frame.repartition(3), good, share=0.75).collect()
    assert {r.doc_id for r in got} == {r.doc_id for r in again}


def test_target_model_counts_every_labelled_document(spark, tmp_path, monkeypatch):
    """Repeated labels count once, and labels of unknown documents not at all."""
    rows = [(i, f"word{i} and more", "en") for i in range(40)] + [(None, "no id", None), (41, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 2 == 0)) for i in range(60)] + [(0, 1), (None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []
    monkeypatch.setattr(importance_sampling, "resample", lambda docs, target: seen.append(target) or docs)
    importance_sampling.quality_sample(spark, str(tmp_path))
    assert sorted(r.doc_id for r in seen[0].collect()) == list(range(0, 40, 2))


def test_empty_tables(spark, none):
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert exact_dedup.mark_copies(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert packing.pack(none, packing.default_tokenizer()).count() == 0
    assert license_scan.scan(none).count() == 0
    assert importance_sampling.resample(none, none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_leaks(none, bench).count() == 0
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), url_filter.RULES).count() == 0
    model = toxicity.fit(none.selectExpr("text", "1 AS toxic"))
    assert toxicity.score(none, model).count() == 0


def test_pipeline_on_odd_tables(spark, tmp_path, small_dir):
    """Stages keep the documents' columns, and clean documents; the rows include nulls and repeats."""
    import corpus_pipeline

    good = spark.read.parquet(f"{small_dir}/documents.parquet")
    more = spark.createDataFrame([(None, None, None, None, None), (10 ** 6, None, None, None, None),
                                  (10 ** 6 + 1, "", "en", "x", 0)], good.schema)
    for name in ("labels", "benchmark"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    # Names that the stages use for their own columns.
    clashing = ("kept", "keep_id", "group_size", "text_sha256", "_key", "_digest", "_keep", "_size", "_row", "score")
    docs = good.unionByName(more).withColumns({c: F.lit(f"own {c}") for c in clashing})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        assert after.where(" AND ".join(f"{c} = 'own {c}'" for c in clashing)).count() == after.count()
        assert after.count() > 0.6 * docs.count(), name
        docs = after
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()} == ids


def test_new_words_are_encoded_in_short_texts(monkeypatch):
    """Made-up words get the tokenizer's own ids, a hundred or so at a time."""
    encoder = packing.WordEncoder(packing.default_tokenizer())
    encode, longest = encoder.encode, []

    def recorded(texts):
        longest.extend(len(t.split()) for t in texts)
        return encode(texts)

    monkeypatch.setattr(encoder, "encode", recorded)
    text = " ".join(f"w{i}x,{chr(97 + i % 26) * 3}" for i in range(950)) + " a|b \u200b end"
    assert encoder([text, "", "w1x,bbb end"])[0].tolist() == encode([text])[0]
    assert max(longest) <= 2 * packing.TOGETHER
