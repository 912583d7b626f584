"""Removal of long byte strings that a corpus repeats.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else.

Comparing all suffixes of a corpus with one another is not possible in one place, so the
windows (strings of ``length`` bytes) are dealt out by content.  Each window names its
anchor, the smallest hash among the shorter strings within it.  Equal windows have equal
anchors, and neighbouring windows mostly share one, so a text becomes a short list of
contexts: an anchor and the stretch of text whose windows it stands for.

1.  Count contexts.  A context that occurs twice is repeated as a whole, and an anchor
    with one context needs no further look.  Copies are folded before they are shuffled.
2.  The other contexts of repeated anchors are gathered in shards.  Each shard sorts its
    suffixes by Larsson-Sadakane refinement and reads repeated windows off the common
    prefixes of neighbours (Kasai's rule).
3.  An anchor with more contexts than a shard holds is split over many shards.  Each
    publishes hashes of its windows in ranges, and a binary search in the merged range
    tells which occur twice.  No task holds all contexts of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import documents, staged
from merchflow.llm.textarrays import (GROUP_BYTES, prefix_sums, row_groups, sliding_minimum, text_bytes,
                                      window_hashes)
from merchflow.session import ship_package

LENGTH = 400
#: Contexts of one anchor that one shard may hold, and bytes whose suffixes are sorted at once.
SHARD_CONTEXTS = 4096
SHARD_BYTES = 2 << 20

_POSITION_BITS = np.uint64(24)


def _contexts(length: int):
    """Arrow batches of (row, text) to the contexts of each text."""
    anchor = max(1, length // 4)
    within = length - anchor + 1

    def pieces(offs: np.ndarray, lo: int, hi: int) -> Iterator[tuple[int, int]]:
        """Byte ranges to handle at once; a very long text is cut, overlapping by a window less one."""
        a, b = int(offs[lo]), int(offs[hi])
        step = 4 * GROUP_BYTES
        if hi - lo > 1 or b - a <= step:
            yield a, b
        else:
            for at in range(a, b - length + 1, step):
                yield at, min(at + step + length - 1, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            data, offs = text_bytes(batch.column("text"))
            for lo, hi in row_groups(offs):
                for a, b in pieces(offs, lo, hi):
                    if b - a < length:
                        continue
                    part = data[a:b]
                    hashes = window_hashes(prefix_sums(part), anchor)
                    keys = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
                    least = sliding_minimum(keys, within)
                    ends = np.clip(offs[lo + 1:hi + 1], a, b) - a
                    crossing = np.zeros(len(part) + 2, np.int32)
                    np.add.at(crossing, np.maximum(ends - length + 1, 0), 1)
                    np.add.at(crossing, ends, -1)
                    # Windows of very short texts may be marked twice; any mark rules a window out.
                    starts = np.flatnonzero(np.cumsum(crossing[:len(least)]) == 0)
                    if not len(starts):
                        continue
                    places = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
                    new = np.flatnonzero((np.diff(places) != 0) | (np.diff(starts) != 1)) + 1
                    first = starts[np.r_[0, new]]
                    last = starts[np.r_[new - 1, len(starts) - 1]]
                    anchors = hashes[places[np.r_[0, new]]]
                    view = memoryview(np.ascontiguousarray(part))
                    digest = xxhash.xxh3_64_intdigest
                    contents = np.fromiter((digest(view[s:e]) for s, e in zip(first.tolist(), (last + length).tolist())),
                                           np.uint64, len(first))
                    owner = np.searchsorted(offs, first + a, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(rows[owner]),
                         pa.array(first + a - offs[owner]), pa.array((last - first + length).astype(np.int32))],
                        ["anchor", "content", "row", "start", "size"])

    return run


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order of their first ``depth`` bytes at least, and each one's rank.

    Larsson-Sadakane refinement: suffixes start in groups of equal first eight bytes.  Each
    round sorts only the groups that still have several members, by the rank of what
    follows, which doubles the compared length.
    """
    n = len(data)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = data
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(first, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1

    def regroup(places: np.ndarray, members: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Give members of a group the place of its first; return which are still tied."""
        starts = np.flatnonzero(fresh)
        rank[members] = np.repeat(places[starts], np.diff(np.r_[starts, len(members)]))
        return ~(fresh & np.r_[fresh[1:], True])

    ordered = first[order]
    tied = regroup(np.arange(n), order, np.r_[True, ordered[1:] != ordered[:-1]][:n])
    places, members = np.flatnonzero(tied), order[tied]
    reach = 8
    while reach < depth and len(members):
        follow = rank[np.minimum(members + reach, n)] + 1
        group = rank[members]
        by = np.argsort((group << 32) | follow, kind="stable")
        members, group, follow = members[by], group[by], follow[by]
        order[places] = members
        tied = regroup(places, members, np.r_[True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])])
        places, members = places[tied], members[tied]
        reach *= 2
    return order, rank


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it.

    Kasai's rule: a suffix shares at least one byte less with its neighbour than the suffix
    that starts a byte earlier.  It shares exactly one less wherever the bytes before the
    two are equal, so only the other places are compared, eight bytes at a time.
    """
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    places = np.arange(n)
    inherits = (places > 0) & (before > 0)
    inherits[inherits] = data[places[inherits] - 1] == data[before[inherits] - 1]
    # The neighbour of the earlier suffix must be the byte before this one's.
    inherits[1:] &= before[:-1] == before[1:] - 1
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~inherits & (before >= 0))
    tail = np.r_[data, np.zeros(8, np.uint8)]
    words = np.lib.stride_tricks.as_strided(tail, (n + 1, 8), (1, 1))
    reach = 0
    while len(open_):
        a, b = open_ + reach, before[open_] + reach
        equal = words[np.minimum(a, n)] == words[np.minimum(b, n)]
        run = np.where(equal.all(axis=1), 8, equal.argmin(axis=1))
        run = np.clip(n - np.maximum(a, b), 0, run)
        shared[open_] += run
        open_ = open_[run == 8]
        reach += 8
    last = np.maximum.accumulate(np.where(inherits, 0, places))
    return (shared[last] - (places - last))[order]


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its windows of ``length`` bytes that also start elsewhere in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offs = np.cumsum([0, *map(len, texts)])
    if not len(data):
        return [np.zeros(0, np.int64) for _ in texts]
    order, _ = suffix_order(data, length)
    shared = common_prefixes(data, order)
    owner = np.searchsorted(offs, order, side="right") - 1
    whole = order + length <= offs[owner + 1]
    # Suffixes that run over their text's end only pass on what their neighbours share.
    at = np.flatnonzero(whole)
    out = np.zeros(len(data), bool)
    if len(at) > 1:
        link = np.minimum.reduceat(shared, at[:-1] + 1)
        link[-1] = shared[at[-2] + 1:at[-1] + 1].min()
        equal = link >= length
        out[order[at[1:][equal]]] = True
        out[order[at[:-1][equal]]] = True
    return [np.flatnonzero(out[offs[i]:offs[i + 1]]) for i in range(len(texts))]


def _stretches(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts as maximal runs: first byte and size."""
    cut = np.flatnonzero(np.diff(starts) != 1) + 1
    first, last = starts[np.r_[0, cut]], starts[np.r_[cut - 1, len(starts) - 1]]
    return first, last - first + length


def _shards(length: int, shard_bytes: int):
    """Contexts sorted by anchor to the repeated stretches that their shard's suffixes show."""

    def solve(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        found = repeated_windows([x[3] for x in held], length)
        out: list[tuple[int, int, int]] = []
        for (_, row, start, _), starts in zip(held, found):
            if len(starts):
                first, size = _stretches(starts, length)
                out += [(row, start + f, s) for f, s in zip(first.tolist(), size.tolist())]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["row", "start", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        weight = 0
        for batch in batches:
            for x in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "start", "bytes"))):
                if weight > shard_bytes and held[-1][0] != x[0]:
                    yield from solve(held)
                    held, weight = [], 0
                held.append(x)
                weight += len(x[3])
        if held:
            yield from solve(held)

    return run


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the list of wanted contexts to the contexts' bytes."""
    names = ["anchor", "row", "start", "split", "bytes"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    for batch in batches:
        out: list[tuple] = []
        weight = 0
        for row, text, wanted in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("wanted")):
            raw = text.as_buffer().to_pybytes()
            for w in wanted.as_py():
                out.append((w["anchor"], row, w["start"], w["split"], raw[w["start"]:w["start"] + w["size"]]))
                weight += w["size"]
            if weight > 4 * GROUP_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)
                out, weight = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)


def _published(length: int):
    """Contexts to one row for each window: hash, text and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, raw in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "bytes"))):
                view = memoryview(raw)
                n = len(raw) - length + 1
                prints = np.fromiter((xxhash.xxh3_64_intdigest(view[i:i + length]) for i in range(n)), np.uint64, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints.view(np.int64)), pa.array(np.full(n, row)), pa.array(start + np.arange(n))],
                    ["print", "row", "start"])

    return run


def repeated_stretches(texts: DataFrame, length: int = LENGTH, shard_contexts: int = SHARD_CONTEXTS,
                       shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Stretches (row, start, size) of ``texts`` (row, text) made of windows that also start elsewhere.

    ``row`` is a 64-bit key that equal rows may share.  Stretches of one text may overlap.
    """
    ship_package(texts.sparkSession)
    contexts = staged(texts.where(F.octet_length("text") >= length).mapInArrow(
        _contexts(length), "anchor long, content long, row long, start long, size int"), "contexts")
    distinct = staged(contexts.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "size")).alias("sample"))
        .where(F.col("times") >= 1), "distinct-contexts")
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    copies = distinct.where("times > 1").select("anchor", "content")
    whole = contexts.join(copies, ["anchor", "content"], "left_semi").select(
        "row", "start", F.col("size").cast("long").alias("size"))

    wanted = (distinct.join(several, "anchor")
              .select("sample.*", "anchor", (F.col("kinds") > shard_contexts).alias("split"))
              .groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "size", "split")).alias("wanted")))
    cut = staged(texts.join(wanted, "row").mapInArrow(
        _cut_contexts, "anchor long, row long, start long, split boolean, bytes binary"), "compared-contexts")
    near = (cut.where("not split").repartition("anchor").sortWithinPartitions("anchor")
            .select("anchor", "row", "start", "bytes").mapInArrow(_shards(length, shard_bytes),
                                                                  "row long, start long, size long"))
    windows = cut.where("split").select("row", "start", "bytes").mapInArrow(
        _published(length), "print long, row long, start long")
    twice = windows.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    far = windows.join(twice, "print", "left_semi").select("row", "start", F.lit(length).cast("long").alias("size"))
    return whole.unionByName(near).unionByName(far)


def _without_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their repeated stretches to what is left."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            gone = merged = at = 0
            parts = []
            for start, size in sorted((x["start"], x["size"]) for x in found.as_py() or ()):
                if start > at or not merged:
                    parts.append(raw[at:start])
                    merged += 1
                    gone += size
                    at = start + size
                elif start + size > at:
                    gone += start + size - at
                    at = start + size
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            removed.append(gone)
            spans.append(merged)
        rest = [batch.column(c) for c in batch.schema.names if c not in ("text", "found")]
        names = [c for c in batch.schema.names if c not in ("text", "found")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            [*names, "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_contexts: int = SHARD_CONTEXTS,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per document its id, size in bytes, removed bytes and runs, and the bytes that stay.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty.
    Repeated rows each lose what they share, so exact copies of a long text all go.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    stretches = repeated_stretches(texts.select("row", "text"), length, shard_contexts, shard_bytes)
    found = stretches.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    joined = texts.join(found, "row", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "found")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_without_stretches,
                             f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that the corpus repeats: sizes and a digest of the rest."""
    kept = remove_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
