"""Near-duplicate documents by SimHash fingerprints, linked at a maximum bit distance.

Generalised pigeonhole: the 64 bits are grouped into parts, and part ``i`` gets a threshold
``t_i`` with ``sum(t_i + 1) = distance + 1``.  Two fingerprints within the distance then
agree on some part up to its threshold, so it is enough to compare fingerprints that meet
under a part's value.  Bits that vary together go into one part, which leaves the parts as
independent as they can be; the thresholds are chosen by dynamic programming on the
expected numbers of probes and candidates.

Equal fingerprints are folded first.  Within one part's value, links are gathered as a
spanning forest, so a group of thousands of near copies gives one link for each copy, not
one for each pair, and no link that joins two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import documents, staged
from merchflow.llm.textarrays import row_groups, text_bytes
from merchflow.operators.components import smallest_reachable
from merchflow.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Cost of comparing two fingerprints that met, as a share of the cost of one probe.
COMPARISON_COST = 0.01

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)


def _fingerprints(words: int):
    """Arrow batches of (doc_id, text) to (doc_id, fingerprint)."""
    digest = xxhash.xxh64_intdigest

    def shingle_hashes(raw: bytes) -> list[int]:
        parts = raw.lower().split()
        if not parts:
            return []
        joined = memoryview(b" ".join(parts))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        starts = np.r_[0, ends[:-1]]
        if len(parts) > words:
            starts, ends = starts[:1 - words or None], ends[words - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        return [digest(joined[s:e], _SEED) for s, e in zip(starts.tolist(), (ends - 1).tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offs = text_bytes(batch.column("text"))
            prints = np.zeros(batch.num_rows, np.uint64)
            for lo, hi in row_groups(offs):
                each = [shingle_hashes(data[offs[i]:offs[i + 1]].tobytes()) for i in range(lo, hi)]
                sizes = np.fromiter(map(len, each), np.int64, hi - lo)
                for a in range(0, hi - lo, 64):
                    n = sizes[a:a + 64]
                    flat = np.array([h for x in each[a:a + 64] for h in x], ">u8").view(np.uint8).reshape(-1, 8)
                    cell = np.repeat(np.arange(len(n)) * 2048, n)[:, None] + np.arange(8) * 256 + flat
                    counts = np.bincount(cell.ravel(), minlength=len(n) * 2048).reshape(len(n), 8, 256)
                    bits = (counts @ _BITS_OF_BYTE).reshape(len(n), 64) * 2 > n[:, None]
                    prints[lo + a:lo + a + len(n)] = np.packbits(bits, axis=1).view(">u8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint): a bit is set if it is set in over half of the text's shingle hashes.

    Words are separated by ASCII white space, A-Z are lower-cased, repeats count.  A text
    with fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _fingerprints(words), f"doc_id {kind}, fingerprint long")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints to how often each two bits are both set (one row per pair of bits)."""
    total = np.zeros((64, 64))
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
        for at in range(0, len(prints), 100_000):
            bits = np.unpackbits(prints[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel().astype(np.int64))],
                                     ["pair", "n"])


def grouped_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal 64 bits (0 the highest) to equal ``parts`` so that bits that vary together share one."""
    share = together / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tie = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    free, out = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [min(free)]
        free.remove(part[0])
        while len(part) < size:
            best = max(sorted(free), key=lambda b: tie[b, part].sum())
            part.append(best)
            free.remove(best)
        out.append(sorted(part))
    return out


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the least expected work for ``n`` fingerprints.

    Tries every number of parts up to ``distance + 1``.  A part of threshold -1 is not probed.
    """
    p = np.diag(together) / max(n, 1)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, distance + 2):
        groups = grouped_bits(together, n, parts)
        cost = []
        for bits in groups:
            apart = np.array([1.0])  # chance of 0, 1, 2 ... differing bits
            for b in bits:
                q = 2 * p[b] * (1 - p[b])
                apart = np.convolve(apart, [1 - q, q])
            cost.append([0.0] + [n * sum(comb(len(bits), i) for i in range(t + 1))
                                 + COMPARISON_COST * n * n / 2 * apart[:t + 1].sum() for t in range(distance + 1)])
        # least[s]: work and thresholds of the parts so far that use up s of distance + 1.
        least: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for c in cost:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (work, chosen) in least.items():
                for take in range(distance + 2 - used):
                    new = (work + c[take], [*chosen, take - 1])
                    if used + take not in step or new < step[used + take]:
                        step[used + take] = new
            least = step
        work, thresholds = least[distance + 1]
        if best is None or work < best[0]:
            best = (work, list(zip(groups, thresholds)))
    return best[1]


def _probes(plan: list[tuple[list[int], int]]):
    """Fingerprints to (part, value, fingerprint): the values under which each is looked up."""
    from itertools import combinations

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (bits, threshold) in enumerate(plan):
                mask = np.uint64(sum(1 << (63 - b) for b in bits))
                for flips in range(threshold + 1):
                    for chosen in combinations(bits, flips):
                        value = (prints & mask) ^ np.uint64(sum(1 << (63 - b) for b in chosen))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(prints), k, np.int32)), pa.array(value.view(np.int64)),
                             pa.array(prints.view(np.int64))], ["part", "value", "fingerprint"])

    return run


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` that connect all fingerprints that any such links connect."""
    left, out = prints, []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found = left[near]
                out += [(int(at), int(x)) for x in found]
                queue += list(found)
                left = left[~near]
    return out


def _links(distance: int):
    """Probes sorted by part and value to links between fingerprints that met."""

    def solve(value: np.ndarray, part: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = np.flatnonzero((np.diff(value) != 0) | (np.diff(part) != 0)) + 1
        starts, ends = np.r_[0, edge], np.r_[edge, len(value)]
        group = np.repeat(np.arange(len(starts)), ends - starts)
        sizes = ends - starts
        out: list[tuple[int, int]] = []
        # Small groups are compared all at once, by distance in the sorted rows.
        small = sizes <= 16
        inside = np.flatnonzero(small[group])
        for shift in range(1, 16):
            a = inside[inside + shift < len(value)]
            a = a[group[a] == group[a + shift]]
            if not len(a):
                break
            a = a[np.bitwise_count(prints[a] ^ prints[a + shift]) <= distance]
            out += zip(prints[a].tolist(), prints[a + shift].tolist())
        for k in np.flatnonzero(~small):
            members = np.unique(prints[starts[k]:ends[k]])
            if len(members) <= 4096:
                # Leave out, in one step, those that are near no other.
                near = np.zeros(len(members), np.int64)
                for at in range(0, len(members), 256):
                    near[at:at + 256] = (np.bitwise_count(members[at:at + 256, None] ^ members) <= distance).sum(axis=1)
                members = members[near > 1]
            out += spanning_links(members, distance)
        if out:
            pairs = np.array(out, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            if len(last):  # all groups but the last are whole
                cut = last[-1] + 1
                yield from solve(held[1][:cut], held[0][:cut], held[2][:cut].view(np.uint64))
                held = [x[cut:] for x in held]
        if held and len(held[0]):
            yield from solve(held[1], held[0], held[2].view(np.uint64))

    return run


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within ``distance`` of one another."""
    ship_package(distinct.sparkSession)
    together = np.zeros(4096)
    for r in distinct.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        together[r[0]] = r[1]
    plan = plan_parts(together.reshape(64, 64), distinct.count(), distance)
    probes = distinct.mapInArrow(_probes(plan), "part int, value long, fingerprint long")
    return (probes.repartition("part", "value").sortWithinPartitions("part", "value")
            .mapInArrow(_links(distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents linked directly or through others.

    ``component_id`` is the smallest doc_id of the component; documents without words all
    have fingerprint 0 and are linked like any others.  Null ids stay in the result and
    never name a component that has another id.
    """
    prints = staged(fingerprints(docs, words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = smallest_reachable(near_links(distinct.select("fingerprint"), distance)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
