"""Packing of documents into training sequences with a controlled mixture of sources.

Every source is a queue of tokens.  Sequences are filled by deficit round-robin: each queue
adds its target share of a sequence to what it is owed, gives the whole tokens of that and
carries the rest on.  What a queue has given by the end of any sequence follows from the
sequence's number and the queues' totals alone, so any task can tell where any document is
cut, and deficits carry across tasks without a task waiting for another.

With targets other than the natural shares some queue runs dry first; from there on the
others fill its place in proportion to their targets.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.llm.staging import broadcast_if_small, documents, staged
from merchflow.session import ship_package

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
#: Sources with a queue of their own, largest first, besides those with a target; all others share one more queue.
QUEUES = 64
#: Tokens of the shared queue that one task puts in order.
SLICE_TOKENS = 1 << 25
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 900_000
#: New words that are encoded as one text.
TOGETHER = 100


#: Separators that ``str.split`` takes for white space and tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{SEPARATORS}]+")


def words_of(text: str) -> list[str]:
    """The parts of a text between white space as tokenizers see it."""
    return _WORD.findall(text) if any(x in text for x in SEPARATORS) else text.split()


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and never merge across it.

    A word's ids don't depend on its neighbours then, so each word is encoded once and its
    ids are looked up afterwards.  New words are encoded together, with a bar between them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Tokens such as <|endoftext|> match anywhere, also within words.
        self.markers = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bar = self.encode(["|"])[0][0]
        self.places: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Append the ids of new words."""
        plain = [w for w in words if "|" not in w]
        barred = [w for w in words if "|" in w]
        # Tokenizers take longer for a byte of a long text than for one of a short text.
        joined = [" | ".join([*plain[at:at + TOGETHER], ""]) for at in range(0, len(plain), TOGETHER)]
        ids = np.fromiter(chain.from_iterable(self.encode(joined)), np.uint32)
        bars = ids == self.bar
        parts, sizes = [ids[~bars]], [np.diff(np.flatnonzero(bars), prepend=-1) - 1]
        for ids in self.encode(barred):
            parts.append(np.array(ids, np.uint32))
            sizes.append(np.array([len(ids)]))
        for w in plain + barred:
            self.places[w] = len(self.places)
        self.ids = np.concatenate([self.ids, *parts])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        marked = [i for i, t in enumerate(texts) if any(m in t for m in self.markers)]
        if marked:
            whole = dict(zip(marked, self.encode([texts[i] for i in marked])))
            rest = self(["" if i in whole else t for i, t in enumerate(texts)])
            return [np.array(whole[i], np.uint32) if i in whole else ids for i, ids in enumerate(rest)]
        words = [words_of(t) for t in texts]
        if len(self.places) > REMEMBERED_WORDS:
            self.places, self.starts, self.ids = {}, self.starts[:1], self.ids[:0]
        new = set(chain.from_iterable(words)).difference(self.places)
        if new:
            self.learn(list(new))
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        size = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(size)
        flat = self.ids[np.repeat(self.starts[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(flat, np.r_[0, ends][np.cumsum(counts)][:-1])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _tokens(path: str):
    """Arrow batches of (doc_id, source, text) to token ids, with the tokens of the source before them in the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, before = word_encoder(path), TaskContext.get().partitionId(), {}
        for batch in batches:
            sizes = batch.column("text").nbytes // max(batch.num_rows, 1) + 1
            step = max(1, (2 << 20) // sizes)
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                ids = [np.append(x, END_OF_TEXT).astype("<u4") for x in encoder(some.column("text").to_pylist())]
                earlier = []
                for source, x in zip(some.column("source").to_pylist(), ids):
                    earlier.append(before.get(source, 0))
                    before[source] = earlier[-1] + len(x)
                small = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"w" + x.tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("source"), pa.array([part] * len(ids), pa.int32()),
                     pa.array(earlier, pa.int64()), pa.array(map(len, ids), pa.int64()), pa.array(small, pa.binary())],
                    ["doc_id", "source", "part", "before", "doc_tokens", "ids"])

    return run


class Mixture:
    """How many tokens each queue has given by any point of the packed stream.

    ``totals`` are the queues' tokens; ``targets`` their shares of a sequence, by default
    those of their totals.  Integers of any size keep the arithmetic exact.
    """

    def __init__(self, totals: list[int], targets: list[float] | None = None):
        self.totals = totals
        self.stages: list[tuple[int, list[int], list[int]]] = []  # first token, given before, given within
        left, at = list(totals), 0
        while any(left):
            given = [0] * len(totals)
            if targets is None:
                given = list(left)
            else:
                rates = [max(t, 1e-9) if n else 0 for t, n in zip(targets, left)]
                dry = min((i for i, n in enumerate(left) if n), key=lambda i: left[i] / rates[i])
                given = [min(n, int(r * left[dry] / rates[dry])) for n, r in zip(left, rates)]
                given[dry] = left[dry]
            self.stages.append((at, [t - n for t, n in zip(totals, left)], given))
            left = [n - g for n, g in zip(left, given)]
            at += sum(given)
        self.size = at
        self.given = lru_cache(maxsize=50_000)(self._given)

    def _given(self, tokens: int) -> list[int]:
        """Tokens of each queue among the first ``tokens`` of the stream."""
        if tokens >= self.size:
            return self.totals
        first, before, within = next(s for s in reversed(self.stages) if s[0] <= tokens)
        out, open_, weight = [], tokens - first, sum(within)
        for b, g in zip(before, within):
            # Each queue takes its share of what the queues before it left open, which
            # never shrinks as the stream goes on.
            take = open_ * g // weight if weight else 0
            out.append(b + take)
            open_, weight = open_ - take, weight - g
        return out

    def pieces(self, queue: int, start: int, size: int, width: int) -> Iterator[tuple[int, int, int, int]]:
        """Where tokens ``start`` to ``start + size`` of a queue go: (from, tokens, sequence, offset)."""
        at, end = start, start + size
        low, high = 0, -(-self.size // width)
        while high - low > 1:  # the last sequence before which at most ``start`` were given
            mid = (low + high) // 2
            if self.given(mid * width)[queue] <= start:
                low = mid
            else:
                high = mid
        while at < end:
            now, then = self.given(low * width), self.given((low + 1) * width)
            if then[queue] > at:
                take = min(end, then[queue]) - at
                yield at - start, take, low, sum(then[:queue]) - sum(now[:queue]) + at - now[queue]
                at += take
            low += 1


def _placed(mixture: tuple[list[int], list[float] | None], width: int, with_ids: bool):
    """Documents with their places in the queues to their pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = Mixture(*mixture)
        for batch in batches:
            rows: list[tuple] = []
            for i, (queue, start, raw) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("queue", "at", "ids")))):
                ids = np.frombuffer(raw, "<u4", offset=1) if len(raw) % 2 else np.frombuffer(raw, "<u2").astype("<u4")
                for first, size, sequence, offset in mix.pieces(queue, start, len(ids), width):
                    piece = ids[first:first + size].tobytes()
                    rows.append((i, first, size, zlib.crc32(piece), len(ids), sequence, offset,
                                 *([piece] if with_ids else [])))
            if rows:
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(cols[0])), *(pa.array(c, pa.int64()) for c in cols[1:7]),
                     *(pa.array(c, pa.binary()) for c in cols[7:])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                     *(["ids"] if with_ids else [])])

    return run


def interleaved(docs: DataFrame, tokens: int) -> DataFrame:
    """``docs`` with ``at`` counted along one queue, in which their sources take turns in proportion to their tokens.

    A document's turn is its relative position in its source.  Sources differ in which point
    of a document counts, so that those with a single document don't all meet in one place.
    """
    point = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(1 << 20)
    turns = docs.withColumn("turn", (F.col("at") + point * F.col("doc_tokens")) / F.col("total")).withColumn(
        "slice", F.floor(F.col("turn") * -(-tokens // SLICE_TOKENS)))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = turns.groupBy("slice").agg(F.sum("doc_tokens").alias("n")).select(
        "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("slice").orderBy("turn", "source", "at").rowsBetween(Window.unboundedPreceding, -1)
    return (turns.withColumn("before", F.coalesce(F.sum("doc_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(firsts), "slice").withColumn("at", F.col("first") + F.col("before")).select(docs.columns))


def pack(docs: DataFrame, tokenizer: str, targets: dict[str, float] | None = None, width: int = SEQUENCE_TOKENS,
         with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text, source) that fill sequences of ``width`` tokens.

    ``tokenizer`` is the path of a tokenizers file.  Each document ends with END_OF_TEXT, so
    an empty or null text is one token.  Documents without a source form a source of their
    own.  Only the last sequence can be short.  ``targets`` gives sources other shares of a
    sequence than they have of all tokens; unnamed sources get none until the rest is packed.
    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if
    asked for, ids (little-endian 32-bit).
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = staged(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                                F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _tokens(tokenizer), f"doc_id {kind}, source string, part int, before long, doc_tokens long, ids binary"),
        "tokens")
    sizes = staged(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")), "queue-sizes")
    largest = [tuple(r) for r in sizes.groupBy("source").agg(F.sum("n").alias("n"))
               .orderBy(F.desc(F.col("source").isin(list(targets or {}))), F.desc("n"), "source")
               .limit(QUEUES + len(targets or {})).collect()]
    rest = (sizes.agg(F.sum("n")).first()[0] or 0) - sum(n for _, n in largest)
    totals = [n for _, n in largest] + [rest]
    shares = None if targets is None else [targets.get(s, 0.0) for s, _ in largest] + [0.0]
    queues = docs.sparkSession.createDataFrame([(s, i) for i, (s, _) in enumerate(largest)], "source string, queue int")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(F.broadcast(queues), "source", "left").select(
        "source", "part", F.coalesce("queue", F.lit(len(largest))).alias("queue"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
        F.sum("n").over(Window.partitionBy("source")).alias("total"))
    placed = tokens.join(broadcast_if_small(starts), ["source", "part"]).select(
        "doc_id", "source", "queue", "total", "doc_tokens", (F.col("first") + F.col("before")).alias("at"), "ids")
    if rest:
        own = F.col("queue") < len(largest)
        placed = placed.where(own).unionByName(interleaved(placed.where(~own), rest))
    placed = placed.select("doc_id", "queue", "at", "ids")
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids binary" * with_ids)
    return placed.mapInArrow(_placed((totals, shares), width, with_ids), schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) from the pieces of ``pack``: each sequence's tokens in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(
        ordered, F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(documents(spark, folder), default_tokenizer(), with_ids=False)
