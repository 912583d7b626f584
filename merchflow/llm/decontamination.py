"""Benchmark items in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by placeholders.  Windows of
template tokens are looked up among those of the benchmark.  Each place of a document that
may hold an item is judged by itself.  There the replaced values must agree: wherever the
item repeats a value, the document must repeat its own.  That tells a re-parameterised
question from text that merely has the same shape.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import documents
from merchflow.llm.textarrays import mixed, prefix_sums, row_groups, slice_hashes, text_bytes
from merchflow.session import ship_package

WINDOW = 8
#: A document holds an item if this many of its tokens match, or this share of a shorter item.
MATCHED_TOKENS = 13
MATCHED_SHARE = 0.6
#: Share of an item's repeated values that the document must repeat in the same way.
CONSISTENT = 0.8
#: Tokens by which a few words put in or left out move the rest of an item.
SHIFT = 3
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l s sec min h hr hrs d day days week weeks month months year "
         "years second seconds minute minutes hour hours meter meters metre metres mile miles inch inches foot feet "
         "gram grams kilogram kilograms pound pounds liter liters litre litres percent degree degrees dollar dollars "
         "cent cents euro euros k mph kph w kw v j n pa hz").split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (0xA5A5000000000001, 0xA5A5000000000002, 0xA5A5000000000003))

#: Scripts without spaces between words (Thai, Lao, Tibetan, Burmese, Khmer, Chinese, Japanese), whose
#: signs are tokens by themselves, and their punctuation.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x9FFF),
            (0xF900, 0xFAFF), (0xFF00, 0xFF9F))
MARKS = ((0x3000, 0x3004), (0x3008, 0x3020), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF5B, 0xFF65))

_KIND = np.zeros(256, np.uint8)  # 0 between words, 1 letters, 2 digits
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


class Tokens:
    """Template tokens of the texts in one byte array: hash, value, first byte and text of each.

    A capital that begins a sentence may or may not be that of a name: ``hash`` keeps such
    words, and in ``bold`` they are names too.
    """

    def __init__(self, data: np.ndarray, offs: np.ndarray):
        n = len(data)
        lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
        lower[accented] += np.uint8(32)
        kind = _KIND[data]
        if n > 2:  # points and commas within numbers
            inner = np.flatnonzero(((data[1:-1] == 46) | (data[1:-1] == 44)) & (kind[:-2] == 2) & (kind[2:] == 2)) + 1
            kind[inner] = 2
        signs, widths, marks = _signs(data)
        for k in range(3):
            kind[signs[marks] + k] = 0
        edge = np.ones(n + 1, bool)
        edge[1:n] = kind[1:] != kind[:-1]
        edge[signs] = edge[signs + widths] = True
        edge[offs] = True
        at = np.flatnonzero(edge)
        starts, ends = at[:-1], at[1:]
        word = kind[starts] > 0 if n else np.zeros(0, bool)
        starts, ends = starts[word], ends[word]
        self.starts, self.text = starts, np.searchsorted(offs, starts, side="right") - 1
        self.value = slice_hashes(prefix_sums(lower), starts, ends)
        self.hash = self.bold = self.value.copy()
        if not len(starts):
            return
        number = kind[starts] == 2
        first = np.r_[True, self.text[1:] != self.text[:-1]]
        after_number = np.r_[False, number[:-1]] & ~first
        unit = after_number & ~number & np.isin(self.value, _unit_hashes())
        capital = (lower[starts] != data[starts]) | ((data[starts] == 0xC3) & (lower[np.minimum(starts + 1, n - 1)] != data[np.minimum(starts + 1, n - 1)]))
        second = np.minimum(starts + 1 + (data[starts] == 0xC3), n - 1)
        capital &= (ends - starts > 1) & (lower[second] == data[second])
        # A capital after a full stop or a line's end is no sign of a name.
        stops = np.r_[0, np.cumsum(np.isin(data, np.frombuffer(b".!?\n:;\"|", np.uint8)))]
        starts_sentence = first | (stops[starts] > stops[np.r_[0, ends[:-1]]])
        self.hash[number], self.hash[unit] = NUMBER, UNIT
        capital &= ~number & ~unit
        self.hash[capital & ~starts_sentence] = NAME
        self.bold = np.where(capital, NAME, self.hash)

    def windows(self, size: int, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First token and hash, in one of the tokens' forms, of every window that lies within one text."""
        n = len(form) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + form[i:i + n]
        whole = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return whole, mixed(total[whole])


def _signs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and width of every sign of a script without spaces, and whether it is punctuation."""
    at = np.flatnonzero(data >= 0xE0)
    at = at[at + 2 < len(data)]
    point = (data[at].astype(np.int64) & 15) << 12 | (data[at + 1].astype(np.int64) & 63) << 6 | data[at + 2] & 63
    wide = (data[at] >= 0xF0) & (data[at + 1] >= 0xA0) & (at + 3 < len(data))
    kept = wide.copy()
    for low, high in UNSPACED:
        kept |= (data[at] < 0xF0) & (point >= low) & (point <= high)
    marks = np.zeros(len(at), bool)
    for low, high in MARKS:
        marks |= ~wide & (point >= low) & (point <= high)
    return at[kept], 3 + wide[kept], marks[kept]


def _unit_hashes() -> np.ndarray:
    global _UNITS
    if _UNITS is None:
        data = np.frombuffer("".join(UNITS).encode(), np.uint8)
        ends = np.cumsum([len(u) for u in UNITS])
        _UNITS = np.sort(slice_hashes(prefix_sums(data), np.r_[0, ends[:-1]], ends))
    return _UNITS


_UNITS: np.ndarray | None = None


class Items:
    """The benchmark items of one block, by the hashes of their windows."""

    def __init__(self, ids: list, texts: list[str]):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offs = np.cumsum([0, *(len(t.encode()) for t in texts)])
        self.ids, tokens = ids, Tokens(data, offs)
        self.hash, self.value = tokens.hash, tokens.value
        # A sentence's first word is a name if it is one elsewhere in the item or begins several sentences.
        opening = tokens.bold != tokens.hash
        words, word = np.unique(mixed(tokens.value + tokens.text.astype(np.uint64)), return_inverse=True)
        signs = np.bincount(word, opening + 2 * (tokens.hash == NAME), len(words))
        self.slot = (tokens.hash != tokens.value) | opening & (signs[word] > 1)
        self.first = np.searchsorted(tokens.text, np.arange(len(ids) + 1))
        self.size = np.diff(self.first)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in {WINDOW, *(int(s) for s in np.unique(self.size) if 0 < s < WINDOW)}:
            found = []
            for form in (tokens.value, tokens.hash, tokens.bold):
                at, hashes = tokens.windows(width, form)
                own = (self.size[tokens.text[at]] == width) if width < WINDOW else np.ones(len(at), bool)
                placeholders = np.r_[0, np.cumsum(np.isin(form, [NUMBER, NAME, UNIT]))]
                # Shapes alone prove nothing; windows made mostly of values are found only word for word.
                own &= placeholders[at + width] - placeholders[at] <= (width // 2 if width > 2 else 0)
                found.append(np.rec.fromarrays([hashes[own], at[own]], names="hash,at"))
            known = np.unique(np.concatenate(found))
            if len(known):
                self.windows[width] = known["hash"].copy(), known["at"].copy()
        self.item = tokens.text


def _matches(items: Items):
    """Arrow batches of (doc_id, text) to the items that each text holds."""

    def occurrence(tokens: Tokens, item: int, at: list[tuple[int, int, int]]) -> tuple | None:
        """What one place of a document has of an item, from their common windows, the surest first."""
        aligned: dict[int, int] = {}
        for d, i, width in at:
            for k in range(width):
                aligned.setdefault(i + k, d + k)
        inside = np.array(sorted(aligned))
        there = np.array([aligned[i] for i in inside.tolist()])
        same = items.value[inside] == tokens.value[there]
        kept = same | items.slot[inside]  # another first word that is no name is no match
        size = int(items.size[item])
        if kept.sum() < (size if size < WINDOW else min(MATCHED_TOKENS, MATCHED_SHARE * size)):
            return None
        inside, there, same = inside[kept], there[kept], same[kept]
        slots = items.hash[inside] != items.value[inside]
        slots |= items.slot[inside] & np.isin(items.value[inside], items.value[inside[~same]])
        seen: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for mine, theirs in zip(items.value[inside[slots]].tolist(), tokens.value[there[slots]].tolist()):
            seen[mine][theirs] += 1
        agreeing = sum(max(x.values()) for x in seen.values())
        if agreeing < CONSISTENT * int(slots.sum()):
            return None
        return items.ids[item], len(inside), len(inside) / size, int((~same).sum())

    def pair(tokens: Tokens, item: int, at: set[tuple[int, int, int]]) -> tuple | None:
        """The fullest occurrence of an item in a document, from their common windows (document token, item token, width).

        Windows of one occurrence begin it at the same token of the document, or at near
        ones if words were put in or left out.  Every beginning is tried, first by itself.
        """
        size = int(items.size[item])
        hits = sorted(at, key=lambda hit: hit[0] - hit[1])
        begins = [d - i for d, i, _ in hits]
        found = []
        for begin in dict.fromkeys(begins):
            for shift in (0, SHIFT, size):
                near = hits[bisect_left(begins, begin - shift):bisect_right(begins, begin + shift)]
                if sum(width for _, _, width in near) < min(MATCHED_TOKENS, MATCHED_SHARE * size):
                    continue
                near.sort(key=lambda hit: abs(hit[0] - hit[1] - begin))
                if (x := occurrence(tokens, item, near)) is not None:
                    found.append(x)
                    break
        return max(found, key=lambda x: (x[1], -x[3]), default=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offs = text_bytes(batch.column("text"))
            out: list[tuple] = []
            for lo, hi in row_groups(offs):
                tokens = Tokens(data[offs[lo]:offs[hi]], offs[lo:hi + 1] - offs[lo])
                common: dict[tuple[int, int], set] = defaultdict(set)
                for (width, (known, place)), form in product(items.windows.items(), ("value", "hash", "bold")):
                    at, hashes = tokens.windows(width, getattr(tokens, form))
                    first = np.searchsorted(known, hashes)
                    hit = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes)
                    last = np.searchsorted(known, hashes[hit], side="right")
                    for d, a, b in zip(at[hit].tolist(), first[hit].tolist(), last.tolist()):
                        for i in place[a:b].tolist():
                            common[int(tokens.text[d]), int(items.item[i])].add((d, i, width))
                for (row, item), found in common.items():
                    if (x := pair(tokens, item, found)) is not None:
                        out.append((lo + row, *x))
            if out:
                rows, ids, matched, share, changed = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(ids), pa.array(matched, pa.int64()),
                     pa.array(share, pa.float64()), pa.array(changed, pa.int64())],
                    ["doc_id", "item_id", "matched_tokens", "matched_share", "changed_tokens"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of documents and benchmark items that they hold, verbatim or with other values.

    ``docs`` has doc_id and text, ``benchmark`` item_id (a long) and text.  The benchmark is
    searched for in blocks of bounded size, each in one pass over the documents without a
    shuffle.  Null and empty texts match nothing.  Items of one or two words, and
    those made mostly of numbers or names, are found only word for word.
    ``changed_tokens`` counts the matched tokens whose value differs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, matched_tokens long, matched_share double, changed_tokens long"
    items = benchmark.where("length(text) > 0").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = spark.createDataFrame([], schema)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = Items([r[0] for r in rows], [r[1] for r in rows])
        if block.windows:
            part = texts.mapInArrow(_matches(block), schema)
            found = part if k == 0 else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = benchmark_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
