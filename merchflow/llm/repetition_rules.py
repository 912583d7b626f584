"""Quality rules for texts that are short or repeat themselves.

Each text is measured in numpy: its words are hashed once, and rolling sums of the word
hashes give every n-gram of several lengths.  The characters that lie inside n-grams or lines
seen before in the same text are its repetition coverage; a text over the limit for any of
them is dropped.  Boilerplate repeats long n-grams, keyword spam short ones, so the limits
fall as the n-grams get longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import documents
from merchflow.llm.textarrays import mixed, prefix_sums, row_groups, slice_hashes, text_bytes
from merchflow.session import ship_package

#: Largest share of a text's characters inside repeated n-grams of each length (in words).  One
#: repeated line doesn't condemn a short text: a page may quote its title once.
NGRAM_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of its characters inside repeated lines.
LINE_LIMIT = 0.20
#: Fewest words, and the most words (in percent) inside windows of WINDOW words that stand twice.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_STEP = np.uint64(0x9FB21C651E98DF25)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _seen_twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` stood before, and which stand again later."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    before, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[same + 1]] = True
    later[order[same]] = True
    return before, later


def _covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Words that lie in a window of ``width`` words whose start is marked."""
    edges = np.zeros(len(starts) + width, np.int32)
    edges[:len(starts)] += starts
    edges[width:] -= starts
    return np.cumsum(edges)[:len(starts)] > 0


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Figures of each text in ``data`` (UTF-8 bytes); text ``i`` ends where ``i + 1`` begins."""
    rows = len(bounds) - 1
    ink = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(ink & (edge[:-1] | np.r_[True, ~ink[:-1]])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(ink & (edge[1:] | np.r_[~ink[1:], True])) + 1 if len(data) else starts
    letters = np.r_[0, np.cumsum(ink & ((data & 0xC0) != 0x80))]
    symbols = np.r_[0, np.cumsum(_IS_SYMBOL[data])]
    sums = prefix_sums(data)
    doc = np.searchsorted(bounds, starts, side="right") - 1
    chars = letters[ends] - letters[starts]
    own = mixed(np.arange(rows, dtype=np.uint64) + np.uint64(1))
    total = letters[bounds[1:]] - letters[bounds[:-1]]
    out = {"n_words": np.bincount(doc, minlength=rows), "word_chars": total,
           "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]]}

    # A line begins where a text does and after every line feed; only lines with a word count.
    feeds = np.flatnonzero(data == 10) + 1
    nonempty = bounds[:-1][np.diff(bounds) > 0]
    line = np.unique(np.r_[nonempty, feeds[~edge[feeds]]])
    until = np.r_[line[1:], len(data)]
    until = until - (data[until - 1] == 10)
    inked = letters[until] > letters[line]
    line, until = line[inked], until[inked]
    of = np.searchsorted(bounds, line, side="right") - 1
    again, _ = _seen_twice(slice_hashes(sums, line, until) ^ own[of])
    out["n_dup_lines"] = np.bincount(of[again], minlength=rows)
    size = np.maximum(total, 1)
    worst = np.bincount(of[again], (letters[until] - letters[line])[again], rows) / size / LINE_LIMIT

    word = slice_hashes(sums, starts, ends)
    rolling = word ^ own[doc]
    out["n_repeat_words"] = np.zeros(rows, np.int64)
    for n in range(2, max(max(NGRAM_LIMITS), WINDOW) + 1):
        if len(word) < n:
            break
        rolling = mixed(rolling[:-1] * _STEP + word[n - 1:])
        if n not in NGRAM_LIMITS and n != WINDOW:
            continue
        within = np.flatnonzero(doc[:len(rolling)] == doc[n - 1:])
        before, later = _seen_twice(rolling[within])
        marks = np.zeros(len(word), bool)
        if n in NGRAM_LIMITS:
            marks[within] = before
            inside = _covered(marks, n)
            worst = np.maximum(worst, np.bincount(doc[inside], chars[inside], rows) / size / NGRAM_LIMITS[n])
        if n == WINDOW:
            marks[within] = before | later
            out["n_repeat_words"] = np.bincount(doc[_covered(marks, n)], minlength=rows)
    out["repetition"] = worst
    return out


_LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (doc_id, text) to each document's figures."""
    for batch in batches:
        data, offs = text_bytes(batch.column("text"))
        groups = [measure(data[offs[lo]:offs[hi]], offs[lo:hi + 1] - offs[lo]) for lo, hi in row_groups(offs)]
        if groups:
            columns = [pa.array(np.concatenate([g[c] for g in groups]).astype(np.int64)) for c in _LONGS]
            worst = pa.array(np.concatenate([g["repetition"] for g in groups]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, worst],
                                             ["doc_id", *_LONGS, "repetition"])


def judge(docs: DataFrame) -> DataFrame:
    """The figures of every row of ``docs`` (doc_id, text), and whether the rules keep it.

    Words are separated by ASCII white space.  ``word_chars`` are the code points in words,
    ``n_dup_lines`` the lines equal to an earlier one, ``n_repeat_words`` the words in windows
    of 8 that stand at least twice.  ``base_failed`` marks texts under 20 words or with over
    30 % of such words.  ``repetition`` is the largest repetition coverage as a multiple of its
    limit; ``kept`` needs at most 1 and no ``base_failed``.

    Null and empty texts have figures of 0 and fail.  Repeated rows are judged one by one,
    very long texts whole; other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    figures = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _measured, f"doc_id {kind}, {', '.join(f'{c} long' for c in _LONGS)}, repetition double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return figures.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("repetition") <= 1))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length and repetition figures, and whether the quality rules keep it."""
    return judge(documents(spark, folder))
