"""Text comparison the way the source database compares text.

The source compares names, emails and search terms ignoring case and accents, with
trailing spaces insignificant in equality.  ``fold`` maps a string column to a key that
makes those comparisons plain binary ones, so equality, grouping, ``contains`` and sorting
stay inside Spark's generated code:

* lower case,
* combining marks removed and precomposed Latin letters replaced by their base letter,
* ``đ``/``Đ`` (which has no decomposition) read as ``d``.

The accent table is derived from Unicode decomposition for the Latin blocks rather than
written out by hand.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional (Vietnamese).
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))
# Letters with a stroke have no canonical decomposition but compare equal to their base.
_STROKED = {"đ": "d", "Đ": "d"}


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter), one character each, for ``translate``."""
    table: dict[str, str] = {}
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if base != ch and len(base) == 1 and base.isascii() and base.isalpha():
                table[ch] = base.lower()
    table.update(_STROKED)
    src, dst = "".join(table), "".join(table.values())
    assert len(src) == len(dst)
    return src, dst


ACCENTED, BASE_LETTERS = _accent_table()
_COMBINING_MARKS = "[̀-ͯ]"


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive key of a string (nulls stay null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(F.lower(c), _COMBINING_MARKS, ""), ACCENTED, BASE_LETTERS)


def fold_key(col: Column | str) -> Column:
    """Equality key: ``fold`` plus trailing spaces ignored (leading spaces still count)."""
    return F.rtrim(fold(col))


def contains_term(col: Column | str, term: str) -> Column:
    """True when the trimmed ``term`` occurs in ``col`` ignoring case and accents.

    ``%`` and ``_`` are literal characters; a null column never matches.
    """
    needle = fold(F.lit(term.strip()))
    return F.coalesce(F.contains(fold(col), needle), F.lit(False))


def search_any(columns: list[str], term: str | None) -> Column | None:
    """OR of ``contains_term`` over ``columns``; ``None`` when the term is blank (no filter)."""
    if term is None or not term.strip():
        return None
    cond = F.lit(False)
    for c in columns:
        cond = cond | contains_term(c, term)
    return cond
