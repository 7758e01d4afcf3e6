"""Case- and accent-insensitive text keys.

Text in the layoff and staff tables is compared the way a case- and
accent-insensitive collation compares it: ``'Alder'``, ``'alder'`` and
``'Àlder'`` are one value, while spaces still count (``' Alder'`` differs).

Spark can express this with ``collate(col, 'UNICODE_CI_AI')``, but collated
keys force sort-based aggregation and cost an ICU collation key per row.  We
instead compute an explicit *fold key*: ``lower`` followed by a one-to-one
``translate`` of accented Latin letters to their base letter.  The key is a
plain string, so grouping and joining on it stay in hash aggregation, hash
joins and whole-stage code generation.  Accents written as combining marks
behind their letter are removed, which makes the folded text shorter than the
original; ``locate_ci`` still counts positions in the original.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_table() -> tuple[str, str]:
    """Build the accent-folding table by rule from Unicode decompositions.

    Every letter in Latin-1 Supplement, Latin Extended-A/B (U+00C0 to U+024F)
    and Latin Extended Additional (U+1E00 to U+1EFF) whose canonical decomposition starts with an ASCII letter maps to
    that letter in lower case.
    """
    src: list[str] = []
    dst: list[str] = []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = decomposed[0]
        if len(decomposed) > 1 and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    # Letters written with a stroke have no decomposition but collate as
    # their base letter: O/o with stroke, D/d with stroke, H/h with stroke,
    # L/l with stroke, T/t with stroke.
    stroked = "ØøĐđĦħŁłŦŧ"
    plain = "ooddhhlltt"
    src.extend(stroked)
    dst.extend(plain)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()
_PY_FOLD = str.maketrans(FOLD_FROM, FOLD_TO)
# Combining accents, as in an ``e`` followed by U+0301.
_MARKS = "[\u0300-\u036f]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Case- and accent-insensitive key of a text column (NULL stays NULL).

    Pure-ASCII text (one byte per character) needs only ``lower``; the
    per-character translation runs only on the rest, which keeps the common
    case as cheap as a plain ``lower``.
    """
    col = _col(c)
    lowered = F.lower(col)
    return F.when(F.length(col) == F.octet_length(col), lowered).otherwise(
        F.regexp_replace(F.translate(lowered, FOLD_FROM, FOLD_TO), _MARKS, "")
    )


def fold_text(s: str) -> str:
    """The same fold applied to a Python literal (patterns, lookup names)."""
    return re.sub(_MARKS, "", s.lower().translate(_PY_FOLD))


def like_ci(c: str | Column, pattern: str) -> Column:
    """SQL ``LIKE`` that ignores case and accents (``%`` and ``_`` wildcards)."""
    return fold(c).like(fold_text(pattern))


def contains_ci(c: str | Column, fragment: str) -> Column:
    """Substring test that ignores case and accents."""
    return fold(c).contains(fold_text(fragment))


def equals_ci(c: str | Column, text: str) -> Column:
    """Equality with a literal, ignoring case and accents; spaces count."""
    return fold(c) == F.lit(fold_text(text))


def locate_ci(fragment: str, c: str | Column) -> Column:
    """1-based position of ``fragment`` ignoring case and accents; 0 if absent."""
    col = _col(c)
    place = F.instr(fold(col), fold_text(fragment))
    # Where marks were removed, the place is the shortest start of the original that folds to as many characters.
    starts = F.filter(F.sequence(F.lit(1), F.length(col)), lambda k: F.length(fold(col.substr(F.lit(1), k))) >= place)
    return F.when((place > 0) & (F.length(fold(col)) < F.length(col)), F.get(starts, F.lit(0))).otherwise(place)


def concat_strict(*parts: str | Column) -> Column:
    """Concatenate; the result is NULL when any part is NULL."""
    return F.concat(*[_col(p) for p in parts])
