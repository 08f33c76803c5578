"""Text comparison the way the clinical systems compare it.

The source database compares text ignoring case and trailing blanks.  All
jobs therefore compare, deduplicate and group descriptive text on ``fold``
and show the smallest original spelling of each group.  Identifiers (spell,
patient, order ids) are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Lower case with trailing blanks removed; NULL stays NULL."""
    return F.lower(F.rtrim(col(c)))


def folded_value(text: str) -> str:
    """``fold`` applied to a Python literal."""
    return text.rstrip(" ").lower()


def text_eq(c: str | Column, text: str) -> Column:
    """``c`` equals ``text`` ignoring case and trailing blanks (NULL is never equal).

    The explicit NULL test lets the scan skip data holding no value at all.
    """
    return col(c).isNotNull() & (fold(c) == F.lit(folded_value(text)))


def text_in(c: str | Column, texts: Iterable[str]) -> Column:
    return col(c).isNotNull() & fold(c).isin([folded_value(t) for t in texts])


def text_contains(c: str | Column, text: str) -> Column:
    return fold(c).contains(folded_value(text))


def text_endswith(c: str | Column, text: str) -> Column:
    return fold(c).endswith(folded_value(text))


def text_like(c: str | Column, pattern: str) -> Column:
    """SQL LIKE ignoring case and trailing blanks of the value."""
    return fold(c).like(pattern.lower())


def null_safe_text_eq(c: str | Column, text: str | None) -> Column:
    """Equality ignoring case and trailing blanks where NULL matches only NULL."""
    if text is None:
        return col(c).isNull()
    return F.coalesce(text_eq(c, text), F.lit(False))
