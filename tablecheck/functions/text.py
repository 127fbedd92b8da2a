"""Text normalisation used by rules, key comparison and id repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.functions.numbers import ASCII_WHITESPACE

# Characters removed around an id before matching it to the registry:
# ASCII whitespace plus the no-break space U+00A0.
ID_PADDING = ASCII_WHITESPACE + "\u00a0"
NON_BREAKING_HYPHEN = "\u2011"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and NBSP stay)."""
    return F.trim(_col(c))


def ascii_trim(c: str | Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def clean_word(c: str | Column) -> Column:
    """A code word without outer spaces, tabs and no-break spaces, in upper case."""
    return F.upper(F.btrim(_col(c), F.lit(" \t\u00a0")))


def canonical_id(c: str | Column) -> Column:
    """Canonical spelling of a distributor id: padding removed, upper case,
    non-breaking hyphens replaced by '-'."""
    trimmed = F.btrim(_col(c), F.lit(ID_PADDING))
    return F.upper(F.replace(trimmed, F.lit(NON_BREAKING_HYPHEN), F.lit("-")))
