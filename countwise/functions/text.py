"""Text column helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_space(c: str | Column) -> Column:
    """Split on the single ASCII space only; empty tokens are kept.

    Tabs, no-break spaces and other white space stay inside tokens.  Leading,
    trailing and repeated spaces give empty strings, and an empty line gives
    one empty token.
    """
    return F.split(col_of(c), " ", -1)


def split_fields(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields."""
    return F.split(col_of(c), re.escape(sep), -1)


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware (tabs, CR, NBSP)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for empty or white-space-only text."""
    return ~col_of(c).rlike(r"(?U)\S")
