"""Strict integer parsing.

Spark's casts are lenient in places (they trim, and outside ANSI mode they
truncate '3.5' to 3), so text is first checked against the integer grammar
and only then cast with ``try_cast``, which turns overflow into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countwise.functions.text import col_of, strip_outer_space

# An optional sign followed by decimal digits; leading zeros allowed.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def is_signed_digits(c: str | Column) -> Column:
    return col_of(c).rlike(SIGNED_DIGITS)


def parse_long(c: str | Column, strip: bool = False) -> Column:
    """Text to bigint, NULL unless it is a signed integer within 64 bits."""
    text = strip_outer_space(c) if strip else col_of(c)
    return F.when(is_signed_digits(text), text.try_cast("bigint"))


def parse_decimal38(c: str | Column, strip: bool = False) -> Column:
    """Text to decimal(38,0), NULL unless a signed integer of at most 38 digits."""
    text = strip_outer_space(c) if strip else col_of(c)
    return F.when(is_signed_digits(text), text.try_cast("decimal(38,0)"))
