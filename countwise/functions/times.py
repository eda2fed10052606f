"""Time helpers: epoch conversions, numeric time keys and text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countwise.functions.text import col_of

# The producer's capture-time label: year--month--day hour:minute:second.
PRODUCER_LABEL_FORMAT = "yyyy--MM--dd HH:mm:ss"

# Window text in published messages, as '[start, end]' with this format.
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_seconds_floor(c: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(col_of(c)) / F.lit(1_000_000)).cast("bigint")


def seconds_to_timestamp(seconds: str | Column) -> Column:
    """A timestamp from whole epoch seconds; NULL outside the years 1 to 9999."""
    c = col_of(seconds)
    return F.when(c.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(c))


def producer_label(c: str | Column) -> Column:
    """Render a timestamp as the producer's label, e.g. '2026--03--02 08:05:09'."""
    return F.date_format(col_of(c), PRODUCER_LABEL_FORMAT)


def window_text(start: str | Column, end: str | Column) -> Column:
    """'[start, end]' with both times as yyyy-MM-dd HH:mm:ss."""
    return F.concat(F.lit("["), F.date_format(col_of(start), WINDOW_TEXT_FORMAT), F.lit(", "),
                    F.date_format(col_of(end), WINDOW_TEXT_FORMAT), F.lit("]"))


def time_micros(c: str | Column) -> Column:
    """Microseconds since the epoch: an exact numeric key for any timestamp precision."""
    return F.unix_micros(col_of(c))


def rows_above_watermark(condition: Column, time: str) -> Column:
    """``condition AND time IS NOT NULL`` as a single predicate on ``time``.

    Spark pushes filters below a watermark unless they refer to its event
    time; a pushed filter would hide rows from the watermark, which must see
    every row.
    """
    return F.when(condition, F.col(time).isNotNull()).otherwise(F.lit(False))
