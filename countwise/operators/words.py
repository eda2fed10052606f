"""Word counting.

Tokens are split on the single ASCII space and compared exactly: case,
punctuation and Unicode form are kept, and no normalization is applied.
The count is a grouped count, so Spark combines partial counts on the map
side before the shuffle; a word that makes up a large share of all tokens
costs one row per task, not one row per occurrence, in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions.text import split_on_space


def tokens(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = (),
           keep_empty: bool = True) -> DataFrame:
    """One row per token (column ``word``); NULL lines give no tokens."""
    out = lines.where(F.col(col).isNotNull()).select(*keep, F.explode(split_on_space(col)).alias("word"))
    if not keep_empty:
        out = out.where(F.col("word") != "")
    return out


def word_count(lines: DataFrame, col: str = "value", keep_empty: bool = True,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Frequency of every token: columns ``*by, word, count``.

    Empty tokens (from blank lines and leading, trailing or repeated spaces)
    count as the word '' unless ``keep_empty`` is false.
    """
    return tokens(lines, col, keep=by, keep_empty=keep_empty).groupBy(*by, "word").count()


def message_count(messages: DataFrame, col: str = "text") -> DataFrame:
    """Count whole messages by their exact text; NULL is one group."""
    return messages.groupBy(col).count()


def keyed_count_message(counts: DataFrame, col: str = "text") -> DataFrame:
    """Render counts as key = text, value = 'text:count'; both NULL for NULL text."""
    return counts.select(F.col(col).alias("key"),
                         F.concat(F.col(col), F.lit(":"), F.col("count").cast("string")).alias("value"))
