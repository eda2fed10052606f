"""Word counts over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import words
from countwise.sources.tables import read_table

# Token frequencies: split on single spaces, empty tokens kept as ''.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""

# Token frequencies without the empty token.
WORD_COUNT_NONEMPTY_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the text files (one row per line, blank lines included)."""
    return read_table(spark, tables, "text_lines").select("value")


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency of every token of every line; columns ``word, count``."""
    return words.word_count(lines(spark, tables))


def word_count_nonempty(spark: SparkSession, tables: str) -> DataFrame:
    """Token frequencies with empty tokens left out; columns ``word, count``."""
    return words.word_count(lines(spark, tables), keep_empty=False)
