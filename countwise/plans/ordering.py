"""Top-N, numbered sort and two-key sort jobs over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import ordering
from countwise.session import join_path, new_work_dir
from countwise.sources.files import write_text
from countwise.sources.tables import read_table

# The five largest numeric third fields of four-field comma records.
TOP_N_SCORES_SQL = """
WITH rec AS (
  SELECT regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS s
  FROM (SELECT string_split(value, ',') AS f FROM record_lines) WHERE len(f) = 4),
scored AS (SELECT TRY_CAST(s AS BIGINT) AS score FROM rec WHERE regexp_full_match(s, '[+-]?[0-9]+'))
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS position, score
FROM scored WHERE score IS NOT NULL ORDER BY score DESC LIMIT 5
"""

# The five largest third fields compared as text.
TOP_N_SCORES_AS_TEXT_SQL = """
WITH rec AS (SELECT f[3] AS score FROM (SELECT string_split(value, ',') AS f FROM record_lines) WHERE len(f) = 4)
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS position, score
FROM rec ORDER BY score DESC LIMIT 5
"""

# All integers ascending, numbered from 1.
NUMBERED_SORT_SQL = """
WITH t AS (SELECT regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS s FROM number_lines
           WHERE regexp_matches(value, '\\S')),
v AS (SELECT TRY_CAST(s AS BIGINT) AS value FROM t WHERE regexp_full_match(s, '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY value) AS position, value FROM v WHERE value IS NOT NULL
"""

# Integers of up to 38 digits ascending, numbered from 1.
NUMBERED_SORT_BIG_INTEGERS_SQL = """
WITH t AS (SELECT regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS s FROM number_lines
           WHERE regexp_matches(value, '\\S')),
v AS (SELECT TRY_CAST(s AS DECIMAL(38,0)) AS value FROM t WHERE regexp_full_match(s, '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY value) AS position, value FROM v WHERE value IS NOT NULL
"""

# Key-pair lines by first key, then second key, both descending as numbers;
# equal key pairs in line order.
SECONDARY_SORT_SQL = """
WITH p AS (SELECT line_id, value, string_split(value, ' ') AS f FROM pair_lines),
k AS (SELECT line_id, value,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS first_key,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS second_key
      FROM p WHERE len(f) >= 2)
SELECT row_number() OVER (ORDER BY first_key DESC, second_key DESC, line_id) AS position,
       first_key, second_key, value AS line
FROM k WHERE first_key IS NOT NULL AND second_key IS NOT NULL
"""

# Key-pair lines by both fields descending as text; equal pairs in line order.
SECONDARY_SORT_TEXT_KEYS_SQL = """
WITH p AS (SELECT line_id, value, string_split(value, ' ') AS f FROM pair_lines)
SELECT row_number() OVER (ORDER BY f[1] DESC, f[2] DESC, line_id) AS position,
       f[1] AS first_key, f[2] AS second_key, value AS line
FROM p WHERE len(f) >= 2
"""


def top_n_scores(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The ``n`` largest numeric scores: ``position int, score bigint``."""
    recs = ordering.scored_records(read_table(spark, tables, "record_lines").select("value"))
    top = ordering.top_n(recs, "score", n)
    return top.select(F.col("position").cast("int"), "score")


def top_n_scores_as_text(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The ``n`` largest third fields compared as text: ``position int, score string``."""
    recs = ordering.scored_records(read_table(spark, tables, "record_lines").select("value"), numeric=False)
    top = ordering.top_n(recs, "score", n)
    return top.select(F.col("position").cast("int"), "score")


def _numbered(spark: SparkSession, tables: str, big: bool, job: str) -> DataFrame:
    out = new_work_dir(spark, job)
    lines = read_table(spark, tables, "number_lines").select("line_id", "file_name", "value")
    parsed = ordering.parse_integer_lines(lines, big=big)
    parsed.where(F.col("reject_reason").isNotNull()).select("file_name", "line_id", "value", "reject_reason") \
        .write.mode("overwrite").parquet(join_path(out, "rejected"))
    accepted = parsed.where(F.col("reject_reason").isNull()).select("line_id", F.col("value_parsed").alias("value"))
    numbered = ordering.numbered_sort(accepted, tiebreak=["line_id"])
    write_text(numbered.select(ordering.position_line(numbered).alias("line")), "line", join_path(out, "sorted"))
    return numbered


def numbered_sort(spark: SparkSession, tables: str) -> DataFrame:
    """All integers within 64 bits ascending, numbered from 1: ``position, value``.

    Rejected lines go to ``rejected/`` with their file name; the numbered
    values are written as '(position, value)' lines to ``sorted/``, ordered
    within and across part files.
    """
    return _numbered(spark, tables, big=False, job="numbered_sort")


def numbered_sort_big_integers(spark: SparkSession, tables: str) -> DataFrame:
    """As ``numbered_sort`` for integers of up to 38 digits: value decimal(38,0)."""
    return _numbered(spark, tables, big=True, job="numbered_sort_big_integers")


def _secondary(spark: SparkSession, tables: str, numeric: bool, job: str) -> DataFrame:
    out = new_work_dir(spark, job)
    lines = read_table(spark, tables, "pair_lines").select("line_id", "value")
    pairs = ordering.key_pair_lines(lines, numeric=numeric)
    sorted_lines = ordering.secondary_sort(pairs, tiebreak=["line_id"])
    write_text(sorted_lines, "line", join_path(out, "sorted"))
    return sorted_lines


def secondary_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Lines ordered by two numeric keys, descending: ``position, first_key, second_key, line``."""
    return _secondary(spark, tables, numeric=True, job="secondary_sort")


def secondary_sort_text_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Lines ordered by their first two fields as text, descending."""
    return _secondary(spark, tables, numeric=False, job="secondary_sort_text_keys")
