"""Ordering: top-N, globally numbered sorts and two-key sorts.

A global numbering never funnels rows through one partition.  Rows are
range-partitioned on the sort key plus a tie-breaking column (so even one
value holding a third of all rows is spread over many ranges), sorted within
each range, tagged with their index in the range, and materialized once.
The per-range row counts (one number per partition) give each range its
offset, applied as a literal array of offsets by partition: no join and no
single-partition step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.numbers import parse_decimal38, parse_long
from countwise.functions.text import is_blank, split_fields, split_on_space, strip_outer_space
from countwise.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n(df: DataFrame, key: str | Column, n: int = 5, ascending: bool = False,
          position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``key``; ties take separate positions 1..n.

    Planned as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition (no full sort, no wide shuffle).
    """
    k = F.col(key) if isinstance(key, str) else key
    order = k.asc() if ascending else k.desc()
    limited = df.orderBy(order).limit(n)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(order)))


def number_in_order(df: DataFrame, order: list[Column], tiebreak: list[str],
                    position: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``position`` = 1, 2, ... following ``order`` over the whole DataFrame.

    ``tiebreak`` columns make the range partitioning able to split equal sort
    keys; rows with equal keys get consecutive positions in tie-break order.
    The result stays range-partitioned and sorted by position, so writing it
    gives part files ordered within and across files.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = list(order) + [F.col(c).asc() for c in tiebreak]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("__rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("__rid"), _INDEX_BITS)
    index = F.col("__rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    # one count per range partition: bounded by the partition count, not the data
    counts = sorted((int(r[0]), int(r[1])) for r in
                    tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1))).collect())
    # an array, so that finding an offset takes the same time for any number of partitions
    offsets, running = [0] * (counts[-1][0] + 1 if counts else 1), 0
    for p, n_rows in counts:
        offsets[p] = running
        running += n_rows
    offset = F.get(F.lit(offsets), part.cast("int"))
    return tagged.withColumn(position, (offset + index + 1).cast("bigint")).drop("__rid")


def parse_integer_lines(lines: DataFrame, col: str = "value", big: bool = False) -> DataFrame:
    """Classify lines of one integer each.

    Blank lines are skipped.  Other lines, stripped of outer white space, are
    accepted when they are an optional sign and digits fitting in 64 bits
    (or 38 digits with ``big``); ``value`` is the number and
    ``reject_reason`` is NULL for accepted lines.
    """
    parse = parse_decimal38 if big else parse_long
    stripped = strip_outer_space(col)
    out = lines.where(~is_blank(col)).withColumn("value_parsed", parse(stripped))
    reason = F.when(F.col("value_parsed").isNull(), F.lit("not an integer" + (" of at most 38 digits" if big else " within 64 bits")))
    return out.withColumn("reject_reason", reason)


def numbered_sort(values: DataFrame, value: str = "value", tiebreak: list[str] | None = None) -> DataFrame:
    """Number values ascending from 1: columns ``position, value``."""
    tb = tiebreak or []
    numbered = number_in_order(values.select(value, *tb), [F.col(value).asc()], tb)
    return numbered.select("position", value)


def scored_records(lines: DataFrame, col: str = "value", sep: str = ",", fields: int = 4,
                   score_field: int = 2, numeric: bool = True) -> DataFrame:
    """Records of exactly ``fields`` separated fields, with their ``score``.

    Numeric scores are the field stripped of outer white space and parsed as
    a 64-bit integer (lines that fail are skipped); text scores are the field
    exactly as written.
    """
    parts = split_fields(col, sep)
    recs = lines.where(F.size(parts) == fields).withColumn("__field", F.get(parts, score_field))
    if numeric:
        recs = recs.withColumn("score", parse_long(F.col("__field"), strip=True)).where(F.col("score").isNotNull())
    else:
        recs = recs.withColumn("score", F.col("__field"))
    return recs.drop("__field")


def key_pair_lines(lines: DataFrame, col: str = "value", numeric: bool = True) -> DataFrame:
    """Lines of space-separated fields with ``first_key`` and ``second_key``.

    A line needs at least two fields.  Numeric keys must each be a signed
    integer within 64 bits (an empty field fails); text keys are the fields
    as written.
    """
    parts = split_on_space(col)
    out = lines.where(F.size(parts) >= 2)
    first, second = F.get(parts, 0), F.get(parts, 1)
    if numeric:
        out = out.select("*", parse_long(first).alias("first_key"), parse_long(second).alias("second_key"))
        out = out.where(F.col("first_key").isNotNull() & F.col("second_key").isNotNull())
    else:
        out = out.select("*", first.alias("first_key"), second.alias("second_key"))
    return out


def secondary_sort(pairs: DataFrame, line: str = "value", ascending: bool = False,
                   tiebreak: list[str] | None = None) -> DataFrame:
    """Order by first_key then second_key (descending by default) and number
    the lines: columns ``position, first_key, second_key, line``."""
    tb = tiebreak or []
    direction = (lambda c: F.col(c).asc()) if ascending else (lambda c: F.col(c).desc())
    numbered = number_in_order(pairs.select("first_key", "second_key", F.col(line).alias("line"), *tb),
                               [direction("first_key"), direction("second_key")], tb)
    return numbered.select("position", "first_key", "second_key", "line")


def position_line(df: DataFrame, position: str = "position", value: str = "value") -> Column:
    """The written form of a numbered value: '(position, value)'."""
    return F.concat(F.lit("("), F.col(position).cast("string"), F.lit(", "), F.col(value).cast("string"), F.lit(")"))
