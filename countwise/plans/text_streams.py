"""Word counts over a stream of text files.

The ``text_lines`` table is the content of files that arrive one batch at a
time; it is staged as text files (one per ``batch_no``, several if batches are
large) into a watched folder and read so that each micro-batch is one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import words
from countwise.session import join_path, new_work_dir
from countwise.sources.files import stream_lines
from countwise.sources.staging import stage_as_file_stream
from countwise.sources.tables import read_table
from countwise.sources.topics import socket_lines
from countwise.streaming.queries import run_batches, run_updates
from countwise.streaming.replay import files_per_batch
from countwise.streaming.sinks import EPOCH, EpochTable

# Word counts of each batch on its own.
BATCH_WORD_COUNT_SQL = """
SELECT batch_no, word, count(*) AS count
FROM (SELECT batch_no, unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY batch_no, word
"""

# Cumulative word counts after all batches.
RUNNING_FILE_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""


def text_file_stream(spark: SparkSession, tables: str, work_dir: str, files: int | None = None) -> DataFrame:
    """Lines of the staged text files as a stream: ``batch_no, value``.  A batch is written and read as
    ``files`` files (sized from the table when not given)."""
    watched = join_path(work_dir, "text", "watched")
    lines = read_table(spark, tables, "text_lines").select("batch_no", "line_id", "value")
    files = files or files_per_batch(lines, F.col("batch_no"))
    stage_as_file_stream(lines, "batch_no", watched, join_path(work_dir, "text", "staging"), fmt="text",
                         order_by=("line_id",), columns=["value"], files_per_batch=files)
    stream = stream_lines(spark, watched, max_files_per_trigger=files)
    batch_no = F.regexp_extract("file_name", r"batch-(\d+)", 1).cast("int")
    return stream.select(batch_no.alias("batch_no"), "value")


def per_batch_word_counts(lines: DataFrame, work_dir: str, every: str | None = None) -> EpochTable:
    """Run a line stream and write each micro-batch's own word counts."""
    table = EpochTable(join_path(work_dir, "counts"),
                       transform=lambda b: words.word_count(b, by=("batch_no",)))
    run_batches(lines, work_dir, table, name="counts", every=every)
    return table


def preview_batches(lines: DataFrame, work_dir: str, n: int = 10, every: str | None = None) -> EpochTable:
    """Run a line stream and keep up to ``n`` lines of each micro-batch."""
    table = EpochTable(join_path(work_dir, "preview"), transform=lambda b: b.select("batch_no", "value").limit(n))
    run_batches(lines, work_dir, table, name="preview", every=every)
    return table


def count_file_words(lines: DataFrame, work_dir: str, every: str | None = None) -> DataFrame:
    """Cumulative word counts over a line stream, emitted in update mode; returns the current counts."""
    return run_updates(words.word_count(lines.select("value")), work_dir, ["word"], every=every, unbounded_state=True)[0]


def batch_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of each micro-batch alone: ``batch_no, word, count``."""
    work = new_work_dir(spark, "batch_word_count")
    table = per_batch_word_counts(text_file_stream(spark, tables, work), work)
    return table.read(spark).drop(EPOCH)


def batch_preview(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Up to ``n`` lines of each micro-batch: ``batch_no, value``."""
    work = new_work_dir(spark, "batch_preview")
    return preview_batches(text_file_stream(spark, tables, work), work, n).read(spark).drop(EPOCH)


def running_file_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative word counts, emitted in update mode; returns the final state."""
    work = new_work_dir(spark, "running_file_word_count")
    return count_file_words(text_file_stream(spark, tables, work), work)


def socket_word_count(spark: SparkSession, host: str, port: int, work_dir: str) -> EpochTable:
    """Per-interval word counts of lines read from a TCP socket (one-second
    micro-batches); each interval's counts are written on their own.  Runs
    until the query is stopped; a socket source cannot replay, so a restart
    counts only lines that arrive after it."""
    lines = socket_lines(spark, host, port)
    table = EpochTable(join_path(work_dir, "counts"), transform=lambda b: words.word_count(b))
    query = (lines.writeStream.trigger(processingTime="1 second").foreachBatch(table)
             .option("checkpointLocation", join_path(work_dir, "checkpoint")).start())
    query.awaitTermination()
    return table
