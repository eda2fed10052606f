"""Replay a table as a file stream, one micro-batch per batch value.

This is how a stored table (an archive of a topic, a folder of delivered
files) is run through the same streaming query that serves live input:
rows are grouped by a batch column, staged as a fixed number of files per
batch in a watched folder, and read back with ``maxFilesPerTrigger`` equal
to that number.  Micro-batch boundaries, and therefore watermarks, are
those of the batch column; a large batch is written and read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from countwise.session import join_path
from countwise.sources import fs
from countwise.sources.files import stream_parquet
from countwise.sources.staging import files_per_batch_for, stage_as_file_stream

#: Bytes of the table for each new file.  One task sorts, writes and reads it, and its rows take many times that room in memory.
BYTES_PER_FILE = 8 * 1024 * 1024


def files_per_batch(df: DataFrame, batch: Column, bytes_per_file: int = BYTES_PER_FILE) -> int:
    """Files per batch for a table: one per ``bytes_per_file`` of an average batch."""
    total = fs.input_bytes(df)
    if total <= bytes_per_file:
        return 1
    batches = df.select(batch.alias("__b")).distinct().count()
    return files_per_batch_for(total, batches, bytes_per_file)


def replay_as_stream(df: DataFrame, batch: Column, work_dir: str, name: str,
                     order_by: tuple[str, ...] = (), settle: bool = False,
                     files: int | None = None) -> DataFrame:
    """Stage ``df`` as Parquet files (``files`` per batch value, sized from
    the table when not given) and open them as a stream.

    ``settle`` puts an empty micro-batch after each batch, for queries that
    must run with Spark's default (one batch behind) late-row watermark.
    """
    spark = df.sparkSession
    k = files or files_per_batch(df, batch)
    watched = join_path(work_dir, name, "watched")
    stage_as_file_stream(df, batch, watched, join_path(work_dir, name, "staging"), fmt="parquet",
                         order_by=order_by, settle=settle, files_per_batch=k)
    return stream_parquet(spark, watched, df.schema, max_files_per_trigger=k)
