"""Publish a table as a file stream.

Rows are grouped by a batch column into exactly ``files_per_batch`` files
per batch value, written under a staging folder by many tasks in parallel,
and then moved whole into the watched folder in batch order, with
increasing modification times (a batch with fewer non-empty parts is padded
with empty files).  A file-stream reader on the watched folder therefore
never sees a half-written file, and with ``maxFilesPerTrigger`` equal to
``files_per_batch`` reads exactly one batch per micro-batch, in order.
"""

from __future__ import annotations

import os
import re
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.sources import fs
from countwise.session import join_path

#: Name of the folder that a staged table is watched in.
WATCHED = "watched"

#: Bytes of the table for each task that sorts and writes new files.
BYTES_PER_TASK = 16 * 1024 * 1024

#: Files of one batch that are moved at the same time.
FILES_AT_ONCE = 16

_EXT = {"json": "json", "text": "txt", "parquet": "parquet", "csv": "csv"}


def files_per_batch_for(input_bytes: int, batches: int, bytes_per_file: int = 128 * 1024 * 1024) -> int:
    """Files per batch so that one file holds about ``bytes_per_file``."""
    per_batch = int(input_bytes) // max(int(batches), 1)
    return max(1, -(-per_batch // bytes_per_file))


def _empty_file(df: DataFrame, fmt: str, folder: str, options: dict) -> str:
    """One empty file of the format (with the schema, where the format has one)."""
    spark = df.sparkSession
    writer = spark.createDataFrame([], df.schema).coalesce(1).write.format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(folder)
    parts = fs.list_files(spark, join_path(folder, "part-*"))
    if parts:
        return parts[0]
    path = join_path(folder, "part-empty")
    fs.write_small_text(spark, path, "")
    return path


def _line_files(folder: str):
    """Write rows (__batch, __part, line) that come in order into a text file for each batch and part: rows
    (__batch, __part, path).  A repeated task writes new files."""
    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        found: dict[tuple[int, int], str] = {}
        for some in rows:
            batch, part = some["__batch"].to_numpy(), some["__part"].to_numpy()
            starts = np.flatnonzero((np.diff(batch, prepend=batch[:1] - 1) != 0) | (np.diff(part, prepend=part[:1]) != 0))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                key = int(batch[start]), int(part[start])
                path = found.setdefault(key, os.path.join(folder, f"{key[0]}-{key[1]}-{attempt}"))
                with open(path, "a", encoding="utf-8", newline="") as file:
                    file.writelines((line or "") + "\n" for line in some["line"].slice(start, end - start).to_pylist())
        yield pa.RecordBatch.from_pydict({"__batch": pa.array([key[0] for key in found], pa.int64()),
                                          "__part": pa.array([key[1] for key in found], pa.int32()),
                                          "path": pa.array(found.values(), pa.string())})
    return write


def _write_lines(ordered: DataFrame, column: str, staging_dir: str, folder: str) -> dict[tuple[int, int], str]:
    """Text files on a shared disk, written by the tasks themselves.  Hadoop's local file system starts a process
    for each new file and folder, which takes far longer than writing a small file."""
    spark = ordered.sparkSession
    if fs.exists(spark, staging_dir):
        raise FileExistsError(f"the staging folder {staging_dir} already exists")
    fs.make_dirs(spark, staging_dir)
    rows = ordered.select("__batch", "__part", F.col(column).cast("string").alias("line"))
    files = rows.mapInArrow(_line_files(folder), "__batch long, __part int, path string").collect()
    return {(batch, part): join_path(staging_dir, os.path.basename(path)) for batch, part, path in files}


def _write_partitions(ordered: DataFrame, fmt: str, staging_dir: str, options: dict) -> dict[tuple[int, int], str]:
    """Files of any format, written by Spark into a folder for each batch and part."""
    # A session's limit on records per file would split a part into several files.
    writer = (ordered.write.mode("errorifexists").partitionBy("__batch", "__part").format(fmt)
              .option("maxRecordsPerFile", 0))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(staging_dir)

    found: dict[tuple[int, int], str] = {}
    for path in fs.list_files(ordered.sparkSession, join_path(staging_dir, "__batch=*", "__part=*", "part-*")):
        m = re.search(r"__batch=(-?\d+)/__part=(\d+)/", path)
        key = (int(m.group(1)), int(m.group(2)))
        if key in found:
            raise RuntimeError(f"part {key[1]} of batch {key[0]} was written as several files: {found[key]}, {path}")
        found[key] = path
    return found


def stage_as_file_stream(df: DataFrame, batch: str | Column, watched_dir: str, staging_dir: str,
                         fmt: str = "parquet", order_by: tuple[str, ...] = (),
                         prefix: str = "batch", options: dict | None = None,
                         columns: list[str] | None = None, settle: bool = False,
                         files_per_batch: int = 1) -> list[str]:
    """Write ``df`` as ``files_per_batch`` files per batch value and move them into ``watched_dir``.

    ``batch`` must be an integer column (or expression); files are named
    ``{prefix}-{batch:015d}[-{part:05d}].{ext}`` so names sort in batch order.
    Rows within a file follow ``order_by`` (with one file per batch, that is
    the batch's order).  Only ``columns`` (default: all) are written; the
    batch column never is.  Returns the moved file paths in batch order.

    With ``settle``, one empty batch (``files_per_batch`` empty files)
    follows every batch.  With Spark's default settings, late rows in a
    micro-batch are judged against the watermark current when the previous
    micro-batch started; an empty micro-batch after each batch makes that the
    watermark of all earlier batches.
    """
    spark = df.sparkSession
    k = max(1, int(files_per_batch))
    options = options or {}
    batch_col = batch if isinstance(batch, Column) else F.col(batch)
    data = df.withColumn("__batch", batch_col.cast("bigint"))
    if isinstance(batch, str):
        data = data.drop(batch)
    payload = columns if columns is not None else [c for c in data.columns if c != "__batch"]
    part = F.pmod(F.hash(*[F.col(c) for c in payload]), F.lit(k)) if k > 1 else F.lit(0)
    data = data.withColumn("__part", part)
    # each (batch, part) lands in one task, so it becomes exactly one file;
    # different parts of one batch are written by different tasks.  Small tables
    # are spread as well: their time goes into the number of files.  Large ones
    # get more tasks, not larger ones
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-fs.input_bytes(df) // BYTES_PER_TASK))
    ordered = data.repartition(tasks, "__batch", "__part").sortWithinPartitions("__batch", "__part", *order_by)
    ordered = ordered.select(*payload, "__batch", "__part")
    disk = fs.local_path(spark, staging_dir) if fmt == "text" and not options else None
    if disk:
        found = _write_lines(ordered, payload[0], staging_dir, disk)
    else:
        found = _write_partitions(ordered, fmt, staging_dir, options)
    batches = sorted({b for b, _ in found})
    empty = None
    if k > 1 or settle:
        empty = _empty_file(ordered.select(*payload), fmt, join_path(staging_dir, "__empty"), options)
    fs.make_dirs(spark, watched_dir)

    ext = _EXT.get(fmt, fmt)
    slots = k * (2 if settle else 1)
    base_ms = int(time.time() * 1000) - 1000 * slots * (len(batches) + 1)
    moved = []

    def place(source: str | None, target: str, mtime: int) -> None:
        if source is None:
            fs.copy(spark, empty, target, mtime_ms=mtime)
        else:
            fs.move(spark, source, target, mtime_ms=mtime)

    if k == 1 and not settle:
        moved = [join_path(watched_dir, f"{prefix}-{value:015d}.{ext}") for value in batches]
        fs.move_all(spark, [(found[value, 0], target, base_ms + 1000 * i)
                            for i, (value, target) in enumerate(zip(batches, moved))])
        return moved

    # Batches follow one another, since some file systems date a file when it is moved; a batch's files move together.
    with ThreadPoolExecutor(min(k, FILES_AT_ONCE)) as pool:
        for i, value in enumerate(batches):
            names = [f"{prefix}-{value:015d}" + (f"-{j:05d}" if k > 1 else "") for j in range(k)]
            targets = [join_path(watched_dir, f"{name}.{ext}") for name in names]
            times = [base_ms + 1000 * (i * slots + j) for j in range(k)]
            list(pool.map(place, [found.get((value, j)) for j in range(k)], targets, times))
            moved += targets
            if settle:
                list(pool.map(place, [None] * k, [join_path(watched_dir, f"{name}-settle.{ext}") for name in names],
                              [mtime + 1000 * k for mtime in times]))
    return moved


def hour_index(ts: str | Column) -> Column:
    """Clock hour of a timestamp as an integer (hours since the epoch)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(F.date_trunc("hour", c)) / 3600).cast("bigint")
