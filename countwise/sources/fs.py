"""File-system calls through Hadoop's FileSystem API, so that renames,
listings and modification times work the same on local disks, HDFS and
object stores."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted by name."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern, sorted by name."""
    fs, p = _fs(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [] if s.isDirectory())


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, src: str, dst: str, mtime_ms: int | None = None) -> None:
    """Rename ``src`` to ``dst`` (whole-file move); optionally set its modification time."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
    if mtime_ms is not None:
        fs.setTimes(d, int(mtime_ms), -1)


def move_all(spark: SparkSession, moves: list[tuple[str, str, int]]) -> None:
    """Rename many files of one file system, each given as (source, target, modification time), in their order.

    The targets' folder must exist.  On this machine's disks and mounts they are renamed directly; elsewhere, what the
    files share is looked up once, so each takes four calls."""
    if not moves:
        return
    folders = {os.path.dirname(path) for source, target, _ in moves for path in (source, target)}
    disk = {folder: local_path(spark, folder) for folder in folders}
    if all(disk.values()):
        for source, target, mtime_ms in moves:
            here, there = (os.path.join(disk[os.path.dirname(path)], os.path.basename(path)) for path in (source, target))
            os.rename(here, there)
            os.utime(there, ns=(time.time_ns(), mtime_ms * 1_000_000))
        return
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs, _ = _fs(spark, moves[0][0])
    for source, target, mtime_ms in moves:
        to = new_path(target)
        if not fs.rename(new_path(source), to):
            raise OSError(f"could not move {source} to {target}")
        fs.setTimes(to, int(mtime_ms), -1)


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path on this machine's disks or mounts; None for HDFS, object stores and the like."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return str(uri.getPath()) if str(uri.getScheme()) == "file" else None


def copy(spark: SparkSession, src: str, dst: str, mtime_ms: int | None = None) -> None:
    """Copy one file (keeps the source); optionally set the copy's modification time."""
    jvm = spark.sparkContext._jvm
    sfs, s = _fs(spark, src)
    dfs, d = _fs(spark, dst)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, s, dfs, d, False, spark.sparkContext._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {src} to {dst}")
    if mtime_ms is not None:
        dfs.setTimes(d, int(mtime_ms), -1)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or replace) a small text file, such as a marker or a per-batch figure."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_texts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Contents of the small text files matching a glob, by path."""
    result = {}
    jvm = spark.sparkContext._jvm
    for path in list_files(spark, pattern):
        fs, p = _fs(spark, path)
        stream = fs.open(p)
        try:
            result[path] = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
    return result


def input_bytes(df: DataFrame) -> int:
    """Bytes of the files that a table is read from."""
    return sum(total_bytes(df.sparkSession, path) for path in df.inputFiles())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under a file or folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())
