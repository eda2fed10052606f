"""Batch and streaming readers and writers of text, CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.schemas import ACTION_LINE_SCHEMA, FACE_TRACE_CSV_SCHEMA
from countwise.session import ensure_utc


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a text file, a folder of files or a glob: one row per line,
    blank lines included, with the file each line came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_name"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file (``file_name``, ``text``), for readers that need line positions."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))


def read_face_csv(spark: SparkSession, path: str) -> DataFrame:
    """Face capture CSV with a header; every column read as text, nothing inferred."""
    return (spark.read.option("header", True).option("mode", "PERMISSIVE")
            .schema(FACE_TRACE_CSV_SCHEMA).csv(path))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a watched folder as a stream of lines, with their file name.
    Lines end at a line feed only; a carriage return is part of its line."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select("value", F.col("_metadata.file_name").alias("file_name"))


def stream_action_json(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 100) -> DataFrame:
    """Watched folder of JSON-lines action files as a stream, declared schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(ACTION_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder).withColumn("file_name", F.col("_metadata.file_name"))


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Watched folder of Parquet files as a stream, with a declared schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row, keeping the DataFrame's partition order:
    part files are named in partition order, so a range-partitioned, sorted
    DataFrame gives files ordered within and across by name."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)
