"""Access to a folder of Parquet tables, one table per ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.session import ensure_utc, join_path


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))
