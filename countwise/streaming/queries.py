"""Helpers that run a streaming DataFrame into a sink and hand back the
sink's content as a batch DataFrame.

A new query's state partitions are sized from the input staged under its
work folder (one per 64 MB, capped by ``spark.sql.shuffle.partitions``):
a small replay does not pay for hundreds of state stores per micro-batch,
and a large one gets the session's full parallelism.  So does a query that
keeps running (``every``), whose input isn't known when it starts.

A query continues where it stopped when it is run again with the same work
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.session import join_path
from countwise.sources import fs
from countwise.sources.staging import WATCHED
from countwise.streaming.runner import QueryReport, run_stream, state_partitions_for
from countwise.streaming.sinks import EPOCH, EpochTable, KeyedTable, latest_by_key


#: Staged bytes for each state partition.
STAGED_BYTES = 64 * 1024 * 1024


def staged_partitions(spark: SparkSession, work_dir: str, state_partitions: int | None, every: str | None) -> int | None:
    """State partitions: as given, or sized from the replay staged under ``work_dir``, if there is one."""
    if state_partitions or every:
        return state_partitions
    folders = [*fs.list_folders(spark, join_path(work_dir, WATCHED)), *fs.list_folders(spark, join_path(work_dir, "*", WATCHED))]
    return state_partitions_for(spark, sum(fs.total_bytes(spark, folder) for folder in folders), STAGED_BYTES)


def run_append_files(result: DataFrame, work_dir: str, fmt: str = "parquet", name: str = "output",
                     state_partitions: int | None = None, every: str | None = None) -> tuple[DataFrame, QueryReport]:
    """Run ``result`` in append mode into a file sink (exactly once through
    its commit log) and return the written rows."""
    spark = result.sparkSession
    path = join_path(work_dir, name)
    writer = result.writeStream.outputMode("append").format(fmt).option("path", path)
    report = run_stream(spark, writer, join_path(work_dir, "checkpoint-" + name), every,
                        state_partitions=staged_partitions(spark, work_dir, state_partitions, every))
    return spark.read.schema(result.schema).format(fmt).load(path), report


def run_batches(result: DataFrame, work_dir: str, fn, output_mode: str = "append",
                name: str = "batches", state_partitions: int | None = None,
                every: str | None = None, unbounded_state: bool = False) -> QueryReport:
    """Run ``result`` with a per-micro-batch function ``fn(batch, batch_id)``; ``unbounded_state`` as above."""
    spark = result.sparkSession
    return run_stream(spark, result.writeStream.outputMode(output_mode).foreachBatch(fn),
                      join_path(work_dir, "checkpoint-" + name), every,
                      state_partitions=staged_partitions(spark, work_dir, state_partitions, every),
                      state_on_disk=unbounded_state)


def save_report(spark: SparkSession, report: QueryReport, work_dir: str, name: str = "report") -> DataFrame:
    """Write a run's totals as a one-row table next to its output."""
    df = spark.createDataFrame([(report.batches, report.input_rows, report.dropped_by_watermark,
                                 report.last_watermark)],
                               "batches long, input_rows long, rows_dropped_as_late long, last_watermark string")
    df.write.mode("overwrite").json(join_path(work_dir, name))
    return df
