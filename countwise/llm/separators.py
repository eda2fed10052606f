"""Token counts of the documents in flat token files, which have no index.

A file is a run of token ids in which a separator ends each document.  It comes in blocks of any
size.  Each block is searched for separators at once; a prefix scan over the blocks' few figures
then tells where every block begins and where the document that is open at its start began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

#: Blocks scanned together; a longer file is scanned in such runs, then over the runs.
RUN = 4096


def _search(separator: int, kind: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch["data"]:
                tokens = np.frombuffer(data.as_buffer() if data.is_valid else b"", kind)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "block", "size", "ends"])
    return search


def token_counts(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """One row per document: file, document (its number in the file, from 0), first_token and
    n_tokens (without the separator).

    ``blocks`` has file, block (long, ascending in a file) and data (binary, little-endian ids of
    ``width`` bytes, never cut inside an id); a null block is empty.  Two separators in a row
    enclose an empty document.  Tokens after a file's last separator are a document of their own.
    """
    found = (blocks.select("file", F.col("block").cast("long").alias("block"), "data")
             .mapInArrow(_search(separator, f"<u{width}"), blocks.select("file").schema.add("block", "long")
                         .add("size", "long").add("ends", ArrayType(LongType())))
             .withColumn("run", F.floor(F.col("block") / RUN)))
    found = found.withColumns({"n_ends": F.size("ends").cast("long"), "last_end": F.element_at("ends", F.when(
        F.size("ends") > 0, -1))})

    def before(keys: list[str], order: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    # Tokens and documents before each block of a run, and the last separator, from the run's start.
    inner = before(["file", "run"], "block")
    found = found.withColumns({"tokens_in_run": F.coalesce(F.sum("size").over(inner), F.lit(0)),
                               "documents_in_run": F.coalesce(F.sum("n_ends").over(inner), F.lit(0))})
    found = found.withColumn("end_in_run", F.col("tokens_in_run") + F.col("last_end"))
    found = found.withColumn("open_in_run", F.max("end_in_run").over(inner) + 1)

    runs = found.groupBy("file", "run").agg(F.sum("size").alias("size"), F.sum("n_ends").alias("n_ends"),
                                            F.max("end_in_run").alias("last_end"))
    outer = before(["file"], "run")
    runs = runs.withColumns({"tokens_before": F.coalesce(F.sum("size").over(outer), F.lit(0)),
                             "documents_before": F.coalesce(F.sum("n_ends").over(outer), F.lit(0))})
    runs = runs.withColumn("open_before", F.coalesce(
        F.max(F.col("tokens_before") + F.col("last_end")).over(outer) + 1, F.lit(0)))

    starts = runs.select("file", "run", "tokens_before", "documents_before", "open_before")
    placed = found.join(starts, ["file", "run"])
    start = F.col("tokens_before") + F.col("tokens_in_run")
    opened = F.coalesce(F.col("tokens_before") + F.col("open_in_run"), F.col("open_before"))
    closed = placed.where("n_ends > 0").select(
        "file", (F.col("documents_before") + F.col("documents_in_run")).alias("documents"), start.alias("start"),
        opened.alias("opened"), "ends", F.posexplode("ends").alias("at", "end"))
    first = F.when(F.col("at") == 0, F.col("opened")).otherwise(
        F.col("start") + F.element_at("ends", F.greatest(F.col("at"), F.lit(1))) + 1)
    closed = closed.select("file", (F.col("documents") + F.col("at")).alias("document"), first.alias("first_token"),
                           (F.col("start") + F.col("end") - first).alias("n_tokens"))

    files = runs.groupBy("file").agg(
        F.sum("n_ends").alias("document"), F.coalesce(F.max(F.col("tokens_before") + F.col("last_end")) + 1, F.lit(0))
        .alias("first_token"), F.sum("size").alias("size"))
    rest = files.select("file", "document", "first_token", (F.col("size") - F.col("first_token")).alias("n_tokens"))
    return closed.unionByName(rest.where("n_tokens > 0"))
