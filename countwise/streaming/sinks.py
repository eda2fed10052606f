"""Sinks for micro-batch output.

``EpochTable`` writes each micro-batch into its own partition, named by the
batch id, and replaces that partition if the batch is run again after a
failure.  Together with the query checkpoint this gives exactly-once output
for any output mode: a restarted query replays at most the last batch, and
the replay overwrites what the failed attempt wrote.

A table of updates (update mode) is read back as its latest state: for
each key, the row of the highest batch id.  That is an upsert by key,
resolved on read with one aggregation (``max_by``).  ``KeyedTable`` also
writes a snapshot of that state now and then, so that reading costs about
as much as the current table, however long the stream has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.session import join_path
from countwise.sources import fs

EPOCH = "batch_id"

#: Bytes of a table's files for each task that looks for the latest rows.
BYTES_PER_TASK = 16 * 1024 * 1024


class EpochTable:
    """A table written one micro-batch at a time (use as ``foreachBatch``)."""

    def __init__(self, path: str, fmt: str = "parquet", options: dict | None = None,
                 transform=None):
        self.path = path
        self.fmt = fmt
        self.options = options or {}
        self.transform = transform
        self.schema: T.StructType | None = None

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        if self.schema is None:
            self.schema = out.schema
        # each batch owns the folder batch_id=N; a replayed batch replaces it
        writer = out.write.mode("overwrite").format(self.fmt)
        for key, value in self.options.items():
            writer = writer.option(key, value)
        writer.save(f"{self.path}/{EPOCH}={int(epoch_id)}")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.write(batch, epoch_id)

    def read_batch(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The rows that one micro-batch has written."""
        reader = spark.read.format(self.fmt).schema(self.schema).options(**self.options)
        return reader.load(f"{self.path}/{EPOCH}={int(epoch_id)}")

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """All rows written so far, with their ``batch_id``."""
        schema = schema or self.schema
        if not fs.exists(spark, self.path) or not fs.list_files(spark, self.path + f"/{EPOCH}=*/part-*"):
            if schema is None:
                raise RuntimeError(f"nothing written to {self.path} and no schema known")
            return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())]))
        reader = spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())]))
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader.load(self.path)


_FIXED_SIZE = (T.LongType, T.IntegerType, T.DoubleType, T.BooleanType, T.TimestampType, T.DateType)


def latest_by_key(updates: DataFrame, keys: list[str], order: str = EPOCH) -> DataFrame:
    """The last update of each key (highest ``order``): the table's current state."""
    values = [c for c in updates.columns if c not in keys and c != order]
    if all(isinstance(updates.schema[c].dataType, _FIXED_SIZE) for c in values):
        # Spark aggregates such values by hashing; with a struct it sorts all rows.
        latest = updates.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in values])
        return latest.select(*[c for c in updates.columns if c != order])
    packed = F.struct(*[F.col(c) for c in values]).alias("__row")
    latest = updates.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("__row"))
    picked = {**{k: F.col(k) for k in keys}, **{c: F.col(f"__row.{c}").alias(c) for c in values}}
    return latest.select(*[picked[c] for c in updates.columns if c != order])


class KeyedTable(EpochTable):
    """The latest row of each key, from a stream of updates (use as ``foreachBatch``).

    ``path`` holds the updates of each micro-batch.  Once the updates since the last snapshot hold as many
    bytes as the snapshot itself, and there are at least ``least_batches`` of them, a new snapshot is
    written next to them.  A snapshot counts from the moment its mark is written: readers and restarted
    queries go on with the one before until then.  Writing snapshots costs at most as much again as
    writing the updates.

    Folders that a snapshot has replaced are deleted one snapshot later, so that readers that have listed them
    can finish.  Only folders written by this object are deleted; those of an earlier run stay, unread.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType, least_batches: int = 16):
        super().__init__(path)
        self.keys, self.schema, self.least_batches = keys, schema, least_batches
        self.snapshots = path.rstrip("/") + "-snapshots"
        self._sizes: dict[int, int] | None = None  # bytes of each micro-batch since the last snapshot
        self._read: list[str] = []  # folders written here that the table consists of
        self._replaced: list[str] = []  # those that the last snapshot has replaced

    def _last(self, spark: SparkSession) -> tuple[int, int]:
        """The last finished snapshot (0: none) and the last micro-batch that it includes."""
        marks = fs.list_files(spark, join_path(self.snapshots, "*.done"))
        if not marks:
            return 0, -1
        number, batch = marks[-1].rsplit("/", 1)[1].removesuffix(".done").split("-")
        return int(number), int(batch)

    def _batches(self, spark: SparkSession, after: int) -> dict[int, str]:
        folders = fs.list_folders(spark, join_path(self.path, f"{EPOCH}=*"))
        found = {int(folder.rsplit("=", 1)[1]): folder for folder in folders}
        return {batch: folder for batch, folder in found.items() if batch > after}

    def latest(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per key."""
        number, upto = self._last(spark)
        batches = self._batches(spark, upto)
        rows = spark.createDataFrame([], self.schema).withColumn(EPOCH, F.lit(upto).cast("long"))
        if number:
            rows = spark.read.schema(self.schema).parquet(self._folder(number)).withColumn(EPOCH, F.lit(upto).cast("long"))
        if batches:
            updates = spark.read.schema(T.StructType([*self.schema.fields, T.StructField(EPOCH, T.LongType())]))
            rows = rows.unionByName(updates.option("basePath", self.path).parquet(*batches.values()))
        # Every task sorts its rows, so a large table gets more tasks, not larger ones.
        tasks = -(-fs.input_bytes(rows) // BYTES_PER_TASK)
        if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(tasks, *self.keys)
        return latest_by_key(rows, self.keys)

    def _folder(self, number: int) -> str:
        return join_path(self.snapshots, f"{number:09d}")

    def _snapshot(self, spark: SparkSession, rows: DataFrame, upto: int) -> None:
        """Make ``rows`` the table's content as of micro-batch ``upto``."""
        number = self._last(spark)[0] + 1
        # Replaces what an interrupted attempt has left, which has no mark.
        rows.write.mode("overwrite").parquet(self._folder(number))
        fs.write_small_text(spark, join_path(self.snapshots, f"{number:09d}-{upto}.done"), "")
        for folder in self._replaced:
            fs.remove(spark, folder)
        self._replaced, self._read = self._read, [self._folder(number)]
        self._sizes = {}

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        super().write(batch, epoch_id)
        spark = batch.sparkSession
        number, upto = self._last(spark)
        if self._sizes is None:
            self._sizes = {k: fs.total_bytes(spark, folder) for k, folder in self._batches(spark, upto).items()}
        folder = f"{self.path}/{EPOCH}={int(epoch_id)}"
        if epoch_id > upto:
            self._sizes[epoch_id] = fs.total_bytes(spark, folder)
        self._read.append(folder)
        held = fs.total_bytes(spark, self._folder(number)) if number else 0
        if len(self._sizes) >= self.least_batches and sum(self._sizes.values()) >= held:
            self._snapshot(spark, self.latest(spark), max(self._sizes))

    def merge(self, rows: DataFrame) -> None:
        """Put rows in the place of those with the same keys, or add them.  Not while the stream is running;
        later updates from the stream replace them again.  ``rows`` may not read this table."""
        spark = rows.sparkSession
        changed = rows.select(*self.schema.names).withColumn(EPOCH, F.lit(1).cast("long"))
        merged = latest_by_key(self.latest(spark).withColumn(EPOCH, F.lit(0).cast("long")).unionByName(changed), self.keys)
        self._snapshot(spark, merged, max([self._last(spark)[1], *self._batches(spark, -1)]))
