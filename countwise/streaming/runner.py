"""Start a streaming query, run it over everything available or until it is
stopped, and collect its progress (rows read, rows dropped as late) for reporting."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


@dataclass
class QueryReport:
    """Totals over every micro-batch of one query run."""
    batches: int = 0
    input_rows: int = 0
    dropped_by_watermark: int = 0
    last_watermark: str | None = None
    done: threading.Event = field(default_factory=threading.Event)


class _Collector(StreamingQueryListener):
    def __init__(self):
        self.reports: dict[str, QueryReport] = {}
        self.lock = threading.Lock()

    def _get(self, run_id: str) -> QueryReport:
        with self.lock:
            return self.reports.setdefault(run_id, QueryReport())

    def onQueryStarted(self, event):
        self._get(str(event.runId))

    def onQueryProgress(self, event):
        p = event.progress
        r = self._get(str(p.runId))
        r.batches += 1
        r.input_rows += int(p.numInputRows or 0)
        r.dropped_by_watermark += sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators)
        wm = (p.eventTime or {}).get("watermark")
        if wm:
            r.last_watermark = wm

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self._get(str(event.runId)).done.set()


_COLLECTORS: dict[str, _Collector] = {}


def _collector(spark: SparkSession) -> _Collector:
    # Listeners hear the queries of their own session only.
    key = f"{id(spark.sparkContext)} {spark._jsparkSession.sessionUUID()}"
    if key not in _COLLECTORS:
        c = _Collector()
        spark.streams.addListener(c)
        _COLLECTORS[key] = c
    return _COLLECTORS[key]


# Judging late rows against the watermark of the current micro-batch (all
# earlier batches) rather than the one before it.  Spark reads the setting
# when a query starts; it allows one chain of stateful operators.
EXACT_LATENESS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

#: Keeps state on the executors' disks and only a cache of it in memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}

#: A checksum file next to every file of a checkpoint.  The file systems that Spark writes to check their files
#: themselves, and with several state stores in each micro-batch these extra files take up to a third of its time.
CHECKSUM_FILES = "spark.sql.streaming.checkpoint.fileChecksum.enabled"

#: Up to FILES_LOOKED_UP files of a micro-batch are looked up one by one.  By default, more than 32 start a Spark job with
#: a task for each file, which takes far longer than the look-up itself.
LOOK_UP, FILES_LOOKED_UP = "spark.sql.sources.parallelPartitionDiscovery.threshold", 200


def state_partitions_for(spark: SparkSession, input_bytes: int,
                         bytes_per_partition: int = 128 * 1024 * 1024) -> int:
    """State partitions for a stream over ``input_bytes`` of input: one per
    ``bytes_per_partition``, at least one, at most the session's shuffle
    partitions.  A stateful query keeps this number for its whole life (it
    is stored in the checkpoint), so it is sized from the whole input; when
    nothing is known of that (0 bytes), the query gets all partitions."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes <= 0:
        return cap
    return max(1, min(cap, -(-int(input_bytes) // bytes_per_partition)))


@contextmanager
def _set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold inside the block."""
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_query(spark: SparkSession, writer: DataStreamWriter, exact_lateness: bool = True,
                state_partitions: int | None = None, state_on_disk: bool = False, **start_args) -> StreamingQuery:
    """Start a query; with ``exact_lateness`` a row is late when its event
    time (or window end) is at or before the greatest event time of all
    earlier micro-batches minus the delay.  ``state_partitions`` sets the
    partition count of a new query's state (ignored on restart).  Spark's own
    checksum files are left out unless the session asks for them."""
    settings = (EXACT_LATENESS if exact_lateness else {}) | (STATE_ON_DISK if state_on_disk else {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    if CHECKSUM_FILES not in spark.conf.getAll:
        settings[CHECKSUM_FILES] = "false"
    with _set(spark, settings):
        return writer.start(**start_args)


def run_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None = None,
               wait_seconds: float = 120.0, exact_lateness: bool = True,
               state_partitions: int | None = None, state_on_disk: bool = False) -> QueryReport:
    """Run ``writer`` with a checkpoint: over all data available now, then stop, or,
    with ``every`` (such as "10 seconds"), a micro-batch per interval until the query
    is stopped.

    Restarting with the same checkpoint continues where the last run
    stopped: files already read are not read again, state is restored, and
    sinks see each micro-batch at most once more (they are idempotent).
    """
    collector = _collector(spark)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A file stream reads this setting from its session in each micro-batch.
    with _set(spark, {} if LOOK_UP in spark.conf.getAll else {LOOK_UP: str(FILES_LOOKED_UP)}):
        query = start_query(spark, writer.option("checkpointLocation", checkpoint).trigger(**trigger),
                            exact_lateness, state_partitions, state_on_disk)
        query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    report = collector._get(str(query.runId))
    if not report.done.wait(wait_seconds):
        raise RuntimeError(f"the query ended, but its report did not arrive within {wait_seconds} seconds")
    return report
