"""A per-micro-batch stateful step that Spark's operators do not expose.

It keeps its state in small files written next to its output, keyed by
batch id, so a restarted query that replays its last batch finds the same
state and writes the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.session import join_path
from countwise.sources import fs
from countwise.streaming.sinks import EpochTable


class LateRows:
    """Set aside the rows a watermark would drop as late.

    For batch ``b`` the watermark is the greatest event time of batches
    before ``b`` minus ``delay_seconds``; a row is late when its event time
    is at or before it.  Late rows go to the ``late_rows`` table; each
    batch's greatest event time is kept as one small file per batch.
    """

    def __init__(self, work_dir: str, time: str = "capture_time", delay_seconds: int = 60):
        self.time = time
        self.delay = dt.timedelta(seconds=delay_seconds)
        self.late = EpochTable(join_path(work_dir, "late_rows"))
        self.max_dir = join_path(work_dir, "batch_max")
        self._known: dict[int, dt.datetime | None] | None = None

    def _load(self, spark) -> dict[int, dt.datetime | None]:
        if self._known is None:
            self._known = {}
            for path, text in fs.read_small_texts(spark, join_path(self.max_dir, "*.txt")).items():
                batch_id = int(path.rsplit("/", 1)[1].split(".")[0])
                self._known[batch_id] = dt.datetime.fromisoformat(text) if text else None
        return self._known

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        known = self._load(spark)
        earlier = [v for k, v in known.items() if k < epoch_id and v is not None]
        t = F.col(self.time)
        if earlier:
            watermark = max(earlier) - self.delay
            late = batch.where(t.isNotNull() & (t <= F.lit(watermark).cast("timestamp")))
        else:
            late = batch.limit(0)
        self.late.write(late, epoch_id)
        batch_max = batch.agg(F.max(t)).first()[0]
        fs.write_small_text(spark, join_path(self.max_dir, f"{int(epoch_id)}.txt"),
                            batch_max.isoformat() if batch_max else "")
        known[int(epoch_id)] = batch_max
