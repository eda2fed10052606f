"""Jobs over the raw probe topic: decode, ingest, count, and publish.

Payloads are UTF-8 JSON objects with the 19 probe record fields.  Decoding
keeps text exactly, reads JSON numbers in string fields as their literal
text, and rejects payloads that are not one JSON object or that lack a
device, a usable capture time or a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.records import decode_probe_payloads, probe_record_json
from countwise.plans.probe_streams import count_devices, count_sightings
from countwise.schemas import PROBE_RECORD_NAMES
from countwise.session import join_path, new_work_dir
from countwise.sources.files import stream_parquet
from countwise.sources.staging import hour_index
from countwise.sources.tables import read_table
from countwise.sources.topics import Topic, publish
from countwise.streaming.queries import run_append_files, run_batches
from countwise.streaming.replay import files_per_batch, replay_as_stream
from countwise.streaming.sinks import EpochTable

INGEST_COLUMNS = ["msg_offset", "publish_time", "id", "mac", "capture_time", "lng_lat", "brand",
                  "collection_equipmentid", "collection_equipment_longitude", "collection_equipment_latitude"]


#: Bytes of the topic's archive for each file of a micro-batch.  Decoding takes far longer than reading, so tasks are small.
BYTES_PER_FILE = 256 * 1024


def payload_stream(spark: SparkSession, tables: str, work_dir: str, per: str = "hour",
                   settle: bool = False) -> DataFrame:
    """The raw topic archive as a stream in offset order, one micro-batch per
    publish hour (or day)."""
    df = read_table(spark, tables, "probe_payloads")
    batch = hour_index("publish_time")
    if per == "day":
        batch = F.floor(batch / 24).cast("bigint")
    return replay_as_stream(df, batch, work_dir, "probe_payloads", order_by=("msg_offset",), settle=settle,
                            files=files_per_batch(df, batch, BYTES_PER_FILE))


class PayloadIngest:
    """Per micro-batch: decoded sightings (all 19 fields) to ``sightings``,
    rejected payloads with offset and reason to ``rejected``."""

    def __init__(self, work_dir: str):
        self.accepted = EpochTable(join_path(work_dir, "sightings"))
        self.rejected = EpochTable(join_path(work_dir, "rejected"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_probe_payloads(batch).persist()
        try:
            self.accepted.write(decoded.where(F.col("reject_reason").isNull())
                                .select("msg_offset", "publish_time", *PROBE_RECORD_NAMES), batch_id)
            self.rejected.write(decoded.where(F.col("reject_reason").isNotNull())
                                .select("msg_offset", "publish_time", "reject_reason"), batch_id)
        finally:
            decoded.unpersist()


def ingest_payloads(payloads: DataFrame, work_dir: str, every: str | None = None) -> DataFrame:
    """Write a payload stream's sightings as a table, and what is rejected next to it; returns the table."""
    ingest = PayloadIngest(work_dir)
    run_batches(payloads, work_dir, ingest, name="ingest", every=every)
    return ingest.accepted.read(payloads.sparkSession)


def quarantine_payloads(payloads: DataFrame, work_dir: str, every: str | None = None) -> DataFrame:
    """Write a payload stream's rejected messages: ``msg_offset, publish_time, reject_reason``.  It runs beside
    jobs that count the accepted ones."""
    rejected = (decode_probe_payloads(payloads).where(F.col("reject_reason").isNotNull())
                .select("msg_offset", "publish_time", "reject_reason"))
    return run_append_files(rejected, work_dir, name="rejected", every=every)[0]


def _with_quarantine(stream: DataFrame, work_dir: str) -> DataFrame:
    """The accepted sightings of a replayed stream, after its rejected payloads are written."""
    staged = stream_parquet(stream.sparkSession, join_path(work_dir, "probe_payloads", "watched"), stream.schema)
    quarantine_payloads(staged, work_dir)
    return accepted_sightings(stream)


def probe_payload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the topic stream with the 19-field schema, quarantine rejected
    payloads, write accepted sightings as a table; returns that table."""
    work = new_work_dir(spark, "probe_payload_ingest")
    return ingest_payloads(payload_stream(spark, tables, work, per="day", settle=False), work).select(*INGEST_COLUMNS)


def accepted_sightings(stream: DataFrame) -> DataFrame:
    decoded = decode_probe_payloads(stream)
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def payload_sighting_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct capture times per (window, lng_lat, mac) from the raw topic,
    with late messages dropped, emitted as a JSON changelog; final state."""
    work = new_work_dir(spark, "payload_sighting_counts")
    return count_sightings(_with_quarantine(payload_stream(spark, tables, work), work), work)


def payload_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices per (window, lng_lat) from the raw topic, late
    messages dropped by window end, update mode; final state."""
    work = new_work_dir(spark, "payload_occupancy")
    return count_devices(_with_quarantine(payload_stream(spark, tables, work), work), work)


def probe_publish(spark: SparkSession, tables: str, topic: Topic | None = None) -> DataFrame:
    """Publish every probe row as one JSON message (no key), capture time as
    epoch seconds; without a broker the messages go to a message-log folder.
    Returns the published messages (``value``)."""
    rows = read_table(spark, tables, "probe_sightings")
    messages = rows.select(probe_record_json(rows).alias("value"))
    target = topic or Topic(path=join_path(new_work_dir(spark, "probe_publish"), "topic"))
    publish(messages, target)
    if target.is_kafka:
        return messages
    return spark.read.parquet(target.path).select("value")
