"""The daily load of raw probe payloads into an archive of sightings.

The archive is a folder with one part per loaded day in each of its tables:

- ``sightings``: each device capture once, as first received, in parts by the date of capture
- ``rejected``: payloads that can't be used, with offset and reason
- ``occupancy``: per place and minute, the devices that the day added; the sum over all days is the head-count
- ``report``: one row with the day's counts

A day can be loaded again at any time, also after a load that was cut off: it replaces its own parts only.
If its payloads have changed since, the days after it are to be loaded again too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.records import decode_probe_payloads
from countwise.functions.times import epoch_seconds_floor
from countwise.schemas import PROBE_RECORD_NAMES
from countwise.session import join_path, new_work_dir
from countwise.sources import fs
from countwise.sources.tables import read_table

CAPTURE = ["mac", "capture_time", "lng_lat"]
REPORT = "day date, payloads bigint, rejected bigint, repeated bigint, loaded bigint, devices bigint, places bigint"


def _part(archive: str, table: str, day: dt.date) -> str:
    return join_path(archive, table, f"day={day}")


def _earlier_captures(spark: SparkSession, archive: str, day: dt.date, dates: list[dt.date]) -> DataFrame:
    """Captures loaded on days before ``day``, read from the parts for these capture dates only."""
    parts = [part for part in fs.list_folders(spark, join_path(archive, "sightings", "day=*")) if part.rsplit("=", 1)[1] < str(day)]
    schema = "mac string, capture_time timestamp, lng_lat string, capture_date date"
    if not parts:
        return spark.createDataFrame([], schema).drop("capture_date")
    archived = spark.read.schema(schema).option("basePath", join_path(archive, "sightings")).parquet(*parts)
    return archived.where(F.col("capture_date").isin(dates)).select(*CAPTURE)


def load_day(payloads: DataFrame, archive: str, day: dt.date) -> None:
    """Load the payloads published on one UTC day.  Days before it must have been loaded."""
    spark = payloads.sparkSession
    start = F.lit(str(day)).cast("timestamp")
    published = payloads.where((F.col("publish_time") >= start) & (F.col("publish_time") < start + F.expr("INTERVAL 1 DAY")))
    decoded = decode_probe_payloads(published).persist()
    try:
        decoded.where("reject_reason IS NOT NULL").select("msg_offset", "publish_time", "reject_reason").write.mode(
            "overwrite").parquet(_part(archive, "rejected", day))
        accepted = decoded.where("reject_reason IS NULL").withColumn("capture_date", F.to_date("capture_time"))
        dates = [row[0] for row in accepted.select("capture_date").distinct().collect()]
        earlier = _earlier_captures(spark, archive, day, dates)
        columns = ["msg_offset", "publish_time", *PROBE_RECORD_NAMES, "capture_date"]
        first = accepted.groupBy(*CAPTURE).agg(F.min_by(F.struct(*columns), F.struct("publish_time", "msg_offset")).alias("first"))
        (first.join(earlier, CAPTURE, "left_anti").select("first.*")
         .write.mode("overwrite").partitionBy("capture_date").parquet(_part(archive, "sightings", day)))
        counts = decoded.agg(F.count("*").alias("payloads"), F.count("reject_reason").alias("rejected")).first()
    finally:
        decoded.unpersist()

    loaded = spark.read.schema(accepted.select(*columns[:-1]).schema).parquet(_part(archive, "sightings", day))
    minute = F.timestamp_seconds(F.floor(epoch_seconds_floor("capture_time") / 60) * 60).alias("window_start")
    added = loaded.select(minute, "lng_lat", "mac").distinct().join(
        earlier.select(minute, "lng_lat", "mac"), ["window_start", "lng_lat", "mac"], "left_anti")
    added.groupBy("window_start", "lng_lat").agg(F.count("*").alias("devices")).write.mode("overwrite").parquet(
        _part(archive, "occupancy", day))
    (loaded.agg(F.count("*").alias("loaded"), F.count_distinct("mac").alias("devices"), F.count_distinct("lng_lat").alias("places"))
     .select(F.lit(counts["payloads"]).cast("long").alias("payloads"), F.lit(counts["rejected"]).cast("long").alias("rejected"),
             (F.lit(counts["payloads"] - counts["rejected"]) - F.col("loaded")).alias("repeated"), "loaded", "devices", "places")
     .write.mode("overwrite").parquet(_part(archive, "report", day)))


def archive_occupancy(spark: SparkSession, archive: str) -> DataFrame:
    """Distinct devices per place and minute over all loaded days: ``window_start, lng_lat, devices``."""
    added = spark.read.schema("window_start timestamp, lng_lat string, devices bigint, day date").parquet(join_path(archive, "occupancy"))
    return added.groupBy("window_start", "lng_lat").agg(F.sum("devices").alias("devices"))


def load_report(spark: SparkSession, archive: str) -> DataFrame:
    """What each loaded day brought: ``day, payloads, rejected, repeated, loaded, devices, places``."""
    names = [column.split()[0] for column in REPORT.split(", ")]
    return spark.read.schema(REPORT).parquet(join_path(archive, "report")).select(*names)


def daily_probe_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load every day of the raw topic into a new archive, one after another; returns the report."""
    payloads, archive = read_table(spark, tables, "probe_payloads"), new_work_dir(spark, "daily_probe_load")
    days = payloads.select(F.to_date("publish_time").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        load_day(payloads, archive, row["day"])
    return load_report(spark, archive) if days else spark.createDataFrame([], REPORT)
