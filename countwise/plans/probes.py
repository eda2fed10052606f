"""Batch jobs over the probe sighting archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.times import producer_label
from countwise.operators import occupancy, stays, visits
from countwise.sources.tables import read_table

_COMPLETE = "mac IS NOT NULL AND capture_time IS NOT NULL AND lng_lat IS NOT NULL"
_MINUTE = "to_timestamp(floor(epoch(capture_time) / 60) * 60)"
_MINUTE_END = "to_timestamp(floor(epoch(capture_time) / 60) * 60 + 60)"

# Distinct devices per place and minute over the whole archive.
MINUTE_OCCUPANCY_ARCHIVE_SQL = f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, lng_lat, count(DISTINCT mac) AS devices
FROM probe_sightings WHERE {_COMPLETE} GROUP BY 1, 2, lng_lat
"""

# Distinct capture times per device, place and minute.
MINUTE_SIGHTINGS_ARCHIVE_SQL = f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, lng_lat, mac, count(DISTINCT capture_time) AS count
FROM probe_sightings WHERE {_COMPLETE} GROUP BY 1, 2, lng_lat, mac
"""

# The ten place-minutes with the most distinct devices.
BUSIEST_PLACE_MINUTES_SQL = f"""
WITH o AS (SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, lng_lat, count(DISTINCT mac) AS devices
           FROM probe_sightings WHERE {_COMPLETE} GROUP BY 1, 2, lng_lat)
SELECT CAST(row_number() OVER (ORDER BY devices DESC, window_start, lng_lat) AS INTEGER) AS position,
       window_start, window_end, lng_lat, devices
FROM o ORDER BY devices DESC, window_start, lng_lat LIMIT 10
"""

# Place-minutes with at least two distinct devices, with the sorted device list.
OCCUPANCY_ALERT_SQL = f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, lng_lat, count(DISTINCT mac) AS devices,
       list_sort(list(DISTINCT mac)) AS macs
FROM probe_sightings WHERE {_COMPLETE} GROUP BY 1, 2, lng_lat HAVING count(DISTINCT mac) >= 2
"""

# (capture second, place) carried by at least two distinct messages.
PROBE_COINCIDENT_PLACES_SQL = """
SELECT lng_lat, capture_time, count(DISTINCT msg_id) AS messages
FROM probe_sightings WHERE capture_time IS NOT NULL AND lng_lat IS NOT NULL
GROUP BY lng_lat, capture_time HAVING count(DISTINCT msg_id) >= 2
"""

_CAPS = f"WITH c AS (SELECT DISTINCT lng_lat, mac, capture_time FROM probe_sightings WHERE {_COMPLETE})\n"

# Per place and device, captures of other devices there within 60 seconds.
PROBE_COLOCATION_COUNTS_SQL = _CAPS + """
SELECT a.lng_lat, a.mac, count(*) AS pairs
FROM c a JOIN c b ON a.lng_lat = b.lng_lat AND a.mac <> b.mac
WHERE abs(epoch_us(a.capture_time) - epoch_us(b.capture_time)) <= 60000000
GROUP BY a.lng_lat, a.mac
"""

# Per place, devices captured within 60 seconds of another device there.
PROBE_PLACE_HEADCOUNT_SQL = _CAPS + """
SELECT a.lng_lat, count(DISTINCT a.mac) AS devices
FROM c a JOIN c b ON a.lng_lat = b.lng_lat AND a.mac <> b.mac
WHERE abs(epoch_us(a.capture_time) - epoch_us(b.capture_time)) <= 60000000
GROUP BY a.lng_lat
"""

# Distinct other devices captured within 60 seconds, per place and device.
PROBE_COLOCATION_PARTNERS_SQL = _CAPS + """
SELECT a.lng_lat, a.mac, count(DISTINCT b.mac) AS partners
FROM c a JOIN c b ON a.lng_lat = b.lng_lat AND a.mac <> b.mac
WHERE abs(epoch_us(a.capture_time) - epoch_us(b.capture_time)) <= 60000000
GROUP BY a.lng_lat, a.mac
"""

# The producer's text label of each message's capture time.
CAPTURE_TIME_LABELS_SQL = """
SELECT DISTINCT msg_id, strftime(capture_time AT TIME ZONE 'UTC', '%Y--%m--%d %H:%M:%S') AS label
FROM probe_sightings WHERE capture_time IS NOT NULL
"""

# Each device's stays: runs of captures at one place, in order of time and place.
_STAYS = _CAPS + """
, o AS (SELECT *, lag(lng_lat) OVER (PARTITION BY mac ORDER BY capture_time, lng_lat) AS before FROM c)
, r AS (SELECT *, sum(CASE WHEN before = lng_lat THEN 0 ELSE 1 END) OVER (PARTITION BY mac ORDER BY capture_time, lng_lat) AS n
        FROM o)
, s AS (SELECT mac, n, any_value(lng_lat) AS lng_lat, min(capture_time) AS arrived, max(capture_time) AS departed,
               count(*) AS captures FROM r GROUP BY mac, n)
"""
DEVICE_STAYS_SQL = _STAYS + """
SELECT mac, lng_lat, arrived, departed, (epoch_us(departed) - epoch_us(arrived)) // 1000000 AS staytime, captures FROM s
"""

# Moves from each stay to the device's next.
PLACE_MOVES_SQL = _STAYS + """
SELECT from_place, lng_lat AS to_place, count(*) AS moves, count(DISTINCT mac) AS devices
FROM (SELECT mac, lng_lat, lag(lng_lat) OVER (PARTITION BY mac ORDER BY n) AS from_place FROM s)
WHERE from_place IS NOT NULL GROUP BY ALL
"""

# Devices per hour and place, and the median of all other days at the same hour.
OCCUPANCY_AGAINST_USUAL_SQL = f"""
WITH r AS (SELECT CAST(floor(epoch(capture_time) / 3600) AS BIGINT) AS h, lng_lat, mac FROM probe_sightings WHERE {_COMPLETE})
, c AS (SELECT h, lng_lat, count(DISTINCT mac) AS devices FROM r GROUP BY h, lng_lat), d AS (SELECT DISTINCT h // 24 AS day FROM r)
, u AS (SELECT c.h, c.lng_lat, c.devices, median(CASE WHEN d.day IS NOT NULL THEN coalesce(o.devices, 0) END) AS usual
        FROM c LEFT JOIN d ON d.day <> c.h // 24 LEFT JOIN c o ON o.lng_lat = c.lng_lat AND o.h = d.day * 24 + c.h % 24 GROUP BY ALL)
SELECT to_timestamp(h * 3600) AS hour_start, lng_lat, devices, usual, devices - usual AS excess FROM u
"""

# Devices by the day they were first seen at a place and the days after which they are there.
PLACE_VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT lng_lat, mac, CAST(floor(epoch(capture_time) / 86400) AS INTEGER) AS day FROM probe_sightings WHERE {_COMPLETE})
, f AS (SELECT *, min(day) OVER (PARTITION BY lng_lat, mac) AS first FROM v)
, n AS (SELECT lng_lat, first, day - first AS days_later, count(*) AS devices FROM f GROUP BY ALL)
SELECT n.lng_lat, DATE '1970-01-01' + n.first AS first_day, n.days_later, n.devices, n.devices / z.devices AS share
FROM n JOIN n z ON z.lng_lat = n.lng_lat AND z.first = n.first AND z.days_later = 0
"""


def sightings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "probe_sightings")


def minute_occupancy_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices per place and minute: ``window_start, window_end, lng_lat, devices``."""
    return occupancy.minute_occupancy(sightings(spark, tables))


def minute_sightings_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct capture times per device, place and minute."""
    return occupancy.minute_sightings(sightings(spark, tables))


def busiest_place_minutes(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Top place-minutes by distinct devices: ``position, window_start, window_end, lng_lat, devices``."""
    top = occupancy.busiest_place_minutes(occupancy.minute_occupancy(sightings(spark, tables)), n)
    return top.withColumn("position", F.col("position").cast("int"))


def occupancy_alert(spark: SparkSession, tables: str, minimum: int = 2) -> DataFrame:
    """Place-minutes with at least ``minimum`` distinct devices, and the device list."""
    return occupancy.occupancy_alert(sightings(spark, tables), minimum)


def probe_coincident_places(spark: SparkSession, tables: str) -> DataFrame:
    """(lng_lat, capture_time) held by at least two distinct messages: ``messages``."""
    return occupancy.coincident_messages(sightings(spark, tables))


def probe_colocation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per (lng_lat, mac): captures of other devices within 60 seconds: ``pairs``."""
    return occupancy.capture_pair_counts(sightings(spark, tables))


def probe_place_headcount(spark: SparkSession, tables: str) -> DataFrame:
    """Per lng_lat: devices captured within 60 seconds of another device: ``devices``."""
    return occupancy.capture_headcount(sightings(spark, tables))


def probe_colocation_partners(spark: SparkSession, tables: str) -> DataFrame:
    """Per (lng_lat, mac): distinct other devices captured within 60 seconds: ``partners``."""
    return occupancy.capture_partners(sightings(spark, tables))


def capture_time_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One label per message: ``msg_id, label`` ('2026--03--02 08:05:09')."""
    df = sightings(spark, tables).where(F.col("capture_time").isNotNull())
    # copies of a message are equal rows, so (msg_id, capture_time) is one row per message
    return df.select("msg_id", "capture_time").distinct().select(
        "msg_id", producer_label("capture_time").alias("label"))


def device_stays(spark: SparkSession, tables: str) -> DataFrame:
    """Device traces with stay times: ``mac, lng_lat, arrived, departed, staytime, captures``."""
    return stays.device_stays(sightings(spark, tables))


def place_moves(spark: SparkSession, tables: str) -> DataFrame:
    """How devices move between places: ``from_place, to_place, moves, devices``."""
    return stays.place_moves(sightings(spark, tables))


def occupancy_against_usual(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly devices per place next to the usual number: ``hour_start, lng_lat, devices, usual, excess``."""
    return visits.against_usual(sightings(spark, tables))


def place_visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Devices that come back to a place: ``lng_lat, first_day, days_later, devices, share``."""
    return visits.visitor_retention(sightings(spark, tables))
