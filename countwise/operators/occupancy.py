"""Windowed occupancy and sighting counts over probe sightings.

The same functions take batch or streaming DataFrames.  On a stream they
add a watermark on the event time first, so late rows are dropped and state
is evicted; on a batch nothing is late.

Exact distinct counts are computed as deduplicate-then-count.  Spark plans
this as a partial aggregation on the finest key (window, place, device)
followed by a count per (window, place); both exchanges are keyed by the
window too, so a busy place is spread over all of its minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.times import rows_above_watermark, time_micros, window_text

from countwise.operators import colocation

ENTITY, TIME, PLACE = "mac", "capture_time", "lng_lat"
DELAY = "60 seconds"
MINUTE = "1 minute"
GAP_MICROS = 60 * 1_000_000


def _watermarked(df: DataFrame, time: str, delay: str | None) -> DataFrame:
    return df.withWatermark(time, delay) if df.isStreaming and delay else df


def complete_rows(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE) -> DataFrame:
    """Rows with an entity, an event time and a place.

    On a stream it is written as one expression over the event time, so
    the optimizer keeps it above a watermark: every row, complete or not,
    still moves the watermark forward.  On a batch it is a plain conjunction
    that reaches the Parquet scan.
    """
    present = F.col(entity).isNotNull() & F.col(place).isNotNull()
    if df.isStreaming:
        return df.where(rows_above_watermark(present, time))
    return df.where(present & F.col(time).isNotNull())


def sighting_counts(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE,
                    delay: str | None = DELAY, duration: str = MINUTE) -> DataFrame:
    """Distinct event times per (window, place, entity): ``window_start,
    window_end, place, entity, count``.

    On a stream, a row is late when its event time is at or before the
    watermark (the greatest event time of earlier micro-batches minus
    ``delay``).  The watermark sees every row, including rows with a NULL
    place or entity, before they are filtered out.
    """
    src = _watermarked(df, time, delay)
    kept = complete_rows(src, entity, time, place).dropDuplicates([place, entity, time])
    counted = kept.groupBy(F.window(time, duration).alias("window"), place, entity).count()
    return counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          place, entity, "count")


def occupancy(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE,
              delay: str | None = DELAY, duration: str = MINUTE, out: str = "devices") -> DataFrame:
    """Distinct entities per (window, place): ``window_start, window_end, place, devices``.

    One streaming query: the window is projected first and the
    deduplication key holds it, so a row is late when its window has ended
    at or before the watermark, and state for closed windows is dropped.
    """
    src = _watermarked(df, time, delay)
    kept = complete_rows(src, entity, time, place).select(
        F.window(time, duration).alias("window"), place, entity)
    counted = kept.dropDuplicates(["window", place, entity]).groupBy("window", place).agg(
        F.count(F.lit(1)).alias(out))
    return counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          place, out)


def occupancy_feed(df: DataFrame, arrival: str = "ingest_time", entity: str = ENTITY, time: str = TIME,
                   place: str = PLACE, delay: str | None = DELAY, duration: str = MINUTE, out: str = "devices") -> DataFrame:
    """``occupancy`` with ``ingest_hour``: the hour in which the newest entity of a (window, place) arrived.

    On a stream in update mode a count is emitted only when it has grown, as repeated entities are dropped
    before they are counted.  A micro-batch should not span hours: it would report at its last one.
    """
    kept = complete_rows(_watermarked(df, time, delay), entity, time, place).select(
        F.window(time, duration).alias("window"), place, entity, arrival)
    counted = kept.dropDuplicates(["window", place, entity]).groupBy("window", place).agg(
        F.count(F.lit(1)).alias(out), F.max(arrival).alias("newest"))
    return counted.select(F.date_trunc("hour", "newest").alias("ingest_hour"), F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), place, out)


def short_counts(live: DataFrame, archive: DataFrame, place: str = PLACE, out: str = "devices") -> DataFrame:
    """The (window, place) pairs that ``archive`` counts more entities for than ``live``, with both counts
    (0 where ``live`` has no row)."""
    keys = ["window_start", place]
    both = archive.withColumnRenamed(out, "archive_" + out).join(
        live.select(*keys, F.col(out).alias("live_" + out)), keys, "left")
    return (both.withColumn("live_" + out, F.coalesce("live_" + out, F.lit(0)))
            .where(F.col("archive_" + out) > F.col("live_" + out))
            .select("window_start", "window_end", place, "live_" + out, "archive_" + out))


def occupancy_from_sightings(relay: DataFrame, entity: str = ENTITY, place: str = PLACE,
                             delay: str | None = "300 seconds", out: str = "devices") -> DataFrame:
    """Second stage of two-stage occupancy, over a per-device sighting changelog
    with flat ``window_start``/``window_end``.  Each (window, place, entity)
    contributes once, however often its row is repeated; the watermark is on
    the flat ``window_end``, which is also in the deduplication key."""
    src = relay.withWatermark("window_end", delay) if relay.isStreaming and delay else relay
    kept = src.where(F.col(entity).isNotNull() & F.col(place).isNotNull())
    counted = (kept.dropDuplicates(["window_start", "window_end", place, entity])
               .groupBy("window_start", "window_end", place).agg(F.count(F.lit(1)).alias(out)))
    return counted


def minute_occupancy(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE,
                     out: str = "devices") -> DataFrame:
    """Batch distinct entities per (minute, place); nothing is late."""
    w = F.window(time, MINUTE)
    return (complete_rows(df, entity, time, place).groupBy(w.alias("window"), place)
            .agg(F.count_distinct(entity).alias(out))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), place, out))


def minute_sightings(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE) -> DataFrame:
    """Batch distinct event times per (minute, place, entity)."""
    w = F.window(time, MINUTE)
    return (complete_rows(df, entity, time, place).groupBy(w.alias("window"), place, entity)
            .agg(F.count_distinct(time).alias("count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    place, entity, "count"))


def occupancy_alert(df: DataFrame, minimum: int = 2, entity: str = ENTITY, time: str = TIME,
                    place: str = PLACE) -> DataFrame:
    """(minute, place) with at least ``minimum`` distinct entities, and their
    sorted list.  The list holds one entry per distinct entity of one place
    and minute, so it is bounded by that minute's devices, not by the data."""
    w = F.window(time, MINUTE)
    distinct = complete_rows(df, entity, time, place).select(w.alias("window"), place, entity).distinct()
    grouped = distinct.groupBy("window", place).agg(F.count(F.lit(1)).alias("devices"),
                                                    F.array_sort(F.collect_list(entity)).alias("macs"))
    return grouped.where(F.col("devices") >= minimum).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        place, "devices", "macs")


def busiest_place_minutes(occ: DataFrame, n: int = 10, place: str = PLACE, count: str = "devices") -> DataFrame:
    """Top ``n`` (minute, place) by distinct devices; ties by window_start then place."""
    order = [F.col(count).desc(), F.col("window_start").asc(), F.col(place).asc()]
    top = occ.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      "window_start", "window_end", place, count)


def distinct_captures(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE) -> DataFrame:
    """Distinct (place, entity, time) of complete rows."""
    return complete_rows(df, entity, time, place).select(place, entity, time).distinct()


def capture_pair_counts(df: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Per (lng_lat, mac): captures of other devices at the place within the gap."""
    caps = distinct_captures(df).withColumn("__t", time_micros(TIME))
    return colocation.pair_counts_within_gap(caps, PLACE, ENTITY, "__t", gap_micros)


def capture_headcount(df: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Per lng_lat: devices with a capture within the gap of another device's."""
    caps = distinct_captures(df).withColumn("__t", time_micros(TIME))
    return colocation.headcount_within_gap(caps, PLACE, ENTITY, "__t", gap_micros, out="devices")


def capture_partners(df: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Per (lng_lat, mac): distinct other devices captured there within the gap."""
    caps = complete_rows(df, ENTITY, TIME, PLACE).select(PLACE, ENTITY, time_micros(TIME).alias("__t"))
    return colocation.partner_counts_within_gap(caps, PLACE, ENTITY, "__t", gap_micros)


def coincident_messages(df: DataFrame) -> DataFrame:
    """(capture_time, lng_lat) carried by at least two distinct messages."""
    rows = df.where(F.col(TIME).isNotNull() & F.col(PLACE).isNotNull()).select(PLACE, TIME, "msg_id").distinct()
    return colocation.coincident_records(rows, PLACE, TIME, out="messages").select(PLACE, TIME, "messages")


def closed_window_messages(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE,
                           delay: str | None = DELAY, duration: str = MINUTE) -> DataFrame:
    """One message per (window, place, entity) group: key = place, value =
    '[start, end]'.  A NULL place or entity is a group of its own; rows
    without an event time are ignored.  In append mode each group is
    published once, after the watermark passes its window's end."""
    src = _watermarked(df, time, delay)
    groups = (src.where(F.col(time).isNotNull())
              .groupBy(F.window(time, duration).alias("window"), place, entity).count())
    return groups.select(F.col(place).alias("key"), window_text("window.start", "window.end").alias("value"))
