"""Usual numbers, returning visitors, people per device and the daily load, against plain versions."""

import datetime as dt
import json
import os
import random
import statistics
from collections import Counter

import pytest

from countwise.operators import visits
from countwise.plans import daily_load, probes
from tests.oracle import assert_same

T0 = dt.datetime(2024, 1, 1)


def captures(seed=3, days=5):
    chosen = random.Random(seed)
    rows = [(chosen.choice("abcdefA"), T0 + dt.timedelta(days=chosen.randrange(days), hours=chosen.randrange(3), seconds=chosen.randrange(3600)),
             chosen.choice("XXXYZ")) for _ in range(150)]
    return rows + rows[:9] + [(None, T0, "X"), ("a", None, "X"), ("a", T0 + dt.timedelta(days=40), None)]


@pytest.mark.parametrize("days", [1, 4, 5])
def test_usual_numbers(spark, days):
    rows = captures(days=days)
    seen = {(time.replace(minute=0, second=0), place, mac) for mac, time, place in rows if None not in (mac, time, place)}
    counts = Counter((hour, place) for hour, place, _ in seen)
    dates = {hour.date() for hour, _ in counts}
    expected = {}
    for (hour, place), n in counts.items():
        others = [counts[dt.datetime.combine(day, hour.time()), place] for day in dates - {hour.date()}]
        usual = statistics.median(others) if others else None
        expected[hour, place] = (n, usual, n - usual if others else None)
    table = spark.createDataFrame([(*row, 1) for row in rows], "mac string, capture_time timestamp, lng_lat string, devices int")
    assert {tuple(row[:2]): tuple(row[2:]) for row in visits.against_usual(table).collect()} == expected


def test_returning_visitors(spark):
    day = [T0 + dt.timedelta(days=k, hours=5) for k in range(4)]
    rows = [("a", day[0], "X"), ("a", day[0], "X"), ("a", day[2], "X"), ("b", day[0], "X"), ("b", day[1], "X"), ("b", day[2], "X"),
            ("c", day[1], "X"), ("a", day[3], "Y"), (None, day[0], "X")]
    found = visits.visitor_retention(spark.createDataFrame(rows, "mac string, capture_time timestamp, lng_lat string"))
    first, second, last = (day[k].date() for k in (0, 1, 3))
    assert sorted(map(tuple, found.collect())) == [("X", first, 0, 2, 1.0), ("X", first, 1, 1, 0.5), ("X", first, 2, 2, 1.0),
                                                   ("X", second, 0, 1, 1.0), ("Y", last, 0, 1, 1.0)]


def test_both_on_odd_tables(spark, odd):
    assert assert_same(probes.occupancy_against_usual(spark, odd), odd, probes.OCCUPANCY_AGAINST_USUAL_SQL)
    assert assert_same(probes.place_visitor_retention(spark, odd), odd, probes.PLACE_VISITOR_RETENTION_SQL)


def test_daily_load_and_a_day_loaded_again(spark, scratch):
    def payload(mac, second, place="L"):
        return json.dumps({"mac": mac, "capture_time": int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) + second, "lng_lat": place}).encode()
    # Made-up messages: b repeats on its day, a on the next one and once more in the same minute; two can't be used.
    days = [[payload("a", 0), payload("b", 1), payload("b", 1), None], [payload("a", 0), payload("a", 9), payload("c", 9), b"{"], [payload("d", 86400 * 2, "M")]]
    rows = [(10 * k + n, 0, T0 + dt.timedelta(days=k, seconds=n), body) for k, bodies in enumerate(days) for n, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "msg_offset long, topic_partition int, publish_time timestamp, payload binary")
    expected = [(T0.date(), 4, 1, 1, 2, 2, 1), (T0.date() + dt.timedelta(days=1), 4, 1, 1, 2, 2, 1), (T0.date() + dt.timedelta(days=2), 1, 0, 0, 1, 1, 1)]
    archive = os.path.join(scratch, "archive")
    for day in (0, 1, 2, 1, 0):
        daily_load.load_day(payloads, archive, T0.date() + dt.timedelta(days=day))
    assert sorted(map(tuple, daily_load.load_report(spark, archive).collect())) == expected
    counts = {(row["window_start"], row["lng_lat"]): row["devices"] for row in daily_load.archive_occupancy(spark, archive).collect()}
    assert counts == {(T0, "L"): 3, (T0 + dt.timedelta(days=2), "M"): 1}
    assert sorted(row["msg_offset"] for row in spark.read.parquet(f"{archive}/sightings").collect()) == [0, 1, 11, 12, 20]
    payloads.write.parquet(os.path.join(scratch, "probe_payloads.parquet"))
    assert sorted(map(tuple, daily_load.daily_probe_load(spark, scratch).collect())) == expected
