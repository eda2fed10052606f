"""Stays and moves against walking each device's captures one by one."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countwise.operators import stays

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "mac string, capture_time timestamp, lng_lat string, run int"


def walked(rows):
    """Stays as (mac, place, arrived, departed, staytime, captures), and moves as ((from, to), mac)."""
    found, moves, last = [], [], None
    for mac, time, place in sorted({row[:3] for row in rows if None not in row[:3]}):
        if last and last[:2] == [mac, place]:
            last[3], last[5] = time, last[5] + 1
        else:
            if last and last[0] == mac:
                moves.append(((last[1], place), mac))
            last = [mac, place, time, time, 0, 1]
            found.append(last)
    return sorted((*s[:4], int((s[3] - s[2]).total_seconds()), s[5]) for s in found), moves


def counted(moves):
    devices = Counter(pair for pair, _ in {*moves})
    return sorted((*pair, n, devices[pair]) for pair, n in Counter(pair for pair, _ in moves).items())


def check(spark, rows, **options):
    table = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    expected, moves = walked(rows)
    assert sorted(map(tuple, stays.device_stays(table, **options).collect())) == expected
    assert sorted(map(tuple, stays.place_moves(table, **options).collect())) == counted(moves)
    return expected, moves


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_stays_written_by_hand(spark):
    rows = [("a", at(0), "X"), ("a", at(3000), "X"), ("a", at(3000), "X"), ("a", at(9000.5), "X"),  # over two borders
            ("a", at(9001), "Y"), ("a", at(9001), "X"),  # one instant: X comes before Y
            ("a", at(90000), "Y"), ("b", at(5), "X"), (None, at(5), "X"), ("b", None, "X"), ("b", at(5), None), ("A", at(1), "X")]
    expected, moves = check(spark, rows)
    assert expected == [("A", "X", at(1), at(1), 0, 1), ("a", "X", at(0), at(9001), 9001, 4), ("a", "Y", at(9001), at(90000), 80999, 2),
                        ("b", "X", at(5), at(5), 0, 1)]
    assert moves == [(("X", "Y"), "a")]


def test_random_walks_in_buckets_of_any_width(spark):
    rng = random.Random(2)
    # One device holds a third of all captures; places change often, seldom or at each capture.
    rows = [(rng.choice("aaabcdef"), at(rng.randrange(2000)), rng.choice("XXXXYZ")) for _ in range(1500)]
    rows += [("g", at(k), "XY"[k % 2]) for k in range(0, 300, 3)] + [("h", at(k * 40), "X") for k in range(50)]
    for width in (1, 60, 700, 10_000):
        expected, moves = check(spark, rows, bucket_seconds=width)
    assert len(moves) == len(expected) - len({row[0] for row in expected})


def test_a_busy_device_is_spread_over_tasks(spark):
    """No task of the walk holds more than one bucket's share of a device, and borders are few."""
    table = spark.range(40_000).select(F.lit("a").alias("mac"), F.timestamp_seconds(F.col("id") * 10 + 1_700_000_000).alias("capture_time"),
                                       F.when(F.col("id") % 3 == 0, "X").otherwise("Y").alias("lng_lat"))
    steps = stays._steps(table, "mac", "capture_time", "lng_lat", 3600)
    assert steps.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 360
    assert steps.where("before IS NULL OR after IS NULL").count() <= 2 * 113


@pytest.mark.parametrize("job", [stays.device_stays, stays.place_moves])
def test_tasks_grow_in_number_not_in_size(spark, tmp_path, monkeypatch, job):
    path = str(tmp_path / "captures")
    spark.range(500).select(F.col("id").cast("string").alias("mac"), F.timestamp_seconds("id").alias("capture_time"),
                            F.lit("X").alias("lng_lat")).coalesce(1).write.parquet(path)
    monkeypatch.setattr(stays, "BYTES_PER_TASK", 100)
    table = spark.read.parquet(path)
    tasks = stays._tasks(table)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = job(table)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    exchanges = [line for line in plan if "RepartitionByExpression" in line]
    assert all(line.endswith(f"], {tasks}") for line in exchanges)
    assert {line.count("#") for line in exchanges} == {1, 2}  # by device, and by device and bucket
