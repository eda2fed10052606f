"""The table of updates: latest rows, snapshots, interrupted snapshots and merged corrections."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.streaming import sinks
from countwise.streaming.sinks import EPOCH, KeyedTable, latest_by_key

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def rows(frame):
    found = [tuple(row) for row in frame.collect()]
    assert len(found) == len({k for k, _ in found})
    return dict(found)


@pytest.fixture()
def table(spark, scratch):
    return lambda: KeyedTable(f"{scratch}/updates", ["k"], SCHEMA, least_batches=4)


def put(spark, table, batch_id, **values):
    table(spark.createDataFrame(list(values.items()), SCHEMA), batch_id)


def folders(scratch, name):
    return sorted(x for x in os.listdir(f"{scratch}/{name}") if not x.startswith(".") and not x.endswith(".done"))


def test_latest_rows_over_snapshots_and_restarts(spark, scratch, table):
    one, expected = table(), {}
    for batch_id in range(14):
        if batch_id == 6:
            one = table()  # a restarted query, which repeats its last batch
            put(spark, one, 5, **{"c5": 5, "all": 5})
        put(spark, one, batch_id, **{f"c{batch_id}": batch_id, "all": batch_id})
        expected |= {f"c{batch_id}": batch_id, "all": batch_id}
        assert rows(one.latest(spark)) == expected == rows(table().latest(spark))
    assert len(folders(scratch, "updates-snapshots")) in (2, 3)
    # What is read is one snapshot and the few updates after it.
    assert len(one._batches(spark, one._last(spark)[1])) < 8


def test_reading_costs_as_much_as_the_current_table(spark, table):
    one = table()
    for batch_id in range(24):
        put(spark, one, batch_id, **{f"k{n}": batch_id for n in range(50)})
    read = one.latest(spark)
    assert len(read.inputFiles()) < 24 and rows(read) == {f"k{n}": 23 for n in range(50)}


def test_an_interrupted_snapshot_is_ignored_and_replaced(spark, scratch, table):
    one = table()
    for batch_id in range(3):
        put(spark, one, batch_id, a=batch_id)
    # Made up: half a snapshot, as a lost machine would leave it.
    spark.createDataFrame([("a", -1)], SCHEMA).write.parquet(f"{scratch}/updates-snapshots/000000001")
    assert rows(table().latest(spark)) == {"a": 2}
    put(spark, table(), 3, a=3, b=1)
    assert rows(table().latest(spark)) == {"a": 3, "b": 1}
    assert os.path.exists(f"{scratch}/updates-snapshots/000000001-3.done")


def test_merged_rows_hold_until_the_stream_changes_them(spark, table):
    one = table()
    assert rows(one.latest(spark)) == {}
    put(spark, one, 0, a=1, b=1)
    one.merge(spark.createDataFrame([("b", 5), ("c", 7)], SCHEMA).withColumn(EPOCH, F.lit(9)))
    assert rows(table().latest(spark)) == {"a": 1, "b": 5, "c": 7}
    put(spark, table(), 1, a=2)
    put(spark, table(), 2, b=6)
    assert rows(table().latest(spark)) == {"a": 2, "b": 6, "c": 7}


def test_large_tables_are_read_by_more_tasks(spark, scratch, table, monkeypatch):
    one = table()
    put(spark, one, 0, a=1, b=2)
    put(spark, one, 1, b=3)
    monkeypatch.setattr(sinks, "BYTES_PER_TASK", 100)
    latest = one.latest(spark)
    assert rows(latest) == {"a": 1, "b": 3}
    assert latest.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_latest_counts_are_found_without_a_sort(spark):
    updates = spark.createDataFrame([("a", 1, 0), ("a", None, 2), ("b", 5, 1), ("a", 3, 1)], f"k string, n long, {EPOCH} long")
    latest = latest_by_key(updates, ["k"])
    assert rows(latest) == {"a": None, "b": 5}
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()
