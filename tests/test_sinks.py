"""Per-batch sinks: a replayed batch replaces its first attempt, and the
latest update of each key is the table's state."""

import os

from countwise.streaming.sinks import EpochTable, latest_by_key


def test_replayed_batch_is_written_once(spark, scratch):
    table = EpochTable(os.path.join(scratch, "t"))
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long")
    table(first, 0)
    table(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    # batch 1 runs again after a failure, with the same input
    table(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    rows = sorted((r.k, r.v, r.batch_id) for r in table.read(spark).collect())
    assert rows == [("a", 1, 0), ("a", 2, 1), ("b", 1, 0)]
    state = sorted(tuple(r) for r in latest_by_key(table.read(spark), ["k"]).collect())
    assert state == [("a", 2), ("b", 1)]


def test_empty_table_reads_with_schema(spark, scratch):
    table = EpochTable(os.path.join(scratch, "empty"))
    df = table.read(spark, spark.createDataFrame([], "k string, v long").schema)
    assert df.columns == ["k", "v", "batch_id"] and df.count() == 0


def test_null_key_is_one_group(spark, scratch):
    table = EpochTable(os.path.join(scratch, "n"))
    table(spark.createDataFrame([(None, "x:1"), ("x", "x:1")], "key string, value string"), 0)
    table(spark.createDataFrame([(None, None)], "key string, value string"), 1)
    state = sorted(latest_by_key(table.read(spark), ["key"]).collect(), key=lambda r: str(r.key))
    assert [(r.key, r.value) for r in state] == [(None, None), ("x", "x:1")]
