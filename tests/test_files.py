"""Readers and writers: CSV with a header, a folder of text files, ordered
text output across part files, and staging whole files into a folder."""

import glob
import os

import pytest

from pyspark.sql import functions as F

from countwise.operators import ordering
from countwise.sources import staging
from countwise.sources.files import read_lines, stream_lines, write_text
from countwise.sources.staging import stage_as_file_stream
from countwise.streaming.queries import run_batches, staged_partitions


def test_folder_of_text_files(spark, scratch):
    for name, text in [("a.txt", "x y\n\nz"), ("b.txt", "x\n")]:
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    lines = read_lines(spark, scratch)
    assert sorted(r.value for r in lines.collect()) == ["", "x", "x y", "z"]
    assert lines.select(F.countDistinct("file_name")).first()[0] == 2


def test_numbered_output_is_ordered_across_files(spark, scratch):
    df = spark.range(0, 5000).select(F.col("id").alias("line_id"), ((F.col("id") * 7919) % 1000).alias("value"))
    numbered = ordering.numbered_sort(df, tiebreak=["line_id"])
    write_text(numbered.select(ordering.position_line(numbered).alias("line")), "line", os.path.join(scratch, "out"))
    files = sorted(glob.glob(os.path.join(scratch, "out", "part-*")))
    assert len(files) > 1
    positions = []
    for path in files:
        with open(path) as f:
            positions += [int(line.split(",")[0].lstrip("(")) for line in f]
    assert positions == list(range(1, 5001))


def test_staging_moves_whole_files_in_batch_order(spark, scratch):
    df = spark.createDataFrame([(b, i, f"line {b}-{i}") for b in (3, 1, 2) for i in range(3)],
                               "b long, i int, value string")
    moved = stage_as_file_stream(df, "b", os.path.join(scratch, "watched"), os.path.join(scratch, "staging"),
                                 fmt="text", order_by=("i",), columns=["value"])
    assert [os.path.basename(p) for p in moved] == sorted(os.path.basename(p) for p in moved)
    mtimes = [os.path.getmtime(p.replace("file:", "")) for p in moved]
    assert mtimes == sorted(mtimes)
    with open(moved[0].replace("file:", "")) as f:
        assert f.read().splitlines() == ["line 1-0", "line 1-1", "line 1-2"]


def test_staging_several_files_per_batch(spark, scratch):
    from countwise.sources.files import stream_parquet
    from countwise.streaming.queries import run_batches
    from countwise.streaming.sinks import EpochTable

    df = spark.createDataFrame([(b, i) for b in (5, 6, 7) for i in range(40 if b != 6 else 1)],
                               "b long, i long")
    watched = os.path.join(scratch, "w")
    moved = stage_as_file_stream(df, "b", watched, os.path.join(scratch, "s"), files_per_batch=4)
    assert len(moved) == 12 and len(os.listdir(watched.replace("file:", ""))) >= 12
    # one micro-batch per batch value, however its rows were split into files
    table = EpochTable(os.path.join(scratch, "out"), transform=lambda b: b.groupBy().count())
    run_batches(stream_parquet(spark, watched, df.drop("b").schema, max_files_per_trigger=4),
                os.path.join(scratch, "job"), table)
    counts = sorted((r.batch_id, r["count"]) for r in table.read(spark).collect())
    assert counts == [(0, 40), (1, 1), (2, 40)]


def test_text_files_are_written_without_a_folder_each(spark, scratch):
    rows = spark.createDataFrame([(2, 1, "c"), (1, 2, None), (1, 1, "ä\r"), (-3, 1, "")], "b int, n int, value string")
    staging = os.path.join(scratch, "staging")
    moved = stage_as_file_stream(rows, "b", os.path.join(scratch, "watched"), staging, fmt="text", order_by=("n",),
                                 columns=["value"])
    assert [open(path, encoding="utf-8", newline="").read() for path in moved] == ["\n", "ä\r\n\n", "c\n"]
    assert not [entry for entry in os.scandir(staging) if entry.is_dir()]
    assert sorted(moved, key=os.path.getmtime) == moved
    with pytest.raises(FileExistsError):
        stage_as_file_stream(rows, "b", os.path.join(scratch, "watched"), staging, fmt="text", columns=["value"])


def test_state_is_sized_from_files_watched_in_the_work_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "watched"))
    with open(os.path.join(scratch, "watched", "actions-1.txt"), "w") as file:
        file.write("{}\n")
    assert staged_partitions(spark, scratch, None, None) == 1


def test_a_micro_batch_of_many_files_starts_no_job_to_look_them_up(spark, scratch):
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    for number in range(40):
        with open(os.path.join(watched, f"{number:02d}.txt"), "w") as file:
            file.write("line\n")
    key, seen = "spark.sql.sources.parallelPartitionDiscovery.threshold", []
    before = spark.conf.get(key)
    run_batches(stream_lines(spark, watched, 100), scratch, lambda batch, _: seen.append((batch.count(), int(spark.conf.get(key)))))
    assert seen[0][0] == 40 and seen[0][1] >= 100 and spark.conf.get(key) == before


def test_large_tables_are_staged_by_more_tasks(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    spark.range(200).write.parquet(path)
    monkeypatch.setattr(staging, "BYTES_PER_TASK", 100)
    monkeypatch.setattr(staging, "_write_partitions", lambda ordered, *_: tasks.append(ordered.rdd.getNumPartitions()) or {})
    tasks = []
    stage_as_file_stream(spark.read.parquet(path), "id", os.path.join(scratch, "w"), os.path.join(scratch, "s"), columns=[])
    assert tasks[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))
