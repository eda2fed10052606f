"""Inputs that are rare in practice but must not lose rows or stop a job; all values are made up."""

import json

from pyspark.sql import functions as F

from countwise.functions.numbers import parse_long
from countwise.functions.records import decode_probe_payloads
from countwise.operators import colocation, ordering
from countwise.session import join_path
from countwise.sources.files import stream_lines
from countwise.sources.staging import stage_as_file_stream
from countwise.streaming.queries import run_batches
from countwise.streaming.runner import state_partitions_for

LONGEST = 2 ** 63 - 1


def test_staging_keeps_all_rows_when_the_session_limits_records_per_file(spark, scratch):
    rows = spark.range(100).withColumn("batch", F.col("id") % 2)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        files = stage_as_file_stream(rows, "batch", join_path(scratch, "watched"), join_path(scratch, "staging"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(files) == 2
    assert spark.read.parquet(join_path(scratch, "watched")).count() == 100


def test_unknown_input_gets_all_state_partitions(spark):
    assert state_partitions_for(spark, 0) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def decoded(spark, texts):
    rows = spark.createDataFrame([(k, None, bytearray(text.encode())) for k, text in enumerate(texts)],
                                 "msg_offset long, publish_time timestamp, payload binary")
    return decode_probe_payloads(rows).orderBy("msg_offset").collect()


def probe(**members):
    return json.dumps({"mac": "AA", "lng_lat": "1::2", "capture_time": 1_772_409_600} | members)


def test_only_one_json_object_is_accepted(spark):
    good = probe()
    rows = decoded(spark, [good, f" {good}\n", good + good, good + "}", good + " junk", good + "," + good,
                           good + "] junk", f"[{good}]", ""])
    assert [row["reject_reason"] is None for row in rows] == [True, True] + [False] * 7


def test_unusable_capture_times_are_rejected_and_short_iso_forms_read(spark):
    rows = decoded(spark, [probe(capture_time=t) for t in (
        1_772_409_600_000_000, LONGEST, "2026-03-02T08:14:31+08", "2026-03-02T08:14+08:00", "2026-03-02T00:14:31Z")])
    assert [row["reject_reason"] is None for row in rows] == [False, False, True, True, True]
    assert [row["capture_time"].minute for row in rows[2:]] == [14, 14, 14]


def test_number_in_a_text_field_keeps_its_own_literal(spark):
    row, = decoded(spark, ['{"extra":{"brand":5},"brand":7.10,"mac":"A","lng_lat":"x","capture_time":1}'])
    assert row["brand"] == "7.10"


def test_carriage_return_is_no_digit(spark):
    rows = spark.createDataFrame([("5",), ("5\r",), ("5\n",)], "value string")
    assert [row[0] for row in rows.select(parse_long("value")).collect()] == [5, None, None]


def test_streamed_lines_keep_their_carriage_returns(spark, scratch):
    lines = spark.createDataFrame([(0, "a b\r"), (0, "c\rd")], "batch long, value string")
    watched = join_path(scratch, "watched")
    stage_as_file_stream(lines, "batch", watched, join_path(scratch, "staging"), fmt="text")
    seen = []
    run_batches(stream_lines(spark, watched), scratch, lambda batch, _: seen.extend(batch.collect()))
    assert sorted(row["value"] for row in seen) == ["a b\r", "c\rd"]


def test_colocation_near_the_limits_of_time(spark):
    gap = 60
    times = [base + step for base in (-2 ** 63, -90, 0, 4_000_000_000_000_000_000, LONGEST - 200)
             for step in (0, 1, 59, 60, 61, 119, 121, 200)]
    records = [("p", "abc"[k % 3], time) for k, time in enumerate(times)]
    frame = spark.createDataFrame(records, "place string, who string, ts long")
    near = [(a, b) for a in records for b in records if a[1] != b[1] and abs(a[2] - b[2]) <= gap]
    expected = {who: sum(a[1] == who for a, _ in near) for who in "abc"}
    assert {r["who"]: r["pairs"] for r in colocation.pair_counts_within_gap(frame, "place", "who", "ts", gap).collect()} == expected
    assert colocation.pairs_within_gap(frame, "place", "who", "ts", gap).count() == len(near)
    partners = {who: len({b[1] for a, b in near if a[1] == who}) for who in "abc"}
    found = colocation.partner_counts_within_gap(frame, "place", "who", "ts", gap).collect()
    assert {r["who"]: r["partners"] for r in found} == partners


def test_numbering_over_many_partitions(spark):
    values = spark.range(500).select((F.lit(499) - F.col("id")).alias("value"))
    numbered = ordering.number_in_order(values, [F.col("value").asc()], [], num_partitions=40)
    assert all(row["position"] == row["value"] + 1 for row in numbered.collect())
