"""Text, topic and action stream jobs over small tables built by the tests."""

import datetime as dt
import os

from countwise.plans import text_streams, topic_streams
from tests.oracle import assert_same


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_text_streams(spark, scratch):
    rows = [(1, "f0", 0, "a b"), (2, "f0", 0, ""), (3, "f1", 1, "a  a "), (4, "f2", 3, "Lumo lumo,"),
            (5, "f2", 3, " x")]
    _write(spark, scratch, "text_lines", rows, "line_id long, file_name string, batch_no int, value string")
    assert_same(text_streams.batch_word_count(spark, scratch), scratch, text_streams.BATCH_WORD_COUNT_SQL)
    assert_same(text_streams.running_file_word_count(spark, scratch), scratch,
                text_streams.RUNNING_FILE_WORD_COUNT_SQL)
    preview = text_streams.batch_preview(spark, scratch)
    assert sorted(r.batch_no for r in preview.collect()) == [0, 0, 1, 3, 3]


def test_topic_streams(spark, scratch):
    t = dt.datetime(2026, 3, 2)
    payloads = [b"aa", b"aa", b"Aa", b"aa ", None, b"", b"x y", b"caf\xc3\xa9", None]
    rows = [(i, 0, t + dt.timedelta(hours=20 * i), p) for i, p in enumerate(payloads)]
    _write(spark, scratch, "topic_messages", rows,
           "msg_offset long, topic_partition int, publish_time timestamp, payload binary")
    assert_same(topic_streams.running_message_count(spark, scratch), scratch,
                topic_streams.RUNNING_MESSAGE_COUNT_SQL)
    assert_same(topic_streams.running_word_count(spark, scratch), scratch, topic_streams.RUNNING_WORD_COUNT_SQL)
