"""Running counts over a message topic.

The archive ``topic_messages`` is replayed in offset order, one micro-batch
per publish day; running counts never expire, so their state grows with the
number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import words
from countwise.session import join_path, new_work_dir
from countwise.sources.staging import hour_index
from countwise.sources.tables import read_table
from countwise.sources.topics import Topic
from countwise.streaming.queries import run_updates
from countwise.streaming.replay import replay_as_stream

# Whole messages counted by their exact text, as key and 'text:count'.
RUNNING_MESSAGE_COUNT_SQL = """
SELECT decode(payload) AS key, decode(payload) || ':' || CAST(count(*) AS VARCHAR) AS value
FROM topic_messages GROUP BY payload
"""

# Words of all non-null messages, split on single spaces.
RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(decode(payload), ' ')) AS word FROM topic_messages WHERE payload IS NOT NULL)
GROUP BY word
"""


def topic_stream(spark: SparkSession, tables: str, work_dir: str) -> DataFrame:
    """The topic archive as a stream of messages with ``text`` (UTF-8 payload)."""
    df = read_table(spark, tables, "topic_messages")
    day = F.floor(hour_index("publish_time") / 24).cast("bigint")
    stream = replay_as_stream(df, day, work_dir, "topic_messages", order_by=("msg_offset",), settle=False)
    return stream.withColumn("text", F.col("payload").cast("string"))


def count_messages(messages: DataFrame, work_dir: str, every: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Running count of identical messages (``text``) as key = text and value = 'text:count'.  Each change
    also goes to ``topic`` as a keyed message.  Run again with the same folder, it counts on.  Returns
    the current counts."""
    counts = words.keyed_count_message(words.message_count(messages))
    return run_updates(counts, work_dir, ["key"], every=every, topic=topic, unbounded_state=True)[0]


def count_words(messages: DataFrame, work_dir: str, every: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Running count of the words of all messages (``text``): ``word, count``."""
    counts = words.word_count(messages, col="text")
    return run_updates(counts, work_dir, ["word"], every=every, topic=topic, unbounded_state=True)[0]


def running_message_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of identical messages, published whenever one changes: ``count_messages`` over the
    archive, with its messages in a log folder."""
    work = new_work_dir(spark, "running_message_count")
    return count_messages(topic_stream(spark, tables, work), work, topic=Topic(path=join_path(work, "counts-topic")))


def running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of words over all messages (update mode); final state."""
    work = new_work_dir(spark, "running_word_count")
    return count_words(topic_stream(spark, tables, work), work)
