"""Probe payload decoding against a plain-Python decoder of the same rules."""

import datetime as dt
import json

from countwise.functions.records import decode_probe_payloads

UTC = dt.timezone.utc
_INT32 = (-(2 ** 31), 2 ** 31 - 1)


class _Num:
    def __init__(self, text, is_int):
        self.text, self.is_int = text, is_int


def test_fields_share_one_parsed_payload(spark):
    decoded = decode_probe_payloads(spark.createDataFrame([(1, None, b"{}")], "msg_offset long, publish_time timestamp, payload binary"))
    # One for the fields, and two to see whether something follows the object.
    assert decoded._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") <= 4
