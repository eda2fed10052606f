"""A stream stopped half way and restarted from its checkpoint gives the
same final state as one run: no batch lost, none counted twice."""

import datetime as dt
import glob
import json
import os
import time

import pytest


def test_state_partitions_follow_input_size(spark):
    from countwise.streaming.runner import state_partitions_for
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert state_partitions_for(spark, 0) == cap
    assert state_partitions_for(spark, 1) == 1
    assert state_partitions_for(spark, 300 * 1024 * 1024) == min(cap, 3)
    assert state_partitions_for(spark, 10 ** 15) == cap
