"""Small inputs with the results that the feeds' rules state. All values are made up for the test."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from epiflow.functions.parsing import parse_integer
from epiflow.sources.messages import decode_messages
from epiflow.workspace import folder_key


def test_integers_do_not_end_in_a_line_end(spark):
    values = ["5", " 5\t", "5\r", "5\n", "5\r\n", "-7", "1.0", ""]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(parse_integer("v")).collect()
    assert [r[0] for r in got] == [5, 5, None, None, None, -7, None, None]


@pytest.mark.parametrize(
    "end, parsed",
    [("", True), (" \n", True), (" trailing", False), ("]", False), ("}", False), ("{}", False), (",{}", False),
     ("],[{}", False), ('},{"v":{}', False), (',"x":1', False)],
)
def test_a_message_is_one_whole_object(spark, end, parsed):
    value = ('{"Diagnostico": 1, "CEP": 11001}' + end).encode()
    row = ("secretary", 0, 1, b"k", value, dt.datetime(2026, 1, 5), 0)
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"
    got = decode_messages(spark.createDataFrame([row], schema)).first()
    assert (got.parsed, got.diagnosed) == (parsed, 1 if parsed else None)


def test_similar_folders_stay_apart():
    assert folder_key("/data/a-b") != folder_key("/data/a_b") != folder_key("/data/a/b")
