"""Streaming jobs on messages that landed as a folder of files instead of one file."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from epiflow.plans import streams

from table_checks import data_dir

JOBS = [
    "stream_ingest_messages",
    "stream_quarantine",
    "stream_filter_records",
    "stream_drop_redeliveries",
    "nowcast_diagnoses",
    "stream_daily_totals",
    "late_message_backfill",
    "stream_merge",
    "stream_moving_average",
    "stream_alerts",
    "provisional_alerts",
    "stream_weekly_totals",
    "stream_merge_islands",
    "stream_statistics",
    "stream_regression",
]


@pytest.fixture(scope="module")
def folders(spark):
    """The same messages as one file and as a folder of two."""
    messages = pq.read_table(os.path.join(data_dir("sf0.001"), "feed_messages.parquet"))
    one, several = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    pq.write_table(messages, os.path.join(one, "feed_messages.parquet"))
    os.mkdir(os.path.join(several, "feed_messages.parquet"))
    half = len(messages) // 2
    for i, part in enumerate((messages.slice(0, half), messages.slice(half))):
        pq.write_table(part, os.path.join(several, "feed_messages.parquet", f"part-{i}.parquet"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield one, several
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


def rows(df) -> list[str]:
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("job", JOBS)
def test_messages_in_a_folder_give_the_same_rows(spark, folders, job):
    one, several = (rows(getattr(streams, job)(spark, folder)) for folder in folders)
    assert one and one == several
