"""Readers for landed Parquet tables, always with a declared schema.

Landed tables hold text exactly as it arrived, so they are read with the
declared schemas of :mod:`epiflow.schemas`; a drifted file fails the read
instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epiflow.schemas import (
    DELIVERIES_SCHEMA,
    MESSAGES_SCHEMA,
    REGIONS_SCHEMA,
    Feed,
    feed,
)


def table_path(data_dir: str, table: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_landed(spark: SparkSession, path: str, which: Feed | str) -> DataFrame:
    """Landed rows of a feed (identity columns plus raw text values)."""
    return spark.read.schema(feed(which).landed_schema()).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, which: Feed | str) -> DataFrame:
    """Landed rows of a feed from its table in ``data_dir``."""
    f = feed(which)
    return read_landed(spark, table_path(data_dir, f.table), f)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing manifest: one row per delivered file."""
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(table_path(data_dir, "deliveries"))


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed geography: one row per region code."""
    return spark.read.schema(REGIONS_SCHEMA).parquet(table_path(data_dir, "regions"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-bus records as a batch table."""
    return spark.read.schema(MESSAGES_SCHEMA).parquet(table_path(data_dir, "feed_messages"))
