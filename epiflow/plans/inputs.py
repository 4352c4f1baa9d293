"""Inputs shared by the standard jobs: feeds read from a data folder, valid lines each once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators.quality import valid_lines
from epiflow.schemas import HOSPITAL, SECRETARY, WHO
from epiflow.sources.landed import read_deliveries, read_feed, read_regions

# Reporting span of the standard dashboards (Monday 2026-01-05 to Sunday 2026-03-29).
SPAN_START = "2026-01-05"
SPAN_END = "2026-03-29"


def hospital(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Valid hospital lines, each once, typed, with ``island``; only those that meet ``where``."""
    return valid_lines(read_feed(spark, data_dir, HOSPITAL), HOSPITAL, where=where)


def secretary(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Valid health-department lines, each once, typed, with ``island``; only those that meet ``where``."""
    return valid_lines(read_feed(spark, data_dir, SECRETARY), SECRETARY, where=where)


def who(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid WHO lines, each once, typed."""
    return valid_lines(read_feed(spark, data_dir, WHO), WHO)


def all_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the three feeds stacked: feed, delivery_id, line_no, island, cep, report_date."""
    h = hospital(spark, data_dir).select(
        F.lit("hospital").alias("feed"), "delivery_id", "line_no", "island", "cep", "report_date"
    )
    s = secretary(spark, data_dir).select(
        F.lit("secretary").alias("feed"), "delivery_id", "line_no", "island", "cep", "report_date"
    )
    w = who(spark, data_dir).select(
        F.lit("who").alias("feed"), "delivery_id", "line_no", "island",
        F.lit(None).cast("int").alias("cep"), "report_date",
    )
    return h.unionByName(s).unionByName(w)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest."""
    return read_deliveries(spark, data_dir)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geography."""
    return read_regions(spark, data_dir)
