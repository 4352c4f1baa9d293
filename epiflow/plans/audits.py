"""Standard data-quality and delivery audits over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.operators import audit
from epiflow.plans import inputs
from epiflow.schemas import HOSPITAL, SECRETARY, WHO
from epiflow.sources.landed import read_feed

# Reference day of the backfill profile (the Monday after the reporting span).
BACKFILL_AS_OF = "2026-03-30"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [audit.line_status(read_feed(spark, data_dir, f), f) for f in (HOSPITAL, SECRETARY, WHO)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery's declared row count against the lines that landed, valid and invalid."""
    out = audit.delivery_reconciliation(inputs.deliveries(spark, data_dir), _lines(spark, data_dir))
    return out.select(
        "delivery_id", "feed", "declared_rows", "landed_rows", "landed_lines", "repeated_rows",
        "valid_lines", "invalid_lines", "status",
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invalid landed lines per feed, layout and reporting week."""
    out = audit.quality_scorecard(inputs.deliveries(spark, data_dir), _lines(spark, data_dir))
    return out.select(
        "feed", "layout", "week_start", "deliveries", "landed_lines", "valid_lines", "invalid_lines",
        "invalid_share",
    )


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, valid lines reporting days before, inside and after its claimed week."""
    return audit.late_report_audit(inputs.deliveries(spark, data_dir), inputs.all_valid(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and island, the newest valid report day and newest delivery with a valid line."""
    return audit.feed_freshness(inputs.deliveries(spark, data_dir), inputs.all_valid(spark, data_dir))


def weeks_back_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per feed by whole weeks before the reference day, for backfill planning."""
    return audit.weeks_back_profile(inputs.all_valid(spark, data_dir), BACKFILL_AS_OF).select(
        "feed", "weeks_back", "week_start", "lines", "first_day", "last_day"
    )


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, repeated landings of a line versus distinct lines that only share values."""
    parts = [
        audit.duplicate_lines(read_feed(spark, data_dir, f), list(f.value_names), f.name)
        for f in (HOSPITAL, SECRETARY, WHO)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days of the span with no valid patient report, with the last earlier reported day."""
    reported = inputs.hospital(spark, data_dir).select("cep", "report_date").unionByName(
        inputs.secretary(spark, data_dir).select("cep", "report_date")
    )
    return audit.missing_reports(
        inputs.regions(spark, data_dir), reported, inputs.SPAN_START, inputs.SPAN_END
    )
