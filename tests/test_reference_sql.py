"""Every standard job against its reference SQL (DuckDB), on the scale-0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from epiflow.plans import analytics, audits, exchange, landing
from epiflow.plans import reference_sql as ref

from table_checks import assert_same_rows, data_dir

CASES = {
    "conform_hospital": (landing.conform_hospital, ref.CONFORM_HOSPITAL),
    "conform_secretary": (landing.conform_secretary, ref.CONFORM_SECRETARY),
    "conform_who": (landing.conform_who, ref.CONFORM_WHO),
    "clean_hospital": (landing.clean_hospital, ref.CLEAN_HOSPITAL),
    "clean_secretary": (landing.clean_secretary, ref.CLEAN_SECRETARY),
    "clean_who": (landing.clean_who, ref.CLEAN_WHO),
    "rejects_hospital": (landing.rejects_hospital, ref.REJECTS_HOSPITAL),
    "rejects_secretary": (landing.rejects_secretary, ref.REJECTS_SECRETARY),
    "rejects_who": (landing.rejects_who, ref.REJECTS_WHO),
    "reject_reason_counts": (landing.reject_reason_counts, ref.REJECT_REASON_COUNTS),
    "parse_dates": (landing.parse_dates, ref.PARSE_DATES),
    "ingest_hospital": (landing.ingest_hospital, ref.INGEST_HOSPITAL),
    "ingest_secretary": (landing.ingest_secretary, ref.INGEST_SECRETARY),
    "ingest_who": (landing.ingest_who, ref.INGEST_WHO),
    "union_deliveries": (landing.union_deliveries, ref.UNION_DELIVERIES),
    "merge_feeds": (analytics.merge_feeds, ref.MERGE_FEEDS),
    "merge_islands": (analytics.merge_islands, ref.MERGE_ISLANDS),
    "complete_grid": (analytics.complete_grid, ref.COMPLETE_GRID),
    "group_columns": (analytics.group_columns, ref.GROUP_COLUMNS),
    "geo_rollup": (analytics.geo_rollup, ref.GEO_ROLLUP),
    "diagnosis_frequency": (analytics.diagnosis_frequency, ref.DIAGNOSIS_FREQUENCY),
    "top_regions_by_diagnosis": (analytics.top_regions_by_diagnosis, ref.TOP_REGIONS_BY_DIAGNOSIS),
    "moving_average_infections": (analytics.moving_average_infections, ref.MOVING_AVERAGE_INFECTIONS),
    "moving_average_zero_fill": (analytics.moving_average_zero_fill, ref.MOVING_AVERAGE_ZERO_FILL),
    "population_alerts_rate": (analytics.population_alerts_rate, ref.POPULATION_ALERTS_RATE),
    "population_alerts_mean": (analytics.population_alerts_mean, ref.POPULATION_ALERTS_MEAN),
    "alert_episodes": (analytics.alert_episodes, ref.ALERT_EPISODES),
    "filter_records": (analytics.filter_records, ref.FILTER_RECORDS),
    "correlation_vaccination_education": (
        analytics.correlation_vaccination_education, ref.CORRELATION_VACCINATION_EDUCATION),
    "correlation_by_island": (analytics.correlation_by_island, ref.CORRELATION_BY_ISLAND),
    "regional_stddev": (analytics.regional_stddev, ref.REGIONAL_STDDEV),
    "region_weekly_trend": (analytics.region_weekly_trend, ref.REGION_WEEKLY_TREND),
    "nightly_region_board": (exchange.nightly_region_board, ref.NIGHTLY_REGION_BOARD),
    "stddev_between_regions": (analytics.stddev_between_regions, ref.STDDEV_BETWEEN_REGIONS),
    "vaccination_by_education": (analytics.vaccination_by_education, ref.VACCINATION_BY_EDUCATION),
    "hospital_daily_load": (analytics.hospital_daily_load, ref.HOSPITAL_DAILY_LOAD),
    "symptom_prevalence_by_age_band": (
        analytics.symptom_prevalence_by_age_band, ref.SYMPTOM_PREVALENCE_BY_AGE_BAND),
    "admission_rate_by_symptom_count": (
        analytics.admission_rate_by_symptom_count, ref.ADMISSION_RATE_BY_SYMPTOM_COUNT),
    "patient_features": (analytics.patient_features, ref.PATIENT_FEATURES),
    "age_sex_profile": (analytics.age_sex_profile, ref.AGE_SEX_PROFILE),
    "weekly_island_report": (analytics.weekly_island_report, ref.WEEKLY_ISLAND_REPORT),
    "delivery_reconciliation": (audits.delivery_reconciliation, ref.DELIVERY_RECONCILIATION),
    "quality_scorecard": (audits.quality_scorecard, ref.QUALITY_SCORECARD),
    "late_report_audit": (audits.late_report_audit, ref.LATE_REPORT_AUDIT),
    "feed_freshness": (audits.feed_freshness, ref.FEED_FRESHNESS),
    "weeks_back_profile": (audits.weeks_back_profile, ref.WEEKS_BACK_PROFILE),
    "duplicate_line_audit": (audits.duplicate_line_audit, ref.DUPLICATE_LINE_AUDIT),
    "missing_reports": (audits.missing_reports, ref.MISSING_REPORTS),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    df = job(spark, data_dir(dataset))
    assert_same_rows(df, sql, dataset)
