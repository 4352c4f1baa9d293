"""What is moved between tasks to keep each landed line once."""

from __future__ import annotations

import pytest
from epiflow.operators.ingest import ingest, typed_lines_by_day
from epiflow.operators.quality import valid_lines
from epiflow.schemas import DELIVERIES_SCHEMA, HOSPITAL, SECRETARY, WHO

# Made-up reports: line 2 landed twice, line 3 has no readable number of deaths.
REPORTS = [(7, 1, "5"), (7, 2, "6"), (7, 2, "6"), (7, 3, "many"), (7, 40_000, "5"), (8, 1, "5")]


def landed_reports(spark, rows=REPORTS):
    values = {"island": "11", "report_date": "02-03-2026", "deaths": None, "population": "900", "recovered": "3"}
    out = []
    for delivery, line, deaths in rows:
        row = {"delivery_id": delivery, "line_no": line} | {n: values.get(n, "4") for n in WHO.value_names} | {"deaths": deaths}
        out.append(tuple(row.get(name) for name in WHO.landed_schema().names))
    return spark.createDataFrame(out, WHO.landed_schema())


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_columns_read_later_are_shuffled(spark):
    lines = valid_lines(spark.createDataFrame([], HOSPITAL.landed_schema()).repartition(2), HOSPITAL)
    assert "first(symptom1" not in plan_of(lines.groupBy("cep").count())


def test_lines_are_shuffled_once_on_their_way_to_the_table(spark, tmp_path):
    manifest = spark.createDataFrame([], DELIVERIES_SCHEMA)
    by_day = typed_lines_by_day(landed_reports(spark), manifest.limit(0), WHO)
    assert plan_of(by_day).count("Exchange hashpartitioning(report_date") == 1
    assert "Exchange hashpartitioning(delivery_id#" not in plan_of(by_day).split("Exchange hashpartitioning(report_date")[1]
    table = ingest(spark, landed_reports(spark), manifest, WHO, f"{tmp_path}/who", f"{tmp_path}/quarantine")
    assert sorted((r.delivery_id, r.line_no, r.deaths) for r in table.collect()) == [(7, 1, 5), (7, 2, 6), (7, 40_000, 5), (8, 1, 5)]


@pytest.mark.parametrize("feed", [HOSPITAL, SECRETARY])
def test_patients_are_shuffled_once_for_the_nightly_board(spark, feed):
    landed = spark.createDataFrame([], feed.landed_schema())
    plan = plan_of(typed_lines_by_day(landed, spark.createDataFrame([], DELIVERIES_SCHEMA), feed))
    assert plan.count("Exchange hashpartitioning(report_date") == 1 and "rangepartitioning" not in plan
