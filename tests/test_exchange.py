"""Exchange jobs: file layouts, snapshots, publication, weekly loads and messages."""

from __future__ import annotations

import json
import math

import pytest
from epiflow.plans import exchange, landing
from epiflow.plans import reference_sql as ref
from epiflow.schemas import HOSPITAL

from table_checks import assert_same_rows, data_dir

CASES = {
    "hospital_csv_roundtrip": (exchange.hospital_csv_roundtrip, ref.HOSPITAL_CSV_ROUNDTRIP),
    "who_tsv_roundtrip": (exchange.who_tsv_roundtrip, ref.WHO_TSV_ROUNDTRIP),
    "json_layout_roundtrip": (exchange.json_layout_roundtrip, ref.JSON_LAYOUT_ROUNDTRIP),
    "export_feeds_jsonl": (exchange.export_feeds_jsonl, ref.EXPORT_FEEDS_JSONL),
    "sqlite_snapshot_scan": (exchange.sqlite_snapshot_scan, ref.SQLITE_SNAPSHOT_SCAN),
    "publish_latest": (exchange.publish_latest, ref.PUBLISH_LATEST),
    "load_week": (exchange.load_week, ref.LOAD_WEEK),
    "decode_messages": (exchange.decode_messages, ref.DECODE_MESSAGES),
    "drop_redeliveries": (landing.drop_redeliveries, ref.DROP_REDELIVERIES),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_exchange_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(dataset)), sql, dataset)


def test_encoded_messages_decode_to_the_merge(spark):
    from epiflow.plans import analytics

    d = data_dir("sf0.01")
    merged = {(r["cep"], r["report_date"].isoformat()): r.asDict() for r in analytics.merge_feeds(spark, d).collect()}
    messages = exchange.encode_results(spark, d).collect()
    assert len(messages) == len(merged)
    for m in messages:
        row = json.loads(m["value"])
        cep, day = m["key"].split("|")
        expected = merged[(int(cep), day)]
        assert set(row) == set(expected)
        for k, v in expected.items():
            got = row[k]
            if k == "report_date":
                assert got == v.isoformat()
            elif isinstance(v, float):
                assert math.isclose(got, v, rel_tol=1e-9)
            else:
                assert got == v


def test_ingest_rerun_leaves_table_unchanged(spark):
    d = data_dir("odd")
    first = sorted(tuple(r) for r in landing.ingest_who(spark, d).collect())
    second = sorted(tuple(r) for r in landing.ingest_who(spark, d).collect())
    assert first == second and first


def test_lines_of_other_layouts_are_left_out_before_the_shuffle(spark):
    lines = exchange._valid_of_layout(spark, data_dir("sf0.01"), HOSPITAL, "csv")
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("LeftSemi")  # the plan's last steps come first
