"""Streaming jobs against brute-force versions computed from their own inputs.

Each stream is run to the end of its input with ``availableNow``; its final
result is compared with the rule it implements, written out plainly in pandas
and numpy over the rows the stream consumed. A two-run test checks that a
restart continues from the checkpoints: nothing is lost, nothing is counted
twice, and rows dropped as late are exactly the reported late count.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epiflow.plans import exchange, streams
from epiflow.sources import messages as msg

from table_checks import data_dir

DAY = dt.timedelta(days=1)
WEEK_US = 7 * 86_400 * 1_000_000


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def _valid_decoded(spark, folder):
    decoded = exchange.decode_messages(spark, folder)
    return decoded.where(decoded.parsed).withColumn("is_valid", msg.message_validity())


def brute_force_dedupe(rows: pd.DataFrame) -> pd.DataFrame:
    """The redelivery rule, one row at a time, in publication order per key."""
    keyed = rows[rows["msg_key"].notna()].copy()
    keyed["_us"] = pd.to_datetime(keyed["published_at"]).astype("int64") // 1000
    keyed = keyed.sort_values(["topic", "msg_key", "_us", "partition", "offset"], kind="mergesort")
    keep = []
    last: dict[tuple, int] = {}
    for idx, topic, key, us in zip(keyed.index, keyed["topic"], keyed["msg_key"], keyed["_us"]):
        k = (topic, key)
        if k not in last or us > last[k] + WEEK_US:
            keep.append(idx)
            last[k] = us
    return pd.concat([rows[rows["msg_key"].isna()], rows.loc[keep]])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def deduped(spark, folder) -> pd.DataFrame:
    """Ingested rows that the redelivery layer keeps, with every ingested column."""
    key = ["topic", "partition", "offset"]
    kept = streams.stream_drop_redeliveries(spark, folder).select(*key)
    return streams.stream_ingest_messages(spark, folder).join(kept, key).toPandas()


def test_ingest_keeps_exactly_the_valid_messages(spark, folder):
    got = streams.stream_ingest_messages(spark, folder)
    valid = msg.with_patient_island(_valid_decoded(spark, folder).where("is_valid")).select(*got.columns)
    assert _rows(got) == _rows(valid)
    assert got.columns == streams.INGESTED_COLUMNS


def test_selected_patients_are_those_of_the_ingested_table(spark, folder):
    rows = streams.stream_ingest_messages(spark, folder).where("topic = 'hospital'").collect()
    first, last = dt.date(2026, 2, 2), dt.date(2026, 2, 15)
    expected = sorted(
        tuple(r[c] for c in streams.SELECTED_COLUMNS)
        for r in rows
        if first <= r.report_date <= last and r.island in (11, 12, 17) and r.age >= 65
    )
    for _ in range(2):  # a rerun repeats nothing
        assert _rows(streams.stream_filter_records(spark, folder)) == expected


def test_quarantine_is_the_complement_of_ingest(spark, folder):
    ingested = {(r.topic, r.partition, r.offset) for r in streams.stream_ingest_messages(spark, folder).collect()}
    quarantined = streams.stream_quarantine(spark, folder).collect()
    q_keys = {(r.topic, r.partition, r.offset) for r in quarantined}
    feed = spark.read.parquet(os.path.join(folder, "feed_messages.parquet")).where(
        "topic in ('hospital', 'secretary', 'who')"
    )
    all_keys = {(r.topic, r.partition, r.offset) for r in feed.select("topic", "partition", "offset").collect()}
    assert not (ingested & q_keys)
    assert ingested | q_keys == all_keys
    assert len(quarantined) == len(q_keys)
    assert {r.reason for r in quarantined} <= {"null_value", "not_json", "missing_field", "bad_value"}
    for r in quarantined:
        assert (r.value_text is None) == (r.reason == "null_value")


def test_redeliveries_match_brute_force(spark, folder):
    ingested = streams.stream_ingest_messages(spark, folder).toPandas()
    expected = brute_force_dedupe(ingested)
    got = streams.stream_drop_redeliveries(spark, folder)
    key = ["topic", "partition", "offset"]
    got_keys = sorted(tuple(r) for r in got.select(*key).collect())
    exp_keys = sorted(map(tuple, expected[key].to_numpy().tolist()))
    assert got_keys == exp_keys
    assert got.columns == streams.DEDUPED_COLUMNS


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sum_or_none(s: pd.Series):
    s = s.dropna()
    return int(s.sum()) if len(s) else None


def _mean_or_none(s: pd.Series):
    s = s.dropna().astype(float)
    return float(s.mean()) if len(s) else None


def _close(a, b) -> bool:
    a, b = _none(a), _none(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _assert_rows_equal(got: list[dict], expected: list[dict], key: list[str]):
    g = {tuple(r[k] for k in key): r for r in got}
    e = {tuple(r[k] for k in key): r for r in expected}
    assert set(g) == set(e)
    for k, row in e.items():
        for col, v in row.items():
            assert _close(g[k][col], v), (k, col, g[k][col], v)


def test_daily_totals_count_every_row_in_one_run(spark, folder, deduped):
    got = [r.asDict() for r in streams.stream_daily_totals(spark, folder).collect()]
    assert streams.late_row_count(spark, folder, "daily_totals") == 0
    rows = deduped[deduped["topic"].isin(["hospital", "secretary"])]
    expected = []
    for (day, cep), g in rows.groupby(["report_date", "cep"]):
        h, s = g[g["topic"] == "hospital"], g[g["topic"] == "secretary"]
        expected.append({
            "report_date": day, "cep": int(cep), "patients": len(h), "admitted": _sum_or_none(h["admitted"]),
            "records": len(s), "diagnosed": _sum_or_none(s["diagnosed"]),
        })
    _assert_rows_equal(got, expected, ["report_date", "cep"])


def test_merge_matches_brute_force(spark, folder, deduped):
    got = [r.asDict() for r in streams.stream_merge(spark, folder).collect()]
    rows = deduped[deduped["topic"].isin(["hospital", "secretary"])]
    expected = []
    for (cep, day), g in rows.groupby(["cep", "report_date"]):
        h, s = g[g["topic"] == "hospital"], g[g["topic"] == "secretary"]
        row = {"cep": int(cep), "report_date": day, "patients": len(h), "records": len(s)}
        for c in ("admitted", "symptom1", "symptom2", "symptom3", "symptom4"):
            row[c] = _sum_or_none(h[c])
        row["avg_age"] = _mean_or_none(h["age"])
        row["diagnosed"] = _sum_or_none(s["diagnosed"])
        row["vaccinated"] = _sum_or_none(s["vaccinated"])
        row["avg_education"] = _mean_or_none(s["education"])
        row["avg_population"] = _mean_or_none(s["population"])
        expected.append(row)
    _assert_rows_equal(got, expected, ["cep", "report_date"])


def test_moving_average_matches_brute_force(spark, folder, deduped):
    got = [r.asDict() for r in streams.stream_moving_average(spark, folder).collect()]
    sec = deduped[deduped["topic"] == "secretary"]
    daily = sec.groupby(["cep", "report_date"])["diagnosed"].sum().astype("int64")
    expected = []
    for (cep, day), total in daily.items():
        window = [daily[(cep, d)] for d in (day - k * DAY for k in range(7)) if (cep, d) in daily.index]
        expected.append({
            "cep": int(cep), "report_date": day, "daily_total": int(total),
            "moving_avg": float(np.mean(window)), "days_in_window": len(window),
        })
    _assert_rows_equal(got, expected, ["cep", "report_date"])


def test_alerts_match_brute_force(spark, folder, deduped):
    got = [r.asDict() for r in streams.stream_alerts(spark, folder).collect()]
    who = deduped[deduped["topic"] == "who"]
    per = who.groupby(["island", "report_date"]).agg(total=("deaths", "sum"), population=("population", "mean"))
    per = per.reset_index()
    day_sums = per.groupby("report_date").agg(t=("total", "sum"), p=("population", "sum"))
    expected = []
    for r in per.itertuples():
        observed = 100000.0 * r.total / r.population
        baseline = 100000.0 * day_sums.loc[r.report_date, "t"] / day_sums.loc[r.report_date, "p"]
        expected.append({
            "island": int(r.island), "report_date": r.report_date, "total": int(r.total),
            "population": float(r.population), "observed": observed, "baseline": baseline,
            "alert": round(observed, 6) > round(baseline, 6),
        })
    _assert_rows_equal(got, expected, ["island", "report_date"])


def test_statistics_match_numpy(spark, folder, deduped):
    got = [r.asDict() for r in streams.stream_statistics(spark, folder).collect()]
    sec = deduped[deduped["topic"] == "secretary"]
    expected = []
    for island, g in sec.groupby(sec["cep"] // 1000):
        e = g["education"].astype(float).to_numpy()
        v = g["vaccinated"].astype(float).to_numpy()
        n = len(g)
        r = None
        if n >= 2 and e.std() > 0 and v.std() > 0:
            r = float(np.corrcoef(e, v)[0, 1])
        expected.append({
            "island": int(island), "n": n, "r": r, "mean_education": float(e.mean()),
            "stddev_education": float(e.std(ddof=1)) if n >= 2 else None,
        })
    _assert_rows_equal(got, expected, ["island"])


def test_regression_matches_least_squares(spark, folder, deduped):
    (got,) = [r.asDict() for r in streams.stream_regression(spark, folder).collect()]
    sec = deduped[deduped["topic"] == "secretary"]
    y = sec["diagnosed"].astype(float).to_numpy()
    x = np.column_stack([
        np.ones(len(sec)), sec["vaccinated"].astype(float), sec["education"].astype(float),
        sec["population"].astype(float) / 1e6,
    ])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    assert got["n"] == len(sec) and got["status"] == "ok"
    for name, value in zip(["intercept", "coef_vaccinated", "coef_education", "coef_population_m"], beta):
        assert math.isclose(got[name], value, rel_tol=1e-6, abs_tol=1e-9), name
    assert math.isclose(got["r2"], 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-6)
    assert math.isclose(got["rmse"], math.sqrt((resid @ resid) / len(y)), rel_tol=1e-6)


def test_restart_continues_without_loss_or_double_counting(spark):
    source = pq.read_table(os.path.join(data_dir("sf0.01"), "feed_messages.parquet"))
    cut = pc.approximate_median(pc.cast(source["timestamp"], pa.int64())).as_py()
    published = pc.cast(source["timestamp"], pa.int64())
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(source.filter(pc.less(published, cut)), os.path.join(folder, "feed_messages_1.parquet"))
    first_ingest = streams.stream_ingest_messages(spark, folder).count()
    first_totals = streams.stream_daily_totals(spark, folder).collect()
    assert first_ingest > 0 and first_totals

    pq.write_table(source.filter(pc.greater_equal(published, cut)), os.path.join(folder, "feed_messages_2.parquet"))
    ingested = streams.stream_ingest_messages(spark, folder)
    whole = msg.with_patient_island(_valid_decoded(spark, data_dir("sf0.01")).where("is_valid"))
    whole = whole.select(*ingested.columns)
    assert _rows(ingested) == _rows(whole)

    deduped = streams.stream_drop_redeliveries(spark, folder).toPandas()
    expected_keys = sorted(map(tuple, brute_force_dedupe(ingested.toPandas())[["topic", "partition", "offset"]]
                               .to_numpy().tolist()))
    assert sorted(map(tuple, deduped[["topic", "partition", "offset"]].to_numpy().tolist())) == expected_keys

    totals = {(r.report_date, r.cep): r for r in streams.stream_daily_totals(spark, folder).collect()}
    late = streams.late_row_count(spark, folder, "daily_totals")
    rows = deduped[deduped["topic"].isin(["hospital", "secretary"])].copy()
    rows["_us"] = pd.to_datetime(rows["published_at"]).astype("int64")
    rows = rows.sort_values("_us")
    # M = newest report day among rows published strictly earlier than each row.
    newest_before: list = []
    running = None
    for _us, group in rows.groupby("_us", sort=True):
        newest_before.extend([running] * len(group))
        day = group["report_date"].max()
        running = day if running is None or day > running else running
    rows["newest_before"] = newest_before
    must = rows[rows["newest_before"].isna() | (rows["report_date"] >= rows["newest_before"] - 7 * DAY)]
    shortfall = 0
    for (day, cep), g in rows.groupby(["report_date", "cep"]):
        m = must[(must["report_date"] == day) & (must["cep"] == cep)]
        got_row = totals.get((day, int(cep)))
        got_patients = got_row.patients if got_row else 0
        got_records = got_row.records if got_row else 0
        all_h, all_s = (g["topic"] == "hospital").sum(), (g["topic"] == "secretary").sum()
        must_h, must_s = (m["topic"] == "hospital").sum(), (m["topic"] == "secretary").sum()
        assert must_h <= got_patients <= all_h
        assert must_s <= got_records <= all_s
        shortfall += (all_h - got_patients) + (all_s - got_records)
    assert shortfall == late
