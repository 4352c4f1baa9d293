"""Least-squares jobs against numpy's solver on the same rows, plus a singular case built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from epiflow.plans import analytics, inputs

from table_checks import data_dir

FEATURES = ("vaccinated", "education", "population_m")
NAMES = ["intercept", "coef_vaccinated", "coef_education", "coef_population_m"]


def _design(pdf):
    y = pdf["diagnosed"].astype(float).to_numpy()
    x = np.column_stack([
        np.ones(len(pdf)), pdf["vaccinated"].astype(float), pdf["education"].astype(float),
        pdf["population"].astype(float) / 1e6,
    ])
    return x, y


def _numpy_fit(pdf):
    x, y = _design(pdf)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    return beta, r2, math.sqrt((resid @ resid) / len(y))


def _assert_fit(row, pdf):
    beta, r2, rmse = _numpy_fit(pdf)
    assert row["n"] == len(pdf) and row["status"] == "ok"
    for name, value in zip(NAMES, beta):
        assert math.isclose(row[name], value, rel_tol=1e-6, abs_tol=1e-9), (name, row[name], value)
    assert math.isclose(row["r2"], r2, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(row["rmse"], rmse, rel_tol=1e-6)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return inputs.secretary(spark, folder).toPandas()


def test_fit_matches_numpy(spark, folder, records):
    (row,) = [r.asDict() for r in analytics.fit_regression(spark, folder).collect()]
    _assert_fit(row, records)


def test_fit_per_island_matches_numpy(spark, folder, records):
    got = {r["island"]: r.asDict() for r in analytics.regression_by_island(spark, folder).collect()}
    groups = dict(tuple(records.groupby("island")))
    assert set(got) == set(groups)
    for island, pdf in groups.items():
        x, _ = _design(pdf)
        centred = x[:, 1:] - x[:, 1:].mean(axis=0)
        if len(pdf) <= 3 or np.linalg.matrix_rank(centred) < 3:
            assert got[island]["status"] == "singular"
            assert all(got[island][n] is None for n in NAMES)
        else:
            _assert_fit(got[island], pdf)


def test_predictions_use_each_islands_model(spark, folder, records):
    models = {r["island"]: r for r in analytics.regression_by_island(spark, folder).collect()}
    scored = {(r["delivery_id"], r["line_no"]): r for r in analytics.predict_regression(spark, folder).collect()}
    assert len(scored) == len(records)
    for rec in records.itertuples():
        got = scored[(rec.delivery_id, rec.line_no)]
        m = models[rec.island]
        if m["status"] != "ok":
            assert got["fitted"] is None and got["residual"] is None
            continue
        fitted = (m["intercept"] + m["coef_vaccinated"] * rec.vaccinated + m["coef_education"] * rec.education
                  + m["coef_population_m"] * rec.population / 1e6)
        assert math.isclose(got["fitted"], fitted, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got["residual"], rec.diagnosed - fitted, rel_tol=1e-9, abs_tol=1e-9)
