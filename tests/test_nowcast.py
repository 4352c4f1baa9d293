"""Nowcasts against the plain rules, on small messages and on those of the stream."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from epiflow.operators.nowcast import nowcast
from epiflow.plans import streams

from table_checks import data_dir

UTC, DAY = dt.timezone.utc, dt.timedelta(days=1)


def expected(messages, as_of, days=21):
    """``messages``: place, report day, publication time, value."""
    start = dt.datetime.combine(as_of, dt.time(), UTC)

    def known_after(step, wait):
        return sum(
            v for _, day, at, v in messages
            if day + step * DAY < as_of and at < dt.datetime.combine(day + (wait + 1) * DAY, dt.time(), UTC)
        )

    growth = {d: known_after(d, d) / known_after(d, d - 1) if known_after(d, d - 1) else 1 for d in range(1, days + 1)}
    out = {}
    for place, day in {(m[0], m[1]) for m in messages if m[1] < as_of and m[2] < start}:
        own = [m for m in messages if m[:2] == (place, day)]
        reported = sum(m[3] for m in own if m[2] < start)
        share = 1 / math.prod(growth[d] for d in range((as_of - day).days, days + 1))
        out[place, day] = (reported, share, reported / share, sum(m[3] for m in own))
    return out


def check(df, messages, as_of):
    got = {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}
    want = expected(messages, as_of)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    return got


def test_small_messages(spark):
    draw, as_of = random.Random(3), dt.date(2026, 1, 10)  # the days before lie across New Year
    messages = []
    for _ in range(400):
        day = as_of - draw.randrange(-2, 40) * DAY
        at = dt.datetime.combine(day, dt.time(), UTC) + dt.timedelta(hours=draw.choice([-5, 1, 24, 30, 47, 100, 600]))
        messages.append((draw.randrange(3), day, at, draw.randrange(2)))
    schema = "cep int, report_date date, published_at timestamp, diagnosed int"
    early = [m for m in messages if m[2] < dt.datetime.combine(as_of, dt.time(), UTC)]
    full, known = (
        check(nowcast(spark.createDataFrame(m, schema), "diagnosed", ["cep"], as_of), m, as_of) for m in (messages, early)
    )
    assert {k: v[:3] for k, v in full.items()} == {k: pytest.approx(v[:3]) for k, v in known.items()}
    assert nowcast(spark.createDataFrame([], schema), "diagnosed", ["cep"], as_of).count() == 0


def test_messages_of_the_stream(spark):
    folder = data_dir("sf0.001")
    out = streams.nowcast_diagnoses(spark, folder)
    kept = streams.stream_drop_redeliveries(spark, folder).where("topic = 'secretary'")
    kept = kept.selectExpr("cep", "report_date", "unix_micros(published_at) / 1e6 AS at", "diagnosed").collect()
    messages = [(r.cep, r.report_date, dt.datetime.fromtimestamp(r["at"], UTC), r.diagnosed) for r in kept]
    assert check(out, messages, streams.NOWCAST_DAY)
