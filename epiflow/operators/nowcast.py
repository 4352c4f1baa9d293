"""Estimating figures that late messages will still raise.

The newest days always look low, because part of their messages is still on
its way. How much a day usually grows with each further day of waiting is
learned from all older days, and scales up what is known of the newer ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _published_day(published: str) -> Column:
    """Day number (UTC) since 1970-01-01, whatever the session's time zone."""
    return F.floor(F.unix_seconds(published) / 86_400)


def remaining_growth(
    messages: DataFrame, value: str, as_of: dt.date, days: int = 21, day: str = "report_date", published: str = "published_at"
) -> DataFrame:
    """Factor by which a day's sum of ``value`` still grows, by its ``age`` in full days: ``days`` rows at most.

    The growth from one day of waiting to the next compares sums over all
    report days for which both had passed before ``as_of``. It is 1 where
    nothing was known yet. Messages published from ``as_of`` on have no say.
    """
    number, today = F.unix_date(day), F.unix_date(F.lit(as_of))
    waited = F.greatest(_published_day(published) - number, F.lit(0))
    sums = messages.groupBy(number.alias("_day"), waited.alias("_waited")).agg(F.sum(value).alias("_sum"))
    steps = sums.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(days))))
    passed = F.col("_day") + F.col("_step") < today

    def known(step: Column) -> Column:
        return F.sum(F.when(passed & (F.col("_waited") <= step), F.col("_sum")))

    growth = F.coalesce(F.try_divide(known(F.col("_step")), known(F.col("_step") - 1)), F.lit(1.0))
    later = Window.orderBy(F.desc("_step"))  # over one row for each step
    by_step = steps.groupBy("_step").agg(growth.alias("_growth"))
    return by_step.select((F.col("_step") - 1).alias("age"), F.product("_growth").over(later).alias("growth"))


def nowcast(
    messages: DataFrame, value: str, by: Sequence[str], as_of: dt.date, days: int = 21,
    day: str = "report_date", published: str = "published_at",
) -> DataFrame:
    """What the sum of ``value`` per place and day will be once late messages are in, as seen at the start of ``as_of``.

    One row for each place and day before ``as_of`` with a message published by
    then: ``reported`` is the sum so far, ``completeness`` the share of a day's
    total that is usually known at its age, ``estimate`` the sum to expect, and
    ``final`` the sum over all messages, however late, to judge past estimates.
    """
    today = F.unix_date(F.lit(as_of))
    known = _published_day(published) < today
    sums = messages.where(F.col(day) < F.lit(as_of)).groupBy(*by, day).agg(
        F.count(F.when(known, F.lit(1))).alias("_known"),
        F.sum(F.when(known, F.col(value))).cast("long").alias("reported"),
        F.sum(value).cast("long").alias("final"),
    )
    aged = sums.where("_known > 0").withColumn("age", today - F.unix_date(day) - 1)
    growth = F.broadcast(remaining_growth(messages, value, as_of, days, day, published))
    out = aged.join(growth, "age", "left").withColumn("completeness", 1 / F.coalesce("growth", F.lit(1.0)))
    return out.select(
        *by, day, "reported", "completeness", (F.col("reported") / F.col("completeness")).alias("estimate"), "final"
    )
