"""Handlers 5 (population alerts) and 9 (moving average).

Both first reduce rows to one per place and day with a partially aggregated
``groupBy``; the windows then run over that small daily table, never over raw
rows, so a place holding a large share of the rows does not make a large
window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.calendar import week_start
from epiflow.functions.geography import island_of_region
from epiflow.operators.merge import day_grid, merge_feeds


def population_alerts(
    df: DataFrame,
    value: str,
    unit: str,
    baseline: str = "rate",
    factor: float = 1.0,
    day: str = "report_date",
) -> DataFrame:
    """Handler 5: flag places whose daily figure exceeds the population-wide average.

    Rows reduce to one per ``(unit, day)``: ``total`` = sum of ``value`` and
    ``population`` = mean population (it is redrawn per row). With
    ``baseline="rate"`` the observed figure is ``100000 * total / population``
    and the baseline the same ratio over all units that day; with ``"mean"``
    the observed figure is ``total`` and the baseline its mean over units.
    ``alert`` compares both rounded to 6 places, strictly. All rows are returned.
    """
    daily = df.groupBy(unit, day).agg(
        F.sum(value).cast("long").alias("total"),
        F.avg(F.col("population").cast("double")).alias("population"),
    )
    return alerts_from_daily(daily, unit, baseline, factor, day)


def alerts_from_daily(
    daily: DataFrame, unit: str, baseline: str = "rate", factor: float = 1.0, day: str = "report_date"
) -> DataFrame:
    """Handler 5 over rows already reduced to one per unit and day (``total``, ``population``)."""
    daily = daily.where(F.col("total").isNotNull())
    per_day = Window.partitionBy(day)
    if baseline == "rate":
        observed = F.lit(100000.0) * F.col("total") / F.col("population")
        base = F.lit(100000.0) * F.sum("total").over(per_day) / F.sum("population").over(per_day)
    elif baseline == "mean":
        observed = F.col("total").cast("double")
        base = F.avg(F.col("total").cast("double")).over(per_day)
    else:
        raise ValueError(f"baseline must be 'rate' or 'mean', not {baseline!r}")
    out = daily.withColumn("observed", observed).withColumn("baseline", base)
    return out.withColumn(
        "alert", F.round("observed", 6) > F.round(F.lit(factor) * F.col("baseline"), 6)
    )


def episodes(alerts: DataFrame, unit: str, day: str = "report_date") -> DataFrame:
    """Longest runs of consecutive calendar days on which a place has an alert, one row each.

    ``alerts`` are the rows of :func:`population_alerts`. A day without an alert
    or without a row ends an episode. ``excess`` sums how far the figures lie
    above their baselines, and ``peak_date`` is the day farthest above (to 6
    places, the earliest on ties). ``ongoing`` marks an episode that no later
    row of its place has ended.
    """
    number, above = F.unix_date(day), F.col("observed") - F.col("baseline")
    alerting = alerts.withColumn("_last", F.max(day).over(Window.partitionBy(unit))).where("alert")
    # Along consecutive days, the day number and the row number grow alike.
    run = number - F.row_number().over(Window.partitionBy(unit).orderBy(day))
    out = alerting.withColumn("_run", run).groupBy(unit, "_run").agg(
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("total").alias("total"),
        F.sum(above).alias("excess"),
        F.max_by(day, F.struct(F.round(above, 6), -number)).alias("peak_date"),
        (F.max(day) == F.max("_last")).alias("ongoing"),
    )
    return out.drop("_run")


def daily_totals(df: DataFrame, value: str, by: Sequence[str], day: str = "report_date") -> DataFrame:
    """Sum of ``value`` per place and day (days without rows do not appear)."""
    return df.groupBy(*by, day).agg(F.sum(value).cast("long").alias("daily_total"))


def trailing_mean(daily: DataFrame, by: Sequence[str], days: int = 7, day: str = "report_date") -> DataFrame:
    """Mean of ``daily_total`` over the calendar days ``d-(days-1)..d`` present in ``daily``.

    The frame is a range over day numbers, so a missing day shortens the
    window instead of pulling in an older day.
    """
    w = Window.partitionBy(*by).orderBy(F.unix_date(day)).rangeBetween(1 - days, 0)
    return daily.withColumn("moving_avg", F.avg(F.col("daily_total").cast("double")).over(w)).withColumn(
        "days_in_window", F.count(F.lit(1)).over(w).cast("int")
    )


def moving_average(
    df: DataFrame,
    value: str = "diagnosed",
    by: Sequence[str] = ("cep",),
    days: int = 7,
    gaps: str = "skip",
    places: DataFrame | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Handler 9: trailing mean of daily totals.

    ``gaps="skip"`` averages the reported days only. ``gaps="zero"`` gives every
    place of ``places`` a row for every day of ``[start, end]``, counting a day
    without rows as 0; rows outside the span count nowhere.
    """
    daily = daily_totals(df, value, by)
    if gaps == "skip":
        return trailing_mean(daily, by, days)
    if gaps != "zero":
        raise ValueError(f"gaps must be 'skip' or 'zero', not {gaps!r}")
    if places is None or start is None or end is None:
        raise ValueError("gaps='zero' needs places, start and end")
    grid = day_grid(places.select(*by), start, end)
    filled = grid.join(daily, [*by, "report_date"], "left").withColumn(
        "daily_total", F.coalesce("daily_total", F.lit(0)).cast("long")
    )
    return trailing_mean(filled, by, days)


def region_board(hospital: DataFrame, secretary: DataFrame) -> DataFrame:
    """Merge, moving average, alert and spread of each region and day in one table.

    The feeds are reduced once, to a row per region and day; everything else
    derives from these rows, so all figures agree with each other.
    """
    merged = merge_feeds(hospital, secretary)
    merged = merged.select("cep", "report_date", "patients", "admitted", "records", "diagnosed", "vaccinated")
    place, days = Window.partitionBy("cep"), Window.partitionBy("report_date")
    total = F.col("diagnosed").cast("double")
    reported = F.col("records") > 0
    # Days without health-department rows have no total, which averages leave out.
    week = place.orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    board = merged.withColumns({
        "island": island_of_region("cep"),
        "moving_avg": F.when(reported, F.avg(total).over(week)),
        "days_in_window": F.when(reported, F.count(total).over(week)).cast("int"),
        "region_mean": F.avg(total).over(place),
        "region_stddev": F.when(F.count(total).over(place) > 1, F.stddev_samp(total).over(place)),
        "baseline": F.when(reported, F.avg(total).over(days)),
    })
    return board.withColumn("alert", F.round(total, 6) > F.round("baseline", 6))


def weekly_trend(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Weekly sums of ``value`` and their change since the week that starts exactly 7 days earlier, if it has rows."""
    weekly = df.groupBy(*by, week_start("report_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(value).cast("long").alias(value)
    )
    week_before = Window.partitionBy(*by).orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    out = weekly.withColumn(f"previous_{value}", F.sum(value).over(week_before))
    out = out.withColumn("change", F.col(value) - F.col(f"previous_{value}"))
    return out.withColumn("change_ratio", F.try_divide(F.col("change").cast("double"), F.col(f"previous_{value}")))
