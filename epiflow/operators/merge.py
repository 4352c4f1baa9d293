"""Handler 3 (merge) and the joins built on it.

The two patient feeds share no patient key, only place and day, so a row-level
join would multiply rows. Both sides are reduced to one row per key instead,
and the reduction is a single aggregation over the union of both sides: one
shuffle of partial aggregates, no join, and no skew from a hot place because
partial aggregation runs before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.calendar import days_between
from epiflow.functions.geography import island_of_region

HOSPITAL_SUMS = ("admitted", "symptom1", "symptom2", "symptom3", "symptom4")


def _side_count(flag: str) -> Column:
    return F.coalesce(F.sum(F.col(flag).cast("long")), F.lit(0)).cast("long")


def merge_feeds(hospital: DataFrame, secretary: DataFrame, keys: tuple[str, ...] = ("cep", "report_date")) -> DataFrame:
    """One row per key with hospital totals and health-department totals side by side.

    ``hospital`` needs ``admitted``, ``symptom1``-``symptom4`` and ``age``;
    ``secretary`` needs ``diagnosed``, ``vaccinated``, ``education`` and
    ``population``. A side with no rows for a key has count 0 and NULL
    measures. Population is redrawn per record, so it is averaged.
    """
    h = hospital.select(
        *keys,
        F.lit(1).alias("_h"),
        F.lit(None).cast("int").alias("_s"),
        *[F.col(c).cast("long").alias(c) for c in HOSPITAL_SUMS],
        F.col("age").cast("double").alias("age"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("diagnosed", "long"), ("vaccinated", "long"), ("education", "double"), ("population", "double"))],
    )
    s = secretary.select(
        *keys,
        F.lit(None).cast("int").alias("_h"),
        F.lit(1).alias("_s"),
        *[F.lit(None).cast("long").alias(c) for c in HOSPITAL_SUMS],
        F.lit(None).cast("double").alias("age"),
        F.col("diagnosed").cast("long").alias("diagnosed"),
        F.col("vaccinated").cast("long").alias("vaccinated"),
        F.col("education").cast("double").alias("education"),
        F.col("population").cast("double").alias("population"),
    )
    merged = h.unionByName(s).groupBy(*keys).agg(
        _side_count("_h").alias("patients"),
        *[F.sum(c).alias(c) for c in HOSPITAL_SUMS],
        F.avg("age").alias("avg_age"),
        _side_count("_s").alias("records"),
        F.sum("diagnosed").alias("diagnosed"),
        F.sum("vaccinated").alias("vaccinated"),
        F.avg("education").alias("avg_education"),
        F.avg("population").alias("avg_population"),
    )
    if "cep" in keys and "island" not in keys:
        merged = merged.withColumn("island", island_of_region("cep"))
    return merged


MERGE_COLUMNS = [
    "cep", "report_date", "island", "patients", "admitted", "symptom1", "symptom2", "symptom3",
    "symptom4", "avg_age", "records", "diagnosed", "vaccinated", "avg_education", "avg_population",
]


def merge_islands(regional: DataFrame, who: DataFrame) -> DataFrame:
    """Roll the regional merge up to island and day and place the WHO island figures beside it.

    ``regional`` is the output of :func:`merge_feeds`; ``who`` holds valid WHO
    rows. Both are stacked and reduced by one aggregation.
    """
    r = regional.select(
        "island", "report_date",
        F.col("patients").alias("patients"),
        F.col("admitted"),
        F.col("records"),
        F.col("diagnosed"),
        F.col("vaccinated"),
        F.when(F.col("records") > 0, F.col("avg_population")).alias("region_population"),
        F.lit(None).cast("long").alias("_w"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("deaths", "long"), ("recovered", "long"), ("who_pop", "double"),
            ("vacc_count", "double"), ("who_pop_sum", "double"))],
    )
    w = who.select(
        "island", "report_date",
        *[F.lit(None).cast("long").alias(c) for c in ("patients", "admitted", "records", "diagnosed", "vaccinated")],
        F.lit(None).cast("double").alias("region_population"),
        F.lit(1).cast("long").alias("_w"),
        F.col("deaths").cast("long").alias("deaths"),
        F.col("recovered").cast("long").alias("recovered"),
        F.col("population").cast("double").alias("who_pop"),
        F.col("vaccinated_count").cast("double").alias("vacc_count"),
        F.col("population").cast("double").alias("who_pop_sum"),
    )
    return r.unionByName(w).groupBy("island", "report_date").agg(
        F.coalesce(F.sum("patients"), F.lit(0)).cast("long").alias("patients"),
        F.sum("admitted").alias("admitted"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.sum("diagnosed").alias("diagnosed"),
        F.sum("vaccinated").alias("vaccinated"),
        F.sum("region_population").alias("region_population"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("who_reports"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
        F.avg("who_pop").alias("who_population"),
        (F.sum("vacc_count") / F.sum("who_pop_sum")).alias("coverage"),
    )


def day_grid(places: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every place row repeated for every day of ``[start, end]`` (a generator, not a join)."""
    return places.withColumn("report_date", F.explode(days_between(start, end)))


def complete_grid(
    regions: DataFrame,
    hospital: DataFrame,
    secretary: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Every region for every day of the span with its report counts and a ``reported`` flag.

    Rows dated outside the span or from places absent from ``regions`` are not
    counted. The grid is regions x days, a size fixed by the geography and the
    span, so it is the build side of the join.
    """
    grid = day_grid(regions.select("cep", "island"), start, end)
    counts = merge_counts(hospital, secretary)
    out = grid.join(counts, ["cep", "report_date"], "left").select(
        "cep", "island", "report_date",
        F.coalesce("patients", F.lit(0)).cast("long").alias("patients"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )
    return out.withColumn("reported", (F.col("patients") + F.col("records")) > 0)


def merge_counts(hospital: DataFrame, secretary: DataFrame) -> DataFrame:
    """Rows of each patient feed per (cep, report_date), from one aggregation over both."""
    both = hospital.select("cep", "report_date", F.lit(1).alias("_h"), F.lit(0).alias("_s")).unionByName(
        secretary.select("cep", "report_date", F.lit(0).alias("_h"), F.lit(1).alias("_s"))
    )
    return both.groupBy("cep", "report_date").agg(
        F.sum("_h").cast("long").alias("patients"), F.sum("_s").cast("long").alias("records")
    )
