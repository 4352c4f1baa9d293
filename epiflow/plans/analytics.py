"""Standard analyses of the nine handlers and the dashboard tables, over a data folder.

Every job starts from the valid lines of the feeds (each landed line once)
and returns a DataFrame. Column names and parameters are those the
dashboards use; the operators underneath take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.calendar import week_start
from epiflow.functions.geography import island_of_region
from epiflow.functions.patient import age_band, sex_label, symptom_count, symptom_list
from epiflow.operators import aggregate, merge, stats, surveillance
from epiflow.operators.filtering import condition
from epiflow.plans import inputs

# Regression of the standard model: diagnosis on vaccination, education and
# population in millions (population in persons would give a coefficient too
# small to read).
REGRESSION_LABEL = "diagnosed"
REGRESSION_FEATURES = ("vaccinated", "education", "population_m")

# Parameters of the standard patient selection (handler 2).
FILTER_START = "2026-02-02"
FILTER_END = "2026-02-15"
FILTER_ISLANDS = (11, 12, 17)
FILTER_PREDICATE = "age >= 65"
FILTER_COLUMNS = ("delivery_id", "line_no", "report_date", "island", "cep", "age", "admitted")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 3: per region and day, hospital totals beside health-department totals."""
    return merge.merge_feeds(inputs.hospital(spark, data_dir), inputs.secretary(spark, data_dir)).select(
        *merge.MERGE_COLUMNS
    )


def merge_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional merge rolled up to island and day, beside the WHO island figures."""
    regional = merge.merge_feeds(inputs.hospital(spark, data_dir), inputs.secretary(spark, data_dir))
    return merge.merge_islands(regional, inputs.who(spark, data_dir))


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region for every day of the span with report counts and a ``reported`` flag."""
    return merge.complete_grid(
        inputs.regions(spark, data_dir),
        inputs.hospital(spark, data_dir),
        inputs.secretary(spark, data_dir),
        inputs.SPAN_START,
        inputs.SPAN_END,
    )


def group_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 4: patients, distinct regions, admissions and age range per hospital and day."""
    return aggregate.group_columns(
        inputs.hospital(spark, data_dir),
        ["hospital_id", "report_date"],
        {
            "patients": F.count(F.lit(1)),
            "regions": F.countDistinct("cep"),
            "admitted": F.sum("admitted").cast("long"),
            "avg_age": F.avg("age"),
            "min_age": F.min("age"),
            "max_age": F.max("age"),
        },
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital patients and admissions per region, per island and overall in one result."""
    out = aggregate.geo_rollup(
        inputs.hospital(spark, data_dir),
        {"patients": F.count(F.lit(1)), "admitted": F.sum("admitted").cast("long")},
    )
    return out.select("level", "island", "cep", "patients", "admitted")


def diagnosis_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-department records per diagnosis value and their share of all records."""
    return aggregate.frequency(inputs.secretary(spark, data_dir), "diagnosed").select(
        "diagnosed", "records", "share"
    )


def top_regions_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten region-days with the most diagnoses, in a total order."""
    daily = inputs.secretary(spark, data_dir).groupBy("cep", "report_date").agg(
        F.sum("diagnosed").cast("long").alias("diagnosed"), F.count(F.lit(1)).alias("records")
    )
    order = [F.desc("diagnosed"), F.desc("records"), F.asc("cep"), F.asc("report_date")]
    return aggregate.first_rows(daily, order, 10).select("rank", "cep", "report_date", "diagnosed", "records")


def moving_average_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 9: seven-day trailing mean of daily diagnoses per region over reported days."""
    out = surveillance.moving_average(inputs.secretary(spark, data_dir), "diagnosed", ("cep",), 7, "skip")
    return out.select("cep", "report_date", "daily_total", "moving_avg", "days_in_window")


def moving_average_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 9 with missing days as zero, for every region and day of the span."""
    span = F.col("report_date").between(F.lit(inputs.SPAN_START).cast("date"), F.lit(inputs.SPAN_END).cast("date"))
    s = inputs.secretary(spark, data_dir, span)
    out = surveillance.moving_average(
        s, "diagnosed", ("cep",), 7, "zero",
        places=inputs.regions(spark, data_dir), start=inputs.SPAN_START, end=inputs.SPAN_END,
    )
    return out.select("cep", "report_date", "daily_total", "moving_avg", "days_in_window")


def population_alerts_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 5: islands whose deaths per 100,000 exceed that day's rate over all islands."""
    out = surveillance.population_alerts(inputs.who(spark, data_dir), "deaths", "island", "rate")
    return out.select("island", "report_date", "total", "population", "observed", "baseline", "alert")


def population_alerts_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 5, mean reading: regions whose daily diagnoses exceed the mean over regions that day."""
    out = surveillance.population_alerts(inputs.secretary(spark, data_dir), "diagnosed", "cep", "mean")
    return out.select("cep", "report_date", "total", "population", "observed", "baseline", "alert")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional alerts joined into episodes with start, end and peak, to follow outbreaks instead of single days."""
    return surveillance.episodes(population_alerts_mean(spark, data_dir), "cep")


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 2: valid patients of the standard dates and islands aged 65 or more."""
    island = island_of_region("cep")
    wanted = condition(start=FILTER_START, end=FILTER_END, islands=FILTER_ISLANDS, where=FILTER_PREDICATE, island=island)
    return inputs.hospital(spark, data_dir, wanted).select(*FILTER_COLUMNS)


def correlation_vaccination_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 6: Pearson correlation of education and vaccination over all valid records."""
    return stats.correlation(inputs.secretary(spark, data_dir), "education", "vaccinated")


def correlation_by_island(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 6 per island."""
    return stats.correlation(inputs.secretary(spark, data_dir), "education", "vaccinated", ["island"]).select(
        "island", "n", "r"
    )


def regional_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 7: mean and spread over time of each region's daily diagnosis totals."""
    daily = surveillance.daily_totals(inputs.secretary(spark, data_dir), "diagnosed", ["cep"])
    return stats.spread(daily, "daily_total", ["cep"]).select("cep", "n", "mean", "stddev_samp", "stddev_pop")


def stddev_between_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 7 between places: spread of regional diagnosis totals within each island."""
    totals = inputs.secretary(spark, data_dir).groupBy("cep", "island").agg(
        F.sum("diagnosed").cast("long").alias("total")
    )
    return stats.spread(totals, "total", ["island"]).select("island", "n", "mean", "stddev_samp", "stddev_pop")


def _regression_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.secretary(spark, data_dir).withColumn("population_m", F.col("population") / F.lit(1e6))


def _model_columns(prefix: tuple[str, ...] = ()) -> list[str]:
    return [*prefix, "n", "intercept", *[f"coef_{f}" for f in REGRESSION_FEATURES], "r2", "rmse", "status"]


def fit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 8: least squares of diagnosis on vaccination, education and population (millions)."""
    model = stats.fit_regression(_regression_input(spark, data_dir), REGRESSION_LABEL, REGRESSION_FEATURES)
    return model.select(*_model_columns())


def regression_by_island(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 8 per island."""
    model = stats.fit_regression(
        _regression_input(spark, data_dir), REGRESSION_LABEL, REGRESSION_FEATURES, ["island"]
    )
    return model.select(*_model_columns(("island",)))


def predict_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every valid record under its island's model."""
    records = _regression_input(spark, data_dir)
    model = stats.fit_regression(records, REGRESSION_LABEL, REGRESSION_FEATURES, ["island"])
    scored = stats.predict(records, model, REGRESSION_FEATURES, ["island"], label=REGRESSION_LABEL)
    return scored.select("delivery_id", "line_no", "island", "diagnosed", "fitted", "residual")


def vaccination_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination and diagnosis rates per education level."""
    out = inputs.secretary(spark, data_dir).groupBy("education").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("vaccinated").cast("long").alias("vaccinated"),
        F.sum("diagnosed").cast("long").alias("diagnosed"),
    )
    return out.withColumn("vaccination_rate", F.col("vaccinated") / F.col("records")).withColumn(
        "diagnosis_rate", F.col("diagnosed") / F.col("records")
    )


def hospital_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily patients, admissions, admission rate and distinct hospitals per region."""
    out = inputs.hospital(spark, data_dir).groupBy("cep", "report_date").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("admitted").cast("long").alias("admitted"),
        F.countDistinct("hospital_id").alias("hospitals"),
    )
    return out.select(
        "cep", "report_date", "patients", "admitted",
        (F.col("admitted") / F.col("patients")).alias("admission_rate"), "hospitals",
    )


def symptom_prevalence_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients with each symptom, and admission rate, per ten-year age band."""
    h = inputs.hospital(spark, data_dir).withColumn("age_band", age_band("age"))
    return h.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.avg(f"symptom{i}").alias(f"symptom{i}_rate") for i in range(1, 5)],
        F.avg("admitted").alias("admitted_rate"),
    )


def admission_rate_by_symptom_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission rate by how many of the four symptoms a patient reports."""
    h = inputs.hospital(spark, data_dir).withColumn("symptom_count", symptom_count())
    out = h.groupBy("symptom_count").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("admitted").cast("long").alias("admitted")
    )
    return out.withColumn("admission_rate", F.col("admitted") / F.col("patients"))


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable sex, the list of present symptoms and their count for every valid patient."""
    h = inputs.hospital(spark, data_dir)
    return h.select(
        "delivery_id", "line_no",
        sex_label("sex").alias("sex_label"),
        symptom_list().alias("symptoms"),
        F.size(symptom_list()).cast("int").alias("symptom_count"),
    )


def age_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and admissions per island, sex and ten-year age band."""
    h = inputs.hospital(spark, data_dir).select(
        "island", sex_label("sex").alias("sex_label"), age_band("age").alias("age_band"), "admitted"
    )
    return h.groupBy("island", "sex_label", "age_band").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("admitted").cast("long").alias("admitted")
    )


def weekly_island_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly island summary of the three feeds for the dashboard, from one aggregation."""
    h = inputs.hospital(spark, data_dir).select(
        "island", week_start("report_date").alias("week_start"),
        F.lit(1).alias("_h"), F.col("admitted").cast("long").alias("admitted"),
        F.lit(None).cast("int").alias("_s"), F.lit(None).cast("long").alias("diagnosed"),
        F.lit(None).cast("long").alias("vaccinated"),
        F.lit(None).cast("int").alias("_w"), F.lit(None).cast("long").alias("deaths"),
        F.lit(None).cast("double").alias("vacc_count"), F.lit(None).cast("double").alias("population"),
    )
    s = inputs.secretary(spark, data_dir).select(
        "island", week_start("report_date").alias("week_start"),
        F.lit(None).cast("int").alias("_h"), F.lit(None).cast("long").alias("admitted"),
        F.lit(1).alias("_s"), F.col("diagnosed").cast("long").alias("diagnosed"),
        F.col("vaccinated").cast("long").alias("vaccinated"),
        F.lit(None).cast("int").alias("_w"), F.lit(None).cast("long").alias("deaths"),
        F.lit(None).cast("double").alias("vacc_count"), F.lit(None).cast("double").alias("population"),
    )
    w = inputs.who(spark, data_dir).select(
        "island", week_start("report_date").alias("week_start"),
        F.lit(None).cast("int").alias("_h"), F.lit(None).cast("long").alias("admitted"),
        F.lit(None).cast("int").alias("_s"), F.lit(None).cast("long").alias("diagnosed"),
        F.lit(None).cast("long").alias("vaccinated"),
        F.lit(1).alias("_w"), F.col("deaths").cast("long").alias("deaths"),
        F.col("vaccinated_count").cast("double").alias("vacc_count"),
        F.col("population").cast("double").alias("population"),
    )
    zero = F.lit(0).cast("long")
    return h.unionByName(s).unionByName(w).groupBy("island", "week_start").agg(
        F.coalesce(F.sum("_h").cast("long"), zero).alias("patients"),
        F.sum("admitted").alias("admitted"),
        F.coalesce(F.sum("_s").cast("long"), zero).alias("records"),
        F.sum("diagnosed").alias("diagnosed"),
        F.sum("vaccinated").alias("vaccinated"),
        F.coalesce(F.sum("_w").cast("long"), zero).alias("who_reports"),
        F.sum("deaths").alias("deaths"),
        (F.sum("vacc_count") / F.sum("population")).alias("coverage"),
    )


def region_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of diagnoses per region."""
    out = surveillance.weekly_trend(inputs.secretary(spark, data_dir), "diagnosed", ["cep"])
    return out.select("cep", "week_start", "records", "diagnosed", "previous_diagnosed", "change", "change_ratio")
