"""Standard streaming jobs over the message-bus feeds.

The stream is layered: messages -> typed table and quarantine (ingest) ->
table without redeliveries -> aggregates. Each layer is a checkpointed
Structured Streaming query that reads the previous layer's table as a file
stream, so each can be restarted on its own and a rerun continues from its
checkpoint without losing or repeating rows. Here every layer runs with
``availableNow`` (process what has arrived, then stop); a long-running
deployment uses a processing-time trigger on the same queries.

In this folder layout messages land as Parquet files, or folders of files, named ``feed_messages*.parquet``;
with a broker, :func:`epiflow.streaming.ingest.read_kafka` gives the same
columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators import stats, surveillance
from epiflow.operators.filtering import filter_records
from epiflow.operators.nowcast import nowcast
from epiflow.operators.publish import FIRST_CORRECTION, new_version, publish_version, read_latest, versioned
from epiflow.plans.analytics import FILTER_END, FILTER_ISLANDS, FILTER_PREDICATE, FILTER_START
from epiflow.sources import messages as msg
from epiflow.streaming import aggregates as agg
from epiflow.streaming.dedupe import drop_redeliveries
from epiflow.streaming.ingest import (
    INGESTED_COLUMNS,
    QUARANTINE_COLUMNS,
    file_stream,
    ingest_messages,
    read_message_files,
)
from epiflow.streaming.runner import run_available
from epiflow.workspace import folder_key, job_folder

MESSAGE_FILES = "feed_messages*.parquet"
# Spark drops events at the watermark itself, and a day exactly seven days back still counts.
DELAY = "7 days 1 second"
DELAY_DAYS = 7
# The day on whose morning the standard nowcast looks back.
NOWCAST_DAY = dt.date(2026, 3, 1)

DEDUPED_COLUMNS = [
    "topic", "partition", "offset", "msg_key", "published_at", "report_date", "cep", "island", "admitted",
    "diagnosed", "vaccinated", "education", "population", "deaths",
]
SELECTED_COLUMNS = [
    "partition", "offset", "msg_key", "published_at", "report_date", "island", "cep", "age", "admitted",
]
TOTALS_COLUMNS = ["report_date", "cep", "patients", "admitted", "records", "diagnosed"]
REGRESSION_FEATURES = ("vaccinated", "education", "population_m")


STREAM_ROOT_CONF = "spark.epiflow.streamRoot"


def _layers(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stream layers, aggregates and checkpoints for the messages in ``data_dir``.

    Set ``spark.epiflow.streamRoot`` to a shared folder to let a new
    application resume the streams where the last one stopped; by default
    the folder belongs to this application.
    """
    base = spark.conf.get(STREAM_ROOT_CONF, None) or job_folder(spark, "streams", spark.sparkContext.applicationId)
    return f"{base.rstrip('/')}/{folder_key(data_dir)}"


def run_ingest(spark: SparkSession, data_dir: str) -> str:
    """Run the ingest layer on all messages available in ``data_dir``; returns the layers folder."""
    root = _layers(spark, data_dir)
    ingest_messages(
        read_message_files(spark, data_dir, MESSAGE_FILES),
        f"{root}/ingested", f"{root}/quarantine", f"{root}/checkpoints",
    )
    return root


def run_dedupe(spark: SparkSession, data_dir: str) -> str:
    """Run ingest, then the redelivery layer; returns the layers folder."""
    root = run_ingest(spark, data_dir)
    schema = spark.read.parquet(f"{root}/ingested").schema
    stream = file_stream(spark, schema).parquet(f"{root}/ingested")
    run_available(
        drop_redeliveries(stream, delay_days=DELAY_DAYS)
        .writeStream.format("parquet").option("path", f"{root}/deduped"),
        f"{root}/checkpoints/dedupe",
    )
    return root


def _deduped_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = spark.read.parquet(f"{root}/deduped").schema
    return file_stream(spark, schema).parquet(f"{root}/deduped")


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed messages ingested continuously into a typed table by report day."""
    root = run_ingest(spark, data_dir)
    return spark.read.parquet(f"{root}/ingested").select(*INGESTED_COLUMNS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that cannot be ingested, with raw text and the first reason."""
    root = run_ingest(spark, data_dir)
    return spark.read.parquet(f"{root}/quarantine").select(*QUARANTINE_COLUMNS)


def stream_filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested hospital patients of the standard dates and islands aged 65 or more, selected continuously.

    Keeps no state, so no message is late; redeliveries are separate rows.
    """
    root = run_ingest(spark, data_dir)
    schema = spark.read.parquet(f"{root}/ingested").schema
    patients = file_stream(spark, schema).parquet(f"{root}/ingested").where(F.col("topic") == "hospital")
    selected = filter_records(
        patients, start=FILTER_START, end=FILTER_END, islands=FILTER_ISLANDS, where=FILTER_PREDICATE,
        columns=SELECTED_COLUMNS,
    )
    run_available(
        selected.writeStream.format("parquet").option("path", f"{root}/selected"), f"{root}/checkpoints/selected"
    )
    return spark.read.schema(selected.schema).parquet(f"{root}/selected")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested messages with producer redeliveries dropped (7-day memory per key)."""
    root = run_dedupe(spark, data_dir)
    return spark.read.parquet(f"{root}/deduped").select(*DEDUPED_COLUMNS)


def nowcast_diagnoses(spark: SparkSession, data_dir: str, as_of: dt.date = NOWCAST_DAY) -> DataFrame:
    """Diagnoses to expect per region and recent day once late messages are in, so that no dashboard shows a false decline."""
    kept = spark.read.parquet(f"{run_dedupe(spark, data_dir)}/deduped")
    return nowcast(kept.where(F.col("topic") == "secretary"), "diagnosed", ["cep"], as_of)


PATIENT_TOPICS = ("hospital", "secretary")
# Aggregation jobs that drop late rows: the topics they count, where they publish and under which keys.
COUNTING_JOBS = {
    "daily_totals": (PATIENT_TOPICS, "versions", ["report_date", "cep"]),
    "weekly_totals": (PATIENT_TOPICS, "versions", ["week_start", "cep"]),
    "merge": (PATIENT_TOPICS, "versions", ["report_date", "cep"]),
    "island_merge": (msg.FEED_TOPICS, "versions", ["report_date", "island", "cep"]),
    "moving_average": (("secretary",), "daily", ["report_date", "cep"]),
    "alerts": (("who",), "daily", ["report_date", "island"]),
    "provisional_alerts": (("who",), "daily", ["report_date", "island"]),
}


def _run_counting(spark: SparkSession, data_dir: str, job: str, count, sink=None):
    """Run the redelivery layer, then ``job``, whose groups ``count`` makes from its topics' rows.

    ``sink(folder, schema)`` gives the handler that stores them, and is
    returned; by default each micro-batch is published as a version, and the
    latest groups are returned.
    """
    root = run_dedupe(spark, data_dir)
    out = f"{root}/{job}"
    topics, published, keys = COUNTING_JOBS[job]
    counted = count(_deduped_stream(spark, root).where(F.col("topic").isin(*topics)))
    handler = sink(out, counted.schema) if sink else agg.versioned_sink(f"{out}/{published}", keys)
    run_available(counted.writeStream.outputMode("update").foreachBatch(handler), f"{out}/checkpoint")
    return handler if sink else read_latest(spark, f"{out}/{published}", keys, versioned(counted.schema))


def _daily(spark: SparkSession, data_dir: str, job: str, kind: str, keys=("cep",)) -> DataFrame:
    """The latest published groups of a daily job."""
    measures = agg.daily_measures(kind)
    return _run_counting(spark, data_dir, job, lambda rows: agg.counted_by_day(rows, keys, measures, DELAY))


def late_row_count(spark: SparkSession, data_dir: str, job: str = "daily_totals") -> int:
    """Rows that the watermark has dropped as late so far in ``job``, one of COUNTING_JOBS.

    These are the rows of the redelivery layer that no group of the job holds,
    once the job has run to the end of that layer. Nothing is kept between runs,
    so a run that failed and was repeated leaves the count right. Corrections
    published from outside the stream don't lower it.
    """
    topics, published, keys = COUNTING_JOBS[job]
    root = _layers(spark, data_dir)
    seen = spark.read.parquet(f"{root}/deduped").where(F.col("topic").isin(*topics)).count()
    groups = spark.read.parquet(f"{root}/{job}/{published}").where(F.col("version") < FIRST_CORRECTION)
    latest = groups.groupBy(*keys).agg(F.max_by(agg.ROWS_COLUMN, "version").alias("rows"))
    return seen - (latest.agg(F.sum("rows")).first()[0] or 0)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 4 on the stream: daily patients and diagnoses per region, days closed after 7 days."""
    return _daily(spark, data_dir, "daily_totals", "totals").select(*TOTALS_COLUMNS)


def late_message_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring messages that came too late for ``stream_daily_totals`` into its published totals; return these.

    Groups that lack rows are counted anew and published as a correction that
    outranks the stream's own versions. Only closed days lack rows, and the
    stream never updates a closed day again, so no correction hides a later
    update. Without new late messages nothing is published.
    """
    published = _daily(spark, data_dir, "daily_totals", "totals")
    root = _layers(spark, data_dir)
    keys = COUNTING_JOBS["daily_totals"][2]
    measures = [m.alias(name) for name, m in agg.daily_measures("totals").items()]
    kept = spark.read.parquet(f"{root}/deduped").where(F.col("topic").isin(*PATIENT_TOPICS))
    totals = kept.groupBy(*keys).agg(*measures, F.count(F.lit(1)).alias(agg.ROWS_COLUMN))
    complete = published.select(*keys, agg.ROWS_COLUMN)
    corrected = totals.join(complete, [*keys, agg.ROWS_COLUMN], "left_anti").persist()
    try:
        if not corrected.isEmpty():
            publish_version(corrected, f"{root}/daily_totals/versions", version=new_version())
    finally:
        corrected.unpersist()
    return read_latest(spark, f"{root}/daily_totals/versions", keys).select(*TOTALS_COLUMNS)


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 4 on the stream by week: patients and diagnoses per region, weeks closed 7 days after their Sunday."""
    measures = agg.daily_measures("totals")
    latest = _run_counting(spark, data_dir, "weekly_totals", lambda rows: agg.counted_by_week(rows, ["cep"], measures))
    return latest.select("week_start", *TOTALS_COLUMNS[1:])


def stream_merge_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds side by side per island and day, kept current on the stream, days closed after 7 days.

    The stream holds one group per region (and one per island for WHO reports);
    the few regions of an island are added up when the result is read.
    """
    regions = _daily(spark, data_dir, "island_merge", "islands", ("island", "cep"))
    return agg.islands_from_regions(regions).select(
        "island", "report_date", "patients", "admitted", "records", "diagnosed", "vaccinated", "region_population",
        "who_reports", "deaths", "recovered", "who_population", "coverage",
    )


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 3 on the stream: hospital and health-department totals per region and day, one aggregation."""
    return _daily(spark, data_dir, "merge", "merge").select(
        "cep", "report_date", "patients", "admitted", "symptom1", "symptom2", "symptom3", "symptom4",
        "avg_age", "records", "diagnosed", "vaccinated", "avg_education", "avg_population",
    )


def _closing(spark: SparkSession, data_dir: str, job: str, keys, measures, derive, ended: bool) -> DataFrame:
    closer = _run_counting(
        spark, data_dir, job, lambda rows: agg.counted_by_day(rows, keys, measures, DELAY),
        lambda out, schema: agg.ClosingDays(spark, out, schema, keys, derive, DELAY_DAYS),
    )
    if ended:
        closer.finish()
    return closer.result(ended)


def stream_moving_average(spark: SparkSession, data_dir: str, input_ended: bool = True) -> DataFrame:
    """Handler 9 on the stream: 7-day trailing mean of daily diagnoses per region, emitted as days close.

    The end of the input closes all days. With ``input_ended=False`` more
    messages will follow, and days that are still open stay unpublished.
    """

    def derive(daily: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
        means = surveillance.trailing_mean(daily, ["cep"], 7)
        return agg.in_days(means, first, last).select(
            "cep", "report_date", "daily_total", "moving_avg", "days_in_window"
        )

    measures = {"daily_total": F.sum("diagnosed").cast("long")}
    out = _closing(spark, data_dir, "moving_average", ["cep"], measures, derive, input_ended)
    return out.select("cep", "report_date", "daily_total", "moving_avg", "days_in_window")


ALERT_COLUMNS = ["island", "report_date", "total", "population", "observed", "baseline", "alert"]


def _alert_measures() -> dict:
    return {"total": F.sum("deaths").cast("long"), "population": F.avg(F.col("population").cast("double"))}


def stream_alerts(spark: SparkSession, data_dir: str, input_ended: bool = True) -> DataFrame:
    """Handler 5 on the stream: island mortality alerts for each day once it closes.

    ``input_ended`` as for :func:`stream_moving_average`.
    """

    def derive(daily: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
        return surveillance.alerts_from_daily(agg.in_days(daily, first, last), "island", "rate").select(*ALERT_COLUMNS)

    return _closing(spark, data_dir, "alerts", ["island"], _alert_measures(), derive, input_ended).select(*ALERT_COLUMNS)


def provisional_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Island mortality alerts from running totals, before a day closes; ``provisional`` marks days still open.

    All islands share a day's baseline, so a message about one of them
    republishes the day for all.
    """

    def derive(daily: DataFrame) -> DataFrame:
        return surveillance.alerts_from_daily(daily, "island", "rate").select(*ALERT_COLUMNS)

    handler = _run_counting(
        spark, data_dir, "provisional_alerts", lambda rows: agg.counted_by_day(rows, ["island"], _alert_measures(), DELAY),
        lambda out, schema: agg.OpenDays(spark, out, schema, ["island"], derive),
    )
    newest = spark.read.parquet(f"{_layers(spark, data_dir)}/ingested").agg(F.max("report_date").alias("newest"))
    still_open = F.col("report_date") >= F.date_sub("newest", DELAY_DAYS)
    return handler.result().crossJoin(F.broadcast(newest)).select(*ALERT_COLUMNS, still_open.alias("provisional"))


def _running(spark: SparkSession, data_dir: str, build, name: str) -> str:
    root = run_dedupe(spark, data_dir)
    out = f"{root}/{name}"
    secretary = _deduped_stream(spark, root).where(F.col("topic") == "secretary")
    run_available(
        build(secretary).writeStream.outputMode("complete").foreachBatch(build.sink(f"{out}/versions")),
        f"{out}/checkpoint",
    )
    return out


class _IslandStatistics:
    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("island").agg(
            F.count(F.lit(1)).alias("n"),
            stats.pearson("education", "vaccinated").alias("r"),
            F.avg(F.col("education").cast("double")).alias("mean_education"),
            F.stddev_samp(F.col("education").cast("double")).alias("stddev_education"),
        )

    @staticmethod
    def sink(path: str):
        return agg.versioned_sink(path, ["island"])


class _RegressionMoments:
    def __call__(self, rows: DataFrame) -> DataFrame:
        with_m = rows.withColumn("population_m", F.col("population") / F.lit(1e6))
        return with_m.agg(*stats.moment_aggregates("diagnosed", REGRESSION_FEATURES))

    @staticmethod
    def sink(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            model = stats.solve_moments(batch, "diagnosed", REGRESSION_FEATURES)
            agg.publish_batch(model, path, [], batch_id)

        return write


def stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handlers 6 and 7 on the stream: running education-vaccination correlation per island."""
    out = _running(spark, data_dir, _IslandStatistics(), "statistics")
    return read_latest(spark, f"{out}/versions", ["island"]).select(
        "island", "n", "r", "mean_education", "stddev_education"
    )


def stream_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler 8 on the stream: the diagnosis regression refitted from running moments."""
    out = _running(spark, data_dir, _RegressionMoments(), "regression")
    return read_latest(spark, f"{out}/versions", []).select(
        "n", "intercept", *[f"coef_{f}" for f in REGRESSION_FEATURES], "r2", "rmse", "status"
    )
