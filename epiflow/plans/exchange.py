"""Standard exchange jobs: publication, weekly loads, file layouts, snapshots and messages.

Jobs that write do so under the shared folder named by ``spark.checkpoint.dir``
(a new run folder per call for exports), then return what a consumer reads
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.geography import island_of
from epiflow.operators import merge, surveillance
from epiflow.operators.ingest import ingest, read_by_day, typed_lines
from epiflow.operators.publish import (
    load_batches,
    load_order,
    publish_snapshot,
    publish_version,
    read_latest,
    read_snapshot,
)
from epiflow.plans import inputs
from epiflow.schemas import HOSPITAL, SECRETARY, WHO
from epiflow.sources import files, sqlite
from epiflow.sources import messages as msg
from epiflow.sources.landed import read_feed, read_messages
from epiflow.workspace import folder_key, job_folder, run_folder

LOADED_COLUMNS = [
    "batch_id", "delivery_id", "line_no", "report_date", "hospital_id", "admitted", "age", "sex", "cep",
    "symptom1", "symptom2", "symptom3", "symptom4",
]


def publish_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the newest valid WHO report of each island as a new version; return what readers see.

    Newest means latest report day, then latest delivery (a line without a
    delivery counts as oldest), then higher delivery id, then higher line.
    """
    w = inputs.who(spark, data_dir).join(
        inputs.deliveries(spark, data_dir).select("delivery_id", "received_at"), "delivery_id", "left"
    )
    order = F.struct(
        "report_date",
        F.coalesce("received_at", F.lit("0001-01-01 00:00:00").cast("timestamp")),
        "delivery_id",
        "line_no",
    )
    values = ["report_date", "deaths", "population", "recovered", "vaccinated_count", "delivery_id", "line_no"]
    newest = w.groupBy("island").agg(F.max_by(F.struct(*values), order).alias("_row")).select(
        "island", *[F.col(f"_row.{c}").alias(c) for c in values]
    )
    path = job_folder(spark, "published", "who_latest", folder_key(data_dir))
    publish_version(newest, path)
    return read_latest(spark, path, ["island"]).select("island", *values)


BOARD_COLUMNS = [
    "cep", "report_date", "island", "patients", "admitted", "records", "diagnosed", "vaccinated", "moving_avg",
    "days_in_window", "baseline", "alert", "region_mean", "region_stddev",
]


def nightly_region_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both patient feeds, quarantine their invalid lines, and publish the regional board as one version.

    Returns what readers see: the latest complete board.
    """
    run = run_folder(spark, "nightly_board")
    manifest = inputs.deliveries(spark, data_dir)
    hospital, secretary = (
        ingest(spark, read_feed(spark, data_dir, f), manifest, f, f"{run}/{f.name}", f"{run}/{f.name}_quarantine")
        for f in (HOSPITAL, SECRETARY)
    )
    path = job_folder(spark, "published", "region_board", folder_key(data_dir))
    publish_snapshot(surveillance.region_board(hospital, secretary).select(*BOARD_COLUMNS), path)
    return read_snapshot(spark, path)


def load_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospital batches in order into a day-partitioned table; return the final table.

    Valid lines are staged once; each batch then
    replaces exactly the report days it contains. Deliveries missing from
    the manifest belong to no batch and are not loaded.
    """
    d = inputs.deliveries(spark, data_dir).where(F.col("feed") == "hospital")
    lines = inputs.hospital(spark, data_dir).join(d.select("delivery_id", "batch_id"), "delivery_id", "inner")
    root = run_folder(spark, "weekly_load")
    staged_path, table_path = f"{root}/staged", f"{root}/hospital_by_day"
    lines.select(*LOADED_COLUMNS).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    batches = d.groupBy("batch_id").agg(F.max("received_at").alias("last_received"))
    load_batches(staged, load_order(batches), table_path)
    return read_by_day(spark, table_path, staged.select(*LOADED_COLUMNS).schema, LOADED_COLUMNS)


def _valid_of_layout(spark: SparkSession, data_dir: str, feed, layout: str) -> DataFrame:
    d = inputs.deliveries(spark, data_dir)
    keep = d.where((F.col("layout") == layout) & (F.col("feed") == feed.name)).select("delivery_id")
    # Lines of other layouts go before the shuffle that keeps each line once.
    landed = read_feed(spark, data_dir, feed).join(keep, "delivery_id", "left_semi")
    return typed_lines(landed, d, feed)


def hospital_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid lines of CSV hospital deliveries in the source CSV layout and read them back."""
    path = run_folder(spark, "exports", "hospital_csv")
    files.write_hospital_csv(_valid_of_layout(spark, data_dir, HOSPITAL, "csv"), path)
    return files.read_hospital_csv(spark, path).select(
        "delivery_id", "line_no", *[f.name for f in HOSPITAL.fields]
    )


def who_tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid lines of TSV WHO deliveries with the accented source headers and read them back."""
    path = run_folder(spark, "exports", "who_tsv")
    files.write_who_tsv(_valid_of_layout(spark, data_dir, WHO, "tsv"), path)
    return files.read_who_tsv(spark, path).select("delivery_id", "line_no", *[f.name for f in WHO.fields])


def json_layout_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid lines of JSON health-department deliveries as JSON arrays and read them back."""
    path = run_folder(spark, "exports", "secretary_json")
    files.write_json_arrays(_valid_of_layout(spark, data_dir, SECRETARY, "json"), path, SECRETARY)
    return files.read_json_arrays(spark, path, SECRETARY).select(
        "delivery_id", "line_no", *[f.name for f in SECRETARY.fields]
    )


EXPORTED_COLUMNS = [
    "feed", "report_date", "cep", "island", "hospital_id", "admitted", "age", "sex",
    "symptom1", "symptom2", "symptom3", "symptom4", "diagnosed", "vaccinated", "education",
    "population", "deaths", "recovered", "vaccinated_count",
]


def export_feeds_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid lines of all three feeds as JSON Lines for other systems, and read them back.

    Returns one row per exported line, so lines with equal values come back as
    often as they were written. Fields that a feed lacks are null.
    """
    root = run_folder(spark, "exports", "json_lines")
    rows = None
    for f, valid in ((HOSPITAL, inputs.hospital), (SECRETARY, inputs.secretary), (WHO, inputs.who)):
        files.write_json_lines(valid(spark, data_dir), f"{root}/{f.name}", f)
        back = files.read_json_lines(spark, f"{root}/{f.name}", f).withColumn("feed", F.lit(f.name))
        if f is not WHO:
            back = back.withColumn("island", island_of("cep"))
        rows = back if rows is None else rows.unionByName(back, allowMissingColumns=True)
    return rows.select(*EXPORTED_COLUMNS)


def sqlite_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines of snapshot deliveries as database files, then scan all files in parallel."""
    path = run_folder(spark, "exports", "secretary_sqlite")
    sqlite.write_snapshots(_valid_of_layout(spark, data_dir, SECRETARY, "sqlite"), path).write.mode(
        "overwrite"
    ).parquet(f"{path}/_written")
    return sqlite.typed_snapshot_rows(sqlite.read_snapshots(spark, path))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-bus records of the feed topics as typed feed rows, one per message."""
    return msg.decode_messages(read_messages(spark, data_dir))


def encode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional merge as keyed JSON messages, published to a results topic; returns the messages."""
    merged = merge.merge_feeds(inputs.hospital(spark, data_dir), inputs.secretary(spark, data_dir)).select(
        *merge.MERGE_COLUMNS
    )
    encoded = msg.encode_messages(merged, ["cep", "report_date"])
    topic_path = run_folder(spark, "topics", "regional_merge")
    msg.publish(encoded, "regional_merge", topic_path)
    return spark.read.parquet(topic_path).select("key", "value")
