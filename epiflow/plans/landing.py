"""Standard landing and cleaning jobs over a data folder of landed tables.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; jobs that land data also write their tables under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.parsing import parse_day_first_date
from epiflow.operators import quality
from epiflow.operators.ingest import TYPED_COLUMNS, ingest, typed_lines
from epiflow.plans import inputs
from epiflow.schemas import HOSPITAL, SECRETARY, WHO, Feed
from epiflow.sources.landed import read_feed
from epiflow.workspace import folder_key, job_folder


def _conform(feed: Feed):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.conform(read_feed(spark, data_dir, feed), feed)

    job.__doc__ = f"Every landed {feed.name} row typed into canonical columns; unreadable values are NULL."
    job.__name__ = f"conform_{feed.name}"
    return job


def _clean(feed: Feed):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.clean(read_feed(spark, data_dir, feed), feed)

    job.__doc__ = f"Handler 1: landed {feed.name} rows that are complete and within domain, typed."
    job.__name__ = f"clean_{feed.name}"
    return job


def _rejects(feed: Feed):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.rejects(read_feed(spark, data_dir, feed), feed)

    job.__doc__ = f"Landed {feed.name} rows removed by cleaning, with raw text and every reason."
    job.__name__ = f"rejects_{feed.name}"
    return job


conform_hospital = _conform(HOSPITAL)
conform_secretary = _conform(SECRETARY)
conform_who = _conform(WHO)
clean_hospital = _clean(HOSPITAL)
clean_secretary = _clean(SECRETARY)
clean_who = _clean(WHO)
rejects_hospital = _rejects(HOSPITAL)
rejects_secretary = _rejects(SECRETARY)
rejects_who = _rejects(WHO)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed lines per feed and reason (a line counts once per reason)."""
    parts = [
        quality.reason_counts(quality.rejects(read_feed(spark, data_dir, f), f), f.name)
        for f in (HOSPITAL, SECRETARY, WHO)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-department records with repeats of an identified record (delivery, record id) removed."""
    conformed = quality.conform(read_feed(spark, data_dir, SECRETARY), SECRETARY)
    return quality.drop_redeliveries(conformed, ["delivery_id", "record_id"])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw report-date text of the three feeds with its parsed date and row count."""
    texts = None
    for f in (HOSPITAL, SECRETARY, WHO):
        t = read_feed(spark, data_dir, f).select(F.col("report_date").alias("raw_text"))
        texts = t if texts is None else texts.unionByName(t)
    counted = texts.groupBy("raw_text").agg(F.count(F.lit(1)).alias("landed_rows"))
    return counted.select("raw_text", parse_day_first_date("raw_text").alias("report_date"), "landed_rows")


def _ingest(feed: Feed):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        root = job_folder(spark, "landing", folder_key(data_dir))
        return ingest(
            spark,
            read_feed(spark, data_dir, feed),
            inputs.deliveries(spark, data_dir),
            feed,
            f"{root}/{feed.name}",
            f"{root}/{feed.name}_quarantine",
        )

    job.__doc__ = (
        f"Land all {feed.name} deliveries as one typed table partitioned by report day, each landed "
        "line once, invalid lines quarantined; returns the typed table as written."
    )
    job.__name__ = f"ingest_{feed.name}"
    return job


ingest_hospital = _ingest(HOSPITAL)
ingest_secretary = _ingest(SECRETARY)
ingest_who = _ingest(WHO)


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid lines of the three feeds from every layout, stacked by feed; nothing else removed."""
    d = inputs.deliveries(spark, data_dir)
    h = typed_lines(read_feed(spark, data_dir, HOSPITAL), d, HOSPITAL)
    s = typed_lines(read_feed(spark, data_dir, SECRETARY), d, SECRETARY)
    w = typed_lines(read_feed(spark, data_dir, WHO), d, WHO)
    cols = [
        ("delivery_id", "bigint"), ("line_no", "int"), ("layout", "string"), ("report_date", "date"),
        ("island", "int"), ("cep", "int"), ("population", "bigint"), ("admitted", "int"),
        ("diagnosed", "int"), ("vaccinated", "int"), ("deaths", "int"),
    ]

    def shape(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("feed"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols],
        )

    return shape(h, "hospital").unionByName(shape(s, "secretary")).unionByName(shape(w, "who"))


__all__ = [
    "TYPED_COLUMNS",
    "clean_hospital",
    "clean_secretary",
    "clean_who",
    "conform_hospital",
    "conform_secretary",
    "conform_who",
    "drop_redeliveries",
    "ingest_hospital",
    "ingest_secretary",
    "ingest_who",
    "parse_dates",
    "reject_reason_counts",
    "rejects_hospital",
    "rejects_secretary",
    "rejects_who",
    "union_deliveries",
]
