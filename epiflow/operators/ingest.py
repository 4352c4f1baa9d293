"""Landing: typed, deduplicated feed tables partitioned by report day, plus quarantine.

An ingest run reads the landed text of a feed, keeps each landed line once,
types it, joins the delivery manifest for layout and source file, and writes

* the typed table of valid lines, partitioned by ``report_date``;
* the quarantine table of invalid lines with their raw text, reasons and source file.

A rerun over the same input rewrites the same rows, so the table is unchanged.
Downstream analyses can read the typed table and prune by report day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.functions.geography import island_of_region
from epiflow.operators.quality import clean, rejects, valid_lines
from epiflow.schemas import Feed, feed

DAY_PARTS = 16

# Column order of each feed's typed table.
TYPED_COLUMNS = {
    "hospital": [
        "delivery_id", "line_no", "hospital_id", "report_date", "admitted", "age", "sex", "cep",
        "island", "symptom1", "symptom2", "symptom3", "symptom4", "layout", "source_file",
    ],
    "secretary": [
        "delivery_id", "line_no", "record_id", "diagnosed", "vaccinated", "cep", "island",
        "education", "population", "report_date", "layout",
    ],
    "who": [
        "delivery_id", "line_no", "island", "report_date", "deaths", "population", "recovered",
        "vaccinated_count", "layout",
    ],
}


def with_manifest(df: DataFrame, deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left-join manifest columns by ``delivery_id``; lines without a delivery get NULLs.

    The manifest has one row per delivered file, far smaller than the lines,
    so Spark's size-checked broadcast threshold makes this a broadcast join;
    a manifest over the threshold falls back to a shuffle join.
    """
    manifest = deliveries.select("delivery_id", *columns)
    return df.join(manifest, "delivery_id", "left")


def typed_lines(landed: DataFrame, deliveries: DataFrame, which: Feed | str) -> DataFrame:
    """Valid lines of a feed, each once, typed, with island and manifest columns."""
    return _with_typed_columns(valid_lines(landed, which), deliveries, feed(which))


def _with_typed_columns(lines: DataFrame, deliveries: DataFrame, f: Feed) -> DataFrame:
    cols = TYPED_COLUMNS[f.name]
    return with_manifest(lines, deliveries, [c for c in ("layout", "source_file") if c in cols]).select(*cols)


def typed_lines_by_day(landed: DataFrame, deliveries: DataFrame, which: Feed | str) -> DataFrame:
    """The rows of :func:`typed_lines`, dealt by day for a table partitioned by ``report_date``.

    Copies of a line name the same day, so the one shuffle that brings a day's
    rows together also lets each line be kept once. Each day is dealt in
    DAY_PARTS parts, so that a day holding many rows doesn't end in one task.
    """
    f = feed(which)
    part = F.pmod(F.hash("delivery_id", "line_no"), F.lit(DAY_PARTS))
    dealt = clean(landed, f).withColumn("_part", part).repartition("report_date", "_part")
    # The table is written in this order too, so that one sort serves both.
    copies = Window.partitionBy("report_date", "_part", "delivery_id", "line_no").orderBy("line_no")
    lines = dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_part", "_copy")
    if f.place_column == "cep":
        lines = lines.withColumn("island", island_of_region("cep"))
    return _with_typed_columns(lines, deliveries, f)


def quarantine_lines(landed: DataFrame, deliveries: DataFrame, which: Feed | str) -> DataFrame:
    """Invalid lines, each once, with raw text, reasons and the file they came from."""
    f = feed(which)
    bad = rejects(landed, f).dropDuplicates(["delivery_id", "line_no"])
    return with_manifest(bad, deliveries, ["source_file"])


def write_by_day(df: DataFrame, path: str, replace: str = "table") -> None:
    """Write a typed table partitioned by ``report_date``.

    ``replace="table"`` rewrites the whole table; ``replace="days"`` replaces only
    the report days present in ``df`` (dynamic partition overwrite), leaving
    other days as they are. Rows are range-partitioned by day first, so a day
    holding a large share of the rows is split across several tasks and files
    instead of one.
    """
    if replace not in ("table", "days"):
        raise ValueError("replace must be 'table' or 'days'")
    mode = "dynamic" if replace == "days" else "static"
    laid_out = df.repartitionByRange("report_date", "delivery_id", "line_no")
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("report_date")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str, schema, columns: Sequence[str]) -> DataFrame:
    """Read a day-partitioned table with its declared schema, in ``columns`` order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def ingest(
    spark: SparkSession,
    landed: DataFrame,
    deliveries: DataFrame,
    which: Feed | str,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Land a feed: write the typed table and the quarantine, return the typed table as read back."""
    f = feed(which)
    typed = typed_lines_by_day(landed, deliveries, f)
    schema = typed.schema
    typed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("report_date").parquet(table_path)
    quarantine_lines(landed, deliveries, f).write.mode("overwrite").parquet(quarantine_path)
    return read_by_day(spark, table_path, schema, TYPED_COLUMNS[f.name])
