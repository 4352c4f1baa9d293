"""Health-department database snapshots (SQLite files with table ``pacientes``).

Snapshots are read in parallel on executors: Spark lists and loads the
files as binary rows, and each task opens its files in memory with the
standard ``sqlite3`` module and streams the table out as Arrow batches. The
driver never touches file contents. Snapshot ids restart in every file, so
each row keeps the ``delivery_id`` of its file.
"""

from __future__ import annotations

import os
import re
import sqlite3
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.parsing import DAY_FIRST_FORMAT
from epiflow.session import ship_package
from epiflow.workspace import local_path

SNAPSHOT_TABLE = "pacientes"

# Table layout of the senders' snapshots.
SNAPSHOT_DDL = (
    "CREATE TABLE pacientes (id INTEGER PRIMARY KEY AUTOINCREMENT, Diagnostico BOOLEAN, "
    "Vacinado BOOLEAN, CEP INTEGER, Escolaridade INTEGER, Populacao INTEGER, Data TEXT)"
)
SNAPSHOT_COLUMNS = ("id", "Diagnostico", "Vacinado", "CEP", "Escolaridade", "Populacao", "Data")
INSERT_SQL = "INSERT OR IGNORE INTO pacientes VALUES (?, ?, ?, ?, ?, ?, ?)"

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("diagnosed", T.IntegerType()),
        T.StructField("vaccinated", T.IntegerType()),
        T.StructField("cep", T.IntegerType()),
        T.StructField("education", T.IntegerType()),
        T.StructField("population", T.LongType()),
        T.StructField("report_date", T.StringType()),
    ]
)

WRITE_SUMMARY = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("rows", T.LongType())]
)

_DELIVERY_IN_PATH = r"delivery_id=(-?[0-9]+)"
FETCH_ROWS = 50_000


def _snapshot_path(folder: str, delivery_id: int) -> str:
    return os.path.join(folder, f"delivery_id={delivery_id}", "snapshot.db")


def write_snapshots(df: DataFrame, path: str) -> DataFrame:
    """Write one snapshot file per delivery; returns rows written per delivery (lazy).

    ``df`` needs ``delivery_id``, ``line_no``, ``record_id`` and the typed
    secretary fields. Rows are inserted in line order with ``id = record_id``;
    a NULL or already written id is skipped. Each file is built under a
    temporary name and renamed into place, so a retried task leaves one
    complete file.
    """
    ship_package(df.sparkSession)
    folder = local_path(path)
    rows = df.where(F.col("record_id").isNotNull()).select(
        "delivery_id", "line_no", "record_id", "diagnosed", "vaccinated", "cep", "education", "population",
        F.date_format("report_date", DAY_FIRST_FORMAT).alias("report_text"),
    )
    ordered = rows.repartition("delivery_id").sortWithinPartitions("delivery_id", "line_no")

    def write(batches):
        open_files: dict[int, tuple[sqlite3.Connection, str, str]] = {}
        counts: dict[int, int] = {}

        def finish(did: int) -> None:
            con, tmp, final = open_files.pop(did)
            con.commit()
            con.close()
            os.replace(tmp, final)

        for pdf in batches:
            for did, part in pdf.groupby("delivery_id", sort=False):
                did = int(did)
                if did not in open_files:
                    for other in list(open_files):
                        finish(other)
                    final = _snapshot_path(folder, did)
                    os.makedirs(os.path.dirname(final), exist_ok=True)
                    tmp = f"{final}.{uuid.uuid4().hex}.tmp"
                    con = sqlite3.connect(tmp)
                    con.execute(SNAPSHOT_DDL)
                    open_files[did] = (con, tmp, final)
                con = open_files[did][0]
                values = part[
                    ["record_id", "diagnosed", "vaccinated", "cep", "education", "population", "report_text"]
                ].astype(object).values.tolist()
                before = con.total_changes
                con.executemany(INSERT_SQL, values)
                counts[did] = counts.get(did, 0) + con.total_changes - before
        for did in list(open_files):
            finish(did)
        if counts:
            yield pd.DataFrame({"delivery_id": list(counts), "rows": list(counts.values())})

    return ordered.mapInPandas(write, WRITE_SUMMARY)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Scan every ``snapshot.db`` under ``path`` in parallel; one row per table row of every file.

    ``delivery_id`` comes from the file's ``delivery_id=<id>`` folder.
    ``Data`` is returned as text; :func:`typed_snapshot_rows` parses it.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.db").option("recursiveFileLookup", True)
        .load(path)
        .select(F.regexp_extract("path", _DELIVERY_IN_PATH, 1).cast("long").alias("delivery_id"), "content")
    )
    columns = ", ".join(SNAPSHOT_COLUMNS)

    def scan(batches):
        for pdf in batches:
            for did, content in zip(pdf["delivery_id"], pdf["content"]):
                con = sqlite3.connect(":memory:")
                con.deserialize(bytes(content))
                cur = con.execute(f"SELECT {columns} FROM {SNAPSHOT_TABLE} ORDER BY id")
                while True:
                    chunk = cur.fetchmany(FETCH_ROWS)
                    if not chunk:
                        break
                    out = pd.DataFrame(chunk, columns=list(SNAPSHOT_COLUMNS))
                    yield pd.DataFrame(
                        {
                            "delivery_id": pd.array([did] * len(out), dtype="Int64"),
                            "record_id": pd.array(out["id"], dtype="Int64"),
                            "diagnosed": pd.array(out["Diagnostico"], dtype="Int32"),
                            "vaccinated": pd.array(out["Vacinado"], dtype="Int32"),
                            "cep": pd.array(out["CEP"], dtype="Int32"),
                            "education": pd.array(out["Escolaridade"], dtype="Int32"),
                            "population": pd.array(out["Populacao"], dtype="Int64"),
                            "report_date": out["Data"].astype(object),
                        }
                    )
                con.close()

    return files.mapInPandas(scan, SCAN_SCHEMA)


def typed_snapshot_rows(df: DataFrame) -> DataFrame:
    """Parse the snapshot ``Data`` text into a DATE."""
    return df.withColumn("report_date", F.try_to_date("report_date", DAY_FIRST_FORMAT))


def delivery_of(path: str) -> int | None:
    """Delivery id encoded in a snapshot path, if any."""
    m = re.search(_DELIVERY_IN_PATH, path)
    return int(m.group(1)) if m else None
