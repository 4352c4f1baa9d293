"""Token counts of the documents in flat token files that have no index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.tables import saved
from epiflow.session import ship_package

BLOCK_BYTES = 4 << 20


def _ends(end_id: int, width: int):
    def scan(batches):
        for batch in batches:
            for path, block in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///") if "://" not in path else path)
                with store.open_input_file(name) as file:
                    data = file.read_at(BLOCK_BYTES, block * BLOCK_BYTES)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = np.flatnonzero(ids == end_id) + 1 + block * (BLOCK_BYTES // width)
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * n, pa.string()),
                        pa.array(np.full(n, block), pa.int64()),
                        pa.array(np.arange(n), pa.int64()),
                        pa.array(np.concatenate([[0], ends[:-1]])[:n], pa.int64(), mask=np.arange(n) == 0),
                        pa.array(ends, pa.int64()),
                    ],
                    ["file", "block", "nth", "start", "end"],
                )

    return scan


def token_counts(spark: SparkSession, files: str | DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """``(file, document, start, n_tokens, complete)`` for every document of the token files ``files``.

    ``files`` is a path or glob that Spark can list, or a table ``(file, length)``
    of the files to read and their bytes. Files hold little-endian unsigned ids
    of ``width`` bytes, each document followed by ``end_id``, which counts as its
    last token. Blocks of BLOCK_BYTES are searched on their own.
    A document that began in an earlier block is completed from a running
    maximum over the blocks' last ends, and numbered from a running sum of
    their counts; both have a row per block. Tokens after the last ``end_id`` of
    a file are a document that is not ``complete``; trailing bytes short of an
    id are ignored. An empty file has no documents.
    """
    ship_package(spark)
    if isinstance(files, str):
        files = spark.read.format("binaryFile").load(files).withColumnRenamed("path", "file")
    listed = saved(files.select("file", "length"), "token-file-list")
    blocks = listed.where("length > 0").select(
        "file", F.explode(F.expr(f"sequence(0L, (length - 1) div {BLOCK_BYTES})")).alias("block")
    )
    found = blocks.repartition("file", "block").mapInArrow(
        _ends(end_id, width), "file string, block long, nth long, start long, end long"
    )
    found = saved(found, "document-ends")
    totals = found.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("end").alias("last"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("carried"),
    )
    start = F.coalesce("start", "carried")
    whole = found.join(carried, ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("nth")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        F.lit(True).alias("complete"),
    )
    of_file = totals.groupBy("file").agg(F.sum("n").alias("document"), F.max("last").alias("start"))
    rest = listed.join(of_file, "file", "left").select(
        "file",
        F.coalesce("document", F.lit(0)).alias("document"),
        F.coalesce("start", F.lit(0)).alias("start"),
        (F.expr(f"length div {width}") - F.coalesce("start", F.lit(0))).alias("n_tokens"),
        F.lit(False).alias("complete"),
    )
    return whole.unionByName(rest.where("n_tokens > 0"))
