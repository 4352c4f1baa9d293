"""Continuous ingestion of the feed topics: typed table plus quarantine.

The decoding and validity rules are the batch ones (:mod:`epiflow.sources.messages`),
applied to a stream. Each micro-batch is decoded once; valid messages are
written to a typed table partitioned by micro-batch and report day and
invalid ones to a quarantine table with their raw text and one reason. One
checkpoint covers both, and a replayed micro-batch overwrites its own
folders, so a stop and restart neither loses nor repeats output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.schemas import MESSAGES_SCHEMA
from epiflow.sources import messages as msg
from epiflow.streaming.runner import run_available

INGESTED_COLUMNS = [c for c in msg.DECODED_COLUMNS if c != "parsed"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "msg_key", "published_at", "value_text", "reason"]


FILES_PER_BATCH_CONF = "spark.epiflow.filesPerBatch"


def file_stream(spark: SparkSession, schema):
    """Reader of a folder's files as a stream; a backlog is taken in micro-batches of at most 1,000 files.

    Set ``spark.epiflow.filesPerBatch`` for another limit.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", spark.conf.get(FILES_PER_BATCH_CONF, "1000"))


def read_message_files(spark: SparkSession, folder: str, file_pattern: str | None = None) -> DataFrame:
    """A stream of message-bus records landed as Parquet in ``folder``.

    ``file_pattern`` selects by name what lies in ``folder``: files, and folders
    with all their files, whatever these are called.
    """
    return file_stream(spark, MESSAGES_SCHEMA).parquet(f"{folder}/{file_pattern}" if file_pattern else folder)


def read_kafka(spark: SparkSession, servers: str, topics: str = "hospital,secretary,who") -> DataFrame:
    """A stream of the feed topics from Kafka (needs the Spark Kafka connector)."""
    return (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics).option("startingOffsets", "earliest").load()
    )


def classified(messages: DataFrame) -> DataFrame:
    """Feed-topic messages decoded, with ``is_valid`` and, for invalid ones, the quarantine reason."""
    decoded = msg.decode_with_document(messages.where(F.col("topic").isin(*msg.FEED_TOPICS)))
    return decoded.withColumn("is_valid", msg.message_validity())


def valid_rows(decoded: DataFrame) -> DataFrame:
    """Valid decoded messages with patient islands, in the typed table's columns."""
    return msg.with_patient_island(decoded.where(F.col("is_valid"))).select(*INGESTED_COLUMNS)


def quarantined_rows(decoded: DataFrame) -> DataFrame:
    """Invalid messages with the raw value as text (bad bytes replaced) and the first reason."""
    return decoded.where(~F.col("is_valid")).select(
        "topic", "partition", "offset", "msg_key", "published_at",
        F.call_function("make_valid_utf8", F.col("value").cast("string")).alias("value_text"),
        msg.quarantine_reason().alias("reason"),
    )


def spread(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a micro-batch on ``keys`` when it arrives in fewer splits than the cluster has cores.

    A broker topic with many partitions arrives well split and is left as
    it is; a batch read from a few files would otherwise be decoded in a
    few tasks.
    """
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() >= cores:
        return batch
    return batch.repartition(*keys)


def ingest_batch(table_path: str, quarantine_path: str):
    """foreachBatch handler: decode a micro-batch once, write valid rows and quarantine.

    Each micro-batch goes to its own ``batch=<id>`` folder of both tables and
    a replay of a batch overwrites that folder, so output is written exactly
    once. The typed table is further partitioned by ``report_date``; rows are
    range-partitioned by day and offset first, so each task writes few day
    folders and a day holding many rows is still split across tasks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = classified(spread(batch, ["topic", "partition", "offset"])).persist()
        try:
            (
                valid_rows(decoded).repartitionByRange("report_date", "partition", "offset")
                .write.mode("overwrite").partitionBy("report_date")
                .parquet(f"{table_path}/batch={batch_id}")
            )
            quarantined_rows(decoded).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            decoded.unpersist()

    return write


def ingest_messages(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str) -> None:
    """Run ingestion of everything available: typed table by report day and quarantine table."""
    run_available(
        messages.writeStream.foreachBatch(ingest_batch(table_path, quarantine_path)),
        f"{checkpoint_root}/ingest",
    )
