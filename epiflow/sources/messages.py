"""Message-bus records: decode feed messages into typed rows, encode results into messages.

Messages arrive with the columns of a Kafka source (``topic``, ``partition``,
``offset``, ``key``, ``value``, ``timestamp``, ``timestampType``). A value is
UTF-8 text of one JSON object with the senders' key names. Decoding parses
it once into a VARIANT and reads each field with its JSON type checked, all
as native expressions (no Python), so the same code serves batch tables and
streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.geography import island_of_region
from epiflow.operators.quality import validity
from epiflow.schemas import FEEDS, HOSPITAL, SECRETARY, WHO

# Output columns of a decoded message, in order.
DECODED_COLUMNS = [
    "topic", "partition", "offset", "msg_key", "published_at", "parsed", "report_date", "cep", "island",
    "hospital_id", "admitted", "age", "sex", "symptom1", "symptom2", "symptom3", "symptom4",
    "diagnosed", "vaccinated", "education", "population", "deaths", "recovered", "vaccinated_count",
]

FEED_TOPICS = ("hospital", "secretary", "who")

_TYPES = {
    "cep": "int", "island": "int", "hospital_id": "int", "admitted": "int", "age": "int", "sex": "int",
    "symptom1": "int", "symptom2": "int", "symptom3": "int", "symptom4": "int", "diagnosed": "int",
    "vaccinated": "int", "education": "int", "population": "bigint", "deaths": "int", "recovered": "int",
    "vaccinated_count": "bigint",
}

_STRICT_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def value_text(value: Column | str = "value") -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def _json_field(doc: Column, key: str) -> Column:
    return F.call_function("variant_get", doc, F.lit(f"$.{key}"))


def _json_type(doc: Column, key: str) -> Column:
    return F.call_function("schema_of_variant", _json_field(doc, key))


def _json_integer(doc: Column, key: str, kind: str) -> Column:
    """A JSON integer member that fits ``kind``; NULL when absent, null, of another JSON type or too large."""
    return F.when(
        _json_type(doc, key) == "BIGINT",
        F.call_function("try_variant_get", doc, F.lit(f"$.{key}"), F.lit(kind)),
    )


def _json_day_first(doc: Column, key: str) -> Column:
    """A JSON string member in ``dd-MM-yyyy`` naming a real day, else NULL."""
    text = F.call_function("try_variant_get", doc, F.lit(f"$.{key}"), F.lit("string"))
    return F.when(
        (_json_type(doc, key) == "STRING") & text.rlike(_STRICT_DATE), F.try_to_date(text, "dd-MM-yyyy")
    )


def _member_columns(doc: Column, topic: Column) -> dict[str, Column]:
    out: dict[str, Column] = {}
    by_topic = {"hospital": HOSPITAL, "secretary": SECRETARY, "who": WHO}
    for name, f in by_topic.items():
        for fld in f.fields:
            target = "island" if (name == "who" and fld.name == "island") else fld.name
            if fld.kind == "date":
                value = _json_day_first(doc, fld.json_key)
            else:
                value = _json_integer(doc, fld.json_key, _TYPES[target])
            expr = F.when(topic == name, value)
            out[target] = expr if target not in out else F.coalesce(out[target], expr)
    return out


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed row per message; fields that are absent, null, mistyped or unparsed are NULL.

    ``parsed`` is true when the value is UTF-8 text of one JSON object. No
    domain checks are made here (see :func:`valid_message`).
    """
    return decode_with_document(messages).drop("value", "_doc")


def _feed_columns(topic: str) -> dict[str, Column]:
    f = FEEDS[topic]
    cols = {fld.name: F.col("island" if (topic == "who" and fld.name == "island") else fld.name) for fld in f.fields}
    return cols


def valid_message(topic: str) -> Column:
    """Never-NULL predicate: a decoded message of ``topic`` has every field present and in domain."""
    return validity(FEEDS[topic], _feed_columns(topic))


def message_validity() -> Column:
    """Validity of a decoded message for its own topic; false for other topics."""
    cond = F.lit(False)
    for t in FEED_TOPICS:
        cond = F.when(F.col("topic") == t, valid_message(t)).otherwise(cond)
    return F.col("parsed") & cond


def quarantine_reason() -> Column:
    """First reason a decoded message cannot be ingested: null_value, not_json, missing_field, bad_value.

    Evaluated over the raw message joined with its decoded row (needs
    ``value`` and ``_doc``, the parsed document).
    """
    missing = F.lit(False)
    for t in FEED_TOPICS:
        keys = [fld.json_key for fld in FEEDS[t].fields]
        absent = F.lit(False)
        for k in keys:
            absent = absent | F.coalesce(_json_type(F.col("_doc"), k).isin("VOID"), F.lit(True))
        missing = F.when(F.col("topic") == t, absent).otherwise(missing)
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("parsed"), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .otherwise(F.lit("bad_value"))
    )


def decode_with_document(messages: DataFrame) -> DataFrame:
    """Decoded rows plus the raw ``value`` and parsed ``_doc``, for validation and quarantine."""
    # The parser stops after the first value; text after it can't be valid both in an object and in an array.
    text = value_text("value")
    wrapped = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    doc = F.when(alone, F.try_variant_get(wrapped, "$.v", "variant"))
    is_object = F.coalesce(F.call_function("schema_of_variant", doc).startswith("OBJECT<"), F.lit(False))
    staged = messages.select(
        "topic", "partition", "offset", "value",
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("published_at"),
        is_object.alias("parsed"),
        F.when(is_object, doc).alias("_doc"),
    )
    members = _member_columns(F.col("_doc"), F.col("topic"))
    return staged.select(
        *DECODED_COLUMNS[:6], "value", "_doc",
        *[members[c].cast(_TYPES.get(c, "date")).alias(c) for c in DECODED_COLUMNS[6:]],
    )


def with_patient_island(df: DataFrame) -> DataFrame:
    """Island of patient messages from their region code; WHO messages keep their own island."""
    return df.withColumn(
        "island", F.when(F.col("topic") == "who", F.col("island")).otherwise(island_of_region("cep"))
    )


def encode_messages(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keyed messages: ``key`` joins the key columns with '|', ``value`` is the row as one JSON object.

    Dates render as ``yyyy-MM-dd``, NULLs as JSON null, numbers as JSON numbers.
    """
    parts = [
        F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[c] == "date" else F.col(c).cast("string")
        for c in key_columns
    ]
    return df.select(
        F.concat_ws("|", *parts).alias("key"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"),
    )


def publish(df: DataFrame, topic: str, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Publish keyed messages (``key``, ``value``) to ``topic``.

    With ``kafka_servers`` the messages go to Kafka (the Spark Kafka
    connector must be on the classpath); otherwise they are appended to a
    Parquet topic folder at ``path``, which consumers read as a table or a
    file stream.
    """
    out = df.select(F.lit(topic).alias("topic"), "key", "value")
    if kafka_servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    if path is None:
        raise ValueError("give kafka_servers or a topic folder path")
    out.write.mode("append").parquet(path)
