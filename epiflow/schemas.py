"""Feed definitions: landed layout, canonical names and types, source spellings, domains.

Three feeds report public-health data:

* ``hospital``: one row per patient seen by a hospital;
* ``secretary``: one row per health-department record (diagnosis, vaccination,
  education, population of the place);
* ``who``: island-level reports of deaths, recoveries and vaccinations.

Every feed is landed as text with the identity of the line it came from
(``delivery_id``, ``line_no``). The definitions below are the single source of
truth for parsing (:mod:`epiflow.operators.quality`), message decoding
(:mod:`epiflow.sources.messages`) and file export (:mod:`epiflow.sources.files`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.geography import is_island, is_region_code

IDENTITY_COLUMNS = ("delivery_id", "line_no")

_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType()}


@dataclass(frozen=True)
class Field:
    """One value column of a feed."""

    name: str
    kind: str  # "int", "bigint" or "date"
    json_key: str
    text_header: str

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


Rule = Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class Feed:
    """A feed: its landed table, value fields in table order and domain rules."""

    name: str
    table: str
    fields: tuple[Field, ...]
    rules: Mapping[str, Rule]
    extra_ids: tuple[str, ...] = ()
    place_column: str = "cep"
    cross_rules: Mapping[str, tuple[str, Rule]] = field(default_factory=dict)

    @property
    def value_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def landed_schema(self) -> T.StructType:
        """Declared schema of the landed table: identity, extra ids, then text values."""
        cols = [
            T.StructField("delivery_id", T.LongType(), True),
            T.StructField("line_no", T.IntegerType(), True),
        ]
        cols += [T.StructField(c, T.LongType(), True) for c in self.extra_ids]
        cols += [T.StructField(f.name, T.StringType(), True) for f in self.fields]
        return T.StructType(cols)

    def typed_schema(self) -> T.StructType:
        """Schema after parsing: identity, extra ids, then typed values."""
        cols = [
            T.StructField("delivery_id", T.LongType(), True),
            T.StructField("line_no", T.IntegerType(), True),
        ]
        cols += [T.StructField(c, T.LongType(), True) for c in self.extra_ids]
        cols += [T.StructField(f.name, f.spark_type, True) for f in self.fields]
        return T.StructType(cols)


def _flag(name: str) -> Rule:
    return lambda c: c[name].isin(0, 1)


HOSPITAL = Feed(
    name="hospital",
    table="hospital_records",
    fields=(
        Field("hospital_id", "int", "ID_Hospital", "ID_Hospital"),
        Field("report_date", "date", "Data", "Data"),
        Field("admitted", "int", "Internado", "Internado"),
        Field("age", "int", "Idade", "Idade"),
        Field("sex", "int", "Sexo", "Sexo"),
        Field("cep", "int", "CEP", "CEP"),
        Field("symptom1", "int", "Sintoma1", "Sintoma1"),
        Field("symptom2", "int", "Sintoma2", "Sintoma2"),
        Field("symptom3", "int", "Sintoma3", "Sintoma3"),
        Field("symptom4", "int", "Sintoma4", "Sintoma4"),
    ),
    rules={
        "hospital_id": lambda c: c["hospital_id"] > 0,
        "admitted": _flag("admitted"),
        "age": lambda c: c["age"].between(0, 100),
        "sex": _flag("sex"),
        "cep": lambda c: is_region_code(c["cep"]),
        "symptom1": _flag("symptom1"),
        "symptom2": _flag("symptom2"),
        "symptom3": _flag("symptom3"),
        "symptom4": _flag("symptom4"),
    },
)

SECRETARY = Feed(
    name="secretary",
    table="secretary_records",
    extra_ids=("record_id",),
    fields=(
        Field("diagnosed", "int", "Diagnostico", "Diagnostico"),
        Field("vaccinated", "int", "Vacinado", "Vacinado"),
        Field("cep", "int", "CEP", "CEP"),
        Field("education", "int", "Escolaridade", "Escolaridade"),
        Field("population", "bigint", "Populacao", "Populacao"),
        Field("report_date", "date", "Data", "Data"),
    ),
    rules={
        "diagnosed": _flag("diagnosed"),
        "vaccinated": _flag("vaccinated"),
        "cep": lambda c: is_region_code(c["cep"]),
        "education": lambda c: c["education"].between(0, 5),
        "population": lambda c: c["population"] > 0,
    },
)

# WHO text layout: tab-separated with accented headers; JSON uses plain keys.
WHO = Feed(
    name="who",
    table="who_reports",
    place_column="island",
    fields=(
        Field("deaths", "int", "N_obitos", "Nº óbitos"),
        Field("population", "bigint", "Populacao", "População"),
        Field("island", "int", "CEP", "CEP"),
        Field("recovered", "int", "N_recuperados", "Nº recuperados"),
        Field("vaccinated_count", "bigint", "N_vacinados", "Nº de vacinados"),
        Field("report_date", "date", "Data", "Data"),
    ),
    rules={
        "deaths": lambda c: c["deaths"] >= 0,
        "population": lambda c: c["population"] > 0,
        "island": lambda c: is_island(c["island"]),
        "recovered": lambda c: c["recovered"] >= 0,
        "vaccinated_count": lambda c: c["vaccinated_count"] >= 0,
    },
    # vaccinated_count may not exceed population; judged only when population is readable.
    cross_rules={
        "vaccinated_count": (
            "population",
            lambda c: c["vaccinated_count"] <= c["population"],
        )
    },
)

FEEDS: dict[str, Feed] = {f.name: f for f in (HOSPITAL, SECRETARY, WHO)}


def feed(name: str | Feed) -> Feed:
    """Look a feed up by name."""
    return name if isinstance(name, Feed) else FEEDS[name]


DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("layout", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("week_start", T.DateType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("cep", T.IntegerType(), True),
        T.StructField("island", T.IntegerType(), True),
        T.StructField("region_no", T.IntegerType(), True),
        T.StructField("region_name", T.StringType(), True),
        T.StructField("island_name", T.StringType(), True),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def lit_null(kind: str) -> Column:
    """A typed NULL literal."""
    return F.lit(None).cast(kind)
