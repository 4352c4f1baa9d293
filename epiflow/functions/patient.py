"""Derived patient attributes for the hospital feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMPTOM_COLUMNS = ("symptom1", "symptom2", "symptom3", "symptom4")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sex_label(sex: Column | str = "sex") -> Column:
    """'female' for 1, 'male' for 0, NULL otherwise."""
    s = _col(sex)
    return F.when(s == 1, F.lit("female")).when(s == 0, F.lit("male"))


def symptom_list(columns: tuple[str, ...] = SYMPTOM_COLUMNS) -> Column:
    """Names of the symptom flags that are 1, in column order."""
    return F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in columns]))


def symptom_count(columns: tuple[str, ...] = SYMPTOM_COLUMNS) -> Column:
    """Number of symptom flags that are 1."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c)
    return total.cast("int")


def age_band(age: Column | str = "age") -> Column:
    """Ten-year band: 10 * floor(age / 10), with ages 90-100 in band 90."""
    a = _col(age)
    return F.least(F.floor(a / 10) * 10, F.lit(90)).cast("int")
