"""Handler 2: select rows by date range, place and any predicate, then project."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def condition(
    *,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    islands: Sequence[int] | None = None,
    ceps: Sequence[int] | None = None,
    where: str | Column | None = None,
    day: str = "report_date",
    island: str | Column = "island",
) -> Column:
    """All given conditions ANDed, as one column; true with no arguments. Date bounds are inclusive."""
    place = F.col(island) if isinstance(island, str) else island
    given = []
    if start is not None:
        given.append(F.col(day) >= _date(start))
    if end is not None:
        given.append(F.col(day) <= _date(end))
    if islands is not None:
        given.append(place.isin(list(islands)))
    if ceps is not None:
        given.append(F.col("cep").isin(list(ceps)))
    if where is not None:
        given.append(F.expr(where) if isinstance(where, str) else where)
    return reduce(and_, given, F.lit(True))


def filter_records(df: DataFrame, *, columns: Sequence[str] | None = None, **conditions) -> DataFrame:
    """Rows matching every condition given as for :func:`condition`; a NULL condition drops the row, as in SQL.

    The predicates are plain column expressions, so over a Parquet table they
    reach the scan as pushed filters and prune ``report_date`` partitions.
    With no arguments the input is returned.
    """
    out = df.where(condition(**conditions))
    return out.select(*columns) if columns is not None else out
