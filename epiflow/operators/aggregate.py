"""Handler 4 (grouping) and other grouped summaries.

Everything here is a ``groupBy`` over mergeable aggregates, so Spark combines
partially before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_columns(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregation; ``measures`` maps an output name to an aggregate column. Empty ``by`` gives one row."""
    aggs = [expr.alias(name) for name, expr in measures.items()]
    if not by:
        return df.agg(*aggs)
    return df.groupBy(*by).agg(*aggs)


def geo_rollup(df: DataFrame, measures: Mapping[str, Column], levels: Sequence[str] = ("island", "cep")) -> DataFrame:
    """Totals per region, per island and overall in one result.

    ``level`` is Spark's grouping id: 0 for (island, cep), 1 for island, 3 overall.
    """
    aggs = [expr.alias(name) for name, expr in measures.items()]
    return df.rollup(*levels).agg(F.grouping_id().cast("int").alias("level"), *aggs)


def frequency(df: DataFrame, column: str | None = None, count_name: str = "records") -> DataFrame:
    """Row count overall, or per value of ``column`` with each value's share of all rows."""
    if column is None:
        return df.agg(F.count(F.lit(1)).alias(count_name))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.withColumn("share", F.col(count_name) / total)


def first_rows(df: DataFrame, order_by: Sequence[Column], n: int = 10, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1.

    The limit is the feature: a top-n report. Spark plans it as a per-task
    top-n followed by one small merge, never a global sort of the input.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
