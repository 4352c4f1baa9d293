"""Handler 1 (cleaning) and its companions: conform, validity, reasons, rejects.

All of these are narrow, per-row column expressions: they never shuffle and
they run inside whole-stage code generation, so cleaning a feed costs one
scan. Only :func:`valid_lines` shuffles, to keep each landed line once.

The rules:

* :func:`conform` types every landed row, unreadable values become NULL;
* a value is *missing* when it is NULL after parsing and *out of range* when
  it parses but breaks its feed's domain rule;
* :func:`clean` keeps rows with no reason, :func:`rejects` returns the others
  with every reason in table column order; together they partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.geography import island_of_region
from epiflow.functions.parsing import parse_day_first_date, parse_integer
from epiflow.schemas import Feed, feed


def parsed_columns(which: Feed | str, source: dict[str, Column] | None = None) -> dict[str, Column]:
    """Typed expression of every value field, parsed from its landed text column."""
    f = feed(which)
    out = {}
    for fld in f.fields:
        raw = source[fld.name] if source else F.col(fld.name)
        if fld.kind == "date":
            out[fld.name] = parse_day_first_date(raw)
        else:
            out[fld.name] = parse_integer(raw, fld.kind)
    return out


def reason_entries(which: Feed | str, typed: dict[str, Column]) -> list[Column]:
    """One expression per value field giving '<field>:missing', '<field>:range' or NULL."""
    f = feed(which)
    entries = []
    for fld in f.fields:
        v = typed[fld.name]
        out_of_range = F.lit(False)
        rule = f.rules.get(fld.name)
        if rule is not None:
            out_of_range = out_of_range | ~F.coalesce(rule(typed), F.lit(False))
        cross = f.cross_rules.get(fld.name)
        if cross is not None:
            other, cross_rule = cross
            out_of_range = out_of_range | (typed[other].isNotNull() & ~F.coalesce(cross_rule(typed), F.lit(False)))
        entries.append(
            F.when(v.isNull(), F.lit(f"{fld.name}:missing")).when(out_of_range, F.lit(f"{fld.name}:range"))
        )
    return entries


def validity(which: Feed | str, typed: dict[str, Column]) -> Column:
    """Never-NULL predicate: every field present and within its domain."""
    f = feed(which)
    cond = F.lit(True)
    for fld in f.fields:
        cond = cond & typed[fld.name].isNotNull()
    for rule in f.rules.values():
        cond = cond & F.coalesce(rule(typed), F.lit(False))
    for _, cross_rule in f.cross_rules.values():
        cond = cond & F.coalesce(cross_rule(typed), F.lit(False))
    return cond


def _identity(f: Feed) -> list[str]:
    return ["delivery_id", "line_no", *f.extra_ids]


def conform(landed: DataFrame, which: Feed | str) -> DataFrame:
    """Type every landed row into canonical columns; unreadable values become NULL, no row is removed."""
    f = feed(which)
    typed = parsed_columns(f)
    return landed.select(*_identity(f), *[typed[n].alias(n) for n in f.value_names])


def with_validity(landed: DataFrame, which: Feed | str, flag: str = "is_valid") -> DataFrame:
    """Typed columns plus a boolean validity flag, keeping every landed row."""
    f = feed(which)
    typed = parsed_columns(f)
    return landed.select(
        *_identity(f),
        *[typed[n].alias(n) for n in f.value_names],
        validity(f, typed).alias(flag),
    )


TYPED_PREFIX = "_typed_"


def parsed_once(
    landed: DataFrame, which: Feed | str, keep_text: bool = False, identity: Sequence[str] | None = None
) -> DataFrame:
    """Identity columns (the feed's, or those given) and every value parsed exactly once, as ``_typed_<field>`` columns.

    Catalyst pushes a filter below the projection that computes its inputs
    and substitutes the expressions, so a filter on parsed values would parse
    each value again for every rule that reads it, and once more for the
    output. Parsing inside a generator over a one-row array prevents that:
    a filter on the generator's output cannot move below it. With
    ``keep_text`` the landed text columns are kept beside the typed ones.
    """
    f = feed(which)
    typed = parsed_columns(f)
    row = F.struct(*[typed[n].alias(f"{TYPED_PREFIX}{n}") for n in f.value_names])
    text = list(f.value_names) if keep_text else []
    return landed.select(*(identity or _identity(f)), *text, F.inline(F.array(row)))


def _typed_refs(f: Feed) -> dict[str, Column]:
    return {n: F.col(f"{TYPED_PREFIX}{n}") for n in f.value_names}


def clean(landed: DataFrame, which: Feed | str) -> DataFrame:
    """Handler 1: typed rows that are complete and within domain, repeats kept as they come."""
    f = feed(which)
    typed = _typed_refs(f)
    kept = parsed_once(landed, f).where(validity(f, typed))
    return kept.select(*_identity(f), *[typed[n].alias(n) for n in f.value_names])


def rejects(landed: DataFrame, which: Feed | str) -> DataFrame:
    """Rows that :func:`clean` removes, with raw text and every reason in column order."""
    f = feed(which)
    typed = _typed_refs(f)
    reasons = F.array_compact(F.array(*reason_entries(f, typed)))
    removed = parsed_once(landed, f, keep_text=True).where(~validity(f, typed))
    return removed.select(*_identity(f), *f.value_names, reasons.alias("reasons"))


def valid_lines(
    landed: DataFrame, which: Feed | str, columns: list[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Typed valid rows with each landed line (delivery_id, line_no) once.

    Every row is parsed and checked once, where it is read; copies of a line
    are identical, so the valid rows are then reduced to one per line by a hash
    aggregation over fixed-width values, hash-partitioned on the line identity
    so no place or day can skew it. Only the columns that are read later are
    shuffled. Patient feeds gain ``island``.

    Rows that don't meet ``where``, a condition on the typed values, go before
    the shuffle.
    """
    f = feed(which)
    typed = clean(landed, f)
    if where is not None:
        typed = typed.where(where)
    out = typed.dropDuplicates(["delivery_id", "line_no"])
    if f.place_column == "cep":
        out = out.withColumn("island", island_of_region("cep"))
    if columns is not None:
        keep = ["delivery_id", "line_no", *[c for c in columns if c not in ("delivery_id", "line_no")]]
        out = out.select(*keep)
    return out


def drop_redeliveries(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Keep one row per non-null identity; rows with a NULL in the identity are all kept.

    ``dropDuplicates`` would treat NULL identities as equal, so those rows go
    around it.
    """
    has_id = F.lit(True)
    for c in id_cols:
        has_id = has_id & F.col(c).isNotNull()
    identified = df.where(has_id).dropDuplicates(id_cols)
    return identified.unionByName(df.where(~has_id))


def reason_counts(rejected: DataFrame, feed_name: str) -> DataFrame:
    """Rejected distinct lines and deliveries per reason for one feed.

    Repeats of a line carry the same reasons, so deduplicating the exploded
    (line, reason) pairs counts each line once per reason.
    """
    pairs = (
        rejected.select("delivery_id", "line_no", F.explode("reasons").alias("reason"))
        .dropDuplicates(["delivery_id", "line_no", "reason"])
    )
    return pairs.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("delivery_id").alias("deliveries"),
    ).select(F.lit(feed_name).alias("feed"), "reason", "lines", "deliveries")
