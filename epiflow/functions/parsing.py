"""Parsing of landed text fields into typed values.

Feeds arrive as text (CSV, TSV, JSON, database dumps), so every value is
parsed by one strict rule set, expressed as native column expressions that
stay inside whole-stage code generation:

* leading and trailing ASCII spaces and tabs are ignored (a non-breaking
  space is not, so such a value is unreadable);
* an integer is ASCII digits with an optional leading minus that fits the
  target type; ``1.0``, ``+5``, ``abc`` and ``1.234`` are unreadable;
* a date is ``dd-MM-yyyy`` with two-digit day and month naming a real day.

Anything unreadable becomes NULL; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around a landed value: ASCII space and tab.
EDGE_BLANKS = " \t"

INTEGER_PATTERN = r"^-?[0-9]+\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DAY_FIRST_FORMAT = "dd-MM-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Strip ASCII spaces and tabs from both ends of a text value."""
    return F.trim(_col(c), F.lit(EDGE_BLANKS))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Parse text as a signed decimal integer of ``type_name``; NULL when unreadable.

    ``try_cast`` gives NULL on overflow, the pattern rejects signs other than
    a leading minus, decimal points and non-ASCII digits.
    """
    t = trim_blanks(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_long(c: Column | str) -> Column:
    """Parse text as a 64-bit integer; NULL when unreadable."""
    return parse_integer(c, "bigint")


def parse_day_first_date(c: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` text into a DATE; NULL for any other form or an impossible day."""
    t = trim_blanks(c)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, DAY_FIRST_FORMAT))


def format_day_first(c: Column | str) -> Column:
    """Render a DATE as ``dd-MM-yyyy`` text, the inverse of :func:`parse_day_first_date`."""
    return F.date_format(_col(c), DAY_FIRST_FORMAT)
