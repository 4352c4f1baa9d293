"""Native column expressions shared by every job."""

from epiflow.functions.calendar import day_timestamp, days_between, week_start, weeks_back
from epiflow.functions.geography import (
    is_island,
    is_region_code,
    island_of,
    island_of_region,
    region_code,
)
from epiflow.functions.parsing import (
    format_day_first,
    parse_day_first_date,
    parse_integer,
    parse_long,
    trim_blanks,
)
from epiflow.functions.patient import age_band, sex_label, symptom_count, symptom_list

__all__ = [
    "age_band",
    "day_timestamp",
    "days_between",
    "format_day_first",
    "is_island",
    "is_region_code",
    "island_of",
    "island_of_region",
    "parse_day_first_date",
    "parse_integer",
    "parse_long",
    "region_code",
    "sex_label",
    "symptom_count",
    "symptom_list",
    "trim_blanks",
    "week_start",
    "weeks_back",
]
