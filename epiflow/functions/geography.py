"""Geographic codes.

Places are islands coded 11-30, each split into regions 1-5. A region code
(``cep``) is ``island * 1000 + region``, so the valid codes are 11001-11005
through 30001-30005; the set is not contiguous, and 11006 is not a region.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Island codes and region numbers of the surveillance geography.
FIRST_ISLAND, LAST_ISLAND = 11, 30
FIRST_REGION, LAST_REGION = 1, 5
REGION_FACTOR = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_island(code: Column | str) -> Column:
    """True for an island code 11-30."""
    return _col(code).between(FIRST_ISLAND, LAST_ISLAND)


def is_region_code(cep: Column | str) -> Column:
    """True when ``cep`` is ``island * 1000 + region`` with island 11-30 and region 1-5."""
    c = _col(cep)
    return is_island(F.floor(c / REGION_FACTOR)) & (c % REGION_FACTOR).between(FIRST_REGION, LAST_REGION)


def island_of_region(cep: Column | str) -> Column:
    """Island of a region code (integer division by 1000)."""
    return (F.floor(_col(cep) / REGION_FACTOR)).cast("int")


def island_of(code: Column | str) -> Column:
    """Island of either an island code or a region code; NULL outside the geography."""
    c = _col(code)
    return (
        F.when(is_island(c), c.cast("int"))
        .when(is_region_code(c), island_of_region(c))
    )


def region_code(island: Column | str, region_no: Column | str) -> Column:
    """Compose a region code from an island and a region number."""
    return (_col(island) * REGION_FACTOR + _col(region_no)).cast("int")
