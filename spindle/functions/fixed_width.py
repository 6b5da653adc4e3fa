"""Fields of fixed-width weather observation records (1-based character positions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record layout: (first position, width), 1-based.
STATION = (5, 6)
WBAN = (11, 5)
DATE = (16, 8)
YEAR = (16, 4)
MONTH = (20, 2)
TIME = (24, 4)
TEMPERATURE = (88, 5)
QUALITY = (93, 1)
MIN_LENGTH = 93

MISSING_TEMPERATURE = 9999
# Quality codes whose temperature may be used; 2, 3, 6 and 7 mark suspect or wrong values.
USABLE_QUALITY = ("0", "1", "4", "5", "9")


def field(line: Column, layout: tuple[int, int]) -> Column:
    return F.substring(line, layout[0], layout[1])


def station(line: Column) -> Column:
    return field(line, STATION)


def year(line: Column) -> Column:
    return field(line, YEAR)


def temperature(line: Column) -> Column:
    """Signed temperature in tenths of a degree; '+0311' is 311. A field that is not a number
    gives null, which is never a valid reading."""
    return field(line, TEMPERATURE).try_cast("int")


def quality(line: Column) -> Column:
    return field(line, QUALITY)


def long_enough(line: Column) -> Column:
    return F.length(line) >= MIN_LENGTH


def require_long_enough(line: Column) -> Column:
    """True for a complete record; a short record raises an error that fails the job."""
    return F.when(long_enough(line), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"weather record shorter than {MIN_LENGTH} characters: "), line))
    )


def usable_quality(q: Column) -> Column:
    return q.isin(*USABLE_QUALITY)


def valid_reading(temp: Column, q: Column) -> Column:
    """A temperature that is present and whose quality code is usable; -9999 is kept."""
    return (temp != MISSING_TEMPERATURE) & usable_quality(q)
