"""Calendar arithmetic on UTC instants.

The helpers work on the microsecond count of a timestamp, so a date or hour means the
same thing whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# The first substring that looks like a date: four digits, '-', two digits, '-', two digits.
DATE_IN_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _floor_div(value: Column, unit: int) -> Column:
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR))


def hour_of_day(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(_floor_div(F.unix_micros(ts), _MICROS_PER_HOUR), F.lit(24)).cast("int")


def week_start(day: Column) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def name_date(name: Column) -> Column:
    """The date written in a name: its first date-like substring read as a calendar date.

    NULL when the name holds no such substring or the first one is no real date
    (such as 2024-13-45); later matches are not tried.
    """
    found = F.regexp_extract(name, DATE_IN_NAME, 1)
    return F.when(found != F.lit(""), F.try_to_date(found, "yyyy-MM-dd"))
