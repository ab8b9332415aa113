"""Age-based retention by the date in an object's name or of an event."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import name_date, utc_date


def is_expired(day: Column, run_date: date, days_old: int) -> Column:
    """True when ``run_date`` minus ``day`` is at least ``days_old`` days.

    Undated rows (NULL day) never expire; nor do future dates when ``days_old >= 0``.
    """
    return F.coalesce(F.datediff(F.lit(run_date), day) >= F.lit(days_old), F.lit(False))


def with_name_date(objects: DataFrame, name_col: str = "object_name") -> DataFrame:
    """Add ``object_date``: the first date written in the object's name, or NULL."""
    return objects.withColumn("object_date", name_date(F.col(name_col)))


def expire_by_name_date(objects: DataFrame, run_date: date, days_old: int, name_col: str = "object_name") -> DataFrame:
    """Each object with its name date and whether it has expired at ``run_date``.

    ``days_old`` is required: there is no silent default age.
    """
    return objects.transform(with_name_date, name_col).select(
        name_col, "object_date", is_expired(F.col("object_date"), run_date, days_old).alias("expired")
    )


def with_prefix(objects: DataFrame, prefixes: list[str], name_col: str = "object_name") -> DataFrame:
    """Objects whose name starts with one of ``prefixes``, compared case-sensitively."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col(name_col).startswith(p)
    return objects.where(cond)


def date_retention(table: DataFrame, run_date: date, days_old: int, time_col: str = "event_time") -> DataFrame:
    """Rows per UTC date of ``time_col`` and whether that date has expired.

    NULL times form one undated group that never expires. The per-date counts add up to
    the table; the aggregate is partial before its shuffle, so it costs one small shuffle.
    """
    return (
        table.groupBy(utc_date(F.col(time_col)).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("expired", is_expired(F.col("event_date"), run_date, days_old))
    )
