"""Set operations for loading batches into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import utc_date

# Partition column of date-partitioned tables: the UTC date of event_time.
DATE_PARTITION = "event_date"


class SchemaMismatch(ValueError):
    """A batch and its destination do not hold the same columns."""


def align_columns(batch: DataFrame, columns: list[str]) -> DataFrame:
    """``batch`` with its columns in the given order; fails on any column drift."""
    if sorted(batch.columns) != sorted(columns):
        raise SchemaMismatch(f"batch columns {batch.columns} differ from stored columns {columns}")
    return batch.select(*columns)


def union_distinct(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Each distinct row of both tables once, columns matched by name."""
    return stored.unionByName(align_columns(batch, stored.columns)).distinct()


def narrow_to_batch_dates(stored: DataFrame, batch: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Stored rows on the UTC dates that the batch holds, NULL times counting as one date.

    Equal rows share their time, so only these stored rows can match a batch row. The
    batch's date list has one row per calendar day it spans, so it is broadcast and the
    stored side is filtered before any shuffle. When ``stored`` is partitioned by
    ``event_date``, the plain equality on that column lets dynamic partition pruning skip
    the other dates' files, and rows without a time come from the NULL partition only.
    """
    dates = batch.select(utc_date(F.col(time_col)).alias("__batch_date")).distinct()
    if DATE_PARTITION in stored.columns:
        stored_date = F.col(DATE_PARTITION)
    else:
        stored_date = utc_date(F.col(time_col))
    dated = stored.join(F.broadcast(dates.where(F.col("__batch_date").isNotNull())), stored_date == F.col("__batch_date"), "left_semi")
    undated = stored.where(stored_date.isNull()).join(
        F.broadcast(dates.where(F.col("__batch_date").isNull())), stored_date.eqNullSafe(F.col("__batch_date")), "left_semi"
    )
    return dated.unionByName(undated)


def rows_not_stored(batch: DataFrame, stored: DataFrame, time_col: str | None = "event_time") -> DataFrame:
    """Distinct batch rows that equal no stored row.

    ``subtract`` is Spark's EXCEPT DISTINCT: a null-safe anti join over all columns that
    also treats NaN as NaN and -0.0 as 0.0. Columns are matched by name and any drift
    fails. With a time column the stored side is first narrowed to the batch's dates.
    """
    columns = [c for c in stored.columns if c != DATE_PARTITION]
    batch = align_columns(batch, columns)
    if time_col is not None and time_col in columns:
        stored = narrow_to_batch_dates(stored, batch, time_col)
    return batch.subtract(stored.select(*columns))
