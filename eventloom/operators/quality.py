"""Data-quality reports: per-column profiles and rows missing from the warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.dates import utc_date
from eventloom.functions.predicates import price_key
from eventloom.operators.merge import rows_not_stored


def column_quality(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULL rows, NaN rows, blank strings and distinct values.

    Each row is unpivoted into one (column, value) entry per column, so a single
    aggregate with one distinct count covers every column; the partial aggregate removes
    repeated values per task before the shuffle. Floating values are normalised first,
    so NaN is one value and -0.0 equals 0.0.
    """
    entries = []
    for field in df.schema.fields:
        c = F.col(field.name)
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        is_string = isinstance(field.dataType, T.StringType)
        value = price_key(c) if is_float else c
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                value.cast("string").alias("value"),
                (F.isnan(c) if is_float else F.lit(False)).alias("is_nan"),
                (F.trim(c) == F.lit("") if is_string else F.lit(False)).alias("is_empty"),
            )
        )
    unpivoted = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    def count_if(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return unpivoted.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("value").isNull()).alias("null_rows"),
        count_if(F.coalesce(F.col("is_nan"), F.lit(False))).alias("nan_rows"),
        count_if(F.coalesce(F.col("is_empty"), F.lit(False))).alias("empty_rows"),
        F.count_distinct("value").alias("distinct_values"),
    )


def reconcile(history: DataFrame, stored: DataFrame, cutoff: datetime) -> DataFrame:
    """Per UTC date: distinct history rows up to ``cutoff`` that ``stored`` lacks, and
    distinct stored rows that no history row explains.

    Both tables hold core rows. Grouping their union by all columns finds each distinct
    row and where it occurs in one shuffle; NULLs, NaNs and both zeros count as equal.
    """
    columns = stored.columns
    rows = (
        history.withColumns({"in_history": F.lit(True), "in_stored": F.lit(False)})
        .unionByName(stored.withColumns({"in_history": F.lit(False), "in_stored": F.lit(True)}))
        .groupBy(*columns)
        .agg(F.max("in_history").alias("in_history"), F.max("in_stored").alias("in_stored"))
    )
    due = F.col("in_history") & F.coalesce(F.col("event_time") <= F.lit(cutoff), F.lit(False))
    return (
        rows.groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count_if(due).alias("history_rows"),
            F.count_if(due & ~F.col("in_stored")).alias("missing_rows"),
            F.count_if(F.col("in_stored")).alias("stored_rows"),
            F.count_if(F.col("in_stored") & ~F.col("in_history")).alias("unexplained_rows"),
        )
        .where("history_rows > 0 OR stored_rows > 0")
    )


def late_arrivals(feed_rows: DataFrame, stored: DataFrame, window_day: date) -> DataFrame:
    """Per UTC event date: distinct feed rows, those the stored table lacks, and whether
    the date is the one a daily run reads.

    ``feed_rows`` must be distinct core rows with non-NULL times.
    """
    missing = rows_not_stored(feed_rows, stored).groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("missing_rows")
    )
    feed = feed_rows.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    return (
        feed.join(missing, "event_date", "left")
        .select(
            "event_date",
            "feed_rows",
            F.coalesce(F.col("missing_rows"), F.lit(0)).cast("long").alias("missing_rows"),
            (F.col("event_date") == F.lit(window_day)).alias("in_window"),
        )
    )
