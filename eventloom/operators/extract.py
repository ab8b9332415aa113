"""Selecting the rows a run extracts from the event source.

Time bounds are literals compared with the bare ``event_time`` column, so they reach
the scan as pushed filters (Parquet row-group statistics, or a JDBC ``WHERE``).
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.predicates import blank_to_null


def day_start(day: date) -> datetime:
    """Midnight UTC that starts a day."""
    return datetime.combine(day, time(0), tzinfo=timezone.utc)


def previous_day_bounds(run_date: date) -> tuple[datetime, datetime]:
    """The half-open range [D-1 00:00, D 00:00) of the day before the run date."""
    return day_start(run_date - timedelta(days=1)), day_start(run_date)


def previous_day(df: DataFrame, run_date: date, time_col: str = "event_time") -> DataFrame:
    """Rows of the day before ``run_date``, by a half-open UTC range.

    Windows of consecutive run dates neither overlap nor leave gaps; NULL times drop out.
    """
    start, end = previous_day_bounds(run_date)
    t = F.col(time_col)
    return df.where((t >= F.lit(start)) & (t < F.lit(end)))


def previous_day_whole_seconds(df: DataFrame, run_date: date, time_col: str = "event_time") -> DataFrame:
    """The day before ``run_date`` with both bounds inclusive at whole seconds.

    This is the older inclusive window: an event at 23:59:59.5 falls in no day.
    """
    start, end = previous_day_bounds(run_date)
    t = F.col(time_col)
    return df.where((t >= F.lit(start)) & (t <= F.lit(end - timedelta(seconds=1))))


def historic_cutoff(run_date: date) -> datetime:
    """The single cutoff instant of a historic run: midnight starting D-1."""
    return day_start(run_date - timedelta(days=1))


def up_to_cutoff(df: DataFrame, run_date: date, time_col: str = "event_time") -> DataFrame:
    """Rows up to and including the historic cutoff; NULL times drop out."""
    return df.where(F.col(time_col) <= F.lit(historic_cutoff(run_date)))


# Partitions by time for each partition that the source is read in.
PARTS_PER_SPLIT = 8


def dealt_by_time(df: DataFrame) -> DataFrame:
    """The rows with a range of time for each partition, as many as the source's size asks for.

    Equal rows have equal times, so finding copies needs no further shuffle, nor does writing by
    date, as a partition holds few dates. More rows make more partitions, not larger ones.
    """
    return df.repartitionByRange(PARTS_PER_SPLIT * max(1, df.rdd.getNumPartitions()), "event_time", "product_id")


# Rows for each partition that rows are dealt into by keys.
ROWS_PER_PART = 1_200_000


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """The rows dealt by ``keys``, with a partition for each ``ROWS_PER_PART`` of ``rows`` rows and one for each core at least.

    More rows make more partitions, not larger ones. Nothing is collected before the shuffle, so reading a large file takes no memory for its rows.
    Grouping by the keys, or by more columns than these, needs no further shuffle.
    """
    return df.repartition(max(-(-rows // ROWS_PER_PART), df.sparkSession.sparkContext.defaultParallelism), *keys)


def daily_extract(feed: DataFrame, run_date: date) -> DataFrame:
    """Distinct rows of the day before ``run_date``, empty strings read as NULL.

    Equal rows (all columns, NULL equal to NULL, NaN to NaN, -0.0 to 0.0) collapse into
    one; Spark runs the distinct as a partial hash aggregate before the shuffle.
    """
    return feed.transform(previous_day, run_date).transform(blank_to_null).distinct()


def historic_extract(source: DataFrame, run_date: date) -> DataFrame:
    """Distinct rows up to the historic cutoff, empty strings read as NULL, dealt by time."""
    return source.transform(up_to_cutoff, run_date).transform(blank_to_null).transform(dealt_by_time).distinct()
