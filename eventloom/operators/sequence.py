"""Order-dependent steps per key (previous row, running counts) that hold under skew.

A window partitioned by the key alone would put every row of a hot key (one product with
a tenth of all events, one crawler user) into a single task. These helpers partition the
windows by key and UTC hour instead, and carry values across hours through a small
per-key table with one row per active hour, whose size is bounded by the time span and
not by the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def hour_bucket(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("long")


def with_previous(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str], values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value of the previous row per key.

    Rows are ordered by ``time_col`` then ``tiebreak``; the first row of a key gets NULL.
    ``time_col`` must be non-NULL.
    """
    bucket = "__bucket"
    order = [time_col] + tiebreak
    rows = df.withColumn(bucket, hour_bucket(F.col(time_col)))
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = rows.withColumn("__first", F.row_number().over(in_bucket) == F.lit(1))
    for v in values:
        rows = rows.withColumn(f"__lag_{v}", F.lag(v).over(in_bucket))
    last = (
        rows.groupBy(*keys, bucket)
        .agg(F.max(F.struct(*[F.col(c) for c in order + [v for v in values if v not in order]])).alias("__last"))
    )
    per_key = Window.partitionBy(*keys).orderBy(bucket)
    last = last.withColumn("__prev_last", F.lag("__last").over(per_key)).drop("__last")
    joined = rows.join(last, keys + [bucket], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}", F.when(F.col("__first"), F.col(f"__prev_last.{v}")).otherwise(F.col(f"__lag_{v}"))
        )
    return joined.drop(bucket, "__first", "__prev_last", *[f"__lag_{v}" for v in values])


def with_running_count(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str], flag: str, out: str) -> DataFrame:
    """Add ``out``: how many rows up to and including this one, per key, have ``flag`` set."""
    bucket = "__bucket"
    order = [time_col] + tiebreak
    rows = df.withColumn(bucket, hour_bucket(F.col(time_col)))
    flag_int = F.col(flag).cast("long")
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__in_bucket", F.sum(flag_int).over(in_bucket))
    per_bucket = rows.groupBy(*keys, bucket).agg(F.sum(flag_int).alias("__bucket_total"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__before", F.coalesce(F.sum("__bucket_total").over(before), F.lit(0))).drop(
        "__bucket_total"
    )
    joined = rows.join(per_bucket, keys + [bucket], "left")
    return joined.withColumn(out, F.col("__before") + F.col("__in_bucket")).drop(bucket, "__in_bucket", "__before")
