"""Range-partitioned reads for sources without a native partitioned reader.

The same scheme as Spark's partitioned JDBC read: ``n`` disjoint ranges of a column,
the first one open below and holding the NULLs, the last one open above. Each range is
a filter on the bare column, so it reaches the scan as a pushed filter.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(lower: datetime, upper: datetime, n: int) -> list[datetime]:
    """The ``n - 1`` inner bounds that split [lower, upper] into ``n`` equal ranges."""
    step = (upper - lower) / n
    return [lower + step * i for i in range(1, n)]


def range_conditions(column: str, lower: datetime, upper: datetime, n: int) -> list[Column]:
    """One predicate per range; every value, NULL included, satisfies exactly one."""
    c = F.col(column)
    bounds = range_bounds(lower, upper, n)
    if not bounds:
        return [F.lit(True)]
    conds = [(c < F.lit(bounds[0])) | c.isNull()]
    for lo, hi in zip(bounds, bounds[1:]):
        conds.append((c >= F.lit(lo)) & (c < F.lit(hi)))
    conds.append(c >= F.lit(bounds[-1]))
    return conds


def read_ranges(source: DataFrame, column: str, lower: datetime, upper: datetime, n: int) -> DataFrame:
    """``source`` read as ``n`` disjoint ranges of ``column`` whose union is the whole source."""
    parts = [source.where(cond) for cond in range_conditions(column, lower, upper, n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
