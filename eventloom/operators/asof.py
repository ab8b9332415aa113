"""What was known about a key at a moment: the latest value at or before it.

One product can hold a tenth of all events, so the windows here are split by key and UTC
hour. A small table with one row per key and active hour carries values from hour to hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.predicates import has_missing_value
from eventloom.operators.sequence import hour_bucket


def known_at_instants(events: DataFrame, keys: list[str], time_col: str, values: list[str]) -> DataFrame:
    """One row per key and instant with the smallest known value of each of ``values``.

    NULL and NaN are not known. Rows without a key or a time tell nothing.
    """
    kinds = {f.name: f.dataType for f in events.schema.fields}
    known = lambda v: F.nanvl(v, F.lit(None)) if isinstance(kinds[v], (T.DoubleType, T.FloatType)) else F.col(v)
    dated = events.dropna(subset=[*keys, time_col])
    return dated.groupBy(*keys, time_col).agg(*[F.min(known(v)).alias(v) for v in values])


def carried_forward(instants: DataFrame, keys: list[str], time_col: str, values: list[str]) -> DataFrame:
    """``instants`` (one row per key and instant) with unknown values filled by the latest known ones."""
    rows = instants.withColumn("__hour", hour_bucket(F.col(time_col)))
    in_hour = Window.partitionBy(*keys, "__hour").orderBy(time_col)
    last = rows.groupBy(*keys, "__hour").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(time_col))).alias(f"__last_{v}") for v in values]
    )
    before = Window.partitionBy(*keys).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, "__hour", *[F.last(f"__last_{v}", ignorenulls=True).over(before).alias(f"__before_{v}") for v in values])
    filled = {v: F.coalesce(F.last(v, ignorenulls=True).over(in_hour), F.col(f"__before_{v}")) for v in values}
    return rows.join(carried, [*keys, "__hour"]).select(*keys, time_col, *[c.alias(v) for v, c in filled.items()])


def as_of(asked: DataFrame, events: DataFrame, keys: list[str], time_col: str, values: list[str]) -> DataFrame:
    """Each row of ``asked`` with ``known_<v>``: the latest value of ``events`` at or before its time."""
    instants = asked.dropna(subset=[*keys, time_col]).select(*keys, time_col).distinct()
    told = known_at_instants(events.join(instants.select(*keys).distinct(), keys, "left_semi"), keys, time_col, values)
    both = told.unionByName(instants, allowMissingColumns=True)
    both = both.groupBy(*keys, time_col).agg(*[F.min(v).alias(v) for v in values])
    known = carried_forward(both, keys, time_col, values)
    return asked.join(known.withColumnsRenamed({v: f"known_{v}" for v in values}), [*keys, time_col], "left")


REPAIRED = ["price", "brand", "category_id", "category_code"]


def repair_errors(errors: DataFrame, events: DataFrame) -> DataFrame:
    """Error rows with missing values filled by what the product's events said by then.

    Present values never change, and a value nobody knew stays missing as it was. ``complete``
    tells whether nothing is missing any more.
    """
    found = as_of(errors, events, ["product_id"], "event_time", REPAIRED)
    price = F.when(F.col("price").isNull() | F.isnan("price"), F.coalesce("known_price", "price")).otherwise(F.col("price"))
    repaired = {c: F.coalesce(c, f"known_{c}") for c in REPAIRED[1:]} | {"price": price}
    fixed = found.select(*[repaired.get(c, F.col(c)).alias(c) for c in errors.columns])
    return fixed.withColumn("complete", ~has_missing_value(errors.schema))
