"""Row predicates and value normalisation used by the error, free-product and ML steps."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that reads as a NaN number: 'nan' in any letter case, outer white space ignored.
NAN_TEXT = r"^\s*(?i:nan)\s*$"


def has_missing_value(schema: T.StructType) -> Column:
    """True when any column is NULL or any float or double column is NaN.

    Works on any schema, so extra source columns take part as well.
    """
    terms = []
    for field in schema.fields:
        term = F.col(field.name).isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            term = term | F.isnan(F.col(field.name))
        terms.append(term)
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def is_zero_price(price: Column) -> Column:
    """Price exactly zero; -0.0 matches, NULL, NaN and negatives do not."""
    return F.coalesce(price == F.lit(0.0), F.lit(False))


def is_valid_price(price: Column) -> Column:
    """Price neither NULL nor NaN."""
    return price.isNotNull() & ~F.isnan(price)


def reads_as_nan(text: Column) -> Column:
    """True when the text reads as a NaN number; NULL text gives False."""
    return F.coalesce(text.rlike(NAN_TEXT), F.lit(False))


def price_key(price: Column) -> Column:
    """A price for grouping: every NaN is one value and -0.0 equals 0.0."""
    return F.when(F.isnan(price), F.lit(float("nan"))).otherwise(price + F.lit(0.0))


def blank_to_null(df):
    """Turn empty strings into NULL in every string column; nothing else changes."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.nullif(c, F.lit("")).alias(field.name)
        cols.append(c)
    return df.select(*cols)
