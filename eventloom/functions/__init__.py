"""Column expressions shared by the transforms. All of them stay inside Spark's codegen."""

from eventloom.functions.categories import category_levels
from eventloom.functions.dates import hour_of_day, hour_start, name_date, utc_date, week_start
from eventloom.functions.predicates import (
    blank_to_null,
    has_missing_value,
    is_valid_price,
    is_zero_price,
    price_key,
    reads_as_nan,
)
from eventloom.functions.report import free_product_line

__all__ = [
    "blank_to_null",
    "category_levels",
    "free_product_line",
    "has_missing_value",
    "hour_of_day",
    "hour_start",
    "is_valid_price",
    "is_zero_price",
    "name_date",
    "price_key",
    "reads_as_nan",
    "utc_date",
    "week_start",
]
