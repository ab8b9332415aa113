"""Text rendering of report rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def free_product_line(product_id: Column, brand: Column) -> Column:
    """'Product ID: <id> - Brand: <brand>', with the word None for a NULL value."""
    return F.concat(
        F.lit("Product ID: "), _or_none(product_id), F.lit(" - Brand: "), _or_none(brand)
    ).alias("line")
