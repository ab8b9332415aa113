"""The derived tables of a run: core, revenue, free products, errors and the ML table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.functions.predicates import has_missing_value, is_zero_price, reads_as_nan
from eventloom.functions.report import free_product_line
from eventloom.schemas import CORE_COLUMNS, FREE_PRODUCT_COLUMNS, REVENUE_COLUMNS


def category_split(df: DataFrame, code_col: str = "category_code") -> DataFrame:
    """Add the three category levels of ``code_col`` to every row."""
    return df.select("*", *category_levels(F.col(code_col)))


def core_events(extract: DataFrame) -> DataFrame:
    """The eleven core columns: the category path split into three levels.

    Every row is kept and rows that become equal through the split stay separate.
    """
    return extract.transform(category_split).select(*CORE_COLUMNS)


def revenue_facts(core: DataFrame) -> DataFrame:
    """Six columns of the core rows, for every event type.

    There is no purchase filter and no sum, so summing ``price`` here does not give sales.
    """
    return core.select(*REVENUE_COLUMNS)


def zero_price(df: DataFrame, price_col: str = "price") -> DataFrame:
    """Rows whose price is exactly zero (-0.0 too); NULL, NaN and negatives are not."""
    return df.where(is_zero_price(F.col(price_col)))


def free_products(extract: DataFrame, unique: bool = False) -> DataFrame:
    """Free products: one row per distinct zero-price event, projected to id, brand, price.

    With ``unique=True`` the projected rows are made distinct too, so each product is
    listed once per brand spelling.
    """
    rows = extract.transform(zero_price).distinct().select(*FREE_PRODUCT_COLUMNS)
    return rows.distinct() if unique else rows


def free_product_report(free: DataFrame) -> DataFrame:
    """One text line per free-product row: 'Product ID: <id> - Brand: <brand>'."""
    return free.select(free_product_line(F.col("product_id"), F.col("brand")))


def error_rows(df: DataFrame) -> DataFrame:
    """Rows holding a NULL in any column or a NaN in any float column, unchanged."""
    return df.where(has_missing_value(df.schema))


def nan_key_filter(core: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """Drop rows whose ``main_category`` reads as a NaN number; NULL keys stay.

    ``product_id`` is an integer and can never be NaN. With ``drop_nulls=True`` rows with
    a NULL ``main_category`` or ``product_id`` go as well.
    """
    keep = ~reads_as_nan(F.col("main_category"))
    if drop_nulls:
        keep = keep & F.col("main_category").isNotNull() & F.col("product_id").isNotNull()
    return core.where(keep)


def ml_dataset(core: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """Distinct core rows without NaN category keys: the table ML jobs train on."""
    return core.distinct().transform(nan_key_filter, drop_nulls)

