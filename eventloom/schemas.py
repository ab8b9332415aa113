"""Declared schemas of the event tables, so that no job infers types from data."""

from pyspark.sql import types as T

# Columns of the source event table, in source order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Columns of the core table: the category path becomes three levels.
CORE_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "main_category",
    "sub_category",
    "subsub_category",
    "brand",
    "price",
    "user_id",
    "user_session",
]

REVENUE_COLUMNS = ["event_time", "product_id", "main_category", "sub_category", "brand", "price"]

FREE_PRODUCT_COLUMNS = ["product_id", "brand", "price"]

_TYPES = {
    "event_time": T.TimestampType(),
    "event_type": T.StringType(),
    "product_id": T.LongType(),
    "category_id": T.LongType(),
    "category_code": T.StringType(),
    "main_category": T.StringType(),
    "sub_category": T.StringType(),
    "subsub_category": T.StringType(),
    "brand": T.StringType(),
    "price": T.DoubleType(),
    "user_id": T.LongType(),
    "user_session": T.StringType(),
}


def struct_of(columns: list[str]) -> T.StructType:
    """A nullable ``StructType`` for the given event columns."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


EVENT_SCHEMA = struct_of(EVENT_COLUMNS)
CORE_SCHEMA = struct_of(CORE_COLUMNS)
REVENUE_SCHEMA = struct_of(REVENUE_COLUMNS)
FREE_PRODUCT_SCHEMA = struct_of(FREE_PRODUCT_COLUMNS)

STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

OBJECT_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("etag", T.StringType(), True),
        T.StructField("storage_class", T.StringType(), True),
    ]
)

# The warehouse tables and the schema each one holds.
WAREHOUSE_SCHEMAS = {
    "core_data": CORE_SCHEMA,
    "revenue_data": REVENUE_SCHEMA,
    "free_product_data": FREE_PRODUCT_SCHEMA,
    "error_values": EVENT_SCHEMA,
    "ml_data": CORE_SCHEMA,
}
