"""Reading the named tables of a folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from eventloom.schemas import CORE_SCHEMA, EVENT_SCHEMA, OBJECT_LISTING_SCHEMA, STAGED_LINE_SCHEMA

# Declared schemas of the input tables, by table name.
TABLE_SCHEMAS = {
    "store_events": EVENT_SCHEMA,
    "store_events_live": EVENT_SCHEMA,
    "core_store": CORE_SCHEMA,
    "market_events": EVENT_SCHEMA,
    "market_core": CORE_SCHEMA,
    "staged_lines": STAGED_LINE_SCHEMA,
    "cache_objects": OBJECT_LISTING_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir`` stored as ``<name>.parquet``, with its declared schema.

    Declaring the schema skips inference; Parquet scans then prune columns and push
    filters into row-group statistics.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def is_missing_path(error: AnalysisException) -> bool:
    """True only when the error says that a path does not exist."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    name = condition() if callable(condition) else None
    if name:
        return name == "PATH_NOT_FOUND"
    return "Path does not exist" in str(error)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a location exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def completed_at(spark: SparkSession, path: str) -> int | None:
    """When the dataset at ``path`` was last written in full, by Spark's success marker."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def read_optional(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when the location does not exist.

    Only a missing location counts as absent: any other read error is raised.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise
