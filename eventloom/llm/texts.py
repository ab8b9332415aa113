"""Running Python over the texts of a DataFrame, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows of a batch that are Python objects at a time.
ROWS_AT_ONCE = 64
# Rows leave a task in Arrow batches of about this many bytes, however long single texts are.
OUTPUT_BYTES = 8 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns as ``doc_id`` (long) and ``text``; a null text reads as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def as_batches(rows: Iterable[tuple], schema: pa.Schema, weight: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of the rows, cut when their weights (bytes) reach OUTPUT_BYTES."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + weight(row)
        if size >= OUTPUT_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows one by one; a batch can hold thousands of long texts, so only a few are copied out at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns), strict=True)


def map_rows(
    df: DataFrame,
    rows: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    weight: Callable[[tuple], int] = lambda row: 0,
) -> DataFrame:
    """``df`` through ``rows``, a generator over the row tuples of one partition.

    The generator sees the rows one by one and its state lives as long as the partition,
    so caches and models are built once per task.
    """
    out = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_batches(rows(_rows_of(batches)), arrow, weight)

    return df.mapInArrow(run, out)
