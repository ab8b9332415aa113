"""Headered CSV: a lossless writer and reader, inferred reads, and staged-line parsing."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# Options under which every value survives a CSV write and read. A NULL is written as an
# empty unquoted field and an empty string as "" (Spark's defaults); quotes are escaped by
# doubling; white space is kept; timestamps keep six fractional digits and their offset.
_COMMON_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
# Records may span lines.
_READ_CSV_OPTIONS = {**_COMMON_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a headered CSV dataset that ``read_csv`` reads back unchanged."""
    df.write.mode(mode).options(**_COMMON_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read a dataset written by ``write_csv`` with a declared schema, no inference.

    ``multiLine`` lets a quoted value hold line breaks; such files are read whole by one
    task each, so write them as many moderate files rather than one large one.
    """
    # The parser marks an empty unquoted field with this text, which Spark then reads as
    # NULL; a quoted "" stays an empty string. A marker new in each read equals no value.
    null_marker = f"null-{uuid.uuid4().hex}"
    return spark.read.schema(schema).options(**_READ_CSV_OPTIONS, nullValue=null_marker).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV with Spark's default options and types inferred from the values.

    This costs an extra pass over the data and alters values (empty strings become NULL,
    spaces are trimmed, leading zeros go); prefer ``read_csv`` with a schema.
    """
    return spark.read.csv(path, header=True, inferSchema=True)


# One field of a staged extract line: a quoted field, which may hold commas and in which
# \" stands for a quote, or an unquoted field without commas or quotes. The quantifiers
# are possessive, so a malformed line fails in one pass instead of backtracking.
_FIELD = r'(?:"(?:[^"\\]|\\"|\\(?!"))*+"|[^,"]*+)'
_LINE = "^" + ",".join([_FIELD] * len(EVENT_COLUMNS)) + "$"
# The same field as a token that starts the line or follows a comma.
_TOKEN = r"(?<=^|,)" + _FIELD

# Patterns a field must match to convert: an ISO-8601 instant with a 'Z' suffix and up to
# six fractional digits, a 64-bit integer, and a decimal number or NaN.
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

_TYPED = {
    "event_time": (_ISO_UTC, "timestamp"),
    "product_id": (_INTEGER, "long"),
    "category_id": (_INTEGER, "long"),
    "price": (_DECIMAL, "double"),
    "user_id": (_INTEGER, "long"),
}


def _field_text(token: Column) -> Column:
    """The text of one token: quotes removed and \" unescaped; NULL when empty."""
    quoted = token.startswith('"')
    inner = F.regexp_replace(token.substr(F.lit(2), F.length(token) - F.lit(2)), r'\\"', '"')
    text = F.when(quoted, inner).otherwise(token)
    return F.nullif(text, F.lit(""))


def parse_staged_lines(staged_lines: DataFrame) -> DataFrame:
    """Parse headered CSV lines into typed events, each marked as well-formed or not.

    Input columns: ``object_name``, ``line_no``, ``line``; line 0 of each object is its
    header and is skipped. Returns these columns, the nine typed ones and ``well_formed``,
    one row per record, repeats kept. A line with a wrong field count, an unclosed quote or
    a value that does not convert to its type is malformed.
    Each line is checked by one regular expression and cut into tokens by another; the
    rest is string functions, all inside Spark's generated code with no Python.
    """
    rows = staged_lines.where(F.col("line_no") > F.lit(0))
    shaped = rows.select(
        "object_name",
        "line_no",
        "line",
        F.col("line").rlike(_LINE).alias("__shaped"),
        F.regexp_extract_all(F.col("line"), F.lit(_TOKEN), 0).alias("__tokens"),
    )
    texts = shaped.select(
        "object_name",
        "line_no",
        "line",
        "__shaped",
        *[
            _field_text(F.get(F.col("__tokens"), i)).alias(name)
            for i, name in enumerate(EVENT_COLUMNS)
        ],
    )
    values = []
    good = F.col("__shaped")
    for name in EVENT_COLUMNS:
        text = F.col(name)
        if name in _TYPED:
            pattern, type_name = _TYPED[name]
            value = F.when(text.rlike(pattern), text.try_cast(type_name))
            # A value that does not match its pattern, or matches and still fails to
            # convert (an integer out of range), makes the line malformed.
            good = good & (text.isNull() | value.isNotNull())
        else:
            value = text
        values.append(value.alias(name))
    parsed = F.struct(*values, F.coalesce(good, F.lit(False)).alias("well_formed"))
    # Unpacking the parsed struct through ``inline`` keeps the whole parse in one
    # projection: the filters below stay above it instead of being pushed down with the
    # parse expressions copied into them, so each line is parsed once.
    return texts.select("object_name", "line_no", "line", F.inline(F.array(parsed)))


def write_lines_as_files(lines: DataFrame, path: str) -> None:
    """Write staged text lines back as one text file per object, lines in order.

    Input columns: ``object_name``, ``line_no``, ``line``. Each object becomes a folder
    ``object_name=<name>`` holding its lines sorted by ``line_no``, header first.
    """
    (
        lines.repartition("object_name")
        .sortWithinPartitions("object_name", "line_no")
        .select("object_name", "line")
        .write.mode("overwrite")
        .partitionBy("object_name")
        .text(path)
    )


def read_lines_inferred(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Staged CSV lines written back as files and read with inferred types.

    The first line of every file is its header. The result keeps ``object_name``.
    """
    write_lines_as_files(lines, path)
    return read_csv_inferred(spark, path)
