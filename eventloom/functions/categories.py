"""Splitting a dot-separated category path into three levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A NULL category path is read as this path, so its three levels become 'unknown'.
UNKNOWN_PATH = "unknown.unknown.unknown"

LEVEL_NAMES = ["main_category", "sub_category", "subsub_category"]


def category_levels(code: Column) -> list[Column]:
    """The first three levels of a category path, as three columns.

    The path is cut at every '.', keeping empty pieces; a level that is missing or empty
    is NULL and levels past the third are dropped. Case, spaces and Unicode are kept.
    ``get`` returns NULL past the end of the array, so this is safe with ANSI mode on.
    """
    parts = F.split(F.coalesce(code, F.lit(UNKNOWN_PATH)), r"\.", -1)
    return [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(LEVEL_NAMES)]
