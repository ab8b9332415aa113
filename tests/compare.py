"""Comparing query results as bags of rows, across Spark and DuckDB."""

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "eventloom" / "plans" / "sql"
TABLES = ["store_events", "store_events_live", "core_store", "staged_lines", "cache_objects", "market_events", "market_core"]


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normal(value.item())
    return value


def bag(rows):
    return Counter(tuple(normal(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_same_bag(actual, expected, context=""):
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
