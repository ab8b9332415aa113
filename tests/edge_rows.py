"""Twelve hand-made events that pin the boundary cases of the daily and historic jobs."""

from datetime import datetime, timezone

from eventloom.schemas import EVENT_SCHEMA


def _t(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# id, event_time, event_type, product_id, category_code, brand, price
EDGE = [
    (1, "2024-01-13 12:00:00", "view", 1, "a.b.c", "x", 9.5),
    (2, "2024-01-13 12:00:00", "view", 1, "a.b.c", "x", 9.5),
    (3, "2024-01-13 12:00:00", "view", 1, "a.b.c.d", "x", 9.5),
    (4, "2024-01-13 13:00:00", "view", 2, "a.b", "x", 0.0),
    (5, "2024-01-13 14:00:00", "purchase", 2, "a.b", "x", 0.0),
    (6, "2024-01-14 00:00:00", "view", 3, None, "x", 1.0),
    (7, "2024-01-14 00:00:01", "view", 4, "a", None, 0.0),
    (8, "2024-01-14 10:00:00", "view", 5, "nan.b.c", "x", 2.0),
    (9, "2024-01-14 11:00:00", "view", None, "a..c", "x", 3.0),
    (10, "2024-01-14 23:59:59", "view", 6, "a.b.c", "x", float("nan")),
    (11, "2024-01-14 23:59:59.500000", "view", 7, "a.b.c", "x", None),
    (12, "2024-01-15 00:00:00", "view", 8, "a.b.c", "x", -1.0),
]


def edge_events(spark):
    rows = [(_t(t), e, p, 10, c, b, price, 7, "s1") for _, t, e, p, c, b, price in EDGE]
    return spark.createDataFrame(rows, EVENT_SCHEMA)
