"""Dates in object names and age-based expiry."""

from datetime import date

from eventloom.operators.retention import date_retention, expire_by_name_date, with_prefix
from tests.edge_rows import edge_events

PATHS = [
    ("core_data_2024-01-15.csv/part-0", date(2024, 1, 15), True, False),
    ("core_data_2023-12-17.csv/part-0", date(2023, 12, 17), True, False),
    ("core_data_2023-12-16.csv/part-0", date(2023, 12, 16), True, True),
    ("core_data_2024-01-16.csv/part-0", date(2024, 1, 16), False, False),
    ("a_2023-01-01/b_2024-01-16", date(2023, 1, 1), True, True),
    ("h_core_data.csv/part-0", None, False, False),
    ("core_data_2024-13-45.csv/part-0", None, False, False),
    ("core_data_2024-02-30.csv/part-0", None, False, False),
    ("x_2024-1-05_2024-01-05", date(2024, 1, 5), True, False),
]


def test_name_dates_and_expiry(spark):
    objects = spark.createDataFrame([(p,) for p, *_ in PATHS], "object_name string")
    for days_old, column in ((0, 2), (30, 3)):
        got = {r.object_name: (r.object_date, r.expired) for r in expire_by_name_date(objects, date(2024, 1, 15), days_old).collect()}
        assert got == {row[0]: (row[1], row[column]) for row in PATHS}


def test_prefix_selection_is_case_sensitive(spark):
    objects = spark.createDataFrame([("h_core_data.csv/a",), ("H_core_data.csv/a",), ("h_ml_data.csv/a",), ("h_error_values.csv",)], "object_name string")
    got = sorted(r.object_name for r in with_prefix(objects, ["h_core_data.csv", "h_error_values.csv"]).collect())
    assert got == ["h_core_data.csv/a", "h_error_values.csv"]


def test_date_retention_adds_up(spark):
    events = edge_events(spark)
    rows = date_retention(events, date(2024, 1, 15), 1).collect()
    assert sum(r.rows for r in rows) == 12
    got = {r.event_date: r.expired for r in rows}
    assert got == {date(2024, 1, 13): True, date(2024, 1, 14): True, date(2024, 1, 15): False}
