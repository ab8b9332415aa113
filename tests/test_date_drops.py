"""Dropping expired dates from a stored table."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventloom.plans import warehouse as w
from eventloom.schemas import WAREHOUSE_SCHEMAS

RUN = date(2024, 1, 15)


def rows(spark, days):
    schema = WAREHOUSE_SCHEMAS["revenue_data"]
    at = [None if d is None else datetime(2024, 1, d, 12, tzinfo=timezone.utc) for d in days]
    return spark.createDataFrame([tuple(t if f.name == "event_time" else None for f in schema.fields) for t in at], schema)


def files(root):
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in Path(root).rglob("part-*") if "_dropped" not in str(p)}


@pytest.fixture
def stored(spark, tmp_path):
    house = w.Warehouse(spark, str(tmp_path))
    house.replace("revenue_data", rows(spark, [1, 1, 5, 6, 14, None]))
    return house


def days(house):
    return sorted((r.event_time.day if r.event_time else 0) for r in house.read("revenue_data").select("event_time").collect())


def test_expired_dates_are_gone_and_no_file_changes(stored, tmp_path):
    before = files(tmp_path)
    dropped = stored.drop_expired_dates("revenue_data", RUN, 10)
    assert sorted((r.event_date.day, r.rows) for r in dropped.collect()) == [(1, 2), (5, 1)]
    assert days(stored) == [0, 6, 14] and files(tmp_path) == before
    # Again, or for an earlier run, nothing changes.
    assert stored.drop_expired_dates("revenue_data", RUN, 10).count() == 2
    assert stored.drop_expired_dates("revenue_data", date(2024, 1, 12), 10).count() == 2
    assert days(stored) == [0, 6, 14]
    assert stored.drop_expired_dates("revenue_data", date(2024, 1, 16), 10).count() == 3
    assert days(stored) == [0, 14]


def test_dropped_partitions_are_not_scanned(stored):
    stored.drop_expired_dates("revenue_data", RUN, 10)
    assert not [f for f in stored.read("revenue_data").inputFiles() if "2024-01-01" in f] or (
        "PartitionFilters: [(isnull(event_date" in stored.read("revenue_data")._jdf.queryExecution().toString()
    )


def test_late_rows_of_dropped_dates_are_not_loaded(spark, stored):
    stored.drop_expired_dates("revenue_data", RUN, 10)
    assert stored.merge("revenue_data", rows(spark, [2, 7])).rows_added == 1
    assert stored.merge("revenue_data", rows(spark, [2, 7])).rows_added == 0
    assert days(stored) == [0, 6, 7, 14]


def test_a_run_that_stops_before_its_commit_changes_nothing(spark, stored, monkeypatch):
    # A made-up crash while the dropped dates are counted.
    broken = F.udf(lambda d: 1 / 0, "boolean")
    with monkeypatch.context() as patch:
        patch.setattr(w, "is_expired", lambda day, run, old: broken(day))
        with pytest.raises(Exception):
            stored.drop_expired_dates("revenue_data", RUN, 10)
    assert days(stored) == [0, 1, 1, 5, 6, 14]
    stored.drop_expired_dates("revenue_data", RUN, 10)
    assert days(stored) == [0, 6, 14]


def test_a_replaced_table_starts_without_drops(spark, stored):
    stored.drop_expired_dates("revenue_data", RUN, 10)
    stored.replace("revenue_data", rows(spark, [1, 14]))
    assert days(stored) == [1, 14] and stored.kept_from("revenue_data") is None
