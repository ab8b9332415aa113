"""Range reads, JDBC options, optional reads and object-store settings."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventloom.sources import jdbc, objectstore, ranges
from eventloom.sources.tables import read_optional, read_table
from eventloom.schemas import EVENT_SCHEMA
from tests.compare import assert_same_bag

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_ranges_split_a_table_without_loss(spark, data_dir):
    source = read_table(spark, os.path.join(data_dir, "sf0.01"), "store_events")
    lo, hi = source.agg(F.min("event_time"), F.max("event_time")).first()
    for n in (1, 3, 16):
        assert_same_bag(ranges.read_ranges(source, "event_time", lo, hi, n).collect(), source.collect(), f"{n} ranges")


@settings(max_examples=30, deadline=None)
@given(
    offsets=st.lists(st.one_of(st.none(), st.integers(min_value=-5000, max_value=5000)), max_size=30),
    n=st.integers(min_value=1, max_value=20),
    width=st.integers(min_value=1, max_value=3000),
)
def test_every_value_falls_in_exactly_one_range(spark, offsets, n, width):
    values = [None if o is None else T0 + timedelta(seconds=o) for o in offsets]
    conds = ranges.range_conditions("t", T0, T0 + timedelta(seconds=width), n)
    df = spark.createDataFrame([(v,) for v in values], "t timestamp")
    hits = df.select(sum(F.when(c, 1).otherwise(0) for c in conds).alias("k"))
    assert all(r.k == 1 for r in hits.collect())


def test_jdbc_options_carry_credentials_and_ranges():
    # The address and credentials are made up for the test.
    options = jdbc.jdbc_options("jdbc:mysql://db:3306/shop", "events", user="u", password="p", fetchsize=500)
    assert options == {"url": "jdbc:mysql://db:3306/shop", "dbtable": "events", "fetchsize": "500", "user": "u", "password": "p"}
    parts = jdbc.range_partition_options("event_time", T0, T0 + timedelta(days=2), 16)
    assert parts["numPartitions"] == "16" and parts["partitionColumn"] == "event_time"
    assert parts["lowerBound"].startswith("2024-01-01 00:00:00")


def test_typed_events_keep_declared_types(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "view", "1", "2", None, None, "1.5", "3", "s")], ",".join(f"{c} string" for c in EVENT_SCHEMA.fieldNames()))
    typed = jdbc.typed_events(df)
    assert typed.schema == EVENT_SCHEMA


def test_missing_location_reads_as_absent(spark):
    assert read_optional(spark, tempfile.mkdtemp() + "/nothing", EVENT_SCHEMA) is None


def test_object_store_settings_and_uris():
    # The endpoint and keys are made up for the test.
    settings_ = objectstore.s3a_settings("http://store:9000", "key", "secret")
    assert settings_["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings_["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert objectstore.dataset_uri("s3a://", "datacache", "x") == "s3a://datacache/x"
    assert objectstore.dataset_uri("/tmp/root/", "datacache", "x") == "/tmp/root/datacache/x"


def test_command_line_arguments():
    import pytest

    from eventloom.plans.cli import parse_args

    args = parse_args(["daily", "--run-date", "2024-01-15", "--feed", "/f", "--warehouse", "/w", "--staging", "/s"])
    assert args.job == "daily" and args.run_date.isoformat() == "2024-01-15"
    with pytest.raises(SystemExit):
        parse_args(["backfill", "--run-date", "2024-01-15", "--feed", "/f", "--warehouse", "/w", "--staging", "/s"])
    with pytest.raises(SystemExit):
        parse_args(["daily", "--run-date", "2024-01-15", "--warehouse", "/w", "--staging", "/s"])
