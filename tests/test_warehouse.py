"""Warehouse loads: reruns, first loads, missing inputs, schema drift and empty days."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from eventloom.operators.extract import dealt_by_time
from eventloom.operators.merge import SchemaMismatch
from eventloom.plans.daily import backfill_core, run_daily
from eventloom.plans.historic import run_historic
from eventloom.plans.staging import Staging
from eventloom.operators.transforms import core_events
from eventloom.plans.upkeep import backfill_warehouse, load_staged_records
from eventloom.plans.warehouse import Warehouse
from eventloom.schemas import CORE_SCHEMA, EVENT_SCHEMA
from eventloom.sources import csv, snapshots
from eventloom.sources.tables import read_table
from tests.edge_rows import edge_events

D = date(2024, 1, 15)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def totals(result):
    return {r.table_name: r.rows_total for r in result.collect()}


def test_historic_then_two_daily_runs_then_rerun(spark):
    events = edge_events(spark)
    root = fresh("wh")
    warehouse = Warehouse(spark, root + "/warehouse")
    historic = totals(run_historic(spark, events, warehouse, root + "/h", D))
    assert historic == {"core_data": 5, "revenue_data": 5, "free_product_data": 2, "error_values": 1, "ml_data": 4}
    first = run_daily(spark, events, warehouse, root + "/d", D)
    added = {r.table_name: r.rows_added for r in first.collect()}
    assert added["core_data"] == 5
    assert totals(first)["core_data"] == 10
    again = run_daily(spark, events, warehouse, root + "/d", D)
    assert {r.table_name: r.rows_added for r in again.collect()}["core_data"] == 0
    assert totals(again) == totals(first)
    assert Staging(spark, root + "/h", D).read_if_present("core_data") is None
    assert Staging(spark, root + "/d", D).read_if_present("core_data") is not None


def test_a_failed_replace_leaves_the_old_rows(spark):
    warehouse = Warehouse(spark, fresh("replace") + "/warehouse")
    one = spark.createDataFrame([(1, "x", 0.0)], "product_id long, brand string, price double")
    assert warehouse.replace("free_product_data", one).rows_added == 1
    failing = one.withColumn("brand", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("free_product_data", failing)
    assert warehouse.read("free_product_data").collect() == one.collect()
    # New rows may come from the table that they replace.
    assert warehouse.replace("free_product_data", warehouse.read("free_product_data").unionAll(one)).rows_added == 2
    assert warehouse.count("free_product_data") == 2


def test_full_backfill_equals_daily_runs_and_resumes(spark):
    events, root = edge_events(spark), fresh("catch-up")
    daily, caught_up = Warehouse(spark, root + "/daily"), Warehouse(spark, root + "/caught-up")
    first, last = date(2024, 1, 14), date(2024, 1, 15)
    expected = {}
    for day in (first, last):
        for r in run_daily(spark, events, daily, root + "/d", day).collect():
            expected[day, r.table_name] = (r.rows_added, r.rows_total)
    # A run that stopped after it had added the first date's core rows.
    stopped = Staging(spark, root + "/b", first)
    with pytest.raises(RuntimeError):
        class Stops(Warehouse):
            def merge(self, table, batch):
                if table == "revenue_data":
                    raise RuntimeError("stopped")
                return super().merge(table, batch)

        backfill_warehouse(spark, events, Stops(spark, root + "/caught-up"), root + "/b", first, last)
    assert stopped.read_if_present("core_data") is not None
    for _ in range(2):
        log = backfill_warehouse(spark, events, caught_up, root + "/b", first, last).collect()
        got = {(r.run_date, r.table_name): (r.rows_added, r.rows_total) for r in log}
        assert got == {key: n for key, n in expected.items() if key != (first, "ml_data")}


def test_staged_files_are_credited_once(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "staged_lines")
    # The same records once more under a later name, and a file with only a header.
    again = lines.withColumn("object_name", F.concat(F.lit("z"), "object_name"))
    header = spark.createDataFrame([("header", 0, "event_time")], "object_name string, line_no long, line string")
    lines = lines.unionByName(again).unionByName(header)
    root = fresh("staged")
    warehouse = Warehouse(spark, root + "/warehouse")
    parsed = csv.parse_staged_lines(lines)
    core = core_events(parsed.where("well_formed")).distinct().checkpoint()
    known = core.limit(3).checkpoint()
    warehouse.replace("core_data", known.unionAll(known))
    report = load_staged_records(warehouse, lines, parsed, root + "/work").collect()
    assert sum(r.rows_added for r in report) == core.count() - 3 == warehouse.count("core_data") - 6
    assert sum(r.records for r in report) == lines.where("line_no > 0").count()
    assert sum(r.malformed for r in report) == parsed.where("NOT well_formed").count() > 0
    assert all(r.rows_added == 0 for r in report if r.object_name.startswith("z") or r.object_name == "header")
    assert len(report) == lines.select("object_name").distinct().count()
    assert sum(r.rows_added for r in load_staged_records(warehouse, lines, parsed, root + "/again").collect()) == 0


def test_first_load_copies_the_batch_as_it_is(spark):
    warehouse = Warehouse(spark, fresh("first") + "/warehouse")
    batch = spark.createDataFrame([(None,) * 11, (None,) * 11], CORE_SCHEMA)
    result = warehouse.merge("core_data", batch)
    assert result.status == "created" and result.rows_added == 2
    assert warehouse.merge("core_data", batch).rows_added == 0
    assert warehouse.count("core_data") == 2


def test_column_drift_fails_the_load(spark):
    warehouse = Warehouse(spark, fresh("drift") + "/warehouse")
    warehouse.merge("free_product_data", spark.createDataFrame([(1, "x", 0.0)], "product_id long, brand string, price double"))
    with pytest.raises(SchemaMismatch):
        warehouse.merge("free_product_data", spark.createDataFrame([(1, "x")], "product_id long, brand string"))


def test_missing_staged_table_is_skipped(spark):
    from eventloom.plans.daily import load_daily

    root = fresh("skip")
    warehouse = Warehouse(spark, root + "/warehouse")
    staging = Staging(spark, root + "/staging", D)
    assert load_daily(warehouse, staging) == {}
    assert warehouse.read("core_data") is None


def test_empty_day_gives_empty_typed_tables(spark):
    root = fresh("empty")
    warehouse = Warehouse(spark, root + "/warehouse")
    feed = spark.createDataFrame([], EVENT_SCHEMA)
    result = totals(run_daily(spark, feed, warehouse, root + "/staging", D))
    assert result == {"core_data": 0, "revenue_data": 0, "free_product_data": 0, "error_values": 0, "ml_data": 0}
    assert warehouse.read("core_data").schema == CORE_SCHEMA


def test_snapshot_rewrite_replaces_only_its_date(spark):
    path = fresh("snap") + "/t"
    events = edge_events(spark)
    snapshots.write_snapshot(events, path, date(2024, 1, 14))
    snapshots.write_snapshot(events, path, date(2024, 1, 15))
    snapshots.write_snapshot(events.limit(0), path, date(2024, 1, 15))
    back = snapshots.read_snapshot(spark, path, EVENT_SCHEMA)
    counts = {r.run_date: r["count"] for r in back.groupBy("run_date").count().collect()}
    assert counts == {date(2024, 1, 14): 12}
    one = snapshots.read_snapshot(spark, path, EVENT_SCHEMA, date(2024, 1, 14))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_backfill_resumes_after_the_last_finished_date(spark):
    root = fresh("backfill")
    events = edge_events(spark)
    warehouse = Warehouse(spark, root + "/warehouse")
    first = backfill_core(spark, events, warehouse, root + "/staging", date(2024, 1, 14), date(2024, 1, 14))
    assert [(r.run_date, r.rows_extracted, r.rows_added) for r in first.collect()] == [(date(2024, 1, 14), 4, 4)]
    log = backfill_core(spark, events, warehouse, root + "/staging", date(2024, 1, 14), date(2024, 1, 16))
    rows = sorted((r.run_date, r.rows_extracted, r.rows_added) for r in log.collect())
    assert rows == [(date(2024, 1, 14), 4, 4), (date(2024, 1, 15), 6, 6), (date(2024, 1, 16), 1, 1)]
    assert warehouse.count("core_data") == 11
    assert warehouse.read("core_data").where(F.col("product_id") == 1).count() == 2


def test_publish_reports_each_table(spark):
    from eventloom.operators import extract as ex
    from eventloom.plans.warehouse import publish_tables

    root = fresh("publish")
    warehouse = Warehouse(spark, root + "/warehouse")
    staging = Staging(spark, root + "/staging", D)
    staging.stage_extract(ex.daily_extract(edge_events(spark), D))
    staging.stage_core()
    first = {r.table_name: (r.status, r.rows) for r in publish_tables(warehouse, staging, "merge").collect()}
    assert first == {"core_data": ("created", 6), "revenue_data": ("skipped", 0), "free_product_data": ("skipped", 0), "error_values": ("skipped", 0)}
    again = {r.table_name: (r.status, r.rows) for r in publish_tables(warehouse, staging, "merge").collect()}
    assert again["core_data"] == ("merged", 0)
    replaced = {r.table_name: (r.status, r.rows) for r in publish_tables(warehouse, staging, "replace", ["core_data"]).collect()}
    assert replaced == {"core_data": ("replaced", 6)}
    with pytest.raises(ValueError):
        publish_tables(warehouse, staging, "upsert")


def test_equal_rows_and_dates_meet_when_dealt_by_time(spark):
    hours = F.timestamp_seconds(F.lit(1704067200) + 3600 * (F.col("id") % 240))
    rows = spark.range(0, 2000, 1, 4).select(hours.alias("event_time"), (F.col("id") % 3).alias("product_id"))
    dealt = dealt_by_time(rows)
    assert dealt.rdd.getNumPartitions() > 8 and dealt.distinct().count() == 240
    assert dealt.distinct()._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    dates = dealt.select(F.spark_partition_id().alias("part"), F.to_date("event_time").alias("day")).distinct()
    assert max(r["count"] for r in dates.groupBy("part").count().collect()) <= 2
