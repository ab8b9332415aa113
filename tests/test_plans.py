"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row and
merges prune the stored table's dates at run time."""

import os
import tempfile

import pytest

from eventloom.operators import extract as ex
from eventloom.operators import transforms
from eventloom.operators.merge import rows_not_stored
from eventloom.plans import etl, reports
from eventloom.plans.warehouse import Warehouse
from eventloom.sources.tables import read_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_time_window_is_pushed_to_the_scan(spark, tables_dir):
    plan = plan_of(etl.previous_day_filter(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "LessThan(event_time" in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = plan_of(reports.approx_daily_users(spark, tables_dir))
    assert "ReadSchema: struct<event_time:timestamp,user_id:bigint>" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_sales_by_category,
        reports.conversion_funnel_by_category,
        reports.sessionize_by_inactivity,
        reports.product_price_changes,
        reports.column_quality_report,
        reports.session_itemsets,
        reports.late_arrival_report,
        etl.staged_csv_read,
        etl.union_distinct,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_per_row(spark, tables_dir, query):
    plan = plan_of(query(spark, tables_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_merge_prunes_stored_dates_at_run_time(spark, tables_dir):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="plan-") + "/warehouse")
    warehouse.replace("core_data", read_table(spark, tables_dir, "core_store"))
    batch = transforms.core_events(ex.daily_extract(read_table(spark, tables_dir, "store_events_live"), etl.RUN_DATE))
    plan = plan_of(rows_not_stored(batch, warehouse.read_stored("core_data")))
    assert "dynamicpruningexpression(event_date" in plan
    assert "PartitionFilters: [isnull(event_date" in plan
