"""The boundary cases of each step, with ANSI mode on and off."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventloom.operators import extract as ex
from eventloom.operators import merge, transforms
from tests.edge_rows import edge_events

D = date(2024, 1, 15)


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def events(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield edge_events(spark)
    spark.conf.set("spark.sql.ansi.enabled", "true")


def product_ids(df):
    return sorted((r.product_id for r in df.select("product_id").collect()), key=lambda v: (v is None, v))


def test_time_windows(events):
    assert events.distinct().count() == 11
    assert ex.previous_day(events, D).count() == 6
    assert ex.previous_day_whole_seconds(events, D).count() == 5
    assert product_ids(ex.previous_day(events, D)) == [3, 4, 5, 6, 7, None]
    assert ex.up_to_cutoff(events, D).count() == 6
    assert ex.historic_extract(events, D).count() == 5


def test_windows_of_consecutive_days_tile_time(events):
    days = [date(2024, 1, 13), date(2024, 1, 14), date(2024, 1, 15), date(2024, 1, 16)]
    total = sum(ex.previous_day(events, d).count() for d in days)
    assert total == events.where(F.col("event_time").isNotNull()).count()


def test_core_split(events):
    core = transforms.core_events(events.distinct())
    assert core.count() == 11
    levels = {r.product_id: (r.main_category, r.sub_category, r.subsub_category) for r in core.collect()}
    assert levels[2] == ("a", "b", None)
    assert levels[3] == ("unknown", "unknown", "unknown")
    assert levels[4] == ("a", None, None)
    assert levels[5] == ("nan", "b", "c")
    assert levels[None] == ("a", None, "c")
    assert core.where(F.col("product_id") == 1).distinct().count() == 1


def test_free_products_errors_and_ml(events):
    distinct = events.distinct()
    free = transforms.free_products(distinct)
    assert free.count() == 3
    assert transforms.free_products(distinct, unique=True).count() == 2
    errors = transforms.error_rows(distinct)
    assert product_ids(errors) == [3, 4, 6, 7, None]
    core = transforms.core_events(distinct)
    assert transforms.ml_dataset(core).count() == 9
    assert transforms.ml_dataset(core, drop_nulls=True).count() == 8


def test_union_and_merge_of_historic_and_daily_core(events):
    historic = transforms.core_events(ex.historic_extract(events, D))
    daily = transforms.core_events(ex.previous_day_whole_seconds(events, D).distinct())
    assert merge.union_distinct(historic, daily).count() == 8
    loaded = historic.unionByName(merge.rows_not_stored(daily, historic))
    assert loaded.count() == 9
    again = loaded.unionByName(merge.rows_not_stored(daily, loaded))
    assert again.count() == 9


def test_free_product_report_lines(events):
    lines = sorted(r.line for r in transforms.free_product_report(transforms.free_products(events.distinct())).collect())
    assert lines == ["Product ID: 2 - Brand: x", "Product ID: 2 - Brand: x", "Product ID: 4 - Brand: None"]


def test_nan_text_reads_as_nan(spark):
    df = spark.createDataFrame(
        [(" NaN ",), ("nan",), ("NAN",), ("nano",), ("unknown",), (None,), ("\tnan\n",), ("",)], "main_category string"
    ).withColumn("product_id", F.lit(1).cast("long"))
    kept = sorted(r.main_category for r in transforms.nan_key_filter(df).collect() if r.main_category is not None)
    assert kept == ["", "nano", "unknown"]
    assert transforms.nan_key_filter(df).where(F.col("main_category").isNull()).count() == 1
    assert transforms.nan_key_filter(df, drop_nulls=True).where(F.col("main_category").isNull()).count() == 0
