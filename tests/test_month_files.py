"""Loads of monthly trip files and their inventory."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.jobs import month_files
from tests.oracle import assert_same

LINES = "line_id long, file_name string, published_at timestamp, line_no long, line string"


def test_loaded_rows_match_reference_sql(spark, sf_small):
    assert_same(month_files.load_month_files(spark, sf_small), sf_small, month_files.LOAD_MONTH_FILES_SQL)


def test_inventory_matches_reference_sql(spark, sf_small):
    assert_same(month_files.month_file_inventory(spark, sf_small), sf_small, month_files.MONTH_FILE_INVENTORY_SQL)


def _landed(spark, folder, *lines):
    """Made-up lines of one file."""
    rows = [(i, "green_tripdata_2019-04-000.csv", dt.datetime(2019, 6, 1), i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/month_file_lines.parquet")
    return str(folder)


def test_wrong_lines_are_set_aside_and_runs_append(spark, tmp_path):
    tables = _landed(spark, tmp_path / "in", " LPEP_Pickup_Datetime,PU Location ID,Passenger  Count,Fare Amount",
                     "2019-04-01 10:00:00,7,1.0,x", "2019-04-01 10:00:00,7", "soon,,1.5,.5")
    root = f"{tmp_path}/out"
    rows = month_files.load_month_files(spark, tables, root=root)
    found = {(r.pickup_datetime, r.pickup_location_id, r.passenger_count, r.fare_amount) for r in rows.collect()}
    assert found == {(dt.datetime(2019, 4, 1, 10), 7, 1, None), (None, None, None, 0.5)}
    month_files.load_month_files(spark, tables, root=root)
    assert spark.read.parquet(f"{root}/trips").count() == 4
    assert [r.line_no for r in spark.read.parquet(f"{root}/rejected_lines").collect()] == [3, 3]


def test_files_without_pickup_times_fail(spark, tmp_path):
    tables = _landed(spark, tmp_path, "VendorID,Fare Amount", "1,2.5")
    with pytest.raises(ValueError, match="pickup time"):
        month_files.load_month_files(spark, tables)
    empty = month_files.load_month_files(spark, tables, dt.date(2019, 8, 1), dt.date(2019, 9, 1))
    assert empty.count() == 0 and len(empty.columns) == 14
