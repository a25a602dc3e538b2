"""The month by month backfill equals one run over the whole window, whatever stops or repeats it."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.jobs import backfills, month_files
from farebox.session import new_run_dir
from tests.oracle import assert_same

LINES = "file_name string, published_at timestamp, line_no long, line string"
HEADER = "tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,fare_amount,total_amount,payment_type"


def _landed(spark, folder, files: dict) -> str:
    """Made-up trip files: ``{(month, day of publication): lines}``."""
    rows = [(f"yellow_tripdata_{month}.csv", dt.datetime(2020, 1, day), number, line)
            for (month, day), lines in files.items() for number, line in enumerate([HEADER, *lines], 1)]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{folder}/month_file_lines.parquet")
    spark.createDataFrame([(1, "Credit card")], "payment_type_id int, payment_type_name string").write.mode("overwrite").parquet(
        f"{folder}/payment_types.parquet")
    return str(folder)


def _trip(pickup: str, fare: object = 5, total: object = 6, payment: object = 1) -> str:
    return f"{pickup} 10:00:00,{pickup} 10:20:00,1,2,{fare},{total},{payment}"


def test_matches_reference_sql(spark, sf_small):
    window = dt.date(2019, 3, 1), dt.date(2019, 7, 1)
    assert_same(backfills.backfill_fare_report(spark, sf_small, *window), sf_small, backfills.fare_report_sql(*window))


def test_stops_strays_and_new_versions(spark, tmp_path, monkeypatch):
    start, end, root = dt.date(2019, 1, 1), dt.date(2019, 5, 1), new_run_dir(spark, "test-backfill")
    files = {("2019-01", 1): [_trip("2019-01-05"), _trip("2019-03-01", 7, 9, 8), _trip("2018-12-31")],
             ("2019-03", 1): [_trip("2019-03-01", 7, 8, 1), _trip("2019-03-02", "", 1, "")]}
    tables = _landed(spark, tmp_path, files)
    run, months = backfills.run_month, []

    def stop_in_march(*args):
        months.append(args[3].month)
        if months == [1, 2, 3]:
            raise RuntimeError("stopped")
        run(*args)

    monkeypatch.setattr(backfills, "run_month", stop_in_march)
    with pytest.raises(RuntimeError, match="stopped"):
        backfills.backfill_fare_report(spark, tables, start, end, root=root)
    report = lambda **options: sorted(map(tuple, backfills.backfill_fare_report(spark, tables, start, end, root=root, **options).select(
        "trip_date", "payment_type", "trip_count", "total_fare").collect()))
    wanted = [(dt.date(2019, 1, 5), "Credit card", 1, 5.0), (dt.date(2019, 3, 1), "Credit card", 1, 7.0), (dt.date(2019, 3, 2), "unknown", 1, 0.0)]
    assert report() == wanted and months == [1, 2, 3, 3, 4]
    assert report(again=True) == wanted
    # New versions of both files hold other trips; those that they leave out must go from every month.
    _landed(spark, tmp_path, files | {("2019-01", 2): [_trip("2019-02-05")], ("2019-03", 2): [_trip("2019-03-02")]})
    assert report(again=True) == [(dt.date(2019, 2, 5), "Credit card", 1, 5.0), (dt.date(2019, 3, 2), "Credit card", 1, 5.0)]


def test_trips_of_other_months_leave_stored_months_alone(spark, tmp_path):
    start, end, root = dt.date(2019, 1, 1), dt.date(2019, 3, 1), new_run_dir(spark, "test-backfill")
    files = {("2019-01", 1): [_trip("2019-01-05"), _trip("2019-01-06", 7, 9)],
             ("2019-02", 1): [_trip("2019-02-05"), _trip("2019-01-05"), _trip("2019-01-06", 7, 8, 2), _trip("2019-01-06", 4)]}
    tables = _landed(spark, tmp_path, files)
    backfills.backfill_fare_report(spark, tables, start, dt.date(2019, 2, 1), root=root)
    january = lambda: sorted(spark.read.parquet(f"{root}/staged_trips/pickup_month=2019-01-01").inputFiles())
    before = january()
    report = backfills.backfill_fare_report(spark, tables, start, end, root=root).select("trip_date", "payment_type", "trip_count", "total_fare")
    assert january() == before
    assert sorted(map(tuple, report.collect())) == [
        (dt.date(2019, 1, 5), "Credit card", 1, 5.0), (dt.date(2019, 1, 6), "Credit card", 1, 4.0), (dt.date(2019, 1, 6), "unknown", 1, 7.0),
        (dt.date(2019, 2, 5), "Credit card", 1, 5.0)]


def test_lines_stay_where_they_are_when_their_files_are_looked_up(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for lines too many to send around
    try:
        lines = spark.read.parquet(f"{sf_tiny}/month_file_lines.parquet")
        files = month_files.published_files(lines, month_files.expected_months(spark, start=dt.date(2019, 1, 1), end=dt.date(2019, 3, 1), services=("yellow",)))
        plan = month_files.file_rows(lines, files.localCheckpoint())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
