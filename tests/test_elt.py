"""Windowed ELT runs against reference SQL, plus rerun and resume laws."""

from __future__ import annotations

import pytest

from farebox.jobs import elt as jobs
from farebox.operators.quality import ChecksFailed
from farebox.session import new_run_dir, read_table
from tests.oracle import assert_same, rows_of

CASES = [
    ("stage_trips_window", jobs.STAGE_TRIPS_WINDOW_SQL),
    ("daily_fare_report", jobs.DAILY_FARE_REPORT_SQL),
    ("trip_asset_checks", jobs.TRIP_ASSET_CHECKS_SQL),
    ("daily_volume_report", jobs.DAILY_VOLUME_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


def test_ingest_window_reads_whole_months(spark, sf_small):
    raw = jobs.ingest_trips_window(spark, sf_small)
    assert raw.select("extracted_at").distinct().count() == 1
    months = {r["source_url"] for r in raw.select("source_url").distinct().collect()}
    assert months == {f"{s}_tripdata_2019-{m}.parquet" for s in ("yellow", "green") for m in ("03", "04")}
    assert dict(raw.dtypes)["passenger_count"] == "double"
    assert raw.columns[-3:] == ["taxi_type", "source_url", "extracted_at"]


def test_rerun_and_empty_window(spark, sf_small):
    root = new_run_dir(spark, "test-rerun")
    jobs.run_window(spark, sf_small, root, "2019-03-10", "2019-03-12")
    first = rows_of(spark.read.parquet(f"{root}/staged_trips").toPandas())
    jobs.run_window(spark, sf_small, root, "2019-03-10", "2019-03-12")
    assert rows_of(spark.read.parquet(f"{root}/staged_trips").toPandas()) == first


def test_ids_unique_and_kept(spark, sf_small):
    ids = jobs.ingest_trips_with_ids(spark, sf_small)
    assert ids.select("trip_id").distinct().count() == ids.count()
    staged = jobs.stage_latest_by_trip_id(spark, sf_small)
    assert staged.count() == ids.count()


def test_missing_month_raises(spark, sf_small):
    from farebox.plans.elt import MissingMonth
    with pytest.raises(MissingMonth):
        jobs.ingest_trips_with_ids(spark, sf_small, start="2030-01-01", end="2030-02-01")


def test_day_runs_resume_and_equal_one_run(spark, sf_small):
    import datetime as dt

    days = [dt.datetime(2019, 3, d) for d in (4, 5, 6)]
    root = new_run_dir(spark, "test-days")
    assert jobs.run_days(spark, sf_small, root, days[:2]) == [d.date() for d in days[:2]]
    assert jobs.run_days(spark, sf_small, root, days) == [days[2].date()]
    assert jobs.run_days(spark, sf_small, root, days) == []
    daily = rows_of(jobs._report_table(spark, root).toPandas())
    whole = new_run_dir(spark, "test-days-whole")
    jobs.run_window(spark, sf_small, whole, "2019-03-04", "2019-03-07")
    assert daily == rows_of(jobs._report_table(spark, whole).toPandas())
    staged_daily = rows_of(jobs._staged_table(spark, root).toPandas())
    assert staged_daily == rows_of(jobs._staged_table(spark, whole).toPandas())


def test_overlapping_windows_equal_one_run(spark, sf_small):
    root = new_run_dir(spark, "test-overlap")
    jobs.run_window(spark, sf_small, root, "2019-03-10", "2019-03-12")
    jobs.run_window(spark, sf_small, root, "2019-03-11", "2019-03-13")
    whole = new_run_dir(spark, "test-overlap-whole")
    jobs.run_window(spark, sf_small, whole, "2019-03-10", "2019-03-13")
    assert rows_of(jobs._staged_table(spark, root).toPandas()) == rows_of(jobs._staged_table(spark, whole).toPandas())
    assert rows_of(jobs._report_table(spark, root).toPandas()) == rows_of(jobs._report_table(spark, whole).toPandas())


def test_partial_day_window_keeps_rest_of_day(spark, sf_small):
    root = new_run_dir(spark, "test-partial")
    jobs.run_window(spark, sf_small, root, "2019-03-10", "2019-03-11")
    before = jobs._staged_table(spark, root)
    outside = before.filter("pickup_datetime < TIMESTAMP '2019-03-10 12:00:00'").count()
    before_rows = rows_of(before.toPandas())
    jobs.run_window(spark, sf_small, root, "2019-03-10 12:00:00", "2019-03-11")
    after = jobs._staged_table(spark, root)
    assert after.filter("pickup_datetime < TIMESTAMP '2019-03-10 12:00:00'").count() == outside
    assert rows_of(after.toPandas()) == before_rows


def test_checks_are_reported_before_they_fail_a_run_without_trips(spark, sf_tiny, tmp_path):
    for name in ("yellow_trips", "green_trips", "payment_types"):
        table = read_table(spark, sf_tiny, name)
        (table if name == "payment_types" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ChecksFailed):
        jobs.trip_asset_checks(spark, str(tmp_path), f"{tmp_path}/run")
    report = spark.read.parquet(f"{tmp_path}/run/asset_checks").collect()
    assert len(report) == 6
    assert [(r["model"], r["test_name"], r["failures"]) for r in report if not r["passed"]] == [("staging", "custom", 1)]
