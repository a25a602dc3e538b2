"""Planning reports against reference SQL and their own totals."""

from __future__ import annotations

import pytest

from farebox.jobs import planning
from tests.oracle import assert_same


@pytest.mark.parametrize("name,sql", [
    ("travel_time_matrix", planning.TRAVEL_TIME_MATRIX_SQL),
    ("trips_in_progress", planning.TRIPS_IN_PROGRESS_SQL),
    ("shared_ride_potential", planning.SHARED_RIDE_POTENTIAL_SQL),
    ("republished_file_changes", planning.REPUBLISHED_FILE_CHANGES_SQL),
])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(planning, name)(spark, sf_small), sf_small, sql)


def test_every_zone_and_day_is_present(spark, sf_small):
    rows = planning.zone_day_activity(spark, sf_small)
    zones = spark.read.parquet(f"{sf_small}/taxi_zones.parquet")
    assert rows.count() == rows.select("location_id", "activity_date").distinct().count() == 731 * zones.count()
    known = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").join(
        zones.selectExpr("LocationID PULocationID"), "PULocationID", "left_semi").where(
        "tpep_pickup_datetime >= '2019-01-01' and tpep_pickup_datetime < '2021-01-01'").count()
    assert rows.agg({"yellow_trips": "sum"}).first()[0] == known
