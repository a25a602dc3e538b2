"""Analytical jobs against their reference SQL; the sketch profile within its error bound."""

from __future__ import annotations

import pytest

from farebox.jobs import analytics as jobs
from farebox.plans import analytics as plans
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("short_trips_count", jobs.SHORT_TRIPS_COUNT_SQL),
    ("longest_distance_day", jobs.LONGEST_DISTANCE_DAY_SQL),
    ("top_pickup_zone_on_day", jobs.TOP_PICKUP_ZONE_ON_DAY_SQL),
    ("top_tip_dropoff_zone", jobs.TOP_TIP_DROPOFF_ZONE_SQL),
    ("trips_in_period", jobs.TRIPS_IN_PERIOD_SQL),
    ("trips_table_profile", jobs.TRIPS_TABLE_PROFILE_SQL),
    ("active_vendors_in_range", jobs.ACTIVE_VENDORS_IN_RANGE_SQL),
    ("longest_duration_days", jobs.LONGEST_DURATION_DAYS_SQL),
    ("longest_trip_hours", jobs.LONGEST_TRIP_HOURS_SQL),
    ("busiest_bases", jobs.BUSIEST_BASES_SQL),
    ("top_routes", jobs.TOP_ROUTES_SQL),
    ("rarest_pickup_zones", jobs.RAREST_PICKUP_ZONES_SQL),
    ("base_id_tags", jobs.BASE_ID_TAGS_SQL),
    ("trip_quality_profile", jobs.TRIP_QUALITY_PROFILE_SQL),
    ("hourly_zone_revenue", jobs.HOURLY_ZONE_REVENUE_SQL),
    ("hourly_service_comparison", jobs.HOURLY_SERVICE_COMPARISON_SQL),
    ("monthly_revenue_report", jobs.MONTHLY_REVENUE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


def test_approx_profile_within_five_percent(spark, sf_small):
    got = {r["pickup_month"]: r for r in jobs.approx_trips_profile(spark, sf_small).collect()}
    exact = duckdb_result(sf_small, """
        SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m, COUNT(*) AS trips,
               COUNT(DISTINCT PULocationID) AS zones,
               COUNT(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                                   THEN (PULocationID, DOLocationID) END) AS routes
        FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        row = got[rec.m.date()]
        assert row["trips"] == rec.trips
        assert abs(row["approx_pickup_zones"] - rec.zones) <= 0.05 * rec.zones
        assert abs(row["approx_routes"] - rec.routes) <= 0.05 * rec.routes


@pytest.mark.parametrize("base,expected", [("B02884", "s/b44"), ("B00003", "a/003"),
                                           ("B04096", "e/1000"), (None, None)])
def test_base_id_examples(spark, base, expected):
    from pyspark.sql import functions as F

    from farebox.functions.codes import base_id
    df = spark.createDataFrame([(base,)], "b string")
    assert df.select(base_id(F.col("b")).alias("x")).first()["x"] == expected


def test_trips_a_microsecond_apart_are_no_repeats(spark, sf_tiny):
    trip = spark.read.parquet(f"{sf_tiny}/yellow_trips.parquet").limit(1)
    later = trip.selectExpr("* except (tpep_pickup_datetime)", "tpep_pickup_datetime + interval 1 microsecond as tpep_pickup_datetime")
    green = spark.read.parquet(f"{sf_tiny}/green_trips.parquet").limit(0)
    zones = spark.read.parquet(f"{sf_tiny}/taxi_zones.parquet")
    repeats = lambda rows: {r["service_type"]: r["repeated_rows"] for r in plans.trip_quality_profile(rows, green, zones).collect()}["yellow"]
    assert repeats(trip.unionByName(later)) == 0 and repeats(trip.unionByName(later).unionByName(trip)) == 1
