"""Hourly forecasts: every hour present, better than repeating the last week, blind to later trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.jobs import forecasts


@pytest.mark.parametrize("month,hours", [("2020-12", 744), ("2019-09", 720)])
def test_forecast_beats_the_last_week(spark, sf_small, tmp_path, month, hours):
    rows = forecasts.forecast_hourly_trips(spark, sf_small, month, str(tmp_path))
    assert rows.groupBy("service_type").count().where(f"count = {hours}").count() == 3
    assert rows.where("predicted_trips is null or predicted_trips < 0 or actual_trips is null").isEmpty()
    rmse = lambda name: spark.read.parquet(f"{tmp_path}/forecast").select(F.avg(F.pow(F.col(name) - F.col("actual_trips"), F.lit(2)))).first()[0] ** 0.5
    assert rmse("predicted_trips") <= 0.9 * rmse("repeated")
    assert spark.read.parquet(f"{tmp_path}/errors").count() == 3 and spark.read.parquet(f"{tmp_path}/rhythm").count() > 300


def test_later_trips_change_nothing(spark, sf_tiny, tmp_path):
    for table, column in forecasts.PICKUPS.values():
        trips = spark.read.parquet(os.path.join(sf_tiny, f"{table}.parquet"))
        trips.where(F.col(column) < F.lit("2020-12-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/{table}.parquet")
    forecast = lambda folder: sorted(map(tuple, forecasts.forecast_hourly_trips(spark, str(folder)).drop("actual_trips").collect()))
    assert forecast(tmp_path) == forecast(sf_tiny)
