"""Hourly trips of the coming month, forecast from each service's weekly rhythm and its recent level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.session import new_run_dir, prepare, read_table

PICKUPS = {"yellow": ("yellow_trips", "tpep_pickup_datetime"), "green": ("green_trips", "lpep_pickup_datetime"),
           "hvfhv": ("hvfhv_trips", "pickup_datetime")}
# Weeks that shape the weekly rhythm, and those at the end that set its level.
RHYTHM_WEEKS, LEVEL_WEEKS = 26, 8
SLOT = ["service_type", "weekday", "hour_of_day"]


def hourly_pickups(spark: SparkSession, tables_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``(service_type, hour, trips)`` of all hours in [start, end) that have trips."""
    def counted(service: str, table: str, column: str) -> DataFrame:
        at = F.col(column)
        inside = read_table(spark, tables_dir, table).where((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")))
        return inside.groupBy(F.lit(service).alias("service_type"), F.date_trunc("hour", at.cast("timestamp")).alias("hour")).agg(F.count("*").alias("trips"))

    return writers.union_all([counted(service, *source) for service, source in PICKUPS.items()])


def with_slot(hours: DataFrame) -> DataFrame:
    return hours.withColumn("weekday", F.dayofweek("hour")).withColumn("hour_of_day", F.hour("hour"))


def fit_rhythm(history: DataFrame, month: dt.datetime) -> DataFrame:
    """``(service_type, weekday, hour_of_day, trips)``: expected trips in each hour of a week.

    The rhythm is the mean over ``RHYTHM_WEEKS`` before ``month``, or over the weeks since a service's first
    trip if those are fewer; it is then scaled to the mean level of the last ``LEVEL_WEEKS``. Hours without trips count as zero.
    """
    age = (F.unix_seconds(F.lit(month).cast("timestamp")) - F.unix_seconds("hour")) / (7 * 86400)
    aged = with_slot(history).withColumn("age", age)
    recent = F.sum(F.when(F.col("age") <= LEVEL_WEEKS, F.col("trips")).otherwise(0))
    level = aged.groupBy("service_type").agg(F.ceil(F.max("age")).alias("weeks"), F.sum("trips").alias("total"), recent.alias("recent"))
    scaled = F.col("trips") / F.col("total") * F.col("recent") / F.least("weeks", F.lit(LEVEL_WEEKS))
    return aged.groupBy(SLOT).agg(F.sum("trips").alias("trips")).join(level, "service_type").select(*SLOT, scaled.alias("trips"))


def forecast_hourly_trips(spark: SparkSession, tables_dir: str, month: str = "2020-12", root: str | None = None) -> DataFrame:
    """Trips forecast for each service and hour of ``month``, beside those that came.

    Only trips before the month shape the forecast. The fitted rhythm is stored in ``rhythm`` below ``root``, and in
    ``errors`` each service's root mean squared error beside that of repeating the last seven days.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "hourly_forecast")
    first = dt.datetime.strptime(month, "%Y-%m")
    after = (first + dt.timedelta(days=32)).replace(day=1)
    history = hourly_pickups(spark, tables_dir, first - dt.timedelta(weeks=RHYTHM_WEEKS), first)
    writers.replace_table(fit_rhythm(history, first), f"{root}/rhythm")
    rhythm = spark.read.parquet(f"{root}/rhythm").withColumnRenamed("trips", "predicted_trips")
    last_week = with_slot(history.where(F.col("hour") >= F.lit(first - dt.timedelta(days=7)))).select(*SLOT, F.col("trips").alias("repeated"))

    hours = F.sequence(F.lit(first).cast("timestamp"), F.lit(after - dt.timedelta(hours=1)).cast("timestamp"), F.expr("interval 1 hour"))
    every = with_slot(spark.createDataFrame([(s,) for s in PICKUPS], "service_type string").select("service_type", F.explode(hours).alias("hour")))
    none = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    beside = (every.join(hourly_pickups(spark, tables_dir, first, after).withColumnRenamed("trips", "actual_trips"), ["service_type", "hour"], "left")
              .join(rhythm, SLOT, "left").join(last_week, SLOT, "left")
              .select("service_type", "hour", none("actual_trips", "bigint"), none("predicted_trips", "double"), none("repeated", "double")))
    writers.replace_table(beside, f"{root}/forecast")
    forecast = spark.read.parquet(f"{root}/forecast")
    error = lambda name: F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual_trips"), F.lit(2)))).alias(f"{name}_rmse")
    writers.replace_table(forecast.groupBy("service_type").agg(error("predicted_trips"), error("repeated")), f"{root}/errors")
    return forecast.drop("repeated")
