"""Trip-duration model: fitting per service and batch scoring of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.operators.scoring import LinearDurationModel, Model, distance_times_five, fit_line, score_batches
from farebox.session import new_run_dir, prepare, read_table

SCORED_COLUMNS = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def predicted_trip_duration(spark: SparkSession, tables_dir: str, model: Model = distance_times_five) -> DataFrame:
    """Every green trip scored by ``model`` in Arrow batches."""
    prepare(spark)
    green = read_table(spark, tables_dir, "green_trips").select(
        "VendorID", F.col("lpep_pickup_datetime").cast("timestamp").alias("lpep_pickup_datetime"),
        "PULocationID", "DOLocationID", "trip_distance")
    return score_batches(green, model)


def training_rows(trips: DataFrame, service: str, pickup: str, dropoff: str) -> DataFrame:
    """Trips with both times, 0 < minutes <= 180 and 0 < distance <= 100, repeats kept."""
    minutes = (F.unix_micros(F.col(dropoff).cast("timestamp"))
               - F.unix_micros(F.col(pickup).cast("timestamp"))) / F.lit(60e6)
    return (trips.select(F.lit(service).alias("service_type"), minutes.alias("minutes"),
                         F.col("trip_distance").alias("distance"))
            .filter((F.col("minutes") > 0) & (F.col("minutes") <= 180)
                    & (F.col("distance") > 0) & (F.col("distance") <= 100)))


def fit_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares minutes-on-distance line per service, stored for scoring."""
    prepare(spark)
    rows = training_rows(read_table(spark, tables_dir, "yellow_trips"), "yellow",
                         "tpep_pickup_datetime", "tpep_dropoff_datetime").unionByName(
        training_rows(read_table(spark, tables_dir, "green_trips"), "green",
                      "lpep_pickup_datetime", "lpep_dropoff_datetime"))
    path = new_run_dir(spark, "fit_duration_model") + "/duration_model"
    writers.replace_table(fit_line(rows, "distance", "minutes", ["service_type"]), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect).

PREDICTED_TRIP_DURATION_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
"""


def _training_sql(service: str, table: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT '{service}' AS service_type, (epoch_us({dropoff}) - epoch_us({pickup})) / 60e6 AS minutes,
       trip_distance AS distance
FROM {table}
"""


FIT_DURATION_MODEL_SQL = f"""
SELECT service_type, COUNT(*) AS n, regr_intercept(minutes, distance) AS intercept,
       regr_slope(minutes, distance) AS slope, regr_r2(minutes, distance) AS r2
FROM ({_training_sql('yellow', 'yellow_trips', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')}
      UNION ALL
      {_training_sql('green', 'green_trips', 'lpep_pickup_datetime', 'lpep_dropoff_datetime')}) t
WHERE minutes > 0 AND minutes <= 180 AND distance > 0 AND distance <= 100
GROUP BY 1
"""
