"""Storage jobs: external tables, partitioned and clustered rewrites, file profiles,
table loads and lookup seeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.operators.quality import Check, evaluate, raise_on_failure
from farebox.plans import warehouse as wh
from farebox.schemas import flat_schema
from farebox.session import new_run_dir, prepare, read_table, table_path
from farebox.sources.files import external_location, load_seed, register_external

LOG = logging.getLogger(__name__)

RAW_TIME_COLUMNS = {
    "yellow_trips": ["tpep_pickup_datetime", "tpep_dropoff_datetime"],
    "green_trips": ["lpep_pickup_datetime", "lpep_dropoff_datetime"],
}


def _times_as_timestamps(df: DataFrame, table: str) -> DataFrame:
    """Wall-clock times as session (UTC) timestamps; unreadable values become NULL."""
    return df.withColumns({c: F.col(c).try_cast("timestamp") for c in RAW_TIME_COLUMNS[table]})


def register_external_trips(spark: SparkSession, tables_dir: str,
                            name: str = "yellow_trips_external") -> DataFrame:
    """Register the yellow files as a catalog table read in place; returns a full read.

    Read it again through ``read_external``, which also finds files added since.
    """
    prepare(spark)
    folder, file_name = external_location(spark, table_path(tables_dir, "yellow_trips"))
    # Beside a single file, later ones arrive under the same first name.
    glob = file_name and file_name.replace(".parquet", "*.parquet")
    return _times_as_timestamps(register_external(spark, name, folder, glob), "yellow_trips")


def write_partitioned_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips rewritten partitioned by drop-off date and ordered by vendor."""
    prepare(spark)
    yellow = _times_as_timestamps(read_table(spark, tables_dir, "yellow_trips"), "yellow_trips")
    path = new_run_dir(spark, "write_partitioned_clustered") + "/yellow_tripdata_partitioned"
    writers.write_clustered(yellow.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime")),
                            path, "dropoff_date", ["VendorID"], ["tpep_dropoff_datetime"])
    return spark.read.parquet(path)


def output_file_profile(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    """Write yellow trips as ``files`` Parquet files, then count and size them."""
    prepare(spark)
    path = new_run_dir(spark, "output_file_profile") + "/yellow"
    writers.write_files(spark, read_table(spark, tables_dir, "yellow_trips"), path, files)
    return writers.file_profile(spark, path)


GREEN_TABLE_DDL = (
    "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID int, DOLocationID int, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, congestion_surcharge double"
)


def load_table(spark: SparkSession, df: DataFrame, table: str, location: str, ddl: str) -> int:
    """Replace the rows of a catalog table, keeping its column definitions; returns rows loaded.

    The table is created once with ``ddl``; each load overwrites its
    contents with an ``INSERT OVERWRITE`` so a rerun never doubles rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
    columns = [f.name for f in spark.table(table).schema.fields]
    df.select(*columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table).count()


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> int:
    """Replace a database table over JDBC (``truncate`` keeps its definition); returns the row count."""
    (df.write.mode("overwrite").option("truncate", "true")
       .jdbc(url, table, properties=properties or {}))
    return df.count()


def ingest_green_to_table(spark: SparkSession, tables_dir: str, table: str = "green_taxi_trips") -> DataFrame:
    """Load green trips into a table, replacing its rows and logging their number, with times as timestamps.

    The table keeps its column definitions, and its rows until the new ones are complete.
    """
    prepare(spark)
    green = _times_as_timestamps(read_table(spark, tables_dir, "green_trips"), "green_trips")
    location = new_run_dir(spark, "ingest_green_to_table") + f"/{table}"
    rows = load_table(spark, green, table, location, GREEN_TABLE_DDL)
    LOG.info("%s: %d rows loaded", table, rows)
    return spark.table(table)


PAYMENT_LOOKUP = flat_schema("payment_type_id int, payment_type_name string")


def payment_lookup_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment lookup, replaced, then checked (id not null and unique, name not null)."""
    prepare(spark)
    seed = load_seed(spark, read_table(spark, tables_dir, "payment_types"), PAYMENT_LOOKUP)
    path = new_run_dir(spark, "payment_lookup_seed") + "/payment_lookup"
    writers.replace_table(seed, path)
    table = spark.read.parquet(path)
    raise_on_failure(evaluate(spark, {"payment_lookup": table}, [
        Check("payment_lookup", "payment_type_id", "not_null"),
        Check("payment_lookup", "payment_type_id", "unique"),
        Check("payment_lookup", "payment_type_name", "not_null"),
    ]))
    return table


def model_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten declared tests over the modelled tables, one row per test (not raised)."""
    prepare(spark)
    zones = read_table(spark, tables_dir, "taxi_zones")
    layers = wh.warehouse_layers(read_table(spark, tables_dir, "yellow_trips"), read_table(spark, tables_dir, "green_trips"), zones)
    return tests_of_models(spark, {"taxi_zones": zones, **layers})


def tests_of_models(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The declared tests over ``tables``: the modelled tables and ``taxi_zones``."""
    accepted = (1, 2, 3, 4, 5)
    checks = [
        Check("taxi_zones", "LocationID", "not_null"),
        Check("taxi_zones", "LocationID", "unique"),
        Check("zone_dimension", "location_id", "not_null"),
        Check("zone_dimension", "location_id", "unique"),
        Check("fact_trips_keyed", "trip_id", "not_null"),
        Check("fact_trips_keyed", "trip_id", "unique"),
        Check("monthly_zone_revenue", "service_type", "not_null"),
        Check("monthly_zone_revenue", "revenue_month", "not_null"),
        Check("stage_yellow_trips", "payment_type", "accepted_values", accepted),
        Check("stage_green_trips", "payment_type", "accepted_values", accepted),
    ]
    return evaluate(spark, tables, checks)


# Reference SQL (DuckDB dialect).

REGISTER_EXTERNAL_TRIPS_SQL = "SELECT * FROM yellow_trips"

WRITE_PARTITIONED_CLUSTERED_SQL = (
    "SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips")

INGEST_GREEN_TO_TABLE_SQL = "SELECT * FROM green_trips"

PAYMENT_LOOKUP_SEED_SQL = (
    "SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types")


def _model_tests_sql() -> str:
    from farebox.jobs.warehouse import (FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, STAGED_GREEN_SQL,
                                        STAGED_YELLOW_SQL, ZONE_DIMENSION_SQL)

    def not_null(model: str, source: str, col: str) -> str:
        return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS test_name, "
                f"COUNT(*) FILTER (WHERE {col} IS NULL) AS failures FROM ({source}) t")

    def unique(model: str, source: str, col: str) -> str:
        return (f"SELECT '{model}', '{col}', 'unique', (SELECT COUNT(*) FROM (SELECT {col} FROM ({source}) t "
                f"WHERE {col} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))")

    def accepted(model: str, source: str, col: str) -> str:
        return (f"SELECT '{model}', '{col}', 'accepted_values', COUNT(DISTINCT {col}) FILTER "
                f"(WHERE {col} IS NOT NULL AND {col} NOT IN (1, 2, 3, 4, 5)) FROM ({source}) t")

    parts = [
        not_null("taxi_zones", "SELECT * FROM taxi_zones", "LocationID"),
        unique("taxi_zones", "SELECT * FROM taxi_zones", "LocationID"),
        not_null("zone_dimension", ZONE_DIMENSION_SQL, "location_id"),
        unique("zone_dimension", ZONE_DIMENSION_SQL, "location_id"),
        not_null("fact_trips_keyed", FACT_TRIPS_SQL, "trip_id"),
        unique("fact_trips_keyed", FACT_TRIPS_SQL, "trip_id"),
        not_null("monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, "service_type"),
        not_null("monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, "revenue_month"),
        accepted("stage_yellow_trips", STAGED_YELLOW_SQL, "payment_type"),
        accepted("stage_green_trips", STAGED_GREEN_SQL, "payment_type"),
    ]
    return "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ") c"


MODEL_DATA_TESTS_SQL = _model_tests_sql()
