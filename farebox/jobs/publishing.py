"""Publication of whole sets of tables: the warehouse, its content digests, and trips split by validity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.keys import surrogate_key
from farebox.jobs.storage import tests_of_models
from farebox.jobs.warehouse import SOURCES
from farebox.operators import releases, writers
from farebox.operators.conform import conform, union_evolving
from farebox.plans import warehouse as wh
from farebox.session import prepare, read_table

WAREHOUSE_TABLES = ["zone_dimension", "stage_yellow_trips", "stage_green_trips", "union_trips", "fact_trips_keyed", "monthly_zone_revenue"]


def publish_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build, test and publish the six warehouse tables together: rows and failed tests of each.

    Each table is built from the stored one below it, so raw trips are read once. The tables replace those of the last
    build in one step (see :func:`published_table`); failed tests are reported, but don't stop them.
    """
    prepare(spark)
    root = root or releases.default_root(spark, "warehouse", tables_dir)
    sources, release = releases.sources_digest(spark, tables_dir, SOURCES), releases.new_release(root)
    yellow, green, zones = (read_table(spark, tables_dir, table) for table in SOURCES)
    built: dict[str, DataFrame] = {}

    def build(name: str, df: DataFrame) -> DataFrame:
        built[name] = releases.store(spark, release, name, df)
        return built[name]

    dimension = build("zone_dimension", wh.zone_dimension(zones))
    trips = build("union_trips", wh.union_trips(build("stage_yellow_trips", wh.stage_yellow(yellow)), build("stage_green_trips", wh.stage_green(green))))
    build("monthly_zone_revenue", wh.monthly_zone_revenue(build("fact_trips_keyed", wh.fact_trips(trips)), dimension))

    failed = tests_of_models(spark, {"taxi_zones": zones, **built}).groupBy("model").agg(F.count_if(~F.col("passed")).alias("failed_tests"))
    counts = writers.union_all([built[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                                for name in WAREHOUSE_TABLES])
    report = counts.join(failed, F.col("table_name") == F.col("model"), "left").select(
        "table_name", "row_count", F.coalesce("failed_tests", F.lit(0).cast("bigint")).alias("failed_tests"))
    stored_report = releases.store(spark, release, "build_report", report)
    releases.switch_to(spark, root, release, sources)
    return stored_report


def published_table(spark: SparkSession, tables_dir: str, name: str, root: str | None = None) -> DataFrame:
    """One table of the last published warehouse."""
    root = root or releases.default_root(spark, "warehouse", tables_dir)
    release = releases.current_release(spark, root)
    if release is None:
        raise FileNotFoundError(f"no warehouse has been published in {root}")
    return spark.read.parquet(f"{release}/{name}")


def content_digest(schema: T.StructType, columns: list[str]) -> Column:
    """Aggregate that is equal for two groups exactly when they hold the same rows equally often, in any order.

    Each row's 128-bit key is cut into four numbers and these are summed, so repeated rows
    count, unlike with an exclusive or, and partial sums are combined before the shuffle.
    """
    row_key = surrogate_key(schema, columns)
    parts = [F.sum(F.conv(F.substring(row_key, start, 8), 16, 10).cast("bigint")) for start in (1, 9, 17, 25)]
    return F.concat_ws("-", *(F.lpad(F.hex(part), 16, "0") for part in parts))


def digests_by_month(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count and content digest per layer, service and pickup month, over the fact table's columns except its id.

    Columns that a layer lacks count as NULL, and -0.0 as 0.0.
    """
    schema = T.StructType([wh.CANONICAL_TRIPS[name] for name in wh.FACT_COLUMNS if name != "trip_id"])
    doubles = {f.name: F.col(f.name) + F.lit(0.0) for f in schema if isinstance(f.dataType, T.DoubleType)}
    rows = writers.union_all([conform(df, schema).withColumns(doubles).withColumn("layer", F.lit(layer)) for layer, df in layers.items()])
    return rows.groupBy("layer", "service_type", F.trunc("pickup_datetime", "month").alias("pickup_month")).agg(
        F.count("*").alias("row_count"), content_digest(schema, schema.names).alias("content_digest"))


def layer_content_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content digests of the staged, unioned and fact trips, which agree unless a trip was changed, lost or doubled.

    Takes the stored tables of the published warehouse if it was built from the present trips, else the layers as computed.
    """
    prepare(spark)
    release = releases.current_release(spark, releases.default_root(spark, "warehouse", tables_dir),
                                       releases.sources_digest(spark, tables_dir, SOURCES))
    if release:
        tables = {name: spark.read.parquet(f"{release}/{name}") for name in WAREHOUSE_TABLES}
    else:
        tables = wh.warehouse_layers(*(read_table(spark, tables_dir, table) for table in SOURCES))
    staged = union_evolving([tables["stage_yellow_trips"], tables["stage_green_trips"]])
    return digests_by_month({"staged": staged, "unioned": tables["union_trips"], "fact": tables["fact_trips_keyed"]})


# Names of the columns by which a trip is judged, per service.
JUDGED = {
    "yellow": {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"},
    "green": {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"},
}
ZONES = {"PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id"}
QUARANTINE = ("service_type string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_location_id bigint, "
              "dropoff_location_id bigint, fare_amount double, total_amount double, reasons string")


def invalid_reasons() -> Column:
    """Why a trip can't be used, joined by commas; empty for a valid trip."""
    keys = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
    return F.concat_ws(
        ",", F.when(reduce(Column.__or__, [F.col(key).isNull() for key in keys]), "missing_key"),
        F.when((F.col("fare_amount") < 0) | (F.col("total_amount") < 0), "negative_amount"),
        F.when(F.col("dropoff_datetime") <= F.col("pickup_datetime"), "not_after_pickup"))


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Trips that lack a key, cost less than nothing or end before they start, with the reasons.

    Both services' trips are read and written once, to two tables that replace their predecessors together:
    ``table=clean``, with all columns, and ``table=quarantine``.
    """
    prepare(spark)
    root = root or releases.default_root(spark, "checked_trips", tables_dir)
    release = releases.new_release(root)
    frames = []
    for service, times in JUDGED.items():
        trips = read_table(spark, tables_dir, f"{service}_trips").withColumnsRenamed({**times, **ZONES})
        frames.append(trips.withColumns({
            "service_type": F.lit(service), **{time: F.col(time).cast("timestamp") for time in times.values()},
            **{zone: F.col(zone).cast("bigint") for zone in ZONES.values()}}))
    trips = union_evolving(frames).withColumn("reasons", invalid_reasons())
    trips.withColumn("table", F.when(F.col("reasons") == "", "clean").otherwise("quarantine")).write.partitionBy("table").parquet(release)
    releases.switch_to(spark, root, release)
    return writers.read_or_empty(spark, f"{release}/table=quarantine", spark.createDataFrame([], QUARANTINE))


QUARANTINE_INVALID_TRIPS_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service_type, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
         CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id, fare_amount, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', CAST(lpep_pickup_datetime AS TIMESTAMP), CAST(lpep_dropoff_datetime AS TIMESTAMP), CAST(PULocationID AS BIGINT),
         CAST(DOLocationID AS BIGINT), fare_amount, total_amount FROM green_trips
)
SELECT *, concat_ws(',',
  CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR pickup_location_id IS NULL OR dropoff_location_id IS NULL
            OR fare_amount IS NULL THEN 'missing_key' END,
  CASE WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount' END,
  CASE WHEN dropoff_datetime <= pickup_datetime THEN 'not_after_pickup' END) AS reasons
FROM trips WHERE reasons <> ''
"""
