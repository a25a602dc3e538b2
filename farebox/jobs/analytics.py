"""Analytical jobs over the landed trip tables, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import writers
from farebox.plans import analytics as an
from farebox.session import new_run_dir, prepare, read_table


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, n) for n in names]


SERVICE_TABLES = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime"),
    "green": ("green_trips", "lpep_pickup_datetime"),
    "hvfhv": ("hvfhv_trips", "pickup_datetime"),
}


def short_trips_count(spark: SparkSession, tables_dir: str, start: str = "2019-11-01",
                      end: str = "2019-12-01") -> DataFrame:
    """Green trips of at most one mile picked up in ``[start, end)``."""
    (green,) = _read(spark, tables_dir, "green_trips")
    return an.short_trips(green, start, end)


def longest_distance_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup day of the longest green trip under 100 miles."""
    (green,) = _read(spark, tables_dir, "green_trips")
    return an.longest_distance_day(green)


def top_pickup_zone_on_day(spark: SparkSession, tables_dir: str, day: str = "2019-11-18") -> DataFrame:
    """Pickup zone name with the largest green total amount on one day."""
    green, zones = _read(spark, tables_dir, "green_trips", "taxi_zones")
    return an.top_pickup_zone_on_day(green, zones, day)


def top_tip_dropoff_zone(spark: SparkSession, tables_dir: str, pickup_zone: str = "Oriole Landing",
                         start: str = "2019-11-01", end: str = "2019-12-01") -> DataFrame:
    """Drop-off zone with the largest single tip from one pickup zone in a month."""
    green, zones = _read(spark, tables_dir, "green_trips", "taxi_zones")
    return an.top_tip_dropoff_zone(green, zones, pickup_zone, start, end)


def trips_in_period(spark: SparkSession, tables_dir: str, service: str = "yellow",
                    start: str = "2020-01-01", end: str = "2021-01-01") -> DataFrame:
    """Trips of one service by pickup time in ``[start, end)``, not by file."""
    table, pickup = SERVICE_TABLES[service]
    (trips,) = _read(spark, tables_dir, table)
    return an.count_in_window(trips, pickup, start, end)


def trips_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct pickup zones and zero-fare trips of the yellow table."""
    (yellow,) = _read(spark, tables_dir, "yellow_trips")
    return an.table_profile(yellow)


def active_vendors_in_range(spark: SparkSession, tables_dir: str, lo: str = "2019-03-01",
                            hi: str = "2019-03-15") -> DataFrame:
    """Distinct vendors with a drop-off between two date literals (closed)."""
    (yellow,) = _read(spark, tables_dir, "yellow_trips")
    return an.active_vendors(yellow, lo, hi)


def longest_duration_days(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Pickup days ranked by their longest high-volume trip, in minutes."""
    (hv,) = _read(spark, tables_dir, "hvfhv_trips")
    return an.longest_duration_days(hv, k)


def longest_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest positive yellow trip duration in hours."""
    (yellow,) = _read(spark, tables_dir, "yellow_trips")
    return an.longest_trip_hours(yellow)


def busiest_bases(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Dispatching bases with the most high-volume trips."""
    (hv,) = _read(spark, tables_dir, "hvfhv_trips")
    return an.busiest_bases(hv, k)


def top_routes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most frequent pickup / drop-off zone name pairs of high-volume trips."""
    hv, zones = _read(spark, tables_dir, "hvfhv_trips", "taxi_zones")
    return an.top_routes(hv, zones, k)


def rarest_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Pickup zone names with the fewest yellow pickups."""
    yellow, zones = _read(spark, tables_dir, "yellow_trips", "taxi_zones")
    return an.rarest_pickup_zones(yellow, zones, k)


def base_id_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded base id and pickup / drop-off dates of every high-volume trip."""
    (hv,) = _read(spark, tables_dir, "hvfhv_trips")
    return an.base_id_tags(hv)


def trip_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations per service in the raw trips."""
    yellow, green, zones = _read(spark, tables_dir, "yellow_trips", "green_trips", "taxi_zones")
    return an.trip_quality_profile(yellow, green, zones)


def approx_trips_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips, approximate distinct pickup zones and routes."""
    (yellow,) = _read(spark, tables_dir, "yellow_trips")
    return an.approx_trips_profile(yellow)


def _hourly(spark: SparkSession, tables_dir: str, service: str, since: str) -> DataFrame:
    table, pickup = SERVICE_TABLES[service]
    (trips,) = _read(spark, tables_dir, table)
    return an.hourly_zone_revenue(trips, pickup, since)


def hourly_zone_revenue(spark: SparkSession, tables_dir: str, service: str = "green",
                        since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Revenue and trips per pickup hour and zone of one service, written as a report."""
    path = new_run_dir(spark, "hourly_zone_revenue") + f"/{service}"
    writers.replace_table(_hourly(spark, tables_dir, service, since), path)
    return spark.read.parquet(path)


def hourly_service_comparison(spark: SparkSession, tables_dir: str,
                              since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly zone revenue side by side with zone attributes, written."""
    (zones,) = _read(spark, tables_dir, "taxi_zones")
    combined = an.hourly_service_comparison(_hourly(spark, tables_dir, "green", since),
                                            _hourly(spark, tables_dir, "yellow", since), zones)
    path = new_run_dir(spark, "hourly_service_comparison") + "/revenue_hourly"
    writers.replace_table(combined, path)
    return spark.read.parquet(path)


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per zone and service, written as one Parquet file."""
    green, yellow = _read(spark, tables_dir, "green_trips", "yellow_trips")
    path = new_run_dir(spark, "monthly_revenue_report") + "/report"
    writers.write_parquet(an.monthly_revenue_report(green, yellow), path, mode="overwrite", files=1)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the jobs above, at their default parameters.

SHORT_TRIPS_COUNT_SQL = """
SELECT COUNT(*) AS short_trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
  AND trip_distance <= 1
"""

LONGEST_DISTANCE_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, MAX(trip_distance) AS max_trip_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC, pickup_day ASC LIMIT 1
"""

TOP_PICKUP_ZONE_ON_DAY_SQL = """
SELECT z.Zone AS pickup_zone, CAST(SUM(CAST(g.total_amount AS DECIMAL(18,6))) AS DOUBLE) AS total_amount
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-11-18' AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-19'
GROUP BY 1 ORDER BY total_amount DESC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT d.Zone AS dropoff_zone, MAX(g.tip_amount) AS max_tip
FROM green_trips g
JOIN taxi_zones p ON g.PULocationID = p.LocationID
JOIN taxi_zones d ON g.DOLocationID = d.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2019-12-01'
  AND p.Zone = 'Oriole Landing'
GROUP BY 1 ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 1
"""

TRIPS_IN_PERIOD_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-01-01'
"""

TRIPS_TABLE_PROFILE_SQL = """
SELECT COUNT(*) AS row_count, COUNT(DISTINCT PULocationID) AS distinct_pickup_zones,
       COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips
FROM yellow_trips
"""

ACTIVE_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-15 00:00:00'
"""

LONGEST_DURATION_DAYS_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       MAX(CAST(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)) AS DOUBLE) / 60.0) AS duration
FROM hvfhv_trips GROUP BY 1
ORDER BY duration DESC NULLS LAST, pickup_date ASC LIMIT 10
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT MAX(CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) AS DOUBLE) / 3600.0) AS max_duration_hours
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime > tpep_pickup_datetime
"""

BUSIEST_BASES_SQL = """
SELECT dispatching_base_num, COUNT(*) AS trips FROM hvfhv_trips
GROUP BY 1 ORDER BY trips DESC, dispatching_base_num ASC NULLS LAST LIMIT 5
"""

TOP_ROUTES_SQL = """
SELECT p.Zone || ' / ' || d.Zone AS pu_do_pair, COUNT(*) AS trips
FROM hvfhv_trips h
LEFT JOIN taxi_zones p ON h.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON h.DOLocationID = d.LocationID
GROUP BY 1 ORDER BY trips DESC, pu_do_pair ASC NULLS LAST LIMIT 5
"""

RAREST_PICKUP_ZONES_SQL = """
SELECT z.Zone AS Zone, COUNT(*) AS pickup_count
FROM yellow_trips y LEFT JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY 1 ORDER BY pickup_count ASC, Zone ASC NULLS LAST LIMIT 10
"""

BASE_ID_TAGS_SQL = """
WITH n AS (
  SELECT TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) AS n, pickup_datetime,
         dropoff_datetime, PULocationID, DOLocationID
  FROM hvfhv_trips
)
SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM n
"""


def _quality_sql(service: str, table: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT '{service}' AS service_type, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE {pickup} IS NULL OR {dropoff} IS NULL) AS null_times,
       COUNT(*) FILTER (WHERE {dropoff} <= {pickup}) AS non_positive_duration,
       COUNT(*) FILTER (WHERE fare_amount <= 0) AS non_positive_fare,
       COUNT(*) FILTER (WHERE fare_amount IS NULL) AS null_fare,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID NOT IN (264, 265))
                           OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID NOT IN (264, 265))
                           OR PULocationID IS NULL OR DOLocationID IS NULL) AS unknown_zone,
       COUNT(*) FILTER (WHERE payment_type IS NOT NULL AND CAST(payment_type AS DOUBLE) NOT IN (1, 2, 3, 4, 5)) AS bad_payment,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
FROM {table}
"""


TRIP_QUALITY_PROFILE_SQL = (
    _quality_sql("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    + " UNION ALL "
    + _quality_sql("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")
)


def _hourly_sql(table: str, pickup: str) -> str:
    return f"""
SELECT date_trunc('hour', {pickup}) AS hour, PULocationID AS zone,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE) AS amount, COUNT(*) AS number_records
FROM {table} WHERE {pickup} >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""


HOURLY_ZONE_REVENUE_SQL = _hourly_sql("green_trips", "lpep_pickup_datetime")

HOURLY_SERVICE_COMPARISON_SQL = f"""
WITH g AS ({_hourly_sql("green_trips", "lpep_pickup_datetime")}),
     y AS ({_hourly_sql("yellow_trips", "tpep_pickup_datetime")}),
     b AS (
       SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone,
              g.amount AS green_amount, g.number_records AS green_number_records,
              y.amount AS yellow_amount, y.number_records AS yellow_number_records
       FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT b.hour, b.zone AS zone_id, green_amount, green_number_records, yellow_amount,
       yellow_number_records, z.Borough, z.Zone AS zone_name, z.service_zone
FROM b JOIN taxi_zones z ON b.zone = z.LocationID
"""

_REPORT_COLUMNS = [
    ("fare_amount", "revenue_monthly_fare"), ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"), ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]

MONTHLY_REVENUE_REPORT_SQL = f"""
WITH t AS (
  SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, 'green' AS service_type FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, passenger_count, trip_distance, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, 'yellow' FROM yellow_trips)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       {", ".join(f"CAST(SUM(CAST({s} AS DECIMAL(18,6))) AS DOUBLE) AS {d}" for s, d in _REPORT_COLUMNS)},
       AVG(CAST(passenger_count AS DOUBLE)) AS avg_monthly_passenger_count,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,6))) AS DOUBLE) / COUNT(trip_distance) AS avg_monthly_trip_distance
FROM t GROUP BY 1, 2, 3
"""
