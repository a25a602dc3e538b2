"""Planning reports over all services: zone activity, travel times, fleet load, growth and file changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farebox.jobs.warehouse import revenue_mart
from farebox.operators import writers
from farebox.operators.sessions import sessions
from farebox.plans.fhv import stage_fhv
from farebox.session import new_run_dir, prepare, read_table

FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2020, 12, 31)

# Pickup and drop-off columns of the services that publish both.
TRIP_TIMES = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "hvfhv": ("hvfhv_trips", "pickup_datetime", "dropoff_datetime"),
}


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service, times and zones of all trips that publish both times."""
    parts = [read_table(spark, tables_dir, table).select(
        F.lit(service).alias("service_type"), F.col(pickup).cast("timestamp").alias("pickup"),
        F.col(dropoff).cast("timestamp").alias("dropoff"),
        F.col("PULocationID").cast("bigint").alias("pickup_location_id"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_location_id"))
        for service, (table, pickup, dropoff) in TRIP_TIMES.items()]
    return parts[0].union(parts[1]).union(parts[2])


def zone_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone and day of 2019 and 2020 over all four services, days without any included.

    Stored as a table partitioned by month.
    """
    prepare(spark)
    fhv, _ = stage_fhv(read_table(spark, tables_dir, "fhv_csv_lines"))
    pickups = _trips(spark, tables_dir).select("service_type", "pickup", "pickup_location_id").union(
        fhv.select(F.lit("fhv"), "pickup_datetime", F.col("pickup_location_id").cast("bigint")))
    services = ["yellow", "green", "hvfhv", "fhv"]
    counts = pickups.groupBy(F.col("pickup_location_id").alias("location_id"), F.to_date("pickup").alias("activity_date")).agg(
        *[F.count_if(F.col("service_type") == s).alias(f"{s}_trips") for s in services])
    days = F.sequence(F.lit(FIRST_DAY), F.lit(LAST_DAY))
    grid = read_table(spark, tables_dir, "taxi_zones").select(
        F.col("LocationID").cast("bigint").alias("location_id"), F.explode(days).alias("activity_date"),
        F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))
    filled = grid.join(counts, ["location_id", "activity_date"], "left").fillna(0, [f"{s}_trips" for s in services])
    filled = filled.withColumn("total_trips", sum(F.col(f"{s}_trips") for s in services))
    path = new_run_dir(spark, "zone_day_activity") + "/zone_day_activity"
    writers.write_parquet(filled.withColumn("month", F.date_format("activity_date", "yyyy-MM")), path, partition_by=["month"])
    return spark.read.parquet(path).select(*filled.columns)


def travel_time_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with their median and 90th percentile duration for every pair of zones, both as observed."""
    prepare(spark)
    trips = _trips(spark, tables_dir).where("dropoff > pickup").withColumn(
        "seconds", F.unix_seconds("dropoff") - F.unix_seconds("pickup"))
    return trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("median_seconds"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("p90_seconds"))


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most trips under way at one instant, per service and day, and the first such instant.

    Starts and ends are summed per instant first. Each day then runs on its own
    from the trips carried over midnight, which follow from the daily totals.
    """
    prepare(spark)
    trips = _trips(spark, tables_dir).where(
        F.col("dropoff") > F.col("pickup")).where(f"pickup >= '{FIRST_DAY}' and pickup < '{LAST_DAY + dt.timedelta(1)}'")
    changes = trips.select("service_type", F.explode(F.array(
        F.struct(F.col("pickup").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("service_type", "c.*")
    midnights = spark.createDataFrame([(s,) for s in TRIP_TIMES], "service_type string").select(
        "service_type", F.explode(F.sequence(F.lit(FIRST_DAY), F.lit(LAST_DAY))).alias("day")).select(
        "service_type", F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("change"))
    instants = changes.union(midnights).groupBy("service_type", F.to_date("at").alias("trip_day"), "at").agg(F.sum("change").alias("change"))
    before = W.partitionBy("service_type").orderBy("trip_day").rowsBetween(W.unboundedPreceding, -1)  # one row a day
    carried = instants.groupBy("service_type", "trip_day").agg(F.sum("change").alias("change")).select(
        "service_type", "trip_day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = W.partitionBy("service_type", "trip_day").orderBy("at")
    running = instants.withColumn("running", F.sum("change").over(so_far)).groupBy("service_type", "trip_day").agg(
        F.max(F.struct("running", (-F.unix_micros("at")).alias("earliest"))).alias("top"))
    return running.join(carried, ["service_type", "trip_day"]).select(
        "service_type", "trip_day", (F.col("top.running") + F.col("carried")).alias("peak_trips"),
        F.timestamp_micros(-F.col("top.earliest")).alias("peak_time")).where(
        (F.col("peak_trips") > 0) & (F.col("trip_day") <= F.lit(LAST_DAY)))


def shared_ride_potential(spark: SparkSession, tables_dir: str, max_wait_seconds: int = 300) -> DataFrame:
    """Trips of every route, and the most pairs of them that could have shared a car, each trip in one pair at most.

    Two trips can share if they are picked up at most ``max_wait_seconds`` apart. In a run of pickups without a longer
    pause, neighbours can be paired until at most one trip is left over. Trips that a service lists twice count once.
    """
    prepare(spark)
    trips = _trips(spark, tables_dir).where("dropoff > pickup").distinct()
    route = ["pickup_location_id", "dropoff_location_id"]
    return sessions(trips, route, "pickup", max_wait_seconds).groupBy(*route).agg(
        F.sum("num_events").alias("trips"), F.sum(F.expr("num_events div 2")).alias("shared_rides"))


def borough_revenue_growth(spark: SparkSession, tables_dir: str, mart_path: str | None = None) -> DataFrame:
    """Monthly revenue per service and pickup borough beside the same month a year earlier.

    Reads the stored mart, at ``mart_path`` if given.
    """
    monthly = revenue_mart(spark, tables_dir, mart_path).groupBy("service_type", "pickup_borough", "revenue_month").agg(
        F.sum("revenue_monthly_total_amount").alias("revenue"), F.sum("total_monthly_trips").alias("trips"))
    earlier = monthly.select(F.col("service_type").alias("s"), F.col("pickup_borough").alias("b"),
                             F.add_months("revenue_month", 12).alias("m"), F.col("revenue").alias("revenue_year_before"))
    same = ((F.col("s") == F.col("service_type")) & F.col("b").eqNullSafe(F.col("pickup_borough"))
            & (F.col("m") == F.col("revenue_month")))
    change = 100 * (F.col("revenue") - F.col("revenue_year_before")) / F.col("revenue_year_before")
    return monthly.join(earlier, same, "left").drop("s", "b", "m").withColumn(
        "growth_pct", F.when(F.abs("revenue_year_before") >= 0.005, change))


def republished_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept, withdrawn and added by each file version that follows an earlier one of the same name."""
    prepare(spark)
    lines = read_table(spark, tables_dir, "month_file_lines")
    in_order = W.partitionBy("file_name").orderBy("published_at")  # one row a version
    versions = lines.select("file_name", "published_at").distinct().select(
        "*", F.lag("published_at").over(in_order).alias("previous_published_at")).where("previous_published_at is not null")
    texts = lines.where("line_no > 1").groupBy("file_name", "published_at", "line").agg(F.count(F.lit(1)).alias("n"))
    now = texts.join(versions, ["file_name", "published_at"]).select("file_name", "published_at", "line", F.lit(0).alias("a"), F.col("n").alias("b"))
    then = texts.withColumnRenamed("published_at", "previous_published_at").join(
        versions, ["file_name", "previous_published_at"]).select("file_name", "published_at", "line", F.col("n").alias("a"), F.lit(0).alias("b"))
    changes = now.union(then).groupBy("file_name", "published_at", "line").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).groupBy(
        "file_name", "published_at").agg(F.sum(F.least("a", "b")).alias("kept_lines"),
                                         F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("withdrawn_lines"),
                                         F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("added_lines"))
    return versions.join(changes, ["file_name", "published_at"], "left").fillna(0)


_ALL_TRIPS = """
  SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS d FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID FROM green_trips
  UNION ALL SELECT 'hvfhv', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips
"""

TRAVEL_TIME_MATRIX_SQL = f"""
WITH t AS (SELECT *, epoch_us(dropoff) // 1000000 - epoch_us(pickup) // 1000000 AS s FROM ({_ALL_TRIPS}) WHERE dropoff > pickup)
SELECT pu::BIGINT AS pickup_location_id, d::BIGINT AS dropoff_location_id, count(*) AS trips,
       quantile_disc(s, 0.5) AS median_seconds, quantile_disc(s, 0.9) AS p90_seconds
FROM t GROUP BY ALL
"""

TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT * FROM ({_ALL_TRIPS}) WHERE dropoff > pickup AND pickup >= '2019-01-01' AND pickup < '2021-01-01'),
c AS (
  SELECT service_type, pickup AS instant, 1 AS n FROM t UNION ALL SELECT service_type, dropoff, -1 FROM t
  UNION ALL SELECT s, day, 0 FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) g(day),
            (VALUES ('yellow'), ('green'), ('hvfhv')) v(s)),
r AS (SELECT service_type, instant, sum(sum(n)) OVER (PARTITION BY service_type ORDER BY instant) AS running FROM c GROUP BY service_type, instant),
k AS (SELECT *, row_number() OVER (PARTITION BY service_type, instant::DATE ORDER BY running DESC, instant) AS place FROM r)
SELECT service_type, instant::DATE AS trip_day, running::BIGINT AS peak_trips, instant AS peak_time
FROM k WHERE place = 1 AND running > 0 AND instant < '2021-01-01'
"""

SHARED_RIDE_POTENTIAL_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({_ALL_TRIPS}) WHERE dropoff > pickup),
p AS (SELECT pu, d, pickup, lag(pickup) OVER (PARTITION BY pu, d ORDER BY pickup) AS before FROM t),
r AS (SELECT pu, d, count(*) FILTER (before IS NULL OR pickup > before + INTERVAL 5 MINUTE) OVER (PARTITION BY pu, d ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS run FROM p),
n AS (SELECT pu, d, run, count(*) AS trips FROM r GROUP BY ALL)
SELECT pu::BIGINT AS pickup_location_id, d::BIGINT AS dropoff_location_id, sum(trips)::BIGINT AS trips, sum(trips // 2)::BIGINT AS shared_rides
FROM n GROUP BY ALL
"""

REPUBLISHED_FILE_CHANGES_SQL = """
WITH v AS (SELECT file_name, published_at, lag(published_at) OVER (PARTITION BY file_name ORDER BY published_at) AS previous_published_at
           FROM (SELECT DISTINCT file_name, published_at FROM month_file_lines)),
n AS (SELECT file_name, published_at, line, row_number() OVER (PARTITION BY file_name, published_at, line) AS copy
      FROM month_file_lines WHERE line_no > 1),
w AS (
  SELECT v.*, (SELECT count(*) FROM n a JOIN n b USING (file_name, line, copy)
               WHERE a.file_name = v.file_name AND a.published_at = v.previous_published_at AND b.published_at = v.published_at) AS kept_lines,
         (SELECT count(*) FROM n WHERE n.file_name = v.file_name AND n.published_at = v.previous_published_at) AS before,
         (SELECT count(*) FROM n WHERE n.file_name = v.file_name AND n.published_at = v.published_at) AS after
  FROM v WHERE previous_published_at IS NOT NULL)
SELECT file_name, published_at, previous_published_at, kept_lines, before - kept_lines AS withdrawn_lines, after - kept_lines AS added_lines
FROM w
"""
