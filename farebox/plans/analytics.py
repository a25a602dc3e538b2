"""Analytical queries over raw trips: counts, extremes, rankings and profiles.

Each function takes DataFrames and parameters and returns a lazy DataFrame.
Rankings always carry a total tie-break so a top-k is the same on every run,
and are planned as a bounded top-k (no global sort of the input).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import base_id, route_label
from farebox.functions.keys import surrogate_key
from farebox.functions.measures import money_sum
from farebox.functions.timefns import as_datetime, between_closed, duration, hour_bucket, in_window
from farebox.operators.conform import union_common
from farebox.operators.ranking import top_k


def count_in_window(trips: DataFrame, pickup: str, start, end, extra=None, name: str = "trips") -> DataFrame:
    """Rows with pickup in ``[start, end)`` (and an optional extra predicate)."""
    pred = in_window(pickup, start, end)
    if extra is not None:
        pred = pred & extra
    return trips.filter(pred).agg(F.count(F.lit(1)).alias(name))


def short_trips(green: DataFrame, start, end, max_miles: float = 1.0) -> DataFrame:
    return count_in_window(green, "lpep_pickup_datetime", start, end,
                           F.col("trip_distance") <= max_miles, "short_trips")


def longest_distance_day(green: DataFrame, below: float = 100.0) -> DataFrame:
    per_day = (green.filter(F.col("trip_distance") < below)
               .groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_day"))
               .agg(F.max("trip_distance").alias("max_trip_distance")))
    return top_k(per_day, [F.col("max_trip_distance").desc(), F.col("pickup_day").asc()], 1)


def _zones(zones: DataFrame, prefix: str) -> DataFrame:
    return (zones.select(F.col("LocationID").alias(f"{prefix}_id"),
                         F.col("Zone").alias(f"{prefix}_zone")))


def top_pickup_zone_on_day(green: DataFrame, zones: DataFrame, day) -> DataFrame:
    first = as_datetime(day)
    trips = green.filter(in_window("lpep_pickup_datetime", first, first + _dt.timedelta(days=1)))
    joined = trips.join(_zones(zones, "pu"), F.col("PULocationID") == F.col("pu_id"), "inner")
    sums = joined.groupBy(F.col("pu_zone").alias("pickup_zone")).agg(
        money_sum("total_amount").alias("total_amount"))
    return top_k(sums, [F.col("total_amount").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()], 1)


def top_tip_dropoff_zone(green: DataFrame, zones: DataFrame, pickup_zone: str, start, end) -> DataFrame:
    trips = green.filter(in_window("lpep_pickup_datetime", start, end))
    joined = (trips.join(_zones(zones, "pu"), F.col("PULocationID") == F.col("pu_id"), "inner")
              .filter(F.col("pu_zone") == pickup_zone)
              .join(_zones(zones, "do"), F.col("DOLocationID") == F.col("do_id"), "inner"))
    best = joined.groupBy(F.col("do_zone").alias("dropoff_zone")).agg(F.max("tip_amount").alias("max_tip"))
    return top_k(best, [F.col("max_tip").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()], 1)


def table_profile(yellow: DataFrame) -> DataFrame:
    return yellow.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("PULocationID").alias("distinct_pickup_zones"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
    )


def active_vendors(yellow: DataFrame, lo, hi) -> DataFrame:
    """Distinct vendors with drop-off in ``[lo 00:00, hi 00:00]`` (closed, date literals)."""
    return (yellow.filter(between_closed("tpep_dropoff_datetime", f"{lo} 00:00:00", f"{hi} 00:00:00"))
            .select("VendorID").distinct())


def longest_duration_days(hv: DataFrame, k: int = 10) -> DataFrame:
    per_day = hv.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.max(duration("pickup_datetime", "dropoff_datetime", "minutes")).alias("duration"))
    return top_k(per_day, [F.col("duration").desc_nulls_last(), F.col("pickup_date").asc()], k)


def longest_trip_hours(yellow: DataFrame) -> DataFrame:
    valid = yellow.filter(F.col("tpep_pickup_datetime").isNotNull()
                          & F.col("tpep_dropoff_datetime").isNotNull()
                          & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")))
    return valid.agg(F.max(duration("tpep_pickup_datetime", "tpep_dropoff_datetime", "hours"))
                     .alias("max_duration_hours"))


def busiest_bases(hv: DataFrame, k: int = 5) -> DataFrame:
    counts = hv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, [F.col("trips").desc(), F.col("dispatching_base_num").asc_nulls_last()], k)


def top_routes(hv: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent zone-name pairs; unmatched pairs share one NULL group.

    Counting happens per id pair first (at most 265 x 265 groups after the
    partial aggregate), then names are attached and merged; the per-trip rows
    never meet the dimension.
    """
    pairs = hv.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    named = (pairs.join(_zones(zones, "pu"), F.col("PULocationID") == F.col("pu_id"), "left")
             .join(_zones(zones, "do"), F.col("DOLocationID") == F.col("do_id"), "left"))
    counts = named.groupBy(route_label("pu_zone", "do_zone").alias("pu_do_pair")).agg(
        F.sum("n").alias("trips"))
    return top_k(counts, [F.col("trips").desc(), F.col("pu_do_pair").asc_nulls_last()], k)


def rarest_pickup_zones(yellow: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    per_id = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(_zones(zones, "pu"), F.col("PULocationID") == F.col("pu_id"), "left")
    counts = named.groupBy(F.col("pu_zone").alias("Zone")).agg(F.sum("n").alias("pickup_count"))
    return top_k(counts, [F.col("pickup_count").asc(), F.col("Zone").asc_nulls_last()], k)


def base_id_tags(hv: DataFrame) -> DataFrame:
    return hv.select(
        base_id("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID",
    )


def _quality_counts(raw: DataFrame, service: str, pickup: str, dropoff: str,
                    zone_ids: DataFrame) -> DataFrame:
    """Rule counts of one service: one plain aggregate, and one of row digests for the repeats."""
    # 128 bits of each row are enough to tell repeats, and all that is shuffled.
    digests = raw.select(surrogate_key(raw.schema, raw.columns).alias("digest"))
    repeats = digests.groupBy("digest").agg((F.count(F.lit(1)) - 1).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("repeated_rows"))
    known = (zone_ids.select(F.col("LocationID").alias("_zid"))
             .filter(~F.col("_zid").isin(264, 265)))
    flagged = (raw
               .join(known.withColumnRenamed("_zid", "_pu_ok"), F.col("PULocationID") == F.col("_pu_ok"), "left")
               .join(known.withColumnRenamed("_zid", "_do_ok"), F.col("DOLocationID") == F.col("_do_ok"), "left"))
    pu, do = F.col(pickup), F.col(dropoff)

    return flagged.agg(
        F.lit(service).alias("service_type"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pu.isNull() | do.isNull()).alias("null_times"),
        F.count_if(do <= pu).alias("non_positive_duration"),
        F.count_if(F.col("fare_amount") <= 0).alias("non_positive_fare"),
        F.count_if(F.col("fare_amount").isNull()).alias("null_fare"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("_pu_ok").isNull() | F.col("_do_ok").isNull()).alias("unknown_zone"),
        F.count_if(F.col("payment_type").isNotNull()
                 & ~F.col("payment_type").cast("double").isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("bad_payment"),
    ).join(repeats)


def trip_quality_profile(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    return _quality_counts(yellow, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", zones) \
        .unionByName(_quality_counts(green, "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", zones))


def approx_trips_profile(yellow: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup month: exact trips, HyperLogLog++ distinct zones and routes.

    The sketches merge in partial aggregates, so the cost does not grow with
    the number of distinct values; ``rsd`` 0.01 keeps estimates well inside
    a 5% error bound.
    """
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                   F.struct("PULocationID", "DOLocationID"))
    return (yellow.filter(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(F.trunc(F.col("tpep_pickup_datetime").cast("timestamp"), "month").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("PULocationID", rsd).alias("approx_pickup_zones"),
                 F.approx_count_distinct(route, rsd).alias("approx_routes")))


def hourly_zone_revenue(trips: DataFrame, pickup: str, since) -> DataFrame:
    """Amount and record count per pickup hour and zone since a start time."""
    return (trips.filter(in_window(pickup, since, None))
            .groupBy(hour_bucket(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
            .agg(money_sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records")))


def hourly_service_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame,
                              zones: DataFrame) -> DataFrame:
    """Full outer match of both services per hour and zone, then zone attributes.

    Both sides are already aggregated, so the full outer join shuffles one
    row per (hour, zone) and service, not one per trip.
    """
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, ["hour", "zone"], "full")
    dim = (zones.select(F.col("LocationID").alias("zone"), "Borough",
                        F.col("Zone").alias("zone_name"), "service_zone"))
    return (both.join(dim, "zone", "inner")
            .select("hour", F.col("zone").alias("zone_id"), "green_amount", "green_number_records",
                    "yellow_amount", "yellow_number_records", "Borough", "zone_name", "service_zone"))


REPORT_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


def monthly_revenue_report(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Eight money sums and two means per pickup zone, month and service."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"})
    trips = union_common({"green": g, "yellow": y}, "service_type")
    aggs = [money_sum(src).alias(dst) for src, dst in REPORT_SUMS]
    aggs += [
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    ]
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          F.date_trunc("month", F.col("pickup_datetime").cast("timestamp")).alias("revenue_month"),
                          "service_type")
            .agg(*aggs))
