"""Windowed ELT: ingest monthly trip files, stage a run window, build daily reports.

Two layouts of the same pipeline are supported:

* **by content** — every column, normalised names, lineage; staging clips
  to the window and keeps one trip per (pickup, drop-off, zones, fare);
* **by id** — six columns plus a run-unique ``trip_id``; staging keeps the
  latest pickup per id.

A month's file of a service is that service's rows with pickup in the
month, so ingestion is one pruned scan per service rather than one read per
month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import period_file_name
from farebox.functions.measures import money_mean_null_as_zero, money_sum
from farebox.functions.timefns import as_datetime, in_window, month_starts, next_month
from farebox.operators.conform import normalize_names, rename_aliases, union_evolving
from farebox.operators.ranking import first_per_key, first_per_key_combined
from farebox.sources.files import with_row_ids

# Normalised service-specific names mapped onto shared ones.
ALIASES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

DEDUPE_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
              "fare_amount"]

STAGED_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                  "fare_amount", "total_amount", "taxi_type", "payment_type", "payment_type_name"]


class MissingMonth(RuntimeError):
    """A month inside the run window has no data for a service."""


def window_months(start, end) -> tuple[list[_dt.date], _dt.datetime | None, _dt.datetime | None]:
    months = month_starts(start, end)
    if not months:
        return months, None, None
    lo = _dt.datetime(months[0].year, months[0].month, 1)
    hi_d = next_month(months[-1])
    return months, lo, _dt.datetime(hi_d.year, hi_d.month, 1)


def ingest_by_content(raw_by_service: dict[str, DataFrame], start, end, extracted_at: str) -> DataFrame:
    """All rows of every month overlapping ``[start, end)``, not clipped, with lineage."""
    months, lo, hi = window_months(start, end)
    frames = []
    for service, raw in raw_by_service.items():
        df = rename_aliases(normalize_names(raw), ALIASES)
        if "pickup_datetime" not in df.columns:
            raise ValueError(f"{service}: no pickup_datetime column after renaming")
        df = df.withColumns({"pickup_datetime": F.col("pickup_datetime").cast("timestamp"),
                             "dropoff_datetime": F.col("dropoff_datetime").cast("timestamp")})
        if not months:
            df = df.limit(0)
        else:
            df = df.filter(in_window("pickup_datetime", lo, hi))
        frames.append(df.withColumns({
            "taxi_type": F.lit(service),
            "source_url": period_file_name(service, F.trunc("pickup_datetime", "month")),
        }))
    out = union_evolving(frames)
    lineage = ["taxi_type", "source_url"]
    return out.select(*[c for c in out.columns if c not in lineage], *lineage,
                      F.lit(extracted_at).alias("extracted_at"))


def stage_by_content(ingested: DataFrame, payments: DataFrame, start, end) -> DataFrame:
    """Clip to the window, label payments, keep one row per trip content."""
    clipped = ingested.filter(in_window("pickup_datetime", start, end)).withColumn(
        "payment_type", F.col("payment_type").cast("bigint"))
    labels = (payments.select(F.col("payment_type_id").cast("bigint").alias("_pid"),
                              "payment_type_name"))
    labelled = clipped.join(labels, F.col("payment_type") == F.col("_pid"), "left").select(*STAGED_COLUMNS)
    return one_per_content(labelled)


def one_per_content(labelled: DataFrame) -> DataFrame:
    """Of trips equal in pickup, drop-off, zones and fare, the one with the smallest
    total, then service, then payment code, NULLs last."""
    # The label follows from the payment code, so rows equal on the order
    # columns are equal on every kept column and either may survive.
    return first_per_key_combined(labelled, DEDUPE_KEY, [("total_amount", "asc"), ("taxi_type", "asc"),
                                                         ("payment_type", "asc")])


def daily_fare_report(staged: DataFrame, start, end) -> DataFrame:
    """Trips, total fare and mean fare (NULL fare as 0) per date, service and label."""
    return (staged.filter(in_window("pickup_datetime", start, end))
            .groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                     F.coalesce("payment_type_name", F.lit("unknown")).alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 money_sum(F.coalesce("fare_amount", F.lit(0.0))).alias("total_fare"),
                 money_mean_null_as_zero("fare_amount").alias("avg_fare")))


def ingest_with_ids(raw_by_service: dict[str, DataFrame], start, end) -> tuple[DataFrame, DataFrame]:
    """``(rows, month_counts)``: six columns clipped to the window plus an id that reruns over the same files repeat.

    ``month_counts`` has one row per service and month present, for the
    missing-month check.
    """
    frames = []
    for service, raw in with_row_ids(raw_by_service, "trip_id").items():
        df = rename_aliases(normalize_names(raw), ALIASES)
        frames.append(df.filter(in_window("pickup_datetime", start, end)).select(
            "trip_id",
            F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
            F.col("dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
            F.col("passenger_count").cast("bigint").alias("passenger_count"),
            F.col("trip_distance").cast("double").alias("trip_distance"),
            F.lit(service).alias("taxi_type"),
            F.col("payment_type").cast("int").alias("payment_type_id"),
        ))
    rows = union_evolving(frames)
    counts = rows.groupBy("taxi_type", F.trunc("pickup_datetime", "month").alias("month")).count()
    return rows, counts


def check_months(counts: DataFrame, services: list[str], start, end) -> None:
    """Raise :class:`MissingMonth` when a service has no rows in a month of the window."""
    present = {(r["taxi_type"], r["month"]) for r in counts.collect()}
    months = month_starts(start, end)
    missing = [(s, m.isoformat()) for s in services for m in months if (s, m) not in present]
    if missing:
        raise MissingMonth(f"no data for {missing}")


def stage_latest_by_id(ingested: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per trip id: latest pickup, then smallest drop-off, then service."""
    latest = first_per_key(ingested, ["trip_id"], [F.col("pickup_datetime").desc_nulls_last(),
                                                   F.col("dropoff_datetime").asc_nulls_last(),
                                                   F.col("taxi_type").asc_nulls_last()])
    labels = payments.select(F.col("payment_type_id").alias("_pid"), "payment_type_name")
    return (latest.join(labels, F.col("payment_type_id") == F.col("_pid"), "left")
            .select("trip_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                    "trip_distance", "taxi_type", "payment_type_name"))


def daily_volume_report(staged: DataFrame, start, end) -> DataFrame:
    """Trips, passengers and distance per date, service and label (NULL label kept)."""
    return (staged.filter(in_window("pickup_datetime", start, end))
            .groupBy(F.to_date("pickup_datetime").alias("report_date"), "taxi_type", "payment_type_name")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 F.sum("trip_distance").alias("total_distance")))


def window_dates(start, end) -> list[_dt.date]:
    """Calendar dates that overlap ``[start, end)``."""
    s, e = as_datetime(start), as_datetime(end)
    out, d = [], s.date()
    while _dt.datetime(d.year, d.month, d.day) < e:
        out.append(d)
        d += _dt.timedelta(days=1)
    return out


def day_aligned(start, end) -> bool:
    """Whether both window bounds fall on midnight, so the window covers whole days."""
    midnight = _dt.time(0, 0)
    return as_datetime(start).time() == midnight and as_datetime(end).time() == midnight
