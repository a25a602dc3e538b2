"""Repeatable monthly loads keyed by a row fingerprint, and backfills over month ranges.

Each load stages one month's batch (truncate and reload), fingerprints every
row, stamps the source file name and appends to the target only the rows
whose fingerprint the target lacks, in one write. A failed load commits no
files, so the target is unchanged; a rerun inserts nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.keys import row_fingerprint
from farebox.functions.timefns import as_datetime, in_window, next_month
from farebox.operators import writers
from farebox.session import new_run_dir, path_exists, prepare, read_table

FINGERPRINT_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                       "DOLocationID", "fare_amount", "trip_distance"]

TARGET_COLUMNS = [
    "unique_row_id", "filename", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
    "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def month_batch(yellow: DataFrame, month: _dt.date) -> DataFrame:
    """One month's batch: rows with pickup in the month, times as timestamps."""
    lo = _dt.datetime(month.year, month.month, 1)
    nm = next_month(month)
    return (yellow.filter(in_window("tpep_pickup_datetime", lo, _dt.datetime(nm.year, nm.month, 1)))
            .withColumns({"tpep_pickup_datetime": F.col("tpep_pickup_datetime").cast("timestamp"),
                          "tpep_dropoff_datetime": F.col("tpep_dropoff_datetime").cast("timestamp")}))


def fingerprinted(batch: DataFrame, file_name: str) -> DataFrame:
    fp = row_fingerprint(batch.schema, FINGERPRINT_COLUMNS)
    return batch.withColumns({"unique_row_id": fp, "filename": F.lit(file_name)}).select(*TARGET_COLUMNS)


def load_month(spark: SparkSession, yellow: DataFrame, month: _dt.date, target: str, staging: str) -> int:
    """Stage one month, then insert its unseen rows into ``target``; returns rows inserted."""
    file_name = f"yellow_tripdata_{month:%Y-%m}.csv"
    # Truncate and reload the staging table for this batch.
    writers.replace_table(fingerprinted(month_batch(yellow, month), file_name), staging)
    batch = spark.read.parquet(staging)
    lo = _dt.datetime(month.year, month.month, 1)
    nm = next_month(month)
    # Equal fingerprints imply equal pickup times, so only the target rows of
    # the batch's month can match; the range reaches the Parquet scan.
    same_month = in_window("tpep_pickup_datetime", lo, _dt.datetime(nm.year, nm.month, 1))
    return writers.insert_new(spark, batch, target, "unique_row_id", target_filter=same_month)


def months_between(start: str, end: str) -> list[_dt.date]:
    """Month starts from ``start`` to ``end`` inclusive (``YYYY-MM``)."""
    s, e = as_datetime(start).date().replace(day=1), as_datetime(end).date().replace(day=1)
    out = []
    while s <= e:
        out.append(s)
        s = next_month(s)
    return out


def backfill(spark: SparkSession, yellow: DataFrame, months: list[_dt.date], root: str) -> None:
    """Load months oldest first; months recorded in ``root/load_log`` are skipped on resume."""
    log = f"{root}/load_log"
    done = set()
    if path_exists(spark, log):
        done = {r["month"] for r in spark.read.parquet(log).collect()}
    for month in sorted(months):
        if month in done:
            continue
        inserted = load_month(spark, yellow, month, f"{root}/yellow_tripdata", f"{root}/staging_yellow")
        writers.append(spark.createDataFrame([(month, inserted)], "month date, inserted bigint"), log)


def merge_month_by_row_hash(spark: SparkSession, tables_dir: str, first: str = "2019-03",
                            second: str = "2019-04") -> DataFrame:
    """Load ``first``, ``first`` again and ``second`` into an empty target; returns the target."""
    prepare(spark)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    root = new_run_dir(spark, "merge_month_by_row_hash")
    for month in (first, first, second):
        load_month(spark, yellow, as_datetime(month).date(), f"{root}/yellow_tripdata",
                   f"{root}/staging_yellow")
    return spark.read.parquet(f"{root}/yellow_tripdata").select(*TARGET_COLUMNS)


def backfill_months_by_hash(spark: SparkSession, tables_dir: str, start: str = "2019-01",
                            end: str = "2020-12", root: str | None = None) -> DataFrame:
    """Backfill ``start`` to ``end`` through the repeatable load; returns the target."""
    prepare(spark)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    root = root or new_run_dir(spark, "backfill_months_by_hash")
    backfill(spark, yellow, months_between(start, end), root)
    return spark.read.parquet(f"{root}/yellow_tripdata").select(*TARGET_COLUMNS)


# Reference SQL (DuckDB dialect).

def _text(col: str, kind: str) -> str:
    if kind == "ts":
        return f"COALESCE(CAST(epoch_us({col}) AS VARCHAR), '')"
    if kind == "num":
        return f"COALESCE(CAST({col} AS VARCHAR), '')"
    return f"COALESCE(CAST({col} AS VARCHAR), '')"


def _loaded_sql(lo: str, hi: str) -> str:
    fp = " || ".join([
        _text("VendorID", "s"), _text("tpep_pickup_datetime", "ts"), _text("tpep_dropoff_datetime", "ts"),
        _text("PULocationID", "s"), _text("DOLocationID", "s"), _text("fare_amount", "num"),
        _text("trip_distance", "num")])
    return f"""
SELECT md5({fp}) AS unique_row_id,
       'yellow_tripdata_' || strftime(tpep_pickup_datetime, '%Y-%m') || '.csv' AS filename,
       VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '{lo}' AND tpep_pickup_datetime < TIMESTAMP '{hi}'
"""


MERGE_MONTH_BY_ROW_HASH_SQL = _loaded_sql("2019-03-01", "2019-05-01")
BACKFILL_MONTHS_BY_HASH_SQL = _loaded_sql("2019-01-01", "2021-01-01")
