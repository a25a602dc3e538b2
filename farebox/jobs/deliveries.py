"""Stored trips and a monthly zone mart, kept current as trip files are published and published again."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.measures import MONEY
from farebox.jobs import month_files
from farebox.operators import writers
from farebox.session import new_run_dir, prepare, read_table
from farebox.sources.files import register_external

APPLIED = "run string, file_name string, published_at timestamp"
TOTALS = "service_type string, revenue_month date, pickup_location_id bigint, amount decimal(38,6), trips bigint, file_name string"
MART = ("service_type string, pickup_location_id bigint, revenue_monthly_total_amount double, total_monthly_trips bigint, "
        "revenue_month date")
MART_COLUMNS = ["service_type", "revenue_month", "pickup_location_id", "revenue_monthly_total_amount", "total_monthly_trips"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return writers.read_or_empty(spark, path, spark.createDataFrame([], schema))


def pending_files(lines: DataFrame, applied: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """The newest version of every file that was published after the version applied last."""
    versions = month_files.file_versions(lines)
    if until is not None:
        versions = versions.where(F.col("published_at") <= F.lit(until))
    newest = versions.groupBy("file_name", "taxi_type").agg(
        F.max_by("names", "published_at").alias("names"), F.max("published_at").alias("published_at"))
    last = applied.groupBy("file_name").agg(F.max("published_at").alias("last"))
    return newest.join(last, "file_name", "left").where("last is null or published_at > last").drop("last")


def apply_deliveries(spark: SparkSession, lines: DataFrame, root: str, until: dt.datetime | None = None) -> list[dt.date]:
    """Bring the tables below ``root`` up to all files published by ``until``; returns the months rewritten.

    ``trips`` and ``file_totals`` have a partition for each file, which its newer version replaces, and
    ``zone_mart`` one for each month. Totals per file make a month's mart rows without a look at
    its trips. A run first notes the months that it will touch and last the files that it applied. So a
    stopped run's files are taken again, and its months are rewritten even if a still newer version has no trips in them.
    """
    applied = _stored(spark, f"{root}/applied", APPLIED)
    files, staged = writers.stage_copy(spark, pending_files(lines, applied, until), "pending-files")
    names, run = [row[0] for row in files.select("file_name").collect()], uuid.uuid4().hex
    if not names:
        return []
    rows = month_files.file_rows(lines, files).where("complete").select(
        F.col("taxi_type").alias("service_type"), "file_name", "published_at", *map(month_files.field, month_files.FIELDS))
    totals, staged_totals = writers.stage_copy(spark, rows.where("pickup_datetime is not null").groupBy(
        "service_type", F.trunc("pickup_datetime", "month").alias("revenue_month"), "pickup_location_id", "file_name").agg(
        F.sum(F.col("total_amount").cast(MONEY)).cast("decimal(38,6)").alias("amount"), F.count("*").alias("trips")), "file-totals")

    stored = _stored(spark, f"{root}/file_totals", TOTALS)
    noted = _stored(spark, f"{root}/touched_months", "run string, revenue_month date")
    months = (stored.join(files, "file_name", "left_semi").select("revenue_month").union(totals.select("revenue_month"))
              .union(noted.join(applied, "run", "left_anti").select("revenue_month")).distinct())
    touched = [row[0] for row in months.collect()]
    writers.append(spark.createDataFrame([(run, month) for month in touched], "run string, revenue_month date"), f"{root}/touched_months")
    writers.replace_partitions(spark, rows, f"{root}/trips", "file_name", names, reads_target=False)
    writers.replace_partitions(spark, totals, f"{root}/file_totals", "file_name", names, reads_target=False)

    current = _stored(spark, f"{root}/file_totals", TOTALS).where(F.col("revenue_month").isin(touched))
    mart = current.groupBy("service_type", "pickup_location_id", "revenue_month").agg(
        F.sum("amount").cast("double").alias("revenue_monthly_total_amount"), F.sum("trips").alias("total_monthly_trips"))
    writers.replace_partitions(spark, mart, f"{root}/zone_mart", "revenue_month", touched, reads_target=False)
    writers.append(files.select(F.lit(run).alias("run"), "file_name", "published_at"), f"{root}/applied")
    for path in (staged, staged_totals):
        writers.remove_own_folder(spark, path.rsplit("/", 1)[0])
    return sorted(touched)


def refresh_mart_by_delivery(spark: SparkSession, tables_dir: str, root: str | None = None, until: dt.datetime | None = None,
                             prefix: str | None = None) -> DataFrame:
    """Monthly revenue and trips per service and pickup zone after all files published so far.

    With the ``root`` of an earlier run, only files published since are applied. With a ``prefix``, the catalog gets the
    tables ``<prefix>_trips`` and ``<prefix>_zone_mart``.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "deliveries")
    apply_deliveries(spark, read_table(spark, tables_dir, "month_file_lines"), root, until)
    if prefix:
        for table in ("trips", "zone_mart"):
            register_external(spark, f"{prefix}_{table}", f"{root}/{table}")
    return _stored(spark, f"{root}/zone_mart", MART).select(MART_COLUMNS)


REFRESH_MART_BY_DELIVERY_SQL = f"""{month_files.newest_files_sql('true')}, trips AS (
  SELECT taxi_type AS service_type, {month_files.field_sql('pickup_datetime', 'timestamp')} AS pickup_datetime,
         {month_files.field_sql('pickup_location_id', 'bigint')} AS pickup_location_id,
         {month_files.field_sql('total_amount', 'double')} AS total_amount
  FROM split WHERE complete
)
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, pickup_location_id,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""
