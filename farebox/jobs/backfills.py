"""Backfill of the daily fare report from monthly trip files, one month after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.timefns import month_starts, next_month
from farebox.jobs import month_files
from farebox.operators import writers
from farebox.operators.quality import ChecksFailed
from farebox.plans import elt
from farebox.session import new_run_dir, path_exists, prepare, read_table

START, END = dt.date(2019, 1, 1), dt.date(2021, 1, 1)
STAGED = ("pickup_datetime timestamp, dropoff_datetime timestamp, pickup_location_id bigint, dropoff_location_id bigint, fare_amount double, "
          "total_amount double, taxi_type string, payment_type bigint, payment_type_name string, pickup_month date")
REPORT = "trip_date date, taxi_type string, payment_type string, trip_count bigint, total_fare double, avg_fare double"


def _observed_write(spark: SparkSession, df: DataFrame, target: str, months: list[dt.date], broken) -> None:
    """Replace ``months`` of a table partitioned by ``pickup_month``; raise if a row written meets ``broken``."""
    check = Observation()
    writers.replace_partitions(spark, df.observe(check, F.count_if(broken).alias("broken")), target, "pickup_month", months, reads_target=False)
    if check.get.get("broken"):
        raise ChecksFailed(f"{check.get['broken']} rows of {target} break their check")


def staged_trips(spark: SparkSession, root: str, months: list[dt.date]) -> DataFrame:
    """One trip per content among those that began in ``months``, whichever month's files hold them.

    Equal trips of one month's files were settled when they were staged. So only trips that lie in another
    month's files, which are few, and those that may equal them are compared here; the others don't move.
    """
    own, strays = (writers.read_or_empty(spark, f"{root}/{table}", spark.createDataFrame([], STAGED))
                   .where(F.col("pickup_month").isin(months)).select(*elt.STAGED_COLUMNS, F.xxhash64(*elt.DEDUPE_KEY).alias("content"))
                   for table in ("staged_trips", "staged_strays"))
    found = strays.select("content")
    rivals = own.join(found, "content", "left_semi").unionByName(strays).drop("content")
    return own.join(found, "content", "left_anti").drop("content").unionByName(elt.one_per_content(rivals))


def run_month(spark: SparkSession, tables_dir: str, root: str, month: dt.date, start: dt.date, end: dt.date, services: tuple[str, ...]) -> None:
    """Load the files of ``month`` and bring staged trips and report up to date for every month in which their trips began.

    Files also hold some trips of other months. These strays are staged apart, by the month of their files, so that no other
    month's trips are written again. A month that a new version of the files leaves keeps an empty folder there: if a run stops
    before its report is written, the next one still knows which months to report.
    """
    rows = month_files.load_month_files(spark, tables_dir, month, next_month(month), services, root).where(
        (F.col("pickup_datetime") >= F.lit(start)) & (F.col("pickup_datetime") < F.lit(end)))
    payments, began, strays = read_table(spark, tables_dir, "payment_types"), F.trunc("pickup_datetime", "month"), f"{root}/staged_strays/file_month={month}"
    held = lambda table: {dt.date.fromisoformat(value) for value in writers.existing_partitions(spark, table, "pickup_month")}
    touched = {row[0] for row in rows.select(began).distinct().collect()} | held(strays) | held(f"{root}/staged_trips") & {month}
    for target, months, wanted in ((f"{root}/staged_trips", touched & {month}, began == F.lit(month)), (strays, touched - {month}, began != F.lit(month))):
        if months:
            staged = elt.stage_by_content(rows.where(wanted), payments, start, end).withColumn("pickup_month", began)
            _observed_write(spark, staged, target, sorted(months), F.col("pickup_datetime").isNull())
    if not touched:
        return
    report = elt.daily_fare_report(staged_trips(spark, root, sorted(touched)), start, end).withColumn("pickup_month", F.trunc("trip_date", "month"))
    _observed_write(spark, report, f"{root}/trips_report", sorted(touched), F.col("trip_count") < 0)


def backfill_fare_report(spark: SparkSession, tables_dir: str, start: dt.date = START, end: dt.date = END,
                         services: tuple[str, ...] = month_files.SERVICES, root: str | None = None, again: bool = False) -> DataFrame:
    """Trips and fares per day, service and payment label after loading, staging and reporting each month in [start, end).

    Tables are kept below ``root``. With the ``root`` of a run that stopped, months already done are left out; ``again`` runs
    them once more, for files that were published again. Absent months are logged.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "backfill_fare_report")
    log = f"{root}/months_done"
    done = {row[0] for row in spark.read.parquet(log).collect()} if path_exists(spark, log) and not again else set()
    for month in month_starts(start, end):
        if month not in done:
            run_month(spark, tables_dir, root, month, start, end, services)
            writers.append(spark.createDataFrame([(month,)], "month date"), log)
    return writers.read_or_empty(spark, f"{root}/trips_report", spark.createDataFrame([], REPORT)).select(
        "trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare")


def fare_report_sql(start: dt.date, end: dt.date) -> str:
    """What a backfill of whole months returns, from all files of the window at once."""
    return f"""
{month_files.newest_files_sql(f"taxi_type IN ('yellow', 'green') AND file_month BETWEEN DATE '{start}' AND DATE '{end}' - 1")}, trips AS (
  SELECT taxi_type, {', '.join(f'{month_files.field_sql(*field)} AS {field[0]}' for field in month_files.FIELDS.items())}
  FROM split WHERE complete
), counted AS (
  SELECT * FROM trips WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
  QUALIFY row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
                             ORDER BY total_amount NULLS LAST, taxi_type, payment_type NULLS LAST) = 1
)
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, coalesce(payment_type_name, 'unknown') AS payment_type, count(*) AS trip_count,
       CAST(sum(CAST(coalesce(fare_amount, 0) AS DECIMAL(18, 6))) AS DOUBLE) AS total_fare,
       CAST(sum(CAST(coalesce(fare_amount, 0) AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS avg_fare
FROM counted LEFT JOIN payment_types ON payment_type = payment_type_id GROUP BY ALL
"""


BACKFILL_FARE_REPORT_SQL = fare_report_sql(START, END)
