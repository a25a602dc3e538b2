"""Windowed ELT runs: ingest, stage and report one run window into a set of tables.

A run writes below a *pipeline root* folder: ``raw_trips`` (appended),
``staged_trips`` (the window's partitions replaced) and ``trips_report``
(the window's dates replaced). Reruns of a window leave staged and report
tables unchanged; consecutive windows build the same tables as one run over
their union.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.timefns import as_datetime, in_window
from farebox.operators import writers
from farebox.operators.quality import Check, ChecksFailed, evaluate, raise_on_failure
from farebox.plans import elt
from farebox.session import new_run_dir, path_exists, prepare, read_table

SERVICES = ("yellow", "green")
RAW_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}


def _raw(spark: SparkSession, tables_dir: str, services) -> dict[str, DataFrame]:
    prepare(spark)
    return {s: read_table(spark, tables_dir, RAW_TABLES[s]) for s in services}


def _utc_now_text() -> str:
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def run_ingest(spark: SparkSession, tables_dir: str, root: str, start, end, services=SERVICES) -> DataFrame:
    """Append every overlapping month to ``root/raw_trips``; returns this run's rows (lazy)."""
    stamp = _utc_now_text()
    rows = elt.ingest_by_content(_raw(spark, tables_dir, services), start, end, stamp)
    writers.append(rows, f"{root}/raw_trips")
    # This run's rows, read back by their run stamp (pushed to the scan).
    return spark.read.parquet(f"{root}/raw_trips").filter(F.col("extracted_at") == stamp)


def _observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def _fail_if(violations: dict[str, int]) -> None:
    failed = [k for k, v in violations.items() if v]
    if failed:
        raise ChecksFailed("failed checks: " + ", ".join(f"{k}={violations[k]}" for k in failed))


def _not_empty_sql(spark: SparkSession, table: DataFrame, root: str) -> str:
    view = f"staged_trips_{abs(hash(root)) % 10**8}"
    table.createOrReplaceTempView(view)
    # 1 when the table has a row: the limit stops the scan at the first row found.
    return f"SELECT COUNT(*) FROM (SELECT 1 FROM {view} LIMIT 1)"


def run_stage(spark: SparkSession, payments: DataFrame, ingested: DataFrame, root: str, start, end,
              enforce: bool = True) -> DataFrame:
    """Replace the window in ``root/staged_trips`` with the deduplicated window rows; returns the table.

    The not-null rule is measured on the rows written (rows outside the
    window were checked when they were written), as an observation of the
    write itself; the table-not-empty rule is a row count the Parquet footers
    answer. Without ``enforce``, both are left to the caller.
    """
    target = f"{root}/staged_trips"
    staged = elt.stage_by_content(ingested, payments, start, end).withColumn(
        "pickup_date", F.to_date("pickup_datetime"))
    staged, obs = _observed(staged, "staged_window", null_pickups=F.count_if(F.col("pickup_datetime").isNull()))
    writers.replace_interval(spark, staged, target, "pickup_date",
                             in_window("pickup_datetime", start, end), elt.window_dates(start, end),
                             covers_partitions=elt.day_aligned(start, end))
    stored = writers.read_or_empty(spark, target, staged)
    if enforce:
        non_empty = spark.sql(_not_empty_sql(spark, stored, root)).first()[0]
        _fail_if({"staging.pickup_datetime.not_null": obs.get.get("null_pickups", 0),
                  "staging.row_count_positive": int(non_empty != 1)})
    return stored


def run_report(spark: SparkSession, staged: DataFrame, root: str, start, end, enforce: bool = True) -> DataFrame:
    """Replace the window's dates in ``root/trips_report``; returns the table.

    Negative counts fail the run, unless ``enforce`` leaves them to the caller.
    """
    target = f"{root}/trips_report"
    dates = elt.window_dates(start, end)
    # The date partition predicate prunes the scan to the window's partitions.
    staged = staged.filter(F.col("pickup_date").isin(dates))
    report, obs = _observed(elt.daily_fare_report(staged, start, end), "report_window",
                            negative_counts=F.count_if(F.col("trip_count") < 0))
    writers.replace_interval(spark, report, target, "trip_date", F.col("trip_date").isin(dates), dates,
                             covers_partitions=True)
    if enforce:
        _fail_if({"report.trip_count.non_negative": obs.get.get("negative_counts", 0)})
    return writers.read_or_empty(spark, target, report)


def run_window(spark: SparkSession, tables_dir: str, root: str, start, end, services=SERVICES) -> None:
    """One full run: ingest, stage and report the window ``[start, end)``."""
    payments = read_table(spark, tables_dir, "payment_types")
    ingested = run_ingest(spark, tables_dir, root, start, end, services)
    staged = run_stage(spark, payments, ingested, root, start, end)
    run_report(spark, staged, root, start, end)


def _staged_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/staged_trips").select(*elt.STAGED_COLUMNS)


def _report_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/trips_report").select(
        "trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare")


DEFAULT_START, DEFAULT_END = "2019-03-15", "2019-05-01"


def ingest_trips_window(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, services=SERVICES) -> DataFrame:
    """The raw table after one ingestion run on an empty target."""
    root = new_run_dir(spark, "ingest_trips_window")
    run_ingest(spark, tables_dir, root, start, end, services)
    return spark.read.parquet(f"{root}/raw_trips")


def stage_trips_window(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, services=SERVICES) -> DataFrame:
    """The staged table after one run of the window."""
    root = new_run_dir(spark, "stage_trips_window")
    payments = read_table(spark, tables_dir, "payment_types")
    ingested = run_ingest(spark, tables_dir, root, start, end, services)
    run_stage(spark, payments, ingested, root, start, end)
    return _staged_table(spark, root)


def daily_fare_report(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, services=SERVICES) -> DataFrame:
    """The daily fare report after one run of the window."""
    root = new_run_dir(spark, "daily_fare_report")
    run_window(spark, tables_dir, root, start, end, services)
    return _report_table(spark, root)


def run_days(spark: SparkSession, tables_dir: str, root: str, days: list[_dt.datetime]) -> list[_dt.date]:
    """Run the pipeline once per day window ``[d, d+1)`` in date order; returns the days run.

    Finished days are recorded in ``root/run_log``; a rerun with the same
    root starts at the first day not yet done.
    """
    log = f"{root}/run_log"
    done = set()
    if path_exists(spark, log):
        done = {r["window_start"] for r in spark.read.parquet(log).select("window_start").collect()}
    ran = []
    for day in sorted(days):
        if day.date() in done:
            continue
        run_window(spark, tables_dir, root, day, day + _dt.timedelta(days=1))
        writers.append(spark.createDataFrame([(day.date(),)], "window_start date"), log)
        ran.append(day.date())
    return ran


def consecutive_window_runs(spark: SparkSession, tables_dir: str, month: str = "2019-03",
                            root: str | None = None) -> DataFrame:
    """Run the pipeline day by day over a month; returns the final report.

    With an existing ``root`` the run resumes at the first day not yet done.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "consecutive_window_runs")
    first = as_datetime(month)
    days = [first + _dt.timedelta(days=i) for i in range(32)]
    run_days(spark, tables_dir, root, [d for d in days if d.month == first.month])
    return _report_table(spark, root)


def trip_asset_checks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The six declared checks of one default windowed run, reported per check.

    The report is stored in ``root/asset_checks`` first; then a failed check fails the run.
    """
    root = root or new_run_dir(spark, "trip_asset_checks")
    payments = read_table(spark, tables_dir, "payment_types")
    ingested = run_ingest(spark, tables_dir, root, DEFAULT_START, DEFAULT_END)
    staged = run_stage(spark, payments, ingested, root, DEFAULT_START, DEFAULT_END, enforce=False)
    fares = run_report(spark, staged, root, DEFAULT_START, DEFAULT_END, enforce=False)
    not_empty = _not_empty_sql(spark, staged, root)
    report = evaluate(spark, {
        "payment_lookup": payments,
        "staging": staged,
        "report": fares,
    }, [
        Check("payment_lookup", "payment_type_id", "not_null"),
        Check("payment_lookup", "payment_type_id", "unique"),
        Check("payment_lookup", "payment_type_name", "not_null"),
        Check("staging", "pickup_datetime", "not_null"),
        Check("staging", None, "custom", query=not_empty, expected=1),
        Check("report", "trip_count", "non_negative"),
    ])
    writers.replace_table(report, f"{root}/asset_checks")
    report = raise_on_failure(spark.read.parquet(f"{root}/asset_checks"))
    return report.select(F.col("model").alias("asset"), F.when(F.col("test_name") == "custom",
                                                              "row_count_positive")
                         .otherwise(F.col("test_name")).alias("check_name"),
                         "column_name", "failures", "passed")


# The id-keyed layout.

def _ids_run(spark: SparkSession, tables_dir: str, root: str, start, end, services=SERVICES) -> DataFrame:
    rows, counts = elt.ingest_with_ids(_raw(spark, tables_dir, services), start, end)
    elt.check_months(counts, list(services), start, end)
    # Ids are fixed once written: staging and reports read the stored rows.
    writers.append(rows, f"{root}/raw_trips_ids")
    return spark.read.parquet(f"{root}/raw_trips_ids")


def ingest_trips_with_ids(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, services=SERVICES) -> DataFrame:
    """Six columns plus a run-unique id, clipped to the window; raises on a missing month."""
    return _ids_run(spark, tables_dir, new_run_dir(spark, "ingest_trips_with_ids"), start, end, services)


def _stage_latest(spark: SparkSession, tables_dir: str, root: str, start, end) -> DataFrame:
    ingested = _ids_run(spark, tables_dir, root, start, end)
    payments = read_table(spark, tables_dir, "payment_types")
    writers.replace_table(elt.stage_latest_by_id(ingested, payments), f"{root}/staged_trips_ids")
    return spark.read.parquet(f"{root}/staged_trips_ids")


def stage_latest_by_trip_id(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Id-keyed staging: one row per trip id with payment labels, replacing the table."""
    return _stage_latest(spark, tables_dir, new_run_dir(spark, "stage_latest_by_trip_id"), start, end)


def daily_volume_report(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Daily trips, passengers and distance from the id-keyed staging, window replaced."""
    root = new_run_dir(spark, "daily_volume_report")
    staged = _stage_latest(spark, tables_dir, root, start, end)
    report = elt.daily_volume_report(staged, start, end)
    dates = elt.window_dates(start, end)
    target = f"{root}/trips_report_volume"
    writers.replace_interval(spark, report, target, "report_date", F.col("report_date").isin(dates), dates,
                             covers_partitions=True)
    table = spark.read.parquet(target).select("report_date", "taxi_type", "payment_type_name",
                                              "total_trips", "total_passengers", "total_distance")
    raise_on_failure(evaluate(spark, {"report": table}, [
        Check("report", c, "non_negative") for c in ("total_trips", "total_passengers", "total_distance")]))
    return table


# Reference SQL (DuckDB dialect) at the default run parameters.

def _window_rows_sql(lo: str, hi: str) -> str:
    return f"""
SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, fare_amount,
       total_amount, 'yellow' AS taxi_type, CAST(payment_type AS BIGINT) AS payment_type,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '{lo}' AND tpep_pickup_datetime < TIMESTAMP '{hi}'
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       total_amount, 'green', CAST(TRUNC(payment_type) AS BIGINT),
       CAST(TRUNC(passenger_count) AS BIGINT), trip_distance
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '{lo}' AND lpep_pickup_datetime < TIMESTAMP '{hi}'
"""


def _staged_sql(lo: str, hi: str) -> str:
    return f"""
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
       total_amount, taxi_type, payment_type, payment_type_name
FROM (
  SELECT w.*, p.payment_type_name,
         row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id,
                                         dropoff_location_id, fare_amount
                            ORDER BY total_amount ASC NULLS LAST, taxi_type ASC NULLS LAST,
                                     payment_type ASC NULLS LAST) AS rn
  FROM ({_window_rows_sql(lo, hi)}) w
  LEFT JOIN payment_types p ON w.payment_type = p.payment_type_id
) r WHERE rn = 1
"""


def _fare_report_sql(lo: str, hi: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type,
       COALESCE(payment_type_name, 'unknown') AS payment_type, COUNT(*) AS trip_count,
       CAST(SUM(CAST(COALESCE(fare_amount, 0) AS DECIMAL(18,6))) AS DOUBLE) AS total_fare,
       CAST(SUM(CAST(COALESCE(fare_amount, 0) AS DECIMAL(18,6))) AS DOUBLE) / COUNT(*) AS avg_fare
FROM ({_staged_sql(lo, hi)}) s
GROUP BY 1, 2, 3
"""


STAGE_TRIPS_WINDOW_SQL = _staged_sql("2019-03-15", "2019-05-01")
DAILY_FARE_REPORT_SQL = _fare_report_sql("2019-03-15", "2019-05-01")
CONSECUTIVE_WINDOW_RUNS_SQL = _fare_report_sql("2019-03-01", "2019-04-01")

TRIP_ASSET_CHECKS_SQL = f"""
SELECT 'payment_lookup' AS asset, 'not_null' AS check_name, 'payment_type_id' AS column_name,
       COUNT(*) FILTER (WHERE payment_type_id IS NULL) AS failures
FROM payment_types
UNION ALL
SELECT 'payment_lookup', 'unique', 'payment_type_id',
       (SELECT COUNT(*) FROM (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL
SELECT 'payment_lookup', 'not_null', 'payment_type_name',
       COUNT(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_types
UNION ALL
SELECT 'staging', 'not_null', 'pickup_datetime',
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM ({STAGE_TRIPS_WINDOW_SQL}) s
UNION ALL
SELECT 'staging', 'row_count_positive', NULL,
       CASE WHEN COUNT(*) > 0 THEN 0 ELSE 1 END FROM ({STAGE_TRIPS_WINDOW_SQL}) s
UNION ALL
SELECT 'report', 'non_negative', 'trip_count',
       COUNT(*) FILTER (WHERE trip_count < 0) FROM ({DAILY_FARE_REPORT_SQL}) r
"""
TRIP_ASSET_CHECKS_SQL = f"SELECT *, failures = 0 AS passed FROM ({TRIP_ASSET_CHECKS_SQL}) c"

DAILY_VOLUME_REPORT_SQL = f"""
SELECT CAST(w.pickup_datetime AS DATE) AS report_date, w.taxi_type, p.payment_type_name,
       COUNT(*) AS total_trips, CAST(SUM(w.passenger_count) AS BIGINT) AS total_passengers,
       CAST(SUM(CAST(w.trip_distance AS DECIMAL(18,6))) AS DOUBLE) AS total_distance
FROM ({_window_rows_sql("2019-03-15", "2019-05-01")}) w
LEFT JOIN payment_types p ON CAST(w.payment_type AS INTEGER) = p.payment_type_id
GROUP BY 1, 2, 3
"""
