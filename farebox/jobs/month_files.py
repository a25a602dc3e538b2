"""Monthly trip files landed as lines: one typed table for a window of months, and an inventory of what arrived."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_run_dir, prepare, read_table
from farebox.sources.csv_lines import TIME_PATTERN

START, END, SERVICES = dt.date(2019, 3, 15), dt.date(2019, 7, 10), ("yellow", "green")

# Columns of the loaded table that come from the files, with their types.
FIELDS = {
    "vendorid": "bigint", "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp", "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint", "passenger_count": "bigint", "trip_distance": "double", "payment_type": "bigint",
    "fare_amount": "double", "tip_amount": "double", "total_amount": "double", "congestion_surcharge": "double",
}
SCHEMA = "taxi_type string, file_name string, " + ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
WHOLE_NUMBER = r"^\s*([+-]?\d+)(\.0*)?\s*$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def field_name(name: Column) -> Column:
    """The table's name for a header field, however a month spells it."""
    name = F.lower(F.replace(F.regexp_replace(F.trim(name), "[ -]", "_"), F.lit("__"), F.lit("_")))
    name = F.regexp_replace(name, "^(tpep|lpep)_", "")
    return (F.when(name.isin("pulocationid", "pu_location_id"), "pickup_location_id")
            .when(name.isin("dolocationid", "do_location_id"), "dropoff_location_id").otherwise(name))


def typed(text: Column, kind: str) -> Column:
    """``text`` as a value of type ``kind``; NULL where it can't be read as one."""
    if kind == "timestamp":
        return F.try_to_timestamp(text, F.lit(TIME_PATTERN))
    if kind == "bigint":
        return F.regexp_extract(text, WHOLE_NUMBER, 1).try_cast("bigint")
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def expected_months(spark: SparkSession, start: dt.date, end: dt.date, services: tuple[str, ...]) -> DataFrame:
    """``(taxi_type, file_month)`` for each service and month that overlaps [start, end)."""
    names = spark.createDataFrame([(s,) for s in dict.fromkeys(services)], "taxi_type string")
    if start >= end:
        return names.select("taxi_type", F.lit(start).alias("file_month")).limit(0)
    last = end - dt.timedelta(days=1)
    months = F.sequence(F.lit(start.replace(day=1)), F.lit(last.replace(day=1)), F.expr("interval 1 month"))
    return names.select("taxi_type", F.explode(months).alias("file_month"))


def file_versions(lines: DataFrame) -> DataFrame:
    """One row per file and publication: its service, month and field names. Only header lines are read."""
    parts = r"^([^_]+)_tripdata_(\d{4}-\d{2})"
    return lines.where("line_no = 1").select(
        "file_name", "published_at", F.regexp_extract("file_name", parts, 1).alias("taxi_type"),
        F.concat(F.regexp_extract("file_name", parts, 2), F.lit("-01")).try_cast("date").alias("file_month"),
        F.transform(F.split("line", ","), field_name).alias("names"))


def published_files(lines: DataFrame, months: DataFrame) -> DataFrame:
    """One row per file of ``months``: its newest version, that version's field names, and how many versions arrived."""
    return file_versions(lines).join(months, ["taxi_type", "file_month"]).groupBy("taxi_type", "file_month", "file_name").agg(
        F.max("published_at").alias("published_at"), F.count_distinct("published_at").alias("versions"),
        F.max_by("names", "published_at").alias("names"))


def file_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines after the header of each file's newest version, split, with ``complete`` for the right number of fields.

    ``files`` has one row per file, so it goes to the lines, which stay where they are.
    """
    return lines.where("line_no > 1").join(F.broadcast(files), ["file_name", "published_at"]).withColumn(
        "values", F.split("line", ",", -1)).withColumn("complete", F.size("values") == F.size("names"))


def field(name: str) -> Column:
    # Position 0 means that the file lacks the field; get() gives NULL for -1.
    return typed(F.get("values", F.array_position("names", F.lit(name)).cast("int") - 1), FIELDS[name]).alias(name)


def load_month_files(spark: SparkSession, tables_dir: str, start: dt.date = START, end: dt.date = END,
                     services: tuple[str, ...] = SERVICES, root: str | None = None) -> DataFrame:
    """Load the files of all months that overlap [start, end) and return this run's rows.

    Each run appends a partition to the tables ``trips`` and ``rejected_lines``
    below ``root``; the second holds lines with a wrong number of fields. Absent months are
    logged. Raises ValueError if files exist but none has a pickup time.
    """
    prepare(spark)
    run_dir = new_run_dir(spark, "month_files")
    root, run = root or run_dir, run_dir.rsplit("/", 1)[1]
    lines, months = read_table(spark, tables_dir, "month_file_lines"), expected_months(spark, start, end, services)
    files = published_files(lines, months)
    for service, month in months.join(files, ["taxi_type", "file_month"], "left_anti").collect():
        logging.getLogger(__name__).warning("no %s file for %s", service, month.strftime("%Y-%m"))
    n_files, timed = files.agg(F.count("*"), F.count_if(F.array_contains("names", "pickup_datetime"))).first()
    if n_files and not timed:
        raise ValueError(f"none of {n_files} files has a pickup time column")

    rows = file_rows(lines, files)
    rows.where("not complete").select("file_name", "published_at", "line_no", "line").write.parquet(
        f"{root}/rejected_lines/run={run}")
    rows.where("complete").select("taxi_type", "file_name", *map(field, FIELDS)).write.parquet(f"{root}/trips/run={run}")
    return spark.read.schema(SCHEMA).parquet(f"{root}/trips/run={run}")


def month_file_inventory(spark: SparkSession, tables_dir: str, start: dt.date = START, end: dt.date = END,
                         services: tuple[str, ...] = SERVICES) -> DataFrame:
    """Files, versions and lines that arrived for each expected service and month, absent months included."""
    prepare(spark)
    lines, months = read_table(spark, tables_dir, "month_file_lines"), expected_months(spark, start, end, services)
    files, key = published_files(lines, months), ["taxi_type", "file_month"]
    arrived = files.groupBy(key).agg(F.count("*").alias("files"), F.sum("versions").alias("versions"),
                                     F.max("published_at").alias("last_published"))
    off_month = F.col("complete") & (F.trunc(field("pickup_datetime"), "month") != F.col("file_month"))
    counted = file_rows(lines, files).groupBy(key).agg(
        F.count_if("complete").alias("loaded_rows"), F.count_if(~F.col("complete")).alias("rejected_lines"),
        F.count_if(off_month).alias("off_month_rows"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return months.join(arrived, key, "left").join(counted, key, "left").select(
        *key, count("files"), count("versions"), "last_published", *map(count, ("loaded_rows", "rejected_lines", "off_month_rows")))


def newest_files_sql(condition: str) -> str:
    """The newest version of the files that meet ``condition``, split into fields."""
    return r"""
WITH headers AS (
  SELECT file_name, published_at, regexp_extract(file_name, '^([^_]+)_', 1) AS taxi_type,
         CAST(regexp_extract(file_name, '_tripdata_(\d{4}-\d{2})', 1) || '-01' AS DATE) AS file_month,
         list_transform(string_split(line, ','), lambda h: regexp_replace(regexp_replace(regexp_replace(
           lower(replace(replace(replace(trim(h), ' ', '_'), '-', '_'), '__', '_')), '^(tpep|lpep)_', ''),
           '^(pulocationid|pu_location_id)$', 'pickup_location_id'), '^(dolocationid|do_location_id)$', 'dropoff_location_id')) AS names
  FROM month_file_lines WHERE line_no = 1
), wanted AS (
  SELECT * FROM headers WHERE """ + condition + """
), newest AS (
  SELECT * FROM wanted QUALIFY published_at = max(published_at) OVER (PARTITION BY file_name)
), split AS (
  SELECT n.*, string_split(l.line, ',') AS fields, len(string_split(l.line, ',')) = len(n.names) AS complete
  FROM month_file_lines l JOIN newest n USING (file_name, published_at) WHERE l.line_no > 1
)"""


_NEWEST_SQL = newest_files_sql("taxi_type IN ('yellow', 'green') AND file_month BETWEEN DATE '2019-03-01' AND DATE '2019-07-01'")


def field_sql(name: str, kind: str) -> str:
    text = f"fields[list_position(names, '{name}')]"
    if kind == "timestamp":
        return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"TRY_CAST({text} AS {kind})"


LOAD_MONTH_FILES_SQL = f"""{_NEWEST_SQL}
SELECT taxi_type, file_name, {', '.join(f'{field_sql(*f)} AS {f[0]}' for f in FIELDS.items())}
FROM split WHERE complete
"""

MONTH_FILE_INVENTORY_SQL = f"""{_NEWEST_SQL}, months AS (
  SELECT taxi_type, CAST(m AS DATE) AS file_month
  FROM (VALUES ('yellow'), ('green')) s(taxi_type),
       generate_series(TIMESTAMP '2019-03-01', TIMESTAMP '2019-07-01', INTERVAL 1 MONTH) g(m)
), arrived AS (
  SELECT taxi_type, file_month, count(DISTINCT file_name) AS files,
         count(DISTINCT (file_name, published_at)) AS versions, max(published_at) AS last_published
  FROM wanted GROUP BY ALL
), counted AS (
  SELECT taxi_type, file_month, count(*) FILTER (complete) AS loaded_rows, count(*) FILTER (NOT complete) AS rejected_lines,
         count(*) FILTER (complete AND date_trunc('month', {field_sql('pickup_datetime', 'timestamp')}) <> file_month) AS off_month_rows
  FROM split GROUP BY ALL
)
SELECT taxi_type, file_month, coalesce(files, 0) AS files, coalesce(versions, 0) AS versions, last_published,
       coalesce(loaded_rows, 0) AS loaded_rows, coalesce(rejected_lines, 0) AS rejected_lines,
       coalesce(off_month_rows, 0) AS off_month_rows
FROM months LEFT JOIN arrived USING (taxi_type, file_month) LEFT JOIN counted USING (taxi_type, file_month)
"""
