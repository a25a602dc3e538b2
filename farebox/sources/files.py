"""File-backed sources: Parquet scans, typed CSV reads, external tables and seeds."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.conform import union_evolving
from farebox.session import fs_path, path_exists


def read_parquet(spark: SparkSession, paths: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Scan Parquet files, folders or globs; selecting ``columns`` prunes the read."""
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             sample_ratio: float | None = None) -> DataFrame:
    """CSV with a header: typed by ``schema`` (bound by position), inferred from a
    sample when ``sample_ratio`` is given, else every column as text. Gzip is
    read by extension (one task per gzip file; repartition afterwards)."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    elif sample_ratio is not None:
        reader = reader.option("inferSchema", "true").option("samplingRatio", str(sample_ratio))
    return reader.csv(path)


def register_external(spark: SparkSession, name: str, location: str, file_glob: str | None = None) -> DataFrame:
    """Name Parquet files as a catalog table read in place (no copy).

    ``location`` is a folder; ``file_glob`` keeps only matching file names.
    The file listing is refreshed on every read through :func:`read_external`,
    so files added later appear without registering again. Plain SQL sees them too in sessions that
    start with ``spark.sql.filesourceTableRelationCacheSize=0``. New partition folders have to be
    registered again.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = [f"path '{location}'"]
    if file_glob:
        options.append(f"pathGlobFilter '{file_glob}'")
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS ({', '.join(options)})")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return read_external(spark, name)


def read_external(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    return spark.table(name)


def external_location(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """Folder to read for a landed table, and the name of its file there.

    A table stored as a folder of files is read whole, without a file name.
    """
    table_path = table_path.rstrip("/")
    fs, hpath = fs_path(spark, table_path)
    if fs.getFileStatus(hpath).isDirectory():
        return table_path, None
    return os.path.split(table_path)


def load_seed(spark: SparkSession, df: DataFrame, schema: T.StructType) -> DataFrame:
    """A static lookup typed to ``schema`` (columns by name)."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def month_manifest(spark: SparkSession, services: list[str], start, end,
                   template: str = "{service}_tripdata_{month}.parquet") -> DataFrame:
    """One row per service and month overlapping ``[start, end)``: ``(service, month, path)``.

    Months come from ``sequence`` over month starts, so the manifest is a
    DataFrame like any other; an empty or reversed window gives no rows.
    """
    from farebox.functions.timefns import month_starts

    months = month_starts(start, end)
    if not months:
        return spark.createDataFrame([], "service string, month date, path string")
    first, last = months[0].isoformat(), months[-1].isoformat()
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    seq = svc.select("service", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"),
                                                     F.expr("INTERVAL 1 MONTH"))).alias("month"))
    prefix, rest = template.split("{service}", 1)
    middle, suffix = rest.split("{month}", 1)
    return seq.withColumn("path", F.concat(F.lit(prefix), F.col("service"), F.lit(middle),
                                           F.date_format("month", "yyyy-MM"), F.lit(suffix)))


class MissingFile(FileNotFoundError):
    """A file named by a manifest does not exist."""


def read_months(spark: SparkSession, paths: list[str], on_missing: str = "skip") -> DataFrame | None:
    """Read the manifest's Parquet files, one scan for all files with the same columns and types.

    Months may store a column with another type (a bigint in one, a double in
    the next) or lack it: types are widened and absent columns are NULL.
    ``on_missing="skip"`` leaves out absent files and goes on;
    ``"raise"`` fails on the first absent file. Returns ``None`` when no file
    exists and skipping is allowed.
    """
    present = [p for p in paths if path_exists(spark, p)]
    missing = [p for p in paths if p not in present]
    if missing and on_missing == "raise":
        raise MissingFile(f"missing files: {missing}")
    alike: dict[tuple, list[str]] = {}
    for path in present:
        alike.setdefault(tuple(spark.read.parquet(path).dtypes), []).append(path)
    return union_evolving([spark.read.parquet(*group) for group in alike.values()]) if present else None


def with_row_ids(scans: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """``scans``, each read straight from Parquet files, with a bigint that is unique over all their rows.

    An id is made of the row's file, numbered by path, and its position there (up to 2^40 rows a file). So it is the
    same in every run over the same files, whichever task reads a row.
    """
    paths = reduce(DataFrame.union, [scan.select(F.col("_metadata.file_path").alias("_file")) for scan in scans.values()]).distinct()
    files = paths.select("_file", F.row_number().over(Window.orderBy("_file")).cast("bigint").alias("_file_no"))  # one row a file
    out = {}
    for key, scan in scans.items():
        placed = scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        row_id = F.shiftleft("_file_no", 40) + F.col("_row")
        out[key] = placed.join(files, "_file").withColumn(name, row_id).drop("_file", "_file_no", "_row")
    return out


def run_sql(spark: SparkSession, text: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run ad-hoc SQL over DataFrames registered under the given names.

    ``args`` binds named parameters (``:name``) instead of formatting text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)
