"""Write strategies on Parquet folders.

Parquet has no MERGE, UPDATE or DELETE, and a plan may not overwrite a
folder it also reads. Strategies that combine old and new rows therefore
write the combined rows of the touched partitions to a staging folder first
(cutting the lineage to the target), then publish them into the target with
a dynamic partition overwrite, so untouched partitions are never rewritten.
Publication across partitions is not atomic; every strategy is safe to rerun.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.session import fs_path, new_run_dir, path_exists


def by_partition(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The ``rebalance`` hint shuffles on the partition columns and lets
    adaptive execution merge small partitions and split oversized ones, so
    a partitioned write makes few files per value without one task taking a
    whole skewed value.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet with an optional exact file count (per partition value when partitioned)."""
    # repartition (not coalesce) keeps the upstream stages parallel: only the
    # final, already reduced rows move into the requested number of tasks.
    out = df
    if files is not None:
        out = df.repartition(files, *partition_by) if partition_by else df.repartition(files)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_files(spark: SparkSession, df: DataFrame, path: str, files: int) -> None:
    """Write ``df`` to the new folder ``path`` as exactly ``files`` Parquet files of about equally many rows.

    One task has to write a whole file. The rows are therefore dealt to the files in a
    compressed staging copy, of which that task reads its share: much less than the same rows in a shuffle.
    """
    staging = new_run_dir(spark, "write-files")
    file_no = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(files))
    df.withColumn("_file", file_no).write.partitionBy("_file").option("compression", "zstd").parquet(f"{staging}/dealt")
    dealt = spark.read.schema(StructType([*df.schema, StructField("_file", LongType())])).parquet(f"{staging}/dealt")
    fs, folder = fs_path(spark, path)
    fs.mkdirs(folder)

    def write_file(number: int) -> None:
        # Jobs that write to one folder at the same time would remove each other's temporary files.
        dealt.where(F.col("_file") == number).drop("_file").coalesce(1).write.parquet(f"{staging}/{number}")
        written = fs.globStatus(fs_path(spark, f"{staging}/{number}/part-*")[1])[0].getPath()
        if not fs.rename(written, fs_path(spark, f"{path}/part-{number:05d}.parquet")[1]):
            raise OSError(f"{path} can't take file {number}")

    with ThreadPoolExecutor(max_workers=files) as pool:
        list(pool.map(write_file, range(files)))
    remove_own_folder(spark, staging)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full rebuild: the target becomes exactly ``df``."""
    writer = by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows; rerunning adds them again by design."""
    writer = by_partition(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty frame with ``like``'s schema when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(like.schema).parquet(path)
    return spark.createDataFrame([], like.schema)


def stage_copy(spark: SparkSession, df: DataFrame, job: str,
               partition_by: list[str] | None = None) -> tuple[DataFrame, str]:
    """Materialise ``df`` in a fresh shared folder and read it back (cuts lineage)."""
    path = new_run_dir(spark, job) + "/staged"
    writer = by_partition(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


# Folder value that holds the rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _in_partitions(partition_col: str, values: list) -> Column:
    """Whether a row lies in one of the partitions; NULL is a partition like any other."""
    inside = F.coalesce(F.col(partition_col).isin([v for v in values if v is not None]), F.lit(False))
    return inside | F.col(partition_col).isNull() if None in values else inside


def _partition_dir_value(value) -> str:
    if value is None:
        return NULL_PARTITION
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return str(value)


def existing_partitions(spark: SparkSession, target: str, partition_col: str) -> set[str]:
    """Folder values of ``partition_col`` under ``target`` (one listing call)."""
    fs, hpath = fs_path(spark, target)
    if not fs.exists(hpath):
        return set()
    prefix = partition_col + "="
    return {st.getPath().getName()[len(prefix):] for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)}


def replace_partitions(spark: SparkSession, new_content: DataFrame, target: str, partition_col: str,
                       touched: list, job: str = "replace-partitions", reads_target: bool = True) -> None:
    """Make each touched partition of ``target`` hold exactly ``new_content``'s rows for it.

    When ``new_content`` reads ``target`` it is staged first (a plan may not
    overwrite what it reads); otherwise it is written straight away and the
    partitions it filled are observed during the write. A touched partition
    left without rows is overwritten with an empty file.
    """
    before = existing_partitions(spark, target, partition_col)
    staged_path = None
    if reads_target:
        source, staged_path = stage_copy(spark, new_content, job, [partition_col])
        present = existing_partitions(spark, staged_path, partition_col)
    else:
        obs = Observation(f"{job}-{uuid.uuid4().hex[:8]}")
        source = by_partition(new_content, [partition_col]).observe(
            obs, F.collect_set(F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PARTITION))).alias("parts"))
    source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_col).parquet(target)
    if not reads_target:
        present = set(obs.get.get("parts") or [])
    data_cols = [c for c in new_content.columns if c != partition_col]
    empty = spark.createDataFrame([], new_content.select(*data_cols).schema)
    for value in touched:
        folder_value = _partition_dir_value(value)
        if folder_value in present or folder_value not in before:
            continue
        empty.coalesce(1).write.mode("overwrite").parquet(f"{target}/{partition_col}={folder_value}")
    if staged_path:
        remove_own_folder(spark, staged_path.rsplit("/", 1)[0])


def write_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``_batch`` partition, replacing it.

    A micro-batch replayed after a failure rewrites its own partition, so the
    table never holds a batch twice; other batches are untouched.
    """
    (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(target))


def replace_interval(spark: SparkSession, batch: DataFrame, target: str, partition_col: str,
                     in_window: Column, touched: list, covers_partitions: bool = False) -> None:
    """Delete target rows inside the window, then insert ``batch``.

    Only partitions overlapping the window are rewritten; rows of those
    partitions outside the window are kept. ``covers_partitions`` states that
    the window spans its touched partitions whole (e.g. a day-aligned window
    over day partitions), so nothing is kept and the target is not read.
    """
    if covers_partitions:
        replace_partitions(spark, batch, target, partition_col, touched, "replace-interval",
                           reads_target=False)
        return
    current = read_or_empty(spark, target, batch)
    kept = current.filter(_in_partitions(partition_col, touched) & ~F.coalesce(in_window, F.lit(False)))
    replace_partitions(spark, kept.unionByName(batch), target, partition_col, touched,
                       "replace-interval")


def upsert(spark: SparkSession, batch: DataFrame, target: str, keys: list[str],
           partition_col: str) -> None:
    """Batch rows replace target rows with the same key; other rows stay.

    NULL matches NULL, both in keys and as a partition. A key whose partition
    changes leaves its old one. The batch is materialised once (it is used
    three times: its partitions, its keys and its rows), then only partitions
    holding a batch key are rewritten.
    """
    batch, batch_path = stage_copy(spark, batch, "upsert-batch")
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if touched:
        current = read_or_empty(spark, target, batch)
        new_keys = batch.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        if partition_col not in keys:
            held = current.join(new_keys, same_key, "left_semi").select(partition_col).distinct()
            touched = list({*touched, *(r[0] for r in held.collect())})
        kept = current.filter(_in_partitions(partition_col, touched)).join(new_keys, same_key, "left_anti")
        replace_partitions(spark, kept.unionByName(batch), target, partition_col, touched, "upsert")
    remove_own_folder(spark, batch_path.rsplit("/", 1)[0])


def delete_insert(spark: SparkSession, batch: DataFrame, target: str, key: str) -> None:
    """Replace every target row whose ``key`` value occurs in the batch, then insert the batch.

    ``key`` is the partition column, so the replaced rows are whole partitions.
    An empty batch removes nothing.
    """
    batch, batch_path = stage_copy(spark, batch, "delete-insert-batch")
    touched = [r[0] for r in batch.select(key).distinct().collect()]
    if touched:
        replace_partitions(spark, batch, target, key, touched, "delete-insert", reads_target=False)
    remove_own_folder(spark, batch_path.rsplit("/", 1)[0])


def insert_new(spark: SparkSession, batch: DataFrame, target: str, key: str,
               target_filter: Column | None = None, partition_by: list[str] | None = None,
               dedupe_batch: bool = False) -> int:
    """Append batch rows whose ``key`` is absent from the target; never update.

    Duplicates inside one batch are all inserted, unless ``dedupe_batch``
    keeps one row per key. ``target_filter`` may
    restrict the target rows that can possibly match (it must not exclude any
    row whose key could equal a batch key); it is pushed to the scan. The
    anti join and the append are one job (an append may read its own
    target: the files it reads are listed before any new file is
    committed), so a failed load commits nothing. Returns the rows inserted.
    """
    fresh = batch.dropDuplicates([key]) if dedupe_batch else batch
    if path_exists(spark, target):
        existing = spark.read.parquet(target)
        if target_filter is not None:
            existing = existing.filter(target_filter)
        # Distinct target keys: the partial distinct collapses repeated rows of
        # one key inside each task, so a key with many copies cannot skew the join.
        fresh = fresh.join(existing.select(key).distinct(), key, "left_anti")
    obs = Observation(f"insert-new-{uuid.uuid4().hex[:8]}")
    append(fresh.observe(obs, F.count(F.lit(1)).alias("rows")), target, partition_by)
    return int(obs.get.get("rows", 0))


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_by: list[str],
                    spread_by: list[str] | None = None) -> None:
    """Partition by ``partition_col`` and order rows by ``cluster_by`` within each partition.

    Range partitioning on ``(partition_col, *cluster_by, *spread_by)`` gives
    each task a contiguous key range, so every stored file holds one
    partition value, files of one value follow each other in key order, and
    a large value is split over several tasks instead of one. Sorting inside
    each task orders the rows, which also tightens Parquet min/max statistics
    for the clustering columns.
    """
    keys = [partition_col, *cluster_by, *(spread_by or [])]
    (df.repartitionByRange(*keys)
       .sortWithinPartitions(*keys)
       .write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(partition_col).parquet(path))


def file_profile(spark: SparkSession, path: str) -> DataFrame:
    """Count and mean size in MiB of the Parquet data files under ``path``.

    Lists files through the binary-file source without reading their
    content; markers and metadata files (``_SUCCESS``, ``.crc``) are skipped.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet")
             .load(path)
             .select("path", "length"))
    return files.agg(
        F.count(F.lit(1)).alias("file_count"),
        (F.sum("length").cast("double") / F.count(F.lit(1)) / F.lit(1048576.0)).alias("mean_file_mb"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_table(df: DataFrame, fmt: str, options: dict[str, str] | None = None,
                mode: str = "overwrite", path: str | None = None) -> None:
    """Send a result to any data source by format name (warehouse connectors,
    JDBC, Parquet, ...) with its options."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    writer.save(path) if path else writer.save()


def create_view(spark: SparkSession, query: DataFrame | str, name: str) -> None:
    """A stored query that always reflects its sources (session-scoped view)."""
    df = spark.sql(query) if isinstance(query, str) else query
    df.createOrReplaceTempView(name)
