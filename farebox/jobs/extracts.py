"""Successive ride API extracts merged into one rides table that remembers withdrawn rides and gains columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farebox.operators import writers
from farebox.session import new_run_dir, path_exists, prepare, read_table
from farebox.sources.pages import TIME_PATTERN

# Columns of the result. A field takes up a column of the stored table from its first value on.
FIELDS = {
    "trip_pickup_date_time": "timestamp", "trip_dropoff_date_time": "timestamp", "trip_distance": "double", "payment_type": "string",
    "fare_amt": "double", "tip_amount": "double", "mta_tax": "double", "store_and_forward": "bigint", "total_amount": "double",
}
# What decides between versions of a ride: the latest update, then the last served.
VERSION = ["updated_at", "extract_no", "page_id", "position"]
HISTORY = "extract_no bigint, inserted bigint, updated bigint, deleted bigint"
# Folders that rides are dealt into by id; an extract rewrites only those of its own rides.
BUCKETS = 64


def ride_versions(pages: DataFrame) -> DataFrame:
    """Every ride object of ``pages``, typed; unreadable values are NULL, and objects without a ride_id are left out."""
    texts = ", ".join(f"{name}: string" for name in ("ride_id", "updated_at", "deleted", *FIELDS))
    objects = pages.select("extract_no", "page_id", F.posexplode(F.from_json("body", f"array<struct<{texts}>>")).alias("position", "ride"))
    typed = {name: F.try_to_timestamp(F.col("ride")[name], F.lit(TIME_PATTERN)) if kind == "timestamp" else F.col("ride")[name].try_cast(kind)
             for name, kind in {"updated_at": "timestamp", **FIELDS}.items()}
    return objects.where("ride.ride_id is not null").select(
        "ride.ride_id", "extract_no", "page_id", "position", F.coalesce(F.col("ride.deleted") == "true", F.lit(False)).alias("deleted"),
        *(value.alias(name) for name, value in typed.items()))


def merge_extract(spark: SparkSession, pages: DataFrame, root: str) -> tuple[int, int, int]:
    """Merge the rides of ``pages`` into ``root/rides``; returns the rides inserted, updated and deleted.

    The newest version of a ride wins, whether it comes now or came before. A withdrawn ride stays as a mark, so that
    older versions served later don't bring it back.
    """
    versions = ride_versions(pages)
    newest = versions.groupBy("ride_id").agg(F.max_by(F.struct(*(c for c in versions.columns if c != "ride_id")), F.struct(*VERSION)).alias("v"))
    batch, staged = writers.stage_copy(spark, newest.select("ride_id", "v.*", F.expr(f"pmod(xxhash64(ride_id), {BUCKETS})").alias("bucket")), "ride-extract")
    target = f"{root}/rides"
    known = set(spark.read.parquet(target).columns) if path_exists(spark, target) else set()
    filled = batch.agg(*(F.count(name).alias(name) for name in FIELDS)).first().asDict()
    batch = batch.drop(*(name for name in FIELDS if name not in known and not filled[name]))

    stored = writers.read_or_empty(spark, target, batch).join(F.broadcast(batch.select("bucket").distinct()), "bucket", "left_semi")
    old = stored.select("bucket", "ride_id", F.struct(*VERSION).alias("stored"), F.col("deleted").alias("was_deleted"))
    beside = batch.join(old, ["bucket", "ride_id"], "left")
    changes = beside.where(F.col("stored").isNull() | (F.struct(*VERSION) > F.col("stored")))
    changes, staged_changes = writers.stage_copy(spark, changes, "ride-changes")
    lives, lived = F.expr("not deleted"), F.expr("coalesce(not was_deleted, false)")
    counts = changes.agg(F.count_if(lives & ~lived), F.count_if(lives & lived), F.count_if(~lives & lived)).first()
    writers.upsert(spark, changes.select(batch.columns), target, ["bucket", "ride_id"], "bucket")
    for path in (staged, staged_changes):
        writers.remove_own_folder(spark, path.rsplit("/", 1)[0])
    return tuple(counts)


def merge_ride_extracts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The newest version of every ride that wasn't withdrawn, after all extracts so far.

    Extracts are merged in order; those in ``root/extract_history`` were merged before and are skipped. The history has the rides
    inserted, updated and deleted by each.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "ride_extracts")
    pages = read_table(spark, tables_dir, "ride_updates")
    history = writers.read_or_empty(spark, f"{root}/extract_history", spark.createDataFrame([], HISTORY))
    new = pages.select("extract_no").distinct().join(history, "extract_no", "left_anti").orderBy("extract_no")
    for (number,) in new.collect():
        counts = merge_extract(spark, pages.where(F.col("extract_no") == number), root)
        writers.append(spark.createDataFrame([(number, *counts)], HISTORY), f"{root}/extract_history")
    every = "ride_id string, deleted boolean, updated_at timestamp, " + ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    rides = writers.read_or_empty(spark, f"{root}/rides", spark.createDataFrame([], every))
    return rides.where("not deleted").select("ride_id", "updated_at", *FIELDS)


MERGE_RIDE_EXTRACTS_SQL = f"""
WITH pages AS (
  SELECT extract_no, page_id, CAST(body AS JSON[]) AS rides FROM ride_updates WHERE json_valid(body)
), versions AS (
  SELECT extract_no, page_id, unnest(rides) AS ride, unnest(range(len(rides))) AS position FROM pages
), newest AS (
  SELECT ride FROM versions WHERE ride ->> 'ride_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride ->> 'ride_id'
                             ORDER BY ride ->> 'updated_at' DESC, extract_no DESC, page_id DESC, position DESC) = 1
)
SELECT ride ->> 'ride_id' AS ride_id, CAST(ride ->> 'updated_at' AS TIMESTAMP) AS updated_at,
       {', '.join(f"TRY_CAST(ride ->> '{name}' AS {'VARCHAR' if kind == 'string' else kind}) AS {name}" for name, kind in FIELDS.items())}
FROM newest WHERE coalesce(ride ->> 'deleted', 'false') <> 'true'
"""


VERSIONS = ("ride_id string, valid_from timestamp, valid_to timestamp, extract_no bigint, page_id bigint, position int, deleted boolean, "
            + ", ".join(f"{name} {kind}" for name, kind in FIELDS.items()) + ", valid_day date")


def add_versions(spark: SparkSession, pages: DataFrame, target: str) -> None:
    """Add the ride versions in ``pages`` to the history at ``target`` and set anew until when their neighbours held.

    Of a version served several times, the last one served counts. Versions may come in any order, also again. The history is
    partitioned by the day a version starts; only days with a new or changed row are written.
    """
    served = F.struct("extract_no", "page_id", "position", "stored")
    new = ride_versions(pages).where("updated_at is not null").withColumnRenamed("updated_at", "valid_from").withColumns(
        {"valid_to": F.lit(None).cast("timestamp"), "valid_day": F.to_date("valid_from"), "stored": F.lit(False)})
    new, staged = writers.stage_copy(spark, new, "ride-versions")
    history = writers.read_or_empty(spark, target, spark.createDataFrame([], VERSIONS)).withColumn("stored", F.lit(True))
    known = history.join(new.select("ride_id").distinct(), "ride_id", "left_semi")
    values = [name for name in history.columns if name not in ("ride_id", "valid_from")]
    versions = known.unionByName(new).groupBy("ride_id", "valid_from").agg(F.max_by(F.struct(*values), served).alias("v")).select(
        "ride_id", "valid_from", "v.*")
    until = F.lead("valid_from").over(W.partitionBy("ride_id").orderBy("valid_from"))
    changed = versions.withColumn("until", until).where("not stored or not (until <=> valid_to)").withColumn("valid_to", F.col("until"))
    rows = changed.select(*(name for name in history.columns if name != "stored"))
    writers.upsert(spark, rows, target, ["valid_day", "ride_id", "valid_from"], "valid_day")
    writers.remove_own_folder(spark, staged.rsplit("/", 1)[0])


def ride_version_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each ride with the time span in which it held; a withdrawal ends a span and has none itself.

    The history is the table ``root/ride_versions``. Extracts in ``root/loaded_extracts`` were loaded before and are
    skipped; a load that stopped midway is repeated without effect on what it had stored.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "ride_version_history")
    target, log = f"{root}/ride_versions", f"{root}/loaded_extracts"
    pages = read_table(spark, tables_dir, "ride_updates")
    loaded = writers.read_or_empty(spark, log, spark.createDataFrame([], "feed string, extract_no bigint"))
    extracts, staged = writers.stage_copy(spark, pages.select("feed", "extract_no").distinct().join(loaded, ["feed", "extract_no"], "left_anti"), "new-extracts")
    if not extracts.isEmpty():
        add_versions(spark, pages.join(extracts, ["feed", "extract_no"], "left_semi"), target)
        writers.append(extracts, log)
    writers.remove_own_folder(spark, staged.rsplit("/", 1)[0])
    history = writers.read_or_empty(spark, target, spark.createDataFrame([], VERSIONS))
    return history.where("not deleted").select("ride_id", "valid_from", "valid_to", *FIELDS)


RIDE_VERSION_HISTORY_SQL = f"""
WITH pages AS (
  SELECT extract_no, page_id, CAST(body AS JSON[]) AS rides FROM ride_updates WHERE json_valid(body)
), objects AS (
  SELECT extract_no, page_id, unnest(rides) AS ride, unnest(range(len(rides))) AS position FROM pages
), versions AS (
  SELECT ride, ride ->> 'ride_id' AS ride_id, try_strptime(ride ->> 'updated_at', '%Y-%m-%d %H:%M:%S') AS valid_from
  FROM objects WHERE ride ->> 'ride_id' IS NOT NULL AND try_strptime(ride ->> 'updated_at', '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride ->> 'ride_id', ride ->> 'updated_at' ORDER BY extract_no DESC, page_id DESC, position DESC) = 1
), dated AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY ride_id ORDER BY valid_from) AS valid_to FROM versions
)
SELECT ride_id, valid_from, valid_to,
       {', '.join(f"TRY_CAST(ride ->> '{name}' AS {'VARCHAR' if kind == 'string' else kind}) AS {name}" for name, kind in FIELDS.items())}
FROM dated WHERE coalesce(ride ->> 'deleted', 'false') <> 'true'
"""
