"""Starts and ends of trips per zone and hour, kept current from a topic whose partitions lag behind each other.

A watermark is one time for the whole stream: the partition that is furthest ahead would make the others' messages
late. Here no message is ever late. Each batch adds its events to a table, by digest, so that resends and repeated
batches count once, and counts the hours that it touched anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.operators.sessions import slice_start
from farebox.streaming.pairing import decoded

BALANCE = "window_start timestamp, zone_id bigint, pickups bigint, dropoffs bigint, balance bigint"


def add_batch(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Count ``messages`` in ``root/zone_balance``; unreadable ones are skipped.

    Only the days that the messages belong to are read and written.
    """
    events = decoded(messages).where("readable").select(F.md5("value").alias("digest"), slice_start("event_time", 3600).alias("window_start"), "zone_id", "event")
    events, staged = writers.stage_copy(spark, events.withColumn("day", F.to_date("window_start")), "balance-batch")
    days = [day for (day,) in events.select("day").distinct().collect()]
    if days:
        seen, touched = f"{root}/counted_events", F.col("day").isin(days)
        writers.insert_new(spark, events, seen, "digest", touched, ["day"], dedupe_batch=True)
        hours = events.select("day", "window_start").distinct()
        counts = spark.read.schema(events.schema).parquet(seen).where(touched).join(hours, ["day", "window_start"], "left_semi").groupBy(
            "day", "window_start", "zone_id").agg(F.count_if(F.col("event") == "pickup").alias("pickups"), F.count_if(F.col("event") == "dropoff").alias("dropoffs"))
        writers.upsert(spark, counts.withColumn("balance", F.expr("dropoffs - pickups")), f"{root}/zone_balance", ["day", "window_start", "zone_id"], "day")
    writers.remove_own_folder(spark, staged.rsplit("/", 1)[0])


def run_available(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Take all messages of the stream that have arrived since the last run with this ``root``."""
    query = (messages.writeStream.foreachBatch(lambda batch, _: add_batch(spark, batch, root))
             .option("checkpointLocation", f"{root}/_checkpoints/zone_balance").trigger(availableNow=True).start())
    query.awaitTermination()


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The balance of all hours and zones so far."""
    return writers.read_or_empty(spark, f"{root}/zone_balance", spark.createDataFrame([], BALANCE + ", day date")).drop("day")
