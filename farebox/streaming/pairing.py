"""Pairing of two kinds of events in a stream: trip starts with trip ends, in whichever order they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.streaming.runner import state_partitions
from farebox.streaming.topic import END_OF_INPUT, EVENT_TIME

MESSAGES = "topic_partition bigint, topic_offset bigint, broker_timestamp timestamp, message_key binary, value binary"
# A message may come this much later than the latest event seen in any partition, and a trip may take this long.
LATENESS, LONGEST_TRIP = "2 hours", "6 hours"
TRIPS = ("trip_id bigint, pickup_time timestamp, dropoff_time timestamp, pickup_zone_id bigint, dropoff_zone_id bigint, fare_amount double")


def decoded(messages: DataFrame) -> DataFrame:
    """``messages`` with their typed fields and whether they are ``readable``."""
    text = F.from_json(F.col("value").cast("string"), "trip_id string, event string, event_time string, zone_id string, fare_amount string, _bad string",
                       {"columnNameOfCorruptRecord": "_bad"})
    at = F.when(F.col("m.event_time").rlike(EVENT_TIME), F.col("m.event_time").try_cast("timestamp"))
    typed = messages.withColumn("m", text).select(
        *messages.columns, F.col("m.trip_id").try_cast("bigint").alias("trip_id"), "m.event", at.alias("event_time"),
        F.col("m.zone_id").try_cast("bigint").alias("zone_id"), F.col("m.fare_amount").try_cast("double").alias("fare_amount"), "m._bad")
    readable = "_bad is null and trip_id is not null and event in ('pickup', 'dropoff') and event_time is not null"
    return typed.withColumn("readable", F.coalesce(F.expr(readable), F.lit(False))).drop("_bad")


def paired(messages: DataFrame, lateness: str = LATENESS, longest: str = LONGEST_TRIP) -> DataFrame:
    """Starts beside the ends of the same trip; an event that can't find a partner any more comes out alone.

    State is kept only for events whose partner may still come. Resends count once.
    """
    events = decoded(messages).where("readable").withWatermark("event_time", lateness).dropDuplicates(["value", "event_time"])
    side = lambda event, name: events.where(F.col("event") == event).select(
        F.col("trip_id").alias(f"{name}_id"), F.col("event_time").alias(f"{name}_time"), F.col("zone_id").alias(f"{name}_zone_id"),
        *([F.col("fare_amount")] if event == "dropoff" else []))
    within = F.expr(f"pickup_id = dropoff_id and dropoff_time >= pickup_time and dropoff_time <= pickup_time + interval {longest}")
    return side("pickup", "pickup").join(side("dropoff", "dropoff"), within, "full_outer")


def _end_markers(spark: SparkSession) -> DataFrame:
    """One start and one end far in the future, which move the watermark past all real events."""
    rows = [(f'{{"trip_id":{number},"event":"{event}","event_time":"{END_OF_INPUT:%Y-%m-%d %H:%M:%S}"}}',) for number, event in ((-1, "pickup"), (-2, "dropoff"))]
    empty = {name: F.lit(None).cast(kind).alias(name) for name, kind in (part.split() for part in MESSAGES.split(", "))}
    return spark.createDataFrame(rows, "value string").select(*(F.col("value").cast("binary") if name == "value" else column for name, column in empty.items()))


def _real(time: str) -> Column:
    return F.col(time) < F.lit(f"{END_OF_INPUT:%Y-%m-%d}").cast("timestamp")


class TripMatcher:
    """A restartable stream from a topic to the tables ``trips``, ``unmatched`` and ``unreadable`` below ``root``."""

    def __init__(self, spark: SparkSession, source, root: str):
        self.spark, self.source, self.root = spark, source, root
        self.control = f"{root}/_control"

    def _store_pairs(self, batch: DataFrame, batch_id: int) -> None:
        rows, path = writers.stage_copy(self.spark, batch, "matched-events")
        trips = rows.where("pickup_id is not null and dropoff_id is not null").select(
            F.col("pickup_id").alias("trip_id"), "pickup_time", "dropoff_time", "pickup_zone_id", "dropoff_zone_id", "fare_amount")
        alone = rows.where("pickup_id is null or dropoff_id is null").select(
            F.coalesce("pickup_id", "dropoff_id").alias("trip_id"), F.when(F.col("pickup_id").isNull(), "dropoff").otherwise("pickup").alias("event"),
            F.coalesce("pickup_time", "dropoff_time").alias("event_time"), F.coalesce("pickup_zone_id", "dropoff_zone_id").alias("zone_id"), "fare_amount")
        writers.write_batch(trips, f"{self.root}/trips", batch_id)
        writers.write_batch(alone.where(_real("event_time")), f"{self.root}/unmatched", batch_id)
        writers.remove_own_folder(self.spark, path.rsplit("/", 1)[0])

    def _store_unreadable(self, batch: DataFrame, batch_id: int) -> None:
        writers.write_batch(batch, f"{self.root}/unreadable", batch_id)

    def _run(self, rows: DataFrame, store, name: str) -> None:
        with state_partitions(self.spark):
            query = (rows.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
                     .trigger(availableNow=True).start())
            query.awaitTermination()

    def run_available(self) -> None:
        """Take all messages that have arrived since the last run."""
        writers.append(self.spark.createDataFrame([], MESSAGES), self.control)
        markers = self.spark.readStream.schema(MESSAGES).parquet(self.control)
        self._run(paired(self.source().unionByName(markers)), self._store_pairs, "pairs")
        unreadable = decoded(self.source()).where("not readable").select("topic_partition", "topic_offset", "value")
        self._run(unreadable, self._store_unreadable, "unreadable")

    def finish(self) -> None:
        """Take all messages, then set aside every event that is still alone. The stream takes no input after that."""
        self.run_available()
        writers.append(_end_markers(self.spark), self.control)
        self.run_available()
