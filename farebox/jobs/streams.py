"""Streaming jobs over the trip topic, the batch lateness report, replays and rankings.

The stream jobs replay the landed topic (a Parquet copy of the broker's
records) through Structured Streaming; pointed at a broker they read it with
the same plans.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.operators.ranking import top_k
from farebox.operators.sessions import join_at_borders
from farebox.schemas import flat_schema
from farebox.session import new_run_dir, prepare, read_table, table_path
from farebox.sources.files import external_location
from farebox.streaming import balance, pairing, topic
from farebox.streaming.runner import KeyedWindowStream, state_partitions
from farebox.streaming.windows import session_count, tumbling_count, tumbling_sum

COUNTS_SCHEMA = flat_schema("window_start timestamp, PULocationID int, num_trips bigint")
SESSIONS_SCHEMA = flat_schema(
    "session_start timestamp, session_end timestamp, PULocationID int, num_trips bigint")
TIPS_SCHEMA = flat_schema("window_start timestamp, total_tip_amount double")


def _topic_source(spark: SparkSession, tables_dir: str):
    folder, glob = external_location(spark, table_path(tables_dir, "trip_messages"))
    return lambda: topic.read_topic(spark, folder, glob)


def _run(spark: SparkSession, tables_dir: str, name: str, aggregate, keys, time_key,
         drop_null_key=None, upsert=True) -> KeyedWindowStream:
    prepare(spark)
    stream = KeyedWindowStream(spark, _topic_source(spark, tables_dir), new_run_dir(spark, name), name,
                               aggregate, keys, time_key, drop_null_key, upsert=upsert)
    stream.finish()
    return stream


def five_minute_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute tumbling trip counts per pickup zone, upserted into a keyed table."""
    s = _run(spark, tables_dir, "five_minute_zone_counts", tumbling_count,
             ["window_start", "PULocationID"], "window_start")
    return s.table(COUNTS_SCHEMA)


def zone_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session windows per pickup zone (5-minute gap), stored when closed.

    The stream cuts sessions at full hours, so that a busy zone's events are shared by several tasks; reading the
    table joins the parts.
    """
    s = _run(spark, tables_dir, "zone_sessions", lambda events: session_count(events, slice_seconds=3600),
             ["session_start", "PULocationID"], "session_start", drop_null_key="PULocationID", upsert=False)
    return join_at_borders(s.table(SESSIONS_SCHEMA), ["PULocationID"], "num_trips", 300, 3600).select(*SESSIONS_SCHEMA.names)


def hourly_tip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour tumbling tip totals over all zones, upserted into a keyed table."""
    s = _run(spark, tables_dir, "hourly_tip_totals", tumbling_sum, ["window_start"], "window_start")
    return s.table(TIPS_SCHEMA)


def busiest_five_minute_windows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The busiest five-minute zone windows from the keyed count table."""
    return top_k(five_minute_zone_counts(spark, tables_dir),
                 [F.col("num_trips").desc(), F.col("PULocationID").asc_nulls_last(),
                  F.col("window_start").asc()], k)


def longest_zone_sessions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Zone sessions with the most trips from the session table."""
    return top_k(zone_sessions(spark, tables_dir),
                 [F.col("num_trips").desc(), F.col("PULocationID").asc_nulls_last(),
                  F.col("session_start").asc()], k)


def top_tip_hours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Hours with the largest tip totals from the hourly tip table."""
    return top_k(hourly_tip_totals(spark, tables_dir),
                 [F.col("total_tip_amount").desc_nulls_last(), F.col("window_start").asc()], k)


def decode_trip_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic from the earliest offset into decoded and quarantine tables.

    Each micro-batch overwrites its own ``_batch`` partition, so a batch
    replayed after a failure rewrites instead of duplicating; the checkpoint
    makes a restart continue after the last committed batch.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "decode_trip_messages")

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged = topic.decode(batch).withColumn("_batch", F.lit(batch_id))
        staged, path = writers.stage_copy(spark, staged, "decode-batch")
        for name, rows in (("trips", staged.filter("readable").select(*topic.DECODED_COLUMNS, "_batch")),
                           ("quarantine", staged.filter(~F.col("readable")).select(
                               "topic_partition", "topic_offset", "value", "_batch"))):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("_batch").parquet(f"{root}/{name}")
        writers.remove_own_folder(spark, path.rsplit("/", 1)[0])

    with state_partitions(spark):
        query = (_topic_source(spark, tables_dir)().writeStream.foreachBatch(sink)
                 .option("checkpointLocation", f"{root}/_checkpoints/decode")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.parquet(f"{root}/trips").select(*topic.DECODED_COLUMNS)


def match_trip_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Finished trips, paired from the topic's start and end messages.

    Events that stay alone and unreadable messages get the tables ``unmatched`` and ``unreadable`` below ``root``.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "match_trip_events")
    folder, glob = external_location(spark, table_path(tables_dir, "trip_events"))
    files = {"pathGlobFilter": glob} if glob else {}
    pairing.TripMatcher(spark, lambda: spark.readStream.schema(pairing.MESSAGES).options(**files).parquet(folder), root).finish()
    return spark.read.schema(pairing.TRIPS).parquet(f"{root}/trips")


def live_zone_balance(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Trips that started and ended in each zone and hour, from the topic of starts and ends.

    The table ``root/zone_balance`` is up to date after every batch. With a ``root`` used before, only new messages are read.
    """
    prepare(spark)
    root = root or new_run_dir(spark, "live_zone_balance")
    folder, glob = external_location(spark, table_path(tables_dir, "trip_events"))
    files = {"pathGlobFilter": glob} if glob else {}
    balance.run_available(spark, spark.readStream.schema(pairing.MESSAGES).options(**files).parquet(folder), root)
    return balance.stored(spark, root)


def count_long_trip_messages(spark: SparkSession, tables_dir: str, min_distance: float = 5.0) -> DataFrame:
    """Drain the topic once and count JSON messages with a trip distance above ``min_distance``."""
    prepare(spark)
    root = new_run_dir(spark, "count_long_trip_messages")
    decoded = topic.decode(_topic_source(spark, tables_dir)())
    counts = decoded.agg(F.count_if(F.col("json_object") & (F.col("trip_distance") > min_distance))
                         .alias("long_trips"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/long_trips")

    with state_partitions(spark):
        query = (counts.writeStream.outputMode("complete").foreachBatch(sink)
                 .option("checkpointLocation", f"{root}/_checkpoints/count")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.parquet(f"{root}/long_trips")


# Offsets per lateness chunk: bounds the rows one window task sorts, even when
# one topic partition holds most of the messages.
LATENESS_CHUNK = 1_000_000


def lateness(messages: DataFrame, delay_seconds: float = 5.0, chunk: int = LATENESS_CHUNK) -> DataFrame:
    """Per message: readability, the largest earlier readable event time in its
    partition, how far the message trails it and whether that is late.

    The running maximum over offsets is computed in two levels: per chunk of
    offsets (a window over at most ``chunk`` rows), combined with the maximum
    of all earlier chunks (a window over one row per chunk). Unreadable
    messages stay in the output but never raise the maximum.
    """
    d = (topic.decode(messages)
         .select("topic_partition", "topic_offset", "readable",
                 F.when(F.col("readable"), F.col("event_time")).alias("event_time"))
         .withColumn("_chunk", F.floor(F.col("topic_offset") / F.lit(chunk))))
    chunk_max = d.groupBy("topic_partition", "_chunk").agg(F.max("event_time").alias("_cmax"))
    carry = chunk_max.select(
        "topic_partition", "_chunk",
        F.max("_cmax").over(Window.partitionBy("topic_partition").orderBy("_chunk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    within = F.max("event_time").over(Window.partitionBy("topic_partition", "_chunk")
                                      .orderBy("topic_offset").rowsBetween(Window.unboundedPreceding, -1))
    prev = d.withColumn("_within", within).join(carry, ["topic_partition", "_chunk"], "left")
    best = F.greatest("_within", "_carry")
    shortfall = (F.unix_micros(best) - F.unix_micros("event_time")) / F.lit(1e6)
    return prev.select("topic_partition", "topic_offset", "readable", "event_time",
                       best.alias("prior_max_event_time"), shortfall.alias("behind_seconds"),
                       F.coalesce(shortfall > delay_seconds, F.lit(False)).alias("late"))


def late_message_report(spark: SparkSession, tables_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    """Per topic partition: messages, unreadable messages, late messages and the worst lateness."""
    prepare(spark)
    per_message = lateness(read_table(spark, tables_dir, "trip_messages"), delay_seconds)
    return per_message.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if("late").alias("late"),
        F.max(F.when(F.col("late"), F.col("behind_seconds"))).alias("max_late_seconds"))


PUBLISH_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                  "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def encode_messages(green: DataFrame) -> DataFrame:
    """One JSON text per trip: eight fields, times as text, NULL and NaN as JSON null."""
    cols = []
    for name in PUBLISH_FIELDS:
        c = F.col(name)
        if name.endswith("datetime"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif name in ("passenger_count", "trip_distance", "tip_amount", "total_amount"):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    return green.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def publish_trip_messages(spark: SparkSession, tables_dir: str, month: str = "2020-10",
                          kafka: dict[str, str] | None = None) -> DataFrame:
    """Replay one month of green trips as JSON messages; returns the messages sent.

    With ``kafka`` options the messages go to the broker; otherwise they are
    landed as Parquet ``value`` records. The elapsed send time is recorded
    beside them in ``_publish_log``.
    """
    from farebox.functions.timefns import as_datetime, in_window, next_month

    prepare(spark)
    first = as_datetime(month)
    nm = next_month(first.date())
    green = read_table(spark, tables_dir, "green_trips").filter(
        in_window("lpep_pickup_datetime", first, f"{nm.isoformat()} 00:00:00"))
    messages = encode_messages(green)
    root = new_run_dir(spark, "publish_trip_messages")
    started = time.monotonic()
    if kafka:
        messages.write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("errorifexists").parquet(f"{root}/topic")
    elapsed = time.monotonic() - started
    writers.append(spark.createDataFrame([(float(elapsed),)], "send_seconds double"), f"{root}/_publish_log")
    return spark.read.parquet(f"{root}/topic") if not kafka else messages


# Reference SQL (DuckDB dialect). Replaying the landed topic delivers it in one
# micro-batch, so no message is dropped by the watermark and the tables hold
# the exact results over all readable messages.

def _field(name: str) -> str:
    return f"json_extract_string(jv, '$.{name}')"


def _time(text: str) -> str:
    return f"try_strptime({text}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])"


_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, obj,
       CAST({_time(_field('lpep_pickup_datetime'))} AS TIMESTAMP) AS event_time,
       CAST({_time(_field('lpep_dropoff_datetime'))} AS TIMESTAMP) AS dropoff_datetime,
       TRY_CAST({_field('PULocationID')} AS INTEGER) AS "PULocationID",
       TRY_CAST({_field('DOLocationID')} AS INTEGER) AS "DOLocationID",
       TRY_CAST({_field('passenger_count')} AS INTEGER) AS passenger_count,
       TRY_CAST({_field('trip_distance')} AS DOUBLE) AS trip_distance,
       TRY_CAST({_field('tip_amount')} AS DOUBLE) AS tip_amount,
       TRY_CAST({_field('total_amount')} AS DOUBLE) AS total_amount
FROM (SELECT topic_partition, topic_offset, obj, CASE WHEN obj THEN v ELSE '{{}}' END AS jv
      FROM (SELECT topic_partition, topic_offset, v,
                   COALESCE(CASE WHEN json_valid(v) THEN json_type(CASE WHEN json_valid(v) THEN v ELSE '{{}}' END) = 'OBJECT' ELSE FALSE END, FALSE) AS obj
            FROM (SELECT topic_partition, topic_offset, decode(value) AS v FROM trip_messages)))
"""

DECODE_TRIP_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, event_time, dropoff_datetime, "PULocationID", "DOLocationID",
       passenger_count, trip_distance, tip_amount, total_amount
FROM ({_MESSAGES_SQL}) m WHERE obj AND event_time IS NOT NULL
"""

COUNT_LONG_TRIP_MESSAGES_SQL = f"""
SELECT COUNT(*) FILTER (WHERE obj AND trip_distance > 5) AS long_trips FROM ({_MESSAGES_SQL}) m
"""

FIVE_MINUTE_ZONE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, "PULocationID",
       COUNT(*) AS num_trips
FROM ({DECODE_TRIP_MESSAGES_SQL}) d GROUP BY 1, 2
"""

HOURLY_TIP_TOTALS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,6))) AS DOUBLE) AS total_tip_amount
FROM ({DECODE_TRIP_MESSAGES_SQL}) d GROUP BY 1
"""

ZONE_SESSIONS_SQL = f"""
WITH d AS (SELECT "PULocationID", event_time FROM ({DECODE_TRIP_MESSAGES_SQL}) x
           WHERE "PULocationID" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL '5 minutes' THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY "PULocationID" ORDER BY event_time)),
s AS (SELECT *, SUM(new) OVER (PARTITION BY "PULocationID" ORDER BY event_time, new DESC
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT MIN(event_time) AS session_start, MAX(event_time) + INTERVAL '5 minutes' AS session_end,
       "PULocationID", COUNT(*) AS num_trips
FROM s GROUP BY "PULocationID", sid
"""

BUSIEST_FIVE_MINUTE_WINDOWS_SQL = f"""
SELECT * FROM ({FIVE_MINUTE_ZONE_COUNTS_SQL}) c
ORDER BY num_trips DESC, "PULocationID" ASC NULLS LAST, window_start ASC LIMIT 3
"""

LONGEST_ZONE_SESSIONS_SQL = f"""
SELECT * FROM ({ZONE_SESSIONS_SQL}) s
ORDER BY num_trips DESC, "PULocationID" ASC NULLS LAST, session_start ASC LIMIT 10
"""

TOP_TIP_HOURS_SQL = f"""
SELECT * FROM ({HOURLY_TIP_TOTALS_SQL}) t
ORDER BY total_tip_amount DESC NULLS LAST, window_start ASC LIMIT 10
"""

LIVE_ZONE_BALANCE_SQL = """
WITH messages AS (SELECT DISTINCT value FROM trip_events),
objects AS (SELECT CAST(decode(value) AS JSON) AS m FROM messages WHERE json_valid(decode(value))),
events AS (
  SELECT m ->> 'event' AS event, try_strptime(m ->> 'event_time', '%Y-%m-%d %H:%M:%S') AS event_time, TRY_CAST(m ->> 'zone_id' AS BIGINT) AS zone_id
  FROM objects WHERE TRY_CAST(m ->> 'trip_id' AS BIGINT) IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS window_start, zone_id, count(*) FILTER (event = 'pickup') AS pickups,
       count(*) FILTER (event = 'dropoff') AS dropoffs, count(*) FILTER (event = 'dropoff') - count(*) FILTER (event = 'pickup') AS balance
FROM events WHERE event IN ('pickup', 'dropoff') AND event_time IS NOT NULL GROUP BY ALL
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH m AS ({_MESSAGES_SQL}),
r AS (SELECT topic_partition, event_time,
             MAX(event_time) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM m WHERE obj AND event_time IS NOT NULL),
l AS (SELECT topic_partition, (epoch_us(prev) - epoch_us(event_time)) / 1e6 AS behind FROM r),
lt AS (SELECT topic_partition, COUNT(*) FILTER (WHERE behind > 5) AS late,
              MAX(behind) FILTER (WHERE behind > 5) AS max_late_seconds FROM l GROUP BY 1)
SELECT m.topic_partition, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE NOT (obj AND event_time IS NOT NULL)) AS unreadable,
       COALESCE(MAX(lt.late), 0) AS late, MAX(lt.max_late_seconds) AS max_late_seconds
FROM m LEFT JOIN lt USING (topic_partition) GROUP BY 1
"""
