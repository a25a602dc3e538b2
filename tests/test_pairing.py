"""Trip starts and ends paired in a stream, against a plain pairing of all messages; restarts and odd messages."""

from __future__ import annotations

import json
import os

from farebox.jobs import streams
from farebox.streaming import pairing
from tests.oracle import duckdb_result

PAIRS_SQL = """
WITH events AS (
  SELECT DISTINCT value, TRY_CAST(decode(value) AS JSON) AS m FROM trip_events WHERE json_valid(decode(value))
), typed AS (
  SELECT TRY_CAST(m ->> 'trip_id' AS BIGINT) AS trip_id, m ->> 'event' AS event, try_strptime(m ->> 'event_time', '%Y-%m-%d %H:%M:%S') AS at FROM events
)
SELECT p.trip_id FROM typed p JOIN typed d ON p.trip_id = d.trip_id AND p.event = 'pickup' AND d.event = 'dropoff'
 AND d.at BETWEEN p.at AND p.at + INTERVAL 6 HOUR
"""


def test_all_pairs_are_found_once(spark, sf_small, tmp_path):
    trips = [r["trip_id"] for r in streams.match_trip_events(spark, sf_small, str(tmp_path)).collect()]
    assert sorted(trips) == sorted(duckdb_result(sf_small, PAIRS_SQL)["trip_id"])
    alone = spark.read.parquet(f"{tmp_path}/unmatched")
    assert alone.where("trip_id < 0 or event is null").isEmpty() and not alone.isEmpty()
    assert not spark.read.parquet(f"{tmp_path}/unreadable").isEmpty()


def test_pairs_across_restarts(spark, tmp_path):
    def land(number, *messages):  # made up for the test
        rows = [(0, number * 10 + i, None, None, bytearray((m if isinstance(m, str) else json.dumps(m)).encode())) for i, m in enumerate(messages)]
        spark.createDataFrame(rows, pairing.MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")

    at = lambda trip, event, time, **more: {"trip_id": trip, "event": event, "event_time": f"2020-10-01 {time}", **more}
    matcher = pairing.TripMatcher(spark, lambda: spark.readStream.schema(pairing.MESSAGES).parquet(f"{tmp_path}/topic"), f"{tmp_path}/out")
    land(1, at(1, "pickup", "10:00:00", zone_id=4), at(2, "dropoff", "10:30:00", fare_amount=None), at(3, "pickup", "09:00:00"), "{bad", at(4, "ride", "10:00:00"))
    matcher.run_available()
    land(2, at(1, "dropoff", "10:20:00", zone_id=5, fare_amount=7.5), at(2, "pickup", "10:10:00"), at(1, "pickup", "10:00:00", zone_id=4),
         at(3, "dropoff", "15:00:00"), at(6, "pickup", "09:00:00"), at(6, "dropoff", "15:00:01"), at(5, "dropoff", "09:30:00"), at(5, "pickup", "09:30:01"))
    matcher.run_available()
    matcher.finish()
    read = lambda name: spark.read.parquet(f"{tmp_path}/out/{name}")
    assert sorted((r["trip_id"], r["pickup_zone_id"], r["dropoff_zone_id"], r["fare_amount"]) for r in read("trips").collect()) == [
        (1, 4, 5, 7.5), (2, None, None, None), (3, None, None, None)]
    assert sorted((r["trip_id"], r["event"]) for r in read("unmatched").collect()) == [
        (5, "dropoff"), (5, "pickup"), (6, "dropoff"), (6, "pickup")]
    assert read("unreadable").count() == 2 and os.path.isdir(f"{tmp_path}/out/_checkpoints")
