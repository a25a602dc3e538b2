"""Trips started and ended per zone and hour, from a stream: reference SQL, lagging partitions, resends and restarts."""

from __future__ import annotations

import json

from farebox.jobs import streams
from farebox.streaming import balance, pairing
from tests.oracle import assert_same


def test_balance_matches_reference_sql(spark, sf_small, tmp_path):
    assert_same(streams.live_zone_balance(spark, sf_small, str(tmp_path)), sf_small, streams.LIVE_ZONE_BALANCE_SQL)


def test_partitions_days_apart_and_restarts(spark, tmp_path):
    def land(*messages):  # made up for the test
        rows = [(partition, offset, None, None, bytearray(text.encode())) for offset, (partition, text) in enumerate(messages)]
        spark.createDataFrame(rows, pairing.MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")

    def event(trip, kind, time, zone):
        return json.dumps({"trip_id": trip, "event": kind, "event_time": f"2020-10-{time}", "zone_id": zone})

    def run():
        balance.run_available(spark, spark.readStream.schema(pairing.MESSAGES).parquet(f"{tmp_path}/topic"), f"{tmp_path}/out")
        return sorted(((r["window_start"].day, r["window_start"].hour, r["zone_id"], r["pickups"], r["dropoffs"], r["balance"])
                       for r in balance.stored(spark, f"{tmp_path}/out").collect()), key=str)

    first = event(1, "pickup", "05 10:59:59", 7)
    land((0, first), (0, first), (0, "{bad"), (0, event(2, "dropoff", "05 11:00:00", None)))
    assert run() == [(5, 10, 7, 1, 0, -1), (5, 11, None, 0, 1, 1)]
    land((1, event(3, "dropoff", "02 08:00:00", 7)), (1, first), (1, event(4, "dropoff", "05 10:00:00", 7)), (1, event(5, "dropoff", "05 10:00:00", 7)))
    after = [(2, 8, 7, 0, 1, 1), (5, 10, 7, 1, 2, 1), (5, 11, None, 0, 1, 1)]
    assert run() == after
    balance.add_batch(spark, spark.read.parquet(f"{tmp_path}/topic"), f"{tmp_path}/out")
    assert run() == after
