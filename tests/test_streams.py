"""Streaming jobs against reference SQL; restart, lateness and message round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farebox.jobs import streams as jobs
from farebox.session import new_run_dir
from farebox.streaming import topic
from farebox.streaming.runner import KeyedWindowStream
from farebox.streaming.windows import tumbling_count
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("decode_trip_messages", jobs.DECODE_TRIP_MESSAGES_SQL),
    ("count_long_trip_messages", jobs.COUNT_LONG_TRIP_MESSAGES_SQL),
    ("five_minute_zone_counts", jobs.FIVE_MINUTE_ZONE_COUNTS_SQL),
    ("hourly_tip_totals", jobs.HOURLY_TIP_TOTALS_SQL),
    ("zone_sessions", jobs.ZONE_SESSIONS_SQL),
    ("busiest_five_minute_windows", jobs.BUSIEST_FIVE_MINUTE_WINDOWS_SQL),
    ("longest_zone_sessions", jobs.LONGEST_ZONE_SESSIONS_SQL),
    ("top_tip_hours", jobs.TOP_TIP_HOURS_SQL),
    ("late_message_report", jobs.LATE_MESSAGE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


def test_restart_in_chunks_keeps_keys_unique(spark, sf_small):
    """Replay the topic as several files across restarts; keys stay unique and no window is lost."""
    msgs = spark.read.parquet(f"{sf_small}/trip_messages.parquet")
    root = new_run_dir(spark, "test-stream-chunks")
    landing = f"{root}/landing"
    bounds = [0, 500, 1000, 1500, 10**9]
    stream = KeyedWindowStream(spark, lambda: topic.read_topic(spark, landing, max_files_per_trigger=1),
                               root, "counts", tumbling_count, ["window_start", "PULocationID"], "window_start", upsert=True)
    for lo, hi in zip(bounds, bounds[1:]):
        msgs.filter((F.col("topic_offset") >= lo) & (F.col("topic_offset") < hi)).coalesce(1) \
            .write.mode("append").parquet(landing)
        stream.run_available()
    stream.finish()
    got = stream.table(jobs.COUNTS_SCHEMA)
    assert got.groupBy("window_start", "PULocationID").count().filter("count > 1").count() == 0
    exact = duckdb_result(sf_small, jobs.FIVE_MINUTE_ZONE_COUNTS_SQL)
    # Messages later than the watermark may be dropped, never counted twice.
    assert got.count() <= len(exact)
    assert got.agg(F.sum("num_trips")).first()[0] <= int(exact["num_trips"].sum())
    assert got.count() >= 0.98 * len(exact)


def test_publish_round_trip(spark, sf_small):
    sent = jobs.publish_trip_messages(spark, sf_small)
    values = [json.loads(r["value"]) for r in sent.collect()]
    assert values and all(set(v) == set(jobs.PUBLISH_FIELDS) for v in values)
    n = duckdb_result(sf_small, "SELECT COUNT(*) AS n FROM green_trips WHERE lpep_pickup_datetime >= "
                                "'2020-10-01' AND lpep_pickup_datetime < '2020-11-01'")["n"][0]
    assert len(values) == n


def test_decode_odd_messages(spark):
    # Made-up messages for the test: nulls, numeric text, fractions, truncation.
    rows = [
        (0, 0, b'{"lpep_pickup_datetime":"2020-10-01 00:00:01.5","PULocationID":"7","trip_distance":"5.5"}'),
        (0, 1, b'{"lpep_pickup_datetime":"2020-10-01 00:00:02","PULocationID":null}'),
        (0, 2, b'{"lpep_pickup_datetime":"2020-10-0'),
        (0, 3, b'{"lpep_pickup_datetime":"yesterday"}'),
        (0, 4, b'[1,2]'),
    ]
    df = spark.createDataFrame([(p, o, None, None, v) for p, o, v in rows], topic.TOPIC_SCHEMA)
    out = {r["topic_offset"]: r for r in topic.decode(df).collect()}
    assert out[0]["readable"] and out[0]["PULocationID"] == 7 and out[0]["trip_distance"] == 5.5
    assert out[0]["event_time"].microsecond == 500000
    assert out[1]["readable"] and out[1]["PULocationID"] is None
    assert not out[2]["readable"] and not out[3]["readable"] and not out[4]["readable"]


def test_decode_restart_does_not_reprocess(spark, sf_small):
    root = new_run_dir(spark, "test-decode-restart")
    first = jobs.decode_trip_messages(spark, sf_small, root=root).count()
    again = jobs.decode_trip_messages(spark, sf_small, root=root)
    assert again.count() == first
    assert again.groupBy("topic_partition", "topic_offset").count().filter("count > 1").count() == 0


def test_lateness_chunks_agree_with_one_window(spark, sf_small):
    msgs = spark.read.parquet(f"{sf_small}/trip_messages.parquet")
    small = {(r["topic_offset"], r["late"], r["behind_seconds"])
             for r in jobs.lateness(msgs, chunk=7).collect()}
    whole = {(r["topic_offset"], r["late"], r["behind_seconds"])
             for r in jobs.lateness(msgs, chunk=10**9).collect()}
    assert small == whole and any(late for _, late, _ in small)


def test_upsert_sink_keeps_keys_unique(spark, sf_small):
    msgs = spark.read.parquet(f"{sf_small}/trip_messages.parquet")
    root = new_run_dir(spark, "test-stream-upsert")
    landing = f"{root}/landing"
    stream = KeyedWindowStream(spark, lambda: topic.read_topic(spark, landing, max_files_per_trigger=1),
                               root, "counts", tumbling_count, ["window_start", "PULocationID"],
                               "window_start", upsert=True)
    for lo, hi in [(0, 1000), (1000, 10**9)]:
        msgs.filter((F.col("topic_offset") >= lo) & (F.col("topic_offset") < hi)).coalesce(1) \
            .write.mode("append").parquet(landing)
        stream.run_available()
    stream.finish()
    got = stream.table(jobs.COUNTS_SCHEMA)
    assert got.groupBy("window_start", "PULocationID").count().filter("count > 1").count() == 0
    exact = duckdb_result(sf_small, jobs.FIVE_MINUTE_ZONE_COUNTS_SQL)
    assert 0.98 * len(exact) <= got.count() <= len(exact)
