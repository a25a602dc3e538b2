"""Tables stored as folders, and merges over null keys, null partitions and moved keys."""

from __future__ import annotations

import pytest

from farebox.jobs import documents, storage, streams
from farebox.operators import writers
from farebox.streaming import topic


@pytest.fixture()
def folder_tables(spark, sf_tiny, tmp_path):
    """The topic and the yellow trips, each as a folder of three files."""
    for name in ("trip_messages", "yellow_trips"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [storage.register_external_trips, streams.decode_trip_messages, streams.five_minute_zone_counts])
def test_folders_read_like_single_files(spark, sf_tiny, folder_tables, job):
    assert job(spark, folder_tables).count() == job(spark, sf_tiny).count() > 0


ROWS = "k int, part string, v int"


def _rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("k", "part", "v").collect()), key=str)


def test_upsert_matches_nulls_and_moves_keys(spark, tmp_path):
    target = f"{tmp_path}/t"
    first = spark.createDataFrame([(1, None, 1), (2, None, 2), (None, "a", 3), (4, "a", 4), (5, "b", 5)], ROWS)
    writers.upsert(spark, first, target, ["k"], "part")
    batch = spark.createDataFrame([(1, None, 10), (None, "a", 30), (5, "a", 50)], ROWS)
    for _ in range(2):  # a rerun changes nothing
        writers.upsert(spark, batch, target, ["k"], "part")
        assert _rows(spark, target) == sorted(
            [(1, None, 10), (2, None, 2), (None, "a", 30), (4, "a", 4), (5, "a", 50)], key=str)


def test_delete_insert_keeps_a_null_batch(spark, tmp_path):
    target = f"{tmp_path}/t"
    writers.delete_insert(spark, spark.createDataFrame([(1, None, 1), (2, "a", 2)], ROWS), target, "part")
    writers.delete_insert(spark, spark.createDataFrame([(3, None, 3)], ROWS), target, "part")
    assert _rows(spark, target) == [(2, "a", 2), (3, None, 3)]


def test_published_messages_decode_in_full(spark, sf_small):
    sent = streams.publish_trip_messages(spark, sf_small)
    decoded = topic.decode(sent.selectExpr("value"))
    assert decoded.where("get_json_object(cast(value as string), '$.passenger_count') is not null"
                         " and passenger_count is null").isEmpty()
    assert decoded.where("not readable").isEmpty()


def test_fraction_digits_and_whole_numbers_decode(spark):
    # Made-up messages for the test.
    values = ['{"lpep_pickup_datetime":"2020-10-01 10:00:00.1234567","passenger_count":1.0}',
              '{"lpep_pickup_datetime":"2020-10-01 10:00:00","passenger_count":"1.5"}']
    rows = topic.decode(spark.createDataFrame([(v.encode(),) for v in values], "value binary")).collect()
    assert [(r["readable"], r["passenger_count"]) for r in rows] == [(True, 1), (True, None)]


def test_ride_summary_without_rides(spark, tmp_path, sf_tiny):
    spark.read.parquet(f"{sf_tiny}/ride_pages.parquet").limit(0).write.parquet(f"{tmp_path}/ride_pages.parquet")
    assert documents.ride_summary(spark, str(tmp_path)).first()[0] is None


def test_table_load_keeps_the_table(spark, sf_tiny):
    rows = storage.ingest_green_to_table(spark, sf_tiny, "green_kept").count()
    made = spark.sql("DESCRIBE EXTENDED green_kept").where("col_name = 'Created Time'").first()["data_type"]
    assert storage.ingest_green_to_table(spark, sf_tiny, "green_kept").count() == rows
    assert spark.sql("DESCRIBE EXTENDED green_kept").where("col_name = 'Created Time'").first()["data_type"] == made
