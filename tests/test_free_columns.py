"""Jobs whose ids or stamps are free: every other column against a brute-force DuckDB version."""

from __future__ import annotations

from farebox.jobs import documents, elt, storage
from tests.oracle import duckdb_result, rows_of

INGEST_WINDOW_SQL = """
SELECT VendorID AS vendorid, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS ratecodeid, store_and_fwd_flag,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS trip_type, 'yellow' AS taxi_type,
       'yellow_tripdata_' || strftime(tpep_pickup_datetime, '%Y-%m') || '.parquet' AS source_url
FROM yellow_trips WHERE tpep_pickup_datetime >= '2019-03-01' AND tpep_pickup_datetime < '2019-05-01'
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       NULL, ehail_fee, trip_type, 'green',
       'green_tripdata_' || strftime(lpep_pickup_datetime, '%Y-%m') || '.parquet'
FROM green_trips WHERE lpep_pickup_datetime >= '2019-03-01' AND lpep_pickup_datetime < '2019-05-01'
"""

IDS_SQL = """
SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, 'yellow' AS taxi_type,
       CAST(payment_type AS INTEGER) AS payment_type_id
FROM yellow_trips WHERE tpep_pickup_datetime >= '2019-03-15' AND tpep_pickup_datetime < '2019-05-01'
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, CAST(TRUNC(passenger_count) AS BIGINT),
       trip_distance, 'green', CAST(TRUNC(payment_type) AS INTEGER)
FROM green_trips WHERE lpep_pickup_datetime >= '2019-03-15' AND lpep_pickup_datetime < '2019-05-01'
"""

RIDES_SQL = """
WITH p AS (
  SELECT feed, page_number,
         from_json(body, '[{"vendor_name":"VARCHAR","trip_pickup_date_time":"VARCHAR",
           "trip_dropoff_date_time":"VARCHAR","passenger_count":"BIGINT","trip_distance":"DOUBLE",
           "start_lon":"DOUBLE","start_lat":"DOUBLE","end_lon":"DOUBLE","end_lat":"DOUBLE",
           "payment_type":"VARCHAR","fare_amt":"DOUBLE","surcharge":"DOUBLE","tip_amount":"DOUBLE",
           "tolls_amt":"DOUBLE","total_amount":"DOUBLE"}]') AS recs
  FROM ride_pages),
s AS (SELECT feed, MIN(CASE WHEN len(recs) = 0 THEN page_number END) AS stop FROM p GROUP BY feed),
t AS (SELECT p.* FROM p JOIN s USING (feed) WHERE s.stop IS NULL OR p.page_number < s.stop),
r AS (SELECT unnest(recs) AS r FROM t)
SELECT r.vendor_name, strptime(r.trip_pickup_date_time, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       strptime(r.trip_dropoff_date_time, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       r.passenger_count, r.trip_distance, r.start_lon, r.start_lat, r.end_lon, r.end_lat,
       r.payment_type, r.fare_amt, r.surcharge, r.tip_amount, r.tolls_amt, r.total_amount
FROM r
"""

BOOKS_SQL = """
SELECT d.key, d.title, d.first_publish_year, d.edition_count,
       d.editions.numFound AS editions__num_found, d.editions.start AS editions__start
FROM (SELECT unnest(docs) AS d, response_id, generate_subscripts(docs, 1) AS pos FROM book_pages) x
QUALIFY row_number() OVER (PARTITION BY d.key ORDER BY response_id, pos) = 1
"""


def _same_without(df, sf, sql, drop):
    got = df.drop(*drop).toPandas()
    want = duckdb_result(sf, sql)
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)


def test_ingest_window_without_run_stamp(spark, sf_small):
    _same_without(elt.ingest_trips_window(spark, sf_small), sf_small, INGEST_WINDOW_SQL, ["extracted_at"])


def test_ids_layout_without_ids(spark, sf_small):
    _same_without(elt.ingest_trips_with_ids(spark, sf_small), sf_small, IDS_SQL, ["trip_id"])


def test_rides_without_load_ids(spark, sf_small):
    _same_without(documents.load_ride_pages(spark, sf_small), sf_small, RIDES_SQL, ["_load_id", "_row_id"])


def test_books_without_load_ids(spark, sf_small):
    _same_without(documents.load_book_pages(spark, sf_small), sf_small, BOOKS_SQL, ["_load_id", "_row_id"])


def test_child_tables_match_lists(spark, sf_small):
    for job, field in [(documents.book_author_names, "author_name"), (documents.book_languages, "language")]:
        got = job(spark, sf_small).select("value", "_list_idx").toPandas()
        want = duckdb_result(sf_small, f"""
            SELECT v AS value, CAST(i - 1 AS BIGINT) AS _list_idx FROM (
              SELECT unnest(d.{field}) AS v, generate_subscripts(d.{field}, 1) AS i FROM ({BOOKS_SQL.replace(
                  "SELECT d.key, d.title, d.first_publish_year, d.edition_count,", "SELECT d,").replace(
                  "d.editions.numFound AS editions__num_found, d.editions.start AS editions__start", "1 AS one")}) b)""")
        assert rows_of(got) == rows_of(want)


def test_load_history_counts_equal_tables(spark, sf_small):
    hist = {r["table_name"]: r["row_count"] for r in documents.load_history_audit(spark, sf_small).collect()}
    assert hist["rides"] == documents.load_ride_pages(spark, sf_small).count()
    assert hist["books"] == documents.load_book_pages(spark, sf_small).count()
    assert hist["books__author_name"] == documents.book_author_names(spark, sf_small).count()
    assert hist["books__editions__docs__language"] == documents.book_edition_languages(spark, sf_small).count()


def test_output_files_hold_the_table(spark, sf_small):
    from farebox.operators import writers
    from farebox.session import new_run_dir
    path = new_run_dir(spark, "test-files") + "/y"
    y = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    writers.write_parquet(y, path, mode="overwrite", files=4)
    assert rows_of(spark.read.parquet(path).toPandas()) == rows_of(y.toPandas())
    assert writers.file_profile(spark, path).first()["file_count"] == 4
    assert storage.output_file_profile(spark, sf_small).first()["file_count"] == 4
