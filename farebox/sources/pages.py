"""Paged API extracts landed as one row per fetched page.

Numbered pages end at the first empty page of each feed (later pages are
stale); offset pages carry their records under a list field. Pages are
parsed where they lie, in parallel, with the records' declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one ride record as the ride API serves them.
RIDE_RECORD = T.StructType([
    T.StructField("vendor_name", T.StringType()),
    T.StructField("trip_pickup_date_time", T.StringType()),
    T.StructField("trip_dropoff_date_time", T.StringType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("rate_code", T.StringType()),
    T.StructField("store_and_forward", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amt", T.DoubleType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amt", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])
RIDE_TIME_FIELDS = ["trip_pickup_date_time", "trip_dropoff_date_time"]
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


EMPTY_PAGE = r"^\s*\[\s*\]\s*$"


def pages_until_first_empty(pages: DataFrame, feed: str = "feed", page_number: str = "page_number",
                            body: str = "body") -> DataFrame:
    """Pages of each feed before its first page whose body is an empty JSON list.

    The stop page per feed is a grouped minimum over the page text (no JSON
    parsing), joined back; pages are never ordered or collected on the driver.
    """
    stops = (pages.groupBy(feed)
             .agg(F.min(F.when(F.col(body).rlike(EMPTY_PAGE), F.col(page_number))).alias("_stop")))
    return (pages.join(stops, feed, "left")
            .filter(F.col("_stop").isNull() | (F.col(page_number) < F.col("_stop")))
            .drop("_stop"))


def ride_records(pages: DataFrame) -> DataFrame:
    """One row per ride on the pages taken, with its page id and position."""
    taken = pages_until_first_empty(pages)
    rides = taken.select("page_id", F.posexplode(F.from_json("body", T.ArrayType(RIDE_RECORD))).alias("_pos", "r"))
    fields = [F.to_timestamp(F.col("r")[f], TIME_PATTERN).alias(f) if f in RIDE_TIME_FIELDS
              else F.col("r")[f].alias(f) for f in RIDE_RECORD.names]
    return rides.select("page_id", "_pos", *fields)


def book_docs(responses: DataFrame) -> DataFrame:
    """Every doc of every response with its response id and position."""
    return responses.select("response_id", F.posexplode("docs").alias("_pos", "doc"))
