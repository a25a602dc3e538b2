"""The trip topic as a stream (Kafka, or its landed Parquet copy) and message decoding.

Messages are UTF-8 JSON objects. Every field is first read as text, so JSON
numbers and numeric text convert alike, then typed; a field that is absent,
null or unreadable becomes NULL. A message is *readable* when it is a JSON
object whose pickup time reads as ``yyyy-MM-dd HH:mm:ss`` with optional
fraction digits; the pickup is its event time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import flat_schema

TOPIC_SCHEMA = flat_schema(
    "topic_partition int, topic_offset bigint, broker_timestamp timestamp, message_key binary, value binary")

# Message fields as sent, and the type each is read as.
MESSAGE_FIELDS = [
    ("lpep_pickup_datetime", "time"), ("lpep_dropoff_datetime", "time"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("passenger_count", "int"),
    ("trip_distance", "double"), ("tip_amount", "double"), ("total_amount", "double"),
]
EVENT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
_CORRUPT = "_corrupt_message"
_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n, _ in MESSAGE_FIELDS]
                            + [T.StructField(_CORRUPT, T.StringType())])

DECODED_COLUMNS = ["topic_partition", "topic_offset", "event_time", "dropoff_datetime", "PULocationID",
                   "DOLocationID", "passenger_count", "trip_distance", "tip_amount", "total_amount"]

# Event time of the end-of-input marker: later than any real trip.
END_OF_INPUT = _dt.datetime(9000, 1, 1)


def read_topic(spark: SparkSession, location: str, file_glob: str | None = None,
               kafka: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the topic from the earliest offset.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``) the
    broker is read; otherwise ``location`` is a folder of landed topic
    Parquet files (``file_glob`` selects them), replayed file by file.
    """
    if kafka:
        raw = (spark.readStream.format("kafka").options(**kafka)
               .option("startingOffsets", "earliest").load())
        return raw.select(F.col("partition").alias("topic_partition"),
                          F.col("offset").alias("topic_offset"),
                          F.col("timestamp").alias("broker_timestamp"),
                          F.col("key").alias("message_key"), "value")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def _typed(text: Column, kind: str) -> Column:
    if kind == "time":
        return F.when(text.rlike(EVENT_TIME), text.try_cast("timestamp"))
    if kind == "int":  # senders also write whole numbers as 1.0
        number = text.try_cast("double")
        return F.coalesce(text.try_cast("int"), F.when(number == F.floor(number), number.try_cast("int")))
    return text.try_cast(kind)


def decode(messages: DataFrame) -> DataFrame:
    """Add the typed fields and a ``readable`` flag to every message."""
    parsed = F.from_json(F.col("value").cast("string"), _TEXT_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    with_text = messages.withColumn("_m", parsed)
    typed = {name: _typed(F.col("_m").getField(name), kind) for name, kind in MESSAGE_FIELDS}
    is_object = F.col("_m").isNotNull() & F.col(f"_m.{_CORRUPT}").isNull()
    return with_text.select(
        "*",
        typed["lpep_pickup_datetime"].alias("event_time"),
        typed["lpep_dropoff_datetime"].alias("dropoff_datetime"),
        *[typed[n].alias(n) for n, _ in MESSAGE_FIELDS[2:]],
        is_object.alias("json_object"),
        (is_object & typed["lpep_pickup_datetime"].isNotNull()).alias("readable"),
    ).drop("_m")


def quarantined_rows(messages: DataFrame) -> DataFrame:
    return decode(messages).filter(~F.col("readable")).select("topic_partition", "topic_offset", "value")


def end_marker(spark: SparkSession) -> DataFrame:
    """One control message whose event time closes every open window."""
    value = ('{"lpep_pickup_datetime":"%s"}' % END_OF_INPUT.strftime("%Y-%m-%d %H:%M:%S")).encode()
    return spark.createDataFrame([(-1, -1, _dt.datetime.now(_dt.timezone.utc), None, value)], TOPIC_SCHEMA)
