"""Event-time window aggregates; the same functions accept batch and streaming frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.measures import MONEY
from farebox.operators.sessions import slice_start


def with_event_time(df: DataFrame, col: str = "event_time", delay: str = "5 seconds") -> DataFrame:
    """Declare ``col`` as event time with a watermark ``delay`` behind the largest seen."""
    return df.withWatermark(col, delay)


def tumbling_count(df: DataFrame, key: str = "PULocationID", size: str = "5 minutes") -> DataFrame:
    """``(window_start, key, num_trips)`` over epoch-aligned tumbling windows."""
    return (df.groupBy(F.window("event_time", size), key)
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("window.start").alias("window_start"), key, "num_trips"))


def tumbling_sum(df: DataFrame, col: str = "tip_amount", size: str = "1 hour",
                 name: str = "total_tip_amount") -> DataFrame:
    """``(window_start, total)`` over all keys; the sum is exact (decimal) and NULLs are ignored."""
    return (df.groupBy(F.window("event_time", size))
            .agg(F.sum(F.col(col).cast(MONEY)).alias("_sum"))
            .select(F.col("window.start").alias("window_start"), F.col("_sum").cast("double").alias(name)))


def session_count(df: DataFrame, key: str = "PULocationID", gap: str = "5 minutes", slice_seconds: int | None = None) -> DataFrame:
    """``(session_start, session_end, key, num_trips)``; a session ends at its last event plus the gap,
    and events exactly one gap apart belong to the same session.

    With ``slice_seconds``, sessions are cut where such a slice of time ends, so that several tasks share a busy key;
    ``join_at_borders`` makes them whole."""
    slices = [slice_start("event_time", slice_seconds).alias("_slice")] if slice_seconds else []
    return (df.groupBy(F.session_window("event_time", gap), key, *slices)
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("session_window.start").alias("session_start"),
                    F.col("session_window.end").alias("session_end"), key, "num_trips"))
