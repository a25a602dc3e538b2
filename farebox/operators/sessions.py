"""Sessions of hot keys: built within slices of time, then joined where they meet at a slice's border.

All events of a key in one window would put a busy key into one task. Here a task takes one slice of a key, and only
the sessions that reach a border, at most two for each slice, come together by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

SLICE_SECONDS = 86400


def slice_start(time: str, seconds: int = SLICE_SECONDS) -> Column:
    """Start of the slice that ``time`` falls into; slices are aligned to the epoch."""
    return F.timestamp_micros(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(seconds * 1_000_000)))


def _runs(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of ``keys`` that follow each other without a gap, as one."""
    in_order = W.partitionBy(*keys).orderBy("session_start")
    starts = F.coalesce(F.col("session_start") > F.lag("session_end").over(in_order), F.lit(True))
    numbered = rows.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum(value).alias(value)).drop("_run")


def join_at_borders(parts: DataFrame, keys: list[str], value: str, gap_seconds: int, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Whole sessions from ``parts``, the sessions of single slices.

    ``parts`` has ``keys``, ``session_start``, ``session_end`` (``gap_seconds`` after the last event) and ``value``, which is summed.
    Parts that touch are joined, so events exactly the gap apart share a session.
    """
    gap, size = gap_seconds * 1_000_000, slice_seconds * 1_000_000
    from_border = F.pmod(F.unix_micros("session_start"), F.lit(size))
    last = F.unix_micros("session_end") - gap
    to_border = F.lit(size) - F.pmod(last, F.lit(size))
    marked = parts.select(*keys, "session_start", "session_end", value, ((from_border <= gap) | (to_border <= gap)).alias("_open"))
    inner = marked.where("not _open").drop("_open")
    return inner.unionByName(_runs(marked.where("_open").drop("_open"), keys, value))


def sessions(events: DataFrame, keys: list[str], time: str, gap_seconds: int, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``keys``, ``session_start``, ``session_end`` and ``num_events`` of every session of ``events``.

    A session goes on while the next event comes at most ``gap_seconds`` after the last; it ends that long after its last event.
    Events at one instant are counted before they are shuffled. Events without a time are left out; NULL is a key like any other.
    """
    instants = events.where(F.col(time).isNotNull()).groupBy(*keys, F.col(time).cast("timestamp").alias("session_start")).agg(
        F.count(F.lit(1)).alias("num_events"))
    ends = F.timestamp_micros(F.unix_micros("session_start") + gap_seconds * 1_000_000)
    parts = _runs(instants.withColumn("session_end", ends).withColumn("_slice", slice_start("session_start", slice_seconds)), [*keys, "_slice"], "num_events")
    return join_at_borders(parts, keys, "num_events", gap_seconds, slice_seconds)
