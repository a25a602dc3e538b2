"""Run a windowed aggregate over the topic into a keyed table, restartably.

With ``upsert`` the query runs in update mode: each micro-batch merges the windows
that it changed into a Parquet table by key, so open windows are stored as they
stand and a late batch only adds to them. Session windows can't be updated in
place; they run in append mode, where a session is emitted once, when the
watermark passes its end, and each micro-batch writes its own partition (a
replayed batch replaces it). Progress lives in the checkpoint: a restarted
query resumes after the last committed batch.

``finish`` closes the last sessions once all input is read: it drops an
end-of-input marker into a control folder, whose far-future event time moves the
watermark past every open window. The stream takes no input after that.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import writers
from farebox.streaming import topic
from farebox.streaming.windows import with_event_time


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Shuffle partitions for a stateful query's first start (then fixed by its checkpoint).

    Defaults to the cluster's default parallelism, so state stores scale
    with the executors instead of a fixed session-wide count.
    """
    n = n or max(1, spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


class KeyedWindowStream:
    """A restartable stream from the topic to one keyed window table."""

    def __init__(self, spark: SparkSession, source: Callable[[], DataFrame], root: str, name: str,
                 aggregate: Callable[[DataFrame], DataFrame], keys: list[str], time_key: str,
                 drop_null_key: str | None = None, delay: str = "5 seconds", upsert: bool = False):
        self.spark, self.source, self.root, self.name = spark, source, root, name
        self.aggregate, self.keys, self.time_key = aggregate, keys, time_key
        self.drop_null_key, self.delay, self.upsert = drop_null_key, delay, upsert
        self.control = f"{root}/_control/{name}"
        self.target = f"{root}/{name}"
        self.checkpoint = f"{root}/_checkpoints/{name}"

    def _ensure_control(self) -> None:
        writers.write_parquet(self.spark.createDataFrame([], topic.TOPIC_SCHEMA), self.control, mode="append")

    def _sink(self, batch: DataFrame, batch_id: int) -> None:
        # Windows of the end-of-input marker are control output, not results.
        rows = batch.filter(F.col(self.time_key) < F.lit(topic.END_OF_INPUT.strftime("%Y-%m-%d")).cast("timestamp"))
        if self.drop_null_key:
            rows = rows.filter(F.col(self.drop_null_key).isNotNull())
        if self.upsert:
            rows = rows.withColumn("_window_date", F.to_date(self.time_key))
            if not rows.isEmpty():
                # The date follows from the key, so a window never moves and only its own date is read.
                writers.upsert(self.spark, rows, self.target, [*self.keys, "_window_date"], "_window_date")
        else:
            writers.write_batch(rows, self.target, batch_id)

    def run_available(self) -> None:
        """Process everything available now, then stop (resumes from the checkpoint)."""
        self._ensure_control()
        if not self.spark.read.schema(topic.TOPIC_SCHEMA).parquet(self.control).isEmpty():
            raise RuntimeError(f"{self.name} has ended: its watermark is past all windows, so new messages would be lost")
        self._run()

    def _run(self) -> None:
        stream = self.source().unionByName(
            topic.read_topic(self.spark, self.control))
        decoded = topic.decode(stream).filter("readable")
        agg = self.aggregate(with_event_time(decoded, "event_time", self.delay))
        with state_partitions(self.spark):
            query = (agg.writeStream.outputMode("update" if self.upsert else "append").foreachBatch(self._sink)
                     .option("checkpointLocation", self.checkpoint)
                     .trigger(availableNow=True).queryName(f"{self.name}_{abs(hash(self.root)) % 10**6}")
                     .start())
            query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(str(exc))

    def finish(self) -> None:
        """Read all input, then close every window that is still open."""
        self.run_available()
        if not self.upsert:
            writers.append(topic.end_marker(self.spark), self.control)
            self._run()

    def table(self, schema) -> DataFrame:
        """The keyed result table (empty with ``schema`` when nothing was emitted)."""
        if not writers.path_exists(self.spark, self.target):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.target).select(*schema.names)
