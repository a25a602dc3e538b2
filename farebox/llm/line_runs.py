"""Deletion of repeated runs of lines, found in a suffix array over line ids.

The suffixes of all documents' line sequences are named by prefix doubling:
the name of 2k lines combines the names of their halves. Names are hashes of
content, so every task gives equal runs equal names without a global ranking
in each round. Suffixes that agree in their first ``min_words`` words then
lie side by side under one name: an interval of the suffix array whose longest
common prefix is long enough to delete. All copies but the first go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shingles import mixed
from farebox.session import new_run_dir, read_table

# Shorter runs, such as headings and licence lines, repeat by nature and stay.
MIN_WORDS = 50

RUNS = "id bigint, version bigint, name bigint, start int, stop int, again boolean"


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the shortest runs of at least ``min_words`` words from each line on and up to each line.

    Together they cover exactly the lines of every longer run inside which they lie.
    """
    sums = np.concatenate([[0], np.cumsum(words)])
    stops = np.searchsorted(sums, sums[:-1] + min_words)
    starts = np.searchsorted(sums, sums[1:] - min_words, "right") - 1
    onward, upward = stops < len(sums), starts >= 0
    runs = np.concatenate([np.stack([np.flatnonzero(onward), stops[onward]], 1),
                           np.stack([starts[upward], np.flatnonzero(upward) + 1], 1)])
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def run_names(lines: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Names of runs by prefix doubling over the line ids ``lines``."""
    sizes = stops - starts
    names, named, width = np.zeros(len(starts), np.uint64), lines, 1
    while len(starts) and width <= sizes.max():
        at = np.flatnonzero((sizes >= width) & (sizes < 2 * width))
        first, last = named[starts[at]], named[stops[at] - width]  # they overlap unless the size is 2 * width
        names[at] = mixed(mixed(first + sizes[at].astype(np.uint64)) + last)
        named = mixed(mixed(named[:max(0, len(named) - width)]) + named[width:])
        width *= 2
    return names


def repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Candidate runs of all ``texts`` (id, version, text); ``again`` marks lines that repeat inside their text."""
    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines = (text or "").split("\n")
                ids = np.array([xxhash.xxh3_64_intdigest(line.strip()) for line in lines], np.uint64)
                starts, stops = shortest_runs(np.array([len(line.split()) for line in lines]), min_words)
                names = run_names(ids, starts, stops)
                _, first, place = np.unique(names, return_index=True, return_inverse=True)
                first = first[place]
                again = first != np.arange(len(names))
                # A copy that overlaps the first one only loses the lines beyond it.
                starts = np.where(again, np.maximum(starts, stops[first]), starts)
                keep = starts < stops
                found.append((np.full(keep.sum(), row), names[keep], starts[keep], stops[keep], again[keep]))
            if not found:
                continue
            row, names, starts, stops, again = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
                 pa.array(names.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32)), pa.array(again)],
                [field.split()[0] for field in RUNS.split(", ")])

    return texts.mapInArrow(name_runs, RUNS)


def _without_lines(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    def cut(text: str | None, runs: np.ndarray | None) -> str | None:
        if runs is None or text is None:
            return text
        lines = text.split("\n")
        keep = np.ones(len(lines), bool)
        for run in runs:
            keep[int(run) >> 32:int(run) & 0xFFFFFFFF] = False
        return "\n".join(line for line, kept in zip(lines, keep) if kept)

    return pd.Series([cut(*row) for row in zip(texts, cuts)], dtype=object)


def without_repeated_runs(spark: SparkSession, docs: DataFrame, work_dir: str, min_words: int = MIN_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the later copies of line runs of at least ``min_words`` words.

    The copy in the document with the smallest id stays, and the first one
    inside a document. Lines are compared without surrounding white space. A
    document that loses all its words is dropped; null, empty and short texts stay as
    they are. Rows that share an id don't count as copies of each other, and
    rows without an id are left alone.
    """
    version = F.xxhash64(text_col)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    repeated_runs(texts, min_words).write.parquet(f"{work_dir}/runs")
    runs = spark.read.schema(RUNS).parquet(f"{work_dir}/runs")
    shared = runs.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    later = runs.join(shared, "name").where("id > first").select("id", "version", "start", "stop")
    cuts = (later.union(runs.where("again").select("id", "version", "start", "stop"))
            .groupBy("id", "version").agg(F.collect_set(F.expr("shiftleft(cast(start as bigint), 32) + stop")).alias("cuts")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col(id_col).cast("bigint").alias("id"),
                       version.alias("version"))
    # A deterministic function would be computed twice, by a second worker, as a filter on its texts follows.
    without_lines = F.pandas_udf(_without_lines, "string").asNondeterministic()
    cut = rows.join(cuts, ["id", "version"], "left").select("row", "cuts", without_lines(F.col("row")[text_col], "cuts").alias("left"))
    return cut.where(F.col("cuts").isNull() | F.col("left").rlike(r"\S")).select(
        F.col("row").withField(f"`{text_col}`", F.col("left")).alias("row")).select("row.*")


def documents_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each long run of lines kept where it comes first."""
    return without_repeated_runs(spark, read_table(spark, tables_dir, "documents"), new_run_dir(spark, "repeated_runs"))
