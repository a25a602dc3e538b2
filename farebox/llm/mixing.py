"""Mixing sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import read_table

# Exponent that flattens source sizes into target weights: 1 keeps the sizes'
# own proportions, 0 gives every source the same weight.
FLATTENING = 0.7
# Up to this many sources, their repetition rates are sent to the documents; beyond it, the two are joined by source.
FEW_SOURCES = 10_000


def poisson_steps(rates: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities of 0, 1, 2, ... repeats, up to the last below 1."""
    def steps(rate: float) -> np.ndarray:
        k = np.arange(int(rate + 12 * rate ** 0.5 + 30))
        logs = np.log(np.maximum(k, 1)).cumsum()
        cumulative = np.exp(k * np.log(rate) - rate - logs).cumsum() if rate > 0 else np.ones(1)
        return cumulative[cumulative < 1 - 1e-15]

    return rates.map(steps)


def flattened_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                      power: float = FLATTENING) -> DataFrame:
    """``(source, weight)`` per source: its characters to the given power."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double"))
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def repeat_to_weights(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 17,
                      id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with each row repeated or left out so that sources reach their target weights.

    ``weights`` has one row per ``source`` (null allowed) and a non-negative
    ``weight``; the result holds about ``epochs`` times the characters of the
    sources that have a weight, shared out in those proportions. A source
    without a weight is left out, and so is one whose texts are all null or empty; the others share its weight. Each document draws its number of copies by
    inverting a Poisson distribution at a point hashed from ``seed`` and its id, so
    reruns and retried tasks repeat the same draws; rows that share an id share
    the draw. Rows come back in random order, with the columns of ``docs``.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row")).select(
        "row", F.col("row")[id_col].alias("id"), F.col("row")[source_col].alias("source"))
    sizes = docs.groupBy(F.col(source_col).alias("of")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double")).alias("size"))
    targets = sizes.where("size > 0").join(weights, F.col("of").eqNullSafe(F.col("source"))).select("of", "size", "weight")
    totals = targets.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(epochs) * F.col("all_size") * F.col("weight") / F.nullif("all_weight", F.lit(0.0)) / F.col("size")
    steps = F.pandas_udf(poisson_steps, "array<double>")(F.coalesce(rate, F.lit(0.0)))
    chances = targets.join(totals).select("of", steps.alias("steps"))
    known = chances.take(FEW_SOURCES + 1)
    if len(known) <= FEW_SOURCES:
        chances = F.broadcast(docs.sparkSession.createDataFrame(known, chances.schema))

    point = F.expr(f"shiftrightunsigned(xxhash64({int(seed)}, id), 11) / pow(2, 53)")
    drawn = rows.join(chances, F.col("source").eqNullSafe(F.col("of"))).withColumn("point", point)
    copies = drawn.select("row", "id", F.expr("explode(sequence(0, size(filter(steps, s -> s <= point))))").alias("copy"))
    place = F.xxhash64(F.lit(seed), "copy", "id")
    return copies.where("copy > 0").withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of the documents with large sources damped and small ones repeated, in random order."""
    docs = read_table(spark, tables_dir, "documents")
    return repeat_to_weights(docs, flattened_weights(docs))
