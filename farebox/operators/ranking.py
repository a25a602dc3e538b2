"""Row selection: first row per key and top-k with total tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number() == 1`` is planned as a window group limit, so each task
    keeps one row per key before the window sort. A hot key still lands in
    one partition; adaptive execution splits skewed shuffle partitions.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _sort_key(col: str, dtype: str, descending: bool) -> list[Column]:
    """Struct fields that order ``col`` ascending (or descending), NULLs last."""
    c = F.col(col)
    if descending:
        if dtype.startswith("timestamp"):
            c = -F.unix_micros(c.cast("timestamp"))
        elif dtype == "date":
            c = -F.unix_date(c)
        elif dtype in ("int", "bigint", "smallint", "tinyint", "double", "float") or dtype.startswith("decimal"):
            c = -c
        else:
            raise ValueError(f"descending order on {dtype} needs first_per_key")
    return [F.col(col).isNull(), c]


def first_per_key_combined(df: DataFrame, keys: list[str], order: list[tuple[str, str]]) -> DataFrame:
    """Keep the first row of each key group, as an aggregate that combines map-side.

    ``order`` is ``[(column, "asc" | "desc"), ...]`` with NULLs last; rows
    equal on the order columns must be interchangeable (equal on the columns
    kept). The row is chosen as the minimum of a struct of sort keys and
    values, which partial aggregation reduces inside each task before the
    shuffle: a key holding a large share of all rows, such as a group of
    copies, reaches the final aggregate as one row per task instead of as
    all its rows in one task.
    """
    types = dict(df.dtypes)
    rest = [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, (col, direction) in enumerate(order):
        null_flag, value = _sort_key(col, types[col], direction == "desc")
        sort_fields += [null_flag.alias(f"_n{i}"), value.alias(f"_v{i}")]
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
