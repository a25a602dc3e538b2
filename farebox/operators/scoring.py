"""Batch scoring with a Python model and least-squares fitting as Spark aggregates.

Scoring runs the model on Arrow batches: each task hands
whole column vectors to the model instead of one row at a time. A model is a
callable from a pandas DataFrame to a pandas Series, applied row-wise in
effect, so the result never depends on how rows are split into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = Callable[[pd.DataFrame], pd.Series]


def distance_times_five(batch: pd.DataFrame) -> pd.Series:
    """Stand-in duration model: five minutes per unit of distance."""
    return batch["trip_distance"] * 5


@dataclass(frozen=True)
class LinearDurationModel:
    """``intercept + slope * trip_distance`` with fitted coefficients."""

    intercept: float
    slope: float

    def __call__(self, batch: pd.DataFrame) -> pd.Series:
        return self.intercept + self.slope * batch["trip_distance"]


def score_batches(df: DataFrame, model: Model, output: str = "predicted_duration",
                  features: tuple[str, ...] = ("trip_distance",)) -> DataFrame:
    """Append ``output`` (double) computed by ``model`` on Arrow batches of the ``features``.

    The other columns stay in Spark and come back unchanged. pandas shows NULL as NaN; a NaN that the model returns is
    stored as NULL where a feature is NULL, else as NaN.
    """
    def apply(batch: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_struct_array(batch)
        scores = model(rows.to_pandas()).to_numpy("float64")
        missing = np.any([column.is_null().to_numpy(zero_copy_only=False) for column in rows.columns], axis=0)
        return pa.array(scores, pa.float64(), mask=np.isnan(scores) & missing, from_pandas=False)

    return df.withColumn(output, F.arrow_udf(apply, "double")(F.struct(*features)))


def fit_line(df: DataFrame, x: Column | str, y: Column | str, group: list[str]) -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` per group, with n and r2.

    Uses population covariance and variance (stable one-pass aggregates that
    merge across partitions), so each group costs one aggregate pass.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    slope = F.try_divide(F.covar_pop(xc, yc), F.var_pop(xc))
    return (df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(yc) - slope * F.avg(xc)).alias("intercept"),
        slope.alias("slope"),
        F.pow(F.corr(xc, yc), 2).alias("r2"),
    ))
