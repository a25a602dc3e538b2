"""Column naming, casting and unions across differing layouts."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name(name: str) -> str:
    """Trim; spaces and hyphens to ``_``; one pass of ``__`` to ``_``; lower case."""
    out = re.sub(r"[ \-]", "_", name.strip())
    out = out.replace("__", "_")
    return out.lower()


def normalize_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_name(c) for c in df.columns])


def rename_aliases(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename ``source -> target`` only where the source exists and the target does not."""
    present = set(df.columns)
    todo = {s: t for s, t in mapping.items() if s in present and t not in present}
    return df.withColumnsRenamed(todo) if todo else df


def conform(df: DataFrame, schema: T.StructType, required: list[str] | None = None,
            safe: bool = False) -> DataFrame:
    """Project onto ``schema``: cast present columns, pad absent ones with typed NULLs.

    A missing required column is an error. ``safe=True`` turns unreadable
    values into NULL instead of failing.
    """
    present = set(df.columns)
    missing = [c for c in (required or []) if c not in present]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            c = c.try_cast(f.dataType) if safe else c.cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def union_padded(frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    """UNION ALL of frames conformed to one declared superset of columns."""
    return reduce(lambda a, b: a.unionByName(b), [conform(f, schema) for f in frames])


def union_common(frames_by_tag: dict[str, DataFrame], tag_column: str) -> DataFrame:
    """UNION ALL on the columns all frames share, in the first frame's order, tagged."""
    frames = list(frames_by_tag.items())
    common = [c for c in frames[0][1].columns if all(c in f.columns for _, f in frames[1:])]
    tagged = [f.select(*common).withColumn(tag_column, F.lit(tag)) for tag, f in frames]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def union_evolving(frames: list[DataFrame]) -> DataFrame:
    """Union of whatever columns the frames have; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
