"""Split nested records into linked relational tables.

Every list column becomes a child table named ``<parent>__<field>``, one row
per element with ``_parent_id`` (the parent row's ``_row_id``), ``_list_idx``
(position from 0) and its own ``_row_id``; scalar elements go to a ``value``
column, object elements are flattened in turn. Object fields are flattened
into the parent with ``__`` between names; lists nested inside objects
become children named by the whole path. Names are converted to snake case.

The walk is over the *schema* on the driver; the data work is one
``posexplode`` per list, so each child table is a narrow transformation of
its parent and nothing is collected.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_ID, PARENT_ID, LIST_IDX = "_row_id", "_parent_id", "_list_idx"


def snake_case(name: str) -> str:
    """``numFound`` -> ``num_found``; other characters outside ``[a-z0-9_]`` become ``_``."""
    out = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    return re.sub(r"[^a-z0-9_]", "_", out.lower())


def child_row_id(parent_id: Column, path: str, idx: Column) -> Column:
    """Stable id of a child row: digest of parent id, table path and position."""
    return F.md5(F.concat_ws("|", parent_id, F.lit(path), idx.cast("string")))


def _flatten(col: Column, dtype: T.DataType, prefix: str,
             scalars: list[Column], lists: list[tuple[str, Column, T.ArrayType]]) -> None:
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            name = f"{prefix}__{snake_case(f.name)}" if prefix else snake_case(f.name)
            _flatten(col.getField(f.name), f.dataType, name, scalars, lists)
    elif isinstance(dtype, T.ArrayType):
        lists.append((prefix, col, dtype))
    else:
        scalars.append(col.alias(prefix))


def normalize(df: DataFrame, name: str, carry: list[str] | None = None) -> dict[str, DataFrame]:
    """Tables for a DataFrame whose rows already carry ``_row_id``.

    ``carry`` names columns kept as they are on the root table (e.g. a load id).
    Returns ``{table_name: DataFrame}``, the root under ``name``.
    """
    carry = carry or []
    scalars: list[Column] = []
    lists: list[tuple[str, Column, T.ArrayType]] = []
    for f in df.schema.fields:
        if f.name == ROW_ID or f.name in carry:
            continue
        _flatten(F.col(f"`{f.name}`"), f.dataType, snake_case(f.name), scalars, lists)
    tables = {name: df.select(*scalars, *[F.col(c) for c in carry], F.col(ROW_ID))}
    for field_path, col, atype in lists:
        child_name = f"{name}__{field_path}"
        exploded = df.select(F.col(ROW_ID).alias(PARENT_ID), F.posexplode(col).alias("_pos", "_elem"))
        child = exploded.select(
            F.col("_elem").alias("value"),
            F.col(PARENT_ID),
            F.col("_pos").cast("bigint").alias(LIST_IDX),
            child_row_id(F.col(PARENT_ID), child_name, F.col("_pos")).alias(ROW_ID),
        )
        if isinstance(atype.elementType, T.StructType):
            inner = child.select(
                *[F.col("value").getField(f.name).alias(f.name) for f in atype.elementType.fields],
                PARENT_ID, LIST_IDX, ROW_ID)
            sub = normalize(inner, child_name, carry=[PARENT_ID, LIST_IDX])
            tables.update(sub)
        elif isinstance(atype.elementType, T.ArrayType):
            sub = normalize(child, child_name, carry=[PARENT_ID, LIST_IDX])
            tables.update(sub)
        else:
            tables[child_name] = child
    return tables


def join_child(parent: DataFrame, child: DataFrame, how: str = "inner") -> DataFrame:
    """Reattach child rows to their parent rows by the parent's ``_row_id``."""
    c = child.withColumnRenamed(ROW_ID, "_child_row_id")
    return parent.join(c, parent[ROW_ID] == c[PARENT_ID], how)
