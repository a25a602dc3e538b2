"""Content-derived keys: row fingerprints and surrogate keys.

Both render every value as fixed text first, so the digest of a row is the
same on every run and every engine that follows the same rendering:
timestamps as microseconds since the epoch (UTC wall clock), everything else
as Spark writes it, which keeps every digit of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marks a NULL field of a surrogate key; a present value is written as
# "<length>:<text>", which never equals it.
NULL_MARK = "-"
KEY_SEPARATOR = "|"


def as_text(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Render one value as stable text (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def _rendered(df_schema: T.StructType, cols: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df_schema.fields}
    return [as_text(c, types.get(c)) for c in cols]


def row_fingerprint(schema: T.StructType, cols: list[str]) -> Column:
    """MD5 of the values' texts joined without a separator, NULL as empty text.

    This is the repeatable-load fingerprint: two rows collide when their
    concatenated texts agree, which is what the insert-if-absent merge keys on.
    """
    parts = [F.coalesce(t, F.lit("")) for t in _rendered(schema, cols)]
    return F.md5(F.concat(*parts))


def surrogate_key(schema: T.StructType, cols: list[str]) -> Column:
    """MD5 over length-prefixed field texts with a NULL marker.

    Each present value is written as ``<length>:<text>`` and NULL as ``-``,
    so the joined text is unambiguous whatever the values contain: two rows
    get the same key exactly when they agree on every column, NULL matching
    only NULL.
    """
    parts = [F.when(t.isNull(), F.lit(NULL_MARK)).otherwise(
        F.concat(F.length(t).cast("string"), F.lit(":"), t)) for t in _rendered(schema, cols)]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
