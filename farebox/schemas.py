"""Flat schemas written as ``"name type, name type"`` text."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def flat_schema(text: str) -> T.StructType:
    """A StructType of nullable fields from ``"a bigint, b string"``."""
    fields = []
    for part in text.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype.lower()], True))
    return T.StructType(fields)
