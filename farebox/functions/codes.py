"""Code and label expressions: base ids, display names, file names."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_id(base_num: Column | str) -> Column:
    """Coded id of a dispatching base number such as ``B02884``.

    The digits after the first character give n; the prefix is ``s/`` when n
    is divisible by 7, else ``a/`` when divisible by 3, else ``e/``; then n in
    lower-case hexadecimal padded to at least three digits (never truncated).
    NULL or unreadable numbers give NULL.
    """
    c = F.col(base_num) if isinstance(base_num, str) else base_num
    n = F.substring(c, 2, 1 << 20).try_cast("bigint")
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    hexed = F.lower(F.hex(n))
    padded = F.when(F.length(hexed) < 3, F.lpad(hexed, 3, "0")).otherwise(hexed)
    return F.when(n.isNotNull(), F.concat(prefix, padded))


def map_labels(col: Column | str, mapping: dict[str, str]) -> Column:
    """Display name for a code; codes missing from the map pass through."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for x in itertools.chain(*mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def period_file_name(service: Column | str, month: Column, extension: str = "parquet") -> Column:
    """``<service>_tripdata_YYYY-MM.<ext>`` for a month-start date column."""
    s = F.lit(service) if isinstance(service, str) else service
    return F.concat(s, F.lit("_tripdata_"), F.date_format(month, "yyyy-MM"), F.lit("." + extension))


def route_label(a: Column | str, b: Column | str) -> Column:
    """``a / b``; NULL when either side is NULL."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.concat(ca, F.lit(" / "), cb)
