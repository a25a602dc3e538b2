"""Aggregate expressions for money and means.

Money is summed as DECIMAL(18, 6) and returned as DOUBLE. A decimal sum is
exact, so the result does not depend on how rows are split into partitions
or in which order partial sums are merged; a double sum would change in its
last bits from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_sum(col: Column | str) -> Column:
    """Exact sum ignoring NULLs (NULL when all are NULL), as DOUBLE."""
    return F.sum(_c(col).cast(MONEY)).cast("double")


def money_mean_null_as_zero(col: Column | str) -> Column:
    """Mean where a NULL counts as 0 (it lowers the mean)."""
    c = F.coalesce(_c(col), F.lit(0.0))
    return F.try_divide(F.sum(c.cast(MONEY)).cast("double"), F.count(F.lit(1)).cast("double"))


def share(predicate: Column) -> Column:
    """Percentage of rows matching ``predicate`` (NULL when there are no rows)."""
    return F.try_divide(F.count_if(predicate) * F.lit(100.0), F.count(F.lit(1)))
