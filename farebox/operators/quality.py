"""Declared data-quality checks evaluated as Spark aggregates.

Row-level rules of one table (not-null, accepted values, non-negative) are
computed together in a single aggregate; each uniqueness rule needs its own
grouped count. Results come back as one small DataFrame of
``(model, column_name, test_name, failures, passed)`` rows; failing rows can
be inspected with :func:`failing_rows`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared test on one column (or on a whole table for ``custom``)."""

    model: str
    column: str | None  # one column, or several joined by "," for a composite key
    test: str  # not_null | unique | primary_key | accepted_values | non_negative | positive | custom
    values: tuple = field(default_factory=tuple)
    query: str | None = None  # custom: scalar SQL
    expected: object = None  # custom: required value


class ChecksFailed(RuntimeError):
    """Raised after reporting when at least one check fails."""


def _key(check: Check) -> Column:
    cols = [c.strip() for c in check.column.split(",")]
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)


def _any_null(check: Check) -> Column:
    cond = F.lit(False)
    for c in check.column.split(","):
        cond = cond | F.col(c.strip()).isNull()
    return cond


def _row_failure(check: Check) -> Column:
    c = F.col(check.column) if "," not in (check.column or "") else None
    if check.test == "not_null":
        return F.count_if(_any_null(check))
    if check.test == "accepted_values":
        # Distinct offending values; NULL passes.
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*check.values), c))
    if check.test == "non_negative":
        return F.count_if(c < 0)
    if check.test == "positive":
        return F.count_if(c <= 0)
    raise ValueError(check.test)


def _result(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.column).cast("string").alias("column_name"),
        F.lit(check.test).alias("test_name"),
        failures.cast("bigint").alias("failures"),
    )


def evaluate(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run every check; one row per check with its failure count and verdict."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        by_model.setdefault(chk.model, []).append(chk)
    for model, model_checks in by_model.items():
        row_checks = [c for c in model_checks if c.test not in ("unique", "primary_key", "custom")]
        if row_checks:
            df = tables[model]
            agg = df.agg(*[_row_failure(c).alias(f"f{i}") for i, c in enumerate(row_checks)])
            parts.append(agg.select(F.inline(F.array(
                *[_result(c, F.col(f"f{i}")) for i, c in enumerate(row_checks)]))))
        for chk in (c for c in model_checks if c.test == "unique"):
            # Values (non-NULL) that occur more than once.
            dup = (tables[model].filter(~_any_null(chk))
                   .groupBy(_key(chk).alias("_k")).count().filter(F.col("count") > 1))
            parts.append(dup.agg(F.count(F.lit(1)).alias("f")).select(
                F.inline(F.array(_result(chk, F.col("f"))))))
        for chk in (c for c in model_checks if c.test == "primary_key"):
            # NULL keys plus key values occurring more than once.
            t = tables[model]
            nulls = t.filter(_any_null(chk)).select(F.lit(1).alias("_n"))
            dup = (t.filter(~_any_null(chk)).groupBy(_key(chk).alias("_k")).count()
                   .filter(F.col("count") > 1).select(F.lit(1).alias("_n")))
            parts.append(nulls.unionByName(dup).agg(F.count(F.lit(1)).alias("f")).select(
                F.inline(F.array(_result(chk, F.col("f"))))))
        for chk in (c for c in model_checks if c.test == "custom"):
            value = spark.sql(chk.query).first()[0]
            ok = value == chk.expected
            parts.append(spark.range(1).select(F.inline(F.array(
                _result(chk, F.lit(0 if ok else 1))))))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("failures") == 0)


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Rows that violate one row-level or uniqueness check."""
    c = F.col(check.column)
    if check.test == "not_null":
        return df.filter(c.isNull())
    if check.test == "accepted_values":
        return df.filter(c.isNotNull() & ~c.isin(*check.values))
    if check.test == "non_negative":
        return df.filter(c < 0)
    if check.test == "positive":
        return df.filter(c <= 0)
    if check.test == "unique":
        dup = df.filter(c.isNotNull()).groupBy(check.column).count().filter("count > 1")
        return df.join(dup.select(check.column), check.column, "left_semi")
    raise ValueError(check.test)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Fail after reporting: raise when any check in ``report`` failed."""
    failed = [f"{r['column_name']}:{r['test_name']}" for r in report.filter(~F.col("passed")).collect()]
    if failed:
        raise ChecksFailed("failed checks: " + ", ".join(failed))
    return report
