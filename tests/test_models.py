"""Duration model: fitted lines against reference SQL; scoring independent of batching."""

from __future__ import annotations

import pytest

from farebox.jobs import models as jobs
from farebox.operators.scoring import LinearDurationModel, distance_times_five, score_batches
from tests.oracle import assert_same

CASES = [
    ("predicted_trip_duration", jobs.PREDICTED_TRIP_DURATION_SQL),
    ("fit_duration_model", jobs.FIT_DURATION_MODEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


def test_scores_do_not_depend_on_batching(spark, sf_small):
    green = spark.read.parquet(f"{sf_small}/green_trips.parquet").select("trip_distance")
    a = score_batches(green.repartition(1), LinearDurationModel(2.0, 3.0))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        b = score_batches(green.repartition(5), LinearDurationModel(2.0, 3.0))
        assert sorted(map(tuple, a.fillna(-1.0).collect())) == sorted(map(tuple, b.fillna(-1.0).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_fitted_line_recovers_exact_data(spark):
    from farebox.operators.scoring import fit_line
    df = spark.createDataFrame([(float(x), 1.5 + 4.0 * x) for x in range(1, 50)], "x double, y double")
    row = fit_line(df.selectExpr("'s' AS g", "*"), "x", "y", ["g"]).first()
    assert row["n"] == 49
    assert abs(row["slope"] - 4.0) < 1e-9 and abs(row["intercept"] - 1.5) < 1e-9 and abs(row["r2"] - 1) < 1e-9


def test_unknown_numbers_stay_apart_from_missing_ones(spark):
    df = spark.sql("select * from values (1, 2D), (2, double('NaN')), (3, null), (4, double('Infinity')) t(id, trip_distance)")
    scores = {r["id"]: r["predicted_duration"] for r in score_batches(df, distance_times_five).collect()}
    assert scores[1] == 10 and scores[2] != scores[2] and scores[3] is None and scores[4] == float("inf")
