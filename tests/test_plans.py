"""Physical plans: pruned scans, pushed filters, broadcast dimensions, no Python in core models."""

from __future__ import annotations

from farebox.jobs import analytics
from farebox.plans import analytics as an
from farebox.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_scan(spark, sf_small):
    plan = _plan(analytics.short_trips_count(spark, sf_small))
    assert "GreaterThanOrEqual(lpep_pickup_dateti" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_routes_aggregate_before_joining_zones(spark, sf_small):
    df = an.top_routes(read_table(spark, sf_small, "hvfhv_trips"), read_table(spark, sf_small, "taxi_zones"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The first aggregate is over the id pair, below both zone joins.
    assert plan.rfind("Aggregate [PULocationID") > plan.rfind("Join LeftOuter")


def test_top_k_is_bounded(spark, sf_small):
    plan = _plan(analytics.busiest_bases(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
