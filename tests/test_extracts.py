"""Ride extracts merged in order: reference SQL, repeated and late extracts, growing columns and history."""

from __future__ import annotations

import json

from farebox.jobs import extracts
from tests.oracle import assert_same

PAGES = "page_id long, feed string, extract_no long, page_number long, body string"


def test_rides_match_reference_sql(spark, sf_small, tmp_path):
    assert_same(extracts.merge_ride_extracts(spark, sf_small, str(tmp_path)), sf_small, extracts.MERGE_RIDE_EXTRACTS_SQL)
    history = spark.read.parquet(f"{tmp_path}/extract_history")
    assert_same(extracts.merge_ride_extracts(spark, sf_small, str(tmp_path)), sf_small, extracts.MERGE_RIDE_EXTRACTS_SQL)
    rides = extracts.merge_ride_extracts(spark, sf_small, str(tmp_path)).count()
    assert history.selectExpr("sum(inserted) - sum(deleted)").first()[0] == rides and history.selectExpr("sum(updated)").first()[0] > 0


def test_late_versions_and_new_fields(spark, tmp_path):
    def load(number, *rides):  # made up for the test
        objects = [{"ride_id": ride, "updated_at": f"2010-03-01 00:00:{second:02}", **more} for ride, second, more in rides]
        pages = spark.createDataFrame([(number, "f", number, 1, json.dumps(objects)), (number + 50, "f", number, 2, "[]"), (number + 90, "f", number, 3, "[{")], PAGES)
        return extracts.merge_extract(spark, pages, str(tmp_path))

    stored = lambda: spark.read.parquet(f"{tmp_path}/rides")
    assert load(1, ("a", 1, {"fare_amt": 3}), ("b", 1, {}), ("b", 1, {"fare_amt": "x"})) == (2, 0, 0)
    assert "mta_tax" not in stored().columns
    assert load(2, ("a", 5, {"deleted": True}), ("b", 7, {"mta_tax": 0.5}), ("c", 1, {})) == (1, 1, 1)
    assert load(3, ("a", 3, {"fare_amt": 9}), ("b", 6, {"mta_tax": 8}), ("c", 1, {"store_and_forward": 1})) == (0, 1, 0)
    assert load(3, ("a", 3, {"fare_amt": 9}), ("c", 1, {"store_and_forward": 1})) == (0, 0, 0)
    rows = {r["ride_id"]: r for r in spark.read.option("mergeSchema", True).parquet(f"{tmp_path}/rides").collect()}
    assert rows["a"]["deleted"] and rows["b"]["mta_tax"] == 0.5 and rows["c"]["store_and_forward"] == 1 and rows["b"]["fare_amt"] is None


def test_history_matches_reference_sql_and_loads_once(spark, sf_small, tmp_path):
    history = extracts.ride_version_history(spark, sf_small, str(tmp_path))
    assert_same(history, sf_small, extracts.RIDE_VERSION_HISTORY_SQL)
    files = set(history.inputFiles())
    assert set(extracts.ride_version_history(spark, sf_small, str(tmp_path)).inputFiles()) == files
    newest = extracts.merge_ride_extracts(spark, sf_small).drop("updated_at")
    held = history.where("valid_to is null").select(newest.columns)
    assert held.exceptAll(newest).isEmpty() and newest.exceptAll(held).isEmpty()


def test_history_is_the_same_in_any_order(spark, tmp_path):
    def page(number, *rides):  # made up for the test
        objects = [{"ride_id": ride, "updated_at": at and f"2010-03-{at:02} 12:00:00", **more} for ride, at, more in rides]
        return (number, "f", number, 1, json.dumps(objects))

    pages = [page(1, ("a", 1, {"fare_amt": 1}), ("b", 1, {}), (None, 1, {}), ("c", None, {})),
             page(2, ("a", 4, {"deleted": True}), ("b", 3, {"fare_amt": "x", "payment_type": "Cash"})),
             page(3, ("a", 2, {"fare_amt": 2}), ("a", 1, {"fare_amt": 5}), ("a", 6, {"fare_amt": 6})), (4, "f", 4, 1, "[]")]
    want = {("a", 1, 2, 5.0), ("a", 2, 4, 2.0), ("a", 6, None, 6.0), ("b", 1, 3, None), ("b", 3, None, None)}
    for name, order in (("forth", [0, 1, 2, 3]), ("back", [3, 2, 1, 0, 1])):
        for i in order:
            extracts.add_versions(spark, spark.createDataFrame([pages[i]], PAGES), f"{tmp_path}/{name}")
        rows = spark.read.parquet(f"{tmp_path}/{name}").where("not deleted").collect()
        assert {(r["ride_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["fare_amt"]) for r in rows} == want and len(rows) == len(want)
