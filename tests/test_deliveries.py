"""Trips and mart kept current by delivery: reference SQL, steps, stops and untouched months."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from farebox.jobs import deliveries
from farebox.operators import writers
from farebox.session import read_table
from tests.oracle import assert_same


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/zone_mart") for name in names if name.endswith(".parquet")}


def test_mart_equals_the_newest_files(spark, sf_small):
    assert_same(deliveries.refresh_mart_by_delivery(spark, sf_small), sf_small, deliveries.REFRESH_MART_BY_DELIVERY_SQL)


def test_deliveries_step_by_step(spark, sf_small, tmp_path, monkeypatch):
    root, lines = str(tmp_path), read_table(spark, sf_small, "month_file_lines")
    again = lines.groupBy("file_name").agg({"published_at": "max", "line_no": "count"}).join(
        lines.select("file_name", "published_at").distinct(), "file_name").groupBy("file_name").count().where("count > 1")
    first_time = sorted(r[0] for r in lines.select("published_at").distinct().collect())
    assert again.count() == 5

    def stop(*args, **kwargs):
        if args[3] == "revenue_month":
            raise InterruptedError
        return replace(*args, **kwargs)

    replace = writers.replace_partitions
    deliveries.apply_deliveries(spark, lines, root, until=first_time[len(first_time) // 2])
    before = _files(root)
    monkeypatch.setattr(writers, "replace_partitions", stop)
    with pytest.raises(InterruptedError):  # trips are replaced, the mart isn't
        deliveries.apply_deliveries(spark, lines, root, until=first_time[-2])
    monkeypatch.setattr(writers, "replace_partitions", replace)
    touched = deliveries.apply_deliveries(spark, lines, root)
    assert_same(deliveries.refresh_mart_by_delivery(spark, sf_small, root), sf_small, deliveries.REFRESH_MART_BY_DELIVERY_SQL)
    kept = {path for path in before if dt.date.fromisoformat(path.split("revenue_month=")[1][:10]) not in touched}
    after = _files(root)
    assert kept and kept <= after and deliveries.apply_deliveries(spark, lines, root) == [] and _files(root) == after


def test_tables_are_found_by_name(spark, sf_tiny):
    mart = deliveries.refresh_mart_by_delivery(spark, sf_tiny, prefix="delivered")
    counted = spark.sql("select sum(total_monthly_trips) from delivered_zone_mart").first()[0]
    assert counted == spark.sql("select count(pickup_datetime) from delivered_trips").first()[0] == mart.groupBy().sum("total_monthly_trips").first()[0]
