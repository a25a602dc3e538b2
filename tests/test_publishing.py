"""Tables published together: later queries find them, and a stopped build changes nothing."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.jobs import documents, publishing
from farebox.operators import releases, writers
from farebox.session import new_run_dir
from tests.oracle import assert_same, duckdb_result


@pytest.fixture()
def tables(data_root, tmp_path) -> str:
    """A copy of the smallest tables, so that nothing has been published from them."""
    names = ["yellow_trips", "green_trips", "taxi_zones", "book_pages"]
    for name in names:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def _reads(df) -> str:
    return " ".join(df.inputFiles())


def test_stopped_book_load_changes_no_table(spark, tables, monkeypatch):
    first = documents.top_book_authors(spark, tables).collect()
    root = releases.default_root(spark, "books", tables)
    release = releases.current_release(spark, root)
    documents.catalog_summary(spark, tables).collect()
    assert releases.current_release(spark, root) == release  # nothing was loaded again
    written = []

    def stop_at_third(df, path, *rest):
        written.append(path)
        if len(written) == 3:
            raise RuntimeError("stopped")
        df.write.parquet(path)

    monkeypatch.setattr(writers, "write_parquet", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        documents.load_book_pages(spark, tables)
    assert releases.current_release(spark, root) == release
    assert documents.top_book_authors(spark, tables).collect() == first


def test_release_of_other_sources_is_not_taken(spark):
    root = new_run_dir(spark, "test-releases")
    assert releases.current_release(spark, root) is None
    for number in range(11):
        release = releases.new_release(root)
        releases.switch_to(spark, root, release, f"1.{number}")
    assert releases.current_release(spark, root) == releases.current_release(spark, root, "1.10") == release
    assert releases.current_release(spark, root, "1.9") is None


def _digests(spark, rows) -> list:
    df = spark.createDataFrame(rows, "service_type string, pickup string, vendor_id bigint, total_amount double")
    df = df.withColumn("pickup_datetime", F.col("pickup").cast("timestamp"))
    return [row.content_digest for row in publishing.digests_by_month({"staged": df.repartition(3)}).collect()]


def test_digests_tell_groups_apart_exactly_by_their_rows(spark):
    a, b = ("green", "2019-05-01 10:00:00", 1, 5.0), ("green", "2019-05-02 11:00:00", None, 0.0)
    base = _digests(spark, [a, b])
    assert len(base) == 1 and base == _digests(spark, [b, a]) == _digests(spark, [a, b[:3] + (-0.0,)])
    others = [[a], [a, a], [a, b, b], [a, a, b, b], [a, b[:2] + (0, 0.0)], [a, b[:3] + (None,)], [a, b[:3] + (1e-9,)],
              [a, ("green", "2019-05-02 11:00:00.000001", None, 0.0)]]
    digests = [_digests(spark, rows)[0] for rows in others]
    assert len({base[0], *digests}) == len(others) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_trip_is_clean_or_quarantined(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    root = new_run_dir(spark, "test-quarantine")
    bad = publishing.quarantine_invalid_trips(spark, tables_dir, root)
    assert_same(bad, tables_dir, publishing.QUARANTINE_INVALID_TRIPS_SQL)
    clean = spark.read.parquet(f"{releases.current_release(spark, root)}/table=clean")
    assert clean.count() + bad.count() == duckdb_result(
        tables_dir, "SELECT (SELECT count(*) FROM yellow_trips) + (SELECT count(*) FROM green_trips) AS n")["n"][0]
