"""Storage and repeatable-load jobs against reference SQL, plus their write laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.jobs import loads, storage
from farebox.operators import writers
from farebox.session import new_run_dir
from tests.oracle import assert_same

CASES = [
    (storage, "register_external_trips", storage.REGISTER_EXTERNAL_TRIPS_SQL),
    (storage, "write_partitioned_clustered", storage.WRITE_PARTITIONED_CLUSTERED_SQL),
    (storage, "ingest_green_to_table", storage.INGEST_GREEN_TO_TABLE_SQL),
    (storage, "payment_lookup_seed", storage.PAYMENT_LOOKUP_SEED_SQL),
    (storage, "model_data_tests", storage.MODEL_DATA_TESTS_SQL),
    (loads, "merge_month_by_row_hash", loads.MERGE_MONTH_BY_ROW_HASH_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf_small, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf_small), sf_small, sql)


def test_output_file_profile(spark, sf_small):
    row = storage.output_file_profile(spark, sf_small, files=4).first()
    assert row["file_count"] == 4 and row["mean_file_mb"] > 0


def test_partition_filter_prunes(spark, sf_small):
    df = storage.write_partitioned_clustered(spark, sf_small)
    plan = df.filter(F.col("dropoff_date") == "2019-03-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    files = df.select("dropoff_date", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("f").count().filter("count > 1").count() == 0


def test_backfill_resumes_without_duplicates(spark, sf_small):
    root = new_run_dir(spark, "test-backfill")
    first = loads.backfill_months_by_hash(spark, sf_small, "2019-01", "2019-03", root=root).count()
    again = loads.backfill_months_by_hash(spark, sf_small, "2019-01", "2019-04", root=root)
    months = {r["filename"] for r in again.select("filename").distinct().collect()}
    assert len(months) == 4
    assert again.filter(F.col("filename") != "yellow_tripdata_2019-04.csv").count() == first


def test_rerun_of_month_inserts_nothing(spark, sf_small):
    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    root = new_run_dir(spark, "test-merge")
    import datetime as dt
    n1 = loads.load_month(spark, yellow, dt.date(2019, 3, 1), f"{root}/t", f"{root}/s")
    n2 = loads.load_month(spark, yellow, dt.date(2019, 3, 1), f"{root}/t", f"{root}/s")
    assert n1 > 0 and n2 == 0


def test_a_set_number_of_files_is_written_without_a_shuffle(spark, scratch_dir):
    for rows, parts in ((1000, 3), (2, 1)):
        df, path = spark.range(0, rows, 1, parts).selectExpr("id", "if(id % 7 = 0, null, cast(id as string)) name"), f"{scratch_dir}/{rows}"
        writers.write_files(spark, df, path, 4)
        stored = spark.read.parquet(path)
        assert sorted(map(tuple, stored.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])
        assert writers.file_profile(spark, path).first()["file_count"] == 4
        sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
        assert max(sizes) - min(sizes) <= parts
