"""Paged and nested document loads: reference SQL, list round trips and load history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.jobs import documents as jobs
from farebox.operators.nested import normalize
from farebox.session import new_run_dir
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("ride_summary", jobs.RIDE_SUMMARY_SQL),
    ("top_book_authors", jobs.TOP_BOOK_AUTHORS_SQL),
    ("top_book_languages", jobs.TOP_BOOK_LANGUAGES_SQL),
    ("books_per_year", jobs.BOOKS_PER_YEAR_SQL),
    ("catalog_summary", jobs.CATALOG_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


def test_rides_stop_at_first_empty_page(spark, sf_small):
    rides = jobs.load_ride_pages(spark, sf_small)
    expected = duckdb_result(sf_small, f"SELECT COUNT(*) AS n FROM ({jobs._RIDES_SQL}) r")["n"][0]
    assert rides.count() == expected
    assert "mta_tax" not in rides.columns and "rate_code" not in rides.columns
    assert rides.select("_row_id").distinct().count() == rides.count()
    assert rides.select("_load_id").distinct().count() == 1


def test_book_lists_round_trip(spark, sf_small):
    prepare_root = new_run_dir(spark, "test-books")
    stored = jobs.load_books(spark, spark.read.parquet(f"{sf_small}/book_pages.parquet"), prepare_root)
    books = spark.read.parquet(f"{stored}/books")
    assert books.select("key").distinct().count() == books.count()
    names = spark.read.parquet(f"{stored}/books__author_name")
    rebuilt = (names.groupBy("_parent_id")
               .agg(F.sort_array(F.collect_list(F.struct("_list_idx", "value"))).alias("l"))
               .select("_parent_id", F.col("l.value").alias("author_name")))
    src = duckdb_result(sf_small, f"SELECT key, author_name FROM ({jobs._BOOKS_FLAT_SQL}) b "
                                  "WHERE len(author_name) > 0")
    got = {r["_parent_id"]: list(r["author_name"]) for r in rebuilt.collect()}
    ids = {r["key"]: r["_row_id"] for r in books.select("key", "_row_id").collect()}
    assert len(got) == len(src)
    for rec in src.itertuples(index=False):
        assert got[ids[rec.key]] == list(rec.author_name)
    editions = spark.read.parquet(f"{stored}/books__editions__docs")
    langs = spark.read.parquet(f"{stored}/books__editions__docs__language")
    assert langs.join(editions, langs._parent_id == editions._row_id, "left_anti").count() == 0
    history = spark.read.parquet(f"{prepare_root}/_loads")
    assert history.count() == 7


def test_normalize_handles_nulls_and_empty_lists(spark):
    df = spark.createDataFrame(
        [("a", ["x", "y"], {"n": 1, "items": [{"k": "p", "tags": ["t1"]}]}),
         ("b", [], None), ("c", None, {"n": 2, "items": []})],
        "id string, tags array<string>, obj struct<n:int, items:array<struct<k:string, tags:array<string>>>>",
    ).withColumn("_row_id", F.md5("id"))
    tables = normalize(df, "root")
    assert set(tables) == {"root", "root__tags", "root__obj__items", "root__obj__items__tags"}
    assert tables["root"].columns == ["id", "obj__n", "_row_id"]
    assert tables["root__tags"].count() == 2
    assert tables["root__obj__items"].count() == 1
    assert tables["root__obj__items__tags"].first()["value"] == "t1"


def test_load_history_audit(spark, sf_small):
    hist = jobs.load_history_audit(spark, sf_small)
    assert hist.count() == 8
    assert hist.select("load_id").distinct().count() == 2


def test_normalize_nested_lists_of_lists(spark):
    df = spark.createDataFrame([("a", [["x", "y"], [], ["z"]])], "id string, grid array<array<string>>") \
        .withColumn("_row_id", F.md5("id"))
    tables = normalize(df, "root")
    assert set(tables) == {"root", "root__grid", "root__grid__value"}
    inner = tables["root__grid__value"].orderBy("value").collect()
    assert [r["value"] for r in inner] == ["x", "y", "z"]
    outer_ids = {r["_row_id"] for r in tables["root__grid"].collect()}
    assert {r["_parent_id"] for r in inner} <= outer_ids
