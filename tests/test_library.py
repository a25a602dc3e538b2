"""Library helpers: manifests, missing-file policy, SQL, predicates, checks, nested keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.codes import map_labels
from farebox.functions.keys import row_fingerprint, surrogate_key
from farebox.functions.timefns import in_period, month_starts, not_in, on_day, valid_trip
from farebox.operators.conform import normalize_name, union_common, union_evolving, union_padded
from farebox.operators.quality import Check, ChecksFailed, evaluate, failing_rows, raise_on_failure
from farebox.operators.writers import delete_insert, replace_interval, upsert
from farebox.schemas import flat_schema
from farebox.session import new_run_dir
from farebox.sources.files import MissingFile, month_manifest, read_months, run_sql, with_row_ids


def test_month_manifest_includes_partial_months(spark):
    rows = month_manifest(spark, ["yellow", "green"], "2019-03-15", "2019-05-01").collect()
    assert sorted(r["path"] for r in rows) == [
        "green_tripdata_2019-03.parquet", "green_tripdata_2019-04.parquet",
        "yellow_tripdata_2019-03.parquet", "yellow_tripdata_2019-04.parquet"]
    assert month_manifest(spark, ["yellow"], "2019-05-01", "2019-03-01").count() == 0
    assert month_starts("2019-01-31", "2019-01-31") == []


def test_read_months_skip_or_raise(spark, sf_small):
    present = f"{sf_small}/taxi_zones.parquet"
    absent = f"{sf_small}/no_such_month.parquet"
    assert read_months(spark, [present, absent], "skip").count() == 265
    with pytest.raises(MissingFile):
        read_months(spark, [present, absent], "raise")


def test_read_months_widens_types_that_differ(spark, tmp_path):
    months = {"2019-01": "id int, airport_fee bigint", "2019-02": "id int, airport_fee double", "2019-03": "id int"}
    for row, (month, schema) in zip([(0, 2), (1, 2.0), (2,)], months.items()):
        spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/{month}")
    rows = read_months(spark, [f"{tmp_path}/{month}" for month in months])
    assert dict(rows.dtypes)["airport_fee"] == "double"
    assert {tuple(row) for row in rows.collect()} == {(0, 2.0), (1, 2.0), (2, None)}


def test_row_ids_are_unique_and_repeat(spark, tmp_path):
    for name in ("a b%20", "c"):
        spark.range(1000).selectExpr("id % 10 AS v").repartition(3).write.parquet(f"{tmp_path}/{name}")
    ids = lambda: [sorted(df.where("v > 4").select("v", "rid").collect()) for df in with_row_ids(
        {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("a b%20", "c")}, "rid").values()]
    first = ids()
    assert len({row.rid for rows in first for row in rows} - {None}) == 1000
    with_smaller_tasks = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert ids() == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", with_smaller_tasks)


def test_run_sql_with_named_tables_and_args(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    out = run_sql(spark, "SELECT v FROM t WHERE id = :id", args={"id": 2}, t=df)
    assert [r["v"] for r in out.collect()] == ["b"]


def test_names_and_unions(spark):
    assert normalize_name(" Trip  Type-Code ") == "trip_type_code"
    assert normalize_name("PULocationID") == "pulocationid"
    a = spark.createDataFrame([(1, 2.0)], "x int, y double")
    b = spark.createDataFrame([(3, "k")], "x int, z string")
    assert union_evolving([a, b]).columns == ["x", "y", "z"]
    assert union_common({"a": a, "b": b}, "tag").columns == ["x", "tag"]
    padded = union_padded([a, b], flat_schema("x bigint, y double, z string"))
    assert padded.count() == 2 and dict(padded.dtypes)["x"] == "bigint"


def test_predicates(spark):
    df = spark.createDataFrame([
        (dt.datetime(2019, 3, 1, 0, 0), dt.datetime(2019, 3, 1, 0, 5), 1),
        (dt.datetime(2019, 3, 31, 23, 59), dt.datetime(2019, 3, 31, 23, 59), None),
        (dt.datetime(2019, 4, 1, 0, 0), None, 3),
    ], "p timestamp, d timestamp, c int")
    assert df.filter(valid_trip("p", "d")).count() == 1
    assert df.filter(in_period("p", 2019, 3)).count() == 2
    assert df.filter(on_day("p", "2019-03-31")).count() == 1
    assert df.filter(not_in("c", [1])).count() == 1  # NULL does not match


def test_fingerprint_vs_surrogate_key(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "123"), ("", "123")], "a string, b string")
    fp = [r[0] for r in df.select(row_fingerprint(df.schema, ["a", "b"])).collect()]
    sk = [r[0] for r in df.select(surrogate_key(df.schema, ["a", "b"])).collect()]
    assert len(set(fp)) == 1  # no separator: the recipe collides by design
    assert len(set(sk)) == 4


def test_checks_and_failing_rows(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, None, -1), (None, "c", 9), (2, "d", 0)],
                               "id int, name string, code int")
    checks = [Check("t", "id", "not_null"), Check("t", "id", "unique"),
              Check("t", "code", "accepted_values", (0, 5, 9)), Check("t", "code", "non_negative"),
              Check("t", "code", "positive"), Check("t", "id,name", "primary_key")]
    got = {(r["column_name"], r["test_name"]): r["failures"] for r in evaluate(spark, {"t": df}, checks).collect()}
    assert got == {("id", "not_null"): 1, ("id", "unique"): 1, ("code", "accepted_values"): 1,
                   ("code", "non_negative"): 1, ("code", "positive"): 2, ("id,name", "primary_key"): 2}
    assert failing_rows(df, checks[1]).count() == 2
    with pytest.raises(ChecksFailed):
        raise_on_failure(evaluate(spark, {"t": df}, checks[:1]))


def test_map_labels_passes_unknown_codes(spark):
    df = spark.createDataFrame([("eng",), ("xyz",), (None,)], "c string")
    out = [r[0] for r in df.select(map_labels("c", {"eng": "English"})).collect()]
    assert out == ["English", "xyz", None]


def test_write_strategies_round_trip(spark):
    target = new_run_dir(spark, "test-writers") + "/t"
    schema = "k int, p string, v int"
    base = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 3), (4, "c", 4)], schema)
    base.write.partitionBy("p").parquet(target)
    upsert(spark, spark.createDataFrame([(2, "a", 20), (5, "a", 50)], schema), target, ["k"], "p")
    rows = {r["k"]: r["v"] for r in spark.read.parquet(target).collect()}
    assert rows == {1: 1, 2: 20, 3: 3, 4: 4, 5: 50}
    delete_insert(spark, spark.createDataFrame([(9, "b", 90)], schema), target, "p")
    rows = {r["k"]: r["v"] for r in spark.read.parquet(target).collect()}
    assert rows == {1: 1, 2: 20, 4: 4, 5: 50, 9: 90}
    # An empty window result still clears the window's partition.
    empty = spark.createDataFrame([], schema)
    replace_interval(spark, empty, target, "p", F.col("p") == "c", ["c"])
    assert sorted(r["k"] for r in spark.read.parquet(target).collect()) == [1, 2, 5, 9]


def test_join_child_restores_lists(spark):
    from farebox.operators.nested import join_child, normalize
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", [])], "id string, tags array<string>") \
        .withColumn("_row_id", F.md5("id"))
    tables = normalize(df, "root")
    joined = join_child(tables["root"], tables["root__tags"]).orderBy("_list_idx")
    assert [(r["id"], r["value"]) for r in joined.collect()] == [("a", "x"), ("a", "y")]


def test_share_is_null_without_rows(spark):
    from farebox.functions.measures import share
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    assert df.agg(share(F.col("x") > 3)).first()[0] == 25.0
    assert df.limit(0).agg(share(F.col("x") > 3)).first()[0] is None


def test_insert_new_keeps_or_drops_batch_repeats(spark):
    from farebox.operators.writers import insert_new
    root = new_run_dir(spark, "test-insert")
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    assert insert_new(spark, batch, f"{root}/all", "k") == 3
    assert insert_new(spark, batch, f"{root}/all", "k") == 0
    assert insert_new(spark, batch, f"{root}/one", "k", dedupe_batch=True) == 2


def test_format_writer_and_views(spark):
    from farebox.operators.writers import create_view, write_table
    path = new_run_dir(spark, "test-format") + "/t"
    df = spark.createDataFrame([(1, "x")], "id int, s string")
    write_table(df, "json", {"compression": "none"}, path=path)
    assert spark.read.json(path).count() == 1
    create_view(spark, "SELECT 41 + 1 AS answer", "answer_view")
    assert spark.table("answer_view").first()["answer"] == 42


def test_first_per_key_combined_matches_window(spark):
    from farebox.operators.ranking import first_per_key, first_per_key_combined
    rows = [("k1", 3.0, "b", 9), ("k1", None, "a", 1), ("k1", 3.0, "a", 2), ("k2", None, None, 5),
            ("k2", None, "z", None), ("k3", 1.0, "x", 1)] + [("hot", 1.0, "y", 7)] * 50 + [("hot", 0.5, "y", 8)]
    df = spark.createDataFrame(rows, "k string, amount double, tag string, code int")
    combined = first_per_key_combined(df, ["k"], [("amount", "asc"), ("tag", "asc"), ("code", "desc")])
    window = first_per_key(df, ["k"], [F.col("amount").asc_nulls_last(), F.col("tag").asc_nulls_last(),
                                       F.col("code").desc_nulls_last()])
    assert sorted(map(tuple, combined.collect()), key=str) == sorted(map(tuple, window.collect()), key=str)
    assert combined.columns == df.columns


def test_failed_loads_leave_target_unchanged(spark):
    from farebox.operators.writers import insert_new, upsert
    root = new_run_dir(spark, "test-fail")
    good = spark.createDataFrame([("a", 1, "p")], "k string, v int, part string")
    insert_new(spark, good, f"{root}/t", "k")
    upsert(spark, good, f"{root}/u", ["k"], "part")
    # The batch fails while it is computed (integer division by zero under ANSI rules).
    bad = spark.createDataFrame([("b", 0, "p")], "k string, v int, part string") \
        .withColumn("v", (F.lit(1) / F.col("v")).cast("int"))
    for action in (lambda: insert_new(spark, bad, f"{root}/t", "k"),
                   lambda: upsert(spark, bad, f"{root}/u", ["k"], "part")):
        with pytest.raises(Exception):
            action()
    assert [tuple(r) for r in spark.read.parquet(f"{root}/t").collect()] == [("a", 1, "p")]
    assert [(r["k"], r["v"]) for r in spark.read.parquet(f"{root}/u").collect()] == [("a", 1)]
