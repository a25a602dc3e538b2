"""Paged API sources: pages landed as files and fetched back through file:// URLs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from farebox.sources.api import read_numbered_pages, read_offset_pages
from farebox.sources.pages import pages_until_first_empty


def test_numbered_pages_round_trip(spark, sf_small, tmp_path):
    pages = spark.read.parquet(f"{sf_small}/ride_pages.parquet").filter(F.col("feed") == "rides-000")
    rows = pages.select("page_number", "body").collect()
    for r in rows:
        (tmp_path / f"page-{r['page_number']}.json").write_text(r["body"])
    url = "file://" + os.path.join(str(tmp_path), "page-{page}.json")
    fetched = read_numbered_pages(spark, url, pages=len(rows), feed="rides-000", pages_per_partition=2)
    assert fetched.rdd.getNumPartitions() == (len(rows) + 1) // 2
    got = {r["page_number"]: r["body"] for r in fetched.collect()}
    assert got == {r["page_number"]: r["body"] for r in rows}
    taken = {r["page_number"] for r in pages_until_first_empty(fetched).collect()}
    expected = {r["page_number"] for r in pages_until_first_empty(pages).collect()}
    assert taken == expected


def test_offset_pages_use_reported_total(spark, sf_small, tmp_path):
    responses = spark.read.parquet(f"{sf_small}/book_pages.parquet").orderBy("offset").collect()
    limit = responses[0]["page_limit"]
    total = responses[0]["num_found"]
    docs = [d.asDict(recursive=True) for r in responses for d in r["docs"]]
    offsets = list(range(0, total, limit))
    for off in offsets:
        body = {"numFound": total, "start": off, "docs": docs[off:off + limit]}
        (tmp_path / f"books-{off}-{limit}.json").write_text(json.dumps(body))
    url = "file://" + os.path.join(str(tmp_path), "books-{offset}-{limit}.json")
    fetched = read_offset_pages(spark, url, limit=limit, total_path=["numFound"])
    assert sorted(r["offset"] for r in fetched.collect()) == offsets
    parsed = fetched.select(F.explode(F.from_json("body", "struct<docs: array<struct<key: string>>>").docs))
    assert parsed.count() == len(docs[:total])
