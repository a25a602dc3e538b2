"""Paged JSON APIs read by executors through Spark's Python Data Source API.

``offset_pages`` serves an API paged by ``offset`` and ``limit`` up to a
reported total: the offsets are split into input partitions, and each task
fetches its own pages, so pages are downloaded in parallel and never pass
through the driver. ``numbered_pages`` serves ``page=1, 2, ...`` APIs up to a
page count; cutting each feed at its first empty page is then a DataFrame
step (:func:`farebox.sources.pages.pages_until_first_empty`).

URLs are templates with ``{offset}``, ``{limit}`` or ``{page}`` fields; any
scheme ``urllib`` opens works (``https://``, ``file://``).
"""

from __future__ import annotations

import json
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def fetch_text(url: str, timeout: float = 60.0) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8")


class _Pages(InputPartition):
    def __init__(self, numbers: list[int]):
        self.numbers = numbers


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict, kind: str):
        self.url = options["url"]
        self.kind = kind
        self.limit = int(options.get("limit", 100))
        self.count = int(options["total"] if kind == "offset" else options["pages"])
        self.per_partition = int(options.get("pagesPerPartition", 1))

    def _numbers(self) -> list[int]:
        if self.kind == "offset":
            return list(range(0, self.count, self.limit))
        return list(range(1, self.count + 1))

    def partitions(self):
        numbers = self._numbers()
        step = max(1, self.per_partition)
        return [_Pages(numbers[i:i + step]) for i in range(0, len(numbers), step)] or [_Pages([])]

    def read(self, partition: _Pages):
        for n in partition.numbers:
            if self.kind == "offset":
                url = self.url.format(offset=n, limit=self.limit)
            else:
                url = self.url.format(page=n, limit=self.limit)
            yield (n, fetch_text(url))


class OffsetPagesSource(DataSource):
    """Rows ``(offset, body)``: one fetched page per offset below ``total``."""

    @classmethod
    def name(cls) -> str:
        return "offset_pages"

    def schema(self) -> str:
        return "offset bigint, body string"

    def reader(self, schema) -> DataSourceReader:
        return _PagedReader(self.options, "offset")


class NumberedPagesSource(DataSource):
    """Rows ``(page_number, body)``: pages 1 to ``pages``."""

    @classmethod
    def name(cls) -> str:
        return "numbered_pages"

    def schema(self) -> str:
        return "page_number bigint, body string"

    def reader(self, schema) -> DataSourceReader:
        return _PagedReader(self.options, "numbered")


def register(spark: SparkSession) -> None:
    spark.dataSource.register(OffsetPagesSource)
    spark.dataSource.register(NumberedPagesSource)


def reported_total(url: str, total_path: list[str], limit: int) -> int:
    """The record total an offset-paged API reports on its first page (one small request)."""
    value = json.loads(fetch_text(url.format(offset=0, limit=limit)))
    for key in total_path:
        value = value[key]
    return int(value)


def read_offset_pages(spark: SparkSession, url: str, limit: int, total: int | None = None,
                      total_path: list[str] | None = None, pages_per_partition: int = 1) -> DataFrame:
    """Every page of an offset-paged API as ``(offset, body)`` rows, fetched by the executors."""
    register(spark)
    if total is None:
        total = reported_total(url, total_path or ["numFound"], limit)
    return (spark.read.format("offset_pages").option("url", url).option("limit", str(limit))
            .option("total", str(total)).option("pagesPerPartition", str(pages_per_partition)).load())


def read_numbered_pages(spark: SparkSession, url: str, pages: int, feed: str,
                        pages_per_partition: int = 1) -> DataFrame:
    """Pages 1 to ``pages`` of a numbered API as ``(feed, page_number, body)`` rows."""
    from pyspark.sql import functions as F

    register(spark)
    df = (spark.read.format("numbered_pages").option("url", url).option("pages", str(pages))
          .option("pagesPerPartition", str(pages_per_partition)).load())
    return df.select(F.lit(feed).alias("feed"), "page_number", "body")
