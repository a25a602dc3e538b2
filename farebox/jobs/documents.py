"""Document loads: paged ride extracts, nested book searches, load history and catalog queries."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators import releases, writers
from farebox.plans import documents as docs
from farebox.session import new_run_dir, prepare, read_table


def new_load_id() -> str:
    """One text per load: UTC time of the load plus a random suffix."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def _write_counted(df: DataFrame, path: str, write) -> int:
    """Write ``df`` with ``write(df, path)`` and return the rows written, counted during the write."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get.get("rows", 0))


def record_loads(spark: SparkSession, root: str, load_id: str, counts: dict[str, int]) -> None:
    """Append ``(load_id, table_name, row_count)`` rows to ``root/_loads``."""
    rows = [(load_id, t, int(n)) for t, n in counts.items()]
    writers.append(spark.createDataFrame(rows, "load_id string, table_name string, row_count bigint"),
                   f"{root}/_loads")


def load_rides(spark: SparkSession, pages: DataFrame, root: str) -> str:
    """Append the rides of the pages taken to ``root/rides`` and record the load."""
    load_id = new_load_id()
    rides = docs.rides(pages, load_id)
    record_loads(spark, root, load_id, {"rides": _write_counted(rides, f"{root}/rides", writers.append)})
    return load_id


def load_books(spark: SparkSession, responses: DataFrame, root: str, sources: str = "") -> str:
    """Replace ``books`` and all its child tables under ``root`` together, then record the load; returns their folder.

    Until all tables are complete, readers find the previous load. Deduplicated books are staged
    once so every child table explodes the same stored rows instead of repeating the shuffle.
    """
    load_id, release = new_load_id(), releases.new_release(root)
    books, staged_path = writers.stage_copy(spark, docs.distinct_books(responses), "books-load")
    tables = docs.book_tables(books, load_id)
    counts = {name: _write_counted(tables[name], f"{release}/{name}", writers.write_parquet) for name in docs.BOOK_TABLES}
    releases.switch_to(spark, root, release, sources)
    record_loads(spark, root, load_id, counts)
    writers.remove_own_folder(spark, staged_path.rsplit("/", 1)[0])
    return release


def _load_catalog(spark: SparkSession, tables_dir: str, again: bool = False) -> str:
    """The folder of the stored book tables, which are loaded if there are none of the present pages, or ``again``."""
    prepare(spark)
    root = releases.default_root(spark, "books", tables_dir)
    sources = releases.sources_digest(spark, tables_dir, ["book_pages"])
    load = lambda: load_books(spark, read_table(spark, tables_dir, "book_pages"), root, sources)
    return load() if again else releases.current_or_built(spark, root, sources, load)


def load_ride_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides table after one load of the ride feed, without columns that no ride fills."""
    return docs.drop_all_null(_loaded_rides(spark, tables_dir), keep=["_load_id", "_row_id"])


def _loaded_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    root = new_run_dir(spark, "ride_feed")
    load_rides(spark, read_table(spark, tables_dir, "ride_pages"), root)
    return spark.read.parquet(f"{root}/rides")


def ride_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last pickup, credit-card share and total tips of the loaded rides."""
    return docs.ride_summary(_loaded_rides(spark, tables_dir))


def load_book_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The books table after one load (child tables are written beside it)."""
    return spark.read.parquet(f"{_load_catalog(spark, tables_dir, again=True)}/books")


def _stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{_load_catalog(spark, tables_dir)}/{table}")


def book_author_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author name of each book."""
    return _stored(spark, tables_dir, "books__author_name")


def book_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per language code of each book."""
    return _stored(spark, tables_dir, "books__language")


def book_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per edition object of each book."""
    return _stored(spark, tables_dir, "books__editions__docs")


def book_edition_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per language code of each edition."""
    return _stored(spark, tables_dir, "books__editions__docs__language")


def top_book_authors(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Author names with the most book entries."""
    return docs.top_values(book_author_names(spark, tables_dir), k, "author", "book_count")


def top_book_languages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent language codes with display names."""
    return docs.top_languages(book_languages(spark, tables_dir), k)


def books_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per first publication year, 1997 to 2025."""
    return docs.books_per_year(_stored(spark, tables_dir, "books"))


def catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total books, distinct author names and distinct language codes."""
    root = _load_catalog(spark, tables_dir)
    return docs.catalog_summary(spark.read.parquet(f"{root}/books"),
                                spark.read.parquet(f"{root}/books__author_name"),
                                spark.read.parquet(f"{root}/books__language"))


def load_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history after one ride load and one book load into the same dataset."""
    prepare(spark)
    root = new_run_dir(spark, "load_history_audit")
    load_rides(spark, read_table(spark, tables_dir, "ride_pages"), root)
    load_books(spark, read_table(spark, tables_dir, "book_pages"), root)
    return spark.read.parquet(f"{root}/_loads")


# Reference SQL (DuckDB dialect).

_RIDES_SQL = """
WITH p AS (
  SELECT feed, page_number, page_id,
         from_json(body, '[{"vendor_name":"VARCHAR","trip_pickup_date_time":"VARCHAR","payment_type":"VARCHAR","tip_amount":"DOUBLE"}]') AS recs
  FROM ride_pages),
s AS (SELECT feed, MIN(CASE WHEN len(recs) = 0 THEN page_number END) AS stop FROM p GROUP BY feed),
t AS (SELECT p.* FROM p JOIN s USING (feed) WHERE s.stop IS NULL OR p.page_number < s.stop)
SELECT strptime(r.trip_pickup_date_time, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       r.payment_type, r.tip_amount
FROM (SELECT unnest(recs) AS r FROM t)
"""

RIDE_SUMMARY_SQL = f"""
SELECT MIN(trip_pickup_date_time) AS first_pickup, MAX(trip_pickup_date_time) AS last_pickup,
       COUNT(*) AS total,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE payment_type = 'Credit') * 100.0 / COUNT(*) END AS credit_card_percentage,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,6))) AS DOUBLE) AS total_tips
FROM ({_RIDES_SQL}) r
"""

_BOOKS_SQL = """
SELECT d.* FROM (
  SELECT unnest(docs) AS d, response_id, generate_subscripts(docs, 1) AS pos FROM book_pages
) x
QUALIFY row_number() OVER (PARTITION BY d.key ORDER BY response_id, pos) = 1
"""

_BOOKS_FLAT_SQL = f"""
SELECT d.key, d.first_publish_year, d.author_name, d.language
FROM (SELECT d FROM (
  SELECT unnest(docs) AS d, response_id, generate_subscripts(docs, 1) AS pos FROM book_pages
) x QUALIFY row_number() OVER (PARTITION BY d.key ORDER BY response_id, pos) = 1)
"""

TOP_BOOK_AUTHORS_SQL = f"""
SELECT a AS author, COUNT(*) AS book_count
FROM (SELECT unnest(author_name) AS a FROM ({_BOOKS_FLAT_SQL}) b)
GROUP BY 1 ORDER BY book_count DESC, author ASC NULLS LAST LIMIT 15
"""

TOP_BOOK_LANGUAGES_SQL = f"""
SELECT code,
       CASE code WHEN 'eng' THEN 'English' WHEN 'ger' THEN 'German' WHEN 'fre' THEN 'French'
                 WHEN 'spa' THEN 'Spanish' WHEN 'ita' THEN 'Italian' WHEN 'chi' THEN 'Chinese'
                 WHEN 'por' THEN 'Portuguese' WHEN 'rus' THEN 'Russian' WHEN 'kor' THEN 'Korean'
                 WHEN 'pol' THEN 'Polish' ELSE code END AS language,
       COUNT(*) AS count
FROM (SELECT unnest(language) AS code FROM ({_BOOKS_FLAT_SQL}) b)
GROUP BY 1 ORDER BY count DESC, code ASC NULLS LAST LIMIT 10
"""

BOOKS_PER_YEAR_SQL = f"""
SELECT first_publish_year, COUNT(*) AS books FROM ({_BOOKS_FLAT_SQL}) b
WHERE first_publish_year BETWEEN 1997 AND 2025 GROUP BY 1 ORDER BY 1
"""

CATALOG_SUMMARY_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({_BOOKS_FLAT_SQL}) b) AS total_books,
       (SELECT COUNT(DISTINCT a) FROM (SELECT unnest(author_name) AS a FROM ({_BOOKS_FLAT_SQL}) b)) AS total_authors,
       (SELECT COUNT(DISTINCT l) FROM (SELECT unnest(language) AS l FROM ({_BOOKS_FLAT_SQL}) b)) AS total_languages
"""
