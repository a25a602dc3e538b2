"""Nested API documents to relational tables, and catalog queries over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import map_labels
from farebox.functions.measures import money_sum, share
from farebox.operators.nested import ROW_ID, normalize
from farebox.operators.ranking import first_per_key, top_k
from farebox.sources.pages import RIDE_RECORD, book_docs, ride_records

BOOK_TABLES = [
    "books", "books__author_name", "books__author_key", "books__language", "books__ia",
    "books__editions__docs", "books__editions__docs__language",
]

# Display names of language codes; other codes are shown as they are.
LANGUAGE_NAMES = {
    "eng": "English", "ger": "German", "fre": "French", "spa": "Spanish", "ita": "Italian",
    "chi": "Chinese", "por": "Portuguese", "rus": "Russian", "kor": "Korean", "pol": "Polish",
}


def rides(pages: DataFrame, load_id: str) -> DataFrame:
    """Rides of the pages taken, with load id and a per-row id (all-null fields kept)."""
    recs = ride_records(pages)
    return recs.select(
        *RIDE_RECORD.names,
        F.lit(load_id).alias("_load_id"),
        F.format_string("%d-%d", F.col("page_id"), F.col("_pos")).alias(ROW_ID),
    )


def drop_all_null(df: DataFrame, keep: list[str]) -> DataFrame:
    """Drop columns that are NULL in every row (one aggregate pass decides)."""
    candidates = [c for c in df.columns if c not in keep]
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in candidates]).first()
    return df.select(*[c for c in df.columns if c in keep or counts[c] > 0])


def distinct_books(responses: DataFrame) -> DataFrame:
    """One doc per key: the one from the smallest response id, then earliest position."""
    docs = book_docs(responses)
    first = first_per_key(docs, [F.col("doc.key")], [F.col("response_id").asc(), F.col("_pos").asc()])
    return first.select("doc.*")


def book_tables(books: DataFrame, load_id: str) -> dict[str, DataFrame]:
    """The books table and its child tables; a book's row id is a digest of its key."""
    rooted = books.withColumns({"_load_id": F.lit(load_id), ROW_ID: F.md5(F.col("key"))})
    return normalize(rooted, "books", carry=["_load_id"])


def ride_summary(rides_df: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    return rides_df.agg(
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_pickup_date_time").alias("last_pickup"),
        total.alias("total"),
        share(F.col("payment_type") == "Credit").alias("credit_card_percentage"),
        money_sum("tip_amount").alias("total_tips"),
    )


def top_values(child: DataFrame, k: int, name: str, count_name: str) -> DataFrame:
    counts = child.groupBy(F.col("value").alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.col(count_name).desc(), F.col(name).asc_nulls_last()], k)


def top_languages(languages: DataFrame, k: int = 10) -> DataFrame:
    top = top_values(languages, k, "code", "count")
    return top.select("code", map_labels("code", LANGUAGE_NAMES).alias("language"), "count")


def books_per_year(books: DataFrame, lo: int = 1997, hi: int = 2025) -> DataFrame:
    return (books.filter(F.col("first_publish_year").between(lo, hi))
            .groupBy("first_publish_year").agg(F.count(F.lit(1)).alias("books"))
            .orderBy("first_publish_year"))


def catalog_summary(books: DataFrame, authors: DataFrame, languages: DataFrame) -> DataFrame:
    """Books, distinct author names and distinct language codes in one aggregate."""
    tagged = (books.select(F.lit("b").alias("_t"), F.col("key").alias("_v"))
              .unionByName(authors.select(F.lit("a").alias("_t"), F.col("value").alias("_v")))
              .unionByName(languages.select(F.lit("l").alias("_t"), F.col("value").alias("_v"))))
    return tagged.agg(
        F.count_if(F.col("_t") == "b").alias("total_books"),
        F.count_distinct(F.when(F.col("_t") == "a", F.col("_v"))).alias("total_authors"),
        F.count_distinct(F.when(F.col("_t") == "l", F.col("_v"))).alias("total_languages"),
    )
