"""Exact duplicates by normalised text, with very frequent texts settled before the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farebox.session import new_run_dir, read_table

# Digests that hold more than this share of the rows are settled by broadcast;
# there can be at most 1 / share of them, whatever the table's size.
FREQUENT_SHARE = 0.001
WHITE_SPACE = (" ", "\t", "\n", "\v", "\f", "\r")


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def exact_copies(spark: SparkSession, docs: DataFrame, work_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they match after all ASCII white space is deleted; a
    null text equals an empty one. The longest original text of a group stays,
    then the smallest id (a null id comes last); of rows repeated in full,
    exactly one stays. Other columns are ignored.

    The Misra-Gries summary behind ``freqItems`` names every digest above
    ``FREQUENT_SHARE``. Their true counts and winners are then computed and
    broadcast, so a text that fills a third of the table is never shuffled;
    all other digests meet in an ordinary shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = f"{work_dir}/digests"
    docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"),
                F.sha2(without_white_space(text), 256).alias("digest"),
                F.monotonically_increasing_id().alias("row")).write.parquet(path)
    digests = spark.read.parquet(path)

    # Smallest first: most characters, then smallest id, then any one row.
    rank = F.struct((-F.col("n_chars")).alias("shortness"), F.col("id").isNull().alias("unnamed"), "id", "row")
    frequent = digests.freqItems(["digest"], FREQUENT_SHARE).select(F.explode("digest_freqItems").alias("digest"))
    winners = (digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest")
               .agg(F.min(rank).alias("best"), F.count("*").alias("group_size")).where("group_size > 1"))
    settled = digests.join(F.broadcast(winners), "digest")
    same = W.partitionBy("digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "*", F.min(rank).over(same).alias("best"), F.count("*").over(same).alias("group_size"))
    return settled.unionByName(rest).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and the one that stays, over the whole table."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_copies(spark, docs, new_run_dir(spark, "exact_copies"))


EXACT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) = 1 AS kept,
       text_sha256
FROM digests
"""
