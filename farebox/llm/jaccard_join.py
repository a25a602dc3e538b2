"""Exact similarity self-join of texts on word shingles, by prefixes shared between groups.

Two texts of Jaccard similarity ``t`` must share one of their first
``n - ceil(t * n) + 1`` shingles in any common order of shingles. Texts with
the same prefix and size form one group; groups meet on their prefix
shingles, and only pairs of groups that pass the filters are expanded into
members, which are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farebox.llm.components import connected_components
from farebox.llm.shingles import shingle_sets
from farebox.session import new_run_dir, read_table

# Members of one group; a more popular prefix gets several groups, so that the
# pairs of members behind a pair of groups stay bounded.
GROUP_SIZE = 8
# In the first round each shingle's first groups meet all its others; later
# rounds take this many times more, but only where components still differ.
FIRST_PIVOTS, PIVOT_GROWTH = 16, 16
# Slots of the sketch that orders shingles by frequency; slots with fewer repeats than the least count as rare.
FREQUENCY_SLOTS, LEAST_REPEATS = 1 << 20, 8
# Steps between a frequency and its double. They tell the shingles of large groups of near copies apart.
POWER_STEPS = 6
# Slots of the bit map that tells executors which documents to shingle again.
SLOTS = 1 << 25
# Bits for each shingle in the sketch that rules out pairs before their texts are read
# again; more keep fewer pairs just below the limit. Chance matters less in large sets,
# so from LARGE_SET shingles on one is enough.
SKETCH_SLOTS = 4
LARGE_SET = 1024
# Bits of the sketch that is compared while groups meet.
BRIEF_BITS = 256

SIGNATURE = "id bigint, n bigint, digest binary, group_key binary, prefix array<bigint>, sketch binary, brief array<bigint>"


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repeat_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles repeat, as fractions of powers of two in a table of ``FREQUENCY_SLOTS`` bytes that all shingles share.

    Every batch of rows counts its own repeats and adds them up by slot, so what reaches the driver is
    bounded by the number of slots, whatever the table's size. The sketch only decides the
    order of shingles, never which documents are compared.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            if sets:
                found, n = np.unique(np.concatenate(sets), return_counts=True)
                slots = (found[n > 1] % np.uint64(FREQUENCY_SLOTS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n[n > 1])], ["slot", "n"])

    counts = texts.select("text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(
        (F.log2(F.sum("n")) * POWER_STEPS).cast("int").alias("power"), F.sum("n").alias("n")).where(f"n >= {LEAST_REPEATS}").select("slot", "power").toPandas()
    sketch = np.zeros(FREQUENCY_SLOTS, np.uint8)
    sketch[counts["slot"].to_numpy(np.int64)] = counts["power"].to_numpy(np.uint8)
    return sketch


def _parity_sketch(shingles: np.ndarray, bits: int) -> bytes:
    """One bit per slot: whether an odd number of shingles falls there.

    Two sketches never differ in more bits than their sets do in elements.
    """
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _sketch_bits(n: int) -> int:
    return max(64, (SKETCH_SLOTS if n < LARGE_SET else 1) << (n - 1).bit_length())


def _sketch_distance(a: bytes, b: bytes) -> int:
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    bits_x, bits_y = np.unpackbits(x), np.unpackbits(y)
    folded = np.bitwise_xor.reduce(bits_y.reshape(-1, len(bits_x)), axis=0)
    return int(np.count_nonzero(bits_x != folded))


def _signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, digest, prefix and sketch of every text's shingle set."""
    often = repeat_sketch(texts, width)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for s in shingle_sets(batch.column("text"), width):
                n = len(s)
                if not n:
                    rows.append((0, None, None, None, None, None))
                    continue
                length = n + (-percent * n // 100) + 1
                rarest = np.argsort(often[s % np.uint64(FREQUENCY_SLOTS)], kind="stable")
                prefix = np.sort(s[rarest[:length]])
                rows.append((n, hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                             hashlib.blake2b(n.to_bytes(8, "little") + prefix.tobytes(), digest_size=16).digest(),
                             prefix.view(np.int64), _parity_sketch(s, _sketch_bits(n)),
                             np.frombuffer(_parity_sketch(s, BRIEF_BITS), np.int64)))
            n, digest, key, prefix, sketch, brief = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(key, pa.binary()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(sketch, pa.binary()), pa.array(brief, pa.list_(pa.int64()))],
                ["id", "n", "digest", "group_key", "prefix", "sketch", "brief"])

    return texts.select("id", "text").mapInArrow(sign, SIGNATURE)


def _sets_of(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the documents in ``ids``.

    A bit map of fixed size tells every task which texts to leave out before
    shingling; the join removes those it lets through by chance.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    words = (ids.select(slot.alias("slot")).groupBy(F.expr("slot div 8").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")).toPandas())
    chosen = np.zeros(SLOTS // 8, np.uint8)
    chosen[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((chosen[at // 8] >> (at % 8).astype(np.uint8)) & 1 == 1))
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    found = texts.where("id is not null").select("id", "text", slot.alias("slot"))
    return found.mapInArrow(shingle, "id bigint, shingles binary").join(ids, "id", "left_semi")


def _pairs_kept(pairs: DataFrame, keep: Callable[..., bool], columns: list[str]) -> DataFrame:
    """Rows ``(a, b)`` of ``pairs`` for which ``keep`` holds on the values of ``columns``."""
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*(batch.column(c).to_pylist() for c in columns))
            batch = batch.select(["a", "b"]).filter(pa.array([keep(*v) for v in values], pa.bool_()))
            yield batch

    return pairs.select("a", "b", *columns).mapInArrow(test, "a bigint, b bigint")


def similar_documents(spark: SparkSession, docs: DataFrame, work_dir: str, width: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    A document's set holds its distinct runs of ``width`` words (A-Z
    lower-cased; a shorter text counts as one run). Documents are linked when
    100 * intersection >= ``percent`` * union; ``component_id`` is the smallest
    id reachable over links. A null, empty or blank text has no shingles and no
    links. Rows that share an id count as one document, linked by any of them;
    rows without an id get no component and link nothing. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = _written(spark, _signatures(texts, width, percent), f"{work_dir}/signed")
    classes = _written(spark, signed.where("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "group_key", "prefix", "sketch", "brief"))),
        f"{work_dir}/classes")

    crowded = classes.groupBy("group_key").agg(F.count("*").alias("members")).where(f"members > {GROUP_SIZE}")
    block = F.pmod(F.xxhash64("digest"), F.coalesce(F.ceil(F.col("members") / GROUP_SIZE), F.lit(1)))
    groups = _written(spark, classes.join(crowded, "group_key", "left").groupBy("group_key", block.alias("block")).agg(
        F.min("id").alias("gid"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.collect_list(F.struct("id", "sketch")).alias("members"),
        F.when(F.count("*") == 1, F.first("brief")).alias("brief")), f"{work_dir}/groups")
    members = groups.select("gid", "n", F.explode("members").alias("m")).select("gid", "n", "m.id", "m.sketch")

    by_token = W.partitionBy("token").orderBy(F.xxhash64("gid"), "gid")
    postings = groups.select(F.explode("prefix").alias("token"), "gid", "n", (F.size("members") == 1).alias("single"))
    whole = by_token.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    postings = _written(spark, postings.select(
        "*", F.row_number().over(by_token).alias("place"), F.count("*").over(whole).alias("last"))
        .where("last > 1").join(groups.select("gid", "brief").distinct(), "gid"),
        f"{work_dir}/postings")
    # Bits in which two groups of one member differ; unknown for larger groups.
    unlike = " + ".join(f"bit_count(g_brief[{i}] ^ h_brief[{i}])" for i in range(BRIEF_BITS // 64))

    def may_link(n: int, m: int, sketch: bytes, other: bytes) -> bool:
        return _sketch_distance(sketch, other) * (100 + percent) <= (100 - percent) * (n + m)

    def link(shingles: bytes, others: bytes) -> bool:
        s, o = np.frombuffer(shingles, np.uint64), np.frombuffer(others, np.uint64)
        both = len(np.intersect1d(s, o, assume_unique=True))
        return 100 * both >= percent * (len(s) + len(o) - both)

    links, parts = [], None
    longest = postings.agg(F.max("place")).first()[0] or 0
    low, high = 0, FIRST_PIVOTS
    while parts is None or low + 1 < longest:
        step = f"{work_dir}/pivots-{high}"
        if parts is None:
            open_postings = postings.withColumn("part", F.when(F.col("single"), F.col("gid")))
        else:
            part = F.when(F.col("single"), F.coalesce("component", "gid"))
            known = postings.where(f"last > {low + 1}").join(parts.withColumnRenamed("node", "gid"), "gid", "left").withColumn("part", part)
            differ = (F.min("part") != F.max("part")) | (F.count("part") < F.count("*"))
            undecided = known.groupBy("token").agg(differ.alias("differ")).where("differ").select("token")
            open_postings = _written(spark, known.join(undecided, "token", "left_semi"), f"{step}/postings")
            if open_postings.isEmpty():
                break
        pivots = open_postings.where(f"place > {low} and place <= {high}").selectExpr(
            "token", "gid g", "n g_n", "place g_place", "part g_part", "brief g_brief")
        others = open_postings.selectExpr("token", "gid h", "n h_n", "place h_place", "part h_part", "brief h_brief")
        met = pivots.join(others, "token").where(
            f"h_place > g_place and 100 * least(g_n, h_n) >= {percent} * greatest(g_n, h_n) "
            f"and coalesce(g_part != h_part, true) and coalesce(({unlike}) * {100 + percent} <= {100 - percent} * (g_n + h_n), true)"
        ).selectExpr("least(g, h) g", "greatest(g, h) h")
        if parts is None:
            met = met.union(groups.where("size(members) > 1").select("gid", "gid"))
        expanded = (met.distinct()
                    .join(members.selectExpr("gid g", "id a", "n a_n", "sketch a_sketch"), "g")
                    .join(members.selectExpr("gid h", "id b", "n b_n", "sketch b_sketch"), "h")
                    .where("a != b and (g != h or a < b)"))
        likely = _written(spark, _pairs_kept(expanded, may_link, ["a_n", "b_n", "a_sketch", "b_sketch"]), f"{step}/likely")
        ids = _written(spark, likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{step}/ids")
        sets = _written(spark, _sets_of(texts, ids, width), f"{step}/sets")
        compared = (likely.join(sets.selectExpr("id a", "shingles a_set"), "a")
                    .join(sets.selectExpr("id b", "shingles b_set"), "b"))
        links.append(_written(spark, _pairs_kept(compared, link, ["a_set", "b_set"]), f"{step}/links"))
        parts = connected_components(spark, reduce(DataFrame.union, links), f"{step}/components")
        low, high = high, high * PIVOT_GROWTH

    named = classes.select("digest", "id").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, over the whole table."""
    docs = read_table(spark, tables_dir, "documents")
    return similar_documents(spark, docs, new_run_dir(spark, "document_groups"), width=4, percent=85)


def one_per_group(spark: SparkSession, docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` without near copies: of each linked group, the document with the smallest id stays.

    Rows without an id and texts without words always stay; rows that share an
    id stay or go together.
    """
    groups = similar_documents(spark, docs, work_dir)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
