"""Hard negatives for contrastive training, by threshold joins with falling thresholds.

Anchors and rows are dealt into blocks, and each pair of blocks is searched in
one task. A search asks for all rows that score at least some threshold and lowers
it only for those anchors whose windows aren't full yet. For a given threshold, the index
leaves out the leading dimensions of a row as long as their norm alone
can't reach it; pairs whose partial score plus the norms left out stays below the
threshold are dropped, and the others are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Sizes of the blocks that meet in one task, and anchors that are searched together there.
ANCHOR_BLOCK, ROW_BLOCK, TOGETHER = 512, 8192, 32
# Dimensions are left out in steps, so that rows with as many left out are scored together.
STEP = 8
# What is left of a threshold when it falls; below the last share of the highest possible score, everything is searched.
FALL, LAST = 0.8, 0.2

VECTORS = "id bigint, label bigint, v array<double>"
FOUND = "anchor bigint, slot bigint, id bigint, score bigint"


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, label, v)`` with whole components ``floor(scale * x)``.

    Rows without an id, label or vector and rows with a null or non-finite component are left out, as are
    vectors so long that their products have no exact double. Of rows that share an id, the one with the least label and vector stays.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    kept = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), whole.alias("v"), finite.alias("finite"))
    short = F.aggregate("v", F.lit(0.0), lambda total, v: total + v * v) < 2.0 ** 53
    return (kept.where("id is not null and label is not null and finite").where(short)
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of the first 0, 1, 2, ... dimensions, rounded up."""
    squares = np.cumsum(vectors * vectors, axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), squares], axis=1)) * (1 + 1e-12)


def pairs_above(a: np.ndarray, a_norms: np.ndarray, x: np.ndarray, x_norms: np.ndarray, floors: np.ndarray):
    """``(anchor, row, score)`` of all pairs of rows of ``a`` and ``x`` that score at least the anchor's floor."""
    reach = (floors / np.maximum(a_norms[:, -1], 1e-9)).min()
    omitted = (x_norms[:, 1:] < reach).sum(axis=1) // STEP * STEP
    found = []
    for m in np.unique(omitted):
        rows = np.flatnonzero(omitted == m)
        partial = a[:, m:] @ x[rows, m:].T
        i, j = np.nonzero(partial + a_norms[:, m, None] * x_norms[rows, m] >= floors[:, None] - 0.5)
        score = partial[i, j] + np.einsum("ij,ij->i", a[i, :m], x[rows[j], :m])
        keep = score >= floors[i]
        found.append((i[keep], rows[j[keep]], score[keep]))
    return map(np.concatenate, zip(*found))


def fill_windows(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows for every window (slot, low, high) of every anchor.

    Rows of the anchor's own label fill the windows, or those of all other
    labels; the anchor itself never does. Ties go to the smaller id.
    """
    width = max([0, *(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, rows))])
    x = _matrix(rows["v"], width)
    order = np.argsort((x * x).sum(axis=0))  # weak dimensions first, so that many can be left out
    x, a = x[:, order], _matrix(anchors["v"], width)[:, order]
    x_norms, a_norms = _norms(x), _norms(a)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own, own_labels, windows = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["windows"].to_pylist()
    most = a_norms[:, -1] * x_norms[:, -1].max(initial=0) + 1
    out: list[tuple] = []
    for begin in range(0, len(own), TOGETHER) if len(ids) else ():
        waiting = {i: windows[i] for i in range(begin, min(begin + TOGETHER, len(own))) if windows[i]}
        floors = {i: FALL * min(most[i], max(w["high"] for w in waiting[i])) for i in waiting}
        while waiting:
            part = np.fromiter(waiting, int)
            i, j, score = pairs_above(a[part], a_norms[part], x, x_norms, np.array([floors[p] for p in waiting]))
            fits = (labels[j] == own_labels[part[i]]) == same_label
            fits &= ids[j] != own[part[i]]
            i, j, score = i[fits], j[fits], score[fits]
            best = np.lexsort((ids[j], -score, i))
            i, j, score = i[best], j[best], score[best]
            ends = np.searchsorted(i, np.arange(len(part) + 1))
            for place, anchor in enumerate(part.tolist()):
                of, scores, left = j[ends[place]:ends[place + 1]], score[ends[place]:ends[place + 1]], []
                for window in waiting[anchor]:
                    first = int(np.searchsorted(-scores, -window["high"], "left"))
                    last = min(first + k, int(np.searchsorted(-scores, -window["low"], "right")))
                    if last - first == k or floors[anchor] <= max(window["low"], -most[anchor]):
                        out += [(own[anchor], window["slot"], ids[of[n]], int(scores[n])) for n in range(first, last)]
                    else:
                        left.append(window)
                if left:
                    waiting[anchor] = left
                    lower = FALL * min(floors[anchor], max(w["high"] for w in left))
                    floors[anchor] = max(lower if lower > LAST * most[anchor] else -most[anchor], min(w["low"] for w in left))
                else:
                    del waiting[anchor]
    columns = list(zip(*out)) if out else [[]] * 4
    return pa.table([pa.array(np.array(c, np.int64)) for c in columns], [field.split()[0] for field in FOUND.split(", ")])


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(anchor, slot, id, score, place)``: the ``k`` best of all ``rows`` for each window of each anchor."""
    blocks = [max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK))]

    def dealt(df: DataFrame, mine: int, others: int, cell: str) -> DataFrame:
        """Each row once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(mine)).alias("block")
        cells = df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")).withColumn(
            "cell", F.expr(cell)).drop("block", "other")
        return cells.toDF(*cells.columns).groupBy("cell")  # new names, as both sides may stem from one table

    found = dealt(anchors, *blocks, f"block * {blocks[1]}L + other").cogroup(
        dealt(rows, *reversed(blocks), f"other * {blocks[1]}L + block")).applyInArrow(
        lambda left, right: fill_windows(left, right, k, same_label), FOUND)
    place = F.row_number().over(W.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, work_dir: str, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the rows of its label that score best; scores are inner products of
    the whole vectors that ``whole_vectors`` makes. Its negatives for a positive are the best rows
    of other labels that score from ``least_percent`` to ``most_percent`` of the positive's score, ranked
    from 1; likelier ones may be unlabelled positives. Fewer come back where fewer
    exist. ``is_anchor`` is a condition on ``rows``. All anchors are compared with all rows.
    """
    whole_vectors(rows, id_col, label_col, vector_col, scale).write.parquet(f"{work_dir}/vectors")
    vectors = spark.read.schema(VECTORS).parquet(f"{work_dir}/vectors")
    chosen = rows.where(is_anchor).select(F.col(id_col).cast("bigint").alias("id")).distinct()
    anchors = vectors.join(chosen, "id", "left_semi")
    anywhere = F.array(F.struct(F.lit(0).cast("bigint").alias("slot"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best_in_windows(anchors.withColumn("windows", anywhere), vectors, positives, True).write.parquet(f"{work_dir}/positives")
    found = spark.read.schema(FOUND).parquet(f"{work_dir}/positives").selectExpr("anchor", "id positive", "score positive_score")

    window = F.struct(F.col("positive").alias("slot"), F.expr(f"double(({least_percent} * positive_score + 99) div 100)").alias("low"),
                      F.expr(f"double({most_percent} * positive_score div 100)").alias("high"))
    windows = found.where("positive_score >= 0").groupBy("anchor").agg(F.collect_list(window).alias("windows"))
    hard = best_in_windows(anchors.join(windows.withColumnRenamed("anchor", "id"), "id"), vectors, negatives, False)
    return hard.withColumnRenamed("slot", "positive").join(found, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
