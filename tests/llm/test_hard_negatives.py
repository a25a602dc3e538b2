"""Hard negatives against brute force, on random vectors with ties and odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.llm import hard_negatives as hn


def _brute(rows, positives, negatives):
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, a) in kept.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (other, v) in kept.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fitting[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("width,labels,blocks", [(16, 3, (512, 8192)), (9, 2, (7, 40)), (3, 150, (50, 50))])
def test_negatives_match_brute_force(spark, tmp_path, monkeypatch, width, labels, blocks):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[1])
    rng = random.Random(width)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, rng.randrange(labels), [c + rng.gauss(0, 0.6) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, rng.randrange(labels), rows[i][2]) for i in range(60)]  # ties
    rows += [(400, 1, None), (405, None, rows[0][2]), (410, 1, [None] * width), (415, 1, [float("nan")] * width), (420, 1, [0.0] * width),
             (425, 0, [float("-inf")] * width), (None, 1, rows[0][2]), (430, 1, [-0.1] * width), (435, 0, [1e30] + [0.0] * (width - 1))]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, label int, embedding array<double>, score int, v string")
    got = hn.hard_negatives(spark, df.union(df.limit(30)), F.expr("vec_id % 5 = 0"), str(tmp_path))
    assert sorted(map(tuple, got.collect())) == _brute(rows[:-1], 5, 3)  # the last vector is too long for exact scores
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_no_rows(spark, tmp_path):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(spark, df, F.expr("vec_id % 5 = 0"), str(tmp_path)).isEmpty()
