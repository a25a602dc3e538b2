"""Repeated passages against a brute-force version, on made-up words."""

from __future__ import annotations

import hashlib
import random

import pytest

from farebox.llm import passages

SCHEMA = "doc_id bigint, text string, id string, version string, left string"


def _kept(texts, width):
    """Words left of each text when every window is compared with all earlier documents."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(width)}
        out.append([word.decode() for i, word in enumerate(words) if i not in gone])
        seen.update(windows)
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = lambda n: [rng.choice("abcdefghij") + rng.choice("xyz") for _ in range(n)]
    shared = [words(rng.randint(8, 60)) for _ in range(12)]
    texts = []
    for _ in range(250):
        parts = [part for _ in range(rng.randint(0, 4)) for part in (words(rng.randint(0, 12)), rng.choice(shared)[rng.randint(0, 5):])]
        texts.append(rng.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    return texts + [None, "", " \n ", "one", texts[3], texts[3].upper(), " ".join(["same"] * 300), " ".join(["same"] * 90), texts[0] + " é"]


@pytest.mark.parametrize("width,held", [(10, 200_000), (7, 3), (50, 200_000)])
def test_repeats_match_brute_force(spark, texts, tmp_path, monkeypatch, width, held):
    monkeypatch.setattr(passages, "HELD_ROWS", held)
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)], SCHEMA).repartition(5)
    got = passages.without_repeated_passages(spark, docs, str(tmp_path), width)
    assert got.columns == docs.columns
    left = {row["doc_id"]: row["text"] for row in got.collect()}
    assert [(left[i] or "").encode().split() for i in range(len(texts))] == [[w.encode() for w in kept] for kept in _kept(texts, width)]
    assert left[250] is None and all(left[i] == text for i, text in enumerate(texts) if len((text or "").split()) < width)


def test_rows_without_an_id_or_with_a_shared_one(spark, tmp_path):
    long, other = " ".join(map(str, range(60))), " ".join(map(str, range(100, 160)))
    rows = [(4, long), (4, long), (4, other), (None, long), (9, long), (9, f"new {other}")]
    got = passages.without_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.createDataFrame(
        [*rows[:4], (9, ""), (9, "new ")], "doc_id long, text string").collect()))


def test_digests_are_taken_where_texts_are_cut(spark, texts, tmp_path, capsys):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = passages.repeated_words_of_documents(spark, str(tmp_path))
    capsys.readouterr()
    got.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    numbers = [len((text or "").encode().split()) for text in texts]
    assert sorted(map(tuple, got.collect())) == [
        (i, n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        for i, (n, kept) in enumerate(zip(numbers, _kept(texts, passages.WINDOW)))]


def test_no_documents(spark, tmp_path):
    assert passages.without_repeated_passages(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).isEmpty()
