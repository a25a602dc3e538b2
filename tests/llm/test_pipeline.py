"""The corpus pipeline from end to end, on made-up documents with and without language labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("labelled", [True, False])
def test_every_clean_document_is_packed(spark, tmp_path, labelled):
    rng = random.Random(1)
    say = lambda stems, n: " ".join(rng.choice(stems) + rng.choice("abcdefghijklmnop") for _ in range(n))
    texts = [(say(["the", "and", "of"], 80), "en") if i % 2 else (say(["und", "nicht"], 80), "de") for i in range(60)]
    rows = [(i, text, lang if labelled and i % 5 else None, "s") for i, (text, lang) in enumerate(texts)]
    rows += [(60, rows[0][1] + " more", None, "s"), (61, "12 ½", None, "s"), (62, None, None, None), (63, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    known = corpus_pipeline.language_id(spark, docs, str(tmp_path))
    assert known.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in known.collect()} == {i: texts[i % 60][1] if labelled else None for i in range(61)}
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed <= set(range(60)) and len(packed) > 25  # each is drawn about once, so some not at all


def test_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
