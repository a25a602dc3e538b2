"""Language identification by prediction by partial matching over bytes.

Each language has a context tree of up to four bytes. A byte costs its code
length under the longest context that has seen it, plus an escape for each
longer context that hasn't. Statistics are frozen after fitting, so a word
always costs the same and is scored once however often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farebox.session import read_table

ORDER = 4
# Texts per language that the model is fitted on, chosen by a hash of their id.
SAMPLE_TEXTS = 500
# Word costs that a task remembers before it starts afresh, words that it scores at once, and
# characters of text that it counts at once.
REMEMBERED_WORDS, SCORED_WORDS, COUNTED_CHARS = 200_000, 50_000, 1 << 20
UNKNOWN = "und"

# Contexts and bytes are packed into one number: a leading 1, then the bytes.
Table = tuple[np.ndarray, np.ndarray]


def word_contexts(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Packed contexts of every byte of ``words``, each word closed by a space.

    Item ``k`` of the list holds the byte with the ``k`` before it, or 0 where that
    would reach beyond the space in front of the word. The array has the
    position of each word's first byte.
    """
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8).astype(np.uint64)
    space = np.flatnonzero(data == 32)
    depth = np.arange(len(data)) - np.repeat(space, np.diff(np.append(space, len(data))))
    depth[space[1:]] = np.diff(space)
    packed, keys = data.copy(), []
    for k in range(ORDER + 1):
        if k:
            packed[k:] += data[:-k] << np.uint64(8 * k)
        keys.append(np.where(depth >= k, packed + np.uint64(1 << 8 * (k + 1)), np.uint64(0))[1:])
    return keys, space[:-1]


def _looked_up(table: Table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[0][at] == keys, table[1][at]


def context_costs(texts: Iterator[str]) -> tuple[Table, Table]:
    """Code lengths in bits of all seen bytes and of all escapes, by packed context."""
    counts = Counter()
    for text in texts:
        counts.update(text.lower().split())
    keys, first = word_contexts(list(counts))
    lengths = np.diff(np.append(first, len(keys[0])))
    weight = np.repeat(np.fromiter(counts.values(), np.int64), lengths)
    every = np.concatenate(keys)
    seen, place = np.unique(every, return_inverse=True)
    times = np.bincount(place, np.tile(weight, len(keys)))
    seen, times = seen[seen > 0], times[seen > 0]
    contexts, place, followers = np.unique(seen >> np.uint64(8), return_inverse=True, return_counts=True)
    total = np.bincount(place, times) + followers
    return (seen, -np.log2(times / total[place])), (contexts, -np.log2(followers / total))


def word_costs(model: list[tuple[Table, Table]], words: list[str]) -> np.ndarray:
    """Bits that each word takes in each language, one column per language."""
    keys, first = word_contexts(words)
    costs = np.zeros((len(words), len(model)))
    for column, (symbols, escapes) in enumerate(model):
        bits, open_ = np.zeros(len(keys[0])), np.ones(len(keys[0]), bool)
        for k in range(ORDER, -1, -1):
            at = np.flatnonzero(open_ & (keys[k] > 0))
            found, cost = _looked_up(symbols, keys[k][at])
            escaped, escape = _looked_up(escapes, keys[k][at] >> np.uint64(8))
            bits[at] += np.where(found, cost, np.where(escaped, escape, 0))
            open_[at[found]] = False
        bits[open_] += 8
        costs[:, column] = np.add.reduceat(bits, first)
    return costs


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, tuple[Table, Table]]:
    """A model per language from up to ``sample_texts`` texts each of ``labelled`` (id, lang, text)."""
    order = W.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.where("lang is not null and id is not null").select("id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_texts).select("id", "lang").distinct())
    sample = labelled.where("text is not null").select("id", "text").join(F.broadcast(chosen), "id")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        if not any(map(str.strip, group["text"])):
            return pd.DataFrame({"lang": [], "kind": [], "context": [], "bits": []})
        tables = context_costs(group["text"])
        return pd.concat([pd.DataFrame({"lang": group["lang"].iloc[0], "kind": kind, "context": t[0].view(np.int64), "bits": t[1]})
                          for kind, t in enumerate(tables)])

    rows = sample.groupBy("lang").applyInPandas(fit, "lang string, kind int, context long, bits double").toPandas()
    table = lambda part: (part["context"].to_numpy(np.int64).view(np.uint64), part["bits"].to_numpy())
    return {lang: tuple(table(part[part["kind"] == kind].sort_values("context")) for kind in (0, 1))
            for lang, part in rows.groupby("lang")}


def text_groups(texts: pd.Series) -> Iterator[list[str | None]]:
    """``texts`` in order, in groups of about ``COUNTED_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "") + 1
        if size >= COUNTED_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def identify_languages(docs: DataFrame, models: dict[str, tuple[Table, Table]], text_col: str = "text") -> DataFrame:
    """``(row, language)`` for every row of ``docs``: the row as a struct, and ``lang_pred`` with its ``score`` from 0 to 1.

    The language with the shortest code for the whole text wins; the score is its
    probability when all languages are equally likely beforehand. A null text
    or one without letters gets ``und`` and 0. If no language was learned, other texts get
    null and 0. Repeated rows get equal answers.
    """
    names = sorted(models)
    tables = [models[name] for name in names]

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places: dict[str, int] = {}
        costs = np.zeros((0, len(names)))
        for texts in batches:
            answers = []
            for group in text_groups(texts):
                counted = [Counter(text.lower().split()) if text and any(map(str.isalpha, text)) else None for text in group]
                words = {word for count in counted if names and count for word in count}
                if len(places) + len(words) > REMEMBERED_WORDS:
                    places, costs = {}, costs[:0]
                new = [word for word in words if word not in places]
                places.update(zip(new, range(len(places), len(places) + len(new))))
                costs = np.concatenate([costs, *(word_costs(tables, new[i:i + SCORED_WORDS]) for i in range(0, len(new), SCORED_WORDS))])
                for count in counted:
                    if count is None or not names:
                        answers.append((UNKNOWN if count is None else None, 0.0))
                        continue
                    bits = np.fromiter(count.values(), float) @ costs[[places[word] for word in count]]
                    best = int(bits.argmin())
                    answers.append((names[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
            yield pd.DataFrame(answers, columns=["lang_pred", "score"])

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    # A deterministic function would be computed twice, by a second worker, where a filter on its answers follows.
    return rows.select("row", predict.asNondeterministic()("text").alias("language"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents, chosen by id, is kept out of fitting."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    models = fit_languages(docs.where("not held_out").select(F.col("doc_id").alias("id"), "lang", "text"))
    return identify_languages(docs, models).select("row.doc_id", "row.held_out", "language.lang_pred", "language.score")


def in_a_known_language(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that have no language, and with a predicted language where none is given.

    Null texts and texts without letters go. The model learns from the rows that
    have a language; if none has one, the others stay without.
    """
    models = fit_languages(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    found = identify_languages(docs, models, text_col).where(f"not language.lang_pred <=> '{UNKNOWN}'")
    lang = F.coalesce(F.col("row")[lang_col], F.col("language.lang_pred"))
    return found.select(F.col("row").withField(f"`{lang_col}`", lang).alias("row")).select("row.*")
