"""Removal of passages that an earlier document already has, word for word.

A passage counts from ``WINDOW`` words on. Each window of that many words is
filed under an anchor, the block of half as many words inside it that hashes
lowest. Copies of a passage choose the same anchors wherever they stand in
their documents, so every rolling window meets its copies in one shuffle, and
neighbouring windows, which mostly share an anchor, travel together. Windows
that an earlier document has are then joined into maximal repeats and cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shingles import mixed, text_slices, word_hashes
from farebox.session import new_run_dir, read_table

WINDOW = 50
# Windows under one anchor are told apart by this many bytes of their hash.
HASH_BYTES = 5
# Rows of one anchor that a task compares at once; a more frequent anchor's windows are compared by a join.
HELD_ROWS = 50_000

FILED = "anchor bigint, id bigint, version int, start int, windows binary"
# A repeat has no anchor; a stretch of windows whose anchor may have more rows elsewhere is still open and keeps both.
SETTLED = "id bigint, version int, start int, stop int, anchor bigint, windows binary"
WORD = re.compile(rb"[^ \t-\r]+")


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, by running sums."""
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    power, back = np.full(len(words) + 1, base, np.uint64), np.full(len(words) + 1, inverse, np.uint64)
    power[0] = back[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:-1], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * back[:len(words) - width + 1])


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def filed_windows(texts: DataFrame, width: int) -> DataFrame:
    """All windows of ``texts`` (id, version, text): one row for each stretch of them that shares an anchor."""
    block = (width + 1) // 2

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                words, first = word_hashes(data, bounds, fold_case=False)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                at = np.flatnonzero(doc[:len(doc) - width + 1] == doc[width - 1:]) if len(doc) >= width else doc[:0]
                if not len(at):
                    continue
                anchors = rolling_min(run_hashes(words, block), width - block + 1)[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (doc[at[1:]] != doc[at[:-1]])
                new = np.flatnonzero(new)
                hashes = run_hashes(words, width)[at].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                ends = (np.append(new, len(at)) * HASH_BYTES).astype(np.int32)
                rows = pa.array(doc[at[new]] + row)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors[new].view(np.int64)), batch.column("id").take(rows), batch.column("version").take(rows),
                    pa.array((at[new] - first[doc[at[new]]]).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])],
                    ["anchor", "id", "version", "start", "windows"])

    return texts.mapInArrow(file, FILED)


def _windows_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's hash, row and place in the row."""
    count = pc.binary_length(rows["windows"]).to_numpy().astype(np.int64) // HASH_BYTES
    packed = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :HASH_BYTES] = packed
    row = np.repeat(np.arange(len(rows)), count)
    return hashes.view(np.uint64).ravel(), row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def _settled(rows: pa.Table, start: np.ndarray, stop: np.ndarray, still_open: bool = False) -> pa.RecordBatch:
    of = [rows[c].combine_chunks() for c in ("id", "version")]
    kept = [rows[c].combine_chunks() if still_open else pa.nulls(len(rows), kind) for c, kind in (("anchor", pa.int64()), ("windows", pa.binary()))]
    return pa.RecordBatch.from_arrays([*of, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), *kept],
                                      [field.split()[0] for field in SETTLED.split(", ")])


def _open(rows: pa.Table, width: int) -> pa.RecordBatch:
    start, count = rows["start"].to_numpy(), pc.binary_length(rows["windows"]).to_numpy() // HASH_BYTES
    return _settled(rows, start, start + count + width - 1, still_open=True)


def _repeats(rows: pa.Table, width: int) -> pa.RecordBatch:
    """Repeats among ``rows``, which hold all rows of their anchors in order of anchor and id."""
    anchor = rows["anchor"].to_numpy()
    same = np.zeros(len(rows) + 1, bool)
    same[1:-1] = anchor[1:] == anchor[:-1]
    rows = rows.take(pa.array(np.flatnonzero(same[1:] | same[:-1])))
    window, row, place = _windows_of(rows)
    name = mixed(rows["anchor"].to_numpy().view(np.uint64)[row] + mixed(window))
    _, first, group = np.unique(name, return_index=True, return_inverse=True)
    ids = rows["id"].to_numpy()
    later = np.flatnonzero(ids[row] > ids[row[first[group]]])
    new = np.ones(len(later) + 1, bool)
    new[1:-1] = (np.diff(later) > 1) | (np.diff(row[later]) > 0)
    new = np.flatnonzero(new)
    head, tail = later[new[:-1]], later[new[1:] - 1]
    start = rows["start"].to_numpy()[row[head]]
    return _settled(rows.drop_columns("windows").take(pa.array(row[head])), start + place[head], start + place[tail] + width)


def settled_windows(filed: DataFrame, width: int) -> DataFrame:
    """Repeats found inside tasks, and open stretches: their anchors reach over the edge of a task or are very frequent."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        unsettled = None  # the anchor at hand if some of its rows lie elsewhere
        for batch in batches:
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            if unsettled is None:
                unsettled = anchors[0]
            done = int(np.searchsorted(anchors, unsettled, "right")) if anchors[0] == unsettled else 0
            if done:
                yield _open(pa.Table.from_batches([batch[:done]]), width)
                batch, anchors = batch[done:], anchors[done:]
                if not len(batch):
                    continue
            last = int(np.searchsorted(anchors, anchors[-1]))
            if held and anchors[0] != held[-1].column("anchor")[-1].as_py() or last:
                yield _repeats(pa.Table.from_batches([*held, batch[:last]]), width)
                held = []
            held.append(batch[last:])
            if sum(map(len, held)) > HELD_ROWS:
                yield _open(pa.Table.from_batches(held), width)
                held, unsettled = [], anchors[-1]
        if held:
            yield _open(pa.Table.from_batches(held), width)

    return filed.repartitionByRange("anchor", "id").sortWithinPartitions("anchor", "id").mapInArrow(settle, SETTLED)


def repeats_of_open_stretches(stretches: DataFrame, width: int) -> DataFrame:
    """Repeats ``(id, version, start, stop)`` among stretches whose rows lie in several tasks.

    Of equal stretches, all but those of the first document repeat as a whole. So only one of
    each kind is compared window by window, however many documents share it.
    """
    kind, span = ["anchor", "windows"], ["id", "version", "start", "stop"]
    known = stretches.join(stretches.groupBy(kind).agg(F.min("id").alias("first")), kind)
    place = F.expr(f"posexplode(transform(sequence(0, length(windows) div {HASH_BYTES} - 1), i -> substring(windows, i * {HASH_BYTES} + 1, {HASH_BYTES})))")
    single = known.where("id = first").select("id", "version", "start", "anchor", place.alias("place", "window")).selectExpr(
        "id", "version", "start + place start", f"start + place + {width} stop", "anchor", "window")
    shared = single.groupBy("anchor", "window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    return known.where("id > first").select(span).union(single.join(shared, ["anchor", "window"]).where("id > first").select(span))


def _cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    def cut(text: str | None, spans: np.ndarray | None) -> tuple[str | None, int]:
        if spans is None or text is None:
            return text, 0
        data = text.encode()
        starts = [m.start() for m in WORD.finditer(data)] + [len(data)]
        left, at, removed = [], 0, 0
        for start, stop in sorted((int(s) >> 32, int(s) & 0xFFFFFFFF) for s in spans):
            if stop > at:
                left.append(data[starts[at] if at else 0:starts[max(start, at)]])
                removed += stop - max(start, at)
                at = stop
        return b"".join([*left, data[starts[at]:]]).decode(), removed

    return pd.DataFrame([cut(*row) for row in zip(texts, cuts)], columns=["left", "n_removed"])


def beside_cut_texts(spark: SparkSession, docs: DataFrame, work_dir: str, width: int = WINDOW, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(row, cut)`` for every row of ``docs``: the row as a struct, and what is ``left`` of its text with ``n_removed``, the words it lost.

    Every word goes that lies in a run of ``width`` words, compared with their case, which a document
    with a smaller id has as well. Runs are judged on the texts as they came. Words
    are parted by ASCII white space; white space goes with the word before it. A null text stays null,
    and a text with nothing new becomes empty. Rows that share an id don't count as
    copies of each other, and rows without an id are left alone.
    """
    number, version = F.col(id_col).cast("bigint"), F.hash(text_col)
    texts = docs.where(F.col(id_col).isNotNull()).select(number.alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    settled_windows(filed_windows(texts, width), width).write.parquet(f"{work_dir}/settled")
    settled = spark.read.schema(SETTLED).parquet(f"{work_dir}/settled")

    found = settled.where("anchor is null").select("id", "version", "start", "stop").union(
        repeats_of_open_stretches(settled.where("anchor is not null"), width))
    cuts = found.groupBy("id", "version").agg(F.collect_set(F.expr("shiftleft(cast(start as bigint), 32) + stop")).alias("cuts"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), number.alias("id"), version.alias("version"),
                       F.col(text_col).alias("text"))
    return rows.join(cuts, ["id", "version"], "left").select("row", F.pandas_udf(_cut, "left string, n_removed long")("text", "cuts").alias("cut"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, work_dir: str, width: int = WINDOW, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``docs`` with passages of ``width`` words or more kept only where they come first, as ``beside_cut_texts`` says."""
    cut = beside_cut_texts(spark, docs, work_dir, width, id_col, text_col)
    return cut.select(F.col("row").withField(f"`{text_col}`", F.col("cut.left")).alias("row")).select("row.*")


def _digests(cut: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for left, removed in zip(cut["left"], cut["n_removed"]):
        kept = (left or "").encode().split()
        rows.append((len(kept) + removed, removed, hashlib.sha256(b" ".join(kept)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])


def repeated_words_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to earlier ones, with a digest of those it keeps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = beside_cut_texts(spark, docs, new_run_dir(spark, "repeated_passages"))
    digests = F.pandas_udf(_digests, "n_words long, n_removed long, kept_sha256 string")
    # With the cut as its only argument, the digest is taken by the worker that cuts, and texts don't go back and forth.
    return cut.select("row.doc_id", digests("cut").alias("digest")).select("doc_id", "digest.*")
