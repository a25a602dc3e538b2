"""Conversations as one marked text each, tokenized once, with a loss mask over assistant turns."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

# The vocabulary's own control token. It stands before each role, before each
# text and at the end, and the tokenizer never joins it with its neighbours.
MARK = "<|endoftext|>"

FORMATTED = ("conv_id bigint, formatted string, ids array<int>, token_starts array<int>, "
             "token_ends array<int>, loss array<boolean>")


def escaped(text: str | None) -> str:
    r"""``text`` without control strings: each ``<|`` gets a backslash inside, ``<\|`` a second one, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation."""
    parts = [unescaped(part) for part in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def learned_texts(formatted: str, starts: list[int], ends: list[int], loss: list[bool]) -> list[str]:
    """The texts under the loss mask, one for each run of tokens."""
    spans: list[list[int]] = []
    for start, end, learned in zip(starts, ends, loss):
        if learned and spans and start <= spans[-1][1]:  # tokens that share a character overlap
            spans[-1][1] = max(spans[-1][1], end)
        elif learned:
            spans.append([start, end])
    return [unescaped(formatted[start:end]) for start, end in spans]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token lies in one of the sorted ``spans`` (start, end), found by binary search."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 0], starts, "right") - 1
    return (at >= 0) & (ends <= spans[at, 1]) & (starts < ends)


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its text, token ids, their character spans and the loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in order (null
    last), ties by role and text, and a null role or text is empty. Control strings inside
    them are escaped, so ``turns_of`` gives every turn back. A conversation is one
    training row, so its turns meet in one task; conversations pass through a
    task one at a time.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv, turns in groupby(rows, key=lambda row: row[0]):
            parts, spans, at = [], [], 0
            for _, role, text in turns:
                before, text = MARK + escaped(role) + MARK, escaped(text)
                parts += [before, text]
                if role == learned_role:
                    spans.append((at + len(before), at + len(before) + len(text)))
                at += len(before) + len(text)
            formatted = "".join(parts) + MARK
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
            loss = loss_mask(starts, ends, np.array(spans, np.int64).reshape(-1, 2))
            yield pa.RecordBatch.from_arrays([
                pa.array([conv], pa.int64()), pa.array([formatted]), pa.array([encoded.ids], pa.list_(pa.int32())),
                pa.array([starts], pa.list_(pa.int32())), pa.array([ends], pa.list_(pa.int32())),
                pa.array([loss], pa.list_(pa.bool_()))], ["conv_id", "formatted", "ids", "token_starts", "token_ends", "loss"])

    ordered = turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text").select("conv_id", "role", "text").mapInArrow(
        format_sorted, FORMATTED)
