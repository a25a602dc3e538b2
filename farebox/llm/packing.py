"""Packing token ids into fixed windows, each filled as closely as the remaining lengths allow."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.session import read_table

WINDOW = 2048
END_ID = 1
# Pieces that wait together for their windows; more give tighter windows and take more memory.
POOL = 8192

# How the vocabulary's byte pairs are kept from crossing words, numbers and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary ``byte_bpe_50k`` of a tokenizer folder."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(encoding: tiktoken.Encoding, folder: str, text: str) -> list[int]:
    """Ids of ``text``; about a million white space characters in a row need the slower tokenizer."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:  # the pattern ran out of stack
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best.

    ``counts`` has the pieces left per length. Bit ``s`` of a whole number says
    that some choice adds up to ``s``; each group of equal pieces is one shift
    and one OR. The choice is read off backwards from the highest sum.
    """
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in range(room, 0, -1):
        left, many = min(counts.get(length, 0), room // length), 1
        while left:
            many = min(many, left)
            steps.append((length, many, sums))
            sums |= sums << length * many & mask
            left, many = left - many, many * 2
        if sums >> room:
            break
    total, fill = sums.bit_length() - 1, defaultdict(int)
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            fill[length] += many
            total -= length * many
    return fill


def fill_windows(pool: dict[int, list], window: int, last: bool) -> Iterator[list[tuple]]:
    """Take windows out of ``pool``: pieces ``(doc, start, ids, doc_tokens)`` by length.

    A window starts with the longest piece left. When no choice fills it, part
    of another piece does. Unless ``last``, the pieces of a window that even
    the whole pool can't fill stay there.
    """
    counts = {length: len(pieces) for length, pieces in pool.items() if pieces}
    total = sum(length * n for length, n in counts.items())
    while total >= window or last and total:
        longest = max(counts)
        counts[longest] -= 1
        fill = closest_fill(counts, window - longest)
        counts[longest] += 1
        fill[longest] += 1
        full = sum(length * n for length, n in fill.items()) == window
        for _ in range(min(counts[length] // n for length, n in fill.items()) if full else 1):
            taken = [pool[length].pop() for length, n in fill.items() for _ in range(n)]
            for length, n in fill.items():
                counts[length] -= n
            room = window - sum(len(piece[2]) for piece in taken)
            total -= window - room
            while room and total:
                length = max(k for k, n in counts.items() if n)
                doc, start, ids, size = pool[length].pop()
                counts[length] -= 1
                taken.append((doc, start, ids[:room], size))
                if length > room:
                    pool[length - room].append((doc, start + room, ids[room:], size))
                    counts[length - room] = counts.get(length - room, 0) + 1
                total -= min(room, length)
                room -= min(room, length)
            yield taken
        counts = {length: n for length, n in counts.items() if n}


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents, laid gapless into sequences of at most ``window`` token ids.

    A document is its text's ids and one end id; a null text is empty, so it
    still gives its end id. Each id lies in exactly one piece: ``start`` counts
    the document's ids before the piece, ``ids`` holds the piece as little-endian
    32-bit numbers, ``offset`` is its place in sequence ``sequence_id``. Every
    task packs its own rows, in pools of bounded size, and leaves one sequence
    short at most. Repeated rows are packed as often as they occur.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pool = load_encoding(folder), defaultdict(list)
        sequence, rows, waiting = TaskContext.get().partitionId() << 40, [], 0

        def lay(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for taken in windows:
                offset = 0
                for doc, start, ids, size in taken:
                    rows.append((doc, start, len(ids), ids.tobytes(), size, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def flushed() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(token_ids(encoding, folder, text.as_py() or "") + [END_ID], "<u4")
                whole = len(ids) - len(ids) % window
                lay([(doc, at, ids[at:at + window], len(ids))] for at in range(0, whole, window))
                if whole < len(ids):
                    pool[len(ids) - whole].append((doc, whole, ids[whole:].copy(), len(ids)))
                    waiting += 1
                if waiting >= POOL:
                    lay(fill_windows(pool, window, last=False))
                    waiting = sum(map(len, pool.values()))
                if len(rows) >= POOL:
                    yield flushed()
        lay(fill_windows(pool, window, last=True))
        yield flushed()

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
