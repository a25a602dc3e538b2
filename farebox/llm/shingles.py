"""Word and shingle hashes of Arrow text columns, computed on whole byte buffers at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
# Texts are hashed in slices of about this many bytes, which keeps the work arrays small.
SLICE_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of consecutive slices; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, with A-Z lower-cased unless told otherwise, and each row's first word.

    A word's hash is a polynomial in its bytes modulo 2**64, taken from running
    sums, so the cost does not depend on the number of words.
    """
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    lower = np.arange(256, dtype=np.uint64)
    if fold_case:
        lower[65:91] += np.uint64(32)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~space[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    power = np.full(n + 1, base, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((lower[data] + np.uint64(1)) * power[:-1], out=sums[1:])
    back = np.full(n + 1, inverse, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    for _, data, bounds in text_slices(texts):
        words, first = word_hashes(data, bounds)
        runs = max(0, len(words) - width + 1)
        joined = np.zeros(runs, np.uint64)
        for k in range(width):
            joined = mixed(joined + words[k:k + runs])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = mixed(whole + words[k:k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
