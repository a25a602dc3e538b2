"""Document fingerprints: one-permutation MinHash with optimal densification, in column functions only."""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fingerprint has one byte for each of 256 bins: the smallest shingle hash there,
# reduced to 1-255 (translate() would drop a zero). A hash's top byte names its bin.
BINS, BITS, VALUES = 256, 8, 255
SHINGLE_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run, and so is an empty one."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
                                 lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
    return _let(words, lambda w: F.when(F.size(w) >= SHINGLE_WORDS, runs(w)).otherwise(F.array(F.xxhash64(w))))


# One character per bin, and for each bin the order in which it asks the others for a value.
SLOTS = "".join(map(chr, range(BINS)))
ORDERS = ["".join(random.Random(slot).sample(SLOTS, BINS)) for slot in range(BINS)]


def _translated(text: Column, characters: Column, into: Column) -> Column:
    return F.call_function("translate", text, characters, into)


def _densified(minima: Column) -> Column:
    """One character per bin: its own value, or that of the first filled bin it asks."""
    joined = lambda values: F.array_join(F.transform(minima, values), "")
    filled = joined(lambda v: F.char(F.shiftrightunsigned(v, 64 - BITS)))
    values = joined(lambda v: F.char(F.pmod(v, F.lit(VALUES)) + 1))
    orders = F.array(*map(F.lit, ORDERS))

    def ask(bins: Column, own: Column, empty: Column) -> Column:
        # Trimming the empty bins off the start of an order leaves the first filled one in front.
        first_filled = lambda slot: F.substring(F.call_function("ltrim", empty, F.get(orders, F.ascii(slot))), 1, 1)
        asked = F.array_join(F.transform(F.split(empty, ""), first_filled), "")
        return _translated(F.lit(SLOTS), F.concat(bins, empty), F.concat(own, _translated(asked, bins, own)))

    return _let(filled, lambda bins: _let(values, lambda own: _let(
        _translated(F.lit(SLOTS), bins, F.lit("")), lambda empty: ask(bins, own, empty))))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: 256 bytes as hexadecimal text. Equal texts have equal ones.

    Words are separated by ASCII white space and lower-cased. A null text counts
    as empty; empty texts are like each other and like nothing else.
    """
    first_of_bin = lambda s: F.filter(s, lambda x, i: (i == 0) | (
        F.shiftrightunsigned(x.bitwiseXOR(F.get(s, i - 1)), 64 - BITS) != 0))
    minima = _let(F.sort_array(_shingle_hashes(text)), first_of_bin)
    return F.lower(F.hex(F.encode(_let(minima, _densified), "ISO-8859-1")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles from their fingerprints, from 0 to 1.

    Unlike values agree once in 255 times, which is taken off.
    """
    values = lambda prints: F.split(F.decode(F.unhex(prints), "ISO-8859-1"), "")
    agree = F.size(F.filter(F.zip_with(values(a), values(b), lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 1 / VALUES
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))
