"""Bloom filter arithmetic as column expressions.

A filter is ``num_bits`` bits stored as ``ceil(num_bits / 64)`` longs; bit ``p`` is bit
``p % 64`` of word ``p div 64``. The ``num_hashes`` positions of a key come from double
hashing: ``(h1 + i * h2) mod num_bits`` for i in 0..k-1, with h1 the 64-bit xxHash and h2 the
32-bit Murmur3 hash of the key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


# Filters are addressed with int bit counts, as stored in their saved rows.
MAX_BITS = 2**31 - 1


def check_size(num_bits: int, num_hashes: int) -> None:
    if not 0 < num_bits <= MAX_BITS or num_hashes <= 0:
        raise ValueError(f"num_bits must lie in 1..{MAX_BITS} and num_hashes be positive")


def num_words(num_bits: int) -> int:
    return (num_bits + 63) // 64


def hash_a(key: Column, num_bits: int) -> Column:
    """First hash of ``key``: its 64-bit xxHash modulo ``num_bits``; null for a null key."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(int(num_bits)).cast("long")))


def hash_b(key: Column, num_bits: int) -> Column:
    """Second hash of ``key``: its 32-bit Murmur3 hash modulo ``num_bits``."""
    return F.when(key.isNotNull(), F.pmod(F.hash(key).cast("long"), F.lit(int(num_bits)).cast("long")))


def positions(key: Column, num_bits: int, num_hashes: int) -> Column:
    """Array of the ``num_hashes`` bit positions of ``key``.

    Both hashes are reduced modulo ``num_bits`` first, so the sums cannot overflow. They are
    computed once per row (``array_repeat`` evaluates its element once) and the positions are
    derived from them by index, so the key expression is not re-evaluated per position.
    """
    m = F.lit(int(num_bits)).cast("long")
    pair = F.struct(F.pmod(F.xxhash64(key), m).alias("a"), F.pmod(F.hash(key).cast("long"), m).alias("b"))
    # Spark hashes null to the seed, so a null key gets no positions at all.
    return F.when(key.isNotNull(), F.transform(
        F.array_repeat(pair, int(num_hashes)),
        lambda s, i: F.pmod(s["a"] + i.cast("long") * s["b"], m),
    ))


def word_index(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


def bit_in_word(position: Column) -> Column:
    return position.bitwiseAND(63).cast("int")


def bit(position: Column) -> Column:
    """The long with only the bit of ``position`` within its word set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_in_word(position))


def might_contain(key: Column, words: Column, num_bits: int, num_hashes: int) -> Column:
    """True when every bit of ``key`` is set in ``words`` (no false negatives).

    ``words`` must be a column or an array expression, not a subquery: Spark does not allow
    subqueries inside higher-order functions, so attach a scalar subquery as a column first.
    """
    return F.coalesce(F.forall(
        positions(key, num_bits, num_hashes),
        lambda p: F.call_function("shiftright", F.element_at(words, word_index(p) + 1), bit_in_word(p)).bitwiseAND(1) == 1,
    ), F.lit(False))


def optimal_size(keys: int, fpp: float) -> tuple[int, int]:
    """(num_bits, num_hashes) for ``keys`` distinct keys at false-positive rate ``fpp``."""
    if not 0 < fpp < 1:
        raise ValueError("fpp must lie strictly between 0 and 1")
    n = max(int(keys), 0)
    num_bits = max(64, math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    if num_bits > MAX_BITS:
        raise ValueError(f"{n} keys at fpp {fpp} need {num_bits} bits, more than one filter row holds ({MAX_BITS})")
    # Half rounds up (Python's round() would round it to even).
    num_hashes = max(1, math.floor(num_bits / n * math.log(2) + 0.5)) if n else 1
    return num_bits, num_hashes


def expected_fpp(num_bits: int, num_hashes: int, keys: int) -> float:
    """Theoretical false-positive rate ``(1 - e^(-k n / m))^k``."""
    return (1 - math.exp(-num_hashes * keys / num_bits)) ** num_hashes
