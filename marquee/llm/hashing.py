"""Polynomial hashes of many substrings of one array at once.

Each substring is hashed modulo the prime 2 ** 31 - 1, with two bases.  (Modulo a power of two,
some different texts would collide whatever the base.)"""

from __future__ import annotations

import numpy as np

PRIME = 2 ** 31 - 1
BASES = (1_103_515_245, 1_640_531_527)
# For each base: its powers and those of its inverse, as far as they were needed so far.
_powers = [[np.ones(1, np.int64), np.ones(1, np.int64)] for _ in BASES]


def _grow(n: int) -> None:
    for base, tables in zip(BASES, _powers):
        for k, factor in enumerate((base, pow(base, -1, PRIME))):
            while len(tables[k]) <= n:
                tables[k] = np.concatenate([tables[k], tables[k] * pow(factor, len(tables[k]), PRIME) % PRIME])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _reduce(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2 ** 62 modulo the prime (without a division), in place."""
    high = x >> 31
    x &= PRIME
    x += high
    x -= PRIME * (x >= PRIME)
    return x


def prefix_sums(symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums from which ``spans`` takes the hash of any substring of ``symbols``."""
    n = len(symbols)
    _grow(n)
    values, found = symbols.astype(np.int64) + 1, []
    small = not n or int(values.max()) * n < 2 ** 31  # then all sums stay below 2 ** 62
    for powers, _ in _powers:
        terms = powers[:n] * values
        sums = np.zeros(n + 1, np.int64)
        np.cumsum(terms if small else _reduce(terms), out=sums[1:])
        found.append(sums)
    return tuple(found)


def spans(sums: tuple[np.ndarray, ...], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [first, last); equal substrings have equal hashes."""
    a, b = (_reduce(_reduce(s[last] - s[first]) * inverse[first]) for s, (_, inverse) in zip(sums, _powers))
    return mix((a << 31 | b).astype(np.uint64))


def word_hashes(symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the words [first, last) of ``symbols``."""
    return spans(prefix_sums(symbols), first, last)
