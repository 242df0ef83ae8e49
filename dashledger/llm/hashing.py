"""Vectorized 64-bit sequence hashing that is deterministic across processes."""

import numpy as np

# The SplitMix64 finalizer multipliers, and an odd base for polynomial hashing modulo 2**64.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
HASH_BASE = 0x9E3779B97F4A7C15


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can serve as a hash."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * _MIX_FIRST
    values = (values ^ values >> 27) * _MIX_SECOND
    return values ^ values >> 31


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


class RabinKarp:
    """A polynomial rolling hash that uses prefix sums to hash any slice of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._powers = _powers(HASH_BASE, len(symbols) + 1)
        self._prefixes = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(
            symbols * _powers(pow(HASH_BASE, -1, 1 << 64), len(symbols)),
            out=self._prefixes[1:],
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each slice ``symbols[start:end]``."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._powers[ends]
