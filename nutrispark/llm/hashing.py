"""64-bit hashes of any substring of a byte buffer, computed for many substrings at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 bits (one-to-one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, 2 ** 20), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


class SubstringHashes:
    """Polynomial prefix sums over a buffer; ``of(starts, ends)`` hashes buffer[start:end] for arrays of bounds."""

    def __init__(self, buffer: np.ndarray):
        n = len(buffer)
        self._down = _power("down", _INVERSE, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[buffer] * _power("up", _BASE, n + 1)[:n], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start position."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)
