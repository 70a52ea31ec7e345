"""Hashes of stretches of a text, computed for all positions at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One random number per byte value; ASCII white space separates words.
BYTE_CODES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 63, 256, np.uint64)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(n).bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


class Stretches:
    """Hashes of any stretches ``codes[start:end]`` of one sequence of numbers."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes))[: len(codes)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts])

    def every(self, length: int) -> np.ndarray:
        """The hashes of all stretches of ``length``, by their start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * powers(INVERSE, len(self.sums))[:n])


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE[data]
    turns = np.diff(inside)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def byte_codes(text: str | None) -> np.ndarray:
    return BYTE_CODES[text_bytes(text)]


def word_codes(text: str | None) -> np.ndarray:
    """One hash per word."""
    data = text_bytes(text)
    return Stretches(BYTE_CODES[data])(*word_bounds(data))
