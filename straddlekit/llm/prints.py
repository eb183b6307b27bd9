"""Fingerprints of any stretches of a text, from running sums over its bytes."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse."""
    if len(_POWERS["up"]) < size:
        for way, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(2 * size, factor, np.uint64)
            steps[0] = 1
            _POWERS[way] = np.cumprod(steps)
    return _POWERS["up"][:size], _POWERS["down"][:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Prints:
    """Fingerprints of any stretches of a text."""

    def __init__(self, raw: bytes):
        self.up, down = _powers(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_RANDOM[np.frombuffer(raw, np.uint8)] * down[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64 bits for each stretch, whatever surrounds it."""
        stretch = (self.sums[end] - self.sums[start]) * self.up[start]
        return _mixed(stretch + (end - start).astype(np.uint64))
