"""Hashes of all fixed-size windows of texts, and anchors that windows choose by content."""

from __future__ import annotations

import numpy as np

from changetide.llm.shingles import mixed

#: Bytes of an anchor; every window is served by the smallest-hashed anchor inside it.
ANCHOR = 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_BYTES = np.random.default_rng(23).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


class WindowHashes:
    """Substring hashes of ``data`` (bytes) from one running sum."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        with np.errstate(over="ignore"):
            self.back = np.cumprod(np.append(np.uint64(1), np.full(len(codes), _BACK, np.uint64)))
            forth = np.cumprod(np.append(np.uint64(1), np.full(len(codes), _STEP, np.uint64)))
            self.sums = np.append(np.uint64(0), np.cumsum(_BYTES[codes] * forth[:-1]))

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each data[begin:end]."""
        sizes = (ends - begins).astype(np.uint64)
        return mixed((self.sums[ends] - self.sums[begins]) * self.back[begins] + sizes)

    def all_of(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every place on."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.back[:-size])


def anchored(hashes: WindowHashes, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share an anchor: begin, count and anchor hash.

    ``ends`` are the ends of the texts in the data, in order; no window spans
    two texts.  Equal windows have equal anchors at equal places.
    """
    none = np.zeros(0, np.int64)
    total = len(hashes.sums) - 1
    if total < window:
        return none, none, none.astype(np.uint64)
    grams = hashes.all_of(ANCHOR)
    bits = np.uint64(max(1, int(total).bit_length()))
    least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    reach, span = 1, window - ANCHOR + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    places = np.arange(len(chosen))
    inside = places + window <= ends[np.searchsorted(ends, places, side="right").clip(max=len(ends) - 1)]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
    begins = np.flatnonzero(new)
    counts = np.add.reduceat(inside, begins, dtype=np.int64) if len(begins) else none
    return begins, counts, grams[chosen[begins]]
