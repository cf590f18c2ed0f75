"""Word shingles of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from changetide.llm.texts import spaced_words

WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes and their places."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(words), np.uint8)
    powers = np.cumprod(np.full(int(sizes.max()), _FACTORS[0]))
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    return mixed(np.add.reduceat(_BYTES[data] * powers[place], begins) + sizes.astype(np.uint64))


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingles of each text: runs of five words, A-Z folded.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words = [spaced_words(t) for t in texts]
    flat = [w for own in words for w in own]
    if not flat:
        return [np.zeros(0, np.uint64) for _ in texts]
    hashes, out, at = _word_hashes(flat), [], 0
    padded = np.append(hashes, np.zeros(WORDS, np.uint64))
    runs = mixed(sum(padded[i : i + len(flat)] * _FACTORS[i] for i in range(WORDS)))
    for own in words:
        n = len(own)
        if n >= WORDS or not n:
            out.append(np.unique(runs[at : at + max(0, n - WORDS + 1)]))
        else:
            whole = (hashes[at : at + n] * _FACTORS[:n]).sum(dtype=np.uint64)
            out.append(mixed(np.array([whole + np.uint64(n)])))
        at += n
    return out
