"""Words and word shingles of a text as arrays of 64-bit hashes.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; case doesn't matter.  Hashing works on whole byte arrays, in pieces,
so that a very long text needs eight bytes of memory per word, not a Python
string.  Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

import functools

import numpy as np

PIECE_CHARS = 1 << 16

_STEP = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits (SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(_STEP), table(pow(_STEP, -1, 1 << 64))


def _pieces(text: str):
    """Cut a text before a blank, so that no word spans two pieces."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = text.find(" ", start + PIECE_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def _hash_piece(piece: str) -> np.ndarray:
    raw = np.frombuffer(piece.lower().encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _IN_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(17, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in the order of the text; none for null."""
    parts = [_hash_piece(piece) for piece in _pieces(text or "")]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(_STEP) + words[i:i + count]
    return mix(out)
