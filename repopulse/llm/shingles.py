"""Distinct word shingles of a text as sorted 64-bit hashes, computed with numpy inside tasks.

Words are maximal runs of bytes other than space and ``\\t`` to ``\\r``; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
# One fixed random value per byte; blanks weigh nothing, so a word's hash ends with the word.
_VALUES = np.where(_SPACES, 0, np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER])
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Texts are hashed in pieces of about this many bytes, cut at blanks, to bound memory.
PIECE = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 2**64), 1 << 16)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    global _UP, _DOWN
    if len(data) > len(_UP):
        size = 1 << int(len(data) - 1).bit_length()
        _UP, _DOWN = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    blank = _SPACES[data]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64)
    # A polynomial in the byte's place in its word: sum by place in the piece, then shift back.
    return _mix(np.add.reduceat(_VALUES[data] * _UP[: len(data)], starts) * _DOWN[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= PIECE:
        return _piece_hashes(data)
    cuts = [0]
    while len(data) - cuts[-1] > PIECE:
        at = cuts[-1] + PIECE
        while at < len(data) and not (found := np.flatnonzero(_SPACES[data[at : at + PIECE]])).size:
            at += PIECE
        cuts.append(min(at + int(found[0]), len(data)) if at < len(data) else len(data))
    return np.concatenate([_piece_hashes(data[a:b]) for a, b in zip(cuts, [*cuts[1:], len(data)])])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words; a shorter text is one run; no words, no runs."""
    w = word_hashes(text)
    if not len(w):
        return w
    width = min(words, len(w))
    h = np.full(len(w) - width + 1, width, np.uint64)
    for k in range(width):
        h = _mix(h * _STEP + w[k : len(w) - width + 1 + k])
    h.sort()
    return h[np.concatenate([[True], h[1:] != h[:-1]])]
