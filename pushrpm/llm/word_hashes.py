"""Hashes of words and shingles for whole batches of texts, with numpy.

Letters A-Z count as lower case. Words are split at the space and the control
characters from tab to carriage return, as ``bytes.split`` does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C17
_BYTE_CODES = np.random.default_rng(20_11).integers(1, 2 ** 63, 256, np.uint64)
_WORD_FACTORS = np.random.default_rng(20_12).integers(1, 2 ** 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers: dict[int, np.ndarray] = {}
_IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1 ... modulo 2 ** 64; kept, as every slice of texts needs them."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences over all bits of a 64-bit number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class StringHashes:
    """Hashes of any parts of one byte string, from a running sum of a polynomial in its bytes."""

    def __init__(self, joined: np.ndarray) -> None:
        self.down = powers(_INVERSE, len(joined) + 1)
        self.total = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[joined] * powers(_BASE, len(joined)), out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal strings have equal hashes, wherever they stand."""
        return mixed((self.total[ends] - self.total[starts]) * self.down[starts])


def slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about a megabyte together, with the first one's position."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: their hashes, the number of their text, and their last bytes."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    blank = _IS_BLANK[joined]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    hashes = StringHashes(joined).of(starts, ends)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.searchsorted(text_ends, starts, "right"), joined[ends - 1]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    found: list[np.ndarray] = []
    for _, part in slices(texts):
        words, owner, _ = hash_words(part)
        firsts = np.searchsorted(owner, np.arange(len(part) + 1))
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        runs = sum((padded[k:k + len(words)] * factor for k, factor in enumerate(_WORD_FACTORS)),
                   np.zeros(len(words), np.uint64))
        runs = mixed(runs)
        for first, end in zip(firsts, firsts[1:], strict=False):
            if end - first >= SHINGLE_WORDS:
                found.append(np.unique(runs[first:end - SHINGLE_WORDS + 1]))
            elif end > first:
                whole = (words[first:end] * _WORD_FACTORS[:end - first]).sum(dtype=np.uint64)
                found.append(mixed(np.array([whole], np.uint64)))
            else:
                found.append(np.zeros(0, np.uint64))
    return found
