"""Words of many texts at once: numpy arrays over the buffers of an Arrow column.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Nothing here loops over words in Python, so splitting and
hashing cost some nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
LOWER_BYTES = _LOWER.tobytes()
_CODES = np.random.RandomState(17).randint(1, 2**63 - 1, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of consecutive texts.

    ``row`` is the place of the first text in its column; text ``t`` has the words
    ``first[t]`` up to ``first[t + 1]``; ``starts`` and ``ends`` are byte places in ``data``.
    """

    row: int
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + 1024, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1]


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(len(values))[0], dtype=np.uint64, out=out[1:])
    return out


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values, by the place of its first value.

    Runs may cross texts; see ``inside``.
    """
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    sums = _sums(hashes)
    return mix((sums[n:] - sums[:-n]) * _powers(len(hashes))[1][: len(hashes) - n + 1])


def inside(first: np.ndarray, n: int) -> np.ndarray:
    """For each run of ``n`` words, by its first word, whether it stays within one text."""
    total = int(first[-1])
    ok = np.ones(max(total - n + 1, 0), dtype=bool)
    for back in range(1, n):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Words of a string column, block by block; a null counts as an empty text.

    With ``lower``, A-Z become a-z before hashing; other letters stay.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield _words(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], lower)
        row = last


def _words(row: int, data: np.ndarray, edges: np.ndarray, lower: bool) -> Words:
    data = _LOWER[data] if lower else data
    letters = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SEPARATOR[data], out=letters[1:-1])
    before, after = letters[:-2].copy(), letters[2:].copy()
    inner = edges[edges < len(data)]
    before[inner] = False
    after[inner[inner > 0] - 1] = False
    starts = np.flatnonzero(letters[1:-1] & ~before)
    ends = np.flatnonzero(letters[1:-1] & ~after) + 1
    sums = _sums(_CODES[data])
    hashes = mix((sums[ends] - sums[starts]) * _powers(len(data) + 1)[1][starts])
    return Words(row, np.searchsorted(starts, edges), hashes, starts, ends, data)
