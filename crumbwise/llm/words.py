"""Words of many texts at once: bounds and 64-bit hashes, found with numpy on Arrow's own buffers.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return; A-Z count as a-z in its hash.  All of these are single bytes in UTF-8, so
texts are scanned as bytes.  Work and memory are linear in the bytes; temporary arrays are
made for ``BLOCK`` bytes at a time, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
CHUNK = 1 << 21

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Lower-cased letters, every byte beyond ASCII counting as one, and a space for all else.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = np.arange(48, 58)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64))[LOWER]
_BASE = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)])
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """Some consecutive rows of a column: their bytes, and where each row begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts(column: pa.Array, chunk: int = CHUNK) -> Iterator[Texts]:
    """Cut a string column into runs of whole rows of about ``chunk`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def word_bounds(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, in order."""
    inside = ~SPACES[t.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = t.offsets[(t.offsets > 0) & (t.offsets < len(t.data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice's lower-cased bytes; slices are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(int(np.searchsorted(ends, origin + BLOCK, "right")), at + 1)
        part = data[origin:ends[upto - 1]]
        up, down = powers(max(len(part), BLOCK))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * up[:len(part)], out=sums[1:])
        a, b = starts[at:upto] - origin, ends[at:upto] - origin
        out[at:upto] = mix((sums[b] - sums[a]) * down[a])
        at = upto
    return out


def plain_words(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the runs of letters and digits, and where each row's begin; case and punctuation don't count."""
    t = Texts(t.first, LETTERS_AND_DIGITS[t.data], t.offsets)
    starts, ends = word_bounds(t)
    return slice_hashes(t.data, starts, ends), starts, ends, rows_of(t, starts)


def runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each run of so many consecutive words."""
    n = max(len(hashes) - words + 1, 0)
    weights = mix(np.arange(words, dtype=np.uint64)) | np.uint64(1)
    return mix(sum(hashes[k:k + n] * weights[k] for k in range(words)))


def rows_of(t: Texts, starts: np.ndarray) -> np.ndarray:
    """For each row, the index of its first word in ``starts``; one more entry for the end."""
    return np.searchsorted(starts, t.offsets)
