"""Runs of immediately repeated word sequences, found by catching squares over blocks of power-of-two lengths.

A square is a word sequence of some period p followed by itself.  For blocks of L = 1, 2, 4, ... words, each completed
block gets a catcher, which waits for the block to come again p words later, with 2L <= p < 4L.  So every word that
arrives closes one suffix of L words at each length, and that suffix is compared with the two catchers that lie so far
back.  Whatever the period, the first half of a square contains a whole block of the right length, hence no square escapes.
Catches of neighbouring blocks at one distance belong together; with the words that match before and after them they
make up a run.

All words of a batch take these steps together, as numpy operations: about two comparisons a word and length, however
repetitive a text is.  Texts of a batch are laid end to end with unique words between them, which no run can cross.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from crumbwise.llm.words import SPACES, Texts, mix, rows_of, texts, word_bounds

SCHEMA = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string")
LEAP = 16


def word_names(t: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words only."""
    letters = t.data[~SPACES[t.data]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False)


class Suffixes:
    """Hashes of all word sequences of some lengths; a few of them are kept to measure how far two places agree."""

    def __init__(self, names: np.ndarray):
        self.length, self.now = 1, mix(names.astype(np.uint64))
        self.kept = [(1, self.now)]

    def double(self) -> None:
        n = len(self.now) - self.length
        self.now = mix(self.now[:n] * np.uint64(0x9E3779B97F4A7C15) + mix(self.now[self.length:]))
        self.length *= 2
        if self.length == LEAP * self.kept[-1][0]:
            self.kept.append((self.length, self.now))

    def agreement(self, a: np.ndarray, b: np.ndarray, limit: int, step: int) -> np.ndarray:
        """How many words from places ``a`` and ``b`` on are equal, below ``limit``; ``step`` -1 looks at the words before them."""
        equal = np.zeros(len(a), np.int64)
        for length, hashes in reversed(self.kept):
            live = np.arange(len(a)) if length < limit else np.empty(0, np.int64)
            for _ in range(LEAP):
                if not len(live):
                    break
                shift = equal[live] if step > 0 else -equal[live] - length
                x, y = a[live] + shift, b[live] + shift
                inside = (x >= 0) & (y < len(hashes))
                live = live[inside]
                live = live[hashes[x[inside]] == hashes[y[inside]]]
                equal[live] += length
        return equal


def _stretches(hashes: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of neighbouring blocks that come again at one distance: distance, first and last block.

    Block k begins at word k * ``size``; its catcher sees the suffixes that begin ``low`` to ``high`` - 1 words later.
    """
    found = []
    blocks = max((len(hashes) - 1 - low) // size + 1, 0)
    width = high - low
    rows = max((1 << 18) // width, 1)
    before = np.zeros(width, bool)
    for first in range(0, blocks, rows):
        upto = min(first + rows, blocks)
        ahead = hashes[first * size + low:(upto - 1) * size + high]
        missing = (upto - 1 - first) * size + width - len(ahead)
        grown = np.empty((upto - first + 1, width), bool)
        grown[0] = before
        np.equal(sliding_window_view(np.pad(ahead, (0, missing)), width)[::size], hashes[first * size:upto * size:size, None],
                 out=grown[1:])
        for row in range(max(upto - first - 3, 0), upto - first):  # suffixes beyond the last word
            grown[row + 1, max(len(ahead) - row * size, 0):] = False
        changes = np.flatnonzero(grown[1:] != grown[:-1])
        row, column = changes // width, changes % width
        closes = grown[row, column]
        found.append((closes.astype(int), column, row + first - closes))
        before = grown[-1]
    column = np.flatnonzero(before)
    found.append((np.ones(len(column), np.int64), column, np.full(len(column), blocks - 1)))
    kind, column, row = (np.concatenate(x) for x in zip(*found, strict=True))
    opened, closed = (np.lexsort((row[kind == k], column[kind == k])) for k in (0, 1))
    return column[kind == 0][opened] + low, row[kind == 0][opened], row[kind == 1][closed]


def find_runs(names: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """Start, length and smallest period of every maximal run with ``least`` words and two periods or more.

    No run is longer than ``longest`` words.  Rows are ordered by start, then period.
    """
    suffixes, found = Suffixes(names), []
    while 4 * suffixes.length <= max(longest, 4):
        size = suffixes.length
        period, first, last = _stretches(suffixes.now, size, 1 if size == 1 else 2 * size, 4 * size)
        wanted = np.maximum(period, least - period)  # a run of n words has n - p words that come again p later
        maybe = (last - first + 3) * size - 2 >= wanted
        period, first, last, wanted = (x[maybe] for x in (period, first, last, wanted))
        start, end = first * size, (last + 1) * size
        start = start - suffixes.agreement(start, start + period, size, -1)
        end = end + suffixes.agreement(end, end + period, size, 1)
        runs = end - start >= wanted
        found.append(np.stack([start, end + period - start, period], 1)[runs])
        if len(suffixes.now) <= size:
            break
        suffixes.double()
    runs = np.concatenate(found)
    # Multiples of a period give the same stretch again; the smallest one names it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)]] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _sha(data) -> str:
    return hashlib.sha256(data).hexdigest()


def _joined(t: Texts, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join([t.data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])


def _describe(t: Texts, least: int) -> list[tuple]:
    """For each text: its runs, and the words that stay when each run shrinks to its first period."""
    starts, ends = word_bounds(t)
    rows = rows_of(t, starts)
    counts = np.diff(rows)
    # One more word after each text, found nowhere else, keeps runs within texts.
    at = np.arange(len(starts)) + np.repeat(np.arange(len(t)), counts)
    names = np.arange(len(starts) + len(t)) + len(starts)
    names[at] = word_names(t, starts, ends)
    runs = find_runs(names, int(counts.max(initial=0)), least)
    origin = rows[:-1] + np.arange(len(t))
    owner = np.searchsorted(origin, runs[:, 0], "right") - 1
    dropped = np.zeros(len(names) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(dropped)[at] == 0
    edges = np.searchsorted(owner, np.arange(len(t) + 1))
    out = []
    for k in range(len(t)):
        mine = runs[edges[k]:edges[k + 1]] - [origin[k], 0, 0]
        kept = np.flatnonzero(stays[rows[k]:rows[k + 1]]) + rows[k]
        top = (None,) * 4
        if len(mine):
            start, length, period = mine[np.lexsort((mine[:, 2], mine[:, 0], -mine[:, 1]))[0]].tolist()
            top = (start, length, period, 1000 * length // period)
        listed = "".join(f"{a},{n},{p}\n" for a, n, p in mine.tolist())
        out.append((len(mine), *top, _sha(listed.encode()), _sha(_joined(t, starts[kept], ends[kept]))))
    return out


def repeated_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """Find the runs of every document (doc_id, text): stretches of words that keep repeating with some period.

    A run has ``least`` words and two whole periods at least, cannot be extended on either side, and is named by its
    smallest period.  Words are what lies between white space, compared exactly.  Returns one row a row of
    ``documents``: doc_id, the number of runs, the longest one (ties: the first, then the one of smallest period; nulls
    if there is none) with its length in thousandths of its period, a digest of all runs, and a digest of the text in
    which each run is cut to its first period.

    Null, empty and blank texts have no words and no runs.  Repeated rows and rows without doc_id stay, an empty table
    gives an empty result, and other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            rows = [row for t in texts(batch.column(1)) for row in _describe(t, least)]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, x) for c, x in zip(columns, types, strict=True))],
                [c.split()[0] for c in SCHEMA.split(", ")])

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, SCHEMA)
