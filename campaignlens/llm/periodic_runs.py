"""Find stretches where a text repeats the same words over and over.

A run is a stretch of words with period q (words q apart are equal) that spans at
least four periods and cannot be made longer.  Inside a run, the copies of a
block of at least q words stand q apart, so the nearest copies of a block in the
windows before and after it tell the period.

Each text is cut into blocks of 2, 4, 8, ... words.  Sorting its suffixes by
doubling gives every block a range of the suffix array, and a wavelet tree over
that array finds the next and the previous place within the range.  The names
that the doubling gives to equal blocks then tell how far the period holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import join_words, slices, split_words

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Blocks(NamedTuple):
    """Aligned blocks that occur more than once in their text: place, size and range of suffixes."""
    place: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Suffixes(NamedTuple):
    """Suffixes whose first two words recur, sorted; and names of all blocks of 1, 2, 4, ... words.

    Equal names at one level mean equal blocks.
    """
    order: np.ndarray
    names: list[np.ndarray]
    blocks: Blocks


def sort_suffixes(symbols: np.ndarray) -> Suffixes:
    """Sort suffixes by two words, then by four, eight and so on while blocks recur."""
    n = len(symbols)
    first = np.unique(symbols, return_inverse=True)[1].astype(np.int64) if n else symbols
    pairs = first * (n + 1) + np.append(first[1:], -1) + 1
    order = np.argsort(pairs)
    names, found = [first.astype(np.int32)], []
    name, high = np.empty(n, np.int32), np.empty(n, np.int32)
    slots, keys, size = np.arange(n), pairs[order], 2
    kept = None
    while len(slots):
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(slots)))
        places = order[slots]
        name = name.copy()
        name[places] = np.repeat(slots[starts], lengths)
        names.append(name)
        high[slots[starts]] = slots[starts] + lengths
        recurs = np.repeat(lengths > 1, lengths)
        slots, places = slots[recurs], places[recurs]
        if kept is None:
            kept = slots
        aligned = places[places % size == 0]
        found.append((aligned, np.full(len(aligned), size), name[aligned], high[name[aligned]]))
        keys = name[places].astype(np.int64) * n + name[places + size] if len(slots) else slots
        sort = np.argsort(keys, kind="stable")
        order[slots], keys = places[sort], keys[sort]
        size *= 2
    if kept is None:
        kept = slots
    place, sizes, low, high = (np.concatenate(c) for c in zip(*found)) if found else [slots] * 4
    return Suffixes(order[kept], names, Blocks(place, sizes, np.searchsorted(kept, low), np.searchsorted(kept, high)))


class WaveletTree:
    """Answers, for many ranges of an array at once, which value comes next in size."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many elements of each range are smaller than ``value``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b, one = zeros[low], zeros[high], (value >> bit) & 1 == 1
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def at_rank(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The element of each range that has ``rank`` smaller ones."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def neighbouring_copies(suffixes: Suffixes, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of blocks whose next or previous copy is at most a block's size away.

    Copies that close form a progression whose step is the distance to the
    nearest one.  ``begins`` tells where each symbol's text begins; counting
    places from there keeps the tree as shallow as the longest text.
    """
    place, size, low, high = suffixes.blocks
    tree = WaveletTree(suffixes.order - begins[suffixes.order])
    rank = tree.smaller(low, high, place - begins[place])
    pairs = []
    for step in (1, -1):
        near = np.flatnonzero((rank + step >= 0) & (rank + step < high - low))
        at = place[near]
        copy = begins[at] + tree.at_rank(low[near], high[near], rank[near] + step)
        close = np.abs(copy - at) <= size[near]
        pairs.append((np.minimum(copy, at)[close], np.abs(copy - at)[close]))
    return tuple(np.concatenate(c) for c in zip(*pairs))


def stretches(names: list[np.ndarray], place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretch around ``place`` in which words ``period`` apart are equal."""
    end, start = place.copy(), place.copy()
    for level in reversed(range(len(names))):
        size, name = 1 << level, names[level]
        same = name[end] == name[end + period]
        end = np.where(same, end + size, end)
        before = np.maximum(start - size, 0)
        same = (start >= size) & (name[before] == name[before + period])
        start = np.where(same, before, start)
    return start, end + period


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Text, start, length and period of all runs, ordered by text, start and period.

    Text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]``.
    """
    lengths = np.diff(offsets)
    # Every text gets symbols of its own and one more at its end, so no copy lies in another text.
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    symbols = np.zeros(len(text), np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    symbols[inside] = codes.astype(np.int64) + 1
    symbols += text * (int(codes.max(initial=0)) + 2)
    begins = (ends - lengths)[text]

    suffixes = sort_suffixes(symbols)
    place, period = neighbouring_copies(suffixes, begins)
    start, end = stretches(suffixes.names, place, period)
    run = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[run], end[run], period[run]
    rows = np.stack([text[start], start - begins[start], period, end - start], axis=1)
    return np.unique(rows, axis=0)[:, [0, 1, 3, 2]]


def collapse(runs: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and offsets of the words left when every run keeps its first period only."""
    text, start, length, period = runs.T
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, offsets[text] + start + period, 1)
    np.add.at(change, offsets[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def periodic_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (start, length and period in words, ordered) and ``collapsed`` for every row.

    Words are separated by white space and numbered from 0.  ``collapsed`` is
    the text with single spaces between its words, without the words that only
    repeat a run's first period.  Null, empty and blank texts have no runs and
    collapse to an empty text.  Each row is handled by itself, so repeated keys
    do not matter.  A text needs about 100 bytes of memory a word, and 4 more
    for every doubling of its longest repeated passage.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, codes, words = split_words(batch.column(1))
            runs = find_runs(codes, offsets)
            codes, kept = collapse(runs, codes, offsets)
            edges = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
            listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(c), pa.int64()) for c in runs.T[1:]], fields=list(RUNS.value_type)))
            yield pa.record_batch([batch.column(0), listed, join_words(kept, codes, words, " ").cast(pa.string())],
                                  names=[key, "runs", "collapsed"])

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(search, f"`{key}` {rows.schema[0].dataType.simpleString()}, "
                                   "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
