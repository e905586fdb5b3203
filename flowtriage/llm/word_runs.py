"""Periodic runs in texts: stretches where the same few words repeat over and over.

A run is a stretch of consecutive words whose smallest period ``q`` fits into it
at least ``LEAST_REPEATS`` times, with ``LEAST_WORDS`` words at least, and which no
neighbouring word extends.  Menus, log output and looping generators leave them.

Runs are found by internal pattern matching.  The words of some texts are put in
one sequence, and a suffix array is built by doubling; on the way every dyadic block
(2, 4, 8, ... words) learns which part of the array holds its occurrences.  A run
with a period between 2/3 and 4/3 of a block's length contains such a block whole, and
again one period later.  So each aligned block asks a wavelet matrix over the suffix
array for its next occurrence in that window (a range successor query).  Two
occurrences give their distances as candidate periods.  More of them form an
arithmetic progression: the block itself is periodic, and only the distances between the
ends of the two periodic stretches it lies in can be periods of a longer run.
Candidates are extended to both sides by comparing ranks of blocks.

The work grows as n log n with the words of a text, whatever they are.

Odd input: a null text, or one without words, has no runs and collapses to an
empty text.  Rows are treated one by one, so repeated rows give repeated results.
An empty table gives an empty result.  Columns other than the ones named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flowtriage.llm.batches import text_slices

LEAST_REPEATS, LEAST_WORDS = 4, 6
# Small enough for the tables of a slice to stay in a processor's cache.
SLICE_BYTES = 1_000_000


class WaveletMatrix:
    """Counts and order statistics over any range of an array of distinct places."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros = []  # for each bit from the top: zeros before each place
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range ``low:high`` are less than ``limit``."""
        count = np.zeros(len(low), np.int32)
        for level, zeros in enumerate(self.zeros):
            one = (limit >> (self.bits - 1 - level)) & 1 == 1
            before, after = zeros[low], zeros[high]
            count += np.where(one, after - before, 0)
            low = np.where(one, zeros[-1] + low - before, before)
            high = np.where(one, zeros[-1] + high - after, after)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value with ``nth`` smaller ones in each range."""
        value = np.zeros(len(low), np.int32)
        for zeros in self.zeros:
            before, after = zeros[low], zeros[high]
            one = nth >= after - before
            nth = np.where(one, nth - (after - before), nth)
            low = np.where(one, zeros[-1] + low - before, before)
            high = np.where(one, zeros[-1] + high - after, after)
            value = 2 * value + one
        return value


class BlockRanks:
    """Ranks of all blocks of 1, 2, 4, ... symbols, by doubling.

    Two places have the same rank at level k when the same 2^k symbols follow; the
    rank is where these suffixes begin in the suffix array.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        size = len(symbols)
        counts = np.bincount(symbols)
        rank = (np.cumsum(counts) - counts)[symbols].astype(np.int32)
        self.ranks = [rank]
        self.sizes = [np.bincount(rank, minlength=size).astype(np.int32)]
        for level in range(levels):
            shared = np.flatnonzero(self.sizes[-1][rank] > 1)
            if not len(shared):
                break
            key = rank[shared].astype(np.int64) * size + rank[shared + (1 << level)]
            order = np.argsort(key)
            shared, key = shared[order], key[order]
            old, place = rank[shared], np.arange(len(shared))
            first_old = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
            first_new = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
            rank = rank.copy()
            rank[shared] = old + first_new - first_old
            self.ranks.append(rank)
            self.sizes.append(np.bincount(rank, minlength=size).astype(np.int32))
        self.suffixes = np.argsort(rank, kind="stable").astype(np.int32)

    def _extend(self, one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
        """Symbols that agree from both places on, or before both places."""
        length = np.zeros(len(one), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, step = self.ranks[level], 1 << level
            active = np.arange(len(one))
            while len(active):
                at = length[active] if forward else -length[active] - step
                a, b = one[active] + at, other[active] + at
                active = active[(np.minimum(a, b) >= 0) & (rank[a] == rank[b])]
                length[active] += step
                if level < len(self.ranks) - 1:
                    break  # only the longest blocks can fit more than once
        return length

    def periodic_stretch(self, place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``place`` with this period."""
        return (place - self._extend(place, place + period, False),
                place + period + self._extend(place, place + period, True))


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``symbols``, in order.

    The last symbol must occur once; ``longest`` is the most symbols a run can have.
    """
    levels = 1
    while LEAST_REPEATS * ((2 << levels + 1) - 1) <= 3 * longest:
        levels += 1
    blocks = BlockRanks(symbols, levels)
    tree = WaveletMatrix(blocks.suffixes)
    found = [np.zeros((0, 3), np.int64)]
    for level in range(1, len(blocks.ranks)):
        step = 1 << level
        shortest, widest = -(-(2 * step - 1) // 3), (4 * step - 2) // 3
        at = np.arange(0, len(symbols), step)
        low = blocks.ranks[level][at]
        high = low + blocks.sizes[level][low]
        keep = (high - low > 1) & (at + widest < len(symbols))
        at, low, high = at[keep], low[keep], high[keep]
        before = tree.count_below(low, high, at + shortest)
        keep = before < high - low
        at, low, high, before = at[keep], low[keep], high[keep], before[keep]
        first = tree.smallest(low, high, before) - at
        keep = first <= widest
        at, low, high, before, first = at[keep], low[keep], high[keep], before[keep], first[keep]
        count = tree.count_below(low, high, at + widest + 1) - before
        more = count > 1
        second = tree.smallest(low[more], high[more], before[more] + 1) - at[more]
        pair = count[more] == 2
        chain = at[more][~pair]
        inner = (second - first[more])[~pair]  # period of the block itself
        start, end = blocks.periodic_stretch(chain, inner)
        next_start, next_end = blocks.periodic_stretch(chain + first[more][~pair], inner)
        place = np.concatenate([at[count <= 2], at[more][pair], chain, chain])
        period = np.concatenate([first[count <= 2], second[pair], next_start - start, next_end - end])
        keep = (period >= shortest) & (period <= widest)
        place, period = place[keep], period[keep]
        start, end = blocks.periodic_stretch(place, period)
        keep = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([start, end, period], axis=1)[keep])
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch found with a multiple of its period comes after the period itself.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space; none for a null text."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(trimmed)
    lengths = np.where(np.asarray(pc.binary_length(trimmed)) > 0, np.asarray(pc.list_value_length(split)), 0)
    words = pc.list_flatten(split)
    if lengths.sum() < len(words):
        words = words.filter(pc.greater(pc.binary_length(words), 0))
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), words)


def runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and the text with each run cut to its first period."""
    split = split_words(texts)
    words, bounds = split.values, np.asarray(split.offsets, dtype=np.int64)
    counts = np.diff(bounds)
    codes = words.dictionary_encode()
    # A symbol of its own ends each text, so that nothing matches across texts.
    ends = bounds[1:] + np.arange(len(counts))
    symbols = np.empty(len(words) + len(counts), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = np.asarray(codes.indices)
    symbols[ends] = len(codes.dictionary) + np.arange(len(counts))
    runs = find_runs(symbols, int(counts.max(initial=0)))
    owner = np.searchsorted(ends, runs[:, 0])
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = (np.cumsum(change)[:-1] == 0)[inside]
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept))), " ")
    start = runs[:, 0] - (bounds[:-1] + np.arange(len(counts)))[owner]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in (start, runs[:, 1] - runs[:, 0], runs[:, 2])],
                                      names=["start", "length", "period"])
    firsts = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(firsts, rows), collapsed


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Runs of every text: ``key``, ``runs`` (first word, words and period of each, in order) and
    ``collapsed`` (the words outside the repeats, joined by one space)."""
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, limit=SLICE_BYTES):
                runs, collapsed = runs_of_texts(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("key"), runs, collapsed],
                                                 names=["key", "runs", "collapsed"])

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(search, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, "
                                     "collapsed string").withColumnRenamed("key", key)
