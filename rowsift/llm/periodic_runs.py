"""Periodic runs of words: stretches that repeat themselves several times over.

The words of a text are appended one by one to its suffix automaton. Every state
belongs to a path of states whose texts ended last at the same word; appending a word
opens the path from its state to the root, as in a link-cut tree, and moves it to the
new end. Where the previous end of a stretch is no further away than the stretch is
long, the words up to here are a square, which is extended to the whole run.

A run of ``min_length`` words is so long that a sequence of words in it occurs twice.
Only the parts of a text that such repeated sequences cover go through the automaton;
most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def collapse_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """Finds the periodic runs of every text and leaves one period of each.

    Words are what ASCII white space separates, compared exactly. A run has at least
    ``min_length`` words and ``min_exponent`` (2 or more) periods, and no word next to it
    continues it. Returns a row for each row of ``docs``: doc_id, n_words, runs (start,
    length and period in words, by start and period) and collapsed, the text without the
    words that come after the first period of a run, joined by single spaces. A null or
    empty text has no words and collapses to the empty text. Other columns are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sizes, found, texts = [], [], []
                for text in part.column(1):
                    words = (text.as_py() or b"").split()
                    runs = find_runs(words, min_length, min_exponent)
                    sizes.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    texts.append(b" ".join(without_repeats(words, runs)))
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(found, _RUNS),
                                       pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                  "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def find_runs(words: Sequence[bytes], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period."""
    if min_exponent < 2:
        raise ValueError("a run has two periods at least")
    found = []
    # All but the last period of a run occurs again one period later.
    for first, end in repeated_parts(words, max(min_length - min_length // min_exponent, 1)):
        for start, length, period in runs_of(words[first:end]):
            if length >= max(min_length, min_exponent * period):
                found.append((first + start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> Sequence[bytes]:
    """The words that no run has after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def repeated_parts(words: Sequence[bytes], size: int) -> list[tuple[int, int]]:
    """Separate parts (first, end) that cover every sequence of ``size`` words with a second occurrence.

    Sequences are compared by hash; an accidental match only makes a part longer.
    """
    n = len(words) - size + 1
    if n < 2:
        return []
    powers = np.full(len(words) + 1, _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) * np.cumprod(powers)[:-1], out=sums[1:])
    back = np.full(n, _INVERSE, np.uint64)
    back[0] = 1
    hashes = (sums[size:] - sums[:-size]) * np.cumprod(back)
    order = np.argsort(hashes)
    equal = np.flatnonzero(np.diff(hashes[order]) == 0)
    if not len(equal):
        return []
    at = np.union1d(order[equal], order[equal + 1])
    breaks = np.flatnonzero(np.diff(at) > size)
    return list(zip(at[np.r_[0, breaks + 1]].tolist(), (at[np.r_[breaks, len(at) - 1]] + size).tolist()))


def runs_of(words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """All runs of two or more periods as (start, length, period), each once."""
    lengths, links, states = suffix_automaton(words)
    paths = LastEnds(links)
    reached: dict[int, int] = {}
    for end, state in enumerate(states):
        for before, longest in paths.move(state, end, lengths):
            period = end - before
            # Within a run, every word from the second period on ends a square.
            if period <= longest and reached.get(period, 0) <= end:
                stop = end + 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                reached[period] = stop
                start = end + 1 - 2 * period
                yield start, stop - start, period


def suffix_automaton(words: Sequence[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Longest text and suffix link of each state, and the state of each prefix; 1 is the root, 0 none."""
    follow: list[dict[bytes, int]] = [{}, {}]
    lengths, links, states = [0, 0], [0, 0], []
    last = 1
    for word in words:
        new = len(follow)
        follow.append({})
        lengths.append(lengths[last] + 1)
        links.append(1)
        state, last = last, new
        while state and word not in follow[state]:
            follow[state][word] = new
            state = links[state]
        if state:
            found = follow[state][word]
            if lengths[found] != lengths[state] + 1:
                # Only the shorter texts of the found state end here too: they get their own.
                copy = len(follow)
                follow.append(follow[found].copy())
                lengths.append(lengths[state] + 1)
                links.append(links[found])
                links[found] = copy
                while state and follow[state].get(word) == found:
                    follow[state][word] = copy
                    state = links[state]
                found = copy
            links[new] = found
        states.append(new)
    return lengths, links, states


class LastEnds:
    """Where the texts of each state ended last, kept for whole paths of the link tree.

    A path is a splay tree by depth, whose top has the end. The parent of a top is the
    state above its path.
    """

    def __init__(self, links: list[int]):
        self._parent = links.copy()
        self._above = [0] * len(links)
        self._below = [0] * len(links)
        self._end = [-1] * len(links)

    def move(self, state: int, end: int, lengths: list[int]) -> list[tuple[int, int]]:
        """Gives all states from ``state`` to the root the new end; returns the previous
        ends on this way, each with the longest text that had it."""
        before, joined = [], 0
        while state:
            self._to_top(state)
            last = self._end[state]
            if last >= 0:
                before.append((last, lengths[state]))
            cut = self._below[state]
            if cut:
                self._end[cut] = last
            self._below[state] = joined
            joined = state
            state = self._parent[state]
        self._end[joined] = end
        return before

    def _is_top(self, state: int) -> bool:
        parent = self._parent[state]
        return self._above[parent] != state and self._below[parent] != state

    def _to_top(self, state: int) -> None:
        top = state
        while not self._is_top(top):
            top = self._parent[top]
        end = self._end[top]
        while not self._is_top(state):
            parent = self._parent[state]
            if not self._is_top(parent):
                straight = (self._above[parent] == state) == (self._above[self._parent[parent]] == parent)
                self._rotate(parent if straight else state)
            self._rotate(state)
        self._end[state] = end

    def _rotate(self, state: int) -> None:
        parent = self._parent[state]
        over = self._parent[parent]
        near, far = (self._above, self._below) if self._above[parent] == state else (self._below, self._above)
        if not self._is_top(parent):
            (self._above if self._above[over] == parent else self._below)[over] = state
        moved = far[state]
        near[parent], far[state] = moved, parent
        if moved:
            self._parent[moved] = parent
        self._parent[parent], self._parent[state] = state, over
