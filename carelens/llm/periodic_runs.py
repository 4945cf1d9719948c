"""Stretches of a text that repeat a few words over and over, found with string synchronising sets.

At each scale, a power of two, hashes select positions so that equal surroundings select alike. Inside a
stretch that repeats every q words, a selected position is selected again q words later, so neighbouring positions
with equal surroundings propose the period. Where a text repeats at much shorter distance than the scale, every
position would be selected; these highly periodic regions are known from the smaller scales and are left out, and the shortest
periods of all are found by comparing each word with the ones just after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from carelens.llm.corpus import texts
from carelens.llm.shingles import chunks, mix
from carelens.llm.words import split_words

#: How often a period must fit into a run, and how many words a run has at least.
REPEATS, SHORTEST = 4, 6
#: Periods below the first scale, found by direct comparison.
SCALE = 4
NEVER = np.uint64(2**64 - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _shifted(values: np.ndarray, by: int, beyond: int) -> np.ndarray:
    """Each position's value `by` places later."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), beyond, values.dtype)])


def _short_periods(words: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Runs with periods below `SCALE`."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SCALE, len(words))):
        same = (words[period:] == words[:-period]) & (owner[period:] == owner[:-period])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= REPEATS * period
        starts, ends = starts[long], ends[long]
        # a run that repeats several words has a shorter period only if all its words are equal
        real = np.any([words[starts] != words[starts + i] for i in range(1, period)], axis=0) if period > 1 else np.full(len(starts), True)
        found.append(np.stack([starts[real], ends[real], np.full(real.sum(), period)], axis=1))
    return found


def _selected(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose hash, or the one `scale` places later, is the smallest of all from here to there."""
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least, _shifted(least, width, NEVER))
        width *= 2
    later = _shifted(hashes, scale, NEVER)
    least = np.minimum(least, later)
    return np.flatnonzero((least != NEVER) & ((least == hashes) | (least == later)))


def _extended(words: np.ndarray, start: int, period: int, first: int, last: int) -> tuple[int, int]:
    """The longest stretch of words around `start`, between `first` and `last`, that equal the word `period` places later."""
    end, step = start, 64
    while end < last - period:
        part = min(step, last - period - end)
        differ = np.flatnonzero(words[end:end + part] != words[end + period:end + period + part])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + part, 2 * step
    step = 64
    while start > first:
        part = min(step, start - first)
        differ = np.flatnonzero(words[start - part:start] != words[start - part + period:start + period])
        if len(differ):
            start += int(differ[-1]) + 1 - part
            break
        start, step = start - part, 2 * step
    return start, end + period


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs in texts given as word hashes one after the other; `owner` tells the text of each word.

    A run is a stretch with smallest period q, at least `REPEATS` * q words long, that no neighbouring word extends.
    Returns start, end and period per run, positions counted over all texts.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    n_words = np.bincount(owner)
    ends = np.cumsum(n_words)
    found = _short_periods(words, owner)
    hashes = mix(words)
    for width in (1, 2):
        hashes = mix(hashes * FACTOR + _shifted(hashes, width, 0))
    scale, place = SCALE, np.arange(len(words))
    while True:
        # only texts that can hold a run of this scale stay
        stay = n_words[owner[place]] >= REPEATS * scale
        place, hashes = place[stay], hashes[stay]
        if not len(place):
            break
        known = np.concatenate(found)
        dense = known[(REPEATS * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale)]
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, dense[:, 0], 1)
        np.add.at(inside, dense[:, 1] - scale + 1, -1)
        chosen = _selected(np.where(np.cumsum(inside)[place] > 0, NEVER, hashes), scale)
        around = mix(hashes * FACTOR + _shifted(hashes, scale, 0))
        order = chosen[np.argsort(around[chosen], kind="stable")]
        at, alike = place[order], around[order]
        distance = np.diff(at)
        near = np.flatnonzero((alike[1:] == alike[:-1]) & (owner[at[1:]] == owner[at[:-1]]) & (distance >= scale) & (distance < 2 * scale))
        start, period = at[near], distance[near]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        # surroundings that overlap lie in the same stretch
        new = np.ones(len(start), bool)
        new[1:] = (period[1:] != period[:-1]) | (np.diff(start) > 2 * scale)
        runs = []
        for s, p in zip(start[new].tolist(), period[new].tolist(), strict=True):
            if runs and runs[-1][2] == p and s < runs[-1][1] - p:
                continue
            end = int(ends[owner[s]])
            runs.append((*_extended(words, s, p, end - int(n_words[owner[s]]), end), p))
        if runs:
            runs = np.unique(np.array(runs), axis=0)
            found.append(runs[runs[:, 1] - runs[:, 0] >= REPEATS * runs[:, 2]])
        hashes, scale = around, 2 * scale
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and the text without their repetitions.

    Returns one row per input row: ``doc_id``, ``runs`` (``start`` as word number, ``length`` and ``period`` in words, by start and
    period) and ``collapsed``: the words joined by single spaces, without those that a run holds after its first period.
    Words are what stands between white space. Null, empty and wordless texts have no runs and collapse to empty text; repeated rows and rows without an
    id are treated like any other. Memory grows with the longest single text, about 150 bytes per byte of it.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [text.encode("utf-8", "replace") for text in batch["text"]]
            for first, part in chunks(raw):
                words = split_words(part)
                runs = find_runs(words.hashes, words.owner)
                before = np.searchsorted(words.owner, np.arange(len(part)))
                of = words.owner[runs[:, 0]]
                repeated = np.zeros(len(words.owner) + 1, np.int64)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeated, runs[:, 1], -1)
                repeated = np.cumsum(repeated) > 0
                listed: list[list[dict]] = [[] for _ in part]
                for i, (start, end, period) in zip(of.tolist(), runs.tolist(), strict=True):
                    listed[i].append({"start": start - int(before[i]), "length": end - start, "period": period})
                kept = []
                for text, some, start in zip(part, listed, before.tolist(), strict=True):
                    own = text.split()
                    if some:
                        own = [own[i] for i in np.flatnonzero(~repeated[start:start + len(own)]).tolist()]
                    kept.append(b" ".join(own).decode())
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(part)].astype("Int64"), "runs": listed, "collapsed": kept})

    return texts(docs).mapInPandas(scan, RUNS)
