"""Counts of word sequences as a weighted acyclic automaton.

Each path from the start spells a sequence, and the weight of an arc says how often the words up to there begin one. States with
equal continuations, weights included, are one state: most sequences go on in a single way, so there are far fewer states than
sequences. All sequences of an automaton have as many words as it has levels; shorter ones end in zeros.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np

from carelens.llm.shingles import mix

FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """Arcs that read the same word of a sequence: those of state i stand from ``first[i]`` to ``first[i + 1]``, by label."""

    first: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray


def _changes(sequences: np.ndarray) -> np.ndarray:
    """For each column of sorted sequences, the rows whose words up to there differ from the row before."""
    new = np.ones(sequences.shape, bool)
    new[1:] = np.logical_or.accumulate(sequences[1:] != sequences[:-1], axis=1)
    return new


def summed(sequences: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort sequences, one per row, and add the counts of equal ones."""
    order = np.lexsort(sequences.T[::-1])
    sequences, counts = sequences[order], counts[order]
    first = np.flatnonzero(_changes(sequences)[:, -1])
    return sequences[first], np.add.reduceat(counts, first) if len(first) else counts


class CountAutomaton:
    def __init__(self, levels: list[Level]) -> None:
        self.levels = levels

    @classmethod
    def build(cls, sequences: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From sorted distinct sequences. A state is complete where the next row leaves it, and is then looked up among the complete ones."""
        new = _changes(sequences)
        levels, targets = [], np.zeros(len(sequences), np.int64)
        for depth in reversed(range(sequences.shape[1])):
            rows = np.flatnonzero(new[:, depth])
            labels, weights = sequences[rows, depth], np.add.reduceat(counts, rows)
            states = np.flatnonzero(new[:, depth - 1]) if depth else np.zeros(1, np.int64)
            cuts = np.searchsorted(rows, np.append(states, len(sequences)))
            arcs = mix(mix(labels + FACTOR) + mix(weights.astype(np.uint64) * FACTOR + mix(targets.astype(np.uint64) + FACTOR)))
            _, kept, state = np.unique(np.add.reduceat(arcs, cuts[:-1]), return_index=True, return_inverse=True)
            sizes = np.diff(cuts)[kept]
            first = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(cuts[kept] - first[:-1], sizes) + np.arange(first[-1])
            levels.append(Level(first, labels[at], weights[at], targets[at]))
            targets = state
        return cls(levels[::-1])

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """The sequences of all automata, with the weights of equal ones added."""
        sequences, counts = zip(*(automaton.beginnings(len(automaton.levels)) for automaton in automata), strict=True)
        return cls.build(*summed(np.concatenate(sequences), np.concatenate(counts)))

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The different first `length` words of all sequences, sorted, and how often each occurs."""
        states, spelled, weights = np.zeros(1, np.int64), np.zeros((1, 0), np.uint64), np.zeros(1, np.int64)
        for level in self.levels[:length]:
            sizes = level.first[states + 1] - level.first[states]
            arcs = np.repeat(level.first[states] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            spelled = np.column_stack([np.repeat(spelled, sizes, axis=0), level.labels[arcs]])
            states, weights = level.targets[arcs], level.weights[arcs]
        return spelled, weights

    def weights(self, sequences: np.ndarray) -> np.ndarray:
        """Compose with other sequences: follow all of them arc by arc and return how often each occurs, 0 if it doesn't."""
        states, alive = np.zeros(len(sequences), np.int64), np.arange(len(sequences))
        result = np.zeros(len(sequences), np.int64)
        for level, labels in zip(self.levels, sequences.T, strict=True):
            known, rank = np.unique(level.labels, return_inverse=True)
            arcs = np.repeat(np.arange(len(level.first) - 1), np.diff(level.first)) * len(known) + rank
            label = np.minimum(np.searchsorted(known, labels[alive]), len(known) - 1)
            asked = states[alive] * len(known) + label
            at = np.minimum(np.searchsorted(arcs, asked), len(arcs) - 1)
            there = (arcs[at] == asked) & (known[label] == labels[alive])
            alive, at = alive[there], at[there]
            states[alive] = level.targets[at]
        result[alive] = level.weights[at]
        return result

    def packed(self) -> bytes:
        """For a shuffle, with numbers no wider than they need to be."""
        return pickle.dumps([tuple(x if x.dtype == np.uint64 else x.astype(np.min_scalar_type(int(x.max())))
                                   for x in (np.diff(level.first), *level[1:])) for level in self.levels], protocol=5)

    @classmethod
    def unpacked(cls, data: bytes) -> CountAutomaton:
        return cls([Level(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), labels, weights.astype(np.int64), targets.astype(np.int64))
                    for sizes, labels, weights, targets in pickle.loads(data)])
