"""Thinning of links inside a task, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Links that are held before they are thinned.
HELD = 1 << 20


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: each id with the smallest one that it can reach."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while np.any(differ := label[x] != label[y]):
        x, y = x[differ], y[differ]
        np.minimum.at(label, np.maximum(label[x], label[y]), np.minimum(label[x], label[y]))
        while np.any(label != (further := label[label])):
            label = further
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def spanning_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Thin the links ``a``, ``b`` of a partition, so that a group in which all are linked sends one link per member."""
    a = b = np.zeros(0, np.int64)
    new = 0
    for batch in batches:
        a, b = np.concatenate([a, batch["a"].to_numpy()]), np.concatenate([b, batch["b"].to_numpy()])
        new += len(batch)
        if new > HELD:
            (a, b), new = spanning(a, b), 0
    if new:
        a, b = spanning(a, b)
    yield pd.DataFrame({"a": a, "b": b})
