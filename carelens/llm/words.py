"""Words of many texts at once, as hashes on plain arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from carelens.llm.shingles import IS_SPACE, prefix_hashes, span_hashes


class Words(NamedTuple):
    """One entry per word: equal hashes for equal bytes, the text it belongs to and where its bytes stand in ``data``."""

    hashes: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def split_words(raw: list[bytes], gaps: np.ndarray = IS_SPACE, letters: np.ndarray | None = None) -> Words:
    """Cut texts at the bytes that `gaps` marks, which must include the line feed; `letters` replaces bytes first."""
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    if letters is not None:
        data = letters[data]
    gap = gaps[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    last = np.cumsum([len(text) + 1 for text in raw])
    return Words(span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(last, starts, side="right"), starts, ends, data)
