"""Hashes of words and word shingles for many texts at once, on plain arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text whose hashes are held at once; a longer text is hashed alone.
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: One 64-bit number per byte value, so that no simple relation between letters shows in the hashes.
BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """At least `n` powers of an odd base modulo 2**64, kept for later calls."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` reads the hash of any stretch of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal bytes, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(sums))[starts])


def chunks(raw: list[bytes], size: int = CHUNK) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about `size` bytes together, with the place of the first."""
    start = total = 0
    for i, text in enumerate(raw):
        if total and total + len(text) > size:
            yield start, raw[start:i]
            start, total = i, 0
        total += len(text)
    if start < len(raw):
        yield start, raw[start:]


def shingle_sets(raw: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of some texts: sorted hashes text by text, and how many each text has.

    A-Z count as small letters. A text of fewer words is one shingle, a text without words has none.
    """
    data = LOWER[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)]
    gap = IS_SPACE[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    words = span_hashes(prefix_hashes(data), starts, ends)
    last = np.cumsum([len(text) + 1 for text in raw])
    owner = np.searchsorted(last, starts, side="right")
    n_words = np.bincount(owner, minlength=len(raw))
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(words)) - first[owner]
    found = words.copy()
    for i in range(1, width):
        # words beyond the end of a short text add nothing
        inside = np.flatnonzero(place + i < n_words[owner])
        # no two sums of these factors are equal, so neither are shingles that hold the same words in another order
        found[inside] += words[inside + i] * np.uint64(pow(BASE, i, 2**64))
    whole = (place == 0) | (place + width <= n_words[owner])
    found, owner = mix(found[whole]), owner[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(raw))
