"""Deep-shallow ordering of short stretches of text.

Suffixes are first ordered by their leading bytes, eight at a time, and each further step sorts only what is still equal. Most
suffixes differ by then. What remains has long common prefixes; a blind trie orders each such group, which looks at
branching bytes only and compares whole strings once per insertion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def shallow_groups(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``8 * words`` bytes: the order, and where groups of equal ones begin in it."""
    padded = np.concatenate([data, np.zeros(8 * words, np.uint8)])
    aligned = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    open_at = order.copy()  # places in the order whose group has more than one member
    for word in range(words):
        members = order[open_at]
        key = np.ascontiguousarray(aligned[starts[members] + 8 * word]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((key, group[open_at]))
        key, old = key[by], group[open_at][by]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (old[1:] != old[:-1])])[:len(key)]
        order[open_at] = members[by]
        group[open_at] = open_at[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = np.bincount(group, minlength=len(starts)) == 1
        open_at = np.flatnonzero(~alone[group])
        if not len(open_at):
            break
    return order, np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)])


def blind_trie_order(strings: Sequence[bytes]) -> list[list[int]]:
    """Indexes of strings of one length in lexicographic order, equal ones together."""
    first, length = [0], len(strings[0])
    values = [int.from_bytes(s) for s in strings]
    # an inner node is the depth at which its strings part and the children by the byte there; a leaf lists equal strings
    root: list[int] | tuple[int, dict] = first
    for i in range(1, len(strings)):
        node = root
        while isinstance(node, tuple):
            node = node[1].get(strings[i][node[0]]) or next(iter(node[1].values()))
        if not (apart := values[i] ^ values[node[0]]):
            node.append(i)
            continue
        depth, other = length - (apart.bit_length() + 7) // 8, strings[node[0]]
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            parent, node = node, node[1][strings[i][node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][strings[i][depth]] = [i]
            continue
        branch = (depth, {strings[i][depth]: [i], other[depth]: node})
        if parent is None:
            root = branch
        else:
            parent[1][strings[i][parent[0]]] = branch
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            found.append(node)
    return found


def equal_classes(data: np.ndarray, starts: np.ndarray, length: int, shallow_words: int = 3) -> np.ndarray:
    """A number for each suffix that is the same exactly for those whose first `length` bytes are equal, in lexicographic order."""
    order, firsts = shallow_groups(data, starts, shallow_words)
    classes, n = np.zeros(len(starts), np.int64), 0
    raw, depth = data.tobytes(), 8 * shallow_words
    place = starts.tolist()
    for begin, end in zip(firsts.tolist(), [*firsts[1:].tolist(), len(order)], strict=True):
        if end - begin == 1:
            classes[order[begin]] = n
            n += 1
            continue
        members = order[begin:end]
        for equal in blind_trie_order([raw[place[i] + depth:place[i] + length] for i in members.tolist()]):
            classes[members[equal]] = n
            n += 1
    return classes
