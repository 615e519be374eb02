"""Equal windows in a set of byte strings, by deep-shallow suffix sorting.

Suffixes are sorted by their first ``depth`` bytes only. Multikey quicksort
does the shallow part: it splits all suffixes at once by eight more bytes per
round and drops those that stand alone. Groups that still agree at the shallow
depth have long common prefixes, on which comparing from the start would waste
most of its time. A blind trie orders them: it keeps only the positions at which
suffixes differ, finds a place by looking at these, and checks one suffix.
"""

from __future__ import annotations

import numpy as np

SHALLOW_DEPTH = 64
WORD = 8


class BlindTrie:
    """Distinct byte strings of one length, branching where they first differ."""

    def __init__(self, key: bytes, label: int):
        self._root: list | tuple[bytes, int] = (key, label)

    def add(self, key: bytes, label: int) -> int:
        """Insert ``key`` and return ``label``, or return the label of an equal key."""
        node = self._root
        while isinstance(node, list):  # [depth, branches by byte]; any branch will do where none fits
            depth, branches = node
            node = branches.get(key[depth]) or next(iter(branches.values()))
        other, found = node
        if other == key:
            return found
        differing = int.from_bytes(other) ^ int.from_bytes(key)
        split = len(key) - (differing.bit_length() + 7) // 8
        parent, node = None, self._root
        while isinstance(node, list) and node[0] < split:
            parent, node = node, node[1][key[node[0]]]
        if isinstance(node, list) and node[0] == split:
            node[1][key[split]] = (key, label)
        else:
            branch = [split, {other[split]: node, key[split]: (key, label)}]
            if parent is None:
                self._root = branch
            else:
                parent[1][key[parent[0]]] = branch
        return label


def equal_windows(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Class of the ``length`` bytes at each start: equal windows share a number, others don't.

    A class is numbered by the position in ``starts`` of one of its members.
    """
    padded = np.frombuffer(text + bytes(length + WORD), np.uint8)
    words = np.zeros(len(text) + length, np.uint64)
    for place in range(WORD):
        words = (words << np.uint64(8)) | padded[place:place + len(words)]
    classes = np.arange(len(starts))
    members, groups = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    shallow = min(SHALLOW_DEPTH, length) // WORD * WORD
    for depth in range(0, shallow, WORD):
        following = words[starts[members] + depth]
        order = np.lexsort((following, groups))
        members, groups, following = members[order], groups[order], following[order]
        new = np.concatenate(([True], (groups[1:] != groups[:-1]) | (following[1:] != following[:-1])))[:len(members)]
        groups = np.cumsum(new)
        repeated = np.bincount(groups)[groups] > 1 if len(groups) else new
        members, groups = members[repeated], groups[repeated]
    trie, last = None, None
    for member, group, start in zip(members.tolist(), groups.tolist(), (starts[members] + shallow).tolist()):
        key = text[start:start + length - shallow]
        if group != last:
            trie, last = BlindTrie(key, member), group
        else:
            classes[member] = trie.add(key, member)
    return classes
