"""Deep-shallow sorting of byte strings.

Multikey quicksort takes the strings apart by their first bytes, eight at a time.  Strings that
are still together at a shallow depth have long common prefixes, on which further partitioning
would look at the same bytes again and again; those go into a blind trie, which finds the place
of a string from single bytes and one comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

WORD = 8
SHALLOW = 24


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of bytes that two strings share from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class BlindTrie:
    """A trie that stores only the positions at which its strings part.

    A leaf is the list of all equal strings, by number; an inner node is a position and the
    children by the byte there, where the end of a string counts as the smallest byte.
    """

    def __init__(self, strings: Sequence[bytes], first: int):
        self.strings = strings
        self.root: list | tuple[int, dict] = [first]

    def add(self, number: int) -> None:
        text = self.strings[number]
        node = self.root
        while isinstance(node, tuple):  # any leaf below does where the byte is unknown
            at, children = node
            node = children.get(text[at : at + 1]) or next(iter(children.values()))
        other = self.strings[node[0]]
        if text == other:
            node.append(number)
            return
        part = common_prefix(text, other)
        above, byte, node = None, b"", self.root
        while isinstance(node, tuple) and node[0] < part:
            above, byte = node[1], text[node[0] : node[0] + 1]
            node = above[byte]
        if isinstance(node, tuple) and node[0] == part:
            node[1][text[part : part + 1]] = [number]
            return
        new = (part, {other[part : part + 1]: node, text[part : part + 1]: [number]})
        if above is None:
            self.root = new
        else:
            above[byte] = new

    def ordered(self) -> list[int]:
        found, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                found += node
        return found


def sort_strings(strings: Sequence[bytes], numbers: list[int]) -> list[int]:
    """``numbers`` in the order of the strings they stand for."""
    found: list[int] = []
    stack = [(numbers, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            found += group
        elif depth >= SHALLOW:
            trie = BlindTrie(strings, group[0])
            for number in group[1:]:
                trie.add(number)
            found += trie.ordered()
        else:
            pivot = strings[group[len(group) // 2]][depth : depth + WORD]
            less, equal, more = [], [], []
            for number in group:
                word = strings[number][depth : depth + WORD]
                (equal if word == pivot else less if word < pivot else more).append(number)
            stack.append((more, depth))
            if len(pivot) < WORD:  # these strings end here, and are equal
                stack += [([number], depth) for number in equal]
            else:
                stack.append((equal, depth + WORD))
            stack.append((less, depth))
    return found
