"""A Patricia trie over byte strings that stops growing once its memory budget is exceeded."""

from collections.abc import Iterator
from dataclasses import dataclass, field

_BYTES_PER_STRING = 600


@dataclass(slots=True)
class Terminal:
    """Aggregated state for one key: its minimum identifier, occurrence count and the senders that reported it."""

    smallest: tuple
    copies: int = 0
    senders: list[int] = field(default_factory=list)


@dataclass(slots=True)
class _Node:
    edge: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None


def _common_prefix_length(edge: bytes, key: bytes, start: int) -> int:
    """Return the length of the common prefix of ``edge`` and ``key[start:]``, using binary search."""
    if key.startswith(edge, start):
        return len(edge)
    low, high = 0, len(edge)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (
            (middle, high)
            if key.startswith(edge[low:middle], start + low)
            else (low, middle)
        )
    return low


class RadixTrie:
    """A compressed trie that stores shared prefixes once and merges single-child chains into one edge."""

    def __init__(self, max_bytes: int) -> None:
        self._root, self._room = _Node(b""), max_bytes

    def insert(
        self, key: bytes, identifier: tuple, count: int, sender: int
    ) -> bytes | None:
        """Record ``count`` occurrences of ``key``, or return the prefix of its subtree if it does not fit.

        A full trie still updates existing keys but never changes structure. Equal keys are therefore either all
        recorded or all rejected with the same prefix.
        """
        node = self._root
        depth = 0
        is_full = self._room < 0
        while depth < len(key):
            child = node.children.get(key[depth])
            prefix_length = (
                _common_prefix_length(child.edge, key, depth) if child else 0
            )
            if is_full and (child is None or prefix_length < len(child.edge)):
                return key[: depth + prefix_length + 1]
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self._room -= len(child.edge)
            elif prefix_length < len(child.edge):
                split_node = _Node(
                    child.edge[:prefix_length], {child.edge[prefix_length]: child}
                )
                child.edge = child.edge[prefix_length:]
                child = node.children[key[depth]] = split_node
            node, depth = child, depth + len(child.edge)
        if node.terminal is None:
            if is_full:
                return key
            node.terminal = Terminal(identifier)
            self._room -= _BYTES_PER_STRING
        node.terminal.smallest = min(node.terminal.smallest, identifier)
        node.terminal.copies += count
        node.terminal.senders.append(sender)
        return None

    def items(self) -> Iterator[tuple[bytes, Terminal]]:
        """Yield ``(key, terminal)`` for every stored key."""
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            prefix += node.edge
            if node.terminal:
                yield prefix, node.terminal
            stack.extend((prefix, child) for child in node.children.values())
