"""An adaptive radix tree over byte strings: the task-local part of the prefix trie.

Follows Leis, Kemper and Neumann ("The Adaptive Radix Tree", ICDE 2013). Each node stores its
children in the smallest of four node types that fits, and non-branching paths are compressed into
a single node.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple


class Prefix(NamedTuple):
    """A prefix of ``depth`` symbols, the index of a key that starts with it, and whether the prefix
    is that entire key."""

    depth: int
    key_no: int
    is_whole: bool


class RadixTree:
    """A set of byte strings, indexed in insertion order. One key may be a prefix of another."""

    def __init__(self):
        self.root = _Node(0, 0)
        self._keys: list[bytes] = []

    def insert(self, key: bytes) -> None:
        """Insert a key, splitting any compressed path that it diverges from or ends within."""
        key_index, node = len(self._keys), self.root
        self._keys.append(key)
        while node.depth < len(key):
            byte = key[node.depth]
            child = node.children.find(byte)
            if child is None:
                child = node.adopt(byte, _Node(len(key), key_index))
            else:
                path = self._keys[child.key_no]
                split_depth = _find_first_mismatch(
                    key, path, node.depth + 1, min(child.depth, len(key))
                )
                if split_depth < child.depth:
                    old_child = child
                    child = node.adopt(byte, _Node(split_depth, key_index))
                    child.adopt(path[split_depth], old_child)
            node = child
        node.key_no = key_index

    def prefixes(self, width: int) -> Iterator[Prefix]:
        """Yield every distinct prefix made of whole ``width``-byte symbols, in sorted order.

        A branch in the middle of a symbol yields nothing, and a compressed path yields one prefix
        per symbol boundary it crosses.
        """
        stack = [(self.root, 0)] if self._keys else []
        while stack:
            node, start = stack.pop()
            end, key_length = node.depth // width + 1, len(self._keys[node.key_no])
            for depth in range(start, end):
                yield Prefix(depth, node.key_no, depth * width == key_length)
            stack += [(child, end) for child in reversed(node.children.in_order())]


class _Node:
    """The first ``depth`` bytes of key ``key_no``. If a key ends here, ``key_no`` is that key."""

    __slots__ = ("depth", "key_no", "children")

    def __init__(self, depth: int, key_index: int):
        self.depth = depth
        self.key_no = key_index
        self.children = _Node4()

    def adopt(self, byte: int, child: "_Node") -> "_Node":
        """Set or replace the child for ``byte``, growing to the next node type when full."""
        if (
            len(self.children) == self.children.capacity
            and self.children.find(byte) is None
        ):
            old_children, self.children = (
                self.children,
                _NEXT_NODE_TYPE[self.children.capacity](),
            )
            for label in old_children.labels():
                self.children.put(label, old_children.find(label))
        self.children.put(byte, child)
        return child


class _Node4:
    """Up to 4 children with a parallel array of sorted key bytes, looked up by linear scan."""

    __slots__ = ("_bytes", "_nodes")
    capacity = 4

    def __init__(self):
        self._bytes, self._nodes = bytearray(), []

    def __len__(self) -> int:
        return len(self._nodes)

    def find(self, byte: int) -> _Node | None:
        index = self._bytes.find(byte)
        return self._nodes[index] if index >= 0 else None

    def put(self, byte: int, child: _Node) -> None:
        index = bisect_left(self._bytes, byte)
        slot = slice(index, index + (byte in self._bytes))
        self._bytes[slot], self._nodes[slot] = [byte], [child]

    def labels(self) -> bytes:
        return bytes(self._bytes)

    def in_order(self) -> list[_Node]:
        return self._nodes


class _Node16(_Node4):
    """Up to 16 children with a parallel array of sorted key bytes, looked up by binary search."""

    __slots__ = ()
    capacity = 16

    def find(self, byte: int) -> _Node | None:
        index = bisect_left(self._bytes, byte)
        return (
            self._nodes[index]
            if index < len(self._bytes) and self._bytes[index] == byte
            else None
        )


class _Node48:
    """Up to 48 children, with a 256-entry table mapping each byte to a 1-based child index."""

    __slots__ = ("_numbers", "_nodes")
    capacity = 48

    def __init__(self):
        self._numbers = bytearray(256)
        self._nodes = [None]

    def __len__(self) -> int:
        return len(self._nodes) - 1

    def find(self, byte: int) -> _Node | None:
        return self._nodes[self._numbers[byte]]

    def put(self, byte: int, child: _Node) -> None:
        index = self._numbers[byte] = self._numbers[byte] or len(self._nodes)
        self._nodes[index : index + 1] = [child]

    def labels(self) -> bytes:
        return bytes(byte for byte, index in enumerate(self._numbers) if index)

    def in_order(self) -> list[_Node]:
        return [self._nodes[index] for index in self._numbers if index]


class _Node256:
    """Up to 256 children, indexed directly by byte value."""

    __slots__ = ("_nodes", "_count")
    capacity = 256

    def __init__(self):
        self._nodes, self._count = [None] * 256, 0

    def __len__(self) -> int:
        return self._count

    def find(self, byte: int) -> _Node | None:
        return self._nodes[byte]

    def put(self, byte: int, child: _Node) -> None:
        self._count += self._nodes[byte] is None
        self._nodes[byte] = child

    def in_order(self) -> list[_Node]:
        return [node for node in self._nodes if node is not None]


_NEXT_NODE_TYPE = {4: _Node16, 16: _Node48, 48: _Node256}


def _find_first_mismatch(key: bytes, other: bytes, start: int, end: int) -> int:
    """Return the first index in ``[start, end)`` where the keys differ, or ``end`` if none."""
    differing_bits = int.from_bytes(key[start:end]) ^ int.from_bytes(other[start:end])
    return end - (differing_bits.bit_length() + 7) // 8
