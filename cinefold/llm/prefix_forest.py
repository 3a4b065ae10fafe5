"""Build the trie for one sorted run of paths using union-find.

Adjacent paths are connected by an edge whose depth is the length of their longest common prefix.
Edges are processed deepest first, each merging two components at the node where they diverge. Nodes
on the run's first or last path may have more members in other runs. Only these boundary nodes stay
open: their subtrees are aggregated into their counts, and they are emitted as paths for a later merge.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise
from operator import attrgetter

# A path is the ID of its start node followed by one cell per turn. The XOR of all its cells is the
# ID of its end node.
CELL_BYTES = 16

BRANCH_FIELDS = {
    "path": "binary",
    "node_id": "binary",
    "depth": "long",
    "words": "array<long>",
    "is_sought": "boolean",
    "conv_id": "long",
    **dict.fromkeys(
        ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"), "long"
    ),
    "is_tip": "boolean",
}
NODE_FIELDS = {
    "node_id": "binary",
    "parent_id": "binary",
    **dict.fromkeys(("conv_id", "depth", "n_words", "n_convs", "n_ends"), "long"),
    **dict.fromkeys(("n_children", "n_leaves", "saved_tokens"), "long"),
    "is_sought": "boolean",
    "parent_conv_id": "long",
}


@dataclass(slots=True)
class Node:
    """A finished trie node. ``parent_conv_id`` is null if its parent is finished in another forest."""

    node_id: bytes
    parent_id: bytes | None
    conv_id: int
    depth: int
    n_words: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    is_sought: bool
    parent_conv_id: int | None = None


@dataclass(slots=True)
class Branch:
    """An unfinished node with partial aggregates over its finished children and the paths ending at it.

    ``is_sought`` is set if a child must look up its ``conv_id`` later, and ``is_tip`` if a path ends here.
    """

    path: bytes
    node_id: bytes
    depth: int
    words: list[int]
    is_sought: bool = False
    conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_tip: bool = False
    children: list[Node] = field(default_factory=list)

    def absorb(self, other: Branch) -> None:
        """Merge in another partial aggregate for the same node."""
        if not self.n_convs or other.n_convs and other.conv_id < self.conv_id:
            self.conv_id = other.conv_id
        self.n_convs += other.n_convs
        self.n_ends += other.n_ends
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.is_sought |= other.is_sought
        self.is_tip |= other.is_tip
        self.children += other.children


class Forest:
    """The ``finished`` nodes and ``open`` branches of a run. If ``is_whole``, every node is finished."""

    def __init__(self, run: list[Branch], is_whole: bool) -> None:
        self.finished: list[Node] = []
        self.open: list[Branch] = []
        branches = sorted(run, key=attrgetter("path"))
        tip_paths = [branch.path for branch in branches if branch.is_tip]
        self._boundaries = [] if is_whole else tip_paths[:1] + tip_paths[-1:]

        depths = [
            _common_prefix_cells(left.path, right.path)
            for left, right in pairwise(branches)
        ]
        parents = list(range(len(branches)))

        def find(index: int) -> int:
            while parents[index] != index:
                parents[index] = parents[parents[index]]
                index = parents[index]
            return index

        for edge in sorted(
            filter(depths.__getitem__, range(len(depths))), key=lambda i: -depths[i]
        ):
            left, right = find(edge), find(edge + 1)
            branches[left] = self._climb(branches[left], depths[edge])
            branches[left].absorb(self._climb(branches[right], depths[edge]))
            parents[right] = left
        for index, subtree in enumerate(branches):
            if parents[index] == index:
                self._finish_root(self._climb(subtree, 1))

    def _climb(self, branch: Branch, n_cells: int) -> Branch:
        """Return the ancestor whose path has ``n_cells`` cells. All deeper edges must already be merged."""
        path, word_counts = branch.path, branch.words
        levels = range(len(path) // CELL_BYTES - 1, n_cells - 1, -1)
        if not levels:
            return branch
        is_open = self._keep_if_open(branch)
        for level in levels:
            parent_id = _xor(
                branch.node_id, path[level * CELL_BYTES : (level + 1) * CELL_BYTES]
            )
            parent = Branch(b"", parent_id, branch.depth - 1, [])
            if not is_open:
                node = self._finish(branch, parent_id, word_counts[level - 1])
                parent.conv_id, parent.n_convs, parent.n_children = (
                    node.conv_id,
                    node.n_convs,
                    1,
                )
                parent.n_leaves, parent.saved_tokens = node.n_leaves, node.saved_tokens
                parent.children.append(node)
            branch = parent
        branch.path, branch.words = (
            path[: n_cells * CELL_BYTES],
            word_counts[: n_cells - 1],
        )
        return branch

    def _finish_root(self, root: Branch) -> None:
        if not self._keep_if_open(root):
            # A tree rooted below depth 0 omits conversations ending at its root, so its conv_id may be wrong.
            root.children = [] if root.depth else root.children
            self._finish(root, None, 0)

    def _keep_if_open(self, branch: Branch) -> bool:
        is_open = any(boundary.startswith(branch.path) for boundary in self._boundaries)
        if is_open and branch.n_convs:
            branch.is_sought, branch.children = (
                branch.is_sought or bool(branch.children),
                [],
            )
            self.open.append(branch)
        return is_open

    def _finish(self, branch: Branch, parent_id: bytes | None, n_words: int) -> Node:
        for child in branch.children:
            child.parent_conv_id = branch.conv_id
        node = Node(
            *(branch.node_id, parent_id, branch.conv_id, branch.depth, n_words),
            *(branch.n_convs, branch.n_ends, branch.n_children),
            n_leaves=branch.n_leaves if branch.n_children else 1,
            saved_tokens=branch.saved_tokens + (branch.n_convs - 1) * n_words,
            is_sought=branch.is_sought,
        )
        self.finished.append(node)
        return node


def _xor(left: bytes, right: bytes) -> bytes:
    return (int.from_bytes(left) ^ int.from_bytes(right)).to_bytes(len(left))


def _common_prefix_cells(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (size - len(_xor(left[:size], right[:size]).lstrip(b"\0"))) // CELL_BYTES
