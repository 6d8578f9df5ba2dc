"""A prefix tree of sorted number sets that links every two of them that are similar enough."""

from __future__ import annotations

import numpy as np


class Groups:
    """Numbered sets of numbers from 0 up to ``universe``, and which of them hang together."""

    def __init__(self, universe: int):
        self.leaders: list[int] = []
        self.held = np.zeros(universe, dtype=bool)  # numbers of the set that is being searched for

    def new(self) -> int:
        """Number of another set that stands alone so far."""
        self.leaders.append(len(self.leaders))
        return len(self.leaders) - 1

    def leader(self, number: int) -> int:
        leaders = self.leaders
        while leaders[number] != number:
            leaders[number] = number = leaders[leaders[number]]
        return number

    def join(self, one: int, two: int) -> None:
        one, two = self.leader(one), self.leader(two)
        self.leaders[max(one, two)] = min(one, two)


class _Node:
    """One or more numbers on the way down, and what lies below them."""

    __slots__ = ("label", "children", "ends", "shortest", "longest", "one", "leaves")

    def __init__(self, label: np.ndarray, ends: int, size: int):
        self.label, self.children, self.ends = label, {}, ends
        self.shortest = self.longest = size  # sizes of the sets below
        self.one = ends  # a set that all sets below hang together with, or -1 if they may not
        self.leaves = None

    def leaf_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Labels of all children without children in one array, where each starts, its length and its set."""
        if self.leaves is None:
            leaves = [child for child in self.children.values() if not child.children]
            lengths = np.array([len(leaf.label) for leaf in leaves], dtype=np.int64)
            labels = np.concatenate([leaf.label for leaf in leaves]) if leaves else lengths
            self.leaves = labels, np.cumsum(lengths) - lengths, lengths, np.array([leaf.ends for leaf in leaves], dtype=np.int64)
        return self.leaves


class SetTrie:
    """Sets are added one by one; ``link`` finds what a set is similar to.

    Two sets are similar if ``100 * common >= percent * union``.  Only the groups that links form
    matter, so a subtree whose sets already belong to the searching set's group is skipped: copies
    of one text cost no more than a walk along their own path.

    Several trees can share ``groups`` and sets.  Where another tree has been searched for almost all
    sets of this one, the few others are compared one by one.
    """

    def __init__(self, percent: int, groups: Groups):
        self.percent, self.groups, self.leader = percent, groups, groups.leader
        self.root = _Node(np.empty(0, dtype=np.int64), -1, 0)
        self.root.shortest = 1 << 62
        self.sets: dict[int, np.ndarray] = {}
        self.waiting: list[int] = []  # added, but not needed in the tree yet

    def add(self, numbers: np.ndarray, number: int) -> None:
        """Store a set of ascending numbers, so that later ones find it."""
        if not self.sets:
            self.root.one = number
        elif self.root.one >= 0 and self.leader(self.root.one) != self.leader(number):
            self.root.one = -1
        self.sets[number] = numbers
        self.waiting.append(number)

    def _possible(self, node: _Node, matched: int, depth: int, size: int, rest: int) -> bool:
        """Whether a set below the node can still share enough, given the lengths that remain."""
        other = min(max(depth + rest, node.shortest), node.longest)
        common = matched + min(rest, other - depth)
        return (100 + self.percent) * common >= self.percent * (size + other)

    def link(self, numbers: np.ndarray, number: int, compared: set[int]) -> None:
        """Join the group of ``number``, which holds the ascending ``numbers``, with those of all similar sets.

        Sets in ``compared`` need no second look; those looked at here are added to it."""
        if self.root.one >= 0 and self.leader(self.root.one) == self.leader(number):
            return
        others = self.sets.keys() - compared
        compared |= others
        self.groups.held[numbers] = True
        if 8 * len(others) > len(self.sets):
            for waiting in self.waiting:
                self._insert(self.sets[waiting], waiting)
            self.waiting.clear()
            self._search(numbers, number)
        else:
            for other in others:
                common = int(np.count_nonzero(self.groups.held[self.sets[other]]))
                if (100 + self.percent) * common >= self.percent * (len(numbers) + len(self.sets[other])):
                    self.groups.join(number, other)
        self.groups.held[numbers] = False

    def _search(self, numbers: np.ndarray, number: int) -> None:
        size, held = len(numbers), self.groups.held
        # Node, numbers in common and passed so far, place reached in ``numbers``, own path already walked.
        stack = [(self.root, 0, 0, 0, False)]
        while stack:
            node, matched, depth, at, entered = stack.pop()
            if node.one >= 0 and self.leader(node.one) == self.leader(number):
                continue
            if not entered:
                if len(node.label):
                    matched += int(np.count_nonzero(held[node.label]))
                    at = int(np.searchsorted(numbers, node.label[-1], side="right"))
                    depth += len(node.label)
                if not self._possible(node, matched, depth, size, size - at):
                    continue
                if node.ends >= 0 and (100 + self.percent) * matched >= self.percent * (size + depth):
                    self.groups.join(number, node.ends)
            own = node.children.get(int(numbers[at])) if at < size else None
            if own is not None and own.children and not entered:
                # The set's own path comes first: it may settle the whole subtree.
                stack.append((node, matched, depth, at, True))
                stack.append((own, matched, depth, at, False))
                continue
            labels, starts, lengths, ends = node.leaf_table()
            if len(ends):
                common = matched + np.add.reduceat(held[labels], starts, dtype=np.int64)
                for end in ends[(100 + self.percent) * common >= self.percent * (size + depth + lengths)].tolist():
                    self.groups.join(number, end)
            if len(ends) < len(node.children):
                stack.extend((c, matched, depth, at, False) for c in node.children.values() if c.children and c is not own)

    def _insert(self, numbers: np.ndarray, number: int) -> None:
        size, at, node = len(numbers), 0, self.root
        while True:
            node.leaves = None
            if node.one >= 0 and self.leader(node.one) != self.leader(number):
                node.one = -1
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            if at == size:
                if node.ends < 0:
                    node.ends = number
                return
            first = int(numbers[at])
            child = node.children.get(first)
            if child is None:
                node.children[first] = _Node(numbers[at:], number, size)
                return
            label = child.label
            length = min(len(label), size - at)
            differ = np.flatnonzero(label[:length] != numbers[at : at + length])
            shared = int(differ[0]) if len(differ) else length
            if shared < len(label):
                upper = _Node(label[:shared], -1, size)
                upper.shortest, upper.longest, upper.one = child.shortest, child.longest, child.one
                child.label = label[shared:]
                upper.children[int(child.label[0])] = child
                node.children[first] = child = upper
            node, at = child, at + shared
