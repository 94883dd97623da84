"""Best-fit-decreasing bin packing on a histogram of sizes.

A bin that receives an item remains the best fit for further items of that size until they no longer fit. Items of
equal size are therefore assigned in runs, so the cost scales with the number of sizes and bins rather than items.
"""

import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


class BinAssignment(NamedTuple):
    """An assignment of `length` consecutive items of one size to `bin`, starting at index `first`."""

    size: int
    first: int
    length: int
    bin: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, max_bins: int | None = None
) -> list[BinAssignment]:
    """Pack items, given as a count per positive size, largest first, each into the fullest bin that can hold it.

    If no bin fits, a new one is opened; an item that exceeds the capacity gets a bin of its own. Once `max_bins`
    are open, the emptiest bin is overfilled instead. Ties go to the bin that was opened first.
    """
    tree, assignments, n_bins = _BinTreap(), [], 0
    for size, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            best_fit = tree.pop_tightest(size)
            if best_fit is None and n_bins == max_bins:
                best_fit = tree.pop_tightest(tree.most_room())
            elif best_fit is None:
                best_fit, n_bins = (capacity, n_bins), n_bins + 1
            free_space, bin_id = best_fit
            length = min(count - n_assigned, max(1, free_space // size))
            assignments.append(BinAssignment(size, n_assigned, length, bin_id))
            tree.insert((free_space - length * size, bin_id))
            n_assigned += length
    return assignments


def find_min_capacity(histogram: Mapping[int, int], n_bins: int) -> int:
    """Return the minimum capacity at which `n_bins` bins cover the total size, giving oversized items a bin each."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_bins <= total:
            break
        total = total - size * count
        n_bins = n_bins - count
    return -(-total // n_bins)


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _BinTreap:
    """A treap (randomized binary search tree) of open bins, keyed by (free space, bin ID)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def insert(self, key: tuple[int, int]) -> None:
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._random.random())), right)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest key with at least `size` free space, or None if no bin fits."""
        node, best_fit = self._root, None
        while node:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        if best_fit:
            left, right = _split(self._root, best_fit)
            self._root = _merge(left, _split(right, (best_fit[0], best_fit[1] + 1))[1])
        return best_fit

    def most_room(self) -> int:
        node = self._root
        while node.right:
            node = node.right
        return node.key[0]


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys < `key` and one with keys >= `key`."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
