"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise


def patience_matches(a: Sequence[Hashable], b: Sequence[Hashable]) -> dict[int, int]:
    """Return an order-preserving mapping from positions in ``a`` to positions of equal elements in ``b``.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence of elements that
    are unique on both sides provides anchors, and the gaps between the anchors are aligned in the same way.
    """
    matches, gaps = {}, [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches[i] = j
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches[i_end] = j_end
        if i == i_end or j == j_end:
            continue
        unique_a, unique_b = _unique_positions(a, i, i_end), _unique_positions(
            b, j, j_end
        )
        if anchors := _longest_increasing_subsequence(
            [
                (pos, unique_b[element])
                for element, pos in unique_a.items()
                if element in unique_b
            ]
        ):
            matches.update(anchors)
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in gap_bounds
            ]
    return matches


def add_moved_matches(
    matches: dict[int, int], a: Sequence[Hashable], b: Sequence[Hashable]
) -> dict[int, int]:
    """Return ``matches`` extended with the moved or repeated elements of ``a`` that an ordered alignment misses."""
    first_positions = {element: pos for pos, element in reversed(list(enumerate(b)))}
    matches = dict(matches)
    for i, element in enumerate(a):
        if i not in matches and element in first_positions:
            next_pos = matches.get(i - 1, len(b)) + 1
            matches[i] = (
                next_pos
                if next_pos < len(b) and b[next_pos] == element
                else first_positions[element]
            )
    return matches


def _unique_positions(
    elements: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(elements[start:end])
    return {
        elements[pos]: pos for pos in range(start, end) if counts[elements[pos]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence increasing in ``pair[1]`` by patience sorting. Nodes link to the previous pile."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1], piles[pile : pile + 1] = [pair[1]], [
            (pair, piles[pile - 1] if pile else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
