"""Patience diff: find the matching blocks of two sequences, anchored at items unique in both."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the (left, right) positions of matched items, ascending on both sides."""
    matches = []
    pending = [(0, len(left), 0, len(right))]
    while pending:
        i, i_end, j, j_end = pending.pop()
        if anchors := _longest_increasing_subsequence(
            _match_unique_items(left, i, i_end, right, j, j_end)
        ):
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps = [
                (a + 1, a_end, b + 1, b_end) for (a, b), (a_end, b_end) in gap_bounds
            ]
        else:
            gaps = [(i, i_end, j, j_end)]
        for a, a_end, b, b_end in gaps:
            while a < a_end and b < b_end and left[a] == right[b]:
                matches.append((a, b))
                a, b = a + 1, b + 1
            while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
                a_end, b_end = a_end - 1, b_end - 1
                matches.append((a_end, b_end))
            if anchors and a < a_end and b < b_end:
                pending.append((a, a_end, b, b_end))
    return sorted(matches)


def find_matching_blocks(matches: Sequence[tuple[int, int]]) -> list[range]:
    """Return the ranges of left positions whose matches are contiguous on both sides."""
    runs = []
    for index, (i, j) in enumerate(matches):
        if index and matches[index - 1] == (i - 1, j - 1):
            runs[-1] = range(runs[-1].start, i + 1)
        else:
            runs.append(range(i, i + 1))
    return runs


def find_moved_blocks(
    left: Sequence[Hashable], positions: Sequence[int], right: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the matching blocks among ascending left ``positions``, in any order on the right.

    A single alignment cannot represent swapped or repeated blocks. Each run of items that are
    adjacent on both sides is therefore aligned separately, against the window of ``right`` around
    the run's rarest item, and passed to :func:`find_matching_blocks`. Every item at ``positions``
    must occur in ``right``.
    """
    adjacent_pairs = set(pairwise(right))
    counts = Counter(right)
    first_positions = {item: j for j, item in reversed(list(enumerate(right)))}
    runs = []
    for i in positions:
        if runs and runs[-1].stop == i and (left[i - 1], left[i]) in adjacent_pairs:
            runs[-1] = range(runs[-1].start, i + 1)
        else:
            runs.append(range(i, i + 1))
    for run in runs:
        items = left[run.start : run.stop]
        rarest = min(items, key=counts.get)
        start = first_positions[rarest] - items.index(rarest)
        matches = align(items, right[max(start, 0) : start + len(items)])
        yield from find_matching_blocks([(run[i], j) for i, j in matches])


def _match_unique_items(
    left: Sequence[Hashable],
    i: int,
    i_end: int,
    right: Sequence[Hashable],
    j: int,
    j_end: int,
) -> list[tuple[int, int]]:
    right_positions = _unique_positions(right, j, j_end)
    left_positions = _unique_positions(left, i, i_end)
    return [
        (pos, right_positions[item])
        for item, pos in left_positions.items()
        if item in right_positions
    ]


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
