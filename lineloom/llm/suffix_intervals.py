"""Find maximal repeats in one sparse suffix array bucket using its longest common prefix (LCP) interval tree.

The scan is the bottom-up traversal of an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004). In a full
array, a repeat is maximal if the bytes immediately before its occurrences differ. Here only anchored suffixes are
present, so each stores its preceding bytes, and a repeat is extended to the left until its occurrences differ.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np


class Repeat(NamedTuple):
    """A substring spanning ``before`` bytes left and ``after`` bytes right of each member suffix's start.

    ``members`` holds the indices of those suffixes.
    """

    before: int
    after: int
    members: np.ndarray


def common_prefix(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if first == second:
        return len(first)
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size], "big") ^ int.from_bytes(
        second[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(lcp_lengths: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``depth, first, last`` for each maximal range of sorted strings sharing a ``depth``-byte prefix.

    ``lcp_lengths`` holds the LCP length of each adjacent pair. Child intervals are yielded before their parents.
    """
    stack = [(0, 0)]
    for last, depth in enumerate(chain(lcp_lengths, [0])):
        first = last
        while depth < stack[-1][0]:
            interval_depth, first = stack.pop()
            yield interval_depth, first, last
        if depth > stack[-1][0]:
            stack.append((depth, first))


def find_maximal_repeats(
    leads: Sequence[bytes], suffixes: Sequence[bytes], min_length: int
) -> Iterator[Repeat]:
    """Yield each maximal repeat of at least ``min_length`` bytes in the sorted ``suffixes``, with all occurrences.

    ``leads`` holds the bytes before each suffix. Reaching the end of a lead or suffix always counts as a mismatch.
    """
    reversed_leads = [lead[::-1] for lead in leads]
    for depth, first, last in iter_lcp_intervals(
        map(common_prefix, suffixes, suffixes[1:])
    ):
        candidates = (
            member
            for member in range(first, last + 1)
            if len(leads[member]) + depth >= min_length
        )
        members = sorted(candidates, key=reversed_leads.__getitem__)
        lengths = [
            depth + common_prefix(reversed_leads[a], reversed_leads[b])
            for a, b in pairwise(members)
        ]
        if max(lengths, default=0) < min_length:
            continue
        next_bytes = (suffixes[member][depth : depth + 1] for member in members)
        cumulative_mismatches = list(
            accumulate((a != b or not a for a, b in pairwise(next_bytes)), initial=0)
        )
        member_indices = np.array(members)
        # Each interval is left-maximal. Any that is not also right-maximal is contained in a child interval.
        for length, low, high in iter_lcp_intervals(
            length if length >= min_length else 0 for length in lengths
        ):
            if cumulative_mismatches[high] > cumulative_mismatches[low]:
                yield Repeat(length - depth, depth, member_indices[low : high + 1])
