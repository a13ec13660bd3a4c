"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over the sets in a single task.

A set can be similar to a query only if it occurs in at least T of the query's posting lists. All
but the L longest lists are merged with a heap, skipping sets that cannot occur T - L times in them.
Each remaining candidate is then looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from matinee.llm.arrays import counts_to_group_ids

# Cost of probing a list relative to merging it, taken from the paper.
_PROBE_COST = 0.0085


def min_required_overlap(threshold: Fraction, size: int, other_size: int) -> int:
    """Return the minimum overlap at which sets of these sizes reach the Jaccard threshold."""
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


class InvertedIndex:
    """Posting lists of the sets containing each element. Set IDs follow input order, which must be by size.

    `sizes` holds the full set sizes; elements that cannot occur in any other set may be omitted from `sets`.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: Sequence[int], threshold: Fraction
    ):
        self._sizes = list(sizes)
        self._threshold = threshold
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # Store all posting lists in one sorted array, encoded as list ID * number of sets + set ID.
        self._postings = np.sort(
            list_ids * len(sets)
            + counts_to_group_ids(np.array([len(members) for members in sets]))
        )
        self._holders = (self._postings % len(sets)).tolist()

    def search(
        self,
        elements: np.ndarray,
        size: int,
        stop: int,
        next_eligible: Callable[[int], int] = int,
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for sets similar to the query with IDs below `stop`, in ascending ID order.

        `next_eligible(n)` returns the first set ID at or after n that the caller still needs.
        """
        list_ids = np.searchsorted(self._elements, elements)
        list_bases = np.sort(
            list_ids[self._elements.take(list_ids, mode="clip") == elements]
        ) * len(self._sizes)
        min_set_id = bisect_left(self._sizes, math.ceil(self._threshold * size))
        starts, ends = np.searchsorted(
            self._postings, [list_bases + min_set_id, list_bases + stop]
        )
        by_length = np.argsort(ends - starts)[np.count_nonzero(ends <= starts) :]
        if not len(by_length):
            return
        list_bases = list_bases[by_length]
        starts = starts[by_length]
        ends = ends[by_length]
        first_candidate = (self._postings[starts] - list_bases).min()
        min_overlap = min_required_overlap(
            self._threshold, size, self._sizes[first_candidate]
        )
        if min_overlap > len(list_bases):
            return
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(ends[-1] - starts[-1]) + 1)),
        )
        n_short = len(list_bases) - n_long
        short_list_ranges = zip(starts[:n_short].tolist(), ends[:n_short].tolist())
        long_list_bases = np.sort(list_bases[n_short:])
        for candidate, overlap in self._merge_skip(
            short_list_ranges, min_overlap - n_long, next_eligible
        ):
            probes = long_list_bases + candidate
            overlap += np.count_nonzero(
                self._postings.take(self._postings.searchsorted(probes), mode="clip")
                == probes
            )
            if overlap >= min_required_overlap(
                self._threshold, size, self._sizes[candidate]
            ):
                yield candidate, int(overlap)

    def _merge_skip(
        self,
        list_ranges: Iterator[tuple[int, int]],
        min_count: int,
        next_eligible: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, count) for eligible sets that occur in at least `min_count` posting lists."""
        set_ids = self._holders
        heap = [(set_ids[start], start, end) for start, end in list_ranges]
        heapify(heap)
        while len(heap) >= min_count:
            min_set_id = heap[0][0]
            popped = [heappop(heap) for _ in range(min_count - 1)]
            # Any set ID below the new top of the heap occurs in too few lists.
            target = next_eligible(heap[0][0])
            is_frequent = target == min_set_id
            while heap and heap[0][0] < target + is_frequent:
                popped.append(heappop(heap))
            if is_frequent:
                yield min_set_id, len(popped)
                target = next_eligible(min_set_id + 1)
            for _, cursor, end in popped:
                cursor = bisect_left(set_ids, target, cursor, end)
                if cursor < end:
                    heappush(heap, (set_ids[cursor], cursor, end))
