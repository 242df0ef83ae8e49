"""T-occurrence search in an inverted index with DivideSkip (Li, Lu and Lu, 2008).

A document that appears in ``T`` of a query's posting lists must appear in at least ``T - L`` once the ``L`` longest
are excluded. Only the short lists are therefore merged, using a heap, and the long lists are probed by binary search
for the few resulting candidates.
"""

import heapq
import math
from bisect import bisect_left

import numpy as np

from dashledger.llm.ragged import offsets_to_segment_ids, flag_run_starts

# The coefficient in the paper's formula for the number of long lists, L = T / (mu * log2(longest) + 1).
_MU = 0.0085


class InvertedIndex:
    """An index from shingles to posting lists, built from a ragged array of shingle sets. Document ids start at 0.

    All lists share one sorted array, in which each posting is encoded as its list's base offset plus the document id.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        is_list_start = flag_run_starts(shingles[order])
        self._shingles = shingles[order][is_list_start]
        self._stride = len(offsets)
        doc_ids = offsets_to_segment_ids(offsets)[order]
        self._postings = (np.cumsum(is_list_start) - 1) * self._stride + doc_ids
        is_run_end = np.diff(self._postings, append=-1) != 1
        self._run_ends = doc_ids[is_run_end][np.cumsum(is_run_end) - is_run_end] + 1

    def search(
        self, query: np.ndarray, threshold: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents in ``range(start, stop)`` with at least ``threshold`` query shingles, and their counts."""
        positions = np.minimum(
            np.searchsorted(self._shingles, query), len(self._shingles) - 1
        )
        bases = positions[self._shingles[positions] == query] * self._stride
        starts, ends = np.searchsorted(self._postings, [bases + start, bases + stop])
        posting_lists = np.column_stack([bases, starts, ends])[starts < ends]
        if len(posting_lists) < threshold:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        lengths = posting_lists[:, 2] - posting_lists[:, 1]
        n_long = min(
            int(threshold / (_MU * math.log2(lengths.max()) + 1)), threshold - 1
        )
        short_lists = posting_lists[np.argsort(lengths)[: len(posting_lists) - n_long]]
        candidates = np.array(
            self._merge_skip(short_lists.tolist(), threshold - n_long, stop),
            dtype=np.int64,
        )
        overlaps = self._probe(posting_lists[:, 0], candidates)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _merge_skip(
        self, posting_lists: list[list[int]], threshold: int, stop: int
    ) -> list[int]:
        """Return document ids below ``stop`` found in at least ``threshold`` lists, each given as (base, start, end).

        The heap holds each list's next document id. If the ``threshold`` smallest ids differ, no id below the largest
        of them can reach the threshold, so their lists skip ahead to it. If they are equal, the whole shared run of
        consecutive ids is emitted at once, so a cluster of near-duplicates is found one run at a time.
        """
        postings = memoryview(self._postings)
        run_ends = memoryview(self._run_ends)
        heap = [
            (postings[start] - base, base, start, end)
            for base, start, end in posting_lists
        ]
        heapq.heapify(heap)
        matches = []
        while len(heap) >= threshold:
            smallest = [heapq.heappop(heap) for _ in range(threshold)]
            target = smallest[-1][0]
            if smallest[0][0] == target:
                while heap and heap[0][0] == target:
                    smallest.append(heapq.heappop(heap))
                shared_run_end = sorted(
                    run_ends[position] for _, _, position, _ in smallest
                )[-threshold]
                matches.extend(range(target, min(shared_run_end, stop)))
                target = shared_run_end
            while heap and heap[0][0] < target:
                smallest.append(heapq.heappop(heap))
            for _, base, position, end in smallest:
                position = bisect_left(postings, base + target, position, end)
                if position < end:
                    heapq.heappush(
                        heap, (postings[position] - base, base, position, end)
                    )
        return matches

    def _probe(self, bases: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the lists containing each candidate. The merge does not track counts, so short lists are probed too."""
        targets = bases[:, None] + candidates
        return (
            self._postings.take(np.searchsorted(self._postings, targets), mode="clip")
            == targets
        ).sum(axis=0)
