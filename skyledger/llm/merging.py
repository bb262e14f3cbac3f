"""Vectorized merging of symbol pairs in rank order, shared by all byte-pair encoding (BPE) tokenizers."""

import heapq
from collections.abc import Iterable

import numpy as np

from skyledger.llm.arrays import HashIndex, lengths_to_offsets, row_sums

_NO_RULE = np.iinfo(np.int32).max
_TOMBSTONE = -1
# The vectorized path takes one iteration per merge. Longer sequences use a heap for the same merges in O(n log n).
_MAX_VECTORIZED_LENGTH = 1024


class MergeRules:
    """BPE merge rules for adjacent symbols, given as (left, right, merged, rank) tuples."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, merged, ranks = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = HashIndex(left << 32 | right)
        self._merged = merged.astype(np.int32)
        # A failed lookup returns -1, which indexes the sentinel appended here.
        self._priorities = np.append(ranks, _NO_RULE) << 32

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of a ragged array until no rule applies, lowest rank first and leftmost on ties."""
        result = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        is_short = (lengths > 1) & (lengths <= _MAX_VECTORIZED_LENGTH)
        self._merge_in_step(
            result, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for row in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            self._merge_by_heap(result[offsets[row] : offsets[row + 1]])
        keep_mask = result != _TOMBSTONE
        return result[keep_mask], lengths_to_offsets(
            row_sums(keep_mask, offsets, np.int64)
        )

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.find(left.astype(np.int64) << 32 | right)

    def _merge_in_step(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each unfinished sequence's lowest-rank pair per iteration. `active` holds their symbol indices."""
        rule_ids = self._rules_for(symbols[active], symbols[np.roll(active, -1)])
        rule_ids[np.cumsum(lengths) - 1] = -1
        positions = np.arange(len(active))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                self._priorities[rule_ids] | positions[: len(active)], offsets[:-1]
            )
            can_merge = best >> 32 != _NO_RULE
            merge_pos = best[can_merge] & 0xFFFFFFFF
            symbols[active[merge_pos]], symbols[active[merge_pos + 1]] = (
                self._merged[rule_ids[merge_pos]],
                _TOMBSTONE,
            )
            rule_ids[merge_pos] = -1
            interior = merge_pos[merge_pos > offsets[:-1][can_merge]]
            rule_ids[interior - 1] = self._rules_for(
                symbols[active[interior - 1]], symbols[active[interior]]
            )
            interior = merge_pos[merge_pos + 2 < offsets[1:][can_merge]]
            rule_ids[interior] = self._rules_for(
                symbols[active[interior]], symbols[active[interior + 2]]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_pos + 1] = False
            active = active[keep_mask]
            rule_ids = rule_ids[keep_mask]
            lengths = lengths[can_merge] - 1

    def _merge_by_heap(self, sequence: np.ndarray) -> None:
        rules = dict(
            zip(
                self._pairs.keys.tolist(),
                zip(self._priorities.tolist(), self._merged.tolist()),
            )
        )
        symbols, end = sequence.tolist(), len(sequence)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < end
                and (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in rules
            ):
                heapq.heappush(heap, (rules[pair][0], pos, pair))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if (
                next_pos[pos] < end
                and pair == symbols[pos] << 32 | symbols[next_pos[pos]]
            ):
                symbols[pos], symbols[next_pos[pos]] = rules[pair][1], _TOMBSTONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        sequence[:] = symbols
