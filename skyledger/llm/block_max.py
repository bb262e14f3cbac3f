"""Exact nearest-neighbour search over sparse non-negative vectors, using a block-max inverted index."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from skyledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_ids,
    run_offsets,
)

BLOCK_SIZE = 64
NO_NEIGHBOUR = -1
# Each query term can match every vector in a block, so queries run in batches of about this many terms.
_TERMS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored as ragged arrays of term ids and weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_ids: np.ndarray) -> "SparseVectors":
        """Select vectors by row index."""
        lengths = np.diff(self.offsets)[row_ids]
        indices = concat_ranges(self.offsets[row_ids], lengths)
        return SparseVectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive vectors, with each term's maximum weight per block.

    The maxima give an upper bound on a query's dot product with any vector in a block. A search scans blocks in
    descending order of bound and stops once the next block cannot improve the top k. Similar vectors should be
    adjacent. Only (block, term) pairs that occur are stored, so the index size scales with the number of postings.
    """

    def __init__(self, vectors: SparseVectors, n_terms: int):
        self._n_terms = n_terms
        self._n_blocks = -(-len(vectors) // BLOCK_SIZE)
        blocks, positions = np.divmod(offsets_to_row_ids(vectors.offsets), BLOCK_SIZE)
        posting_keys = blocks * n_terms + vectors.terms
        order = np.argsort(posting_keys, kind="stable")
        self._places = positions[order].astype(np.uint8)
        self._weights = vectors.weights[order]
        self._starts = run_offsets(posting_keys[order])
        self._lists = posting_keys[order[self._starts[:-1]]]
        self._maxima = np.maximum.reduceat(self._weights, self._starts[:-1])
        self._block_starts = np.searchsorted(
            self._lists, n_terms * np.arange(self._n_blocks + 1)
        )

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` neighbours by positive dot product and their scores, highest first.

        Ties go to the lower vector index. Missing neighbours are padded with `NO_NEIGHBOUR` and a score of 0.
        """
        neighbours = np.full((len(queries), k), NO_NEIGHBOUR)
        scores = np.zeros((len(queries), k))
        for start, end in pairwise(run_offsets(queries.offsets[:-1] // _TERMS_AT_ONCE)):
            neighbours[start:end], scores[start:end] = self._search_group(
                queries.take(np.arange(start, end)), k
            )
        return neighbours, scores

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Compute an upper bound on the dot product for each (query, block) pair."""
        query_ids = offsets_to_row_ids(queries.offsets)
        bounds = np.zeros((len(queries), self._n_blocks))
        maxima = np.zeros(self._n_terms)
        for block, (start, end) in enumerate(pairwise(self._block_starts)):
            terms = self._lists[start:end] - block * self._n_terms
            maxima[terms] = self._maxima[start:end]
            # Bounds and scores are summed in the same order, so rounding cannot push a score above its bound.
            bounds[:, block] = np.bincount(
                query_ids, queries.weights * maxima[queries.terms], len(queries)
            )
            maxima[terms] = 0
        return bounds

    def _search_group(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._bounds(queries)
        neighbours = np.full((len(queries), k), NO_NEIGHBOUR)
        top_scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[active, blocks[active]]
            threshold = top_scores[active, -1]
            wins_ties = blocks[active] * BLOCK_SIZE < neighbours[active, -1]
            active = active[(bound > threshold) | ((bound == threshold) & wins_ties)]
            if not len(active):
                break
            candidates = np.hstack(
                [
                    neighbours[active],
                    blocks[active, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE),
                ]
            )
            scores = np.hstack(
                [
                    top_scores[active],
                    self._score_blocks(queries.take(active), blocks[active]),
                ]
            )
            top_k = np.lexsort((candidates, -scores))[:, :k]
            neighbours[active], top_scores[active] = np.take_along_axis(
                candidates, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
        return neighbours, top_scores

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with the vectors in its corresponding block."""
        query_ids = offsets_to_row_ids(queries.offsets)
        lookup_keys = blocks[query_ids] * self._n_terms + queries.terms
        list_ids = np.minimum(
            np.searchsorted(self._lists, lookup_keys), len(self._lists) - 1
        )
        lengths = np.where(
            self._lists[list_ids] == lookup_keys,
            self._starts[list_ids + 1] - self._starts[list_ids],
            0,
        )
        postings = concat_ranges(self._starts[list_ids], lengths)
        score_indices = (
            np.repeat(query_ids * BLOCK_SIZE, lengths) + self._places[postings]
        )
        term_scores = np.repeat(queries.weights, lengths) * self._weights[postings]
        return np.bincount(
            score_indices, term_scores, len(queries) * BLOCK_SIZE
        ).reshape(-1, BLOCK_SIZE)
