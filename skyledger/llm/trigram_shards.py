"""Sharded trigram model: assigning trigrams to shards, and building and querying each shard's trie.

Each n-gram order is smoothed with the next lower order as a Dirichlet prior, down to add-one unigrams:

    P(w | h) = (c(h w) + m(h) P(w | shorter h)) / (c(h) + m(h))

The prior mass m(h) scales with the expected number of distinct words following h (Heaps' law), using the context
frequency predicted from its unigram counts. P(w | u v) is therefore the product of three factors that a shard can
compute locally: the bigram probability P(w | v), the lift 1 + c(u v w) / (m(u v) P(w | v)), and the back-off weight
m(u v) / (c(u v) + m(u v)), which is applied one token early. Each trigram is thus counted and looked up in a single
shard, keyed by its last two words, under the trie path w, v, u. A text's score is the sum over all shards.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.arrays import (
    HashIndex,
    hash_combine,
    lengths_to_offsets,
    row_sums,
    run_offsets,
)
from skyledger.llm.elias_fano import (
    MISSING,
    Level,
    encode_level,
    serialize_levels,
    deserialize_levels,
)
from skyledger.llm.vocabulary import UNKNOWN_ID, Unigrams
from skyledger.sources.file_tasks import create_file_atomically, open_filesystem

PRIOR_SCALE, PRIOR_EXPONENT = 4.0, 0.75
# The trie stores the absolute log10 of each factor, quantised to one byte in steps of 1/16.
CODES_PER_LOG10 = 16
# Scores are fixed-point integers at this scale, so totals do not depend on summation order.
UNITS_PER_LOG10 = 1 << 20
_PROBABILITY, _BACKOFF = 0, 1


@dataclass(frozen=True)
class Trigrams:
    """Trigrams as columns of word ids. In text order, each trigram is (`before`, `previous`, `word`)."""

    word: np.ndarray
    previous: np.ndarray
    before: np.ndarray

    @classmethod
    def of_texts(cls, ids: np.ndarray, lengths: np.ndarray) -> "Trigrams":
        """Build one trigram per token. Texts must end with the end token, which is also a first word's only context."""
        before = np.roll(ids, 2)
        before[lengths_to_offsets(lengths)[:-1]] = UNKNOWN_ID
        return cls(ids, np.roll(ids, 1), before)

    def columns(self, rows: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """Return the three columns, optionally restricted to `rows`."""
        return [self.word[rows], self.previous[rows], self.before[rows]]

    @cached_property
    def pairs(self) -> np.ndarray:
        """The hash of each trigram's last two words."""
        return hash_combine(self.word, self.previous)


@dataclass(frozen=True)
class TrigramShards:
    """Model metadata shared by all tasks. `hot_pairs` has rows of (word, previous word, training count).

    To avoid skew, the trigrams of a hot bigram are spread across all shards, each of which gets its total count.
    """

    folder: str
    n_shards: int
    unigrams: Unigrams
    hot_pairs: np.ndarray

    def shard_of(self, trigrams: Trigrams) -> np.ndarray:
        """Return the shard id of each trigram."""
        keys = trigrams.pairs.copy()
        hot_rows = np.flatnonzero(self._hot_index.find(keys) >= 0)
        keys[hot_rows] = hash_combine(keys[hot_rows], trigrams.before[hot_rows])
        return keys % self.n_shards

    def build(
        self, shard: int, count_batches: Iterable[list[np.ndarray]]
    ) -> tuple[int, int]:
        """Write a shard's trie from (word, previous, before, count) batches; return its n-gram count and byte size."""
        zeros = np.zeros(len(self.hot_pairs), np.int64)
        aggregated = [
            self.hot_pairs[:, 0],
            self.hot_pairs[:, 1],
            zeros + UNKNOWN_ID,
            zeros,
        ]
        for batch in count_batches:
            aggregated = self._summed(*map(np.concatenate, zip(aggregated, batch)))
        word, previous, before, counts = aggregated

        bigram_offsets = np.union1d(run_offsets(word), run_offsets(previous))
        bigram_word = word[bigram_offsets[:-1]]
        bigram_previous = previous[bigram_offsets[:-1]]
        bigram_counts = row_sums(counts, bigram_offsets)
        hot_indices = self._hot_index.find(hash_combine(bigram_word, bigram_previous))
        bigram_counts[hot_indices >= 0] = self.hot_pairs[
            hot_indices[hot_indices >= 0], 2
        ]
        context_counts = self.unigrams.count(bigram_previous)
        mass = _prior_mass(context_counts)
        probabilities = (
            bigram_counts + mass * self.unigrams.probability(bigram_word)
        ) / (context_counts + mass)
        mass = self._mass_after(context_counts, bigram_word)
        bigram_codes = np.column_stack(
            [_quantise(probabilities), _quantise(mass / (bigram_counts + mass))]
        )

        is_trigram = before != UNKNOWN_ID
        bigram_nodes = np.repeat(np.arange(len(bigram_word)), np.diff(bigram_offsets))[
            is_trigram
        ]
        lifts = 1 + counts[is_trigram] / (
            self._mass_after(context_counts[bigram_nodes], before[is_trigram])
            * probabilities[bigram_nodes]
        )
        words, word_nodes = np.unique(bigram_word, return_inverse=True)
        levels = [
            encode_level(1, np.zeros_like(words), words, zeros[:0]),
            encode_level(len(words), word_nodes, bigram_previous, bigram_codes),
            encode_level(
                len(bigram_word), bigram_nodes, before[is_trigram], _quantise(lifts)
            ),
        ]
        content = serialize_levels(levels)
        create_file_atomically(self._path(shard), [content])
        return len(bigram_word) + len(bigram_nodes), len(content)

    def open(self, shard: int) -> list[Level]:
        """Load a shard's trie: memory-mapped on a mounted file system, otherwise read into memory."""
        filesystem, path = open_filesystem(self._path(shard))
        with filesystem.open_input_file(path) as file:
            return deserialize_levels(np.frombuffer(file.read_buffer(), np.uint8))

    def log_probabilities(self, trie: list[Level], trigrams: Trigrams) -> np.ndarray:
        """Return each token's contribution to its text's log10 probability, scaled by `UNITS_PER_LOG10`."""
        scores = np.zeros(len(trigrams.word), np.int64)
        rows = np.arange(len(scores))
        nodes = np.zeros(len(scores), np.int64)
        level_matches = []
        for level, word_ids in zip(trie, trigrams.columns()):
            nodes = level.children(nodes, word_ids[rows])
            rows = rows[nodes != MISSING]
            nodes = nodes[nodes != MISSING]
            level_matches.append(
                (
                    rows,
                    level.codes[nodes].astype(np.int64)
                    * (UNITS_PER_LOG10 // CODES_PER_LOG10),
                )
            )
        _, (bigram_rows, bigram_codes), (trigram_rows, lifts) = level_matches
        if len(bigram_rows):
            has_next_token = trigrams.word[bigram_rows] != self.unigrams.end_id
            scores[bigram_rows] = (
                -bigram_codes[:, _PROBABILITY]
                - has_next_token * bigram_codes[:, _BACKOFF]
            )
        scores[trigram_rows] += lifts.ravel()

        unseen_rows = np.delete(np.arange(len(scores)), bigram_rows)
        context_counts = self.unigrams.count(trigrams.previous[unseen_rows])
        mass = _prior_mass(context_counts)
        backoff_probabilities = (
            mass
            / (context_counts + mass)
            * self.unigrams.probability(trigrams.word[unseen_rows])
        )
        scores[unseen_rows] = np.rint(np.log10(backoff_probabilities) * UNITS_PER_LOG10)
        return scores

    @cached_property
    def _hot_index(self) -> HashIndex:
        return HashIndex(hash_combine(self.hot_pairs[:, 0], self.hot_pairs[:, 1]))

    def _mass_after(self, counts: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        """Return the prior mass of a two-word context, given the count of one word and the id of the other."""
        return _prior_mass(
            counts / max(self.unigrams.n_tokens, 1) * self.unigrams.count(other_ids)
        )

    def _summed(
        self,
        word: np.ndarray,
        previous: np.ndarray,
        before: np.ndarray,
        counts: np.ndarray,
    ) -> list:
        """Sum counts per distinct trigram, in trie order. Prefixes are replaced by ranks so keys fit in 64 bits."""
        keys = word
        for column in (previous, before):
            keys = (
                np.unique(keys, return_inverse=True)[1] * self.unigrams.n_ids + column
            )
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        first_rows = order[offsets[:-1]]
        return [
            word[first_rows],
            previous[first_rows],
            before[first_rows],
            row_sums(counts[order], offsets),
        ]

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard}.trie"


def _prior_mass(expected_counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * (1 + expected_counts) ** PRIOR_EXPONENT


def _quantise(factors: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(np.abs(np.log10(factors)) * CODES_PER_LOG10), 255).astype(
        np.uint8
    )
