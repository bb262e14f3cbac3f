"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled examples.

Texts are TF-IDF vectors over the words and stems associated with the toxic label; with the full vocabulary, neighbours
would match on topic rather than tone. An extra catch-all term counts every word, so an indicative word has less weight
in a long text. Exact cosine neighbours are retrieved from a block-max index of the examples. The index grows
only with the sampled examples and is broadcast, so scoring is a single narrow transformation over full texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    greatest,
    lit,
    log,
    size,
    struct,
)

from skyledger.llm.arrays import (
    HashIndex,
    hash_combine,
    to_list_array,
    lengths_to_offsets,
    to_ragged,
    offsets_to_row_ids,
    row_sums,
)
from skyledger.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from skyledger.llm.calibration import Sigmoid
from skyledger.llm.tables import (
    ScratchSpace,
    broadcast_if_small,
    repartition_if_small,
    sample_per_label,
    select_texts,
)
from skyledger.llm.tasks import Columns, map_slices
from skyledger.llm.words import PUNCTUATION_TRANSLATION, Words, hash_spans

STEM_BYTES = (5, 7)
# During term selection, a stem is counted once per distinct word that has it, up to this many times per text.
WORDS_PER_STEM = 3
# A term is selected if it is at least MIN_LIFT times as common in toxic texts and its G-test gives p < 0.0001.
MIN_LIFT, MIN_G = 12, 15.1
# A neighbour's vote is weighted by cosine similarity squared / (cosine distance + DISTANCE_FLOOR).
DISTANCE_FLOOR = 0.1
_BATCH_BYTES = 1 << 20
_EXAMPLE_FILES = 16
_EVIDENCE_TYPE = "array<struct<doc_id long, cosine double, toxic boolean>>"


@dataclass(frozen=True)
class TermSpace:
    """The selected terms and their inverse document frequencies. The last `idf` entry is for the catch-all term."""

    terms: HashIndex
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> SparseVectors:
        """Return each text's term frequencies. A text with no selected term gets an empty vector."""
        words = _tokenize(texts)
        word_rows, (word_indices, hashes) = offsets_to_row_ids(
            words.offsets
        ), _extract_terms(words, np.arange(len(words.hashes)))
        term_ids = self.terms.find(hashes)
        matched_rows = word_rows[word_indices[term_ids >= 0]]
        catch_all_keys = word_rows[np.isin(word_rows, matched_rows)] << 32 | len(
            self.terms
        )
        keys, counts = np.unique(
            np.append(matched_rows << 32 | term_ids[term_ids >= 0], catch_all_keys),
            return_counts=True,
        )
        return SparseVectors(
            keys & 0xFFFFFFFF,
            counts,
            lengths_to_offsets(np.bincount(keys >> 32, minlength=len(texts))),
        )

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalised TF-IDF vectors with log-scaled term frequencies."""
        counts = self.counts(texts)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        norms = np.sqrt(row_sums(weights**2, counts.offsets))
        return replace(
            counts, weights=weights / np.repeat(norms, np.diff(counts.offsets))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model over indexed examples. `shares` holds sample weights, proportional to the inverse sampling rate."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    shares: np.ndarray
    neighbours: int
    calibration: Sigmoid = Sigmoid(0.0, -np.inf)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_label: int = 20_000,
        n_neighbours: int = 15,
    ) -> "ToxicityModel":
        """Fit on a random sample of at most `examples_per_label` documents for each value of `toxic` in `labels`.

        Every term associated with toxicity in the sample is indexed, with document frequencies computed over
        all of `docs`. Null labels and labels with no matching document are ignored. Examples are deduplicated by
        text and are toxic if any duplicate is labelled toxic. If there are no toxic examples, every score is 0.
        """
        scratch = ScratchSpace(docs.sparkSession, "toxicity")
        docs = select_texts(docs)
        examples = _sample_examples(docs, labels, examples_per_label, scratch)
        label_counts = (
            examples.groupBy("toxic").agg(F.count("*"), F.max("population")).collect()
        )
        space = _build_term_space(
            docs,
            _choose_terms(
                examples, {toxic: n_sampled for toxic, n_sampled, _ in label_counts}
            ),
        )
        vectors, doc_ids, toxic = _example_vectors(examples, space)
        class_weights = np.ones(2)
        for label, n_sampled, population in label_counts:
            class_weights[int(label)] = population / n_sampled
        class_weights /= class_weights.min()
        index = BlockMaxIndex(vectors, len(space.idf))
        model = cls(
            space, index, doc_ids, toxic, class_weights[toxic.astype(int)], n_neighbours
        )
        if any(label for label, _, _ in label_counts):
            votes, true_labels = model._votes_of_others(examples)
            model = replace(
                model,
                calibration=Sigmoid.fit(
                    votes, true_labels, class_weights[true_labels.astype(int)]
                ),
            )
        scratch.drop(examples)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (toxicity probability) and `evidence` (nearest neighbours) for every row.

        Scores depend only on `text`, which is never truncated. Duplicate rows and null ids are preserved. A text
        with no selected term, including null or empty text, has no neighbours and gets the calibrated score for zero
        votes. Ties between neighbours are broken deterministically. Empty input produces an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            neighbours, cosines = model._nearest(batch["text"])
            is_valid = neighbours != NO_NEIGHBOUR
            evidence = pa.StructArray.from_arrays(
                [
                    model.doc_ids[neighbours[is_valid]],
                    cosines[is_valid],
                    model.toxic[neighbours[is_valid]],
                ],
                ["doc_id", "cosine", "toxic"],
            )
            return {
                "doc_id": batch["doc_id"],
                "score": model.calibration(model._vote(neighbours, cosines)),
                "evidence": to_list_array(
                    evidence, lengths_to_offsets(is_valid.sum(axis=1))
                ),
            }

        schema = f"doc_id long, score double, evidence {_EVIDENCE_TYPE}"
        return map_slices(
            repartition_if_small(select_texts(docs)), score_batch, schema, _BATCH_BYTES
        )

    def keep_below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter `docs` to rows scoring below `threshold`, preserving all columns. The filter needs no shuffle."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def filter_batch(batch: pa.RecordBatch) -> Columns:
            scores = broadcast_model.value.calibration(
                broadcast_model.value._vote(
                    *broadcast_model.value._nearest(batch["text"])
                )
            )
            return dict(
                zip(batch.column_names, batch.filter(scores < threshold).columns)
            )

        return map_slices(
            repartition_if_small(docs), filter_batch, docs.schema.toDDL(), _BATCH_BYTES
        )

    def _nearest(self, texts: pa.Array, more: int = 0) -> tuple[np.ndarray, np.ndarray]:
        return self.index.search(self.space.vectors(texts), self.neighbours + more)

    def _vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the toxic fraction of the votes. A prior of one non-toxic vote dominates if all neighbours are far."""
        if not len(self.toxic):
            return np.zeros(len(neighbours))
        votes = self.shares[neighbours] * cosines**2 / (1 - cosines + DISTANCE_FLOOR)
        return (votes * self.toxic[neighbours]).sum(axis=1) / (votes.sum(axis=1) + 1)

    def _votes_of_others(self, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the leave-one-out vote and the label of each example."""
        broadcast_model = examples.sparkSession.sparkContext.broadcast(self)

        def vote_leave_one_out(batch: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            neighbours, cosines = model._nearest(batch["text"], more=1)
            is_excluded = (cosines > 0) & (
                np.append(model.doc_ids, 0)[neighbours]
                == batch["doc_id"].to_numpy()[:, None]
            )
            is_excluded[:, -1] |= ~is_excluded.any(axis=1)
            return {
                "vote": model._vote(neighbours, cosines * ~is_excluded),
                "toxic": batch["toxic"],
            }

        votes = map_slices(
            examples, vote_leave_one_out, "vote double, toxic boolean", _BATCH_BYTES
        ).toArrow()
        votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
        return votes["vote"].to_numpy(), votes["toxic"].to_numpy()


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts.cast(pa.string())), PUNCTUATION_TRANSLATION)


def _extract_terms(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return source word indices and term hashes for the given words and their fixed-length prefix stems."""
    source_indices = [word_indices]
    hashes = [words.hashes[word_indices]]
    for stem_length in STEM_BYTES:
        source_indices.append(
            eligible := word_indices[
                words.ends[word_indices] - words.starts[word_indices] >= stem_length
            ]
        )
        hashes.append(
            ~hash_spans(
                words.data, words.starts[eligible], np.full(len(eligible), stem_length)
            )
        )
    return np.concatenate(source_indices), np.concatenate(hashes)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample labelled examples by id before reading any text, so only the sampled texts are shuffled."""
    labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    labelled = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = sample_per_label(labelled.toDF("key", "label"), max_per_label).select(
        "key", "label", "population"
    )
    sampled = scratch.write(sampled.toDF("doc_id", "toxic", "population"))
    by_text = docs.join(broadcast_if_small(sampled), "doc_id").groupBy("text")
    examples = by_text.agg(
        F.min("doc_id").alias("doc_id"),
        F.max(struct("toxic", "population")).alias("label"),
    )
    examples = scratch.write(
        examples.select("doc_id", "text", "label.*").repartition(
            _EXAMPLE_FILES, "doc_id"
        )
    )
    scratch.drop(sampled)
    return examples


def _choose_terms(examples: DataFrame, label_counts: dict[bool, int]) -> np.ndarray:
    def count_terms_by_label(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        word_rows = offsets_to_row_ids(words.offsets)
        word_indices, hashes = _extract_terms(
            words,
            np.unique(hash_combine(word_rows, words.hashes), return_index=True)[1],
        )
        terms = pa.array(hashes.view(np.int64)).dictionary_encode()
        keys, occurrences = np.unique(
            word_rows[word_indices] << 32 | terms.indices.to_numpy(), return_counts=True
        )
        term_label_bins = (
            2 * (keys & 0xFFFFFFFF)
            + batch["toxic"].to_numpy(zero_copy_only=False)[keys >> 32]
        )
        counts = np.bincount(
            term_label_bins,
            np.minimum(occurrences, WORDS_PER_STEM),
            2 * len(terms.dictionary),
        ).astype(np.int64)
        return {"term": terms.dictionary, "clean": counts[0::2], "toxic": counts[1::2]}

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(lit(count) * log(greatest(lit(count), lit(1))) for count in counts)

    counts = map_slices(
        examples,
        count_terms_by_label,
        "term long, clean long, toxic long",
        _BATCH_BYTES,
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    n_toxic, n_clean = (
        WORDS_PER_STEM * label_counts.get(label, 0) for label in (True, False)
    )
    cell_xlogx = sum_xlogx(
        toxic, clean, n_toxic - toxic, n_clean - clean, n_toxic + n_clean
    )
    marginal_xlogx = sum_xlogx(
        toxic + clean, n_toxic + n_clean - toxic - clean, n_toxic, n_clean
    )
    meets_min_lift = toxic * n_clean >= MIN_LIFT * clean * n_toxic
    term_stats = counts.groupBy("term").agg(
        (2 * (cell_xlogx - marginal_xlogx)).alias("g"), meets_min_lift.alias("lifted")
    )
    selected = term_stats.filter(col("lifted") & (col("g") >= MIN_G)).toArrow()
    return selected.sort_by([("g", "descending"), ("term", "ascending")])[
        "term"
    ].to_numpy()


def _build_term_space(docs: DataFrame, terms: np.ndarray) -> TermSpace:
    unweighted = TermSpace(HashIndex(terms), np.ones(len(terms) + 1))

    def count_docs_per_term(batch: pa.RecordBatch) -> Columns:
        term_ids, counts = np.unique(
            unweighted.counts(batch["text"]).terms, return_counts=True
        )
        return {"term": term_ids, "texts": counts}

    doc_counts = (
        map_slices(
            repartition_if_small(docs), count_docs_per_term, "term int, texts long"
        )
        .groupBy("term")
        .sum("texts")
    )
    doc_frequencies = np.full(len(terms) + 1, n_docs := docs.count())
    for term_id, doc_count in doc_counts.filter(col("term") < len(terms)).collect():
        doc_frequencies[term_id] = doc_count
    return replace(unweighted, idf=1 + np.log((1 + n_docs) / (1 + doc_frequencies)))


def _example_vectors(
    examples: DataFrame, space: TermSpace
) -> tuple[SparseVectors, np.ndarray, np.ndarray]:
    """Return the non-empty example vectors with their ids and labels, sorted so similar ones share an index block."""

    def vectorise(batch: pa.RecordBatch) -> Columns:
        vectors = space.vectors(batch["text"])
        terms = to_list_array(vectors.terms, vectors.offsets)
        weights = to_list_array(vectors.weights, vectors.offsets)
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "terms": terms,
            "weights": weights,
        }

    vectorised = map_slices(
        examples,
        vectorise,
        "doc_id long, toxic boolean, terms array<long>, weights array<double>",
    )
    top_term = array_max(arrays_zip("weights", "terms"))
    table = vectorised.filter(size("terms") > 0).withColumns(
        {"term": top_term["terms"], "weight": top_term["weights"]}
    )
    table = table.toArrow().sort_by(
        [(name, "ascending") for name in ("term", "weight", "doc_id")]
    )
    vectors = SparseVectors(to_ragged(table["terms"])[0], *to_ragged(table["weights"]))
    return vectors, table["doc_id"].to_numpy(), table["toxic"].to_numpy()
