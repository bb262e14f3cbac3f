"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs of candidate edges.

1. Hash each shingle once into one of 256 bins and keep the minimum per bin. Each empty bin copies the first
   non-empty bin in its own random probe order (optimal densification, Shrivastava 2017).
2. Deduplicate documents with identical shingle sets, then assign the rest to LSH buckets by signature band.
3. For a bucket of m documents, emit m - 1 candidate edges to its minimum id (the hub) and verify them on full sets.
4. A star misses edges between members that are dissimilar to its hub. In buckets that still span several
   components, each member outside the largest one therefore acts as a hub in turn. These stars are verified in
   bounded-size cells, which emit only edges that merge components. No similar pair within a bucket is missed.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    row_sums,
    run_offsets,
)
from skyledger.llm.components import connected_components
from skyledger.llm.tables import (
    ScratchSpace,
    broadcast_if_small,
    repartition_if_small,
    select_texts,
)
from skyledger.llm.tasks import Columns, map_groups, map_slices
from skyledger.llm.words import WHITESPACE_TRANSLATION, Words, to_binary_array

BIN_BITS = 8
NUM_BINS = 1 << BIN_BITS
# Use the longest band for which a pair exactly at the threshold shares no bucket with at most this probability.
MISS_PROBABILITY = 1e-4
# Approximate shingles per tile, with two tiles per cell. Each document adds a fixed overhead to its shingle count.
TILE_SHINGLES = 400_000
_DOCUMENT_OVERHEAD = 1000
# Row i holds the source bin that each bin probes on its i-th densification attempt.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_BINS * NUM_BINS + 1)).reshape(NUM_BINS, NUM_BINS), axis=0
)
_EDGES_SCHEMA = "node long, other long"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into connected components by Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds its distinct n-grams
    of `shingle_words` words, or a single shingle of all its words if it is shorter.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` (whether the row has that
    id) for every input row. Texts are never truncated. Null and blank texts match nothing. Rows with a null id
    also match nothing and are kept. Rows that share an id are treated as one document, which matches whatever any
    of its texts matches. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    matcher = JaccardMatcher(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    scratch = ScratchSpace(docs.sparkSession, "minhash")
    docs = select_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = scratch.write(
        map_slices(repartition_if_small(docs), matcher.sketch, schema)
    )

    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    duplicates = scratch.write(
        _with_hubs(valid_sketches.select("doc_id", "digest"), "digest", scratch).filter(
            "doc_id != hub"
        )
    )
    deduplicated = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
    )
    bucket_entries = deduplicated.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = scratch.write(_with_hubs(bucket_entries, "bucket", scratch))
    candidate_ids = scratch.write(members.select("doc_id").distinct())
    texts = scratch.write(
        docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi").distinct()
    )

    star_components = connected_components(
        map_slices(_star_edges(members, texts), matcher.confirm_pairs, _EDGES_SCHEMA)
    )
    cells = _assign_split_bucket_cells(members, star_components, tile_shingles).join(
        texts, "doc_id"
    )
    cell_edges = map_groups(
        cells.withColumn("cell", explode("cells")).drop("cells"),
        "cell",
        matcher.link_cell,
        _EDGES_SCHEMA,
    )
    edges = cell_edges.union(star_components).union(duplicates.select("doc_id", "hub"))
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    scratch.drop(duplicates, members, candidate_ids, texts)

    return sketches.join(broadcast_if_small(components), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the densified MinHash signature of each sorted hash set. Empty sets get all zeros."""
    bins = offsets_to_row_ids(offsets) * NUM_BINS + (hashes >> 64 - BIN_BITS).astype(
        np.int64
    )
    min_indices = run_offsets(bins)[:-1]
    signatures = np.zeros((len(offsets) - 1) * NUM_BINS, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[bins[min_indices]], is_filled[bins[min_indices]] = (
        hashes[min_indices],
        True,
    )
    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, NUM_BINS))
    for probe_bins in _DENSIFICATION_ORDER:
        if not len(empty_bins):
            break
        source_bins = empty_bins & -NUM_BINS | probe_bins[empty_bins & NUM_BINS - 1]
        can_fill = is_filled[source_bins]
        signatures[empty_bins[can_fill]] = signatures[source_bins[can_fill]]
        empty_bins = empty_bins[~can_fill]
    return signatures.reshape(-1, NUM_BINS)


@dataclass(frozen=True)
class JaccardMatcher:
    """Near-duplicate matching criteria and the batch operations that run on executors."""

    threshold: Fraction
    shingle_words: int

    @property
    def band_length(self) -> int:
        """Number of signature bins per LSH band."""
        miss_probs = {
            length: (1 - float(self.threshold) ** length) ** (NUM_BINS // length)
            for length in range(1, NUM_BINS + 1)
        }
        return max(
            (length for length in miss_probs if miss_probs[length] <= MISS_PROBABILITY),
            default=1,
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as a ragged array of sorted 64-bit hashes."""
        hashes, offsets = Words.of(texts, WHITESPACE_TRANSLATION).shingles(
            self.shingle_words
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.zeros(len(hashes) + 1, bool)
        is_first[run_offsets(hashes)] = is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(
            row_sums(is_first[:-1], offsets, np.int64)
        )

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Compute each document's distinct shingle count, 128-bit shingle set digest and LSH buckets."""
        hashes, offsets = self.sets(docs["text"])
        digests = np.column_stack(
            [row_sums(hashes, offsets), row_sums(mix64(hashes), offsets)]
        )
        band_length = self.band_length
        n_bands = NUM_BINS // band_length
        salted = mix64(
            compute_signatures(hashes, offsets) + np.arange(NUM_BINS, dtype=np.uint64)
        )
        buckets = (
            salted[:, : n_bands * band_length]
            .reshape(-1, band_length)
            .sum(axis=1)
            .view(np.int64)
        )
        rows = np.arange(docs.num_rows + 1)
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": to_binary_array(digests, 16 * rows),
            "buckets": to_list_array(buckets, n_bands * rows),
        }

    def confirm_pairs(self, pairs: pa.RecordBatch) -> Columns:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        (left, left_offsets), (right, right_offsets) = self.sets(
            pairs["text"]
        ), self.sets(pairs["hub_text"])
        set_pairs = zip(
            np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
        )
        n_shared = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
        )
        is_similar = self._similar(
            n_shared, np.diff(left_offsets) + np.diff(right_offsets)
        )
        return {
            "node": pairs["doc_id"].filter(is_similar),
            "other": pairs["hub"].filter(is_similar),
        }

    def link_cell(self, cell: pa.RecordBatch) -> Columns:
        """Compare each `outsider` row with the rest of the cell and return the edges that merge components."""
        hashes, offsets = self.sets(cell["text"])
        sizes = np.diff(offsets)
        component_ids = cell["group"].to_numpy().copy()
        rows, diffs = _differences_from_majority(hashes, offsets)
        n_diffs = np.bincount(rows, minlength=len(sizes))
        is_hub_diff = np.zeros(len(hashes), bool)
        edges = {"node": [], "other": []}
        for hub in np.flatnonzero(cell["outsider"].to_numpy(zero_copy_only=False)):
            disconnected = component_ids != component_ids[hub]
            if not disconnected.any():
                break
            hub_diffs = diffs[rows == hub]
            is_hub_diff[hub_diffs] = True
            sym_diff_sizes = (
                n_diffs
                + len(hub_diffs)
                - 2 * np.bincount(rows[is_hub_diff[diffs]], minlength=len(sizes))
            )
            is_hub_diff[hub_diffs] = False
            size_sums = sizes + sizes[hub]
            merged_ids = np.unique(
                component_ids[
                    disconnected
                    & self._similar((size_sums - sym_diff_sizes) // 2, size_sums)
                ]
            )
            edges["node"] += merged_ids.tolist()
            edges["other"] += [int(component_ids[hub])] * len(merged_ids)
            component_ids[np.isin(component_ids, merged_ids)] = component_ids[hub]
        return edges

    def _similar(self, n_shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (n_shared > 0) & (
            n_shared * self.threshold.denominator
            >= (size_sums - n_shared) * self.threshold.numerator
        )


def _differences_from_majority(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, shingle ids) for each set's symmetric difference from the shingles found in most sets.

    Comparing these diffs gives the same symmetric difference as the full sets, and they are small for near-duplicates.
    """
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    rows = offsets_to_row_ids(offsets)
    majority_mask = 2 * np.bincount(shingle_ids) > len(offsets) - 1
    is_majority = majority_mask[shingle_ids]
    is_missing = np.ones((len(offsets) - 1, majority_mask.sum()), bool)
    is_missing[
        rows[is_majority], (np.cumsum(majority_mask) - 1)[shingle_ids[is_majority]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(rows[~is_majority], missing_rows), np.append(
        shingle_ids[~is_majority], np.flatnonzero(majority_mask)[missing_cols]
    )


def _with_hubs(df: DataFrame, key: str, scratch: ScratchSpace) -> DataFrame:
    """Keep rows whose key is shared by multiple documents and add the minimum id per key as `hub`."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    return df.join(
        broadcast_if_small(scratch.write(id_ranges.filter("hub < last").drop("last"))),
        key,
    )


def _star_edges(members: DataFrame, texts: DataFrame) -> DataFrame:
    edges = members.filter("doc_id != hub").select("doc_id", "hub").distinct()
    return edges.join(texts, "doc_id").join(texts.toDF("hub", "hub_text"), "hub")


def _assign_split_bucket_cells(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign comparison `cells` to the members of buckets that span multiple components.

    Members outside a bucket's largest component (`outsider`) hash to its first tiles, and that component to the rest.
    A cell pairs an `outsider` tile with any tile, so cost is linear for a huge component with a few outliers.
    """
    members = members.join(
        broadcast_if_small(components).withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    )
    members = members.select(
        "bucket", "doc_id", "n_shingles", coalesce("component", "doc_id").alias("group")
    )
    component_stats = members.groupBy("bucket", "group").agg(
        F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD).alias("load"),
        bit_xor(xxhash64("doc_id")).alias("roll"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("load", "group"))["group"].alias("largest"),
        ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("outer"),
        ceil(F.max("load") / tile_shingles).alias("inner"),
        bit_xor(xxhash64("group", "load", "roll")).alias("roll"),
    )
    # Many bands produce buckets with identical members, so deduplicate them.
    bucket_stats = (
        bucket_stats.filter("outer > 0")
        .groupBy("roll", "largest", "outer", "inner")
        .agg(F.min("bucket").alias("bucket"))
    )
    is_outsider = col("group") != col("largest")
    doc_hash = xxhash64("doc_id")
    n_outer_tiles = col("outer")
    tile = when(is_outsider, pmod(doc_hash, n_outer_tiles)).otherwise(
        n_outer_tiles + pmod(doc_hash, "inner")
    )
    paired_tiles = sequence(
        lit(0),
        when(is_outsider, n_outer_tiles + col("inner")).otherwise(n_outer_tiles) - 1,
    )
    cells = transform(
        paired_tiles,
        lambda other: xxhash64("bucket", least(tile, other), greatest(tile, other)),
    )
    return members.join(bucket_stats, "bucket").select(
        "doc_id", "group", is_outsider.alias("outsider"), cells.alias("cells")
    )
