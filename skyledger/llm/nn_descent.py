"""Near-duplicate embedding detection on a k-NN graph refined by NN-descent (Dong, Charikar and Li 2011).

1. Identical vectors are deduplicated into one node. Neighbour lists are initialized from the leaves of random
   hyperplane trees, using enough trees to reach the target recall. Oversized leaves are fully self-joined in tiles.
2. In each iteration a node sends its neighbour list to its pivot, the minimum id among itself and its linked nodes.
   Each pivot thus collects its two-hop neighbours, which are compared pairwise. Linked nodes share a pivot,
   which avoids joining a dense cluster once per member. Large joins are split into tiles.
3. A neighbour list filled with links is saturated and may be missing more, so it grows for the next iteration.
4. When an iteration finds no new link, recall is audited against an exact search for a sample of the nodes. If it
   is too low or cannot be measured, deeper trees add candidates and the descent continues. If it stays too low,
   the search falls back to comparing all pairs.

Neighbour lists would grow quadratically with the size of a near-duplicate group. However, all vectors within half
the threshold angle of the group's centroid are linked to each other. Such a *clique* is stored by id only, and its
internal links are counted without being materialized. Vectors further out still cost one row per link.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    inline,
    isnan,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    hash_combine,
    to_list_array,
    lengths_to_offsets,
    to_ragged,
)
from skyledger.llm.components import connected_components
from skyledger.llm.tables import KEY_ROW_BYTES, ScratchSpace, broadcast_if_small
from skyledger.llm.tasks import Columns, map_groups, map_slices

LOG = logging.getLogger(__name__)
_EDGES_SCHEMA = "node long, other long, cosine double"
# The recall audit only counts links, so each side of an audit cell can hold this many tiles.
_AUDIT_TILES = 8


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters of the NN-descent search.

    A neighbour list holds `neighbours` entries and grows by a factor of `growth` whenever it is saturated. A leaf
    has about `leaf_size` vectors and a tile about `tile_size`. Groups of at least `clique_size` near-duplicates
    become cliques. The recall audit runs an exact search for every vector whose id is divisible by `audit_every`,
    about one member per tile of each oversized leaf, and `audit_size` randomly sampled nodes. Unless the sample
    covers every node, at least `audit_linked` sampled nodes must have links for recall to count as measured;
    otherwise all `max_passes` sets of trees are used. If audited recall is then still below `recall`, the search
    falls back to comparing all pairs.
    """

    threshold: float = 0.9
    neighbours: int = 16
    growth: int = 16
    leaf_size: int = 256
    tile_size: int = 512
    clique_size: int = 128
    recall: float = 0.999
    audit_size: int = 1000
    max_passes: int = 3
    audit_every: int = 50
    audit_linked: int = 100

    @property
    def horizon(self) -> float:
        """The minimum cosine kept in neighbour lists. Vectors further apart cannot share a linked neighbour."""
        return math.cos(min(2 * math.acos(self.threshold), math.pi))

    @property
    def tight(self) -> float:
        """The minimum cosine between a clique member and its centroid, at just under half the threshold angle."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9

    def tiles(self, n_nodes: Column) -> Column:
        """Return the number of tiles needed for `n_nodes` nodes."""
        return ceil(n_nodes / self.tile_size)

    def trees_for(self, depth: int) -> int:
        """Return the number of trees needed for a pair at the threshold to share a leaf with probability `recall`."""
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** depth
        return (
            1
            if p_collision >= self.recall
            else math.ceil(math.log(1 - self.recall) / math.log(1 - p_collision))
        )


@dataclass(frozen=True)
class NearDuplicates:
    """Search results. `groups` has one row per vector, and `recall` is the mean recall over the audited nodes.

    A node is the minimum id among identical vectors. Nodes that share a `clique` in `cliques` are all linked.
    `links` holds the remaining links, in both directions, as `node`, `other` and `cosine`. `recall` is None if
    the audit sample had too few links.
    """

    groups: DataFrame
    cliques: DataFrame
    links: DataFrame
    recall: float | None


def find_similar_vectors(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> NearDuplicates:
    """Link vectors (`vec_id`, `embedding`) whose double-precision cosine similarity is at least the threshold.

    `groups` has `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the minimum id in the
    connected component) and `kept` (whether this vector has that id). Vectors that are null, empty or zero, contain
    null or non-finite values, or have a null id are never linked and are kept. Vectors of different dimensions are
    never linked. Rows are deduplicated by id, keeping the greatest valid vector. Empty input returns empty
    results.
    """
    scratch = ScratchSpace(vectors.sparkSession, "descent")
    valid_vector = when(
        _is_valid_vector(col("embedding")) & col("vec_id").isNotNull(), col("embedding")
    )
    rows = vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(valid_vector).alias("vector")
    )
    audited = bool_or(col("vec_id") % descent.audit_every == 0).alias("audited")
    points = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"), audited)
    )
    points = scratch.write(
        points.selectExpr(
            "*", "node AS clique", "1L AS clique_nodes", "copies AS clique_copies"
        )
    )

    n_nodes = points.count()
    depth = math.ceil(math.log2(max(n_nodes / descent.leaf_size, 1)))
    sampled_ids = (
        points.select("node").orderBy(xxhash64("node")).limit(descent.audit_size)
    )
    audit_ids = points.filter("audited").select("node").union(sampled_ids)
    leaves = _assign_leaves(points, depth, descent)
    oversized = scratch.write(
        leaves.groupBy("leaf")
        .agg(descent.tiles(count("*")).alias("parts"))
        .filter("parts > 1")
    )
    seed_edges = scratch.write(_find_seed_edges(leaves, oversized, descent))
    points, candidates = _form_cliques(points, seed_edges, descent, scratch)
    if not oversized.isEmpty():
        members = _assign_leaves(points, depth, descent).join(
            broadcast_if_small(oversized), "leaf", "left_semi"
        )
        candidates = candidates.unionByName(_join_leaves(members, descent, scratch))
        audit_ids = audit_ids.union(
            members.filter(xxhash64("leaf", "node") % descent.tile_size == 0).select(
                "node"
            )
        )
    queries = scratch.write(
        points.select("node", "vector").join(audit_ids, "node", "left_semi")
    )
    true_degrees = scratch.write(_exact_degrees(queries, points, descent))
    recall_measured = (
        queries.count() == n_nodes or true_degrees.count() >= descent.audit_linked
    )
    graph = None
    for pass_index in range(descent.max_passes + 1):
        if pass_index == descent.max_passes:
            LOG.warning(
                "The trees did not reach a recall of %s; comparing all pairs.",
                descent.recall,
            )
            candidates = _join_leaves(
                _assign_leaves(points, 0, descent), descent, scratch
            )
        elif pass_index:
            candidates = _join_leaves(
                _assign_leaves(points, depth + 2 * pass_index, descent),
                descent,
                scratch,
            )
        graph = _descend(
            _merge_candidates(graph, candidates, descent, scratch),
            points,
            descent,
            scratch,
        )
        links = graph.filter(col("cosine") >= descent.threshold).select(
            "node", "other", "cosine"
        )
        recall = 1 - _mean_miss_rate(points, links, true_degrees)
        if recall >= descent.recall and (
            recall_measured or pass_index + 1 >= descent.max_passes
        ):
            break
    scratch.drop(seed_edges, oversized, queries, true_degrees)
    recall = recall if recall_measured else None
    return NearDuplicates(
        _assign_groups(rows, points, links),
        points.select("node", "clique"),
        links,
        recall,
    )


def _is_valid_vector(vector: Column) -> Column:
    has_invalid_value = exists(
        vector, lambda value: value.isNull() | isnan(value) | (F.abs(value) == math.inf)
    )
    return ~has_invalid_value & exists(vector, lambda value: value != 0)


def _unit_vectors(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return each group's row indices and L2-normalized vectors."""
    values, offsets = to_ragged(vectors)
    by_dim = {}
    for dim in np.unique(np.diff(offsets)).tolist():
        rows = np.flatnonzero(np.diff(offsets) == dim)
        matrix = values[offsets[rows, None] + np.arange(dim)].astype(np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        by_dim[dim] = rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return by_dim


def _assign_leaves(
    points: DataFrame, depth: int, descent: NNDescentConfig
) -> DataFrame:
    """Assign each node a `leaf` in each tree of the given depth. At depth 0, there is one leaf per dimension."""
    n_trees = descent.trees_for(depth)

    def hash_to_leaves(batch: pa.RecordBatch) -> Columns:
        leaves = np.zeros((batch.num_rows, n_trees), np.uint64)
        for dim, (rows, unit_vecs) in _unit_vectors(batch["vector"]).items():
            rng = np.random.default_rng([depth, dim])
            sign_bits = (
                unit_vecs @ rng.standard_normal((dim, n_trees * depth)) > 0
            ).reshape(len(rows), n_trees, depth)
            leaves[rows] = hash_combine(
                sign_bits @ (1 << np.arange(depth)), rng.integers(1 << 62, size=n_trees)
            )
        leaf_ids = to_list_array(
            leaves.view(np.int64).ravel(), n_trees * np.arange(batch.num_rows + 1)
        )
        return {
            "node": batch["node"],
            "clique": batch["clique"],
            "vector": batch["vector"],
            "leaves": leaf_ids,
        }

    schema = f"node long, clique long, vector {points.schema['vector'].dataType.simpleString()}, leaves array<long>"
    return (
        map_slices(points, hash_to_leaves, schema)
        .withColumn("leaf", explode("leaves"))
        .drop("leaves")
    )


def _find_seed_edges(
    leaves: DataFrame, oversized: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Find neighbours within leaves. Oversized leaves are salted to detect their cliques before the full self-join."""
    members = leaves.join(broadcast_if_small(oversized), "leaf", "left")
    cell = xxhash64("leaf", pmod(xxhash64("node", "leaf"), "parts"))
    members = members.withColumns(
        {"cell": cell, "tile": lit(0), "n_links": lit(0)}
    ).drop("leaf", "parts")
    return map_groups(
        members, "cell", partial(_local_join, descent=descent), _EDGES_SCHEMA
    )


def _join_leaves(
    leaves: DataFrame, descent: NNDescentConfig, scratch: ScratchSpace
) -> DataFrame:
    """Self-join each leaf to find all links and the nearest unlinked neighbours. Each pair of tiles forms a cell.

    The largest clique in an oversized leaf (`core`) occupies the last tiles, which need not be joined to each other.
    """
    # Null out clique ids equal to the node id, including all singletons, so each leaf has few groups to count.
    clique = nullif("clique", "node")
    sizes = leaves.groupBy("leaf", clique.alias("core")).count()
    largest_clique = F.max(when(col("core").isNotNull(), struct("count", "core")))
    sizes = sizes.groupBy("leaf").agg(
        F.sum("count").alias("size"), largest_clique.alias("largest")
    )
    size = col("size")
    core_size = coalesce("largest.count", lit(0))
    layouts = sizes.filter(size > descent.tile_size).select(
        "leaf",
        "largest.core",
        descent.tiles(core_size).alias("inner"),
        descent.tiles(size - core_size).alias("outer"),
    )
    inner, outer, tile, other_tile = map(col, ("inner", "outer", "tile", "other_tile"))
    in_core = clique == col("core")
    node_hash = xxhash64("node", "leaf")
    cells = (
        leaves.join(broadcast_if_small(scratch.write(layouts)), "leaf", "left")
        .fillna({"inner": 0, "outer": 1})
        .filter(outer > 0)
        .withColumn(
            "tile",
            when(in_core, outer + pmod(node_hash, inner)).otherwise(
                pmod(node_hash, outer)
            ),
        )
        .withColumn(
            "other_tile",
            explode(sequence(lit(0), outer + when(in_core, 0).otherwise(inner) - 1)),
        )
        .withColumn(
            "cell",
            xxhash64("leaf", least(tile, other_tile), greatest(tile, other_tile)),
        )
        .select("node", "clique", "vector", "tile", "cell", lit(0).alias("n_links"))
    )
    return map_groups(
        cells,
        "cell",
        partial(_local_join, descent=descent, all_links=True),
        _EDGES_SCHEMA,
    )


def _form_cliques(
    points: DataFrame,
    seed_edges: DataFrame,
    descent: NNDescentConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the points with clique assignments, and the seed edges that are not internal to a clique.

    The first pass connects nodes at the typical similarity of two vectors on a clique's boundary. This can chain
    several clusters around a centroid that fits none of them, so a second pass groups the remaining nodes at the
    stricter `descent.tight` threshold.
    """
    members, remaining_edges = None, seed_edges
    for min_cosine in (descent.tight**2, descent.tight):
        components = connected_components(
            remaining_edges.filter(col("cosine") >= min_cosine)
        )
        large_components = (
            components.groupBy("component")
            .count()
            .filter(col("count") + 1 >= descent.clique_size)
        )
        if large_components.isEmpty():
            break
        roots = large_components.select("component", col("component").alias("node"))
        candidates = (
            components.join(large_components, "component", "left_semi")
            .unionByName(roots)
            .join(points, "node")
        )
        new_members = _find_nodes_near_centroids(
            candidates.select("component", "node", "vector"), descent, scratch
        )
        members = new_members if members is None else members.union(new_members)
        for key in ("node", "other"):
            remaining_edges = remaining_edges.join(
                new_members.select(col("node").alias(key)), key, "left_anti"
            )
    if members is None:
        return points, seed_edges
    members = broadcast_if_small(members)
    nodes = points.join(members, "node", "left").selectExpr(
        "node", "vector", "copies", "nvl(around, node) AS clique"
    )
    totals = nodes.groupBy("clique").agg(
        count("*").alias("nodes"), F.sum("copies").alias("total")
    )
    nodes = nodes.join(
        broadcast_if_small(scratch.write(totals.filter("nodes > 1"))), "clique", "left"
    ).selectExpr(
        *nodes.columns,
        "nvl(nodes, 1) AS clique_nodes",
        "nvl(total, copies) AS clique_copies",
    )
    edges = seed_edges.join(members, "node", "left").join(
        members.toDF("other", "other_around"), "other", "left"
    )
    cross_clique_edges = edges.filter(
        "coalesce(around, node) != coalesce(other_around, other)"
    )
    return scratch.write(nodes), cross_clique_edges.select(*seed_edges.columns)


def _find_nodes_near_centroids(
    nodes: DataFrame, descent: NNDescentConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each `node` close to its component's centroid, with the minimum such node as its clique id, `around`."""

    def sum_unit_vectors(batch: pa.RecordBatch) -> Columns:
        partials = []
        for dim, (rows, unit_vecs) in _unit_vectors(batch["vector"]).items():
            components, inverse = np.unique(
                batch["component"].to_numpy()[rows], return_inverse=True
            )
            sums = np.zeros((len(components), dim))
            np.add.at(sums, inverse, unit_vecs)
            partials.append(
                (
                    np.repeat(components, dim),
                    np.tile(np.arange(dim), len(components)),
                    sums.ravel(),
                )
            )
        return dict(
            zip(("component", "axis", "total"), map(np.concatenate, zip(*partials)))
        )

    def filter_near_centroid(batch: pa.RecordBatch) -> Columns:
        is_near = np.zeros(batch.num_rows, bool)
        centroids_by_dim = _unit_vectors(batch["centre"])
        for dim, (rows, unit_vecs) in _unit_vectors(batch["vector"]).items():
            is_near[rows] = (unit_vecs * centroids_by_dim[dim][1]).sum(
                axis=1
            ) >= descent.tight
        return {name: batch[name].filter(is_near) for name in ("node", "component")}

    nodes = scratch.write(nodes)
    axis_sums = map_slices(
        nodes, sum_unit_vectors, "component long, axis int, total double"
    )
    axis_sums = axis_sums.groupBy("component", "axis").agg(
        F.sum("total").alias("total")
    )
    centroid = sort_array(collect_list(struct("axis", "total")))["total"]
    # Floating-point sums are order-dependent. Materialize each centroid so all its candidates see the same value.
    centroids = scratch.write(
        axis_sums.groupBy("component")
        .agg(centroid.alias("centre"))
        .filter(_is_valid_vector(col("centre")))
    )
    candidates = nodes.join(
        broadcast_if_small(centroids, KEY_ROW_BYTES + 9 * F.size("centre")), "component"
    )
    near_nodes = scratch.write(
        map_slices(candidates, filter_near_centroid, "node long, component long")
    )
    clique_ids = scratch.write(
        near_nodes.groupBy("component").agg(F.min("node").alias("around"))
    )
    members = scratch.write(
        near_nodes.join(broadcast_if_small(clique_ids), "component").select(
            "node", "around"
        )
    )
    scratch.drop(nodes, centroids, near_nodes, clique_ids)
    return members


def _descend(
    graph: DataFrame, points: DataFrame, descent: NNDescentConfig, scratch: ScratchSpace
) -> DataFrame:
    """Run NN-descent until an iteration finds no new link. Links are never dropped, so the loop terminates."""
    is_link = col("cosine") >= descent.threshold
    while True:
        node_stats = graph.groupBy("node").agg(
            least("node", F.min(when(is_link, col("other")))).alias("pivot"),
            count_if(is_link).alias("n_links"),
            bool_or("fresh").alias("changed"),
        )
        node_stats = scratch.write(node_stats)
        lookup = broadcast_if_small(node_stats)
        cells = _build_pivot_cells(graph, lookup, descent).union(
            _build_clique_cells(graph, points, descent, scratch)
        )
        cells = (
            cells.join(lookup.select("node", "n_links"), "node", "left")
            .fillna(0)
            .join(points, "node")
        )
        graph = _merge_candidates(
            graph,
            map_groups(
                cells, "cell", partial(_local_join, descent=descent), _EDGES_SCHEMA
            ),
            descent,
            scratch,
        )
        scratch.drop(node_stats)
        if graph.filter(col("fresh") & is_link).isEmpty():
            return graph


def _build_pivot_cells(
    graph: DataFrame, node_stats: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Build join cells for each pivot's two-hop neighbours, if the last iteration changed any of their lists."""
    neighbours = (
        graph.join(node_stats, "node")
        .select("pivot", explode(array("node", "other")).alias("node"))
        .distinct()
    )
    members = neighbours.join(node_stats.select("node", "changed"), "node", "left")
    pivots = members.groupBy("pivot").agg(
        descent.tiles(count("*")).alias("tiles"), F.max("changed").alias("due")
    )
    tile, other = col("tile"), col("other_tile")
    return (
        neighbours.join(pivots.filter("due"), "pivot")
        .withColumn("tile", pmod(xxhash64("node"), "tiles"))
        .withColumn("other_tile", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            "node",
            "tile",
            xxhash64("pivot", least(tile, other), greatest(tile, other)).alias("cell"),
        )
    )


def _build_clique_cells(
    graph: DataFrame, points: DataFrame, descent: NNDescentConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build join cells that compare each node adjacent to a clique member with every member of that clique."""
    members = points.filter("clique_nodes > 1").select(
        "clique", descent.tiles(col("clique_nodes")), "node"
    )
    incoming_edges = graph.join(members.toDF("clique", "inner", "other"), "other")
    neighbours = scratch.write(
        incoming_edges.groupBy("clique", "inner", "node").agg(
            F.max("fresh").alias("fresh")
        )
    )
    cliques = neighbours.groupBy("clique").agg(
        descent.tiles(count("*")).alias("outer"), F.max("fresh").alias("due")
    )
    join_sides = (
        neighbours.drop("fresh")
        .withColumn("tile", lit(1))
        .union(members.withColumn("tile", lit(0)))
    )
    is_member = col("tile") == 0
    node_hash = xxhash64("node")
    other = col("other_tile")
    n_other_tiles = when(is_member, col("outer")).otherwise(col("inner"))
    tile_pair = when(is_member, array(pmod(node_hash, "inner"), other)).otherwise(
        array(other, pmod(node_hash, "outer"))
    )
    return (
        join_sides.join(
            broadcast_if_small(scratch.write(cliques.filter("due"))), "clique"
        )
        .withColumn("other_tile", explode(sequence(lit(0), n_other_tiles - 1)))
        .select(
            "node", "tile", xxhash64(lit("clique"), "clique", tile_pair).alias("cell")
        )
    )


def _local_join(
    cell: pa.RecordBatch, descent: NNDescentConfig, all_links: bool = False
) -> Columns:
    """Return each node's nearest neighbours in a cell, up to its list capacity. Two tiles are cross-joined.

    With `all_links`, links are exempt from the capacity limit.
    """
    cell = cell.sort_by("node")
    nodes, cliques, tiles, n_links = (
        cell[name].to_numpy() for name in ("node", "clique", "tile", "n_links")
    )
    ((_, unit_vecs),) = _unit_vectors(cell["vector"]).values()
    cosines = unit_vecs @ unit_vecs.T
    sides = nodes if (tiles == tiles[0]).all() else tiles
    rows, columns = np.nonzero(
        (cosines >= descent.horizon)
        & (sides[:, None] != sides)
        & (cliques[:, None] != cliques)
    )
    columns = columns[np.lexsort((-cosines[rows, columns], rows))]
    similarities = cosines[rows, columns]
    ranks = np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]
    capacity = np.full(len(nodes), len(nodes) if all_links else descent.neighbours)
    while (saturated := n_links >= capacity).any():
        capacity[saturated] *= descent.growth
    selected = ranks < np.where(
        similarities >= descent.threshold, capacity[rows], descent.neighbours
    )
    return {
        "node": nodes[rows[selected]],
        "other": nodes[columns[selected]],
        "cosine": similarities[selected],
    }


def _merge_candidates(
    graph: DataFrame | None,
    candidates: DataFrame,
    descent: NNDescentConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Merge candidate edges in both directions. Each node keeps all its links and its top-k unlinked neighbours."""
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    edges = candidates.select(
        inline(array(struct("node", "other"), reverse_edge)), "cosine"
    )
    edges = edges.withColumn("fresh", lit(True))
    if graph is not None:
        edges = edges.unionByName(graph.withColumn("fresh", lit(False)))
    edges = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh")
    )
    is_link = col("cosine") >= descent.threshold
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "other")
    )
    nearest = (
        edges.filter(~is_link)
        .withColumn("place", rank)
        .filter(col("place") <= descent.neighbours)
    )
    merged = scratch.write(edges.filter(is_link).unionByName(nearest.drop("place")))
    if graph is not None:
        scratch.drop(graph)
    return merged


def _exact_degrees(
    queries: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute the `true_degree` of each query `node` that has links, using a blocked cross join with all nodes."""

    def count_links(cell: pa.RecordBatch) -> Columns:
        nodes = cell["node"].to_numpy()
        is_query = cell["asks"].to_numpy(zero_copy_only=False)
        counts = np.zeros(len(nodes), np.int64)
        for rows, unit_vecs in _unit_vectors(cell["vector"]).values():
            query_idx = np.flatnonzero(is_query[rows])
            ref_ids = nodes[rows[~is_query[rows]]]
            ref_vecs = unit_vecs[~is_query[rows]]
            for tile in np.split(
                query_idx, range(descent.tile_size, len(query_idx), descent.tile_size)
            ):
                is_link = (unit_vecs[tile] @ ref_vecs.T >= descent.threshold) & (
                    nodes[rows[tile], None] != ref_ids
                )
                counts[rows[tile]] = is_link.sum(axis=1)
        return {"node": nodes[counts > 0], "degree": counts[counts > 0]}

    def replicate_to_cells(
        df: DataFrame, is_query: bool, n_blocks: int, n_other_blocks: int
    ) -> DataFrame:
        df = df.select(
            "node",
            "vector",
            explode(sequence(lit(0), lit(n_other_blocks - 1))).alias("partner"),
        )
        block = pmod(xxhash64("node"), lit(n_blocks))
        other_block = col("partner").cast("long")
        cell = (
            block * n_other_blocks + other_block
            if is_query
            else other_block * n_blocks + block
        )
        return df.select(
            "node", "vector", lit(is_query).alias("asks"), cell.alias("cell")
        )

    query_blocks, point_blocks = (
        df.count() // (_AUDIT_TILES * descent.tile_size) + 1 for df in (queries, points)
    )
    cells = replicate_to_cells(queries, True, query_blocks, point_blocks).union(
        replicate_to_cells(points, False, point_blocks, query_blocks)
    )
    counts = map_groups(cells, "cell", count_links, "node long, degree long")
    return counts.groupBy("node").agg(F.sum("degree").alias("true_degree"))


def _mean_miss_rate(
    points: DataFrame, links: DataFrame, true_degrees: DataFrame
) -> float:
    """Average the miss rate over audited nodes, so that one dense cluster cannot mask many missed pairs."""
    unweighted = points.withColumns(
        {"copies": lit(1), "clique_copies": col("clique_nodes")}
    )
    audited = broadcast_if_small(true_degrees)
    degrees = _with_degrees(unweighted, links.join(audited, "node", "left_semi")).join(
        audited, "node"
    )
    return (
        degrees.agg(
            avg(greatest(1 - col("degree") / col("true_degree"), lit(0)))
        ).first()[0]
        or 0.0
    )


def _with_degrees(points: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's `degree`: the number of vectors in its clique and its linked nodes, minus one for itself."""
    weights = broadcast_if_small(points.select(col("node").alias("other"), "copies"))
    link_counts = (
        links.join(weights, "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("listed"))
    )
    return points.join(link_counts, "node", "left").selectExpr(
        "*", "clique_copies + nvl(listed, 0) - 1 AS degree"
    )


def _assign_groups(rows: DataFrame, points: DataFrame, links: DataFrame) -> DataFrame:
    edges = (
        links.select("node", "other")
        .union(points.select("node", "clique"))
        .filter("node > other")
    )
    nodes = _with_degrees(points, links).join(
        connected_components(edges), "node", "left"
    )
    component = coalesce("component", "node", "vec_id")
    assigned = (
        rows.dropna()
        .join(nodes, "vector")
        .unionByName(rows.filter("vector IS NULL"), allowMissingColumns=True)
    )
    return assigned.select(
        "vec_id",
        coalesce("degree", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )
