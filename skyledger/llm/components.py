"""Connected components of an edge list, computed by alternating star contractions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from skyledger.llm.tables import ScratchSpace
from skyledger.llm.tasks import Columns, batch_by_size, map_partitions

# Number of edges a task contracts per batch.
EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    df: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Compute (`node`, `component`) assignments from (`node`, `other`) edges.

    Each component is labelled with its smallest node id. That node has no row of its own in the result.

    Each iteration first contracts edges within each partition, which resolves most small components immediately.
    It then applies the small-star and large-star operations of Kiveris et al. (2014), which converge in at most
    O(log^2 n) iterations. These are aggregations and joins, so a high-degree node is pre-aggregated or split like
    any other hot key.
    """
    scratch = ScratchSpace(df.sparkSession, "components")
    edges_df = df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    contract = partial(_contract_edges, links_at_once=links_at_once)
    previous_dfs = []
    while True:
        stars_df = scratch.write(
            map_partitions(
                edges_df.hint("rebalance", "node"), contract, "node long, root long"
            )
        )
        scratch.drop(*previous_dfs)
        if _are_disjoint(stars_df):
            components_df = scratch.write(
                stars_df.distinct().withColumnRenamed("root", "component")
            )
            scratch.drop(stars_df)
            return components_df
        edges_df = _large_star(_small_star(stars_df))
        previous_dfs = [stars_df]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[Columns]:
    """Contract each batch of edges into stars, each rooted at the smallest node of a batch-local component."""
    slices = (
        batch.slice(start, links_at_once)
        for batch in batches
        for start in range(0, len(batch), links_at_once)
    )
    for edge_slices in batch_by_size(slices, len, links_at_once):
        edges = pa.concat_batches(edge_slices)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != (grandparents := parents[parents])).any():
                parents = grandparents
            endpoints = parents[endpoints]
        leaves = np.flatnonzero(parents != np.arange(len(nodes)))
        yield {"node": nodes[leaves], "root": nodes[parents[leaves]]}


def _are_disjoint(stars_df: DataFrame) -> bool:
    memberships_df = stars_df.select(
        explode(array("node", "root")).alias("node"), "root"
    )
    return (
        memberships_df.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("shared"))
        .filter("shared")
        .isEmpty()
    )


def _min_root_per_node(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        edges_df.join(_min_root_per_node(edges_df, "node"), "node")
        .select(source_node, "smallest")
        .toDF("node", "root")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges_df.join(_min_root_per_node(edges_df, "root"), "root", "left")
    return joined_df.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()
