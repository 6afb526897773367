"""Connected components by iterative graph contraction."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

# Pickle `_find_local_roots` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's default Arrow batch size.
_EDGES_PER_BATCH = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return (`node`, `component`) rows for the undirected graph with edges (`a`, `b`).

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Each iteration merges every node into the lowest-hash node reachable within a single batch of
    edges, which includes all its neighbours. Reseeding the hash shrinks any graph, even a long
    chain, by a constant factor per iteration, so few iterations are needed and each is cheaper than
    the last. Converged components drop out, and the remaining edges are coalesced to keep batches
    full. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    links = stage(_deduplicate_edges(links))
    mappings: list[DataFrame] = []
    while True:
        mappings.append(_merge_targets(links, seed=len(mappings)))
        links = stage(
            _deduplicate_edges(
                _relabel(_relabel(links, "a", mappings[-1]), "b", mappings[-1])
            )
        )
        if not (edge_count := links.count()):
            break
        links = links.coalesce(-(-edge_count // _EDGES_PER_BATCH))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return links.filter(col("a") != col("b")).select(*endpoints).distinct()


def _merge_targets(links: DataFrame, seed: int) -> DataFrame:
    node_type = links.schema["a"].dataType.simpleString()
    hashes = {
        f"{endpoint}_hash": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return stage(
        links.withColumns(hashes)
        .mapInArrow(
            _find_local_roots, f"node {node_type}, hub {node_type}, hash bigint"
        )
        .groupBy("node")
        .agg(min_by("hub", "hash").alias("component"))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in each batch to the lowest-hash node reachable within that batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]])
        hashes = np.concatenate([batch["a_hash"], batch["b_hash"]])
        hash_order = hashes.argsort()
        # Dictionary-encoding the sorted endpoints assigns node indices in hash order.
        encoded = endpoints.take(hash_order).dictionary_encode()
        nodes = encoded.dictionary
        node_indices = encoded.indices.to_numpy()[hash_order.argsort()]
        node_hashes = np.empty(len(nodes), np.int64)
        node_hashes[node_indices] = hashes
        roots = _min_connected_nodes(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch(
            {"node": nodes, "hub": nodes.take(roots), "hash": node_hashes[roots]}
        )


def _min_connected_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given zero-based edges (`a`, `b`)."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _relabel(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    return (
        lookup_join(rows, targets, [column])
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )
