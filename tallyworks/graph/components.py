"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by vertex. Every task finds the local components in its partition and picks the
vertex with the lowest random priority as each one's leader. Vertices with the same leader are merged, leaving a
much smaller graph for the next iteration. A vertex is always compared with at least its own neighbours, so the
iteration count is logarithmic in the graph's size rather than proportional to its diameter (Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020). A vertex also receives the leaders found by
its neighbours' tasks, so a star or clique converges in one iteration no matter how many tasks it spans.

Hub (high-degree vertex) edges and giant component members are salted, so no single task receives all of them.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.graph.property_graph import Graph, edge_endpoints, to_undirected_edges
from tallyworks.operators.skew import Lanes, salted_join
from tallyworks.tasks import rebatch, register_module_by_value
from tallyworks.workspace import checkpoint, snapshot

register_module_by_value(__name__)

# Number of edges a task holds in memory at once. Edges are sorted by vertex, so a chunk keeps neighbours together.
CHUNK_EDGES = 250_000


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex `id` with its `component` (smallest member id) and `component_size`, ignoring direction."""
    leader_maps: list[DataFrame] = []
    pairs = graph.undirected_pairs
    while True:
        hubs = Lanes.of(edge_endpoints(pairs), ["id"])
        leader_maps.append(
            checkpoint(_choose_leaders(pairs, hubs, seed=len(leader_maps)))
        )
        for endpoint in ("src", "dst"):
            pairs = _relabel_vertices(
                pairs, endpoint, leader_maps[-1], replace(hubs, keys=[endpoint])
            )
        pairs = snapshot(to_undirected_edges(pairs))
        if pairs.isEmpty():
            break

    # Compose the mappings in reverse order, since later iterations produce smaller tables.
    leaders = leader_maps.pop()
    while leader_maps:
        leaders = checkpoint(_relabel_vertices(leader_maps.pop(), "leader", leaders))
    components = leaders.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    hot_leaders = Lanes.from_counts(components.select("leader", "size"))
    labelled = graph.vertices.select("id").join(
        salted_join(leaders, components, "leader", lanes=hot_leaders), "id", "left"
    )
    return labelled.select(
        "id",
        F.coalesce("component", "id").alias("component"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def _relabel_vertices(
    df: DataFrame, column: str, leader_map: DataFrame, lanes: Lanes | None = None
) -> DataFrame:
    """Replace each vertex in `column` with its leader from `leader_map`, leaving unmatched vertices unchanged."""
    joined = salted_join(
        df,
        leader_map.select("id", "leader").toDF(column, "_leader"),
        column,
        "left",
        lanes,
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(df.columns)


def _partition_by_vertex(pairs: DataFrame, hubs: Lanes) -> DataFrame:
    """Emit each edge in both directions and partition by `src`, salting hub vertices to avoid skew."""
    salted_edges = replace(hubs, keys=["src"]).deal(
        pairs.union(pairs.select("dst", "src")), "lane", by=["dst"]
    )
    return salted_edges.hint("rebalance", "src", "lane")


def _choose_leaders(pairs: DataFrame, hubs: Lanes, seed: int) -> DataFrame:
    """Map each non-isolated vertex `id` to its `leader`, the lowest-priority connected vertex found by any task."""
    symmetric_edges = _partition_by_vertex(pairs, hubs).sortWithinPartitions("src")
    prioritized = symmetric_edges.select(
        "src",
        "dst",
        *[_vertex_priority(endpoint, hubs, seed) for endpoint in ("src", "dst")],
    )
    id_type = pairs.schema["src"].dataType.simpleString()
    schema = f"id {id_type}, leader {id_type}, priority bigint"
    candidates = prioritized.mapInArrow(
        lambda batches: map(_leaders, rebatch(batches, CHUNK_EDGES)), schema
    )
    return candidates.groupBy("id").agg(F.min_by("leader", "priority").alias("leader"))


def _vertex_priority(vertex_col: str, hubs: Lanes, seed: int) -> Column:
    """Return a pseudorandom bigint, negative only for hubs so that all of a hub's salt buckets pick it as leader."""
    priority = F.shiftrightunsigned(F.xxhash64(vertex_col, F.lit(seed)), 1)
    return F.when(F.xxhash64(vertex_col).isin(list(hubs.hot)), -1 - priority).otherwise(
        priority
    )


def _leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find the leader of each vertex within one batch of edges."""
    src, dst, src_priority, dst_priority = edges.columns
    encoded = pa.concat_arrays([src, dst]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    priorities = np.empty(len(encoded.dictionary), dtype=np.int64)
    priorities[codes] = pa.concat_arrays([src_priority, dst_priority]).to_numpy()

    priority_order = np.argsort(priorities)
    left, right = np.split(np.argsort(priority_order)[codes], 2)
    leaders = priority_order[_find_local_components(left, right, len(priorities))]
    ids = encoded.dictionary
    return pa.record_batch(
        {
            "id": ids.take(priority_order),
            "leader": ids.take(leaders),
            "priority": priorities[leaders],
        }
    )


def _find_local_components(
    left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Map each zero-based vertex index to the smallest index in its component, using hooking and pointer jumping."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
