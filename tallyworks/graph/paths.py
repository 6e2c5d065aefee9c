"""Breadth-first search (BFS): all shortest paths between two vertex sets, and distances to landmarks."""

from functools import reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyworks.graph.property_graph import Graph
from tallyworks.operators.joins import RepeatedJoin, estimate_broadcast_bytes
from tallyworks.operators.skew import salted_join
from tallyworks.session import get_broadcast_threshold
from tallyworks.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of DataFrames that hold the visited set during a landmark search.
MAX_VISITED_TABLES = 6


def shortest_paths(
    graph: Graph, is_start: Column, is_target: Column, max_hops: int = 10
) -> DataFrame:
    """Return all minimum-length directed paths from the start vertices to the target vertices, up to `max_hops`.

    Each row holds a path's ordered `vertices` and `edges`, with all their columns, and its `hops`. A start vertex
    that is also a target yields a zero-hop path. Parallel edges yield separate paths.

    The forward pass tracks vertex frontiers rather than paths, whose count can grow exponentially. Paths are then
    reconstructed backwards from the targets that were reached, which avoids expanding dead ends.
    """
    frontiers = [_Frontier(graph.vertices.filter(is_start), is_target)]
    while (
        frontiers[-1].size and not frontiers[-1].targets and len(frontiers) <= max_hops
    ):
        visited = reduce(
            DataFrame.union, [frontier.vertices.select("id") for frontier in frontiers]
        )
        neighbours = (
            frontiers[-1].steps_out(graph).select(F.col("dst").alias("id")).distinct()
        )
        next_vertices = graph.vertices.join(
            neighbours.join(visited, "id", "left_anti"), "id", "left_semi"
        )
        frontiers.append(
            _Frontier(next_vertices.select(graph.vertices.columns), is_target)
        )

    last_frontier = frontiers.pop()
    paths = last_frontier.vertices.filter(is_target).select(
        F.col("id").alias("dst"),
        F.array(F.struct(*graph.vertices.columns)).alias("vertices"),
        F.array().cast(ArrayType(graph.links.schema)).alias("edges"),
    )
    for frontier in reversed(frontiers if last_frontier.targets else []):
        paths = salted_join(frontier.steps_out(graph), paths, "dst").select(
            F.col("src").alias("dst"),
            F.concat(F.array("vertex"), "vertices").alias("vertices"),
            F.concat(F.array("edge"), "edges").alias("edges"),
        )
    return paths.select("vertices", "edges", F.size("edges").alias("hops"))


class _Frontier:
    """The checkpointed vertices at one BFS depth, with their size and target count."""

    def __init__(self, vertices: DataFrame, is_target: Column):
        metric_exprs = {
            "targets": F.count_if(is_target),
            "bytes": estimate_broadcast_bytes(vertices),
        }
        self.vertices, metrics = checkpoint_with_metrics(vertices, **metric_exprs)
        self.size = metrics["rows"]
        self.targets = metrics["targets"]
        self._is_small = metrics["bytes"] <= get_broadcast_threshold(
            vertices.sparkSession
        )

    def steps_out(self, graph: Graph) -> DataFrame:
        """Return each outgoing `edge` with its source `vertex`, broadcasting a small frontier to avoid a shuffle."""
        sources = self.vertices.select(
            F.col("id").alias("src"), F.struct(*self.vertices.columns).alias("vertex")
        )
        edges = graph.links.select(
            "src", "dst", F.struct(*graph.links.columns).alias("edge")
        )
        return (
            edges.join(F.broadcast(sources), "src")
            if self._is_small
            else salted_join(edges, sources, "src")
        )


def landmark_distances(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each vertex `id` to each reachable `landmark`, with no depth limit.

    `landmarks` is a DataFrame of vertex `id`s. A multi-source BFS runs from all of them over the reversed edges.
    Each iteration expands only the latest frontier. Frontiers are checkpointed once and keep their partitioning, so
    the anti joins that exclude visited pairs do not reshuffle earlier frontiers.
    """
    reversed_edges = graph.pairs().select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    join_keys = ["src", "landmark"]
    sources = (
        graph.vertices.join(landmarks, "id", "left_semi")
        .select("id", "id")
        .toDF(*join_keys)
        .repartition(*join_keys)
    )
    with RepeatedJoin(reversed_edges, "src", fan_out=landmarks.count()) as edges:
        frontier, metrics = checkpoint_with_metrics(sources)
        frontiers, visited_tables = [frontier], [(metrics["rows"], frontier)]
        while metrics["rows"]:
            candidates = (
                edges.join(frontier)
                .select("dst", "landmark")
                .toDF(*join_keys)
                .distinct()
            )
            for _, visited in visited_tables:
                candidates = candidates.join(
                    visited.hint("merge"), join_keys, "left_anti"
                )
            frontier, metrics = checkpoint_with_metrics(candidates)
            frontiers.append(frontier)
            visited_tables = _compact_tables(
                [*visited_tables, (metrics["rows"], frontier)]
            )
    distances = [
        frontier.withColumn("hops", F.lit(hops))
        for hops, frontier in enumerate(frontiers)
    ]
    return reduce(DataFrame.union, distances).withColumnRenamed("src", "id")


def _compact_tables(tables: list[tuple[int, DataFrame]]) -> list[tuple[int, DataFrame]]:
    """Merge the smaller half of the (row count, DataFrame) entries if there are more than `MAX_VISITED_TABLES`."""
    if len(tables) <= MAX_VISITED_TABLES:
        return tables
    sorted_tables = sorted(tables, key=itemgetter(0), reverse=True)
    row_counts, small_tables = zip(*sorted_tables[len(tables) // 2 :], strict=True)
    merged = reduce(DataFrame.union, small_tables)
    return [
        *sorted_tables[: len(tables) // 2],
        (sum(row_counts), checkpoint(merged.repartition(*merged.columns))),
    ]


def with_distance_maps(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return all vertices with a `distances` column that maps each reachable landmark to its hop count."""
    entries = F.sort_array(F.collect_list(F.struct("landmark", "hops")))
    vertex_distances = (
        landmark_distances(graph, landmarks)
        .groupBy("id")
        .agg(entries.alias("distances"))
    )
    distance_map = F.map_from_entries(F.coalesce("distances", F.array()))
    return graph.vertices.join(vertex_distances, "id", "left").withColumn(
        "distances", distance_map
    )
