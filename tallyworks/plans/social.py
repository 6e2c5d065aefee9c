"""Social graph jobs, with people as vertices and friend or follow relationships as edges.

Edges whose source or destination is not a known person are excluded from the graph.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.graph.components import connected_components
from tallyworks.graph.pagerank import pagerank_until_convergence
from tallyworks.graph.paths import (
    landmark_distances,
    shortest_paths,
    with_distance_maps,
)
from tallyworks.graph.property_graph import Graph, edge_endpoints
from tallyworks.graph.triangles import triangle_counts
from tallyworks.operators.lists import collect_sorted_lists
from tallyworks.sources.catalog import DEFAULT_NAMESPACE, Namespace
from tallyworks.sources.tables import create_inline_table, read_table


def social_shortest_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "Esther",
    younger_than: int = 32,
    max_hops: int = 10
) -> DataFrame:
    """Find all shortest paths from anyone with the given first name to anyone under the given age."""
    is_start = F.col("first_name") == name
    is_target = F.col("age") < younger_than
    return _format_paths(
        shortest_paths(
            _build_social_graph(spark, data_dir), is_start, is_target, max_hops
        )
    )


def social_filtered_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "Esther",
    older_than: int = 33,
    max_hops: int = 3
) -> DataFrame:
    """Find all shortest paths via non-friend edges from anyone named `name` to anyone over the given age."""
    graph = _build_social_graph(spark, data_dir).filter_edges(
        F.col("relationship") != "friend"
    )
    return _format_paths(
        shortest_paths(
            graph, F.col("first_name") == name, F.col("age") > older_than, max_hops
        )
    )


def social_landmark_distances(
    spark: SparkSession, data_dir: str, *, landmarks: Sequence[int] | None = None
) -> DataFrame:
    """Return the hop count from each person to each landmark, or null if it is unreachable.

    The default landmarks are the people with the smallest and fourth smallest ids.
    """
    graph = _build_social_graph(spark, data_dir)
    landmark_ids = _resolve_landmark_ids(graph, landmarks)
    distances = landmark_distances(
        graph, create_inline_table(spark, zip(landmark_ids), "id bigint")
    )
    all_pairs = graph.vertices.select(
        "id", F.explode(F.lit(landmark_ids).cast("array<bigint>")).alias("landmark")
    )
    return all_pairs.join(distances, ["id", "landmark"], "left").toDF(
        "person_id", "landmark_id", "hops"
    )


def social_landmark_map(
    spark: SparkSession,
    data_dir: str,
    *,
    landmarks: Sequence[int] | None = None,
    namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Save each person with a map of reachable landmarks to hop counts, and read the table back.

    Writes to `people_distances`. The result has each map as an array of entries sorted by landmark. The default
    landmarks are the same as in `social_landmark_distances`.
    """
    graph = _build_social_graph(spark, data_dir)
    people = with_distance_maps(
        graph,
        create_inline_table(
            spark, zip(_resolve_landmark_ids(graph, landmarks)), "id bigint"
        ),
    )
    saved_df = Namespace(spark, namespace).replace(
        "people_distances", people.withColumnRenamed("id", "person_id")
    )
    entries = F.map_entries("distances").cast(
        "array<struct<landmark_id: bigint, hops: int>>"
    )
    return saved_df.withColumn("distances", F.sort_array(entries))


def social_friend_subgraph(
    spark: SparkSession, data_dir: str, *, older_than: int = 30
) -> DataFrame:
    """Return outgoing adjacency lists for friendships among people over the given age, without isolated vertices."""
    graph = _build_friend_subgraph(spark, data_dir, older_than).drop_isolated()
    friend_lists = collect_sorted_lists(
        graph.edges.select(F.col("src").alias("id"), "dst"), ["id"], "dst", "friends"
    )
    return graph.vertices.join(friend_lists, "id", "left").select(
        F.col("id").alias("person_id"),
        "first_name",
        "age",
        F.coalesce("friends", F.array()).alias("friends"),
    )


def social_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component, labeled by its smallest person id, and the component size."""
    return connected_components(_build_social_graph(spark, data_dir)).withColumnRenamed(
        "id", "person_id"
    )


def social_pagerank(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Compute each person's PageRank, iterating until no rank changes by more than `tolerance`."""
    return pagerank_until_convergence(
        _build_social_graph(spark, data_dir), tolerance
    ).withColumnRenamed("id", "person_id")


def social_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its PageRank weight, the reciprocal of its source's out-degree."""
    return _build_social_graph(spark, data_dir).weighted_edges()


def social_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles each person belongs to."""
    return triangle_counts(_build_social_graph(spark, data_dir)).withColumnRenamed(
        "id", "person_id"
    )


def social_friend_circles(
    spark: SparkSession, data_dir: str, *, older_than: int = 30
) -> DataFrame:
    """Summarize each connected component of friends over the given age: size, edges, triangles and mean age."""
    graph = _build_friend_subgraph(spark, data_dir, older_than)
    friend_counts = (
        edge_endpoints(graph.undirected_pairs)
        .groupBy("id")
        .agg(F.count("*").alias("friends"))
    )
    members = (
        friend_counts.join(graph.vertices, "id")
        .join(connected_components(graph), "id")
        .join(triangle_counts(graph), "id")
    )
    return members.groupBy(F.col("component").alias("circle_id")).agg(
        F.count("*").alias("members"),
        F.expr("sum(friends) div 2").alias("friendships"),
        F.expr("sum(triangles) div 3").alias("triangles"),
        F.avg("age").alias("mean_age"),
    )


def _build_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    people = read_table(spark, data_dir, "people").withColumnRenamed("person_id", "id")
    return Graph(people, read_table(spark, data_dir, "people_links"))


def _build_friend_subgraph(
    spark: SparkSession, data_dir: str, older_than: int
) -> Graph:
    graph = _build_social_graph(spark, data_dir)
    return graph.filter_vertices(F.col("age") > older_than).filter_edges(
        F.col("relationship") == "friend"
    )


def _resolve_landmark_ids(graph: Graph, landmarks: Sequence[int] | None) -> list[int]:
    if landmarks is not None:
        return sorted(set(landmarks))
    smallest_ids = [row.id for row in graph.vertices.select("id").orderBy("id").take(4)]
    return smallest_ids[:1] + smallest_ids[3:]


def _format_paths(paths: DataFrame) -> DataFrame:
    return paths.select(
        F.col("vertices.id").alias("path"),
        F.col("edges.relationship").alias("relationships"),
        "hops",
    )
