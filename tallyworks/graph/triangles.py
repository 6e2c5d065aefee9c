"""Triangle counting by intersecting adjacency lists.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. High-degree vertices then have
few out-neighbours, and no adjacency list is longer than sqrt(2 * edge count). Each triangle is found exactly once,
as a common out-neighbour of an edge's endpoints; wedges (pairs of neighbours) are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.graph.property_graph import Graph, edge_endpoints
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.skew import salted_join
from tallyworks.workspace import checkpoint


def triangle_counts(graph: Graph) -> DataFrame:
    """Count the `triangles` containing each vertex `id`, ignoring direction, self-loops and parallel edges."""
    adjacency = checkpoint(_build_oriented_adjacency(graph.undirected_pairs))
    edges = adjacency.select("id", "higher", F.explode("higher").alias("second"))
    joined = salted_join(edges, adjacency.toDF("second", "beyond"), "second")
    triangles = joined.select(
        "id", "second", F.explode(F.array_intersect("higher", "beyond")).alias("third")
    )
    counts = (
        triangles.select(F.explode(F.array("id", "second", "third")).alias("id"))
        .groupBy("id")
        .count()
    )
    vertex_counts = graph.vertices.select("id").join(counts, "id", "left")
    return vertex_counts.select("id", F.coalesce("count", F.lit(0)).alias("triangles"))


def _build_oriented_adjacency(edges: DataFrame) -> DataFrame:
    degrees = edge_endpoints(edges).groupBy("id").count()
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    src_is_lower = F.col("src_degree") <= F.col("dst_degree")
    lower = F.when(src_is_lower, F.col("src")).otherwise(F.col("dst"))
    higher = F.when(src_is_lower, F.col("dst")).otherwise(F.col("src"))
    return edges.groupBy(lower.alias("id")).agg(F.collect_list(higher).alias("higher"))
