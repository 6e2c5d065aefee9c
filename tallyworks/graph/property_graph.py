"""A directed property graph and its relational operations."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import checkpoint


@dataclass(frozen=True)
class Graph:
    """A graph of `vertices` with a unique `id` and `links` with `src` and `dst`. Both may have additional columns.

    The graph's edges are the links whose endpoints both exist in `vertices`, including self-loops and parallel edges.
    Set `closed` if all links are known to satisfy this, to skip the joins that enforce referential integrity.
    """

    vertices: DataFrame
    links: DataFrame
    closed: bool = False

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph whose vertices are the distinct endpoints of `edges`."""
        return cls(edge_endpoints(edges).distinct(), edges, closed=True)

    @property
    def edges(self) -> DataFrame:
        return self._between_vertices(self.links)

    def pairs(self) -> DataFrame:
        """Return each distinct (`src`, `dst`) pair with its edge count as `parallel`."""
        return self._between_vertices(
            self.links.groupBy("src", "dst").agg(F.count("*").alias("parallel"))
        )

    @cached_property
    def undirected_pairs(self) -> DataFrame:
        """Distinct undirected edges with `src` < `dst`, excluding self-loops; checkpointed on first access."""
        return checkpoint(self._between_vertices(to_undirected_edges(self.links)))

    def filter_vertices(self, condition: Column | str) -> "Graph":
        """Keep the vertices that match `condition`, dropping edges incident to any removed vertex."""
        return Graph(self.vertices.filter(condition), self.links)

    def filter_edges(self, condition: Column | str) -> "Graph":
        """Keep the edges that match `condition`, leaving the vertices unchanged."""
        return replace(self, links=self.links.filter(condition))

    def drop_isolated(self) -> "Graph":
        """Drop vertices with no edges. The edges are checkpointed because both output DataFrames derive from them."""
        edges = checkpoint(self.edges)
        return Graph(
            self.vertices.join(edge_endpoints(edges).distinct(), "id", "left_semi"),
            edges,
            closed=True,
        )

    def degrees(self) -> DataFrame:
        """Compute `in_degree` and `out_degree` for each non-isolated vertex `id` in a single aggregation."""
        return (
            self.edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
            .groupBy("id")
            .agg(
                F.count_if(F.col("end") == 1).alias("in_degree"),
                F.count_if(F.col("end") == 0).alias("out_degree"),
            )
        )

    def weighted_edges(self) -> DataFrame:
        """Return the edges with a `weight` column equal to the reciprocal of the source's out-degree."""
        edges = self.edges
        weights = edges.groupBy("src").agg((1 / F.count("*")).alias("weight"))
        return lookup_join(edges, weights, "src").select(*self.links.columns, "weight")

    def _between_vertices(self, links: DataFrame) -> DataFrame:
        if self.closed:
            return links
        valid_links = links
        for endpoint in ("src", "dst"):
            valid_links = valid_links.join(
                self.vertices.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
            )
        return valid_links.select(links.columns)


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return both endpoints of every edge in a single `id` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Canonicalize edges so that `src` < `dst`, dropping self-loops and duplicates."""
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter(F.col("src") != F.col("dst")).distinct()
