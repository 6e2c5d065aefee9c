"""Helpers shared by both near-duplicate searches: deduplication by id, canonical ids and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.graph.components import connected_components
from tallyworks.graph.property_graph import Graph
from tallyworks.operators.skew import salted_join
from tallyworks.workspace import snapshot


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    return (
        not df.groupBy(key)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .isEmpty()
    )


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Drop rows with a null `id` and keep the maximum row for each id, by struct ordering.

    The id column is checked on its own first, so the wide rows are shuffled only if there are duplicates.
    """
    records = records.filter(F.col("id").isNotNull())
    if not has_duplicate_keys(records, "id"):
        return records
    return snapshot(
        records.groupBy("id").agg(F.max(F.struct("*")).alias("row")).select("row.*")
    )


def with_canonical_ids(records: DataFrame) -> DataFrame:
    """Add `original`, the smallest `id` with the same `digest`. Rows with a null digest use their own id."""
    by_digest = records.dropna(subset="digest").groupBy("digest")
    canonical_ids = by_digest.agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    joined = salted_join(
        records, canonical_ids.filter(F.col("n") > 1).drop("n"), "digest", "left"
    )
    return joined.withColumn("original", F.coalesce("original", "id"))


def find_components(links: DataFrame) -> DataFrame:
    """Return each `src` or `dst` of the materialized links as `id`, with its smallest reachable id as `component`."""
    if links.isEmpty():
        return links.select(
            F.col("src").alias("id"), F.col("dst").alias("component")
        ).limit(0)
    return snapshot(
        connected_components(Graph.from_edges(links.select("src", "dst"))).select(
            "id", "component"
        )
    )


def with_components(records: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `component_id` of each record's canonical id, `original`, given the links between canonical ids."""
    joined = salted_join(
        records,
        find_components(links).toDF("original", "component_id"),
        "original",
        "left",
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "original"))
