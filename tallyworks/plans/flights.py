"""Jobs that model the flight network as a graph of airports.

A trip is a flight with both an origin and a destination code; parallel edges and self-loops are kept. Airports are
keyed by code and derived from both origins and destinations, so every edge endpoint is a vertex.
"""

import logging
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.graph.pagerank import pagerank
from tallyworks.graph.property_graph import Graph
from tallyworks.operators.ranking import top_k, with_global_row_number
from tallyworks.operators.totals import row_count_subquery
from tallyworks.sources.catalog import DEFAULT_NAMESPACE, Namespace
from tallyworks.sources.delimited import read_csv_text
from tallyworks.sources.storage import Storage
from tallyworks.sources.tables import read_table

log = logging.getLogger(__name__)


def trips(flights: DataFrame) -> DataFrame:
    """Return the trips as edges from `src` to `dst`, with their origin and destination airport IDs."""
    return _to_edges(flights).filter("is_trip").drop("is_trip")


def airports(edges: DataFrame) -> DataFrame:
    """Return one vertex per airport code in `edges`, with the minimum `airport_id` for that code."""
    origin = F.struct(
        F.col("src").alias("id"), F.col("origin_airport_id").alias("airport_id")
    )
    destination = F.struct(
        F.col("dst").alias("id"), F.col("dest_airport_id").alias("airport_id")
    )
    # min() on a string column needs a sort aggregate, so deduplicate with a hash aggregate first to shrink its input.
    endpoints = edges.select(F.inline(F.array(origin, destination))).distinct()
    return endpoints.groupBy("id").agg(F.min("airport_id").alias("airport_id"))


def flight_graph_build(
    spark: SparkSession,
    data_dir: str,
    *,
    line_breaks: bool = False,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Build the `airports` and `trips` tables from `flights.csv`; return the airports with table and input row counts.

    All columns are read as strings to preserve leading zeros in airport IDs. The file is parsed only once: flights
    missing an airport code go to a separate partition, and the input count is taken from the written data.
    """
    flagged_edges = _to_edges(
        read_csv_text(spark, f"{data_dir}/flights.csv", line_breaks=line_breaks)
    )
    store = Namespace(spark, namespace)
    trips_dir = store.new_folder("trips")
    flagged_edges.write.partitionBy("is_trip").parquet(trips_dir)
    flights = spark.read.schema(flagged_edges.schema).parquet(trips_dir)
    Storage(spark).make_folder(f"{trips_dir}/is_trip=true")
    edges = store.point(
        "trips", f"{trips_dir}/is_trip=true", flagged_edges.drop("is_trip").schema
    )
    vertices = store.replace("airports", airports(edges))
    return vertices.select(
        F.col("id").alias("airport"),
        "airport_id",
        row_count_subquery(vertices).alias("airport_count"),
        row_count_subquery(edges).alias("trip_count"),
        row_count_subquery(flights).alias("input_count"),
    )


def flight_routes_from_hub(
    spark: SparkSession, data_dir: str, *, hub: str = "DFW"
) -> DataFrame:
    """Rank the destinations served from `hub` by trip count."""
    departures = _build_flight_graph(spark, data_dir).edges.filter(F.col("src") == hub)
    routes = departures.groupBy(F.col("dst").alias("dest")).agg(
        F.count("*").alias("trips")
    )
    return with_global_row_number(routes, [F.desc("trips"), "dest"]).withColumn(
        "place", F.col("place").cast("int")
    )


def flight_degrees(
    spark: SparkSession, data_dir: str, *, busiest: int = 5
) -> DataFrame:
    """Return the in-degree (arrivals) and out-degree (departures) per airport, ranking the busiest by each."""
    degrees = (
        _build_flight_graph(spark, data_dir)
        .degrees()
        .withColumnRenamed("id", "airport")
    )
    report = degrees
    for degree_col, rank_col in (
        ("in_degree", "in_place"),
        ("out_degree", "out_place"),
    ):
        top_airports = top_k(
            degrees.filter(F.col(degree_col) > 0),
            busiest,
            [F.desc(degree_col), "airport"],
            rank_col,
        )
        # Join on all columns to keep the three `degrees` subplans identical, so Spark reuses a single scan.
        report = report.join(top_airports, degrees.columns, "left")
    return report


def flight_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, reported: int = 10
) -> DataFrame:
    """Compute the PageRank of every airport and log the top-ranked airports."""
    ranks = pagerank(
        _build_flight_graph(spark, data_dir), iterations
    ).withColumnRenamed("id", "airport")
    top_airports = ranks.orderBy(F.desc("pagerank"), "airport").take(reported)
    log.info(
        "airports of highest rank: %s",
        ", ".join(f"{airport} {rank:.3f}" for airport, rank in top_airports),
    )
    return ranks


def _to_edges(flights: DataFrame) -> DataFrame:
    edges = flights.withColumnsRenamed({"origin": "src", "dest": "dst"})
    has_codes = [
        F.col(endpoint).isNotNull() & (F.col(endpoint) != "")
        for endpoint in ("src", "dst")
    ]
    return edges.select(
        "src",
        "dst",
        "origin_airport_id",
        "dest_airport_id",
        and_(*has_codes).alias("is_trip"),
    )


def _build_flight_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_edges(trips(read_table(spark, data_dir, "flights")))
