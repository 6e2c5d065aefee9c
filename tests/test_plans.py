"""Check the physical plan properties that jobs need in order to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tallyworks.graph import components
from tallyworks.graph.pagerank import pagerank
from tallyworks.graph.paths import landmark_distances, shortest_paths
from tallyworks.graph.property_graph import Graph, edge_endpoints
from tallyworks.graph.triangles import triangle_counts
from tallyworks.operators import joins
from tallyworks.operators.joins import RepeatedJoin, lookup_join
from tallyworks.operators.skew import Lanes
from tallyworks.plans import all_jobs
from tallyworks.session import get_parallelism, scoped_settings
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    get_final_plan,
    max_partition_rows,
    collect_sorted_rows,
    sample_dir,
    shuffles_cached_table,
)

JOBS = all_jobs()

# These settings make Spark plan a few thousand rows as it would plan billions under the defaults.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def get_job_plan(spark, name: str) -> str:
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_final_plan(JOBS[name](spark, sample_dir("sf0.001")))


@pytest.fixture
def hub_links(spark):
    """Skewed edges: one third have source vertex 1 and another third have destination vertex 2."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) src", "if(id % 3 = 1, 2, id) dst"
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("movies_by_tag", "StringStartsWith(tag,math)"),
        ("crime_genre_ratings", "StringContains(genres,Crim)"),
        (
            "listings_under_price",
            "EqualTo(address.market,New York), LessThan(price,500.00)",
        ),
        (
            "cells_scan_range",
            "EqualTo(store_table,customer), GreaterThanOrEqual(row_key,t)",
        ),
        ("cells_select_columns", "EqualTo(qualifier,url)"),
        ("race_key_lookup", "In(race_rank, [0,1,3])"),
        ("race_live_rows", "LessThanOrEqual(written_at,"),
        ("review_tokens", "EqualTo(file_name,reviews)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(
            r"PushedFilters: (.*), ReadSchema", get_job_plan(spark, name)
        )
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_rated_titles", "movie_id:bigint,rating:double"),
        ("z_word_mean_length", "text:string"),
        ("listings_countries", "address:struct<country:string>"),
        ("flight_degrees", "origin:string,dest:string"),
    ],
)
def test_unused_columns_are_pruned(spark, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_job_plan(spark, name)


@pytest.mark.parametrize(
    "name",
    [
        "ratings_by_tag",
        "user_rating_lists",
        "long_word_vocabulary",
        "approx_frequent_entities",
        "plot_search",
        "listings_count_and_first",
        "cells_student_activity",
        "car_train_test_split",
        "classifier_metrics",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow",
        get_job_plan(spark, name),
    )


def test_top_rated_titles_aggregates_before_join_and_avoids_full_sort(spark):
    operators = re.findall(
        r"TakeOrderedAndProject|HashJoin|Exchange hash|partial_avg|Sort ",
        get_job_plan(spark, "top_rated_titles"),
    )
    assert operators == [
        "TakeOrderedAndProject",
        "HashJoin",
        "Exchange hash",
        "partial_avg",
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [("best_and_worst_rated", "ratings"), ("flight_degrees", "flights")],
)
def test_reused_table_is_scanned_once(spark, name, table):
    assert get_job_plan(spark, name).count(f"/{table}.parquet") == 1


def test_json_parsing_and_regex_extraction_run_once(spark):
    plan = get_job_plan(spark, "approx_frequent_entities")
    assert plan.count("from_json") == plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["cells_latest", "race_live_rows", "race_filter_non_key"]
)
def test_old_versions_are_dropped_before_the_only_shuffle(spark, name):
    assert re.findall(r"Exchange|(?<=, 1, )Partial", get_job_plan(spark, name)) == [
        "Exchange",
        "Partial",
    ]


def test_lookup_join_enables_skew_optimization_against_own_aggregate(spark, hub_links):
    degrees_df = hub_links.groupBy("src").count()
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" not in get_final_plan(hub_links.join(degrees_df, "src"))
        assert "skew=true" in get_final_plan(lookup_join(hub_links, degrees_df, "src"))


def test_all_weighted_edge_joins_are_skew_optimized(spark, hub_links):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(Graph(spark.range(90_000), hub_links).weighted_edges())
    assert plan.count("Join(skew=true)") == plan.count("Join") > 0


def test_repeated_join_shuffles_only_the_uncached_side(spark, hub_links, monkeypatch):
    monkeypatch.setattr(joins, "MAX_PARTITION_ROWS", 5000)
    with scoped_settings(spark, LARGE_DATA_SETTINGS), RepeatedJoin(
        hub_links, "src"
    ) as repeated_join:
        plan = get_final_plan(repeated_join.join(spark.range(500).toDF("src")))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_repeated_join_respects_broadcast_threshold(spark):
    def is_broadcast(text_length: int) -> bool:
        df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), text_length))
        with RepeatedJoin(df, "id") as repeated_join:
            return "InMemoryTableScan" not in get_final_plan(
                repeated_join.join(spark.range(5))
            )

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert is_broadcast(10) and not is_broadcast(1000)


@pytest.mark.parametrize("with_hub", [False, True])
def test_pagerank_iterations_never_shuffle_cached_edges(
    spark, hub_links, monkeypatch, checkpointed_plans, with_hub
):
    monkeypatch.setattr(joins, "MIN_PARTITION_ROWS", 20_000)
    with scoped_settings(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.shuffle.partitions": str(8 * get_parallelism(spark))},
    ):
        pagerank(
            Graph.from_edges(hub_links if with_hub else hub_links.filter("src != 1")),
            iterations=10,
        )
    loop_plan = checkpointed_plans[-1]
    assert (
        loop_plan.count("InMemoryTableScan") >= 10
        and ("_lane" in loop_plan) == with_hub
    )
    assert not shuffles_cached_table(loop_plan)


def test_shuffles_cached_table_detects_repartition(spark):
    cached_df = spark.range(9).persist()
    assert shuffles_cached_table(
        get_final_plan(cached_df.filter("id > 1").repartition(3, "id"))
    )
    cached_df.unpersist()


def test_landmark_search_shuffles_only_frontier_rows(
    spark, monkeypatch, checkpointed_plans
):
    monkeypatch.setattr(joins, "MIN_PARTITION_ROWS", 30)
    chain = Graph(spark.range(61), spark.range(60).selectExpr("id + 1 src", "id dst"))
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(landmark_distances(chain, spark.range(1))) == [
            (vertex, 0, vertex) for vertex in range(61)
        ]
    assert checkpointed_plans[-1].count(
        "ENSURE_REQUIREMENTS"
    ) == 2 and not shuffles_cached_table(checkpointed_plans[-1])


def test_connected_components_salts_hot_keys_without_aqe(spark):
    star_edges_df = spark.range(1, 9000, numPartitions=4).selectExpr("0L src", "id dst")
    with scoped_settings(
        spark,
        NO_BROADCAST_OR_COALESCE_SETTINGS | {"spark.sql.adaptive.enabled": "false"},
    ):
        leaders_df = spark.range(9).selectExpr("id", "id + 1 leader")
        assert (
            max_partition_rows(
                components._relabel_vertices(star_edges_df, "src", leaders_df).filter(
                    "src > 0"
                )
            )
            < 3000
        )
        assert (
            max_partition_rows(
                components._partition_by_vertex(
                    star_edges_df, Lanes.of(edge_endpoints(star_edges_df), ["id"])
                )
            )
            < 3000
        )
        components_df = components.connected_components(Graph.from_edges(star_edges_df))
        assert "_lane" in get_final_plan(components_df)
        assert collect_sorted_rows(components_df) == [
            (vertex, 0, 9000) for vertex in range(9000)
        ]


def test_shortest_path_and_triangle_joins_salt_hot_keys(
    spark, hub_links, checkpointed_plans
):
    star = Graph(spark.range(90_000), hub_links, closed=True)
    chain_edges_df = spark.range(0, 90_000, 3).selectExpr("id src", "id + 3 dst")
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert "_lane" in get_final_plan(
            triangle_counts(Graph.from_edges(hub_links.union(chain_edges_df)))
        )
        assert "_lane" in get_final_plan(
            shortest_paths(star, F.col("id") % 3 == 1, F.col("id") == 2)
        )
        assert "_lane" in checkpointed_plans[-1]
