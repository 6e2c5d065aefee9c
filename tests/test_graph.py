"""Test graph algorithms against hand-computed results on a small graph and brute force on random graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallyworks.graph import components
from tallyworks.graph.components import connected_components
from tallyworks.graph.pagerank import pagerank, pagerank_until_convergence
from tallyworks.graph.paths import (
    landmark_distances,
    shortest_paths,
    with_distance_maps,
)
from tallyworks.graph.property_graph import Graph
from tallyworks.graph.triangles import triangle_counts
from tallyworks.operators import joins
from tallyworks.operators.skew import Lanes
from tallyworks.session import scoped_settings
from tallyworks.sources.tables import create_inline_table
from tests.support import assert_same_rows, collect_sorted_rows

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def village(spark):
    """A triangle p-q-r, a path r-s-t with parallel edges, a self-loop, an isolated vertex and dangling edges."""
    vertices = [("p", 40), ("q", 35), ("r", 20), ("s", 50), ("t", None), ("u", 70)]
    friends = ["pq", "qr", "rp", "st", "px", "xt"]
    follows = ["rs", "st", "tt"]
    edges = [(*endpoints, "friend") for endpoints in friends] + [
        (*endpoints, "follow") for endpoints in follows
    ]
    return Graph(
        create_inline_table(spark, vertices, "id string, age int"),
        create_inline_table(spark, edges, "src string, dst string, kind string"),
    )


@pytest.fixture(params=["small", "as if large"])
def tangle(request, spark, monkeypatch):
    """A random graph with a hub, self-loops, parallel edges, sinks, a chain, isolated vertices and 64-bit IDs.

    The second variant forces the large-graph code paths: no broadcast joins, many partitions and key salting.
    """
    rng = random.Random(request.param)
    ids = rng.sample(range(-(2**40), 2**40), 70)
    edges = [(rng.choice(ids[:30]), rng.choice(ids[:40])) for _ in range(70)]
    edges += [(ids[0], neighbor) for neighbor in ids[:35]] + [
        (neighbor, ids[0]) for neighbor in ids[10:30]
    ]
    edges += (
        edges[:10]
        + list(pairwise([*ids[40:54], ids[5], ids[12]]))
        + list(pairwise(ids[54:66]))
    )
    graph = Graph(
        create_inline_table(spark, zip(ids), "id bigint"),
        create_inline_table(spark, [*edges, (ids[1], 3)], "src bigint, dst bigint"),
    )
    simulate_large = request.param != "small"
    if simulate_large:
        monkeypatch.setattr(joins, "MAX_PARTITION_ROWS", 30)
        monkeypatch.setattr(components, "CHUNK_EDGES", 4)
    with scoped_settings(
        spark,
        (
            LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
            if simulate_large
            else {}
        ),
    ):
        yield graph, ids, edges


def normalize_ranks(ranks: dict) -> list[tuple]:
    return [
        (vertex, rank * len(ranks) / sum(ranks.values()))
        for vertex, rank in ranks.items()
    ]


def propagate_values(values: dict, edges: list) -> Counter:
    out_degree = Counter(src for src, _ in edges)
    contributions = Counter()
    for src, dst in edges:
        contributions[dst] += 0.85 * values.get(src, 0) / out_degree[src]
    return contributions


def reference_distances_to(target, edges: list) -> dict:
    distances = {target: 0}
    while frontier := {
        src: distances[dst] + 1
        for src, dst in edges
        if dst in distances and src not in distances
    }:
        distances |= frontier
    return distances


def test_degrees_and_weights(village):
    assert collect_sorted_rows(village.degrees()) == [
        ("p", 1, 1),
        ("q", 1, 1),
        ("r", 1, 2),
        ("s", 1, 2),
        ("t", 3, 1),
    ]
    weights = [
        ("p", 1.0),
        ("q", 1.0),
        ("r", 0.5),
        ("r", 0.5),
        ("s", 0.5),
        ("s", 0.5),
        ("t", 1.0),
    ]
    assert collect_sorted_rows(village.weighted_edges(), "src", "weight") == weights


def test_subgraphs(village):
    subgraph = village.filter_vertices("age > 30").filter_edges("kind = 'friend'")
    assert collect_sorted_rows(subgraph.vertices, "id") == [
        ("p",),
        ("q",),
        ("s",),
        ("u",),
    ]
    assert collect_sorted_rows(subgraph.drop_isolated().vertices, "id") == [
        ("p",),
        ("q",),
    ]
    assert collect_sorted_rows(subgraph.edges) == [("p", "q", "friend")]
    assert (
        "".join(
            row[0]
            for row in collect_sorted_rows(Graph.from_edges(village.links).vertices)
        )
        == "pqrstx"
    )


def test_components_triangles_and_distance_maps(spark, village):
    assert collect_sorted_rows(connected_components(village)) == [
        *[(vertex, "p", 5) for vertex in "pqrst"],
        ("u", "u", 1),
    ]
    assert dict(collect_sorted_rows(triangle_counts(village))) == {
        "p": 1,
        "q": 1,
        "r": 1,
        "s": 0,
        "t": 0,
        "u": 0,
    }
    distances_df = with_distance_maps(
        village, create_inline_table(spark, zip("ptx"), "id string")
    ).select("id", "distances")
    expected = {
        "p": {"p": 0, "t": 4},
        "q": {"p": 2, "t": 3},
        "r": {"p": 1, "t": 2},
        "s": {"t": 1},
        "t": {"t": 0},
        "u": {},
    }
    assert dict(distances_df.collect()) == expected


@pytest.mark.parametrize(
    ("starts", "targets", "max_hops", "expected"),
    [
        ("p", "t", 4, [("pqrst", "follow"), ("pqrst", "friend")]),
        ("p", "t", 3, []),
        ("pr", "sq", 10, [("pq", "friend"), ("rs", "follow")]),
        ("pq", "qr", 0, [("q", None)]),
        ("s", "p", 10, []),
        ("x", "t", 10, []),
    ],
)
def test_shortest_paths_match_hand_computed_results(
    village, starts, targets, max_hops, expected
):
    paths_df = shortest_paths(
        village, F.col("id").isin(*starts), F.col("id").isin(*targets), max_hops
    )
    assert (
        collect_sorted_rows(
            paths_df.select(
                F.array_join("vertices.id", ""),
                F.try_element_at("edges.kind", F.lit(-1)),
            )
        )
        == expected
    )


def test_shortest_paths_match_brute_force(tangle):
    graph, ids, edges = tangle
    starts, targets = ids[51:53], ids[30:40]
    walks = [[start] for start in starts]
    while not any(walk[-1] in targets for walk in walks):
        walks = [
            [*walk, dst] for walk in walks for src, dst in edges if src == walk[-1]
        ]
        assert walks
    paths_df = shortest_paths(
        graph, F.col("id").isin(starts), F.col("id").isin(targets)
    )
    assert_same_rows(
        collect_sorted_rows(paths_df, "vertices.id", "hops"),
        [(walk, len(walk) - 1) for walk in walks if walk[-1] in targets],
    )


def test_landmark_distances_match_brute_force(spark, tangle):
    graph, ids, edges = tangle
    landmarks = [ids[5], ids[65], ids[69]]
    expected = [
        (vertex, landmark, hops)
        for landmark in landmarks
        for vertex, hops in reference_distances_to(landmark, edges).items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            landmark_distances(
                graph, create_inline_table(spark, zip(landmarks), "id bigint")
            )
        ),
        expected,
    )


def test_connected_components_match_brute_force(tangle):
    graph, ids, edges = tangle
    reachable = {
        vertex: reference_distances_to(vertex, edges + [edge[::-1] for edge in edges])
        for vertex in ids
    }
    assert_same_rows(
        collect_sorted_rows(connected_components(graph)),
        [(v, min(members), len(members)) for v, members in reachable.items()],
    )


def test_triangle_counts_match_brute_force(tangle):
    graph, ids, edges = tangle
    undirected_edges = set(map(frozenset, edges))
    triangles = [
        triple
        for triple in combinations(ids, 3)
        if all(frozenset(pair) in undirected_edges for pair in combinations(triple, 2))
    ]
    assert triangles
    assert_same_rows(
        collect_sorted_rows(triangle_counts(graph)),
        [(v, sum(v in triple for triple in triangles)) for v in ids],
    )


def test_fixed_iteration_pagerank_matches_brute_force(tangle):
    graph, ids, edges = tangle
    ranks = dict.fromkeys(ids, 1.0)
    for _ in range(12):
        contributions = propagate_values(ranks, edges)
        ranks = {vertex: 0.15 + contributions[vertex] for vertex in ids}
    assert_same_rows(
        collect_sorted_rows(pagerank(graph, iterations=12)), normalize_ranks(ranks)
    )


def test_converged_pagerank_matches_brute_force(tangle):
    graph, ids, edges = tangle
    ranks, deltas = Counter(), dict.fromkeys(ids, 0.15)
    while any(deltas.values()):
        ranks.update(deltas)
        deltas = propagate_values(
            {vertex: delta for vertex, delta in deltas.items() if delta > 0.02}, edges
        )
    assert_same_rows(
        collect_sorted_rows(pagerank_until_convergence(graph, tolerance=0.02)),
        normalize_ranks(ranks),
    )


def test_long_chain_converges_in_few_contractions(spark, monkeypatch):
    seeds = []
    choose_leaders = components._choose_leaders
    monkeypatch.setattr(
        components,
        "_choose_leaders",
        lambda *args, seed: seeds.append(seed) or choose_leaders(*args, seed),
    )
    chain = Graph.from_edges(
        spark.range(5000).select(
            F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
        )
    )
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(
            connected_components(chain).drop("id").distinct()
        ) == [(0, 5001)]
    assert 2 < len(seeds) < 20


def test_multi_partition_star_converges_in_one_contraction(spark, checkpointed_plans):
    star = Graph.from_edges(spark.range(1, 2000).selectExpr("id src", "0L dst"))
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(
            connected_components(star).drop("id").distinct()
        ) == [(0, 2000)]
    assert sum("MapInArrow" in plan for plan in checkpointed_plans) == 1


def test_large_partition_is_contracted_in_bounded_chunks_grouped_by_vertex(
    spark, monkeypatch, most
):
    vertex_visits = spark.sparkContext.accumulator(0)

    def leaders_spy(edges, original_leaders=components._leaders):
        most.add(edges.nbytes)
        vertex_visits.add(len(edges["src"].unique()))
        return original_leaders(edges)

    monkeypatch.setattr(components, "_leaders", leaders_spy)
    star_edges_df = spark.range(400_000).selectExpr("-1 - id % 1000 src", "id dst")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        leaders_pdf = components._choose_leaders(
            star_edges_df, Lanes(["id"], {}), seed=0
        ).toPandas()
    assert len(leaders_pdf) == 401_000 and 1000 <= leaders_pdf.leader.nunique() < 1005
    assert 0 < most.value < 10 * 2**20 and vertex_visits.value < 401_005


@pytest.mark.parametrize("arguments", [{"tolerance": 0}, {"reset": 0}, {"reset": 1.5}])
def test_pagerank_rejects_parameters_that_prevent_convergence(village, arguments):
    with pytest.raises(ValueError):
        pagerank_until_convergence(village, **arguments)
