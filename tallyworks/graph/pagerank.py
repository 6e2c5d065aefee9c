"""PageRank, for a fixed number of iterations or until convergence.

Each iteration joins the ranks to the edges and aggregates by destination. Partial aggregation before the shuffle
means a high-degree vertex receives only one row per task. Every vertex also gets a self-loop with a null `share`.
The self-loop keeps the vertex in the result without a second join, and lets several iterations run as a single
query between checkpoints.

Rank from dangling vertices (those with no outgoing edges) is not redistributed. The final ranks are normalized
to sum to the number of vertices.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.graph.property_graph import Graph
from tallyworks.operators.joins import RepeatedJoin, lookup_join
from tallyworks.operators.totals import with_global_aggregates
from tallyworks.workspace import checkpoint, checkpoint_with_metrics

ITERATIONS_PER_CHECKPOINT = 10

# Checkpoint more often when propagating deltas, since the query plan repeats each step once for every later step.
STEPS_PER_CHECKPOINT = 4


def pagerank(graph: Graph, iterations: int = 10, reset: float = 0.15) -> DataFrame:
    """Return each vertex `id` with its `pagerank` after a fixed number of iterations.

    Ranks start at 1. Each iteration sets a rank to `reset` plus `1 - reset` times the sum of incoming contributions.
    """
    _validate_reset_probability(reset)
    contribution = F.coalesce(
        (1 - reset) * F.col("rank") * F.col("share"), F.lit(reset)
    )
    target = F.col("dst").alias("src")
    new_rank = F.sum(contribution).alias("rank")
    with _build_transitions(graph) as transitions:
        ranks = _get_vertices(transitions).withColumn("rank", F.lit(1.0))
        for iteration in range(1, iterations + 1):
            ranks = transitions.join(ranks).groupBy(target).agg(new_rank)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint(ranks)
    return _normalize_ranks(ranks)


def pagerank_until_convergence(
    graph: Graph, tolerance: float = 0.01, reset: float = 0.15
) -> DataFrame:
    """Return each vertex `id` with its `pagerank`, iterating until no rank changes by more than `tolerance`.

    Ranks and deltas start at `reset`. Only vertices whose delta exceeds the tolerance are joined to the edges, so
    iterations get cheaper as ranks converge. The total delta decays by a factor of `1 - reset` per iteration, which
    guarantees convergence.
    """
    _validate_reset_probability(reset)
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    is_active = F.col("change") > tolerance
    propagated_delta = ((1 - reset) * F.sum(F.col("change") * F.col("share"))).alias(
        "change"
    )
    last_delta = F.sum(
        F.when(F.col("step") == STEPS_PER_CHECKPOINT, F.col("change"))
    ).alias("change")

    with _build_transitions(graph) as transitions:
        deltas = _get_vertices(transitions).withColumn("change", F.lit(reset))
        rank_increments = [deltas.toDF("src", "rank")]
        while True:
            step_deltas = []
            for step in range(1, STEPS_PER_CHECKPOINT + 1):
                messages = transitions.join(deltas.filter(is_active)).filter(
                    F.col("share").isNotNull() & F.col("dst").isNotNull()
                )
                deltas = messages.groupBy(F.col("dst").alias("src")).agg(
                    propagated_delta
                )
                step_deltas.append(deltas.withColumn("step", F.lit(step)))
            delta_totals = (
                reduce(DataFrame.union, step_deltas)
                .groupBy("src")
                .agg(F.sum("change").alias("rank"), last_delta)
            )
            state, metrics = checkpoint_with_metrics(
                delta_totals, active=F.count_if(is_active)
            )
            rank_increments.append(state.select("src", "rank"))
            if not metrics["active"]:
                break
            deltas = state.select("src", "change")
    return _normalize_ranks(
        reduce(DataFrame.union, rank_increments)
        .groupBy("src")
        .agg(F.sum("rank").alias("rank"))
    )


def _validate_reset_probability(reset: float) -> None:
    if not 0 < reset <= 1:
        raise ValueError("the reset probability must be above 0 and at most 1")


def _build_transitions(graph: Graph) -> RepeatedJoin:
    """Build the transition probability (`share`) for each adjacent pair, plus a null-share self-loop per vertex."""
    pairs = graph.pairs()
    out_degrees = pairs.groupBy("src").agg(F.sum("parallel").alias("out_degree"))
    probability = (F.col("parallel") / F.col("out_degree")).alias("share")
    transitions = lookup_join(pairs, out_degrees, "src").select(
        "src", "dst", probability
    )
    return RepeatedJoin(
        transitions.union(graph.vertices.select("id", "id", F.lit(None))), "src"
    )


def _get_vertices(transitions: RepeatedJoin) -> DataFrame:
    return transitions.rows.filter(F.col("share").isNull()).select("src")


def _normalize_ranks(ranks: DataFrame) -> DataFrame:
    normalized_rank = (F.col("rank") / F.col("mean")).alias("pagerank")
    return with_global_aggregates(ranks, mean=F.avg("rank")).select(
        F.col("src").alias("id"), normalized_rank
    )
