"""Near-duplicate vector search using NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Each vector keeps a list of the
nearest neighbours found so far. The lists are updated by comparing all pairs within *candidate groups* (the
`meeting` column), in blocks of bounded size. There are three kinds of group:

- LSH buckets hold vectors on the same side of a set of random hyperplanes, and initialize the lists. A label with
  more vectors has more buckets and gets more hash tables, to maintain the collision probability at the threshold.
- Neighbour groups hold a vector's neighbours and reverse neighbours, and are compared whenever one of them is new.
- Hub groups hold all vectors linked to a hub. A list that is saturated with links grows to hold them all, and its
  vector picks one of them as the hub, as do the other vectors in its cluster.

A recall audit compares a sample of the vectors with all rows. The search stops when the links have converged and the
audited recall is high enough. If they converge too early, new hyperplanes generate more candidates. Exact duplicates
are collapsed into one node, as are micro-clusters of nearly identical vectors (see `bundles`). All other links are
stored individually.

Candidate comparisons use vectors quantized to one byte per component, with an error bound. Ambiguous links are
verified against the full-precision vectors at the end, so quantization causes no false positives or false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite, uniform_hash
from tallyworks.llm.bundles import (
    BLOCK_SIZE,
    cosine_bounds,
    count_member_links,
    lsh_signatures,
    normalize_vectors,
    assign_micro_clusters,
)
from tallyworks.llm.records import deduplicate_by_id, with_components
from tallyworks.operators.skew import Lanes, salted_join
from tallyworks.tasks import rebatch, register_module_by_value
from tallyworks.workspace import snapshot

register_module_by_value(__name__)

# Base number of LSH hash tables, and the target bucket size when a table partitions the vectors of a label.
NUM_HASH_TABLES = 12
LSH_BUCKET_SIZE = 64

# More hyperplanes per table than this lower the collision probability, so tables are added to compensate.
BASE_DEPTH = 8

# Minimum fraction of vectors the audit samples, and the approximate rows on each side of a block comparison.
AUDIT_FRACTION = 1 / 50
AUDIT_BLOCK_SIZE = 2048

# Minimum number of linked vectors a sample needs to estimate recall.
MIN_AUDIT_SAMPLES = 50

# Candidate groups of equal size are processed together, in batches of up to about this many members.
MEMBERS_PER_BATCH = 1024

# The search has converged when at most this fraction of the linked vectors gained a link in an iteration.
CONVERGENCE_THRESHOLD = 0.001


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Vectors are linked when their cosine similarity is at least `threshold`.

    Each neighbour list holds `neighbours` entries in addition to its links. The audit samples about `audit_size`
    vectors or `AUDIT_FRACTION` of all vectors, whichever is larger.
    """

    threshold: float = 0.93
    neighbours: int = 5
    min_recall: float = 0.98
    audit_size: int = 1000
    max_iterations: int = 30
    seed: int = 0


DEFAULT_SEARCH_CONFIG = SearchConfig()


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of a near-duplicate search.

    `members` maps each `id` to its `n_links` and its canonical id, `original`: the smallest id among its exact
    duplicates or in its micro-cluster. `links` holds `src`/`dst` edges, in both directions, between canonical ids
    whose members are linked.

    `recall` is the mean fraction of candidate links found per audited canonical id, counting true links and those
    within rounding error of the threshold. It is `None` (unknown) if the audit is a sample in which fewer than
    `MIN_AUDIT_SAMPLES` canonical ids have a link.
    """

    members: DataFrame
    links: DataFrame
    recall: float | None


def find_near_duplicate_vectors(
    df: DataFrame,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return each key with its `n_links`, `component_id`, `kept` flag and `audited_recall`.

    `kept` marks the smallest key in each component. The recall is null if unknown. See `build_neighbour_graph` for
    which rows are left unlinked or dropped.
    """
    graph = build_neighbour_graph(df, search, key=key, vector=vector, label=label)
    clustered = with_components(graph.members, graph.links)
    is_kept = (F.col("id") == F.col("component_id")).alias("kept")
    recall = F.lit(graph.recall).cast("double").alias("audited_recall")
    return clustered.select(
        F.col("id").alias(key), "n_links", "component_id", is_kept, recall
    )


def build_neighbour_graph(
    df: DataFrame,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> NeighbourGraph:
    """Link vectors with the same label and dimension by their double-precision cosine similarity.

    A vector gets no links if its label is null, or if it is null, empty, zero or has a null or non-finite
    component. Rows with a null key are dropped, and duplicate keys resolve to the maximum row. Other columns are
    ignored. Raises `RuntimeError` if the audited recall is below `search.min_recall`.
    """
    input_cols = [
        F.col(key).cast("bigint").alias("id"),
        F.col(label).alias("label"),
        F.col(vector).alias("vector"),
    ]
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda x: x != 0)
    )
    space = F.xxhash64("label", F.size("vector"))
    digest = F.when(
        is_valid,
        F.struct(
            F.xxhash64(space, "vector").alias("a"),
            F.xxhash64("vector", space).alias("b"),
        ),
    )
    records = deduplicate_by_id(df.select(*input_cols)).withColumns(
        {"space": space, "digest": digest}
    )
    by_digest = records.dropna(subset="digest").groupBy("digest", "space")
    deduped = by_digest.agg(
        F.min("id").alias("id"),
        F.count("*").alias("weight"),
        F.first("vector").alias("vector"),
    )
    vectors, nodes = assign_micro_clusters(
        snapshot(deduped), search.threshold, search.seed
    )

    candidate_links, recall = _run_nn_descent(nodes, search)
    link_counts, links = _count_links(vectors, candidate_links, search)
    lanes = Lanes.from_counts(vectors.select("digest", "weight"))
    members = salted_join(
        records.select("id", "digest"), link_counts, "digest", "left", lanes
    ).select(
        "id",
        F.coalesce("node", "id").alias("original"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return NeighbourGraph(snapshot(members), links, recall)


def _count_links(
    vectors: DataFrame, candidate_links: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each vector's `digest`, `node` and `n_links`, and the verified links between nodes."""
    is_certain = F.col("least") >= search.threshold
    links, ambiguous = (
        candidate_links.filter(cond).select("src", "dst")
        for cond in (is_certain, ~is_certain)
    )
    weights = snapshot(vectors.groupBy("node").agg(F.sum("weight").alias("n")))
    neighbour_weights = salted_join(links, weights.toDF("dst", "n"), "dst").select(
        "src", "n"
    )
    degrees = (
        weights.union(neighbour_weights)
        .groupBy("node")
        .agg((F.sum("n") - 1).alias("n_links"))
    )
    link_counts = salted_join(
        vectors, degrees, "node", lanes=Lanes.from_counts(weights)
    )
    if not ambiguous.isEmpty():
        verified = snapshot(count_member_links(ambiguous, vectors, search.threshold))
        links = snapshot(links.union(verified.select("src", "dst").distinct()))
        link_counts = link_counts.join(
            verified.groupBy("id").agg(F.sum("n").alias("more")), "id", "left"
        )
        link_counts = link_counts.withColumn(
            "n_links", F.col("n_links") + F.coalesce("more", F.lit(0))
        )
    return link_counts.select("digest", "node", "n_links"), links


def _run_nn_descent(
    nodes: DataFrame, search: SearchConfig
) -> tuple[DataFrame, float | None]:
    """Return the candidate links between nodes and the audited recall.

    `least` and `cosine` are the lower and upper bounds on the cosine similarity between the two nodes' members.
    """
    audit = _RecallAudit(nodes, search)
    centroids = _estimate_centroids(nodes, search)
    edges, recall, has_stalled = None, 0.0, False
    for iteration in range(search.max_iterations):
        assignments = []
        if edges is None or (has_stalled and recall < search.min_recall):
            assignments.append(
                _assign_lsh_buckets(
                    nodes, centroids, search.threshold, (search.seed, iteration)
                )
            )
        if edges is not None:
            assignments += [
                _assign_neighbour_groups(edges, iteration, search),
                _assign_hub_groups(edges, iteration, search),
            ]
        proposed = _compare_candidate_groups(
            reduce(DataFrame.union, assignments), nodes, search
        ).withColumn("iteration", F.lit(iteration))
        edges = snapshot(
            _prune_neighbour_lists(
                proposed if edges is None else edges.drop("place").union(proposed),
                search,
            )
        )

        links = edges.filter(F.col("cosine") >= search.threshold)
        last_updated = links.groupBy("src").agg(F.max("iteration").alias("iteration"))
        num_linked, num_changed = last_updated.agg(
            F.count("*"), F.count_if(F.col("iteration") == iteration)
        ).first()
        recall = audit.recall(links)
        has_converged = (
            iteration > 0 and num_changed <= CONVERGENCE_THRESHOLD * num_linked
        )
        if has_converged and recall >= search.min_recall:
            break
        has_stalled |= has_converged
    if recall < search.min_recall:
        raise RuntimeError(
            f"the audited recall is only {recall:.3f} after {search.max_iterations} iterations"
        )
    return links, recall if audit.is_conclusive else None


class _RecallAudit:
    """Ground-truth link counts for a sample that scales with the table, from a blockwise brute-force comparison."""

    def __init__(self, nodes: DataFrame, search: SearchConfig):
        sample_fraction = max(AUDIT_FRACTION, search.audit_size / max(nodes.count(), 1))
        is_sampled = uniform_hash(search.seed, "id") < sample_fraction
        counts = {"asked_blocks": F.count_if(is_sampled), "other_blocks": F.count("*")}
        sizes = nodes.groupBy("space").agg(
            *[F.ceil(n / AUDIT_BLOCK_SIZE).alias(name) for name, n in counts.items()]
        )
        sized_nodes = salted_join(
            nodes, snapshot(sizes.filter(F.col("asked_blocks") > 0)), "space"
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            block = F.pmod(F.xxhash64("id", "space"), F.col(f"{side}_blocks"))
            other_blocks = F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            )
            return df.withColumns(
                {side: block, "is_asked": F.lit(side == "asked")}
            ).withColumn(other_side, other_blocks)

        tiled = assign_tiles(
            sized_nodes.filter(is_sampled), "asked", "other"
        ).unionByName(assign_tiles(sized_nodes, "other", "asked"))
        link_counts = tiled.groupBy("space", "asked", "other").applyInArrow(
            lambda tile: _count_exact_links(tile, search.threshold),
            "src bigint, n bigint",
        )
        self._truth = snapshot(
            link_counts.groupBy("src").agg(F.sum("n").alias("true_links"))
        )
        self.linked = self._truth.count()
        self.is_conclusive = sample_fraction >= 1 or self.linked >= MIN_AUDIT_SAMPLES

    def recall(self, links: DataFrame) -> float:
        """Return the sample recall, 1 if no links are missed. It generalizes to all rows only if `is_conclusive`."""
        recall_sum = (
            salted_join(links, self._truth, "src")
            .agg(F.sum(1 / F.col("true_links")))
            .first()[0]
        )
        return round((recall_sum or 0) / self.linked, 6) if self.linked else 1.0


def _estimate_centroids(
    nodes: DataFrame, search: SearchConfig
) -> dict[int, np.ndarray]:
    """Estimate the mean unit vector for each vector length, used to balance the LSH buckets."""
    sample = (
        nodes.orderBy(F.xxhash64("id", F.lit(search.seed)))
        .limit(search.audit_size)
        .toArrow()["vector"]
    )
    lengths = pc.list_value_length(sample).to_numpy()
    return {
        length: normalize_vectors(sample.filter(lengths == length)).mean(axis=0)
        for length in set(lengths.tolist())
    }


def _required_hash_tables(depth: int, threshold: float) -> int:
    """Return the number of hash tables needed with `depth` hyperplanes per table.

    The false negative rate for a pair at the threshold is kept no higher than at `BASE_DEPTH`.
    """
    if depth <= BASE_DEPTH:
        return NUM_HASH_TABLES if depth else 1
    collision_prob = np.clip(1 - math.acos(threshold) / math.pi, 0.5, 1 - 1e-9)
    return math.ceil(
        NUM_HASH_TABLES
        * math.log1p(-(collision_prob**BASE_DEPTH))
        / math.log1p(-(collision_prob**depth))
    )


def _assign_lsh_buckets(
    nodes: DataFrame,
    centroids: dict[int, np.ndarray],
    threshold: float,
    seed: tuple[int, int],
) -> DataFrame:
    """Assign each vector to one bucket per hash table. The hyperplanes pass through the estimated centroid."""
    depth = F.greatest(F.ceil(F.log2(F.count("*") / LSH_BUCKET_SIZE)), F.lit(0)).cast(
        "int"
    )
    depths = snapshot(nodes.groupBy("space").agg(depth.alias("depth")))
    max_depth = depths.agg(F.max("depth")).first()[0] or 0
    tables_by_depth = [
        _required_hash_tables(d, threshold) for d in range(max_depth + 1)
    ]
    signatures = lsh_signatures(
        F.col("vector"), F.col("depth"), max(tables_by_depth), seed, centroids
    )
    buckets = F.slice(signatures, 1, F.get(F.lit(tables_by_depth), F.col("depth")))
    bucketed = salted_join(nodes, depths, "space").select(
        "id", "space", F.posexplode(buckets).alias("set", "cell")
    )
    return bucketed.select(F.xxhash64("space", "set", "cell").alias("meeting"), "id")


def _assign_neighbour_groups(
    edges: DataFrame, iteration: int, search: SearchConfig
) -> DataFrame:
    """Group each vector's neighbours and reverse neighbours, if they changed in the previous iteration.

    An expanded list contributes only its nearest links and its below-threshold neighbours, which let the search
    reach beyond its cluster.
    """
    is_eligible = (F.col("place") <= search.neighbours) | (
        F.col("cosine") < search.threshold
    )
    nearest = edges.filter(is_eligible).select("src", "dst", "iteration")
    symmetric_edges = nearest.union(nearest.select("dst", "src", "iteration"))
    updated_nodes = (
        symmetric_edges.filter(F.col("iteration") == iteration - 1)
        .select("src")
        .distinct()
    )
    assignments = salted_join(symmetric_edges, updated_nodes, "src", "left_semi")
    return assignments.select(
        F.xxhash64("src").alias("meeting"), F.col("dst").alias("id")
    )


def _assign_hub_groups(
    edges: DataFrame, iteration: int, search: SearchConfig
) -> DataFrame:
    """Group all vectors linked to each hub.

    Each saturated list that grew in the previous iteration picks the linked vector with the lowest hash as its hub.
    """
    links = edges.filter(F.col("cosine") >= search.threshold)
    is_growing = (F.count("*") > search.neighbours) & (
        F.max("iteration") == iteration - 1
    )
    hub = F.when(is_growing, F.min_by("dst", F.xxhash64("dst", F.lit(iteration))))
    hubs = links.groupBy("src").agg(hub.alias("hub"))
    assignments = links.join(
        hubs.select(F.col("hub").alias("src")).distinct(), "src", "left_semi"
    )
    group_id = F.xxhash64("src", F.lit("hub")).alias("meeting")
    return assignments.select(group_id, F.col("dst").alias("id"))


def _compare_candidate_groups(
    assignments: DataFrame, nodes: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compare all pairs in each group. Large groups are split into blocks, with block pairs spread across tasks."""
    assignments = snapshot(assignments.distinct())
    large_groups = (
        assignments.groupBy("meeting")
        .agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    assignments = salted_join(
        assignments, snapshot(large_groups), "meeting", "left"
    ).fillna({"blocks": 1})
    assignments = salted_join(
        assignments.withColumn(
            "block", F.pmod(F.xxhash64("id", "meeting"), F.col("blocks"))
        ),
        nodes,
        "id",
    )
    block_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    tile = {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    tiled = (
        assignments.withColumn("partner", F.explode(block_ids))
        .withColumns(tile)
        .repartition("meeting", *tile)
    )
    members = F.collect_list(F.struct("id", "block", "radius", "vector")).alias(
        "members"
    )
    tiles = tiled.groupBy("meeting", "space", *tile).agg(members)
    return tiles.select("members").mapInArrow(
        partial(_compare_members, search=search),
        "src bigint, dst bigint, least double, cosine double",
    )


def _prune_neighbour_lists(edges: DataFrame, search: SearchConfig) -> DataFrame:
    """Keep all links and the nearest below-threshold neighbours of each `src`.

    Each edge has its rank, `place`, and the `iteration` in which it was first found.
    """
    bounds = [F.max(name).alias(name) for name in ("least", "cosine")]
    deduped = (
        edges.repartition("src")
        .groupBy("src", "dst")
        .agg(*bounds, F.min("iteration").alias("iteration"))
    )
    nearest_first = Window.partitionBy("src").orderBy(F.desc("cosine"), "dst")
    num_below_threshold = F.count_if(F.col("cosine") < search.threshold).over(
        nearest_first
    )
    ranked = deduped.withColumns(
        {"place": F.row_number().over(nearest_first), "misses": num_below_threshold}
    )
    return ranked.filter(F.col("misses") <= search.neighbours).drop("misses")


def _compare_members(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    proposed = (
        _propose_neighbours(groups, search)
        for batch in batches
        for groups in _batch_groups_by_shape(batch["members"])
    )
    return rebatch(proposed, BLOCK_SIZE**2)


def _batch_groups_by_shape(groups: pa.ListArray) -> Iterator[pa.ListArray]:
    """Yield small batches of candidate groups that have the same member count and vector length."""
    lengths = pc.list_element(groups, 0).field("vector").value_lengths()
    shapes, shape_ids = np.unique(
        np.column_stack([groups.value_lengths(), lengths]), axis=0, return_inverse=True
    )
    for shape_id, (group_size, _) in enumerate(shapes):
        indices = np.flatnonzero(shape_ids == shape_id)
        batch_size = max(1, MEMBERS_PER_BATCH // group_size)
        for start in range(0, len(indices), batch_size):
            yield groups.take(indices[start : start + batch_size])


def _propose_neighbours(groups: pa.ListArray, search: SearchConfig) -> pa.RecordBatch:
    """Return each member's links and nearest neighbours, within a single block or across a pair of blocks."""
    members = groups.flatten()
    ids, blocks, radii = (
        np.reshape(members.field(name), (len(groups), -1))
        for name in ("id", "block", "radius")
    )
    unit_vectors = normalize_vectors(members.field("vector")).reshape(*ids.shape, -1)
    cosines = unit_vectors @ unit_vectors.mT
    lower, upper = cosine_bounds(np.maximum(cosines, cosines.mT), radii, radii)
    sides = np.where(np.ptp(blocks, axis=1, keepdims=True) > 0, blocks, ids)
    upper[sides[:, :, None] == sides[:, None, :]] = -np.inf
    top_k_cutoff = np.sort(upper)[:, :, -min(search.neighbours, ids.shape[1]), None]
    group_idx, src, dst = selected = np.nonzero(
        upper >= np.clip(top_k_cutoff, -2, search.threshold)
    )
    endpoints = {"src": ids[group_idx, src], "dst": ids[group_idx, dst]}
    return pa.record_batch(
        {**endpoints, "least": lower[selected], "cosine": upper[selected]}
    )


def _count_exact_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the candidate link count `n` for each sampled node `src` in a tile, omitting nodes with none."""
    is_query, ids, radii = (
        tile[name].to_numpy() for name in ("is_asked", "id", "radius")
    )
    unit_vectors = normalize_vectors(tile["vector"])
    counts = np.zeros(len(tile), dtype=np.int64)
    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(~is_query)
    for start in range(0, len(queries), BLOCK_SIZE):
        block = queries[start : start + BLOCK_SIZE]
        _, upper = cosine_bounds(
            unit_vectors[block] @ unit_vectors[targets].T, radii[block], radii[targets]
        )
        counts[block] = ((upper >= threshold) & (ids[block, None] != ids[targets])).sum(
            axis=1
        )
    return pa.table({"src": ids[counts > 0], "n": counts[counts > 0]})
