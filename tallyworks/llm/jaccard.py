"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Follows Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012). Shingles are sorted by ascending
document frequency. If two sets meet an overlap threshold, their first common shingle falls within a short *prefix*
of each, and their first m within prefixes that are m - 1 longer. m is chosen per document, trading the cost of a
longer prefix against the candidates it is expected to prune before verification.

1. Deduplicate identical texts, and prune documents whose prefix shingles appear in no other document.
2. Join on prefix shingles to generate candidate pairs, filter them on the extended prefixes, and verify the
   remaining pairs on the full shingle sets.
3. A *dense bucket* of near duplicates would produce quadratically many pairs. To avoid this, compare each member
   with the bucket's center first, so the join can skip already connected documents without enumerating their pairs.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import let, evaluate_once
from tallyworks.graph.property_graph import edge_endpoints
from tallyworks.llm.records import (
    find_components,
    has_duplicate_keys,
    deduplicate_by_id,
    with_components,
    with_canonical_ids,
)
from tallyworks.llm.shingles import count_singleton_shingles, build_shingle_sets
from tallyworks.llm.text import WORD_PATTERN, sanitize_text
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.operators.skew import Lanes, unique_column_name, salted_join
from tallyworks.workspace import snapshot

MAX_MATCHES = 16

# A bucket is dense when more than this many documents share its prefix shingle.
CROWD_SIZE = 16


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts are similar if their `width`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return F.floor(size * (100 - self.percent) / 100)

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for two sets of these sizes to meet the similarity threshold."""
        return F.ceil((size + other_size) * self.percent / (100 + self.percent))


DEFAULT_SIMILARITY = JaccardConfig()


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each integer key with `n_shingles` and `component_id`, the smallest key in its connected component.

    Null texts and texts without words have no shingles and match nothing. Rows with a null key are dropped, and
    duplicate keys are resolved by keeping the greatest text. Other columns are ignored.
    """
    members, profiles = _prepare_shingle_profiles(docs, similarity, key, text)
    seed_edges = snapshot(_verified(_pair_with_centres(profiles), profiles, similarity))
    new_edges = snapshot(
        _verified(
            _find_candidate_pairs(profiles, find_components(seed_edges), similarity),
            profiles,
            similarity,
        )
    )
    clustered = with_components(members, seed_edges.union(new_edges))
    return clustered.select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (`src`, `dst`, `jaccard`) and a mapping from key to `original`.

    Pairs use the canonical key (`original`), the smallest among identical texts. Unlike clustering, this outputs
    one row per pair of distinct near duplicates. Nulls and duplicate keys are handled as in `cluster_near_duplicates`.
    """
    members, profiles = _prepare_shingle_profiles(docs, similarity, key, text)
    empty_components = profiles.select("id", F.col("id").alias("component")).limit(0)
    edges = _verified(
        _find_candidate_pairs(profiles, empty_components, similarity),
        profiles,
        similarity,
    )
    return edges, members.select(F.col("id").alias(key), "original")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep the row with the smallest key in each cluster, with all its columns. Rows with a null key are all kept."""
    clusters = cluster_near_duplicates(docs, similarity, key=key, text=text)
    duplicates = snapshot(
        clusters.filter(F.col(key) != F.col("component_id")).select(key)
    )
    deduped = docs.join(duplicates, docs[key] == duplicates[key], "left_anti")
    has_key = F.col(key).isNotNull()
    if not has_duplicate_keys(docs.filter(has_key), key):
        return deduped
    rank_col = unique_column_name("_place", docs)
    return (
        top_n_per_group(deduped.filter(has_key), [key], 1, [F.desc(text)], rank_col)
        .drop(rank_col)
        .union(deduped.filter(~has_key))
    )


def _prepare_shingle_profiles(
    docs: DataFrame, similarity: JaccardConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return every `id` with its `original` and `size`, and the profiles of canonical documents that may match."""
    texts = deduplicate_by_id(
        docs.select(
            F.col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
        )
    )
    digest = F.when(
        F.col("text").rlike(WORD_PATTERN), F.unhex(F.sha2("text", 256))
    ).alias("digest")
    digests = snapshot(
        texts.select("id", digest, F.octet_length("text").alias("bytes"))
    )
    counts = snapshot(
        count_singleton_shingles(
            texts, similarity.width, digests.agg(F.sum("bytes")).first()[0] or 0
        )
    )
    members = with_canonical_ids(digests).join(counts, "id", "left").fillna({"size": 0})
    members = snapshot(members.select("id", "original", "size", "lone"))

    is_candidate = (F.col("id") == F.col("original")) & (
        F.col("lone") <= similarity.slack(F.col("size"))
    )
    candidate_ids = snapshot(members.filter(is_candidate).select("id"))
    shingle_sets = snapshot(
        build_shingle_sets(
            texts.join(candidate_ids, "id", "left_semi"), similarity.width
        )
    )
    return members, snapshot(_build_prefix_profiles(shingle_sets, similarity))


def _build_prefix_profiles(
    shingle_sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Compute each set's `shared` shingles (rarest first), required `matches` and corresponding `prefix`.

    Singleton shingles, which appear in no other set, sort first and are stored only as the count `lone`. `basic`
    is the number of shared shingles in the prefix for a single match.
    """
    postings = shingle_sets.select(
        "id",
        F.size("tokens").cast("bigint").alias("size"),
        F.explode("tokens").alias("token"),
    )
    doc_freqs = snapshot(postings.groupBy("token").count().filter(F.col("count") > 1))
    shared = salted_join(
        postings, doc_freqs, "token", lanes=Lanes.from_counts(doc_freqs)
    ).repartition("id")
    ordered = shared.groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ordered")
    )

    n_singletons = F.col("size") - F.size("ordered")
    with_counts = ordered.withColumns(
        {
            "lone": n_singletons,
            "basic": (similarity.slack(F.col("size")) + 1 - n_singletons).cast("int"),
        }
    )
    profiles = with_counts.filter(F.col("basic") > 0).withColumn(
        "matches", _optimal_match_count(F.col("ordered.count"))
    )
    prefix = F.slice("ordered.token", 1, F.col("basic") + F.col("matches") - 1).alias(
        "prefix"
    )
    return profiles.select(
        "id",
        "size",
        "lone",
        "basic",
        "matches",
        prefix,
        F.col("ordered.token").alias("shared"),
    )


def _optimal_match_count(doc_freqs: Column) -> Column:
    """Choose the number of prefix matches that minimizes the estimated shingle comparisons.

    Every other document containing a basic prefix shingle is a potential candidate and costs one prefix comparison.
    Passing the filter takes m of the extended prefix's postings, so at most postings / m need a full set comparison.
    """

    def count_postings(matches: Column | int) -> Column:
        prefix_freqs = F.slice(doc_freqs, 1, F.col("basic") + matches - 1)
        return F.aggregate(prefix_freqs, F.lit(0.0), lambda acc, count: acc + count - 1)

    def estimate_cost(n_candidates: Column, matches: Column) -> Column:
        cost = n_candidates * (F.col("basic") + matches - 1) + count_postings(
            matches
        ) / matches * F.size(doc_freqs)
        return F.struct(cost.alias("cost"), matches.alias("matches"))

    match_counts = F.sequence(
        F.lit(1), F.least(F.lit(MAX_MATCHES), F.size(doc_freqs) - F.col("basic") + 1)
    )
    costs = let(
        count_postings(1),
        lambda n_candidates: F.transform(
            match_counts, partial(estimate_cost, n_candidates)
        ),
    )
    return F.array_min(costs)["matches"]


def _build_prefix_postings(profiles: DataFrame) -> DataFrame:
    """Explode basic prefixes into one row per shingle. `rest` counts the set's shingles from that position onward."""
    exploded = profiles.select(
        "*", F.posexplode(F.slice("prefix", 1, F.col("basic"))).alias("at", "token")
    )
    return exploded.withColumn(
        "rest", F.col("size") - F.col("lone") - F.col("at")
    ).drop("prefix", "shared", "at")


def _pair_with_centres(profiles: DataFrame) -> DataFrame:
    """Pair each document in a dense bucket with the most frequent center across its dense buckets.

    The center has the fewest shingles rarer than the bucket's shingle, as expected of the text the others copied.
    """
    postings = _build_prefix_postings(profiles)
    center = F.min_by("id", F.struct(F.col("size") - F.col("rest"), "id")).alias("dst")
    dense_buckets = (
        postings.groupBy("token")
        .agg(center, F.count("*").alias("n"))
        .filter(F.col("n") > CROWD_SIZE)
    )
    dense_buckets = snapshot(dense_buckets)
    joined = salted_join(
        postings,
        dense_buckets,
        "token",
        lanes=Lanes.from_counts(dense_buckets.select("token", "n")),
    )
    by_member = joined.filter(F.col("id") != F.col("dst")).groupBy(
        F.col("id").alias("src")
    )
    return by_member.agg(F.mode("dst", deterministic=True).alias("dst"))


def _find_candidate_pairs(
    profiles: DataFrame, components: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Find cross-component pairs that pass the prefix and positional filters; `dst` is the smaller set.

    Each posting is checked once per component against its smallest set, and joined to the members only if it passes.
    """
    size, remaining = F.col("size"), F.col("rest")
    labelled = profiles.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    probes = snapshot(
        _build_prefix_postings(labelled).select(
            "token", "component", "id", "size", "rest"
        )
    )
    index = probes.filter(remaining >= similarity.overlap(size, size)).toDF(
        "token", "other", "dst", "dst_size", "dst_rest"
    )
    bounds = index.groupBy("token", "other").agg(
        F.min("dst_size").alias("least"), F.max("dst_rest").alias("most")
    )

    def can_match(other_size: Column, other_remaining: Column) -> Column:
        return (other_size <= size) & (
            F.least(remaining, other_remaining) >= similarity.overlap(size, other_size)
        )

    salting = Lanes.of(probes, ["token"])
    hits = salted_join(probes, bounds, "token", lanes=salting)
    hits = hits.filter(
        (F.col("component") != F.col("other"))
        & can_match(F.col("least"), F.col("most"))
    )
    pairs = salted_join(hits, index, ["token", "other"], lanes=salting)
    is_ordered = (F.col("dst_size") < size) | (F.col("dst") < F.col("id"))
    pairs = pairs.filter(is_ordered & can_match(F.col("dst_size"), F.col("dst_rest")))
    return pairs.select(F.col("id").alias("src"), "dst").distinct()


def _verified(
    pairs: DataFrame, profiles: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the similar pairs with their `jaccard`. Full sets are joined only to pairs passing the prefix filter."""
    pairs = snapshot(pairs)
    if pairs.isEmpty():
        return pairs.withColumn("jaccard", F.lit(1.0))
    salting = Lanes.of(edge_endpoints(pairs), ["id"])

    def join_profiles(df: DataFrame, *columns: str) -> DataFrame:
        for endpoint, alias in (("src", "one"), ("dst", "other")):
            lookup = profiles.select(
                F.col("id").alias(endpoint), F.struct("size", *columns).alias(alias)
            )
            df = salted_join(
                df, lookup, endpoint, lanes=replace(salting, keys=[endpoint])
            )
        return df

    min_overlap = similarity.overlap(F.col("one.size"), F.col("other.size"))
    matches = F.least("one.matches", "other.matches")

    def prefix(profile: Column) -> Column:
        return F.slice(
            profile["prefix"],
            1,
            F.greatest(
                profile["size"] - min_overlap + matches - profile["lone"], F.lit(0)
            ).cast("int"),
        )

    with_prefixes = join_profiles(pairs, "lone", "matches", "prefix")
    candidates = with_prefixes.filter(
        F.size(F.array_intersect(prefix(F.col("one")), prefix(F.col("other"))))
        >= matches
    )
    compared = join_profiles(candidates.select("src", "dst"), "shared")
    compared = compared.withColumn(
        "common", evaluate_once(F.size(F.array_intersect("one.shared", "other.shared")))
    )
    jaccard = F.col("common") / (
        F.col("one.size") + F.col("other.size") - F.col("common")
    )
    return compared.filter(F.col("common") >= min_overlap).select(
        "src", "dst", jaccard.alias("jaccard")
    )
