"""Micro-clusters: groups of near-identical vectors searched as a single node to avoid enumerating their pairs.

Every member is less than half the threshold angle from the cluster centre, so all members are linked to each other.
For two clusters, the radii and the angle between the centres usually show that all member pairs link or that none
do. Only in the narrow range in between are members compared block by block to count their links.

The same bounds allow centres to be quantized to int8 for shuffling: the quantization error is added to the radius.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.graph.property_graph import edge_endpoints
from tallyworks.operators.skew import Lanes, salted_join
from tallyworks.tasks import (
    to_list_array,
    to_numpy_matrix,
    rebatch,
    register_module_by_value,
)
from tallyworks.workspace import snapshot

register_module_by_value(__name__)

# An LSH bucket over BUCKET_HYPERPLANES hyperplanes is dense if it has more than DENSE_BUCKET_SIZE distinct vectors.
DENSE_BUCKET_SIZE = 8
BUCKET_HYPERPLANES = 32

# Maximum micro-cluster radius as a fraction of the threshold angle. Any value below 0.5 is valid.
RADIUS_FRACTION = 0.45

# Approximate number of vectors per block in pairwise comparisons.
BLOCK_SIZE = 256

# Radii and cosine bounds are rounded outward to multiples of this step so that they compress well in a shuffle.
QUANTIZATION_STEP = 2**-12

# Tolerance for floating-point error in angle comparisons.
ANGLE_MARGIN = 1e-6


def assign_micro_clusters(
    vectors: DataFrame, threshold: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (`id`, `space`, `vector`) rows with their `node`, and the nodes with those columns plus `radius`.

    A node is a micro-cluster, keyed by its smallest id, or an unclustered vector. Its `vector` is the quantized centre.
    """
    signature = lsh_signatures(
        F.col("vector"), F.lit(BUCKET_HYPERPLANES), 1, [seed], {}
    )
    bucketed = vectors.withColumn("cell", F.xxhash64("space", signature))
    centre = F.min_by("vector", F.xxhash64("id")).alias("centre")
    dense_buckets = snapshot(
        bucketed.groupBy("cell")
        .agg(centre, F.count("*").alias("n"))
        .filter(F.col("n") > DENSE_BUCKET_SIZE)
    )
    singletons = vectors.select("id", "space", "vector", F.lit(0.0).alias("radius"))
    if dense_buckets.isEmpty():
        return vectors.withColumn("node", F.col("id")), snapshot(
            quantize_nodes(singletons)
        )

    @F.arrow_udf("double")
    def angle(left: pa.Array, right: pa.Array) -> pa.Array:
        angles = np.zeros(len(left))
        for mask in _masks_by_dimension(left).values():
            angles[mask] = _rowwise_angles(
                normalize_vectors(left.filter(mask)),
                normalize_vectors(right.filter(mask)),
            )
        return pa.array(angles)

    candidates = salted_join(
        bucketed,
        dense_buckets,
        "cell",
        lanes=Lanes.from_counts(dense_buckets.select("cell", "n")),
    )
    with_angles = candidates.select(
        "id", "space", "cell", angle("vector", "centre").alias("angle")
    )
    members = snapshot(
        with_angles.filter(F.col("angle") <= RADIUS_FRACTION * math.acos(threshold))
    )
    clusters = snapshot(
        members.groupBy("cell", "space").agg(
            F.min("id").alias("node"), F.max("angle").alias("radius")
        )
    )
    assignments = salted_join(members, clusters, "cell").select("id", "node")
    nodes = (
        clusters.join(dense_buckets, "cell")
        .select("node", "space", "centre", "radius")
        .toDF(*singletons.columns)
    )
    return (
        snapshot(
            vectors.join(assignments, "id", "left").withColumn(
                "node", F.coalesce("node", "id")
            )
        ),
        snapshot(
            quantize_nodes(nodes.union(singletons.join(members, "id", "left_anti")))
        ),
    )


def quantize_nodes(nodes: DataFrame) -> DataFrame:
    """Quantize each node's `vector` to int8 and increase its `radius` to cover the quantization error."""

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, mask in _masks_by_dimension(batch["vector"]).items():
                ids, spaces, vectors, radii = batch.filter(mask).columns
                unit_vectors = normalize_vectors(vectors)
                scaled = np.rint(
                    unit_vectors
                    / np.abs(unit_vectors).max(axis=1, keepdims=True)
                    * np.iinfo(np.int8).max
                )
                quantized = to_list_array(scaled.astype(np.int8).ravel(), dim)
                padded_radii = (
                    radii.to_numpy()
                    + _rowwise_angles(unit_vectors, normalize_vectors(quantized))
                    + ANGLE_MARGIN
                )
                yield pa.record_batch(
                    [
                        ids,
                        spaces,
                        quantized,
                        np.ceil(padded_radii / QUANTIZATION_STEP) * QUANTIZATION_STEP,
                    ],
                    batch.schema.names,
                )

    schema = "id bigint, space bigint, vector array<tinyint>, radius double"
    return nodes.select("id", "space", "vector", "radius").mapInArrow(
        quantize_batches, schema
    )


def count_member_links(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """For each node pair, count the links `n` from each member `id` of `src` into `dst`, omitting zero counts.

    `vectors` holds the members with their `node` and `weight`, the number of rows each member represents.
    """
    members = salted_join(
        vectors, snapshot(edge_endpoints(pairs).distinct().toDF("node")), "node"
    )
    block_counts = snapshot(
        members.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks"))
    )
    grouped = salted_join(members, block_counts, "node").groupBy(
        "node", F.pmod(F.xxhash64("id"), F.col("blocks"))
    )
    blocks = snapshot(
        grouped.agg(F.collect_list(F.struct("id", "weight", "vector"))).toDF(
            "node", "block", "members"
        )
    )
    for endpoint in ("src", "dst"):
        block_index = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        pairs = (
            pairs.join(block_counts.toDF(endpoint, "blocks"), endpoint)
            .withColumn(f"{endpoint}_block", block_index)
            .drop("blocks")
        )
        pairs = pairs.repartition(*pairs.columns)
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            blocks.toDF(endpoint, f"{endpoint}_block", f"{endpoint}_members"),
            [endpoint, f"{endpoint}_block"],
        )
    return pairs.select("src", "dst", "src_members", "dst_members").mapInArrow(
        lambda batches: rebatch(_count_links(batches, threshold), BLOCK_SIZE**2),
        "src bigint, dst bigint, id bigint, n bigint",
    )


def cosine_bounds(
    cosines: np.ndarray, radii: np.ndarray, other_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on member cosine similarities, given similarity matrices of the node centres."""
    angles = np.arccos(np.clip(cosines, -1, 1))
    radius_sums = radii[..., :, None] + other_radii[..., None, :]
    lower, upper = (
        np.cos(np.clip(angles + sign * radius_sums, 0, np.pi)) / QUANTIZATION_STEP
        for sign in (1, -1)
    )
    return np.floor(lower) * QUANTIZATION_STEP, np.ceil(upper) * QUANTIZATION_STEP


def lsh_signatures(
    vector: Column,
    num_bits: Column,
    num_tables: int,
    seed: Sequence[int],
    centres: Mapping[int, np.ndarray],
) -> Column:
    """Compute `num_tables` random-hyperplane LSH signatures of `num_bits` bits, each packed into a bigint.

    The hyperplanes pass through the centre given for the vector's dimension, or the origin if there is none.
    """

    @F.arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array, bit_counts: pa.Array) -> pa.Array:
        signatures = np.zeros((len(vectors), num_tables), dtype=np.int64)
        bit_counts = bit_counts.to_numpy().astype(np.int64)
        for dim, mask in _masks_by_dimension(vectors).items():
            centred = normalize_vectors(vectors.filter(mask)) - centres.get(dim, 0.0)
            for bit in range(bit_counts.max()):
                normals = np.random.default_rng([*seed, bit]).normal(
                    size=(dim, num_tables)
                )
                signatures[mask] |= (centred @ normals > 0).astype(np.int64) << bit
        return to_list_array(
            (signatures & (1 << bit_counts[:, None]) - 1).ravel(), num_tables
        )

    return compute_signatures(vector, num_bits)


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors as float64, applying max-abs scaling first to avoid overflow or underflow when squaring."""
    matrix = to_numpy_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _rowwise_angles(
    unit_vectors: np.ndarray, other_unit_vectors: np.ndarray
) -> np.ndarray:
    """Compute row-wise angles from chord lengths, which are more precise than cosines for small angles."""
    return 2 * np.arcsin(
        np.minimum(np.linalg.norm(unit_vectors - other_unit_vectors, axis=1) / 2, 1)
    )


def _count_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for src, dst, src_members, dst_members in zip(*batch.columns, strict=True):
            (ids, _, src_vectors), (_, weights, dst_vectors) = (
                src_members.values.flatten(),
                dst_members.values.flatten(),
            )
            counts = (
                normalize_vectors(src_vectors) @ normalize_vectors(dst_vectors).T
                >= threshold
            ) @ weights.to_numpy()
            columns = {
                "src": pa.repeat(src, len(ids)),
                "dst": pa.repeat(dst, len(ids)),
                "id": ids,
                "n": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)


def _masks_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    dims = vectors.value_lengths().to_numpy()
    return {dim: dims == dim for dim in np.unique(dims).tolist()}
