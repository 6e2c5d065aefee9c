"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's weight, and the
record is assigned to the shard with the lowest score. Scores are independent across shards, so adding a shard or
increasing its weight only moves records into that shard, and removing a shard only moves its own records.
Implemented entirely with column expressions.
"""

from collections.abc import Mapping, Sequence
from math import ceil, isfinite, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrays import let
from tallyworks.functions.numbers import uniform_hash
from tallyworks.operators.skew import unique_column_name
from tallyworks.session import get_shuffle_partitions

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard id to weight.
Shards = int | Mapping[int, float]

# Slots are numbered per hash range. This is the approximate number of ranges per shuffle partition.
RANGES_PER_PARTITION = 8


def shard_for_key(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """Return the shard id for a key. Null is hashed like any other key, and ties resolve to the lowest shard id."""
    weights = _resolve_shard_weights(shards)
    shard_entries = F.arrays_zip(
        F.lit(list(weights)).alias("shard"),
        F.lit(list(weights.values())).alias("weight"),
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(entry: Column) -> Column:
            score = (
                -F.log1p(-uniform_hash(seed, key_hash, entry["shard"]))
                / entry["weight"]
            )
            return F.struct(score.alias("wait"), entry["shard"].alias("shard"))

        return F.array_min(F.transform(shard_entries, score_shard))["shard"]

    return let(F.xxhash64(key), select_shard)


def assign_shards(
    df: DataFrame,
    key: str,
    shards: Shards,
    *,
    seed: int = 0,
    tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, a gapless 0-based index within the shard in deterministic pseudorandom order.

    Rows with the same key, including null, share a shard and get distinct slots. If a key has many rows, pass columns
    that distinguish them as `tiebreakers` to make their order deterministic and spread them across tasks. Existing
    `shard` or `slot` columns are overwritten, and empty input gives empty output.

    To avoid numbering a whole shard in one task, the sort order is split into ranges. Each range is numbered
    separately and offset by the row count of the preceding ranges.
    """
    range_col = unique_column_name("_range", df)
    offset_col = unique_column_name("_first_slot", df)
    sort_hash = uniform_hash(seed + 1, key, *tiebreakers)
    weights = _resolve_shard_weights(shards).values()
    largest_shard_partitions = (
        get_shuffle_partitions(df.sparkSession) * max(weights) / sum(weights)
    )
    num_ranges = 2 ** ceil(
        log2(max(1, RANGES_PER_PARTITION * largest_shard_partitions))
    )
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, shards, seed),
            range_col: F.floor(sort_hash * num_ranges),
        }
    )

    # The broadcast offsets table has one row per shard and range, regardless of input size.
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - F.col("count")
    range_offsets = (
        sharded.groupBy("shard", range_col)
        .count()
        .select(F.struct("shard", range_col, offset.alias("slot")).alias(offset_col))
    )
    join_condition = (F.col("shard") == F.col(offset_col)["shard"]) & (
        F.col(range_col) == F.col(offset_col)[range_col]
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(sort_hash, key, *tiebreakers)
    )
    joined = sharded.join(F.broadcast(range_offsets), join_condition, "left")
    return joined.withColumn("slot", F.col(offset_col)["slot"] + row_number - 1).drop(
        range_col, offset_col
    )


def find_shard_moves(
    df: DataFrame, key: str, old_shards: Shards, new_shards: Shards, seed: int = 0
) -> DataFrame:
    """Return the rows whose shard differs between two layouts, with `from_shard` and `to_shard`. Needs no shuffle."""
    shard_cols = {
        "from_shard": shard_for_key(key, old_shards, seed),
        "to_shard": shard_for_key(key, new_shards, seed),
    }
    return df.withColumns(shard_cols).filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Returns each written `shard` with its `n_rows`, counted by reading the files back.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy("shard").agg(F.count("*").alias("n_rows"))


def _resolve_shard_weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(
        weight > 0 and isfinite(weight) for weight in weights.values()
    ):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    return {shard: float(weight) for shard, weight in weights.items()}
