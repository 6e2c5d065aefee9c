"""Collect values into one array per key, and split rows into batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import expand_runs


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's non-null values into an ascending array, keeping duplicates.

    Duplicates are counted before the shuffle and expanded only in the output row, so a hot key is shuffled
    as a few value counts. The resulting array must still fit in a single row.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("times"))
    )
    sorted_runs = F.sort_array(
        F.collect_list(F.struct(F.col(value_col).alias("value"), "times"))
    )
    return value_counts.groupBy(*keys).agg(expand_runs(sorted_runs).alias(output_col))


def batch_number(key: Column | str, num_batches: int) -> Column:
    """Return a row's zero-based batch index, determined only by the hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(num_batches))


def split_into_batches(
    df: DataFrame, key: Column | str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into batches of roughly equal size, with each row in exactly one batch.

    Loading batch by batch commits incrementally, so a failure loses only one batch of work.
    """
    return [
        df.filter(batch_number(key, num_batches) == index)
        for index in range(num_batches)
    ]
