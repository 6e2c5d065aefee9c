"""Approximate aggregates using mergeable sketches, for columns whose cardinality is too high for exact counts."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The error of a frequent-items sketch with m counters over n rows is at most this factor times n / m.
FREQUENT_ITEMS_ERROR = 3.5


def distinct_estimate(column: Column | str, precision_bits: int = 14) -> Column:
    """Estimate the distinct count with HyperLogLog.

    The standard error is about `1.04 / sqrt(2 ** precision_bits)`, or 0.8% by default.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision_bits))


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values that make up at least `min_share` of a column, with their count `estimate` and the exact `total`.

    There are no false negatives, and no value below half of `min_share` is returned. Each estimate is within
    `min_share * total / 4` of the true count. Runs in a single pass, with memory that depends only on `min_share`.
    """
    if not 0 < min_share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    max_error = min_share / 4
    max_items = ceil(2 / min_share)
    num_counters = ceil(FREQUENT_ITEMS_ERROR / max_error)
    top_items = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_items), F.lit(num_counters)
    )
    return (
        df.filter(F.col(column).isNotNull())
        .agg(top_items.alias("leaders"), F.count("*").alias("total"))
        .select(F.inline("leaders").alias(column, "estimate"), "total")
        .filter(F.col("estimate") >= F.col("total") * (min_share - max_error))
    )
