"""Numeric helpers for handling nulls, NaN and infinities, and for deterministic pseudorandom values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that `value` is finite (null for null). Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def all_finite(*values: Column | str) -> Column:
    """Return true where none of the values is null, NaN or infinite."""
    return reduce(and_, map(is_finite, values))


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null. Aggregates skip nulls, whereas a single NaN propagates through a sum."""
    return F.when(~F.isnan(value), value)


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and keys.

    Unlike `rand`, the result is deterministic across repartitioning and task retries.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11
    ) / float(2**53)
