"""Array aggregates, predicates and run-length encoding, plus helpers to evaluate an expensive expression once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator for `withColumn`, so predicate pushdown cannot inline it into each filter."""
    return F.explode(F.array(value))


def total(values: Column) -> Column:
    """Return the array's sum as a double, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def exact_product(values: Column) -> Column:
    """Return the product of an integer array as a bigint, or null if any intermediate product overflows."""
    return F.aggregate(
        values, F.lit(1).cast("bigint"), lambda acc, x: F.try_multiply(acc, x)
    )


def any_element(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return whether any element satisfies `predicate`. The result is never null, so it is safe to negate."""
    return F.coalesce(F.exists(values, predicate), F.lit(False))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def count_runs(values: Column) -> Column:
    """Sort a null-free array in ascending order and run-length encode it as an array of `struct(value, times)`."""

    def encode_runs(sorted_values: Column) -> Column:
        def build_run(ends: Column, end: Column, run_index: Column) -> Column:
            run_length = end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
            return F.struct(
                sorted_values[end].alias("value"),
                run_length.cast("bigint").alias("times"),
            )

        run_ends = F.transform(
            sorted_values,
            lambda value, i: F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i),
        )
        return let(
            F.array_compact(run_ends),
            lambda ends: F.transform(ends, lambda end, i: build_run(ends, end, i)),
        )

    return let(F.sort_array(values), encode_runs)


def expand_runs(runs: Column) -> Column:
    """Decode a run-length encoded array of `struct(value, times)` into a flat array of values."""
    return F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run["value"], run["times"].cast("int"))
        )
    )
