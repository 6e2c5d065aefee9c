"""Global aggregates as scalar subqueries, for use in row-level expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_aggregates(df: DataFrame, **aggregates: Column) -> dict[str, Column]:
    """Return aggregates over all of `df` as columns that can be used in any other query.

    They share a single scalar subquery, which Spark evaluates once without a join or a window.
    """
    subquery = df.agg(
        F.struct(*[expr.alias(name) for name, expr in aggregates.items()])
    ).scalar()
    return {name: subquery[name] for name in aggregates}


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates computed over all of `df` to every row."""
    return df.withColumns(global_aggregates(df, **aggregates))


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
