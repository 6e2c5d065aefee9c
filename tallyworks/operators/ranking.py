"""Ranking operators: global row numbers, top k, and top n per group.

Pass a sort order without ties to get deterministic results.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.workspace import checkpoint

Order = Sequence[Column | str]

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition. The
# upper bits hold the partition ID.
ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Order, output_col: str = "place"
) -> DataFrame:
    """Add a global bigint row number, starting at 1, in the given order.

    An unpartitioned window would move all rows to a single task. Instead, the sort range-partitions the data
    and each partition's row numbers are offset by the sizes of the preceding partitions. The sorted data is
    checkpointed because the range boundaries are sampled and must not change after the sizes are computed.
    """
    monotonic_id = F.col(output_col)
    partition_id = F.shiftright(monotonic_id, ROW_BITS).cast("int")
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(
        output_col,
        F.get(offset_array, partition_id) + monotonic_id.bitwiseAND(2**ROW_BITS - 1),
    )


def with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add deterministic row IDs by sorting on all columns, unless `id_col` already exists."""
    return (
        df
        if id_col in df.columns
        else with_global_row_number(df, df.columns, id_col).select(id_col, *df.columns)
    )


def top_k(df: DataFrame, k: int, order: Order, output_col: str = "place") -> DataFrame:
    """Return the first `k` rows in the given order, numbered from 1. Each task emits at most `k` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_with_other(
    df: DataFrame, k: int, label_col: str, amount_col: str, other_label: str = "Other"
) -> DataFrame:
    """Return the top `k` labels by amount, plus one row that sums the remaining labels, if any.

    `is_other` flags that row to distinguish it from a real label with the same name.
    """
    top = top_k(df.select(label_col, amount_col), k, [F.desc(amount_col), label_col])
    all_amounts = df.select(F.lit(1).alias("labels"), amount_col)
    negated_top = top.select(F.lit(-1), -F.col(amount_col))
    remainder = all_amounts.union(negated_top).agg(
        F.sum("labels").alias("labels"), F.sum(amount_col).alias(amount_col)
    )
    return top.select(
        "place", label_col, amount_col, F.lit(False).alias("is_other")
    ).union(
        remainder.filter(F.col("labels") > 0).select(
            F.lit(k + 1), F.lit(other_label), amount_col, F.lit(True)
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order: Order, output_col: str = "place"
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles at most `n` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the highest version."""
    return top_n_per_group(
        df, keys, 1, [F.desc(name) for name in version_cols], "_age"
    ).drop("_age")
