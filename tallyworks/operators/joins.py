"""Joins that handle skewed join keys."""

from contextlib import ExitStack
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyworks.operators.skew import Lanes
from tallyworks.session import get_broadcast_threshold, get_parallelism, scoped_settings
from tallyworks.workspace import checkpoint_with_metrics

# Bounds on rows per partition for iterative jobs. Below the minimum, task overhead dominates; above the
# maximum, tasks would spill.
MIN_PARTITION_ROWS = 80_000
MAX_PARTITION_ROWS = 5_000_000

# Per-row overhead in a broadcast table, excluding the column values.
ROW_OVERHEAD_BYTES = 24

LANE = "_lane"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` that was just aggregated by the join keys.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits the skewed
    partitions of `rows`. Splitting requires both sides to be shuffled for the join itself, but Spark would
    reuse the aggregate's output partitioning. The rebalance hint prevents that reuse.
    """
    return rows.join(table.hint("rebalance"), keys, how)


class RepeatedJoin:
    """Context manager that prepares a table of distinct rows for repeated joins on the same key.

    The table is checkpointed and its size estimated. If it is within the session's broadcast threshold, it is
    broadcast. Otherwise it is partitioned, sorted and cached once, so that each join shuffles only the other
    side. In that case hot keys are salted, and the other side's matching rows are replicated for each salt
    value. Cached partitions on a lost executor are rebuilt from the checkpoint.

    Inside the `with` block, the shuffle partition count matches the cached table and AQE coalescing is disabled:
    with any other count, Spark would reshuffle the cached table. `fan_out` is the number of rows the other side
    may have per key.
    """

    def __init__(self, rows: DataFrame, key: str, fan_out: int = 1):
        spark = rows.sparkSession
        self.rows, metrics = checkpoint_with_metrics(
            rows, bytes=estimate_broadcast_bytes(rows)
        )
        self._partitions = choose_partition_count(
            spark, metrics["rows"] * fan_out, MAX_PARTITION_ROWS
        )
        self._is_small = metrics["bytes"] <= get_broadcast_threshold(spark)
        is_partitioned = not self._is_small and self._partitions > 1
        self._lanes = (
            Lanes.of(self.rows, [key], self._partitions)
            if is_partitioned
            else Lanes([key], {})
        )
        self._on = [key, LANE] if self._lanes.hot else [key]

    def __enter__(self) -> "RepeatedJoin":
        settings = {
            "spark.sql.shuffle.partitions": str(self._partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with ExitStack() as stack:
            stack.enter_context(scoped_settings(self.rows.sparkSession, settings))
            if self._is_small:
                self._table = F.broadcast(self.rows)
            else:
                rows = (
                    self._lanes.deal(self.rows, LANE, by=self.rows.columns)
                    if self._lanes.hot
                    else self.rows
                )
                self._table = (
                    rows.repartition(self._partitions, *self._on)
                    .sortWithinPartitions(*self._on)
                    .persist()
                )
                stack.callback(self._table.unpersist)
                self.rows = self._table.drop(LANE)
            self._leaving = stack.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._leaving.close()

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with `other`, which must contain the join key column."""
        replicated = self._lanes.copy(other, LANE) if self._lanes.hot else other
        return self._table.join(replicated, self._on).drop(LANE)


def choose_partition_count(spark: SparkSession, row_count: int, max_rows: int) -> int:
    """Choose one partition per core, fewer for small inputs, or several per core to stay within `max_rows` each."""
    parallelism = get_parallelism(spark)
    min_partitions = ceil(row_count / max_rows)
    if min_partitions > parallelism:
        return parallelism * ceil(min_partitions / parallelism)
    return max(1, min_partitions, min(parallelism, row_count // MIN_PARTITION_ROWS))


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_partition: int
) -> DataFrame | None:
    """Return the keys that would fill more than half a partition, or None if there are none.

    There are at most two such keys per partition, so the result is safe to broadcast.
    """
    hot_keys, metrics = checkpoint_with_metrics(
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_partition / 2)
        .select(key)
    )
    return hot_keys if metrics["rows"] else None


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of `df` in bytes."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))
