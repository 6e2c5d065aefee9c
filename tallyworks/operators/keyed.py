"""Query a log of full-row upserts to a table with a primary key.

Filters on key columns may be applied before or after `get_latest_rows`; Spark pushes them down where it can.
Filters on other columns, including TTL expiry, must come after it, or an overwritten row would reappear.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import (
    top_n_per_group,
    latest_per_key,
    with_global_row_number,
)


@dataclass(frozen=True)
class PrimaryKey:
    """A table's primary key columns and the version columns that order writes to the same key.

    Rows are grouped by the `partition` columns and sorted by the `clustering` columns, ascending unless
    listed in `descending`. The write with the highest `version` takes precedence.
    """

    partition: tuple[str, ...]
    version: tuple[str, ...]
    clustering: tuple[str, ...] = ()
    descending: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.partition, *self.clustering]

    @property
    def clustering_order(self) -> list[Column]:
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.clustering
        ]

    def within(self, column: str) -> "PrimaryKey":
        """Return a copy of this key with `column` prepended to the partition columns."""
        return replace(self, partition=(column, *self.partition))


def columns_equal(**values) -> Column:
    """Build a condition that requires each named column to equal the given value."""
    return reduce(and_, [F.col(name) == value for name, value in values.items()])


def get_latest_rows(writes: DataFrame, key: PrimaryKey) -> DataFrame:
    """Return the latest write for each key. Writes replace the entire row, so nulls overwrite older values."""
    return latest_per_key(writes, key.columns, key.version)


def read_partition(writes: DataFrame, key: PrimaryKey, **partition_key) -> DataFrame:
    """Return the current rows of one partition, numbered as `row_no` in clustering order."""
    if set(partition_key) != set(key.partition):
        raise ValueError(f"a partition is named by all of {', '.join(key.partition)}")
    latest_rows = get_latest_rows(writes.filter(columns_equal(**partition_key)), key)
    return with_global_row_number(latest_rows, key.clustering_order, "row_no")


def per_partition_limit(latest_rows: DataFrame, key: PrimaryKey, n: int) -> DataFrame:
    """Return the first `n` current rows of each partition, numbered as `row_no` in clustering order."""
    return top_n_per_group(
        latest_rows, key.partition, n, key.clustering_order, "row_no"
    )


def get_live_rows(
    writes: DataFrame,
    key: PrimaryKey,
    as_of: Column,
    *,
    written_at: str = "written_at",
    ttl: str = "ttl_seconds",
) -> DataFrame:
    """Return a snapshot of the unexpired rows at `as_of`, with the remaining TTL in whole seconds as `seconds_left`.

    A row with a positive `ttl` expires that many seconds after it was written; older versions of its key do
    not reappear. Other rows never expire and have null `seconds_left`.
    """
    expires_at = F.when(
        F.col(ttl) > 0, F.timestamp_add("SECOND", F.col(ttl), F.col(written_at))
    )
    return (
        get_latest_rows(writes.filter(F.col(written_at) <= as_of), key)
        .filter(expires_at.isNull() | (expires_at > as_of))
        .withColumn("seconds_left", (expires_at - as_of).cast("bigint"))
    )
