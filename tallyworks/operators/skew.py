"""Key salting: distribute the rows of hot keys across salt buckets to balance the load between tasks.

Adaptive query execution splits skewed joins only in some plans, and detects skew from compressed bytes. These
helpers use row counts and work in any plan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tallyworks.operators.totals import global_aggregates
from tallyworks.session import get_broadcast_threshold, get_shuffle_partitions
from tallyworks.sources.tables import create_inline_table

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 200

# Keep each salt bucket to a fraction of a partition, so that two hashing to the same partition cause little skew.
SALTS_PER_PARTITION = 4


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Lanes:
    """The number of salt buckets (lanes) for each hot key, indexed by key hash. All other keys get salt 0.

    Keys are cast to the `types` they were counted with before hashing, so an int on one side of a join matches
    a bigint on the other.
    """

    keys: Sequence[str]
    hot: Mapping[int, int]
    types: Sequence[DataType] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> "Lanes":
        """Detect hot keys by counting rows per key. A key is hot if it would fill more than half a partition."""
        return cls.from_counts(df.groupBy(*keys).count(), num_partitions)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, num_partitions: int | None = None
    ) -> "Lanes":
        """Detect hot keys from `counts`, which holds the key columns followed by a row count.

        At most two keys per partition are collected to the driver.
        """
        *keys, count_col = counts.columns
        num_partitions = num_partitions or get_shuffle_partitions(counts.sparkSession)
        fill_ratio = (
            F.col(count_col)
            * num_partitions
            / global_aggregates(counts, rows=F.sum(count_col))["rows"]
        )
        hot_keys = counts.filter(
            (F.col(count_col) >= MIN_HOT_ROWS) & (fill_ratio > 0.5)
        )
        salt_counts = dict(
            hot_keys.select(
                F.xxhash64(*keys), F.ceil(fill_ratio * SALTS_PER_PARTITION)
            ).collect()
        )
        return cls(
            keys,
            salt_counts,
            [field.dataType for field in counts.schema.toNullable()][:-1],
        )

    def deal(
        self, df: DataFrame, salt_col: str, by: Sequence[Column | str] | None = None
    ) -> DataFrame:
        """Assign each row one of its key's salt values, based on a hash of `by`.

        `by` defaults to the partition ID and the row's integer columns. This also spreads duplicate rows and
        is deterministic across task retries.
        """
        if by is None:
            integer_indices = [
                i
                for i, field in enumerate(df.schema)
                if isinstance(field.dataType, IntegralType)
            ]
            by = [
                F.spark_partition_id(),
                *(F.col(_quote_identifier(df.columns[i])) for i in integer_indices),
            ]
        return self._with_lane(
            df,
            salt_col,
            lambda num_salts: F.pmod(F.xxhash64(*by), num_salts).cast("int"),
        )

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for each of its key's salt values."""
        return self._with_lane(
            df,
            salt_col,
            lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1)),
        )

    def _with_lane(
        self, df: DataFrame, salt_col: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self.hot:
            return df.withColumn(salt_col, F.lit(0))
        hash_col = unique_column_name("_hot_key", df)
        num_salts_col = unique_column_name("_lanes", df)
        hot_keys = F.broadcast(
            create_inline_table(
                df.sparkSession,
                self.hot.items(),
                f"{hash_col} bigint, {num_salts_col} int",
            )
        )
        keys = [
            F.col(key).try_cast(data_type)
            for key, data_type in zip(self.keys, self.types, strict=True)
        ]
        joined = df.join(hot_keys, F.xxhash64(*keys) == F.col(hash_col), "left")
        return joined.withColumn(
            salt_col, salt_fn(F.coalesce(num_salts_col, F.lit(1)))
        ).drop(hash_col, num_salts_col)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    lanes: Lanes | None = None,
) -> DataFrame:
    """Join `left` to `right`, salting any hot keys in `left`. Supports inner, left, semi and anti joins.

    Salting is skipped if Spark estimates that `right` is within the broadcast threshold. Otherwise `left` is
    scanned an extra time to count its keys, unless `lanes` is provided.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_broadcastable(right):
        return left.join(right, keys, how)
    lanes = lanes or Lanes.of(left, keys)
    if not lanes.hot:
        return left.join(right, keys, how)
    salt_col = unique_column_name("_lane", left, right)
    return (
        lanes.deal(left, salt_col)
        .join(lanes.copy(right, salt_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def with_lookup_columns(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace the columns returned by `build_columns`, which receives the matching `lookup` row as a struct.

    `keys` maps the unique key columns of `lookup` to expressions on `df`; the join is null-safe. The struct is
    null for unmatched rows. All other columns of `df` are preserved, regardless of their names.
    """
    key_col = unique_column_name("_key", df)
    match_col = unique_column_name("_found", df)
    keyed_df = df.withColumn(
        key_col, F.struct(*[value.alias(name) for name, value in keys.items()])
    )
    value_cols = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.select(
        F.struct(*keys).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    return (
        salted_join(keyed_df, keyed_lookup, key_col, "left")
        .withColumns(dict(build_columns(F.col(match_col))))
        .drop(key_col, match_col)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is within the session's broadcast threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(df.sparkSession)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
