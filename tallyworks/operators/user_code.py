"""Apply user-defined Python functions to a DataFrame in Arrow batches.

Use these only for logic that has no equivalent built-in expression or aggregate.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.tasks import register_module_by_value

register_module_by_value(__name__)

# Vectorized reducer: combines row i of one DataFrame of values with row i of another, for every i.
Reducer = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]

# Returns zero or more results for each input in a batch.
FlatMapFunction = Callable[[list], Iterable[Iterable]]

# Number of partial results a task buffers before flushing them to the shuffle.
COMBINER_ROWS = 100_000


def list_function(
    load_fn: Callable[[], FlatMapFunction], element_type: str
) -> Callable[[Column], Column]:
    """Wrap a batched user function in a pandas UDF that returns an array for each input value.

    `load_fn` runs once per task, so it can do expensive setup such as loading a model. Null inputs are not
    passed to the user function and produce empty arrays.
    """

    @F.pandas_udf(f"array<{element_type}>")
    def flat_map_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        flat_map_fn = load_fn()
        for values in batches:
            valid_mask = values.notna()
            results = iter(flat_map_fn(values[valid_mask].tolist()))
            yield pd.Series(
                [list(next(results)) if is_valid else [] for is_valid in valid_mask],
                dtype=object,
            )

    return flat_map_udf


def flat_map_rows(
    df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Map each row to zero or more output rows with `function`. This can also express a map or a filter.

    Batch boundaries are arbitrary, so the output for a row must not depend on other rows. Columns are
    Arrow-backed, so nullable 64-bit integers do not lose precision.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = function(batch.to_pandas(types_mapper=pd.ArrowDtype))
            yield from pa.Table.from_pandas(
                result, arrow_schema, preserve_index=False
            ).to_batches()

    return df.mapInArrow(map_batches, schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], reducer: Reducer) -> DataFrame:
    """Reduce the non-key columns to one row per key with an associative, commutative `reducer`.

    A map-side combine runs first, so a hot key shuffles only a few rows per task. After the shuffle, rows are
    streamed in key order, so a whole group never has to fit in memory.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * COMBINER_ROWS:
                buffer = _reduce_rows(buffer, keys, reducer).to_batches()
                if sum(map(len, buffer)) >= COMBINER_ROWS:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from _reduce_rows(buffer, keys, reducer).to_batches()

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            reduced = _reduce_rows([*pending_group, batch], keys, reducer)
            yield from reduced[:-1].to_batches()
            pending_group = reduced[-1:].to_batches()
        yield from pending_group

    schema = df.schema.toNullable()
    partials = df.mapInArrow(combine_partition, schema)
    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partials, schema)
    )


def make_pairwise_reducer(reducer: Callable[[tuple, tuple], tuple]) -> Reducer:
    """Adapt a reducer of two plain tuples for `reduce_by_key`, at the cost of one Python call per pair."""

    def reduce_frames(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        reduced_rows = map(
            reducer, left.itertuples(index=False), right.itertuples(index=False)
        )
        return pd.DataFrame(reduced_rows, columns=left.columns, dtype=object)

    return reduce_frames


def _reduce_rows(
    batches: list[pa.RecordBatch], keys: Sequence[str], reducer: Reducer
) -> pa.Table:
    """Reduce to one row per key, in order of first appearance. Each pass merges adjacent rows, halving every group."""
    table = pa.concat_tables(
        pa.table(batch.columns, batch.column_names) for batch in batches
    )
    group_ids = _factorize_keys(table, keys)
    sort_idx = np.argsort(group_ids, kind="stable")
    group_sizes = np.bincount(group_ids)
    key_rows = table.select(list(keys)).take(
        sort_idx[np.cumsum(group_sizes) - group_sizes]
    )
    values = table.drop_columns(list(keys)).take(sort_idx)

    while len(values) > len(group_sizes):
        offsets = np.arange(len(values)) - np.repeat(
            np.cumsum(group_sizes) - group_sizes, group_sizes
        )
        right_idx = np.flatnonzero(offsets % 2)
        combined = reducer(
            *(
                values.take(idx).to_pandas(integer_object_nulls=True)
                for idx in (right_idx - 1, right_idx)
            )
        )
        source_idx = np.arange(len(values))
        source_idx[right_idx - 1] = len(values) + np.arange(len(right_idx))
        combined = pa.Table.from_pandas(combined, values.schema, preserve_index=False)
        values = pa.concat_tables([values, combined]).take(source_idx[offsets % 2 == 0])
        group_sizes = (group_sizes + 1) // 2

    return pa.table(
        {
            name: (key_rows if name in keys else values)[name]
            for name in table.column_names
        }
    )


def _factorize_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based group ID, assigned in order of first appearance. Null is treated as a valid key."""
    group_ids = np.zeros(len(table), dtype=np.int64)
    for name in keys:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        group_ids, _ = pd.factorize(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    return group_ids
