"""Shared test helpers for Spark session setup, small test datasets and result comparison."""

import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.session import build_session
from tallyworks.sources.tables import SCHEMAS

# Disable automatic broadcast joins, partition coalescing and skew-join splitting to expose hot keys.
NO_BROADCAST_OR_COALESCE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def sample_dir(name: str) -> str:
    """Return a sample dataset's path under `TEST_DATA_DIR`. Skip the test if the optional "odd" dataset is missing."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not data_dir.exists():
        pytest.skip("there is no sample with odd rows")
    return str(data_dir)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write Parquet tables to `data_dir`. Rows are dicts or tuples of the leading columns; omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected.collect()), key=_sort_key)


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df._jdf.queryExecution().toRdd().count()
    return get_executed_plan(df)


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan ==", 1)[0]
    )


def shuffles_cached_table(plan: str) -> bool:
    """Return whether a cached table scan feeds a shuffle, directly or through only filters and projections."""
    narrow_ops_pattern = (
        r"(?:[^\n]*(?:Filter|Project|ColumnarToRow|TableCacheQueryStage)[^\n]*\n)*"
    )
    return bool(
        re.search(
            rf" Exchange [^\n]*\n{narrow_ops_pattern}[^\n]*InMemoryTableScan", plan
        )
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order and float rounding."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _is_close(list(found.items()), list(wanted.items()))
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
