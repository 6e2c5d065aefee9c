"""Shared storage for intermediate results, and checkpointing helpers that truncate lineage.

Data needed between steps is written under `spark.checkpoint.dir`, never to an executor's local disk,
so losing an executor only requires recomputing the current step.
"""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import is_single_node, scoped_settings
from tallyworks.sources.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Clean up a query's shuffle files as soon as it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Where the setting is missing, a session on one machine gets a temporary folder and a cluster an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or current_dir.startswith(Storage(spark).qualified(configured_dir))
    ):
        return current_dir
    if not configured_dir and not is_single_node(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared directory, without creating it."""
    return f"{get_shared_dir(spark)}/{make_unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, freezing its rows, row order and partitioning."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and, in the same pass, collect its row count (`rows`) and `metrics` as JSON values."""
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    observed_df = df.observe(
        "measures",
        F.to_json(F.struct(*metric_cols), {"ignoreNullFields": "false"}).alias("json"),
    )
    checkpointed_df = checkpoint(observed_df)
    # Avoid `Observation`: in Spark 4.1 its first use makes the session unserializable, which breaks `transform`
    # on every fitted model with a training summary, including the caller's own models.
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply("measures")
        .getString(0)
    )


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as Parquet, so the planner has accurate size statistics.

    Use this for tables that should be broadcast when small enough. Upstream shuffle files are cleaned up
    immediately, so a chain of snapshots only needs enough local disk for its largest step.
    """
    with scoped_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return stored(df, new_folder(df.sparkSession, "snapshot"))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
