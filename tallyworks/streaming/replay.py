"""Backfill a streaming job from an archived table, one delivery (a numbered group of rows) at a time."""

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.storage import Storage
from tallyworks.streaming.endpoints import FolderSink, FolderSource
from tallyworks.streaming.runner import StreamJob


def replay(
    archive: DataFrame,
    delivery_col: Column,
    build_job: Callable[[DataFrame], StreamJob],
    work_dir: str,
) -> None:
    """Run a streaming job over all rows of `archive`, unchanged, in `delivery_col` order.

    Each delivery is moved into `<work_dir>/inbox` and becomes one batch. The job stops after each batch and
    resumes from `<work_dir>/checkpoint`, like a periodically scheduled job. To resume an interrupted replay,
    call this function again with the same `work_dir`.
    """
    spark = archive.sparkSession
    storage = Storage(spark)
    pending_dir, inbox_dir, checkpoint_dir = (
        f"{work_dir}/{name}" for name in ("waiting", "inbox", "checkpoint")
    )
    if not storage.exists(pending_dir):
        with storage.publishing(pending_dir) as staging_dir:
            archive.withColumn("delivery", delivery_col).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
    job = build_job(
        FolderSource(inbox_dir, archive.schema.toDDL(), batch_bytes=None).read(spark)
    )
    if storage.names(inbox_dir):
        job.catch_up(checkpoint_dir)
    for delivery_id in storage.numbers(pending_dir, "delivery"):
        storage.move(
            f"{pending_dir}/delivery={delivery_id}", f"{inbox_dir}/{delivery_id}"
        )
        job.catch_up(checkpoint_dir)


def backfill_in_order(
    stream: DataFrame,
    delivery_col: Column,
    build_job: Callable[[DataFrame], StreamJob],
    work_dir: str,
    batch_bytes: int,
) -> None:
    """Run a streaming job over the new rows of `stream` in `delivery_col` order, regardless of file order.

    New rows are first partitioned by delivery. Whole deliveries are then queued for the job, which runs
    whenever they add up to `batch_bytes`. To resume, call this function again with the same `work_dir`.
    """
    spark = stream.sparkSession
    storage = Storage(spark)
    pending_dir, inbox_dir, checkpoint_dir = (
        f"{work_dir}/{name}" for name in ("waiting", "inbox", "checkpoint")
    )
    partition_job = StreamJob(
        stream.withColumn("delivery", delivery_col),
        FolderSink(pending_dir, partition_by=("delivery",)),
    )
    partition_job.catch_up(f"{work_dir}/sorting_checkpoint")
    partitions = [
        (delivery_id, batch_id)
        for batch_id in storage.numbers(pending_dir, "batch_id")
        for delivery_id in storage.numbers(
            f"{pending_dir}/batch_id={batch_id}", "delivery"
        )
    ]

    job = build_job(
        FolderSource(inbox_dir, stream.schema.toDDL(), batch_bytes=None).read(spark)
    )
    queued_bytes = 0
    for _, delivery_partitions in groupby(sorted(partitions), itemgetter(0)):
        if queued_bytes >= batch_bytes:
            job.catch_up(checkpoint_dir)
            queued_bytes = 0
        for delivery_id, batch_id in delivery_partitions:
            storage.move(
                f"{pending_dir}/batch_id={batch_id}/delivery={delivery_id}",
                f"{inbox_dir}/{delivery_id}_{batch_id}",
            )
            queued_bytes += storage.size(f"{inbox_dir}/{delivery_id}_{batch_id}")
    job.catch_up(checkpoint_dir)


def delivery_by_day(time_col: str) -> Column:
    """Assign one delivery ID per calendar day of `time_col`."""
    return F.unix_date(F.col(time_col).cast("date"))


def delivery_by_period(archive: DataFrame, time_col: str, num_periods: int) -> Column:
    """Assign delivery IDs by splitting the range of `time_col` into `num_periods` equal intervals."""
    time_range = archive.agg(
        F.struct(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    ).scalar()
    elapsed_seconds = F.timestamp_diff("SECOND", time_range["first"], F.col(time_col))
    return F.floor(
        elapsed_seconds
        * num_periods
        / (F.timestamp_diff("SECOND", time_range["first"], time_range["last"]) + 1)
    )
