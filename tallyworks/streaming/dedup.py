"""Stream deduplication by key, across batches and restarts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.streaming.endpoints import Sink
from tallyworks.streaming.runner import StreamJob


def deduplicate_stream(messages: DataFrame, key: Column, sink: Sink) -> StreamJob:
    """Build a job that writes the first message per key, and all messages with a null key, to `sink`.

    Messages are ordered by batch, then by `received_at` and `msg_id`.

    `dropDuplicates` would keep an arbitrary row within a batch and send all rows of a hot key to one task.
    Instead, this job keeps a running count per key, partially aggregated before the shuffle, so the state
    holds no message bodies. A key is new if its running count equals its message count in the batch.
    """
    keyed_messages = messages.select(
        key.alias("key"), F.struct(*messages.columns).alias("message")
    )
    running_counts = (
        keyed_messages.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count("*").alias("so_far"))
    )
    arrival_order = F.when(
        F.col("message").isNotNull(), F.struct("message.received_at", "message.msg_id")
    )

    def write_deduplicated_batch(batch: DataFrame, batch_id: int) -> None:
        first_per_key = batch.groupBy(
            "key", F.when(F.isnull("key"), F.col("message.msg_id"))
        ).agg(
            (F.count("message") == F.max("so_far")).alias("is_new"),
            F.min_by("message", arrival_order).alias("first"),
        )
        sink(
            first_per_key.filter(F.isnull("key") | F.col("is_new")).select("first.*"),
            batch_id,
        )

    return StreamJob(
        keyed_messages.unionByName(running_counts, allowMissingColumns=True),
        write_deduplicated_batch,
        "update",
    )
