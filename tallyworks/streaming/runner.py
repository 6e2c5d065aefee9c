"""Run a streaming query and write its batches to a sink."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.session import get_parallelism, is_single_node, scoped_settings
from tallyworks.streaming.endpoints import Sink

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILESYSTEM_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its sink and output mode. The checkpoint location is supplied at start."""

    stream: DataFrame
    sink: Sink
    output_mode: str = "append"

    def start(
        self,
        checkpoint_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from the offsets and state saved in `checkpoint_dir`.

        With an `interval` such as "30 seconds", the query runs until stopped. Without one, it processes the
        available data and terminates. `state_partitions` overrides the session's number of shuffle
        partitions; the value used on the first start is fixed for the lifetime of the checkpoint.
        """
        spark = self.stream.sparkSession
        aqe_settings = {AQE_ENABLED_KEY: spark.conf.get(AQE_ENABLED_KEY)}

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Streaming disables AQE, but sinks run ordinary batch queries, so restore the session's setting.
            with scoped_settings(batch.sparkSession, aqe_settings):
                self.sink(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        overrides = (
            {SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        with scoped_settings(spark, _get_state_store_defaults(spark) | overrides):
            return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last run on `checkpoint_dir`, blocking until done."""
        query = self.start(checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not configured.

    On a cluster, state is stored in RocksDB so it can exceed the executor heap, and the partition count is
    independent of the current number of executors. A single node uses one partition per core, since each costs
    a task and a file per batch. It also renames files directly, because Hadoop's default implementation spawns
    several processes per rename.
    """
    defaults = (
        FILESYSTEM_CHECKPOINT_SETTINGS
        | {SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark))}
        if is_single_node(spark)
        else ROCKSDB_STATE_SETTINGS
    )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
