"""Streaming sources and sinks.

A source produces messages with `msg_id`, `received_at` and a text `payload`. A sink is any callable that takes
a batch and its ID. Only the Kafka endpoints need an extra dependency: Spark's Kafka connector on the classpath.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.storage import Storage
from tallyworks.sources.tables import BATCH_BYTES, create_inline_table

MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp_ntz, payload string"

# The Kafka source's options for assigned partitions, a list of topics and a topic pattern.
SUBSCRIPTION_KINDS = ("assign", "subscribe", "subscribePattern")

# Maximum messages per micro-batch for Kafka streams.
MAX_MESSAGES_PER_BATCH = 10_000_000

Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class KafkaSource:
    """Streams messages from Kafka. `kind`, one of `SUBSCRIPTION_KINDS`, determines how `topics` is interpreted.

    `further_options`, such as authentication settings, are passed through to Spark's Kafka source.
    """

    servers: str
    kind: str
    topics: str
    starting_offsets: str = "earliest"
    batch_messages: int = MAX_MESSAGES_PER_BATCH
    further_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in SUBSCRIPTION_KINDS:
            raise ValueError(
                f"the subscription kind must be one of {', '.join(SUBSCRIPTION_KINDS)}"
            )
        if not self.servers or not self.topics:
            raise ValueError("servers and topics must not be empty")
        if {name.lower() for name in self.further_options} & {
            kind.lower() for kind in SUBSCRIPTION_KINDS
        }:
            raise ValueError("a source has only one subscription")

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            self.kind: self.topics,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.batch_messages),
            **self.further_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


@dataclass(frozen=True)
class FolderSource:
    """Streams Parquet files from a directory and its subdirectories, oldest first.

    Each batch is limited to `batch_bytes` or a single file; None removes the limit. `further_options` are
    passed through to Spark's file source.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    batch_bytes: int | None = BATCH_BYTES
    further_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        Storage(spark).make_folder(self.path)
        rate_limit = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        reader = spark.readStream.schema(self.schema).options(
            **{**rate_limit, **self.further_options}
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaSink:
    """Publishes each row's `payload`, without a key. A replayed batch is published again."""

    servers: str
    topic: str

    def options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("payload").alias("value")).write.format("kafka").options(
            **self.options()
        ).save()


@dataclass(frozen=True)
class FolderSink:
    """Writes each batch atomically and exactly once to a Parquet directory named `batch_id=<n>`.

    Batch IDs restart with each new stream checkpoint, so an output directory is tied to one checkpoint.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    partition_by: tuple[str, ...] = ()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        storage = Storage(batch.sparkSession)
        self._claim(
            storage,
            batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
        )
        if storage.exists(self._folder(batch_id)):
            # A replayed batch must still be computed so that the stream commits its state.
            batch.write.format("noop").mode("append").save()
            return
        with storage.publishing(self._folder(batch_id)) as staging_dir:
            batch.write.partitionBy(*self.partition_by).parquet(staging_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches, including the `batch_id` column."""
        schema = f"{self.schema}, batch_id bigint"
        if not Storage(spark).exists(self.path):
            return create_inline_table(spark, [], schema)
        return spark.read.schema(schema).parquet(self.path)

    def read_newest(self, spark: SparkSession) -> DataFrame:
        """Read the latest batch, which holds the stream's full result in complete mode."""
        batch_ids = Storage(spark).numbers(self.path, "batch_id")
        if not batch_ids:
            return create_inline_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(batch_ids[-1]))

    def _claim(self, storage: Storage, query_id: str | None) -> None:
        """Mark the directory as owned by this query, since another query would mistake its batches for its own."""
        marker_path = f"{self.path}/_stream_{query_id}"
        if not storage.exists(marker_path):
            if storage.numbers(self.path, "batch_id"):
                raise ValueError(
                    f"{self.path} holds batches that were written under another checkpoint"
                )
            storage.make_folder(marker_path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the top rows of each batch, sorted by `order`, and forwards the full batch to `then`.

    Spark's built-in console sink collects all rows first, which does not scale to large running counts.
    """

    order: tuple[Column | str, ...]
    rows: int = 20
    then: Sink | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if self.then is not None:
                self.then(batch, batch_id)
            print(f"Batch: {batch_id}")
            batch.orderBy(*self.order).show(self.rows)
        finally:
            batch.unpersist()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `msg_id` is a hash of the topic and partition, plus the offset."""
    return records.select(
        (
            F.shiftrightunsigned(F.xxhash64("topic", "partition"), 2) + F.col("offset")
        ).alias("msg_id"),
        to_utc_ntz(F.col("timestamp")).alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
