"""Stages of the news pipeline. Each is a job that reads a message stream and writes to a sink.

    fetched messages -> ingest -> articles -> publish_entity_counts -> count messages -> index_counts

The other jobs here are alternatives to the last two stages that write tables directly. No job uses a
watermark, so late messages are always counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.entities import Recognizer, capitalized_runs
from tallyworks.functions.parsing import epoch_to_time, parse_json_record
from tallyworks.operators.articles import (
    article_to_json,
    mentions,
    parse_articles,
    extract_typed_mentions,
    fill_missing_fields,
)
from tallyworks.operators.keyed import PrimaryKey
from tallyworks.operators.ranking import latest_per_key
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.streaming.dedup import deduplicate_stream
from tallyworks.streaming.endpoints import Sink, to_utc_ntz
from tallyworks.streaming.runner import StreamJob
from tallyworks.workspace import checkpoint_with_metrics

COUNT_SCHEMA = "entity string, count bigint, timestamp timestamp"
HISTORY_SCHEMA = (
    "batch_day date, entity string, mentions bigint, processed_at timestamp"
)
TOTALS_SCHEMA = "entity string, mentions bigint, last_received timestamp_ntz"
TYPED_SCHEMA = "entity_type string, entity string, mentions bigint"
TRENDS_SCHEMA = "published_day date, entity string, mentions bigint"


def ingest(fetched: DataFrame, sink: Sink, *, placeholders: bool = True) -> StreamJob:
    """Publish each article once, as a JSON message with its five fields. Malformed payloads are skipped.

    Articles are deduplicated by integer ID; those without an ID are all kept. With `placeholders`, missing
    text fields are filled in.
    """
    parsed_articles = parse_articles(fetched).filter(F.col("article").isNotNull())
    articles = (
        fill_missing_fields(parsed_articles) if placeholders else parsed_articles
    ).drop("payload")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(
            batch.select("msg_id", "received_at", article_to_json().alias("payload")),
            batch_id,
        )

    return deduplicate_stream(articles, F.col("article.id"), publish)


def publish_entity_counts(
    messages: DataFrame,
    sink: Sink,
    recognizer: Recognizer = capitalized_runs,
    *,
    changed_only: bool = False
) -> StreamJob:
    """After each batch, publish every entity's total as a JSON message with `entity`, `count` and `timestamp`.

    Use `changed_only` when entity cardinality is high, so that the cost of a batch scales with its size.
    """
    now = F.current_timestamp()
    counts = _aggregate_entity_totals(messages, recognizer).select(
        F.xxhash64("entity", now).alias("msg_id"),
        to_utc_ntz(now).alias("received_at"),
        F.to_json(
            F.struct("entity", F.col("mentions").alias("count"), now.alias("timestamp"))
        ).alias("payload"),
    )
    return StreamJob(counts, sink, "update" if changed_only else "complete")


def parse_counts(messages: DataFrame) -> DataFrame:
    """Parse count messages into typed rows, skipping all other messages."""
    parsed_counts = messages.select(
        F.inline(F.array(parse_json_record(F.col("payload"), COUNT_SCHEMA)))
    )
    return parsed_counts.dropna()


def index_counts(messages: DataFrame, sink: Sink) -> StreamJob:
    """Append each count message to a time series."""
    return StreamJob(parse_counts(messages), sink)


def get_latest_counts(time_series: DataFrame) -> DataFrame:
    """Return the latest row per entity. Counts are cumulative, so summing them would overcount."""
    return latest_per_key(time_series, ["entity"], ["timestamp", "count"])


def record_entity_history(
    messages: DataFrame, sink: Sink, recognizer: Recognizer = capitalized_runs
) -> StreamJob:
    """After each batch, append all totals with the processing time and `batch_day`.

    `batch_day` is the date of the latest message so far, whether or not it mentions an entity. It is derived
    from the messages, so a batch retried after a failure gets the same date.
    """

    def append_totals(totals: DataFrame, batch_id: int) -> None:
        totals, metrics = checkpoint_with_metrics(
            totals, day=F.max("last_received").cast("date")
        )
        history = totals.filter(F.col("entity").isNotNull()).withColumn(
            "batch_day", F.lit(metrics["day"]).cast("date")
        )
        sink(
            history.select("batch_day", "entity", "mentions", "processed_at"), batch_id
        )

    timestamped_totals = _aggregate_entity_totals(
        messages, recognizer, keep_silent=True
    ).withColumn("processed_at", F.current_timestamp())
    return StreamJob(timestamped_totals, append_totals, "complete")


def get_entity_totals_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> KeyedTable:
    """Return the table of current totals per entity. Totals never decrease, so they serve as the row version."""
    return KeyedTable(
        spark,
        path,
        TOTALS_SCHEMA,
        PrimaryKey(partition=("entity",), version=("mentions",)),
        buckets,
    )


def upsert_entity_totals(
    messages: DataFrame, table: KeyedTable, recognizer: Recognizer = capitalized_runs
) -> StreamJob:
    """After each batch, upsert the totals of the entities mentioned in that batch."""
    return StreamJob(
        _aggregate_entity_totals(messages, recognizer), table.take_batch, "update"
    )


def count_typed_entities(messages: DataFrame, sink: Sink) -> StreamJob:
    """After each batch, emit the totals for all organizations, persons and places."""
    typed_mentions = extract_typed_mentions(parse_articles(messages))
    return StreamJob(
        typed_mentions.groupBy("entity_type", "entity").agg(
            F.count("*").alias("mentions")
        ),
        sink,
        "complete",
    )


def count_daily_mentions(
    messages: DataFrame, sink: Sink, recognizer: Recognizer = capitalized_runs
) -> StreamJob:
    """After each batch, emit the changed totals per UTC publication date and entity.

    Late articles always count toward their publication date. Those with a missing or pre-1970 time are dropped.
    """
    epoch_seconds = F.col("article.datetime")
    articles = parse_articles(messages).withColumn(
        "published_day", epoch_to_time(epoch_seconds).cast("date")
    )
    entity_mentions = mentions(
        articles.filter((epoch_seconds >= 0) & F.col("published_day").isNotNull()),
        recognizer,
    )
    return StreamJob(
        entity_mentions.groupBy("published_day", "entity").agg(
            F.count("*").alias("mentions")
        ),
        sink,
        "update",
    )


def _aggregate_entity_totals(
    messages: DataFrame, recognizer: Recognizer, *, keep_silent: bool = False
) -> DataFrame:
    entity_mentions = mentions(
        parse_articles(messages), recognizer, keep_silent=keep_silent
    )
    return entity_mentions.groupBy("entity").agg(
        F.count("*").alias("mentions"), F.max("received_at").alias("last_received")
    )
