"""Named entity extraction jobs over the archived news messages in `news_feed`.

The streaming jobs run the `tallyworks.streaming.news` stages over the archive and return their persisted
output; the CLI runs the same stages on live sources. Results and streaming checkpoints are written to
`output_dir`, by default a new directory in the shared workspace. `batch_bytes` limits the input size per batch.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.entities import Recognizer, capitalized_runs
from tallyworks.functions.parsing import epoch_to_time
from tallyworks.ml.recognizers import DEFAULT_MODEL, model_recognizer
from tallyworks.operators.articles import (
    article_to_json,
    article_text,
    mentions,
    parse_articles,
    fill_missing_fields,
)
from tallyworks.operators.ranking import top_k_with_other, with_global_row_number
from tallyworks.operators.sketches import frequent_values
from tallyworks.sources.tables import BATCH_BYTES, read_table, stream_table
from tallyworks.streaming import news
from tallyworks.streaming.endpoints import FolderSink, FolderSource, to_utc_ntz
from tallyworks.streaming.replay import (
    delivery_by_day,
    delivery_by_period,
    backfill_in_order,
    replay,
)
from tallyworks.workspace import checkpoint, new_folder


def news_parse_validate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse messages into a typed article table and quarantine malformed ones.

    A single pass writes articles to `<output_dir>/kind=article` and malformed messages, with their payloads, to
    `<output_dir>/kind=quarantine`. Returns one row per message, read back from both partitions.
    """
    output_dir = output_dir or new_folder(spark, "articles")
    well_formed = F.col("article").isNotNull()
    parsed = _read_articles(spark, data_dir).select(
        "msg_id",
        well_formed.alias("well_formed"),
        F.col("article.id").alias("article_id"),
        epoch_to_time(F.col("article.datetime")).alias("published_at"),
        "article.source",
        article_text().alias("article_text"),
        "received_at",
        F.when(~well_formed, F.col("payload")).alias("payload"),
    )
    kind = F.when(F.col("well_formed"), "article").otherwise("quarantine")
    parsed.withColumn("kind", kind).write.partitionBy("kind").parquet(output_dir)
    return (
        spark.read.schema(parsed.schema)
        .parquet(output_dir)
        .drop("received_at", "payload", "kind")
    )


def news_messages_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each well-formed article as a JSON message, numbered by article id for publishing.

    A missing id sorts as 0. Duplicate articles are retained and ordered by message id.
    """
    articles = fill_missing_fields(
        _read_articles(spark, data_dir).filter(F.col("article").isNotNull())
    )
    messages = articles.select(
        "msg_id",
        F.col("article.id").alias("article_id"),
        article_to_json().alias("payload"),
    )
    return with_global_row_number(
        checkpoint(messages), [F.coalesce("article_id", F.lit(0)), "msg_id"]
    )


def news_entity_mentions(
    spark: SparkSession, data_dir: str, *, recognizer: Recognizer = capitalized_runs
) -> DataFrame:
    """Extract each message's entity mentions in text order, using the rule-based recognizer or a custom one."""
    return mentions(_read_articles(spark, data_dir), recognizer).select(
        "msg_id", "mention_no", "entity"
    )


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Estimate which entities account for at least `share` of all mentions, without counting every entity."""
    heavy_hitters = frequent_values(
        news_entity_mentions(spark, data_dir), "entity", share
    )
    return heavy_hitters.toDF("entity", "mentions_estimate", "total_mentions")


def news_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the ingest stage and return the deduplicated articles, with placeholders for missing text fields."""
    output_dir = output_dir or new_folder(spark, "news_ingest")
    sink = FolderSink(f"{output_dir}/articles")
    feed = _read_feed(spark, data_dir)
    replay(
        feed,
        delivery_by_period(feed, "received_at", deliveries),
        lambda stream: news.ingest(stream, sink),
        output_dir,
    )
    articles = parse_articles(sink.read(spark)).select("msg_id", "article.*")
    return articles.withColumnsRenamed(
        {"id": "article_id", "datetime": "epoch_seconds"}
    )


def news_entity_counts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each entity's latest published count, restarting the counting stage between deliveries."""
    output_dir = output_dir or new_folder(spark, "news_counts")
    return _read_latest_counts(
        spark, _publish_counts(spark, data_dir, deliveries, output_dir)
    )


def news_entity_latest_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the published counts and return the latest row per entity, as a dashboard would query it."""
    output_dir = output_dir or new_folder(spark, "news_index")
    counts_sink = _publish_counts(spark, data_dir, deliveries, output_dir)
    index_sink = FolderSink(f"{output_dir}/series", news.COUNT_SCHEMA)
    news.index_counts(FolderSource(counts_sink.path).read(spark), index_sink).catch_up(
        f"{output_dir}/index_checkpoint"
    )
    return news.get_latest_counts(index_sink.read(spark)).select(
        "entity", F.col("count").alias("mentions")
    )


def news_published_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Index an external publisher's count messages from `count_feed` and return each entity's latest total.

    The latest message timestamp wins, with ties broken by the higher count. Late messages therefore cannot overwrite
    newer ones, and totals may decrease if the publisher resets. Messages with missing or invalid fields are skipped.
    """
    output_dir = output_dir or new_folder(spark, "published_totals")
    index_sink = FolderSink(f"{output_dir}/series", news.COUNT_SCHEMA)
    messages = stream_table(spark, data_dir, "count_feed", batch_bytes)
    news.index_counts(messages, index_sink).catch_up(f"{output_dir}/checkpoint")
    latest = news.get_latest_counts(index_sink.read(spark))
    return latest.select(
        "entity",
        F.col("count").alias("mentions"),
        to_utc_ntz(F.col("timestamp")).alias("published_at"),
    )


def news_entity_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return a snapshot of all cumulative entity counts for each day on which messages arrived."""
    output_dir = output_dir or new_folder(spark, "news_history")
    sink = FolderSink(f"{output_dir}/history", news.HISTORY_SCHEMA)
    feed = _read_feed(spark, data_dir)
    replay(
        feed,
        delivery_by_day("received_at"),
        lambda stream: news.record_entity_history(stream, sink),
        output_dir,
    )
    return sink.read(spark).select("batch_day", "entity", "mentions")


def news_entity_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert entity totals once per arrival day and return each total with the date it last increased."""
    output_dir = output_dir or new_folder(spark, "news_totals")
    totals = news.get_entity_totals_table(spark, f"{output_dir}/totals")
    feed = _read_feed(spark, data_dir)
    replay(
        feed,
        delivery_by_day("received_at"),
        lambda stream: news.upsert_entity_totals(stream, totals),
        output_dir,
    )
    return totals.read().select(
        "entity", "mentions", F.col("last_received").cast("date").alias("changed_day")
    )


def news_top_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end and return the top `k` entities by mentions, plus one row for all others.

    Chains the ingest stage, which deduplicates articles, with the totals upsert. Messages are ingested day by day,
    so the earliest copy of an article is kept regardless of file boundaries. Placeholders are disabled because
    they would be counted as entities. Rerunning with the same `output_dir` processes only new files.
    """
    output_dir = output_dir or new_folder(spark, "news_dashboard")
    articles_sink = FolderSink(f"{output_dir}/articles")
    totals = news.get_entity_totals_table(spark, f"{output_dir}/totals")
    messages = stream_table(spark, data_dir, "news_feed", batch_bytes)
    ingest = partial(news.ingest, sink=articles_sink, placeholders=False)
    backfill_in_order(
        messages,
        delivery_by_day("received_at"),
        ingest,
        f"{output_dir}/ingest",
        batch_bytes,
    )
    ingested = FolderSource(articles_sink.path, batch_bytes=batch_bytes).read(spark)
    news.upsert_entity_totals(ingested, totals).catch_up(f"{output_dir}/checkpoint")
    return top_k_with_other(totals.read(), k, "entity", "mentions")


def news_entities_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count mentions of organizations, people and places, excluding noise like weekdays and sentence-initial words."""
    output_dir = output_dir or new_folder(spark, "news_types")
    sink = FolderSink(f"{output_dir}/counts", news.TYPED_SCHEMA)
    messages = stream_table(spark, data_dir, "news_feed", batch_bytes)
    news.count_typed_entities(messages, sink).catch_up(f"{output_dir}/checkpoint")
    return sink.read_newest(spark)


def news_entities_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_MODEL,
    labels: Collection[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each entity's latest published count, using a pretrained NER model as the recognizer.

    `model` is a directory containing an ONNX token classifier, or the name of a spaCy pipeline. `labels` limits
    the output to the given entity types, such as ORG, PERSON and GPE.
    """
    output_dir = output_dir or new_folder(spark, "news_model_counts")
    sink = FolderSink(f"{output_dir}/counts")
    messages = stream_table(spark, data_dir, "news_feed", batch_bytes)
    job = news.publish_entity_counts(
        messages, sink, model_recognizer(spark, model, labels)
    )
    job.catch_up(f"{output_dir}/checkpoint")
    return _read_latest_counts(spark, sink)


def news_daily_trends_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Count mentions per entity and publication date. Late-arriving articles count toward their publication date."""
    output_dir = output_dir or new_folder(spark, "news_trends")
    sink = FolderSink(f"{output_dir}/updates", news.TRENDS_SCHEMA)
    feed = _read_feed(spark, data_dir)
    periods = delivery_by_period(feed, "received_at", deliveries)
    replay(
        feed,
        periods,
        lambda stream: news.count_daily_mentions(stream, sink),
        output_dir,
    )
    latest_count = F.max_by("mentions", "batch_id").alias("mentions")
    return sink.read(spark).groupBy("published_day", "entity").agg(latest_count)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_feed")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_articles(_read_feed(spark, data_dir))


def _publish_counts(
    spark: SparkSession, data_dir: str, deliveries: int, output_dir: str
) -> FolderSink:
    sink = FolderSink(f"{output_dir}/counts")
    feed = _read_feed(spark, data_dir)
    periods = delivery_by_period(feed, "received_at", deliveries)
    replay(
        feed,
        periods,
        lambda stream: news.publish_entity_counts(stream, sink),
        output_dir,
    )
    return sink


def _read_latest_counts(spark: SparkSession, sink: FolderSink) -> DataFrame:
    return news.parse_counts(sink.read_newest(spark)).select(
        "entity", F.col("count").alias("mentions")
    )
