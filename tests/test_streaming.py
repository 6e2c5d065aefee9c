"""Tests for streams across micro-batches, restarts and failures. All articles and malformed payloads are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyworks.plans import news as news_jobs
from tallyworks.plans import races, words
from tallyworks.session import scoped_settings
from tallyworks.sources.tables import SCHEMAS, create_inline_table
from tallyworks.streaming import news
from tallyworks.streaming.endpoints import (
    MESSAGE_SCHEMA,
    SUBSCRIPTION_KINDS,
    FolderSink,
    FolderSource,
    KafkaSink,
    KafkaSource,
    from_kafka_records,
)
from tallyworks.streaming.runner import ROCKSDB_STATE_SETTINGS, StreamJob
from tests.support import collect_sorted_rows, write_tables

START = datetime(2024, 1, 1)


def message(msg_id, offset_hours=0, **article):
    return (msg_id, START + timedelta(hours=offset_hours), json.dumps(article))


def append_row(spark, data_dir, table, row):
    create_inline_table(spark, [row], SCHEMAS[table]).write.parquet(
        f"{data_dir}/{table}.parquet", mode="append"
    )


class Feed:
    """Streaming test harness with a source directory for messages, a sink and a checkpoint location."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = str(base_dir / "inbox")
        self.checkpoint = str(base_dir / "checkpoint")
        self.stream = FolderSource(self.inbox).read(spark)
        self.sink = FolderSink(str(base_dir / "sink"))

    def deliver(self, job, *messages):
        if messages:
            create_inline_table(self.spark, messages, MESSAGE_SCHEMA).write.parquet(
                self.inbox, mode="append"
            )
        job.catch_up(self.checkpoint)

    def deliver_and_crash(self, job, *messages):
        """Deliver messages and fail after the sink write, forcing the stream to replay the batch on restart."""

        def write_then_fail(batch_df, batch_id):
            job.sink(batch_df, batch_id)
            raise OSError("made to fail")

        with pytest.raises(StreamingQueryException, match="made to fail"):
            self.deliver(
                StreamJob(job.stream, write_then_fail, job.output_mode), *messages
            )


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


@pytest.mark.parametrize(
    "state_settings", [{}, ROCKSDB_STATE_SETTINGS], ids=["default", "rocksdb"]
)
def test_ingest_deduplicates_by_id_across_restarts_and_replays(
    spark, feed, state_settings
):
    job = news.ingest(feed.stream, feed.sink)
    malformed = [(20, START, None), (21, START, '{"id": 3'), (22, START, "[]")]
    with scoped_settings(spark, state_settings):
        feed.deliver(
            job,
            message(1, 5, id=1),
            message(3, 2, id=1),
            message(2, 2, id=1),
            message(4),
            *malformed,
        )
        feed.deliver_and_crash(
            job,
            message(5, 0, id=1),
            message(6, 7, id=3),
            message(7, id="1"),
            message(8, id="1"),
        )
        feed.deliver(
            job, message(2, 2, id=1), message(9, 9, id=3), message(10, id=2**63 - 1)
        )
    assert collect_sorted_rows(feed.sink.read(spark), "batch_id", "msg_id") == [
        (0, 2),
        (0, 4),
        (1, 6),
        (1, 7),
        (1, 8),
        (2, 10),
    ]


def test_ingest_applies_defaults_only_to_missing_fields(spark, feed):
    feed.deliver(
        news.ingest(feed.stream, feed.sink),
        message(1, datetime="soon", headline=None, summary="", url="x"),
    )
    (published,) = feed.sink.read(spark).collect()
    assert json.loads(published.payload) == {
        "id": None,
        "datetime": None,
        "headline": None,
        "summary": "",
        "source": "Unknown",
    }


def test_publishes_all_totals_exactly_once_per_batch(spark, feed, tmp_path):
    job = news.publish_entity_counts(feed.stream, feed.sink)
    feed.deliver_and_crash(
        job,
        message(1, id="x", headline="Avo meets Avo", summary="Bel"),
        message(2, summary="Cor"),
    )
    feed.deliver(job, message(3, headline="Bel and Éé"))
    published = [
        (batch_id, json.loads(payload))
        for batch_id, payload in collect_sorted_rows(
            feed.sink.read(spark), "batch_id", "payload"
        )
    ]
    assert [(batch_id, row["entity"], row["count"]) for batch_id, row in published] == [
        (0, "Avo", 2),
        (0, "Bel", 1),
        (1, "Avo", 2),
        (1, "Bel", 2),
    ]
    assert all(list(row) == ["entity", "count", "timestamp"] for _, row in published)

    series_sink = FolderSink(str(tmp_path / "series"), news.COUNT_SCHEMA)
    news.index_counts(FolderSource(feed.sink.path).read(spark), series_sink).catch_up(
        str(tmp_path / "index")
    )
    assert series_sink.read(spark).count() == 4
    assert collect_sorted_rows(
        news.get_latest_counts(series_sink.read(spark)), "entity", "count"
    ) == [("Avo", 2), ("Bel", 2)]


def test_changed_only_omits_unchanged_totals(spark, feed):
    job = news.publish_entity_counts(feed.stream, feed.sink, changed_only=True)
    feed.deliver(job, message(1, headline="Avo and Bel"))
    feed.deliver(job, message(2, headline="Bel"))
    assert collect_sorted_rows(
        news.parse_counts(feed.sink.read_newest(spark)), "entity", "count"
    ) == [("Bel", 2)]


def test_history_includes_days_without_mentions_and_is_idempotent_on_replay(
    spark, feed
):
    history_sink = FolderSink(feed.sink.path, news.HISTORY_SCHEMA)
    job = news.record_entity_history(feed.stream, history_sink)
    feed.deliver_and_crash(job, message(1, 23, headline="Avo"))
    feed.deliver(job, (2, START + timedelta(days=3), None))
    rows = collect_sorted_rows(
        history_sink.read(spark).filter("processed_at IS NOT NULL"),
        "batch_day",
        "entity",
        "mentions",
    )
    assert rows == [(date(2024, 1, 1), "Avo", 1), (date(2024, 1, 4), "Avo", 1)]


def test_interrupted_backfill_resumes_from_failed_day(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, news_feed=[message(day, 24 * day, headline="Avo") for day in range(3)]
    )
    write_batch = FolderSink.__call__

    def fail_on_second_batch(sink, batch_df, batch_id):
        if batch_id == 1:
            raise OSError("made to fail")
        write_batch(sink, batch_df, batch_id)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patched.setattr(FolderSink, "__call__", fail_on_second_batch)
        news_jobs.news_entity_history(spark, data_dir, output_dir=str(tmp_path / "out"))
    history_df = news_jobs.news_entity_history(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert collect_sorted_rows(history_df) == [
        (date(2024, 1, day), "Avo", day) for day in (1, 2, 3)
    ]


def test_upsert_is_idempotent_on_replay(spark, feed):
    table = news.get_entity_totals_table(spark, feed.sink.path)
    job = news.upsert_entity_totals(feed.stream, table)
    feed.deliver(job, message(1, headline="Avo and Bel"))
    feed.deliver_and_crash(job, message(2, 30, headline="Avo"))
    feed.deliver(job)
    assert collect_sorted_rows(table.read()) == [
        ("Avo", 2, START + timedelta(hours=30)),
        ("Bel", 1, START),
    ]


def test_folder_sink_rejects_restart_with_new_checkpoint(spark, feed):
    job = StreamJob(feed.stream, feed.sink)
    feed.deliver(job, message(1))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.catch_up(f"{feed.checkpoint}_new")


def test_job_with_trigger_interval_runs_until_stopped(spark, feed):
    create_inline_table(
        spark, [message(1, headline="Avo")], MESSAGE_SCHEMA
    ).write.parquet(feed.inbox, mode="append")
    original_conf = spark.conf.getAll
    query = news.publish_entity_counts(feed.stream, feed.sink).start(
        feed.checkpoint, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and feed.sink.read(spark).count() == 1
        assert spark.conf.getAll == original_conf
    finally:
        query.stop()


def test_late_articles_are_counted_by_utc_event_date(spark, tmp_path):
    epoch_seconds = [
        0,
        86_399,
        86_400,
        253_402_300_799,
        253_402_300_800,
        -1,
        1.5,
        "0",
        None,
        1,
    ]
    data_dir = write_tables(
        tmp_path,
        news_feed=[
            message(n, 500 * n, headline="Avo", datetime=s)
            for n, s in enumerate(epoch_seconds)
        ],
    )
    trends = collect_sorted_rows(
        news_jobs.news_daily_trends_stream(spark, data_dir), "published_day", "mentions"
    )
    assert trends == [
        (date(1970, 1, 1), 3),
        (date(1970, 1, 2), 1),
        (date(9999, 12, 31), 1),
    ]


def test_entity_type_uses_first_matching_rule(spark, tmp_path):
    text = "Dr Avo Bank met Ms Bel in Cor Corp, in Port Dun in Bank within Elo on Monday, said Dr in Éé"
    data_dir = write_tables(
        tmp_path, news_feed=[message(1, headline=text), message(2, headline="in Fal")]
    )
    assert collect_sorted_rows(
        news_jobs.news_entities_by_type(spark, data_dir), "entity_type", "entity"
    ) == [
        ("GPE", "Bank"),
        ("GPE", "Port Dun"),
        ("ORG", "Cor Corp"),
        ("ORG", "Dr Avo Bank"),
        ("PERSON", "Ms Bel"),
    ]


def test_top_entities_ingests_new_files_and_deduplicates_articles(spark, tmp_path):
    def append_and_report(*messages):
        create_inline_table(spark, messages, MESSAGE_SCHEMA).write.parquet(
            str(tmp_path / "news_feed.parquet"), mode="append"
        )
        return collect_sorted_rows(
            news_jobs.news_top_entities(
                spark, str(tmp_path), k=1, output_dir=str(tmp_path / "out")
            )
        )

    assert append_and_report(message(1, id=1, headline="Other and Other")) == [
        (1, "Other", 2, False)
    ]
    report = append_and_report(
        message(2, 1, id=1, headline="Again"),
        message(3, 1, id=2, headline="Other, Avo, Bel"),
    )
    assert report == [(1, "Other", 3, False), (2, "Other", 2, True)]


def test_malformed_messages_are_quarantined_with_raw_payloads(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        news_feed=[
            message(1, headline="", summary=""),
            (2, START, "{cut"),
            (3, START, None),
        ],
    )
    parsed_df = news_jobs.news_parse_validate(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert collect_sorted_rows(parsed_df, "msg_id", "well_formed", "article_text") == [
        (1, True, ". "),
        (2, False, None),
        (3, False, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "kind=quarantine")),
        "msg_id",
        "payload",
    ) == [(2, "{cut"), (3, None)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "kind=article")), "msg_id"
    ) == [(1,)]


def test_payload_with_invalid_escape_is_quarantined_and_excluded_from_deduplication(
    spark, tmp_path
):
    payloads = [
        r'{"headline":"Aa\u12","id":1}',
        '{"id":1,"headline":"Good"}',
        r'{"headline":"Ghost","summary":"x\u12","id":2,"datetime":5}',
    ]
    data_dir = write_tables(
        tmp_path, news_feed=[(n, START, payload) for n, payload in enumerate(payloads)]
    )
    news_jobs.news_parse_validate(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "kind=quarantine")), "msg_id"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(news_jobs.news_entity_mentions(spark, data_dir)) == [
        (1, 1, "Good")
    ]
    assert collect_sorted_rows(
        news_jobs.news_ingest_stream(spark, data_dir), "msg_id", "headline"
    ) == [(1, "Good")]


def test_deduplication_keeps_earliest_record_across_out_of_order_batches(
    spark, tmp_path
):
    for row in (
        message(1, 50, id=1, headline="Late"),
        message(2, 0, id=1, headline="Early"),
    ):
        append_row(spark, tmp_path, "news_feed", row)
    report_df = news_jobs.news_top_entities(
        spark, str(tmp_path), batch_bytes=1, output_dir=str(tmp_path / "out")
    )
    assert collect_sorted_rows(report_df) == [(1, "Early", 1, False)]
    assert len(list((tmp_path / "out" / "articles").glob("batch_id=*"))) == 2


@pytest.mark.parametrize(
    ("job", "table", "row", "key"),
    [
        (words.word_count_stream, "documents", (1, "again", None, None), ("again",)),
        (
            news_jobs.news_entities_by_type,
            "news_feed",
            message(1, headline="Avo Corp"),
            ("ORG", "Avo Corp"),
        ),
    ],
)
def test_counts_accumulate_across_size_limited_batches_and_restart(
    spark, tmp_path, job, table, row, key
):
    for num_files, total in ((2, 2), (1, 3)):
        for _ in range(num_files):
            append_row(spark, tmp_path, table, row)
        assert collect_sorted_rows(
            job(spark, str(tmp_path), batch_bytes=1, output_dir=str(tmp_path / "out"))
        ) == [(*key, total)]
        assert len(list((tmp_path / "out" / "counts").glob("batch_id=*"))) == total


def test_race_upsert_skips_replayed_batch_and_keeps_latest_record(
    spark, feed, tmp_path
):
    table = races.get_results_table(spark, feed.sink.path)
    job = races.build_upsert_job(
        FolderSource(f"{tmp_path}/race_writes.parquet", SCHEMAS["race_writes"]).read(
            spark
        ),
        table,
    )
    append_row(
        spark,
        tmp_path,
        "race_writes",
        (2, 2015, "race", 1, None, "newer", 0, START, None),
    )
    feed.deliver_and_crash(job)
    files_before_replay = table.read().inputFiles()
    feed.deliver(job)
    assert table.read().inputFiles() == files_before_replay
    append_row(
        spark,
        tmp_path,
        "race_writes",
        (1, 2015, "race", 1, None, "late and older", 0, START, None),
    )
    feed.deliver(job)
    assert collect_sorted_rows(table.read(), "cyclist_name") == [("newer",)]


def test_state_partition_count_is_configurable(spark, feed, tmp_path):
    create_inline_table(
        spark, [message(1, headline="Avo")], MESSAGE_SCHEMA
    ).write.parquet(feed.inbox, mode="append")
    news.publish_entity_counts(feed.stream, feed.sink).start(
        feed.checkpoint, state_partitions=3
    ).awaitTermination()
    assert sorted(
        path.name for path in (tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*")
    ) == ["0", "1", "2"]


def test_published_totals_use_latest_count_even_if_lower(spark, tmp_path):
    count_messages = [
        message(
            1, entity="Avo", count=2**40, timestamp="2024-01-01T11:00:00.000+02:00"
        ),
        message(2, entity="Avo", count=3, timestamp="2024-01-01T10:00:00.000Z"),
        message(3, entity="Avo", count=2, timestamp="2024-01-01T10:00:00.000Z"),
        message(4, entity="Avo", count="many", timestamp="2024-01-02T10:00:00.000Z"),
        message(5, entity="Bel", count=1, timestamp="2024-02-30T10:00:00.000Z"),
        (6, START, None),
    ]
    totals_df = news_jobs.news_published_totals(
        spark, write_tables(tmp_path, count_feed=count_messages)
    )
    assert collect_sorted_rows(totals_df) == [("Avo", 3, datetime(2024, 1, 1, 10))]


def test_word_count_stream_counts_raw_tokens_and_prints_to_console(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, documents=[(1, " A  a\r\n\nA "), (2, ""), (3, None)]
    )
    assert collect_sorted_rows(words.word_count_stream(spark, data_dir)) == [
        ("", 5),
        ("A", 2),
        ("a\r", 1),
    ]
    stdout = capsys.readouterr().out
    assert "Batch: 0" in stdout and "|A|2|" in stdout.replace(" ", "")


@pytest.mark.parametrize("kind", SUBSCRIPTION_KINDS)
def test_kafka_source_sets_exactly_one_subscription_option(kind):
    options = KafkaSource("broker:9092", kind, "news", batch_messages=500).options()
    rate_limit = {"maxOffsetsPerTrigger": "500"}
    assert (
        options
        == {
            "kafka.bootstrap.servers": "broker:9092",
            kind: "news",
            "startingOffsets": "earliest",
        }
        | rate_limit
    )


def test_kafka_options_are_validated():
    assert KafkaSink("broker:9092", "counts").options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "counts",
    }
    valid_args = ("broker:9092", "subscribe", "news", "latest", 500)
    assert (
        KafkaSource(*valid_args, {"minPartitions": "9"}).options()["minPartitions"]
        == "9"
    )
    for invalid_args in [
        ("broker:9092", "listen", "news"),
        ("", "subscribe", "news"),
        (*valid_args, {"assign": "{}"}),
    ]:
        with pytest.raises(ValueError):
            KafkaSource(*invalid_args)


def test_kafka_records_convert_to_messages_with_unique_offset_ordered_ids(spark):
    rows = [
        ("a", 0, 7, "é".encode()),
        ("a", 0, 8, None),
        ("a", 1, 7, b""),
        ("b", 0, 7, b""),
    ]
    records_df = create_inline_table(
        spark, rows, "topic string, partition int, offset bigint, value binary"
    )
    first, second, *others = from_kafka_records(
        records_df.withColumn("timestamp", F.timestamp_seconds(F.lit(1_704_067_200)))
    ).collect()
    assert (first.received_at, first.payload, second.payload) == (START, "é", None)
    assert second.msg_id == first.msg_id + 1
    assert len({row.msg_id for row in (first, second, *others)}) == 4
