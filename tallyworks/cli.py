"""Command-line interface: run any job on a data directory, or run a streaming job against a live source."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from itertools import groupby
from typing import Any, get_args
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.entities import capitalized_runs
from tallyworks.ml.recognizers import model_recognizer
from tallyworks.plans import Job, all_jobs, races
from tallyworks.session import build_session
from tallyworks.sources.tables import BATCH_BYTES, SCHEMAS, table_path
from tallyworks.sources.text_files import read_numbered_lines
from tallyworks.streaming import news
from tallyworks.streaming.endpoints import (
    MAX_MESSAGES_PER_BATCH,
    MESSAGE_SCHEMA,
    SUBSCRIPTION_KINDS,
    FolderSink,
    FolderSource,
    KafkaSink,
    KafkaSource,
    Sink,
)
from tallyworks.streaming.runner import StreamJob
from tallyworks.streaming.word_count import WORD_COUNT_SCHEMA, running_word_count
from tallyworks.workspace import new_folder

KAFKA_PREFIX = "kafka://"
PUBLISHING_STAGES = ("ingest", "count")
STORAGE_STAGES = ("index", "history", "upsert", "types", "trends")
NER_STAGES = ("count", "history", "upsert", "trends")


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives it"
    )
    session_parser.add_argument(
        "--conf", type=_assignment, action="append", default=[], metavar="SETTING=VALUE"
    )
    stream_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    stream_parser.add_argument(
        "--interval",
        default="0 seconds",
        help="least time between batches (default: %(default)s)",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="take what has arrived so far, then stop"
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most bytes of files in one batch",
    )
    stream_parser.add_argument(
        "--batch-messages",
        type=int,
        default=MAX_MESSAGES_PER_BATCH,
        help="most Kafka messages in one batch",
    )
    stream_parser.add_argument(
        "--source-option",
        type=_assignment,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of the state; fixed at the first start",
    )

    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run a job on a data folder"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "parameters", type=_assignment, nargs="*", metavar="PARAMETER=VALUE"
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of printing its start",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    run_parser.set_defaults(command=_run)

    import_parser = subparsers.add_parser(
        "import-lines",
        parents=[session_parser],
        help="make the input_lines table of text files",
    )
    import_parser.add_argument("source")
    import_parser.add_argument("data_dir")
    import_parser.set_defaults(command=_import_lines)

    word_count_parser = subparsers.add_parser(
        "word-count",
        parents=[stream_parser],
        help="print running word counts of Kafka messages",
    )
    word_count_parser.add_argument("servers", help="host:port, or several with commas")
    word_count_parser.add_argument("kind", choices=SUBSCRIPTION_KINDS)
    word_count_parser.add_argument(
        "topics",
        help="partitions as JSON, topics with commas, or a pattern, as the kind asks",
    )
    word_count_parser.add_argument("--starting-offsets", default="latest")
    word_count_parser.add_argument(
        "--checkpoint",
        help="where to save progress; without it a restart counts from zero",
    )
    word_count_parser.add_argument(
        "--sink", help="a folder in which to store all counts after each batch"
    )
    word_count_parser.add_argument(
        "--rows", type=int, default=20, help="how many counts to print"
    )
    word_count_parser.set_defaults(command=_word_count)

    news_parser = subparsers.add_parser(
        "news", parents=[stream_parser], help="run a stage of the news application"
    )
    news_parser.add_argument("stage", choices=PUBLISHING_STAGES + STORAGE_STAGES)
    news_parser.add_argument(
        "--source",
        required=True,
        help="kafka://SERVERS/TOPICS, or a folder of messages",
    )
    news_parser.add_argument(
        "--sink",
        required=True,
        help="a folder; for ingest and count also kafka://SERVERS/TOPIC",
    )
    news_parser.add_argument(
        "--checkpoint", required=True, help="where to save progress"
    )
    news_parser.add_argument(
        "--model",
        help="ONNX model folder or spaCy pipeline to use instead of the built-in rule",
    )
    news_parser.add_argument(
        "--labels", nargs="+", help="the model's entity types to keep"
    )
    news_parser.add_argument(
        "--changed-only",
        action="store_true",
        help="count: publish only the totals that changed",
    )
    news_parser.add_argument(
        "--buckets",
        type=int,
        help="upsert: number of buckets from the next compaction on",
    )
    news_parser.set_defaults(command=_news)

    upsert_parser = subparsers.add_parser(
        "race-upsert",
        parents=[stream_parser],
        help="keep the table of race results current",
    )
    upsert_parser.add_argument(
        "--source", required=True, help="folder in which Parquet files of writes appear"
    )
    upsert_parser.add_argument("--table", required=True, help="folder of the table")
    upsert_parser.add_argument(
        "--buckets", type=int, help="number of buckets from the next compaction on"
    )
    upsert_parser.add_argument(
        "--checkpoint", required=True, help="where to save progress"
    )
    upsert_parser.set_defaults(command=_race_upsert)
    return parser


def _list(_: argparse.Namespace) -> None:
    for module, jobs in groupby(all_jobs().values(), key=lambda job: job.__module__):
        print(f"\n{module.rpartition('.')[2]}")
        for job in jobs:
            print(
                f"  {job.__name__}({', '.join(_get_job_parameters(job))})\n      {inspect.getdoc(job).splitlines()[0]}"
            )


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs().get(arguments.job)
    if job is None:
        raise UsageError(f"there is no job {arguments.job!r}; see the command 'list'")
    job_params = _get_job_parameters(job)
    raw_values = dict(arguments.parameters)
    if unknown := sorted(raw_values.keys() - job_params.keys()):
        raise UsageError(
            f"{arguments.job} has no parameter {unknown[0]!r}; it takes: {', '.join(job_params) or 'none'}"
        )
    spark = _create_session(arguments)
    result = job(
        spark,
        arguments.data_dir,
        **{
            name: _parse_parameter_value(spark, job_params[name], text)
            for name, text in raw_values.items()
        },
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)


def _import_lines(arguments: argparse.Namespace) -> None:
    lines = read_numbered_lines(_create_session(arguments), arguments.source)
    lines.write.parquet(table_path(arguments.data_dir, "input_lines"))


def _word_count(arguments: argparse.Namespace) -> None:
    source = _build_kafka_source(
        arguments,
        arguments.servers,
        arguments.kind,
        arguments.topics,
        arguments.starting_offsets,
    )
    sink = FolderSink(arguments.sink, WORD_COUNT_SCHEMA) if arguments.sink else None
    _run_streaming_job(
        running_word_count(
            source.read(_create_session(arguments)), sink, arguments.rows
        ),
        arguments,
    )


def _news(arguments: argparse.Namespace) -> None:
    if arguments.stage in STORAGE_STAGES and arguments.sink.startswith(KAFKA_PREFIX):
        raise UsageError(
            f"the {arguments.stage} stage writes a table, so its sink must be a folder"
        )
    if arguments.model and arguments.stage not in NER_STAGES:
        raise UsageError(
            f"--model applies to these stages only: {', '.join(NER_STAGES)}"
        )
    if arguments.labels and not arguments.model:
        raise UsageError("--labels needs --model")
    source = _build_source(arguments)
    sink = _build_sink(arguments.sink)
    spark = _create_session(arguments)
    messages = source.read(spark)
    recognizer = (
        model_recognizer(spark, arguments.model, arguments.labels)
        if arguments.model
        else capitalized_runs
    )
    match arguments.stage:
        case "ingest":
            job = news.ingest(messages, sink)
        case "count":
            job = news.publish_entity_counts(
                messages, sink, recognizer, changed_only=arguments.changed_only
            )
        case "index":
            job = news.index_counts(messages, sink)
        case "history":
            job = news.record_entity_history(messages, sink, recognizer)
        case "upsert":
            totals = news.get_entity_totals_table(
                spark, arguments.sink, arguments.buckets
            )
            job = news.upsert_entity_totals(messages, totals, recognizer)
        case "types":
            job = news.count_typed_entities(messages, sink)
        case _:
            job = news.count_daily_mentions(messages, sink, recognizer)
    _run_streaming_job(job, arguments)


def _race_upsert(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    writes = _build_folder_source(arguments, SCHEMAS["race_writes"]).read(spark)
    _run_streaming_job(
        races.build_upsert_job(
            writes, races.get_results_table(spark, arguments.table, arguments.buckets)
        ),
        arguments,
    )


def _run_streaming_job(job: StreamJob, arguments: argparse.Namespace) -> None:
    checkpoint = arguments.checkpoint or new_folder(job.stream.sparkSession, "stream")
    job.start(
        checkpoint,
        None if arguments.once else arguments.interval,
        arguments.state_partitions,
    ).awaitTermination()


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _build_source(arguments: argparse.Namespace) -> KafkaSource | FolderSource:
    if not arguments.source.startswith(KAFKA_PREFIX):
        return _build_folder_source(arguments, MESSAGE_SCHEMA)
    servers, topics = _parse_kafka_address(arguments.source)
    return _build_kafka_source(arguments, servers, "subscribe", topics, "earliest")


def _build_folder_source(arguments: argparse.Namespace, schema: str) -> FolderSource:
    return FolderSource(
        arguments.source, schema, arguments.batch_bytes, dict(arguments.source_option)
    )


def _build_kafka_source(
    arguments: argparse.Namespace, servers: str, kind: str, topics: str, offsets: str
) -> KafkaSource:
    try:
        return KafkaSource(
            servers,
            kind,
            topics,
            offsets,
            arguments.batch_messages,
            dict(arguments.source_option),
        )
    except ValueError as error:
        raise UsageError(error) from error


def _build_sink(address: str) -> Sink:
    return (
        KafkaSink(*_parse_kafka_address(address))
        if address.startswith(KAFKA_PREFIX)
        else FolderSink(address)
    )


def _parse_kafka_address(address: str) -> tuple[str, str]:
    parts = urlsplit(address)
    if not parts.netloc or not parts.path.strip("/"):
        raise UsageError(f"expected kafka://SERVERS/TOPIC, not {address!r}")
    return parts.netloc, parts.path.strip("/")


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if param.kind == param.KEYWORD_ONLY
    }


def _parse_parameter_value(
    spark: SparkSession, parameter: inspect.Parameter, text: str
) -> Any:
    """Parse a value by its annotation: strings as is, DataFrames from a Parquet path, others as Python literals."""
    if parameter.annotation in (str, str | None):
        return text
    if DataFrame in get_args(parameter.annotation):
        return spark.read.parquet(text)
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError) as error:
        raise UsageError(
            f"{parameter.name} takes a Python literal, not {text!r}"
        ) from error
