"""Running word count over a stream of text messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import pieces
from tallyworks.streaming.endpoints import ConsoleSink, Sink
from tallyworks.streaming.runner import StreamJob

WORD_COUNT_SCHEMA = "word string, occurrences bigint"


def running_word_count(
    messages: DataFrame, sink: Sink | None = None, console_rows: int = 20
) -> StreamJob:
    """Split each `payload` on single spaces and count the tokens case-sensitively, including empty tokens.

    After each batch, print the top counts and write all counts to `sink`, if provided.
    """
    words = messages.select(F.explode(pieces(F.col("payload"))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("occurrences"))
    return StreamJob(
        counts,
        ConsoleSink((F.desc("occurrences"), "word"), console_rows, sink),
        "complete",
    )
