"""Word statistics for a text corpus.

Text is tokenized on spaces and line breaks, keeping punctuation. By default, a long word has more than five
characters. `word_count_stream` uses its own, simpler tokenization.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import initial, starts_with_letter
from tallyworks.operators.ranking import with_global_row_number
from tallyworks.operators.sketches import distinct_estimate
from tallyworks.operators.words import count_words, words, words_starting_with
from tallyworks.sources.tables import BATCH_BYTES, read_table, stream_table
from tallyworks.sources.text_files import read_counts, read_lines, write_counts
from tallyworks.streaming.endpoints import FolderSink
from tallyworks.streaming.word_count import WORD_COUNT_SCHEMA, running_word_count
from tallyworks.workspace import new_folder


def book_word_count(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Count long words in a directory of text files, ignoring case, and write them as text sorted by count."""
    output_dir = output_dir or new_folder(spark, "word_counts")
    counts = count_words(
        read_lines(spark, data_dir), longer_than=longer_than, lowercase=True
    )
    write_counts(counts, output_dir, "word", "occurrences")
    return read_counts(spark, output_dir, "word", "occurrences")


def word_count_cased(
    spark: SparkSession, data_dir: str, *, longer_than: int = 5
) -> DataFrame:
    """Count long words case-sensitively and rank them by frequency."""
    counts = count_words(_read_documents(spark, data_dir), longer_than=longer_than)
    return with_global_row_number(counts, [F.desc("occurrences"), "word"])


def long_word_vocabulary(
    spark: SparkSession, data_dir: str, *, longer_than: int = 5
) -> DataFrame:
    """Return each distinct long word with its length, lowercase and uppercase forms, and first character."""
    word = F.col("word")
    vocabulary = words(
        _read_documents(spark, data_dir), longer_than=longer_than
    ).distinct()
    return vocabulary.select(
        word,
        F.length(word).alias("word_length"),
        F.lower(word).alias("lower_word"),
        F.upper(word).alias("upper_word"),
        initial(word).alias("initial"),
        starts_with_letter(word).alias("starts_with_letter"),
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, *, longer_than: int = 5
) -> DataFrame:
    """Estimate the number of distinct long words per language without shuffling the words themselves."""
    by_language = words(
        _read_documents(spark, data_dir), "lang", longer_than=longer_than
    ).groupBy("lang")
    return by_language.agg(
        F.count("*").alias("occurrences"),
        distinct_estimate("word").alias("distinct_estimate"),
    )


def z_word_mean_length(
    spark: SparkSession, data_dir: str, *, letter: str = "z"
) -> DataFrame:
    """Return the count and mean length of words starting with `letter`, ignoring case."""
    matching_words = words_starting_with(_read_documents(spark, data_dir), letter)
    return matching_words.agg(
        F.count("*").alias("occurrences"), F.avg(F.length("word")).alias("mean_length")
    )


def mean_length_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count and mean length per first letter, ignoring case, ranked by letter."""
    by_initial = words(_read_documents(spark, data_dir), lowercase=True).groupBy(
        initial(F.col("word")).alias("initial")
    )
    lengths = by_initial.agg(
        F.count("*").alias("occurrences"), F.avg(F.length("word")).alias("mean_length")
    )
    # Rank non-letter initials last and filter afterwards, so the predicate runs per initial instead of per word.
    is_letter = starts_with_letter(F.col("initial"))
    ranked = with_global_row_number(lengths, [is_letter.desc(), "initial"]).filter(
        is_letter
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def word_count_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the streaming word count with one message per document line, and return the latest counts.

    A rerun with the same `output_dir` resumes from the checkpoint and reads only new files.
    """
    output_dir = output_dir or new_folder(spark, "word_count_stream")
    documents = stream_table(spark, data_dir, "documents", batch_bytes)
    sink = FolderSink(f"{output_dir}/counts", WORD_COUNT_SCHEMA)
    lines = documents.select(F.explode(F.split("text", "\n")).alias("payload"))
    running_word_count(lines, sink).catch_up(f"{output_dir}/checkpoint")
    return sink.read_newest(spark)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
