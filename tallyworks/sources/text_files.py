"""Read plain text files line by line, and read and write counts as tab-separated lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.ranking import with_global_row_number


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` into a `text` column, one row per line."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame with the `input_lines` schema.

    `line_id` is unique and increases within a file, even across input splits. `file_name` is the
    file's name up to its first dot, so `films.tsv.gz` becomes `films`.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.substring_index("_metadata.file_name", ".", 1).alias("file_name"),
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    numbered_lines = with_global_row_number(
        lines, ["file_path", "file_block_start", "read_order"], "line_id"
    )
    return numbered_lines.select("line_id", "file_name", "line_text")


def write_counts(counts: DataFrame, path: str, label_col: str, count_col: str) -> None:
    """Write `label<TAB>count` lines to a new directory, sorted by descending count across files in name order."""
    counts.orderBy(F.desc(count_col), label_col).select(
        F.concat_ws("\t", label_col, count_col)
    ).write.text(path)


def read_counts(
    spark: SparkSession, path: str, label_col: str, count_col: str
) -> DataFrame:
    """Read the output of `write_counts`. Lines are split on the last tab because labels may contain tabs."""
    line = F.col("value")
    count_text = F.substring_index(line, "\t", -1)
    return spark.read.text(path).select(
        F.left(line, F.length(line) - F.length(count_text) - 1).alias(label_col),
        count_text.cast("bigint").alias(count_col),
    )
