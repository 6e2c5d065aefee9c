"""Word statistics over a batch or streaming DataFrame with a `text` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import line_pieces


def words(
    df: DataFrame, *keep_cols: str, longer_than: int = 0, lowercase: bool = False
) -> DataFrame:
    """Tokenize `text` on spaces and line breaks, returning one row per `word` occurrence along with `keep_cols`.

    Length is measured in code points after lowercasing, which can change it.
    """
    text = F.lower("text") if lowercase else F.col("text")
    return df.select(*keep_cols, F.explode(line_pieces(text)).alias("word")).filter(
        F.length("word") > longer_than
    )


def words_starting_with(df: DataFrame, prefix: str) -> DataFrame:
    """Return one row per occurrence of a lowercased `word` that starts with `prefix`, ignoring case.

    A regex prefilters words by their first character to avoid extracting and lowercasing the rest.
    """
    if not prefix:
        return words(df, lowercase=True)
    lower_prefix = prefix.lower()
    pattern = rf"(?=(?iu)\x{{{ord(lower_prefix[0]):x}}})(?<![^ \n\r])[^ \n\r]+"
    candidates = df.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    )
    return candidates.select(F.lower("word").alias("word")).filter(
        F.col("word").startswith(lower_prefix)
    )


def count_words(
    df: DataFrame, *, longer_than: int = 0, lowercase: bool = False
) -> DataFrame:
    """Count the `occurrences` of each distinct `word`. Partial aggregation prevents skew from frequent words."""
    tokens = words(df, longer_than=longer_than, lowercase=lowercase)
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))
