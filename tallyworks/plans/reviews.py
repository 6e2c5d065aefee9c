"""Tokenization, TF-IDF features and sentiment classification for short labelled reviews.

Each line of the `reviews` file holds the review text, a tab and a label: 1 for positive or 0 for negative.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.arrays import total
from tallyworks.functions.text import tokens
from tallyworks.ml.features import hash_terms, build_idf_stage, filter_stop_words
from tallyworks.ml.linear import ElasticNetParams, classify
from tallyworks.ml.split import DEFAULT_SEED, mark_test_rows
from tallyworks.sources.tables import read_input_lines
from tallyworks.workspace import checkpoint


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse each line into `label` and `text`, skipping malformed lines."""
    return lines.filter(F.col("line_text").rlike(r"\A[^\t]*+\t[01]\z")).select(
        "line_id",
        F.col("line_text").endswith("1").cast("int").alias("label"),
        F.substring_index("line_text", "\t", 1).alias("text"),
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercase tokens, before and after removing English stop words."""
    tokenized = _read_reviews(spark, data_dir).select(
        "line_id", "label", tokens(F.col("text")).alias("tokens")
    )
    return filter_stop_words(tokenized, "tokens", "kept")


def review_hashed_tf_idf(
    spark: SparkSession, data_dir: str, *, buckets: int = 20
) -> DataFrame:
    """Compute each review's hashed term frequencies and TF-IDF weights."""
    hashed = checkpoint(
        hash_terms(
            _read_reviews(spark, data_dir).drop("label"),
            buckets,
            remove_stop_words=False,
        )
    )
    term_counts = vector_to_array(F.col("hashed"))
    if hashed.isEmpty():
        tf_idf = hashed.withColumn("features", F.col("hashed"))
    else:
        tf_idf = build_idf_stage().fit(hashed).transform(hashed)
    return tf_idf.select(
        "line_id",
        total(term_counts).cast("int").alias("token_count"),
        term_counts.cast("array<int>").alias("counts"),
        vector_to_array(F.col("features")).alias("weights"),
    )


def review_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = 4096,
    penalty: float = 0.01,
    l1_share: float = 0.0,
    remove_stop_words: bool = True,
    test_share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a binary sentiment classifier on TF-IDF features and evaluate it on held-out reviews.

    A small, sparse model such as `buckets=20, penalty=0.3, l1_share=0.8` is allowed but underfits: hash
    collisions mix positive and negative terms, and regularization then shrinks every coefficient to zero.
    """
    with_test_flag = mark_test_rows(
        _read_reviews(spark, data_dir), ["line_id"], test_share, seed
    )
    hashed = hash_terms(with_test_flag, buckets, remove_stop_words=remove_stop_words)
    params = ElasticNetParams(penalty, l1_share, max_iterations=1000)
    return classify(hashed, "label", lambda _: build_idf_stage(), params).scored.drop(
        "hashed"
    )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reviews(read_input_lines(spark, data_dir, "reviews"))
