"""Build feature vectors from numeric columns and text."""

from collections.abc import Sequence

from pyspark.ml.feature import (
    IDF,
    FeatureHasher,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite
from tallyworks.functions.text import terms

NUM_HASH_FEATURES = 262_144


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into a `features` vector. Values must not be null or NaN."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def hash_numeric_features(
    df: DataFrame, columns: Sequence[str], num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Replace numeric columns with `hashed`, a sparse vector indexed by the hash of each column name.

    Null, non-finite and zero values are omitted. Values whose indices collide are summed.
    """
    cleaned_columns = {
        name: F.when(is_finite(name) & (F.col(name) != 0), F.col(name))
        for name in columns
    }
    hasher = FeatureHasher(
        inputCols=list(columns), outputCol="hashed", numFeatures=num_features
    )
    return hasher.transform(df.withColumns(cleaned_columns)).drop(*columns)


def sparse_entries(vector: Column | str) -> tuple[Column, Column]:
    """Return the ascending indices and the values of a sparse vector without densifying it."""
    vector_struct = F.unwrap_udt(vector)
    return vector_struct["indices"], vector_struct["values"]


def occupied_slots(df: DataFrame) -> VectorSlicer:
    """Build a stage that slices `hashed` into `features`, keeping only the indices that are active in `df`.

    A feature that is zero in all training rows gets no weight, so dropping it leaves a linear model unchanged and
    saves tasks from sending full-width gradients. The number of collected indices is bounded by the vector size.
    """
    indices, _ = sparse_entries("hashed")
    active_indices = sorted(
        row[0] for row in df.select(F.explode(indices)).distinct().collect()
    )
    return VectorSlicer(
        inputCol="hashed", outputCol="features", indices=active_indices or [0]
    )


def filter_stop_words(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col` by removing Spark's English stop words from the lowercase tokens in `input_col`."""
    return StopWordsRemover(
        inputCol=input_col, outputCol=output_col, caseSensitive=True
    ).transform(df)


def hash_terms(df: DataFrame, buckets: int, *, remove_stop_words: bool) -> DataFrame:
    """Replace `text` with `hashed`, a sparse vector of term frequencies per hash bucket."""
    tokenized = df.withColumn("_terms", terms(F.col("text")))
    if remove_stop_words:
        tokenized = filter_stop_words(tokenized, "_terms", "_kept")
    hasher = HashingTF(
        inputCol="_kept" if remove_stop_words else "_terms",
        outputCol="hashed",
        numFeatures=buckets,
    )
    return hasher.transform(tokenized).drop("text", "_terms", "_kept")


def build_idf_stage() -> IDF:
    """Build a stage that fits the IDF, ln((N + 1) / (d + 1)), per bucket and scales `hashed` by it into `features`."""
    return IDF(inputCol="hashed", outputCol="features")
