"""Convert raw documents to token ids: quality filtering, near-duplicate removal, source mixing and BPE encoding.

    python corpus_pipeline.py DATA OUT

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. All stages accept empty DataFrames and nulls in any
column; null text is treated as an empty string.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.bpe import encode_and_verify, load_vocabulary
from tallyworks.llm.jaccard import drop_near_duplicates
from tallyworks.llm.jobs import read, with_copy_counts, with_quality_scores
from tallyworks.llm.mixing import repeat_documents
from tallyworks.llm.quality_rules import apply_rules
from tallyworks.session import build_session
from tallyworks.workspace import snapshot

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table. Keep all if no labels are usable."""
    return _unwrap_documents(
        with_quality_scores(
            _wrap_documents(docs), read(spark, sf_dir, "labels")
        ).filter("kept")
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, such as empty or short text. Duplicate rows get the same result."""
    return _unwrap_documents(
        apply_rules(_wrap_documents(docs), language="lang").filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group and all rows with a null id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their original ids."""
    return _unwrap_documents(repeat_documents(with_copy_counts(_wrap_documents(docs))))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, `lang`, `source`, `token_ids`, `n_tokens` and a round-trip flag."""
    encoded = encode_and_verify(
        docs.select("doc_id", "lang", "source", "text"), load_vocabulary()
    )
    token_ids = F.col("tokens.ids").alias("token_ids")
    n_tokens = F.size("tokens.ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", token_ids, n_tokens, "tokens.round_trip"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns, nesting the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )


def _unwrap_documents(docs: DataFrame) -> DataFrame:
    return docs.select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)


if __name__ == "__main__":
    main()
