"""Jobs that run the operators on the tables in a data directory, using production settings.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `embeddings` (vec_id,
embedding, label). Jobs return one narrow row per record, with digests in place of long outputs, so that runs can
be compared. Call the operators directly to get the texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.bpe import decode_ids, encode_texts, load_vocabulary
from tallyworks.llm.jaccard import cluster_near_duplicates
from tallyworks.llm.license_templates import DEFAULT_TEMPLATES, FAMILY_NAMES
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.mixing import assign_cyclic_weights, plan_mix
from tallyworks.llm.neighbours import find_near_duplicate_vectors
from tallyworks.llm.quality_classifier import classify, fit_text_model
from tallyworks.llm.quality_rules import apply_rules
from tallyworks.llm.sharding import assign_shards, shard_for_key
from tallyworks.llm.text import word_count
from tallyworks.sources.tables import table_path

SOURCE_WEIGHT_PATTERN = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all the columns present in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules; `base_failed` flags documents that are too short or repetitive."""
    evaluated = apply_rules(read(spark, data_dir, "documents"), language="lang")
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        _join_distinct_labels(F.col("failed_rules")).alias("failed_rules")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes; the base columns cover only license family names."""
    family_indices = [DEFAULT_TEMPLATES.index(template) for template in FAMILY_NAMES]
    scanned = scan_licenses(read(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(family_indices))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        _join_distinct_labels(F.col("base.label")).alias("base_labels"),
        _join_distinct_labels(F.col("labels")).alias("labels"),
        "score",
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at a Jaccard similarity threshold of 80% on five-word shingles."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors transitively at a cosine similarity threshold of 0.93, keeping one per cluster."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot by id; `grown_shard` is its assignment if one more shard were added."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_stats = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    assigned = assign_shards(
        doc_stats.withColumn("law", F.lit("key")), "doc_id", shards
    )
    return assigned.withColumn("grown_shard", shard_for_key("doc_id", shards + 1))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix by source and report the words sampled from each document, including repeats."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    planned = with_copy_counts(read(spark, data_dir, "documents"))
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, using a classifier trained on the labels."""
    scored = with_quality_scores(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", "evidence", "host_quality", "path_quality", "quality", "kept"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    return token_digests(read(spark, data_dir, "documents"), tokenizer_path)


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality scores. The documents have no URL, so `source` is used as the host and `lang` as the path."""
    return classify(
        docs,
        fit_text_model(docs, labels),
        host=F.col("source"),
        path=F.col("lang"),
        labels=labels,
    )


def with_copy_counts(docs: DataFrame) -> DataFrame:
    """Plan a mix with the same word count as the corpus, assigning source weights 5, 2 and 1 round-robin."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_PATTERN), word_count("text")
    )


def token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute each row's `n_tokens` and the SHA-256 digests of its packed token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_path)
    encoded = encode_texts(
        docs.select("doc_id", "text"), vocabulary, packed=True
    ).withColumns(
        {
            "n_tokens": (F.length("token_ids") / 4).cast("bigint"),
            "ids_sha256": F.sha2("token_ids", 256),
        }
    )
    return (
        decode_ids(encoded, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
