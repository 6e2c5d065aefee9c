"""TF-IDF weighting and search over a table with a `text` column and a unique key.

Terms are stored as strings rather than hashed, and the vocabulary is never collected on a single node.
"""

from collections import Counter
from math import hypot

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import count_runs
from tallyworks.functions.text import terms
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.totals import row_count_subquery
from tallyworks.workspace import checkpoint_with_metrics


def term_statistics(documents: DataFrame) -> DataFrame:
    """Return each `term` with its document frequency (`text_count`) and `idf`, ln((N + 1) / (text_count + 1))."""
    doc_terms = documents.select(
        F.explode(F.array_distinct(terms(F.col("text")))).alias("term")
    )
    doc_counts = doc_terms.groupBy("term").agg(F.count("*").alias("text_count"))
    return doc_counts.withColumn(
        "idf", F.ln((row_count_subquery(documents) + 1) / (F.col("text_count") + 1))
    )


def tf_idf(documents: DataFrame, term_stats: DataFrame | None = None) -> DataFrame:
    """Return one row per document and distinct `term`, with its `term_count`, `text_count`, `idf` and `weight`.

    Term frequencies are computed within each row, without a shuffle. Columns other than `text` are preserved.
    `term_stats` is computed from `documents` if not provided.
    """
    term_counts = documents.select(
        "*", F.inline(count_runs(terms(F.col("text")))).alias("term", "term_count")
    ).drop("text")
    joined = lookup_join(
        term_counts,
        term_statistics(documents) if term_stats is None else term_stats,
        "term",
    )
    return joined.withColumn("weight", F.col("term_count") * F.col("idf"))


def search(documents: DataFrame, query: str) -> DataFrame:
    """Return the documents with a positive TF-IDF cosine similarity to `query`, reported as `score`.

    Term statistics cover all documents, but only those that contain a query term are scored.
    """
    query_terms = terms(F.lit(query))
    term, weight = F.col("term"), F.col("weight")
    term_stats, metrics = checkpoint_with_metrics(
        term_statistics(documents),
        terms=query_terms,
        idf=F.map_from_entries(
            F.collect_list(
                F.when(F.array_contains(query_terms, term), F.struct(term, "idf"))
            )
        ),
        unseen_idf=F.coalesce(F.max(F.col("idf") + F.log1p("text_count")), F.lit(0.0)),
    )
    query_vector = {
        token: n * metrics["idf"].get(token, metrics["unseen_idf"])
        for token, n in Counter(metrics["terms"]).items()
    }
    query_weight = F.coalesce(
        *[F.when(term == token, value) for token, value in query_vector.items()],
        F.lit(0.0)
    )

    group_cols = [name for name in documents.columns if name != "text"]
    return (
        tf_idf(
            documents.filter(F.arrays_overlap(terms(F.col("text")), query_terms)),
            term_stats,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(weight * query_weight).alias("dot"),
            F.sqrt(F.sum(weight * weight)).alias("norm"),
        )
        .filter(F.col("dot") > 0)
        .select(
            *group_cols,
            (F.col("dot") / (F.col("norm") * hypot(*query_vector.values()))).alias(
                "score"
            )
        )
    )
