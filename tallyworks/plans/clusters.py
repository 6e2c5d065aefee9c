"""Clustering and cluster evaluation jobs, using squared Euclidean distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import all_finite, is_finite
from tallyworks.functions.parsing import to_measure
from tallyworks.ml.clustering import kmeans, silhouette_scores
from tallyworks.operators.ranking import with_ids
from tallyworks.operators.totals import global_aggregates, with_global_aggregates
from tallyworks.sources.delimited import ColumnMap, read_csv, split_fields
from tallyworks.sources.tables import create_inline_table, read_input_lines, read_table
from tallyworks.workspace import checkpoint

# The fields that follow the district name in the crime file.
CRIME_RATES = ("murder", "assault", "robbery", "drugs")


def crime_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each district's four crime rates from comma-separated lines, dropping headers and malformed lines."""
    fields = split_fields(
        read_input_lines(spark, data_dir, "crime"), ["district", *CRIME_RATES], ","
    )
    rate_cols = [to_measure(F.col(name)).alias(name) for name in CRIME_RATES]
    return (
        fields.filter("is_complete")
        .select("line_id", "district", *rate_cols)
        .filter(all_finite(*CRIME_RATES))
    )


def crime_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    columns: ColumnMap | None = None,
    k: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on unscaled crime rates; return each district's cluster, centroid and the overall silhouette score.

    If `csv_path` is set, that CSV file is read instead of the crime lines, and `columns` maps its header names to
    the four rates and, optionally, `line_id`. Rows without a `line_id` are assigned IDs ordered by their rates.
    """
    if csv_path:
        schema = ", ".join(
            ["line_id bigint", *(f"{name} double" for name in CRIME_RATES)]
        )
        rates = with_ids(
            read_csv(spark, csv_path, schema, columns=columns, optional=["line_id"]),
            "line_id",
        )
    else:
        rates = crime_rates_load(spark, data_dir)
    points = checkpoint(
        rates.filter(all_finite(*CRIME_RATES)).select("line_id", F.array(*CRIME_RATES))
    )
    if points.isEmpty():
        return create_inline_table(
            spark,
            [],
            "line_id bigint, cluster int, centre array<double>, silhouette double",
        )
    clustered = kmeans(points.toDF("id", "point"), k, seed=seed)
    overall_metrics = global_aggregates(
        silhouette_scores(clustered), silhouette=F.avg("silhouette")
    )
    return clustered.select(
        F.col("id").alias("line_id"), "cluster", "centre"
    ).withColumns(overall_metrics)


def embedding_silhouette(
    spark: SparkSession, data_dir: str, *, dimensions: int = 64
) -> DataFrame:
    """Compute the mean silhouette score of the embeddings per label and overall, treating labels as clusters."""
    is_valid = (
        F.col("label").isNotNull()
        & (F.size("embedding") == dimensions)
        & F.forall("embedding", is_finite)
    )
    valid = read_table(spark, data_dir, "embeddings").filter(is_valid)
    points = valid.select(
        "vec_id", "label", F.col("embedding").cast("array<double>")
    ).toDF("id", "cluster", "point")
    by_label = checkpoint(silhouette_scores(points)).groupBy(
        F.col("cluster").alias("label")
    )
    means = by_label.agg(
        F.count("*").alias("point_count"), F.avg("silhouette").alias("silhouette")
    )
    return with_global_aggregates(
        means,
        overall=F.sum(F.col("silhouette") * F.col("point_count"))
        / F.sum("point_count"),
    )
