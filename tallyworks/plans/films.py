"""Jobs that load, summarize and search the film corpus, whose raw lines are stored in `input_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import retrieval
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import latest_per_key, top_k
from tallyworks.operators.skew import salted_join
from tallyworks.sources.film_corpus import (
    CHARACTER_FIELDS,
    NAME_MAP_FIELDS,
    get_latest_films,
    parse_characters,
    parse_plots,
    split_films,
)
from tallyworks.sources.tables import read_input_lines
from tallyworks.workspace import new_folder, snapshot, stored


def film_corpus_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the film metadata into a typed table, joining each film to its latest plot summary.

    `<output_dir>/films` stores languages, countries and genres as ID-to-name maps; the returned rows contain
    only the names. Invalid lines are written to `<output_dir>/rejected` and do not fail the load.
    """
    output_dir = output_dir or new_folder(spark, "film_corpus")
    films = _read_film_lines(spark, data_dir)
    plots = _read_plot_lines(spark, data_dir)
    _select_rejected_lines(films, "films").union(
        _select_rejected_lines(plots, "plots")
    ).write.parquet(f"{output_dir}/rejected")

    latest_plots = latest_per_key(
        plots.filter("is_valid").select("film_id", "line_id", "text"),
        ["film_id"],
        ["line_id"],
    )
    summaries = latest_plots.select(
        "film_id", F.nullif("text", F.lit("")).alias("plot")
    )
    loaded = stored(
        get_latest_films(films).join(summaries, "film_id", "left"),
        f"{output_dir}/films",
    )
    return loaded.withColumns(
        {
            name: F.sort_array(F.array_compact(F.map_values(name)))
            for name in NAME_MAP_FIELDS
        }
    )


def film_characters_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the character metadata into a typed table, flagging whether each `film_id` exists in the film metadata.

    `<output_dir>/characters` stores all thirteen fields; the returned rows contain the role and actor
    fields. Invalid lines are written to `<output_dir>/rejected` and do not fail the load.
    """
    output_dir = output_dir or new_folder(spark, "film_characters")
    lines = parse_characters(read_input_lines(spark, data_dir, "characters"))
    _select_rejected_lines(lines, "characters").write.parquet(f"{output_dir}/rejected")

    film_ids = (
        _read_film_lines(spark, data_dir)
        .filter("is_valid")
        .select("film_id", F.lit(True).alias("film_known"))
        .distinct()
    )
    characters = lookup_join(
        lines.filter("is_valid").select("line_id", *CHARACTER_FIELDS),
        film_ids,
        "film_id",
        "left",
    )
    loaded = stored(
        characters.fillna({"film_known": False}), f"{output_dir}/characters"
    )
    return loaded.select("line_id", *CHARACTER_FIELDS, "film_known").drop(
        "film_ref", "release_text", "ethnicity_ref", "character_ref"
    )


def film_recurring_characters(
    spark: SparkSession, data_dir: str, *, min_films: int = 2
) -> DataFrame:
    """Return all castings of character names in at least `min_films` films, with film and casting counts per name."""
    lines = parse_characters(read_input_lines(spark, data_dir, "characters")).filter(
        "is_valid"
    )
    castings = snapshot(
        lines.select("character_name", "film_id", "casting_ref").dropna().distinct()
    )
    name_counts = castings.groupBy("character_name").agg(
        F.count_distinct("film_id").alias("film_count"),
        F.count("*").alias("instance_count"),
    )
    return salted_join(
        castings, name_counts.filter(F.col("film_count") >= min_films), "character_name"
    )


def film_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, mean runtime and number of films with a plot summary for each genre."""
    films = get_latest_films(_read_film_lines(spark, data_dir)).select(
        "film_id", "runtime", "genres"
    )
    plot_flags = (
        _read_valid_plots(spark, data_dir)
        .select("film_id", F.lit(True).alias("has_plot"))
        .distinct()
    )
    genre_names = F.array_distinct(F.array_compact(F.map_values("genres")))
    by_genre = (
        films.join(plot_flags, "film_id", "left")
        .withColumn("genre", F.explode(genre_names))
        .groupBy("genre")
    )
    return by_genre.agg(
        F.count("*").alias("film_count"),
        F.avg("runtime").alias("mean_runtime"),
        F.count("has_plot").alias("with_plot"),
    )


def plot_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each plot summary; higher weights indicate more distinctive terms."""
    weights = retrieval.tf_idf(_read_valid_plots(spark, data_dir)).withColumnRenamed(
        "text_count", "plot_count"
    )
    return weights.select(
        "line_id", "term", "film_id", "term_count", "plot_count", "weight"
    )


def plot_search(
    spark: SparkSession,
    data_dir: str,
    *,
    search_text: str = "lighthouse keeper storm",
    k: int = 10,
) -> DataFrame:
    """Return the top `k` plot summaries by TF-IDF cosine similarity to `search_text`.

    Scores are compared at nine decimal places so that floating-point summation order does not affect the ranking.
    """
    matches = retrieval.search(_read_valid_plots(spark, data_dir), search_text)
    return top_k(matches, k, [F.round("score", 9).desc(), "line_id"]).select(
        "place", "line_id", "film_id", "score"
    )


def _read_film_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_films(read_input_lines(spark, data_dir, "films"))


def _read_plot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_plots(read_input_lines(spark, data_dir, "plots"))


def _read_valid_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_plot_lines(spark, data_dir)
        .filter("is_valid")
        .select("line_id", "film_id", "text")
    )


def _select_rejected_lines(lines: DataFrame, file_name: str) -> DataFrame:
    return lines.filter(~F.col("is_valid")).select(
        "line_id", F.lit(file_name).alias("file_name"), "line_text"
    )
