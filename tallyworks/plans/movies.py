"""Analytics jobs for movies, ratings and tags.

The ratings table is large and may be skewed by movie, so every job aggregates it to one row per movie before
joining. A movie's mean rating is computed over all its rows, ignoring null and NaN ratings.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.arrays import exact_product, expand_runs, total
from tallyworks.functions.numbers import is_finite, nan_as_null
from tallyworks.operators.ranking import top_k, with_global_row_number
from tallyworks.operators.skew import salted_join
from tallyworks.operators.totals import global_aggregates, with_global_aggregates
from tallyworks.operators.user_code import flat_map_rows, reduce_by_key
from tallyworks.sources.catalog import DEFAULT_NAMESPACE, Namespace
from tallyworks.sources.delimited import ColumnMap, read_csv
from tallyworks.sources.tables import SCHEMAS, create_inline_table, read_table

# Valid ratings: 0.5 to 5.0 in half-star steps.
STAR_RATINGS = tuple(half_stars / 2 for half_stars in range(1, 11))

# Label for each whole-star rating; half stars are rounded up.
RATING_LABELS = ((1, "awful"), (2, "poor"), (3, "fair"), (4, "good"), (5, "great"))

# Default (match mode, term) searches for `ratings_by_tag`.
TAG_SEARCHES = (
    ("exact", "artificial intelligence"),
    ("prefix", "artificial intell"),
    ("exact", "crime"),
)

# Default header-to-column mapping for downloaded movie files, and the schemas of the imported tables.
IMPORT_COLUMN_MAP = {
    "movieId": "movie_id",
    "userId": "user_id",
    "timestamp": "epoch_seconds",
}
IMPORT_SCHEMAS = {
    "movies": SCHEMAS["movies"],
    "ratings": "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint",
    "tags": "user_id bigint, movie_id bigint, tag string, epoch_seconds bigint",
}
TIME_COLUMNS = ("rated_at", "tagged_at", "epoch_seconds")


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate by movie: `rating_count` (all rows), `usable_count` (excluding null and NaN) and `mean_rating`."""
    valid_rating = nan_as_null(F.col("rating"))
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.count(valid_rating).alias("usable_count"),
        F.avg(valid_rating).alias("mean_rating"),
    )


def tag_matches(match_mode: str, term: str) -> Column:
    """Build a predicate for an `exact` or `prefix` match on `tag`. Matching is case- and whitespace-sensitive."""
    if match_mode not in ("exact", "prefix"):
        raise ValueError(f"unknown match mode {match_mode!r}")
    return (
        F.col("tag") == term if match_mode == "exact" else F.col("tag").startswith(term)
    )


def top_rated_titles(
    spark: SparkSession, data_dir: str, *, k: int = 10, more_than: int = 100
) -> DataFrame:
    """Return the top `k` movies by mean rating, among those with enough ratings for a reliable mean."""
    candidates = _get_movies_with_mean_rating(spark, data_dir).where(
        F.col("rating_count") > more_than
    )
    top_movies = top_k(candidates, k, [F.desc("mean_rating"), "movie_id"])
    return top_movies.select(
        "place", "movie_id", "title", "mean_rating", "rating_count"
    )


def best_and_worst_rated(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top and bottom `k` movies by mean rating, regardless of rating count."""
    movies = _get_movies_with_mean_rating(spark, data_dir)
    best = top_k(movies, k, [F.desc("mean_rating"), "movie_id"]).withColumn(
        "side", F.lit("best")
    )
    worst = top_k(movies, k, ["mean_rating", "movie_id"]).withColumn(
        "side", F.lit("worst")
    )
    return best.union(worst).select("side", "place", "movie_id", "title", "mean_rating")


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by descending rating count, including those missing from the `movies` table."""
    counts = summarize_ratings(read_table(spark, data_dir, "ratings"))
    with_titles = counts.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
    return with_global_row_number(
        with_titles.select("movie_id", "title", "rating_count"),
        [F.desc("rating_count"), "movie_id"],
    )


def movie_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and mean rating of every rated movie in the `movies` table."""
    return _get_rated_movies(spark, data_dir).select("movie_id", "title", "mean_rating")


def movies_by_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "math",
    exact: str = "mathematics",
) -> DataFrame:
    """Return each tag record matching `prefix` with its movie title, flagging tags equal to `exact`."""
    tags = read_table(spark, data_dir, "movie_tags").where(
        tag_matches("prefix", prefix)
    )
    with_titles = salted_join(
        tags.select("movie_id", "tag"),
        read_table(spark, data_dir, "movies"),
        "movie_id",
    )
    return with_titles.select(
        "movie_id", "title", "tag", tag_matches("exact", exact).alias("is_exact")
    )


def ratings_by_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[tuple[str, str]] = TAG_SEARCHES,
) -> DataFrame:
    """For each tag search, return each matching movie's mean rating and the unweighted mean across those movies.

    All searches share a single scan of the tags and a single scan of the ratings.
    """
    conditions = [tag_matches(match_mode, term) for match_mode, term in searches]
    matched_indices = F.array_compact(
        F.array(*[F.when(condition, i) for i, condition in enumerate(conditions)])
    )
    tags = read_table(spark, data_dir, "movie_tags").where(reduce(or_, conditions))
    tagged_movies = tags.select(
        "movie_id", F.explode(matched_indices).alias("search")
    ).distinct()
    matched_movies = tagged_movies.join(
        _get_movies_with_mean_rating(spark, data_dir), "movie_id"
    )

    mean_exprs = [
        F.avg(F.when(F.col("search") == i, F.col("mean_rating")))
        for i in range(len(searches))
    ]
    search = F.get(F.lit([list(search) for search in searches]), "search")
    return matched_movies.select(
        search[0].alias("match_mode"),
        search[1].alias("term"),
        "movie_id",
        "title",
        "mean_rating",
        F.get(
            global_aggregates(matched_movies, means=F.array(*mean_exprs))["means"],
            "search",
        ).alias("overall_mean"),
    )


def crime_genre_ratings(
    spark: SparkSession, data_dir: str, *, genre_text: str = "Crim"
) -> DataFrame:
    """Return the mean rating of each movie whose genres contain `genre_text`, and the unweighted mean across them."""
    matched_movies = _get_movies_with_mean_rating(spark, data_dir).where(
        F.col("genres").contains(genre_text)
    )
    return with_global_aggregates(
        matched_movies.select("movie_id", "title", "mean_rating"),
        overall_mean=F.avg("mean_rating"),
    )


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by genre: movie and rating counts, the mean of movie means, and the mean weighted by rating count."""
    genres = F.array_distinct(F.array_remove(F.split("genres", r"\|"), ""))
    by_genre = (
        _get_movies_with_mean_rating(spark, data_dir)
        .withColumn("genre", F.explode(genres))
        .groupBy("genre")
    )
    return by_genre.agg(
        F.count("*").alias("movie_count"),
        F.sum("usable_count").alias("rating_count"),
        F.avg("mean_rating").alias("mean_of_means"),
        (
            F.sum(F.col("mean_rating") * F.col("usable_count")) / F.sum("usable_count")
        ).alias("mean_rating"),
    )


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by usage count, without normalizing them."""
    tag_counts = (
        read_table(spark, data_dir, "movie_tags")
        .groupBy("tag")
        .agg(F.count("*").alias("uses"))
    )
    return with_global_row_number(tag_counts, [F.desc("uses"), F.asc_nulls_last("tag")])


def rating_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of valid ratings for each label, from awful to great."""
    valid_ratings = read_table(spark, data_dir, "ratings").where(
        F.col("rating").isin(*STAR_RATINGS)
    )
    by_stars = valid_ratings.groupBy(F.ceil("rating").cast("int").alias("stars"))
    totals = by_stars.agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
    return (
        create_inline_table(spark, RATING_LABELS, "stars int, verdict string")
        .join(totals, "stars", "left")
        .fillna(0)
    )


def movie_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies whose title contains each word, tokenizing titles with a Python function."""

    def tokenize_titles(movies: pd.DataFrame) -> pd.DataFrame:
        words = movies.assign(word=movies.title.str.split(" ")).explode("word")
        return words[words.word.fillna("") != ""].drop_duplicates()

    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return (
        flat_map_rows(titles, tokenize_titles, "word string")
        .groupBy("word")
        .agg(F.count("*").alias("movie_count"))
    )


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into a sorted array, then convert it to half stars, filter it and aggregate it.

    Only one count per rating value is shuffled for each user, regardless of how many ratings they have.
    """
    valid_ratings = read_table(spark, data_dir, "ratings").where(
        F.col("rating").isin(*STAR_RATINGS)
    )
    value_counts = [
        F.struct(
            F.lit(stars).alias("value"),
            F.count_if(F.col("rating") == stars).alias("times"),
        )
        for stars in STAR_RATINGS
    ]
    rating_lists = valid_ratings.groupBy("user_id").agg(
        expand_runs(F.array(*value_counts)).alias("rating_list")
    )
    half_stars = F.col("half_stars")
    return rating_lists.withColumn(
        "half_stars", F.transform("rating_list", lambda stars: (stars * 2).cast("int"))
    ).select(
        "user_id",
        "rating_list",
        total(F.col("rating_list")).alias("rating_sum"),
        half_stars,
        F.filter(half_stars, lambda n: n % 2 == 1).alias("odd_half_stars"),
        F.transform(F.filter(half_stars, lambda n: n % 2 == 0), lambda n: n * n).alias(
            "even_squares"
        ),
        exact_product(half_stars).alias("product"),
    )


def movie_rating_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count, minimum and maximum of each movie's finite ratings with a Python reducer."""

    def merge_stats(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "rating_sum": left.rating_sum + right.rating_sum,
                "rating_count": left.rating_count + right.rating_count,
                "lowest": np.minimum(left.lowest, right.lowest),
                "highest": np.maximum(left.highest, right.highest),
            }
        )

    finite_ratings = read_table(spark, data_dir, "ratings").where(is_finite("rating"))
    values = finite_ratings.select(
        "movie_id", "rating", F.lit(1).cast("bigint"), "rating", "rating"
    )
    initial_stats = values.toDF(
        "movie_id", "rating_sum", "rating_count", "lowest", "highest"
    )
    return reduce_by_key(initial_stats, ["movie_id"], merge_stats)


def movie_files_import(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Mapping[str, str] | None = None,
    columns: Mapping[str, ColumnMap] | None = None,
    line_breaks: Collection[str] = (),
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Import the downloaded `movies.csv`, `ratings.csv` and `tags.csv` as typed tables and return their union.

    Tables are named `imported_<name>`, where the name is `movies`, `ratings` or `tags`. For each name, `paths` can
    override the file path and `columns` can override `IMPORT_COLUMN_MAP`. List names whose files may have multiline
    quoted fields in `line_breaks`; Spark reads each of those files in a single task and splits the others.
    """
    database = Namespace(spark, namespace)

    def import_table(name: str) -> DataFrame:
        path = (paths or {}).get(name, f"{data_dir}/{name}.csv")
        column_map = (columns or {}).get(name, IMPORT_COLUMN_MAP)
        df = read_csv(
            spark,
            path,
            IMPORT_SCHEMAS[name],
            columns=column_map,
            line_breaks=name in line_breaks,
        )
        return database.replace(f"imported_{name}", df).withColumn(
            "source_file", F.lit(name)
        )

    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(import_table, IMPORT_SCHEMAS),
    )
    return records.select(
        "source_file",
        "movie_id",
        "user_id",
        "title",
        "genres",
        "rating",
        "tag",
        "epoch_seconds",
    )


def movie_csv_report(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Mapping[str, str] | None = None,
    columns: Mapping[str, ColumnMap] | None = None,
    line_breaks: Collection[str] = (),
    infer_types: bool = False,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Load `movies.csv`, `ratings.csv` and `movie_tags.csv` into named tables and report on each movie.

    Column types are the declared ones unless `infer_types` is set; times may also come as `epoch_seconds`, or not at
    all. `paths`, `columns` and `line_breaks` go by those three names, as in `movie_files_import`.
    """
    database = Namespace(spark, namespace)

    def load_table(name: str) -> DataFrame:
        path = (paths or {}).get(name, f"{data_dir}/{name}.csv")
        column_map = (columns or {}).get(name, IMPORT_COLUMN_MAP)
        schema = None if infer_types else f"{SCHEMAS[name]}, epoch_seconds bigint"
        df = read_csv(
            spark,
            path,
            schema,
            columns=column_map,
            optional=TIME_COLUMNS,
            line_breaks=name in line_breaks,
        )
        return database.replace(name, df)

    movies, ratings, tags = map(load_table, ("movies", "ratings", "movie_tags"))
    tag_counts = tags.groupBy("movie_id").agg(F.count("*").alias("tag_count"))
    return (
        movies.join(summarize_ratings(ratings), "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
        .fillna(0, ["rating_count", "tag_count"])
        .select(
            "movie_id", "title", "genres", "rating_count", "mean_rating", "tag_count"
        )
    )


def _get_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = summarize_ratings(read_table(spark, data_dir, "ratings"))
    return summary.join(read_table(spark, data_dir, "movies"), "movie_id")


def _get_movies_with_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_rated_movies(spark, data_dir).where(F.col("mean_rating").isNotNull())
