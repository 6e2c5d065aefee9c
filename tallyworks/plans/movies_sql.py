"""DuckDB reference queries for the movie jobs."""

_RATING_SUMMARY_CTE = """
    summary AS (
        SELECT movie_id, count(*) AS rating_count,
               count(rating) FILTER (NOT isnan(rating)) AS usable_count,
               sum(rating) FILTER (NOT isnan(rating)) AS usable_sum,
               avg(rating) FILTER (NOT isnan(rating)) AS mean_rating
        FROM ratings GROUP BY movie_id),
    with_mean AS (SELECT * FROM summary JOIN movies USING (movie_id) WHERE mean_rating IS NOT NULL)"""

TOP_RATED_TITLES = f"""
    WITH {_RATING_SUMMARY_CTE}
    SELECT (row_number() OVER (ORDER BY mean_rating DESC, movie_id))::INT AS place,
           movie_id, title, mean_rating, rating_count
    FROM with_mean WHERE rating_count > 100 QUALIFY place <= 10"""

BEST_AND_WORST_RATED = f"""
    WITH {_RATING_SUMMARY_CTE}
    SELECT 'best' AS side, (row_number() OVER (ORDER BY mean_rating DESC, movie_id))::INT AS place,
           movie_id, title, mean_rating
    FROM with_mean QUALIFY place <= 10
    UNION ALL
    SELECT 'worst', (row_number() OVER (ORDER BY mean_rating, movie_id))::INT AS place, movie_id, title, mean_rating
    FROM with_mean QUALIFY place <= 10"""

MOVIE_RATING_COUNTS = f"""
    WITH {_RATING_SUMMARY_CTE}
    SELECT movie_id, title, rating_count, row_number() OVER (ORDER BY rating_count DESC, movie_id) AS place
    FROM summary LEFT JOIN movies USING (movie_id)"""

MOVIE_MEAN_RATINGS = f"WITH {_RATING_SUMMARY_CTE} SELECT movie_id, title, mean_rating FROM summary JOIN movies USING (movie_id)"

MOVIES_BY_TAG = """
    SELECT movie_id, title, tag, tag = 'mathematics' AS is_exact
    FROM movie_tags JOIN movies USING (movie_id) WHERE tag LIKE 'math%'"""

RATINGS_BY_TAG = f"""
    WITH {_RATING_SUMMARY_CTE},
    searches(match_mode, term) AS (
        VALUES ('exact', 'artificial intelligence'), ('prefix', 'artificial intell'), ('exact', 'crime')),
    tagged AS (
        SELECT DISTINCT match_mode, term, movie_id
        FROM movie_tags JOIN searches ON tag = term OR (match_mode = 'prefix' AND starts_with(tag, term)))
    SELECT match_mode, term, movie_id, title, mean_rating,
           avg(mean_rating) OVER (PARTITION BY match_mode, term) AS overall_mean
    FROM tagged JOIN with_mean USING (movie_id)"""

CRIME_GENRE_RATINGS = f"""
    WITH {_RATING_SUMMARY_CTE}
    SELECT movie_id, title, mean_rating, avg(mean_rating) OVER () AS overall_mean
    FROM with_mean WHERE genres LIKE '%Crim%'"""

GENRE_MEAN_RATINGS = f"""
    WITH {_RATING_SUMMARY_CTE}
    SELECT genre, count(*) AS movie_count, sum(usable_count)::BIGINT AS rating_count,
           avg(mean_rating) AS mean_of_means, sum(usable_sum) / sum(usable_count) AS mean_rating
    FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM with_mean)
    WHERE genre <> '' GROUP BY genre"""

TAG_POPULARITY = """
    SELECT tag, count(*) AS uses, row_number() OVER (ORDER BY count(*) DESC, tag NULLS LAST) AS place
    FROM movie_tags GROUP BY tag"""

USER_RATING_LISTS = """
    WITH lists AS (
        SELECT user_id, list(rating ORDER BY rating) AS rating_list, sum(rating) AS rating_sum,
               list((rating * 2)::INT ORDER BY rating) AS half_stars, sum(log2(rating * 2)) AS bits
        FROM ratings WHERE rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) GROUP BY user_id)
    SELECT user_id, rating_list, rating_sum, half_stars,
           [n FOR n IN half_stars IF n % 2 = 1] AS odd_half_stars,
           [n * n FOR n IN half_stars IF n % 2 = 0] AS even_squares,
           try_cast(list_reduce(if(bits < 100, half_stars, NULL)::HUGEINT[], lambda a, b: a * b) AS BIGINT) AS product
    FROM lists"""

MOVIE_RATING_REDUCE = """
    SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count, min(rating) AS lowest, max(rating) AS highest
    FROM ratings WHERE isfinite(rating) GROUP BY movie_id"""

RATING_VERDICTS = """
    SELECT stars, verdict, count(rating) AS rating_count, coalesce(sum(rating), 0) AS rating_sum
    FROM (VALUES (1, 'awful'), (2, 'poor'), (3, 'fair'), (4, 'good'), (5, 'great')) verdicts(stars, verdict)
    LEFT JOIN ratings ON rating IN (stars, stars - 0.5) GROUP BY stars, verdict"""

MOVIE_TITLE_WORDS = """
    SELECT word, count(DISTINCT movie_id) AS movie_count
    FROM (SELECT movie_id, unnest(string_split(title, ' ')) AS word FROM movies) WHERE word <> '' GROUP BY word"""
