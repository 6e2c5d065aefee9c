"""DuckDB reference query for the rating model's baseline RMSE."""

RATING_BASELINE_RMSE = """
    SELECT count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT rating - avg(rating) OVER (PARTITION BY movie_id) AS miss FROM ratings WHERE isfinite(rating))"""
