"""DuckDB reference queries for the car jobs that involve no hashing or model fitting."""

CAR_FEATURE_VECTORS = """
    SELECT car_id, mpg,
           [displacement, hp, torque, c_ratio, ra_ratio, carb_barrels, no_of_speed, car_length, car_width, weight,
            automatic] AS features
    FROM cars WHERE NOT isnan(COLUMNS(*)::DOUBLE)"""

CLASSIFIER_METRICS = """
    WITH guessed AS (
        SELECT automatic AS label, (no_of_speed <= 3)::INT AS prediction
        FROM cars WHERE automatic IS NOT NULL AND isfinite(no_of_speed)),
    recalls AS (SELECT label, avg((label = prediction)::INT) AS recall FROM guessed GROUP BY label),
    precisions AS (SELECT prediction AS class, avg((label = prediction)::INT) AS hits FROM guessed GROUP BY prediction)
    SELECT count(*) AS row_count, avg((label = prediction)::INT) AS accuracy,
           avg(coalesce(hits, 0)) AS weighted_precision, avg(recall) AS weighted_recall,
           avg(if(hits + recall > 0, 2 * hits * recall / (hits + recall), 0)) AS weighted_f1
    FROM guessed JOIN recalls USING (label) LEFT JOIN precisions ON class = label"""
