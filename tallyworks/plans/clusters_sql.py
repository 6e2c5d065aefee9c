"""DuckDB reference queries for the clustering jobs that do not fit a model."""

CRIME_RATES_LOAD = r"""
    SELECT line_id, nullif(f[1], '') AS district, f[2]::DOUBLE AS murder, f[3]::DOUBLE AS assault,
           f[4]::DOUBLE AS robbery, f[5]::DOUBLE AS drugs
    FROM (SELECT line_id, string_split(line_text, ',') AS f FROM input_lines
          WHERE file_name = 'crime' AND regexp_full_match(line_text, '[^,]*(,[0-9]+(\.[0-9]+)?){4}'))"""

# Computes the silhouette by definition from all pairwise distances, so it is only feasible for small tables.
EMBEDDING_SILHOUETTE = """
    WITH points AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS point FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    to_clusters AS (
        SELECT one.vec_id, one.label, other.label AS cluster, avg(list_distance(one.point, other.point) ** 2) AS mean
        FROM points one JOIN points other ON one.vec_id <> other.vec_id GROUP BY ALL),
    distances AS (
        SELECT vec_id, min(mean) FILTER (cluster = label) AS a, min(mean) FILTER (cluster <> label) AS b
        FROM to_clusters GROUP BY vec_id),
    scores AS (
        SELECT label, CASE WHEN b IS NULL THEN NULL WHEN a + b > 0 THEN (b - a) / greatest(a, b) ELSE 0 END AS score
        FROM points LEFT JOIN distances USING (vec_id))
    SELECT label, count(*) AS point_count, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
    FROM scores GROUP BY label"""
