"""DuckDB reference queries for the social graph jobs."""

_EDGES_CTE = """
    edges AS (
        SELECT * FROM people_links
        WHERE src IN (SELECT person_id FROM people) AND dst IN (SELECT person_id FROM people))"""

_FRIEND_EDGES_CTE = """
    edges AS (
        SELECT * FROM people_links
        WHERE relationship = 'friend' AND src IN (SELECT person_id FROM people WHERE age > 30)
          AND dst IN (SELECT person_id FROM people WHERE age > 30))"""

_PAIRS_CTE = "pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)"

_TRIANGLES_CTE = """
    triangles AS (
        SELECT one.a, one.b, two.b AS c
        FROM pairs one JOIN pairs two ON two.a = one.b JOIN pairs three ON three.a = one.a AND three.b = two.b)"""

_COMPONENT_LABELS_CTE = """
    labels(person_id, component) USING KEY (person_id) AS (
        SELECT person_id, person_id FROM people
        UNION ALL
        SELECT known.person_id, min(changed.component)
        FROM labels changed
        JOIN (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs) ON a = changed.person_id
        JOIN recurring.labels known ON known.person_id = b
        WHERE changed.component < known.component GROUP BY known.person_id)"""

_DISTANCES_CTES = """
    landmarks AS (SELECT person_id AS landmark_id FROM people QUALIFY row_number() OVER (ORDER BY person_id) IN (1, 4)),
    distances(person_id, landmark_id, hops) USING KEY (person_id, landmark_id) AS (
        SELECT landmark_id, landmark_id, 0 FROM landmarks
        UNION ALL
        SELECT DISTINCT src, reached.landmark_id, reached.hops + 1
        FROM distances reached JOIN edges ON dst = reached.person_id
        ANTI JOIN recurring.distances known ON known.person_id = src AND known.landmark_id = reached.landmark_id)"""


def _shortest_paths_sql(
    edge_predicate: str, target_predicate: str, max_hops: int
) -> str:
    return f"""
    WITH RECURSIVE {_EDGES_CTE},
    walks(path, relationships, hops, arrived) AS (
        SELECT [person_id], []::VARCHAR[], 0, {target_predicate} FROM people WHERE first_name = 'Esther'
        UNION ALL
        SELECT list_append(path, dst), list_append(relationships, relationship), hops + 1, {target_predicate}
        FROM walks JOIN edges ON src = path[-1] JOIN people ON person_id = dst
        WHERE {edge_predicate} AND hops < {max_hops} AND NOT list_contains(path, dst)
          AND NOT EXISTS (SELECT 1 FROM walks WHERE arrived))
    SELECT path, relationships, hops FROM walks WHERE arrived"""


SOCIAL_SHORTEST_PATHS = _shortest_paths_sql("true", "age < 32", 10)

SOCIAL_FILTERED_PATHS = _shortest_paths_sql("relationship <> 'friend'", "age > 33", 3)

SOCIAL_LANDMARK_DISTANCES = f"""
    WITH RECURSIVE {_EDGES_CTE}, {_DISTANCES_CTES}
    SELECT person_id, landmark_id, hops
    FROM (SELECT person_id, unnest((SELECT list(landmark_id) FROM landmarks)) AS landmark_id FROM people)
    LEFT JOIN distances USING (person_id, landmark_id)"""

SOCIAL_LANDMARK_MAP = f"""
    WITH RECURSIVE {_EDGES_CTE}, {_DISTANCES_CTES}
    SELECT person_id, first_name, age, coalesce(entries, []) AS distances
    FROM people LEFT JOIN (
        SELECT person_id, list(struct_pack(landmark_id, hops) ORDER BY landmark_id) AS entries
        FROM distances GROUP BY person_id) USING (person_id)"""

SOCIAL_FRIEND_SUBGRAPH = f"""
    WITH {_FRIEND_EDGES_CTE}
    SELECT person_id, first_name, age, coalesce(friends, []) AS friends
    FROM people LEFT JOIN (SELECT src, list(dst ORDER BY dst) AS friends FROM edges GROUP BY src) ON src = person_id
    WHERE person_id IN (SELECT unnest([src, dst]) FROM edges)"""

SOCIAL_COMPONENTS = f"""
    WITH RECURSIVE {_EDGES_CTE}, {_PAIRS_CTE}, {_COMPONENT_LABELS_CTE}
    SELECT person_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""

SOCIAL_PAGERANK = f"""
    WITH RECURSIVE {_EDGES_CTE},
    shares AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM edges),
    changes(person_id, change) AS (
        SELECT person_id, 0.15::DOUBLE FROM people
        UNION ALL
        SELECT dst, 0.85 * sum(change / out_degree)
        FROM changes JOIN shares ON src = person_id WHERE change > 0.01 GROUP BY dst)
    SELECT person_id, sum(change) / avg(sum(change)) OVER () AS pagerank FROM changes GROUP BY person_id"""

SOCIAL_EDGE_WEIGHTS = f"""
    WITH {_EDGES_CTE} SELECT src, dst, relationship, 1 / count(*) OVER (PARTITION BY src) AS weight FROM edges"""

SOCIAL_TRIANGLES = f"""
    WITH {_EDGES_CTE}, {_PAIRS_CTE}, {_TRIANGLES_CTE}
    SELECT person_id, count(corner) AS triangles
    FROM people LEFT JOIN (SELECT unnest([a, b, c]) AS corner FROM triangles) ON corner = person_id
    GROUP BY person_id"""

SOCIAL_FRIEND_CIRCLES = f"""
    WITH RECURSIVE {_FRIEND_EDGES_CTE}, {_PAIRS_CTE}, {_TRIANGLES_CTE}, {_COMPONENT_LABELS_CTE}
    SELECT component AS circle_id, count(*) AS members,
           sum((SELECT count(*) FROM pairs WHERE a = person_id))::BIGINT AS friendships,
           sum((SELECT count(*) FROM triangles WHERE a = person_id))::BIGINT AS triangles, avg(age) AS mean_age
    FROM labels JOIN people USING (person_id) GROUP BY component HAVING count(*) > 1"""
