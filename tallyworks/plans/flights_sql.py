"""DuckDB reference queries for the flight jobs."""

FLIGHT_GRAPH_CTES = """
    trips AS (SELECT * FROM flights WHERE origin <> '' AND dest <> ''),
    ends AS (
        SELECT origin AS airport, origin_airport_id AS airport_id, true AS leaves FROM trips
        UNION ALL SELECT dest, dest_airport_id, false FROM trips),
    airports AS (
        SELECT airport, min(airport_id) AS airport_id,
               count(*) FILTER (NOT leaves) AS in_degree, count(*) FILTER (leaves) AS out_degree
        FROM ends GROUP BY airport)"""

_PAGERANK_ITERATION_CTES = ",".join(
    f"""
    ranks_{iteration + 1} AS (
        SELECT airport, out_degree, 0.15 + 0.85 * coalesce(received, 0) AS rank
        FROM airports LEFT JOIN (
            SELECT dest, sum(rank / out_degree) AS received
            FROM trips JOIN ranks_{iteration} ON origin = airport GROUP BY dest) ON dest = airport)"""
    for iteration in range(10)
)

FLIGHT_ROUTES_FROM_HUB = f"""
    WITH {FLIGHT_GRAPH_CTES}
    SELECT dest, count(*) AS trips, (row_number() OVER (ORDER BY count(*) DESC, dest))::INT AS place
    FROM trips WHERE origin = 'DFW' GROUP BY dest"""

FLIGHT_DEGREES = f"""
    WITH {FLIGHT_GRAPH_CTES}
    SELECT airport, in_degree, out_degree,
           CASE WHEN in_degree > 0 AND by_in <= 5 THEN by_in::INT END AS in_place,
           CASE WHEN out_degree > 0 AND by_out <= 5 THEN by_out::INT END AS out_place
    FROM (SELECT *, row_number() OVER (ORDER BY in_degree DESC, airport) AS by_in,
                 row_number() OVER (ORDER BY out_degree DESC, airport) AS by_out
          FROM airports)"""

FLIGHT_PAGERANK = f"""
    WITH {FLIGHT_GRAPH_CTES},
    ranks_0 AS (SELECT airport, out_degree, 1::DOUBLE AS rank FROM airports), {_PAGERANK_ITERATION_CTES}
    SELECT airport, rank / avg(rank) OVER () AS pagerank FROM ranks_10"""
