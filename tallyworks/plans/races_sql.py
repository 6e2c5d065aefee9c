"""DuckDB reference queries for the race jobs."""

_KEY_COLUMNS = "race_year, race_name, race_rank"
_IS_LATEST = f"row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY written_at DESC, write_id DESC) = 1"
_DEFAULT_RACE_FILTER = "race_year = 2015 AND race_name = 'Tour of Velmora - Stage 4'"

_RESULTS_CTE = f"results AS (SELECT * FROM race_writes QUALIFY {_IS_LATEST})"

RACE_RESULTS_UPSERT = f"""
    WITH {_RESULTS_CTE} SELECT {_KEY_COLUMNS}, cyclist_id, cyclist_name, points, write_id, written_at, ttl_seconds FROM results"""

RACE_UPSERT_STREAM = f"WITH {_RESULTS_CTE} SELECT {_KEY_COLUMNS}, cyclist_id, cyclist_name, points, write_id FROM results"

RACE_PODIUMS = f"""
    WITH {_RESULTS_CTE}
    SELECT {_KEY_COLUMNS}, cyclist_name, points FROM results
    QUALIFY row_number() OVER (PARTITION BY race_year, race_name ORDER BY race_rank) <= 2"""

RACE_KEY_LOOKUP = f"""
    WITH {_RESULTS_CTE} SELECT {_KEY_COLUMNS}, cyclist_id, cyclist_name FROM results WHERE {_DEFAULT_RACE_FILTER} AND race_rank IN (0, 1, 3)"""

RACE_PARTITION_READ = f"""
    WITH {_RESULTS_CTE}
    SELECT race_rank, (row_number() OVER (ORDER BY race_rank))::INT AS row_no, cyclist_name, points
    FROM results WHERE {_DEFAULT_RACE_FILTER}"""

RACE_FILTER_NON_KEY = f"""
    WITH {_RESULTS_CTE}
    SELECT 'year' AS filter_name, {_KEY_COLUMNS}, cyclist_name, points FROM results WHERE race_year = 2015
    UNION ALL SELECT 'rank', {_KEY_COLUMNS}, cyclist_name, points FROM results WHERE race_rank = 1
    UNION ALL SELECT 'cyclist', {_KEY_COLUMNS}, cyclist_name, points FROM results WHERE cyclist_name = 'Ilvo DRASKENT'"""

RACE_LIVE_ROWS = f"""
    WITH results AS (
        SELECT *, CASE WHEN ttl_seconds > 0
                       THEN date_diff('microsecond', TIMESTAMP '2024-01-31', written_at + to_seconds(ttl_seconds))
                  END AS micros_left
        FROM race_writes WHERE written_at <= TIMESTAMP '2024-01-31' QUALIFY {_IS_LATEST})
    SELECT {_KEY_COLUMNS}, cyclist_name, micros_left // 1000000 AS seconds_left
    FROM results WHERE micros_left IS NULL OR micros_left > 0"""

RACE_STORED_PARTITION_READ = f"WITH {_RESULTS_CTE} SELECT race_rank, cyclist_name, points FROM results WHERE {_DEFAULT_RACE_FILTER}"

RACE_POINTS_STANDINGS = """
    SELECT row_number() OVER (ORDER BY points DESC) AS row_no, points,
           last(cyclist_name ORDER BY written_at, write_id) AS cyclist_name
    FROM race_writes WHERE race_name = 'Tour of Velmora - Stage 4' AND points IS NOT NULL GROUP BY points"""

RACE_CYCLIST_NAMES = """
    SELECT cyclist_id, last(cyclist_name ORDER BY written_at, write_id) AS cyclist_name
    FROM race_writes WHERE cyclist_id IS NOT NULL GROUP BY cyclist_id"""
