"""DuckDB reference queries for the cell jobs."""

_CELL_KEY_COLUMNS = "store_table, row_key, col_family, qualifier"

_VERSIONS_CTE = f"""
    versions AS (
        SELECT *, (row_number() OVER (PARTITION BY {_CELL_KEY_COLUMNS} ORDER BY put_at DESC, put_id DESC))::INT AS version_no
        FROM (SELECT DISTINCT * FROM cell_puts)),
    latest AS (SELECT *, col_family || ':' || qualifier AS name FROM versions WHERE version_no = 1)"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"

CELL_TABLES_LOAD = f"""
    WITH {_VERSIONS_CTE}
    SELECT store_table, list_sort(list(DISTINCT col_family)) AS families, count(DISTINCT row_key) AS row_count,
           count(*) FILTER (version_no = 1) AS cell_count, count(*) AS version_count
    FROM versions GROUP BY store_table"""

CELLS_FROM_RECORDS = """
    SELECT write_id, col_family, qualifier, concat_ws('|', race_year, race_name, race_rank) AS row_key, cell_value
    FROM (SELECT *, unnest(['rider', 'rider', 'result']) AS col_family, unnest(['id', 'name', 'points']) AS qualifier,
                 unnest([cyclist_id, cyclist_name, points::VARCHAR]) AS cell_value
          FROM (SELECT DISTINCT * FROM race_writes))
    WHERE cell_value IS NOT NULL"""

CELLS_PUT_GET = f"""
    WITH puts AS (
        FROM cell_puts
        UNION BY NAME
        SELECT * EXCLUDE (write_id), write_id AS put_id, 'races' AS store_table
        FROM ({CELLS_FROM_RECORDS}) JOIN (SELECT write_id, written_at AS put_at FROM race_writes) USING (write_id))
    SELECT {_CELL_KEY_COLUMNS}, cell_value, put_at, put_id,
           (list(cell_value) OVER own)[2:if(store_table = 'customer' AND col_family = 'order', 5, 1)] AS older_values
    FROM puts
    WINDOW own AS (PARTITION BY {_CELL_KEY_COLUMNS} ORDER BY put_at DESC, put_id DESC ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY row_number() OVER own = 1"""

CELLS_LATEST = (
    f"WITH {_VERSIONS_CTE} SELECT {_CELL_KEY_COLUMNS}, cell_value, put_at FROM latest"
)

CELLS_SELECT_COLUMNS = f"""
    WITH {_VERSIONS_CTE}
    SELECT {_CELL_KEY_COLUMNS}, cell_value FROM latest
    WHERE (store_table = 'customer' AND col_family = 'addr') OR (store_table = 'clicks' AND name = 'clickinfo:url')"""

CELLS_SCAN_RANGE = f"""
    WITH {_VERSIONS_CTE}
    SELECT row_key, col_family, qualifier, cell_value, row_key LIKE 't%' AS has_prefix
    FROM latest WHERE store_table = 'customer' AND row_key >= 't'"""

CELLS_VERSIONS = f"""
    WITH {_VERSIONS_CTE}
    SELECT {_CELL_KEY_COLUMNS}, version_no, cell_value, put_at FROM versions
    WHERE (store_table = 'customer' AND col_family = 'order' AND qualifier = 'numb' AND version_no <= 5)
       OR (store_table = 'clicks' AND col_family IN ('clickinfo', 'iteminfo') AND version_no = 1)"""

CELLS_COMPACT = f"""
    WITH {_VERSIONS_CTE}
    SELECT put_id, {_CELL_KEY_COLUMNS}, cell_value, put_at FROM versions
    WHERE version_no <= if(store_table = 'customer' AND col_family = 'order', 5, 1)"""

CELLS_GET_ROWS = f"""
    WITH {_VERSIONS_CTE},
    named AS (SELECT cell_value FROM latest WHERE store_table = 'clicks' AND name = 'clickinfo:studentid')
    SELECT store_table, row_key,
           list(struct_pack(col_family, qualifier, cell_value) ORDER BY col_family, qualifier) AS cells
    FROM latest
    WHERE (store_table = 'customer' AND row_key = 'kvarnel')
       OR (store_table = 'students' AND row_key IN (SELECT cell_value FROM named))
    GROUP BY store_table, row_key"""

CELLS_STUDENT_ACTIVITY = f"""
    WITH {_VERSIONS_CTE},
    clicks AS (
        SELECT max(cell_value) FILTER (name = 'clickinfo:studentid') AS student_key,
               max(cell_value) FILTER (name = 'clickinfo:time') AS clicked,
               max(cell_value) FILTER (name = 'iteminfo:quantity') AS quantity
        FROM latest WHERE store_table = 'clicks' GROUP BY row_key),
    students AS (
        SELECT row_key AS student_key, cell_value AS student_name
        FROM latest WHERE store_table = 'students' AND name = 'account:name')
    SELECT student_key, student_name, count(*) AS click_count,
           sum(if(regexp_full_match(quantity, '[0-9]{{1,9}}'), try_cast(quantity AS INT), 0))::BIGINT AS total_quantity,
           max(try_cast(clicked AS TIMESTAMP)) FILTER (regexp_full_match(clicked, '{_TIMESTAMP_PATTERN}')) AS last_click
    FROM clicks LEFT JOIN students USING (student_key) WHERE student_key IS NOT NULL GROUP BY ALL"""

CELLS_CUSTOMER_RECORDS = f"""
    WITH {_VERSIONS_CTE}
    SELECT row_key, max(cell_value) FILTER (name = 'addr:city') AS city,
           max(cell_value) FILTER (name = 'addr:state') AS state,
           max(cell_value) FILTER (name = 'order:numb') AS order_number
    FROM latest WHERE store_table = 'customer' GROUP BY row_key"""
