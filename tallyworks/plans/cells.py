"""Jobs that load, read and compact the versioned cell tables `customer`, `students` and `clicks`.

The jobs read the put log in `cell_puts`. See `tallyworks.operators.cells` for the cell and version model.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.parsing import to_time, to_whole_number
from tallyworks.operators import cells
from tallyworks.operators.cells import (
    CELL_KEY_COLUMNS,
    Retention,
    in_columns,
    in_key_range,
)
from tallyworks.sources.catalog import DEFAULT_NAMESPACE, Namespace
from tallyworks.sources.cell_store import CellStore
from tallyworks.sources.tables import read_table
from tallyworks.workspace import make_unique_name

log = logging.getLogger(__name__)

# Retain five versions in the customer table's `order` family; all other column families retain one.
RETENTION: Retention = {("customer", "order"): 5}

# Maps each target cell (`family:qualifier`) to its source column in the race results.
RACE_RESULT_CELLS = {
    "rider:id": "cyclist_id",
    "rider:name": "cyclist_name",
    "result:points": "points",
}


def cell_tables_load(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Append the put log to the `cells` table, sorted by table and row key, and return counts per table.

    The namespace is created if missing and defaults to a new, uniquely named one. Duplicate puts are counted once.
    """
    store = CellStore(_resolve_namespace(spark, namespace))
    store.put(_read_puts(spark, data_dir))
    for table in store.namespace.tables():
        log.info(
            "stored table %s: %s",
            store.namespace.qualified(table),
            store.namespace.describe(table),
        )
    return cells.describe_tables(store.log())


def cells_from_records(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Convert race results to `races` cells, versioned by write ID, and append them to the `cells` table."""
    store = CellStore(_resolve_namespace(spark, namespace))
    store.put(_read_race_puts(spark, data_dir))
    race_cells = store.log().filter(in_columns("races"))
    return race_cells.select(
        F.col("put_id").alias("write_id"),
        "col_family",
        "qualifier",
        "row_key",
        "cell_value",
    )


def cells_put_get(
    spark: SparkSession,
    data_dir: str,
    *,
    retention: Retention = RETENTION,
    namespace: str | None = None,
) -> DataFrame:
    """Write the put log and the race results to the `cells` table, then scan it.

    Returns the latest version of each cell, with its retained history in `older_values`, newest first. For
    row lookups, column selection and range scans, open the same namespace as a `CellStore`.
    """
    store = CellStore(_resolve_namespace(spark, namespace), retention=retention)
    store.put(_read_puts(spark, data_dir))
    store.put(_read_race_puts(spark, data_dir))
    return cells.with_older_values(store.versions())


def cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every cell across all tables."""
    return cells.get_latest_cells(_read_puts(spark, data_dir)).select(
        *CELL_KEY_COLUMNS, "cell_value", "put_at"
    )


def cells_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cells in the `addr` family of `customer` and the `clickinfo:url` column of `clicks`."""
    puts = _read_puts(spark, data_dir).filter(
        in_columns("customer", "addr") | in_columns("clicks", "clickinfo:url")
    )
    return cells.get_latest_cells(puts).select(*CELL_KEY_COLUMNS, "cell_value")


def cells_scan_range(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "customer",
    start: str = "t",
    stop: str | None = None,
) -> DataFrame:
    """Scan a table by row key range. `has_prefix` flags the rows whose key begins with `start`."""
    puts = _read_puts(spark, data_dir).filter(
        in_columns(table) & in_key_range(start, stop)
    )
    has_prefix = in_key_range(prefix=start).alias("has_prefix")
    return cells.get_latest_cells(puts).select(
        "row_key", "col_family", "qualifier", "cell_value", has_prefix
    )


def cells_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    order_versions: int = 5,
    click_versions: int = 4,
    retention: Retention = RETENTION,
) -> DataFrame:
    """Return the requested number of recent order number and click versions, capped by each family's retention."""
    is_order_number = in_columns("customer", "order:numb")
    is_click = in_columns("clicks", "clickinfo", "iteminfo")
    retained = cells.apply_retention(
        _read_puts(spark, data_dir).filter(is_order_number | is_click), retention
    )
    limit = F.when(is_order_number, order_versions).otherwise(click_versions)
    return retained.filter(F.col("version_no") <= limit).select(
        *CELL_KEY_COLUMNS, "version_no", "cell_value", "put_at"
    )


def cells_compact(
    spark: SparkSession,
    data_dir: str,
    *,
    retention: Retention = RETENTION,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Compact the put log into `compacted_cells`, dropping versions beyond each family's retention limit."""
    retained = cells.apply_retention(_read_puts(spark, data_dir), retention).drop(
        "version_no"
    )
    return Namespace(spark, namespace).replace(
        "compacted_cells", cells.sort_for_storage(retained)
    )


def cells_get_rows(
    spark: SparkSession, data_dir: str, *, customer: str = "kvarnel"
) -> DataFrame:
    """Return the current sparse rows for the given customer key and for every student referenced by a click."""
    puts = _read_puts(spark, data_dir)
    customer_row = cells.to_sparse_rows(
        puts.filter(in_columns("customer") & (F.col("row_key") == customer))
    )
    clicks = cells.to_records(puts, "clicks", student="clickinfo:studentid")
    student_keys = clicks.select(
        F.lit("students").alias("store_table"), F.col("student").alias("row_key")
    )
    return customer_row.union(
        cells.to_sparse_rows(puts.filter(in_columns("students")), student_keys)
    )


def cells_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each customer's sparse row into a record with city, state and latest order number."""
    rows = cells.to_sparse_rows(
        _read_puts(spark, data_dir).filter(in_columns("customer"))
    )
    address, order = (
        cells.family_map(F.col("cells"), family) for family in ("addr", "order")
    )
    return rows.select(
        "row_key", address["city"], address["state"], order["numb"]
    ).toDF("row_key", "city", "state", "order_number")


def cells_student_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's name, click count, total quantity and last click time, ignoring unparseable values."""
    puts = _read_puts(spark, data_dir)
    clicks = cells.to_records(
        puts,
        "clicks",
        student_key="clickinfo:studentid",
        time="clickinfo:time",
        quantity="iteminfo:quantity",
    )
    by_student = clicks.filter(F.col("student_key").isNotNull()).groupBy("student_key")
    activity = by_student.agg(
        F.count("*").alias("click_count"),
        F.coalesce(
            F.sum(to_whole_number(F.col("quantity"), max_digits=9)), F.lit(0)
        ).alias("total_quantity"),
        F.max(to_time(F.col("time"))).alias("last_click"),
    )
    names = cells.to_records(puts, "students", student_name="account:name").toDF(
        "student_key", "student_name"
    )
    return names.join(activity, "student_key", "right")


def _read_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")


def _read_race_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    row_key = F.concat_ws("|", "race_year", "race_name", "race_rank").alias("row_key")
    version_cols = [
        F.col("written_at").alias("put_at"),
        F.col("write_id").alias("put_id"),
    ]
    records = read_table(spark, data_dir, "race_writes").select(
        *version_cols, row_key, *RACE_RESULT_CELLS.values()
    )
    puts = cells.from_records(
        records.distinct(), F.col("row_key"), RACE_RESULT_CELLS, *cells.VERSION_COLUMNS
    )
    return puts.withColumn("store_table", F.lit("races"))


def _resolve_namespace(spark: SparkSession, name: str | None) -> Namespace:
    return Namespace(spark, name or make_unique_name("cell_store"))
