"""Query a log of puts to sparse wide-column tables with versioned cells.

A cell is keyed by table, row key, column family and qualifier. Each `put_id` identifies one version of a cell.
Versions are ordered by `put_at`, then `put_id`. The log may contain duplicate puts.

Columns are specified as `family` for a whole family or `family:qualifier` for a single column.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import top_n_per_group, latest_per_key

ROW_KEY_COLUMNS = ("store_table", "row_key")
CELL_KEY_COLUMNS = (*ROW_KEY_COLUMNS, "col_family", "qualifier")
VERSION_COLUMNS = ("put_at", "put_id")

# Maximum versions to retain per cell, keyed by (table, family). Unlisted families default to one.
Retention = Mapping[tuple[str, str], int]


def in_columns(table: str, *columns: str) -> Column:
    """Build a predicate matching puts to `table`, restricted to `columns` if any are given."""
    in_table = F.col("store_table") == table
    return (
        in_table & reduce(or_, map(_matches_column, columns)) if columns else in_table
    )


def in_key_range(
    start: str | None = None, stop: str | None = None, prefix: str | None = None
) -> Column:
    """Build a predicate matching row keys from `start` (inclusive) to `stop` (exclusive) that begin with `prefix`.

    Keys are compared by their UTF-8 bytes. Omitted arguments apply no filter.
    """
    key = F.col("row_key")
    condition = F.lit(True)
    if start is not None:
        condition &= key >= start
    if stop is not None:
        condition &= key < stop
    if prefix is not None:
        condition &= key.startswith(prefix)
    return condition


def get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return latest_per_key(puts, CELL_KEY_COLUMNS, VERSION_COLUMNS)


def apply_retention(puts: DataFrame, retention: Retention) -> DataFrame:
    """Keep each cell's latest versions up to its family's retention limit; `version_no` is 1 for the latest.

    Single-version families need one shuffle. Multi-version families are deduplicated first, so that duplicate
    puts do not count toward the limit.
    """
    if any(limit < 1 for limit in retention.values()):
        raise ValueError("a family retains at least one version")
    multi_version_rules = [
        (in_columns(table, family), limit)
        for (table, family), limit in retention.items()
        if limit > 1
    ]
    is_multi_version = reduce(
        or_, [in_family for in_family, _ in multi_version_rules], F.lit(False)
    )
    single_version_cells = get_latest_cells(puts.filter(~is_multi_version)).withColumn(
        "version_no", F.lit(1)
    )
    if not multi_version_rules:
        return single_version_cells
    latest_first = [F.desc(name) for name in VERSION_COLUMNS]
    ranked_versions = top_n_per_group(
        puts.filter(is_multi_version).distinct(),
        CELL_KEY_COLUMNS,
        max(retention.values()),
        latest_first,
        "version_no",
    )
    max_versions = F.coalesce(
        *[F.when(in_family, limit) for in_family, limit in multi_version_rules]
    )
    return single_version_cells.unionByName(
        ranked_versions.filter(F.col("version_no") <= max_versions)
    )


def with_older_values(retained: DataFrame) -> DataFrame:
    """Collapse the output of `apply_retention` to each cell's latest version plus its `older_values`, latest first."""
    versions = F.sort_array(
        F.collect_list(F.struct("version_no", "cell_value", *VERSION_COLUMNS))
    )
    latest_cols = [
        F.col("versions")[0][name].alias(name)
        for name in ("cell_value", *VERSION_COLUMNS)
    ]
    older_values = F.slice("versions.cell_value", 2, F.size("versions")).alias(
        "older_values"
    )
    return (
        retained.groupBy(*CELL_KEY_COLUMNS)
        .agg(versions.alias("versions"))
        .select(*CELL_KEY_COLUMNS, *latest_cols, older_values)
    )


def to_sparse_rows(puts: DataFrame, row_keys: DataFrame | None = None) -> DataFrame:
    """Return each row's latest `cells`, sorted by family and qualifier.

    `row_keys`, an optional DataFrame of `store_table` and `row_key` of any size, filters the rows. It is joined to
    the latest versions rather than the raw log to avoid skew, since one row may account for most of the puts.
    """
    cells = get_latest_cells(puts)
    if row_keys is not None:
        cells = cells.join(
            row_keys.select(*ROW_KEY_COLUMNS).distinct(),
            list(ROW_KEY_COLUMNS),
            "left_semi",
        )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("col_family", "qualifier", "cell_value"))
    )
    return cells.groupBy(*ROW_KEY_COLUMNS).agg(sorted_cells.alias("cells"))


def family_map(cells: Column, family: str) -> Column:
    """Return a qualifier-to-value map for one family of a sparse row's `cells`."""
    family_cells = F.filter(cells, lambda cell: cell["col_family"] == family)
    return F.map_from_arrays(family_cells["qualifier"], family_cells["cell_value"])


def to_records(puts: DataFrame, table: str, **columns: str) -> DataFrame:
    """Pivot `table` to one record per row key, with the latest value of each `name="family:qualifier"`.

    Version selection and pivoting share a single aggregation. Rows with none of the columns are omitted.
    """
    latest_values = [
        F.max_by(
            "cell_value", F.when(_matches_column(column), F.struct(*VERSION_COLUMNS))
        ).alias(name)
        for name, column in columns.items()
    ]
    return (
        puts.filter(in_columns(table, *columns.values()))
        .groupBy("row_key")
        .agg(*latest_values)
    )


def from_records(
    records: DataFrame,
    row_key: Column,
    columns: Mapping[str, str],
    *passthrough_cols: str
) -> DataFrame:
    """Unpivot wide records into cells using a mapping from `family:qualifier` to source column.

    Values are cast to string and nulls are dropped. `passthrough_cols`, such as the version, are copied to every cell.
    """

    def build_cell(column: str, source: str) -> Column:
        family, _, qualifier = column.partition(":")
        return F.struct(
            F.lit(family).alias("col_family"),
            F.lit(qualifier).alias("qualifier"),
            F.col(source).cast("string").alias("cell_value"),
        )

    cells = F.inline(
        F.array(*[build_cell(column, source) for column, source in columns.items()])
    )
    return records.select(*passthrough_cols, row_key.alias("row_key"), cells).filter(
        F.col("cell_value").isNotNull()
    )


def sort_for_storage(cells: DataFrame) -> DataFrame:
    """Sort cells for writing, so that Parquet statistics let gets and scans skip most files.

    Range partitioning includes the version columns, so the puts of a hot cell are spread across multiple tasks.
    """
    return cells.orderBy(
        *[
            name
            for name in (*CELL_KEY_COLUMNS, *VERSION_COLUMNS)
            if name in cells.columns
        ]
    )


def describe_tables(puts: DataFrame) -> DataFrame:
    """Return each table's sorted `families` and its row, cell and version counts."""
    cells = puts.select(*CELL_KEY_COLUMNS).distinct().groupBy("store_table")
    sizes = cells.agg(
        F.count_distinct("row_key").alias("row_count"), F.count("*").alias("cell_count")
    )
    by_table = puts.groupBy("store_table")
    families = by_table.agg(F.sort_array(F.collect_set("col_family")).alias("families"))
    version_counts = by_table.agg(F.count_distinct("put_id").alias("version_count"))
    return families.join(sizes, "store_table").join(version_counts, "store_table")


def _matches_column(column: str) -> Column:
    family, separator, qualifier = column.partition(":")
    in_family = F.col("col_family") == family
    return in_family & (F.col("qualifier") == qualifier) if separator else in_family
