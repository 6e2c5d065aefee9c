"""Table management within a Spark catalog namespace."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.workspace import make_unique_name

DEFAULT_NAMESPACE = "tallyworks"


class Namespace:
    """A catalog namespace, created if missing at `location` or, by default, in the warehouse directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str = DEFAULT_NAMESPACE,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = _validate_identifier(name)
        if not spark.catalog.databaseExists(name):
            location_clause = (
                f"LOCATION {quote_sql_string(location)}" if location else ""
            )
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} {location_clause}")
        self.location = unquote(spark.catalog.getDatabase(name).locationUri).rstrip("/")

    def qualified(self, table: str) -> str:
        """Return the namespace-qualified name of `table`."""
        return f"{self.name}.{_validate_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.saveAsTable(self.qualified(table), format="parquet", mode="append")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with the contents of `df` and read it back.

        Data is written to a new directory, and the table location changes only after the write completes. A failed
        run therefore leaves the previous data intact, and in-flight queries can still read the old files.
        """
        self._check_is_replaceable(table)
        path = self.new_folder(table)
        df.write.parquet(path)
        return self.point(table, path, df.schema)

    def new_folder(self, table: str) -> str:
        """Return a unique, unused path under the namespace location."""
        return f"{self.location}/{make_unique_name(_validate_identifier(table))}"

    def point(self, table: str, path: str, schema: StructType) -> DataFrame:
        """Register the Parquet files under `path`, including subdirectories, as an external table and read it.

        The location is updated atomically unless the schema has changed. In that case the catalog requires
        dropping and recreating the table, which does not delete any data files.
        """
        self._check_is_replaceable(table)
        name = self.qualified(table)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(name)
            and self.read(table).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(path)}")
            return self.read(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return catalog.createTable(
            name, path, "parquet", schema, recursiveFileLookup="true"
        )

    def tables(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def describe(self, table: str) -> dict[str, str]:
        """Return a table's column names and data types in schema order."""
        return dict(self.read(table).dtypes)

    def _check_is_replaceable(self, table: str) -> None:
        name = self.qualified(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not a stored result; replacing it would delete its data"
            )


def quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal, for DDL clauses that cannot be parameterized."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name may hold only letters, digits and underscores: {name!r}"
        )
    return name
