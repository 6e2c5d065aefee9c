"""A catalog table of versioned cells that supports puts, gets, scans and version reads."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.cells import (
    Retention,
    in_columns,
    in_key_range,
    sort_for_storage,
    apply_retention,
)
from tallyworks.sources.catalog import Namespace
from tallyworks.sources.tables import SCHEMAS


@dataclass(frozen=True)
class CellStore:
    """A cell store backed by table `name`. `retention` sets the visible versions per column family (default 1).

    Each batch is appended in key order so that reads can skip most of its files. Reads see all previous batches.
    """

    namespace: Namespace
    name: str = "cells"
    retention: Retention = field(default_factory=dict)

    def put(self, puts: DataFrame) -> None:
        """Append rows with the `cell_puts` schema. Late and duplicate puts are allowed."""
        self.namespace.append(
            self.name,
            sort_for_storage(puts.to(StructType.fromDDL(SCHEMAS["cell_puts"]))),
        )

    def log(self) -> DataFrame:
        """Return the raw log of all puts."""
        return self.namespace.read(self.name)

    def versions(self, predicate: Column | None = None) -> DataFrame:
        """Return retained cell versions, optionally filtered by `predicate`; `version_no` is 1 for the latest."""
        return apply_retention(
            self.log() if predicate is None else self.log().filter(predicate),
            self.retention,
        )

    def get(
        self, table: str, row_key: str, columns: Sequence[str] = (), versions: int = 1
    ) -> DataFrame:
        """Return up to `versions` versions of each cell in a row, optionally limited to given families or columns."""
        predicate = in_columns(table, *columns) & (F.col("row_key") == row_key)
        return self.versions(predicate).filter(F.col("version_no") <= versions)

    def scan(
        self,
        table: str,
        columns: Sequence[str] = (),
        versions: int = 1,
        *,
        start: str | None = None,
        stop: str | None = None,
    ) -> DataFrame:
        """Like `get`, but for all row keys from `start` (inclusive) to `stop` (exclusive)."""
        predicate = in_columns(table, *columns) & in_key_range(start, stop)
        return self.versions(predicate).filter(F.col("version_no") <= versions)
