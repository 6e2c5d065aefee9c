"""Append-only collections of nested documents, each stored in a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.delimited import EXACT_TIME_FORMATS


@dataclass(frozen=True)
class Collection:
    """A directory of documents with an explicit schema, stored as JSON Lines or Parquet.

    Use JSON for exchange with other systems, and Parquet for column pruning and predicate pushdown.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "json"

    def append(self, documents: DataFrame) -> None:
        """Append a batch of documents. Fields are matched by name; missing ones become null."""
        conformed = documents.to(StructType.fromDDL(self.schema))
        conformed.write.save(
            self.path, self.file_format, mode="append", **EXACT_TIME_FORMATS
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.file_format, self.schema)
