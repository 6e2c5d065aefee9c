"""A merge-on-read Parquet table that supports upserts by primary key.

A merge only appends a load (a batch deduplicated by key), and reads select the latest row per key. Compaction runs
separately: it writes the current rows to `version=<n>/rows`, hash-bucketed by partition key and sorted, and later
loads go to `version=<n>/loads`. Each directory is committed with a single rename, so a failed step has no effect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.keyed import PrimaryKey, get_latest_rows, columns_equal
from tallyworks.sources.catalog import Namespace
from tallyworks.sources.storage import Storage
from tallyworks.sources.tables import create_inline_table
from tallyworks.workspace import checkpoint_with_metrics

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 8

# Compaction is not worth its cost below this number of loads.
MIN_LOADS_TO_COMPACT = 16


class KeyedTable:
    """A primary-key table stored at `path`. Concurrent writers are not supported.

    `buckets` takes effect at the next compaction; if omitted, the current bucket count is kept. Reading a
    partition scans one bucket, so aim for about 1 GB per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: PrimaryKey,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._buckets = buckets
        self._storage = Storage(spark)

    def merge(self, updates: DataFrame) -> None:
        """Upsert `updates`, keeping the latest write per key. Loads may be late, out of order or duplicated.

        Each load's path includes a digest of its rows, so a load replayed after a failure is not written again.
        """
        load_df = get_latest_rows(updates.to(StructType.fromDDL(self.schema)), self.key)
        row_hash = F.xxhash64(*load_df.columns, *map(F.isnull, load_df.columns))
        load_df, metrics = checkpoint_with_metrics(
            load_df, digest=F.hex(F.bit_xor(row_hash))
        )
        version = self._version()
        load_dir = f"loads/{metrics['rows']}_{metrics['digest']}"
        is_replay = any(
            self._storage.exists(self._folder(number, load_dir))
            for number in (version, version - 1)
        )
        if metrics["rows"] and not is_replay:
            with self._storage.publishing(
                self._folder(version, load_dir)
            ) as staging_dir:
                load_df.write.parquet(staging_dir)

    def compact(self) -> None:
        """Rewrite the table with one row per key, sorted by partition key and clustering order within each bucket."""
        version = self._version()
        buckets = self._buckets or self._stored_buckets(version)
        if (
            version
            and not self._loads(version)
            and buckets == self._stored_buckets(version)
        ):
            return
        # Range partitioning on the full key spreads a skewed partition across tasks while preserving its order.
        # Each load has at most one row per key, and this single shuffle co-locates them for deduplication.
        sort_cols = [F.col(BUCKET), *self.key.partition, *self.key.clustering_order]
        bucket = self._bucket_of([F.col(name) for name in self.key.partition], buckets)
        df = (
            self._rows(version, "rows")
            .withColumn(BUCKET, bucket)
            .repartitionByRange(*sort_cols)
        )
        merged = get_latest_rows(df, self.key.within(BUCKET)).sortWithinPartitions(
            *sort_cols
        )
        with self._storage.publishing(
            f"{self.path}/version={version + 1}"
        ) as staging_dir:
            merged.write.partitionBy(BUCKET).parquet(f"{staging_dir}/rows")
            self._storage.write_bytes(f"{staging_dir}/buckets", str(buckets).encode())

    def compact_if_due(self) -> None:
        """Compact once enough loads add up to the compacted data's size, which bounds write amplification."""
        version = self._version()
        if len(self._loads(version)) >= MIN_LOADS_TO_COMPACT:
            load_bytes, compacted_bytes = (
                self._storage.size(self._folder(version, name))
                for name in ("loads", "rows")
            )
            if load_bytes >= compacted_bytes:
                self.compact()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a streaming micro-batch and compact if needed; usable as a `foreachBatch` sink."""
        self.merge(batch)
        self.compact_if_due()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later merges."""
        return self._current(self._version(), "rows")

    def read_partition(self, **partition_key) -> DataFrame:
        """Return the current rows for a full partition key, scanning only its bucket and the uncompacted loads."""
        version = self._version()
        schema = StructType.fromDDL(self.schema)
        values = [
            F.lit(partition_key[name]).cast(schema[name].dataType)
            for name in self.key.partition
        ]
        bucket = (
            self.spark.range(1)
            .select(self._bucket_of(values, self._stored_buckets(version)))
            .first()[0]
        )
        return self._current(version, f"rows/{BUCKET}={bucket}").filter(
            columns_equal(**partition_key)
        )

    def register(self, namespace: Namespace, table: str) -> DataFrame:
        """Compact the table, register the resulting snapshot in the catalog and read it."""
        self.compact()
        return namespace.point(
            table,
            self._folder(self._version(), "rows"),
            StructType.fromDDL(self.schema),
        )

    def superseded_folders(self) -> list[str]:
        """Return the version directories superseded by compaction, for a retention job to delete."""
        return [
            f"{self.path}/version={number}"
            for number in self._storage.numbers(self.path, "version")[:-1]
        ]

    def _version(self) -> int:
        """Return the current version, which equals the number of compactions so far."""
        return max(self._storage.numbers(self.path, "version"), default=0)

    def _folder(self, version: int, name: str) -> str:
        return f"{self.path}/version={version}/{name}"

    def _stored_buckets(self, version: int) -> int:
        return (
            int(self._storage.read_bytes(self._folder(version, "buckets")))
            if version
            else DEFAULT_BUCKETS
        )

    def _loads(self, version: int) -> list[str]:
        loads_dir = self._folder(version, "loads")
        return [
            f"{loads_dir}/{name}"
            for name in self._storage.names(loads_dir)
            if not name.startswith("_")
        ]

    def _current(self, version: int, compacted_dir: str) -> DataFrame:
        df = self._rows(version, compacted_dir)
        return get_latest_rows(df, self.key) if self._loads(version) else df

    def _rows(self, version: int, compacted_dir: str) -> DataFrame:
        paths = [
            *filter(self._storage.exists, [self._folder(version, compacted_dir)]),
            *self._loads(version),
        ]
        if not paths:
            return create_inline_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    @staticmethod
    def _bucket_of(partition_key: list[Column], buckets: int) -> Column:
        return F.pmod(F.xxhash64(*partition_key), F.lit(buckets)).cast("int")
