"""Jobs that maintain and query a keyed table of cycling results, built from the write log in `race_writes`.

Results are partitioned by race year and name and clustered by rank. Conflicting writes to a key are resolved
by last-write-wins. Only `race_live_rows` applies TTLs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import keyed
from tallyworks.operators.keyed import PrimaryKey, get_latest_rows, columns_equal
from tallyworks.operators.lists import split_into_batches
from tallyworks.sources.catalog import Namespace
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.streaming.replay import delivery_by_period, replay
from tallyworks.streaming.runner import StreamJob
from tallyworks.workspace import new_folder, make_unique_name

WRITE_ORDER = ("written_at", "write_id")
RESULT_KEY = PrimaryKey(
    ("race_year", "race_name"), WRITE_ORDER, clustering=("race_rank",)
)

# Keys for two more tables derived from the same writes, each designed for its query pattern.
CYCLIST_KEY = PrimaryKey(("cyclist_id",), WRITE_ORDER)
POINTS_KEY = PrimaryKey(
    ("race_name",), WRITE_ORDER, clustering=("points",), descending=("points",)
)

# Default race for the query jobs.
DEFAULT_YEAR = 2015
DEFAULT_RACE = "Tour of Velmora - Stage 4"


def get_results_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> KeyedTable:
    """Return the keyed table of current results stored at `path`."""
    return KeyedTable(spark, path, SCHEMAS["race_writes"], RESULT_KEY, buckets)


def build_upsert_job(writes: DataFrame, table: KeyedTable) -> StreamJob:
    """Build a stateless streaming job that upserts each micro-batch into `table`, accepting arbitrarily late writes."""
    return StreamJob(writes, table.take_batch)


def race_results_upsert(
    spark: SparkSession, data_dir: str, *, loads: int = 2, namespace: str | None = None
) -> DataFrame:
    """Upsert the writes into the `race_results` table in batches and return its contents.

    The namespace and table are created if missing; a new namespace is used by default. The first batch is
    merged again to simulate a retry, which is a no-op. The table is then compacted.
    """
    database = Namespace(spark, namespace or make_unique_name("cycling"))
    table = get_results_table(spark, f"{database.location}/race_results")
    batches = split_into_batches(_read_race_writes(spark, data_dir), "write_id", loads)
    for batch in [*batches, batches[0]]:
        table.merge(batch)
    results = table.register(database, "race_results")
    return results.select(
        *RESULT_KEY.columns,
        "cyclist_id",
        "cyclist_name",
        "points",
        "write_id",
        "written_at",
        "ttl_seconds",
    )


def race_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the writes into a keyed table, restarting between deliveries, and return its contents."""
    output_dir = output_dir or new_folder(spark, "race_stream")
    table = get_results_table(spark, f"{output_dir}/race_results")
    writes = _read_race_writes(spark, data_dir)
    replay(
        writes,
        delivery_by_period(writes, "written_at", deliveries),
        lambda stream: build_upsert_job(stream, table),
        output_dir,
    )
    return table.read().select(
        *RESULT_KEY.columns, "cyclist_id", "cyclist_name", "points", "write_id"
    )


def race_podiums(spark: SparkSession, data_dir: str, *, places: int = 2) -> DataFrame:
    """Return the top-ranked cyclists for each race and year."""
    podiums = keyed.per_partition_limit(
        get_latest_rows(_read_race_writes(spark, data_dir), RESULT_KEY),
        RESULT_KEY,
        places,
    )
    return podiums.select(*RESULT_KEY.columns, "cyclist_name", "points")


def race_key_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    race: str = DEFAULT_RACE,
    ranks: Sequence[int] = (0, 1, 3),
) -> DataFrame:
    """Look up the cyclists at the given ranks in one race by full primary key."""
    key_filter = columns_equal(race_year=year, race_name=race) & F.col(
        "race_rank"
    ).isin(*ranks)
    results = get_latest_rows(
        _read_race_writes(spark, data_dir).filter(key_filter), RESULT_KEY
    )
    return results.select(*RESULT_KEY.columns, "cyclist_id", "cyclist_name")


def race_partition_read(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    race: str = DEFAULT_RACE,
) -> DataFrame:
    """Return all results for one race, numbered in rank order."""
    results = keyed.read_partition(
        _read_race_writes(spark, data_dir), RESULT_KEY, race_year=year, race_name=race
    )
    return results.select(
        "race_rank", F.col("row_no").cast("int"), "cyclist_name", "points"
    )


def race_stored_partition_read(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    race: str = DEFAULT_RACE,
    table_dir: str | None = None,
) -> DataFrame:
    """Read all results for one race from the stored table, scanning only that race's bucket.

    If `table_dir` is omitted, the table is first built from the write log.
    """
    table = get_results_table(spark, table_dir or new_folder(spark, "race_results"))
    if table_dir is None:
        table.merge(_read_race_writes(spark, data_dir))
        table.compact()
    return table.read_partition(race_year=year, race_name=race).select(
        "race_rank", "cyclist_name", "points"
    )


def race_points_standings(
    spark: SparkSession, data_dir: str, *, race: str = DEFAULT_RACE
) -> DataFrame:
    """Return the latest cyclist written for each points value in one race across all years, by descending points."""
    writes_with_points = _read_race_writes(spark, data_dir).filter(
        F.col("points").isNotNull()
    )
    return keyed.read_partition(writes_with_points, POINTS_KEY, race_name=race).select(
        "row_no", "points", "cyclist_name"
    )


def race_cyclist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name for each cyclist id."""
    writes_with_cyclist_id = _read_race_writes(spark, data_dir).filter(
        F.col("cyclist_id").isNotNull()
    )
    return get_latest_rows(writes_with_cyclist_id, CYCLIST_KEY).select(
        "cyclist_id", "cyclist_name"
    )


def race_filter_non_key(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rank: int = 1,
    cyclist: str = "Ilvo DRASKENT",
) -> DataFrame:
    """Filter current results separately by year, rank and cyclist in a single scan, without a key lookup."""
    filters = {
        "year": columns_equal(race_year=year),
        "rank": columns_equal(race_rank=rank),
        "cyclist": columns_equal(cyclist_name=cyclist),
    }
    matched_filter = F.explode(
        F.array(*[F.when(condition, name) for name, condition in filters.items()])
    )
    results = get_latest_rows(_read_race_writes(spark, data_dir), RESULT_KEY)
    with_filter_name = results.select(
        matched_filter.alias("filter_name"),
        *RESULT_KEY.columns,
        "cyclist_name",
        "points",
    )
    return with_filter_name.filter(F.col("filter_name").isNotNull())


def race_live_rows(
    spark: SparkSession, data_dir: str, *, as_of: str = "2024-01-31 00:00:00"
) -> DataFrame:
    """Return the results that have not expired at `as_of`, with their remaining TTL in seconds."""
    live_rows = keyed.get_live_rows(
        _read_race_writes(spark, data_dir),
        RESULT_KEY,
        F.lit(as_of).cast("timestamp_ntz"),
    )
    return live_rows.select(*RESULT_KEY.columns, "cyclist_name", "seconds_left")


def _read_race_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_writes")
