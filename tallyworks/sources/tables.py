"""Schemas and readers for the jobs' input tables.

A data directory stores each table as a Parquet file or directory named `<name>.parquet`.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string, source string",
    "input_lines": "line_id bigint, file_name string, line_text string",
    "news_feed": "msg_id bigint, received_at timestamp_ntz, payload string",
    "count_feed": "msg_id bigint, received_at timestamp_ntz, payload string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "listings": """
        listing_id bigint, title string, description string, property_type string, bed_type string,
        price decimal(12,2), amenities array<string>,
        address struct<country: string, market: string, suburb: string,
                       location: struct<kind: string, coordinates: array<double>>>,
        review_scores struct<review_scores_rating: int>,
        reviews array<struct<reviewed_at: timestamp_ntz, comments: string>>""",
    "cell_puts": """
        put_id bigint, store_table string, row_key string, col_family string, qualifier string,
        cell_value string, put_at timestamp_ntz""",
    "race_writes": """
        write_id bigint, race_year int, race_name string, race_rank int, cyclist_id string,
        cyclist_name string, points int, written_at timestamp_ntz, ttl_seconds int""",
    "flights": "origin_airport_id string, origin string, dest_airport_id string, dest string",
    "people": "person_id bigint, first_name string, age int",
    "people_links": "src bigint, dst bigint, relationship string",
    "cars": """
        car_id bigint, mpg double, displacement double, hp double, torque double, c_ratio double,
        ra_ratio double, carb_barrels double, no_of_speed double, car_length double, car_width double,
        weight double, automatic int""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Maximum bytes per micro-batch for file streams, which limits the work lost on failure.
BATCH_BYTES = 16 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream all of a table's files in place, limiting each batch to `batch_bytes` or a single file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a directory or a glob but not a single file, so pass the name as a glob.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_input_lines(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    """Return `line_id` and `line_text` for one text file stored in `input_lines`."""
    lines = read_table(spark, data_dir, "input_lines")
    return lines.where(F.col("file_name") == file_name).select("line_id", "line_text")


def create_inline_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small literal table, such as a lookup. It is embedded in the plan, so Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )
