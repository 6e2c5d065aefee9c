"""Parsers for the three tab-separated files of the film corpus: films, characters and plot summaries.

Fields are unquoted and are not trimmed. Each parser takes rows of `line_id` and `line_text` and adds the
typed fields and `is_valid` without dropping any rows. Empty or unparseable fields become null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.parsing import (
    to_date,
    to_json_map,
    to_measure,
    to_signed_int,
    to_whole_number,
)
from tallyworks.operators.ranking import latest_per_key
from tallyworks.sources.delimited import split_fields

# Fields of the two metadata files, in file order.
FILM_FIELDS = (
    "film_id",
    "film_ref",
    "title",
    "release_text",
    "revenue",
    "runtime",
    "languages",
    "countries",
    "genres",
)
CHARACTER_FIELDS = (
    "film_id",
    "film_ref",
    "release_text",
    "character_name",
    "birth_date",
    "gender",
    "height",
    "ethnicity_ref",
    "actor_name",
    "actor_age",
    "casting_ref",
    "character_ref",
    "actor_ref",
)

# Film fields containing JSON objects that map ids to names.
NAME_MAP_FIELDS = ("languages", "countries", "genres")


def split_films(lines: DataFrame) -> DataFrame:
    """Split film lines into string fields. A valid line has nine fields and a numeric `film_id`."""
    return _split_and_validate(lines, FILM_FIELDS)


def get_latest_films(split_df: DataFrame) -> DataFrame:
    """Return one typed row per film, from its last valid line in the output of `split_films`."""
    films = latest_per_key(
        split_df.filter("is_valid").select("line_id", *FILM_FIELDS),
        ["film_id"],
        ["line_id"],
    )
    return films.select(
        "film_id",
        "film_ref",
        "title",
        "release_text",
        to_date(F.col("release_text")).alias("release_date"),
        to_whole_number(F.col("revenue")).alias("revenue"),
        to_measure(F.col("runtime")).alias("runtime"),
        *[to_json_map(F.col(name)).alias(name) for name in NAME_MAP_FIELDS],
    )


def parse_characters(lines: DataFrame) -> DataFrame:
    """Parse character lines into typed fields. A valid line has thirteen fields and a numeric `film_id`."""
    return _split_and_validate(lines, CHARACTER_FIELDS).withColumns(
        {
            "birth_date": to_date(F.col("birth_date")),
            "height": to_measure(F.col("height")),
            "actor_age": to_signed_int(F.col("actor_age")),
        }
    )


def parse_plots(lines: DataFrame) -> DataFrame:
    """Split plot lines on the first tab into `film_id` and `text`. A valid line starts with a number and a tab."""
    tab_pos = F.instr("line_text", "\t")
    film_id = F.when(
        tab_pos > 0, to_whole_number(F.substring_index("line_text", "\t", 1))
    )
    return lines.withColumns(
        {
            "film_id": film_id,
            "text": F.substr("line_text", tab_pos + 1),
            "is_valid": film_id.isNotNull(),
        }
    )


def _split_and_validate(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    split_df = split_fields(lines, fields, "\t").withColumn(
        "film_id", to_whole_number(F.col("film_id"))
    )
    return split_df.withColumn(
        "is_valid", F.col("is_complete") & F.col("film_id").isNotNull()
    ).drop("is_complete")
