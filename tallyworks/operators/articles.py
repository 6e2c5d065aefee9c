"""Parse news articles from the JSON `payload` of messages and extract entity mentions.

All transformations are stateless and row-wise, so they work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import entities
from tallyworks.functions.arrays import evaluate_once
from tallyworks.functions.entities import Recognizer, capitalized_runs, is_countable
from tallyworks.functions.parsing import parse_json_record

ARTICLE_FIELDS = {
    "id": "bigint",
    "datetime": "bigint",
    "headline": "string",
    "summary": "string",
    "source": "string",
}

# Default values for text fields that are missing from the payload.
PLACEHOLDERS = {"headline": "No headline", "summary": "No summary", "source": "Unknown"}


def parse_articles(messages: DataFrame) -> DataFrame:
    """Parse `payload` into a typed `article` struct, which is null unless the payload is a single valid JSON object."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ARTICLE_FIELDS.items()
    )
    return messages.withColumn(
        "article", evaluate_once(parse_json_record(F.col("payload"), schema))
    )


def fill_missing_fields(parsed: DataFrame) -> DataFrame:
    """Fill in defaults for text fields missing from the payload. Explicit nulls are preserved."""
    article = F.col("article")
    for field, placeholder in PLACEHOLDERS.items():
        is_missing = ~F.array_contains(F.json_object_keys("payload"), field)
        article = article.withField(
            field,
            F.coalesce(F.col(f"article.{field}"), F.when(is_missing, placeholder)),
        )
    return parsed.withColumn("article", article)


def article_text() -> Column:
    """Concatenate headline and summary as two sentences, skipping a null summary. Return null if the headline is null."""
    headline = F.col("article.headline")
    summary = F.col("article.summary")
    return F.coalesce(F.concat(headline, F.lit(". "), summary), headline)


def article_to_json() -> Column:
    """Serialize the article to JSON with all five fields, including nulls."""
    return F.to_json("article", {"ignoreNullFields": "false"})


def mentions(
    parsed: DataFrame,
    recognizer: Recognizer = capitalized_runs,
    *,
    keep_silent: bool = False,
) -> DataFrame:
    """Return one row per `entity` mention, with `mention_no` as its 1-based position within the message.

    With `keep_silent`, a message with no mentions produces one row in which both columns are null.
    """
    countable_mentions = F.filter(recognizer(article_text()), is_countable)
    explode = F.posexplode_outer if keep_silent else F.posexplode
    exploded = parsed.select(
        "*", explode(countable_mentions).alias("mention_no", "entity")
    )
    return exploded.withColumn("mention_no", F.col("mention_no") + 1)


def extract_typed_mentions(parsed: DataFrame) -> DataFrame:
    """Return one row of `entity_type` and `entity` per mention of an organization, person or place."""
    mention_with_cue = F.col("cued")
    return (
        parsed.select(
            F.explode(entities.capitalized_runs_with_cue(article_text())).alias("cued")
        )
        .select(
            entities.entity_type(mention_with_cue).alias("entity_type"),
            entities.strip_place_cue(mention_with_cue).alias("entity"),
        )
        .filter(F.col("entity_type").isNotNull() & is_countable(F.col("entity")))
    )
