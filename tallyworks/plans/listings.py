"""Jobs that filter, project and aggregate nested documents: rental listings and order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_as_null
from tallyworks.operators.documents import (
    find,
    regex_predicate,
    project,
    extract_path_values,
)
from tallyworks.operators.lists import split_into_batches
from tallyworks.operators.totals import row_count_subquery, with_global_aggregates
from tallyworks.sources.catalog import DEFAULT_NAMESPACE, Namespace
from tallyworks.sources.collection import Collection
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.workspace import new_folder


def listings_append(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the listings to a JSON document collection in batches and read the collection back."""
    collection = Collection(
        spark, output_dir or new_folder(spark, "listings"), SCHEMAS["listings"]
    )
    for batch in split_into_batches(
        _read_listings(spark, data_dir), "listing_id", batches
    ):
        collection.append(batch)
    return collection.read()


def listings_count_and_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing with the smallest ID, along with the total listing count."""
    listings = _read_listings(spark, data_dir)
    projected = listings.select(
        "listing_id", "title", "property_type", "price", "address.country"
    )
    return (
        projected.orderBy("listing_id")
        .limit(1)
        .select(row_count_subquery(listings).alias("listing_count"), "*")
    )


def listings_find_houses(
    spark: SparkSession,
    data_dir: str,
    *,
    property_type: str = "House",
    bed_type: str = "Real Bed",
) -> DataFrame:
    """Return the listings of the given property type, flagging those that also match `bed_type`."""
    matches = find(_read_listings(spark, data_dir), {"property_type": property_type})
    has_bed_type = F.col("bed_type").eqNullSafe(bed_type)
    return matches.select(
        "listing_id", "title", "bed_type", "price", has_bed_type.alias("real_bed")
    )


def listings_in_country(
    spark: SparkSession, data_dir: str, *, country: str = "United States"
) -> DataFrame:
    """Return the listings with an address in the given country."""
    matches = find(_read_listings(spark, data_dir), {"address.country": country})
    return matches.select(
        "listing_id", "title", "property_type", "address.market", "price"
    )


def listings_under_price(
    spark: SparkSession, data_dir: str, *, market: str = "New York", limit: int = 500
) -> DataFrame:
    """Return the listings in the given market with a nightly price below `limit`."""
    matches = find(
        _read_listings(spark, data_dir),
        {"address.market": market, "price": lambda price: price < limit},
    )
    return matches.select("listing_id", "title", "property_type", "price")


def listings_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries that have a listing, along with the total country count."""
    countries = extract_path_values(
        _read_listings(spark, data_dir), "address.country", "country"
    ).distinct()
    return with_global_aggregates(countries, country_count=F.count("*"))


def listings_review_search(
    spark: SparkSession, data_dir: str, *, pattern: str = "bedbug"
) -> DataFrame:
    """Return the location and all review comments of listings where any review matches `pattern`."""
    matches = find(
        _read_listings(spark, data_dir), {"reviews.comments": regex_predicate(pattern)}
    )
    return project(
        matches,
        "listing_id",
        "address.country",
        "address.market",
        "address.location",
        "reviews.comments",
    )


def listings_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and mean review score per country; null countries form a single group."""
    by_country = _read_listings(spark, data_dir).groupBy(
        F.col("address.country").alias("country")
    )
    return by_country.agg(
        F.count("*").alias("listing_count"),
        F.avg("review_scores.review_scores_rating").alias("mean_rating"),
    )


def listings_match_group(
    spark: SparkSession,
    data_dir: str,
    *,
    description: str = "new york city",
    amenity: str = "kitchen",
) -> DataFrame:
    """Count listings per property type where the description and at least one amenity match the given patterns."""
    conditions = {
        "description": regex_predicate(description),
        "amenities": regex_predicate(amenity),
    }
    return _count_by_type(find(_read_listings(spark, data_dir), conditions))


def listings_type_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    suburb: str = "Manhattan",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Count a suburb's listings per property type and overwrite `listing_type_totals` with the result."""
    totals = _count_by_type(
        find(_read_listings(spark, data_dir), {"address.suburb": suburb})
    )
    return Namespace(spark, namespace).replace("listing_type_totals", totals)


def order_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = "F",
    batches: int = 2,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Append the orders to a collection and write per-customer totals for the given status to `order_totals`.

    A new collection is created unless `output_dir` points to an existing one. The totals table is overwritten.
    """
    collection = Collection(
        spark, output_dir or new_folder(spark, "orders"), SCHEMAS["orders"], "parquet"
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "orders"), "o_orderkey", batches
    ):
        collection.append(batch)
    by_customer = find(collection.read(), {"o_orderstatus": status}).groupBy(
        F.col("o_custkey").alias("cust_id")
    )
    totals = by_customer.agg(F.sum(nan_as_null(F.col("o_totalprice"))).alias("total"))
    return Namespace(spark, namespace).replace("order_totals", totals)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _count_by_type(listings: DataFrame) -> DataFrame:
    return listings.groupBy("property_type").agg(F.count("*").alias("listing_count"))
