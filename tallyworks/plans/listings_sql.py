"""DuckDB reference queries for the listing and order jobs."""

LISTINGS_APPEND = "SELECT * FROM listings"

LISTINGS_COUNT_AND_FIRST = """
    SELECT count(*) OVER () AS listing_count, listing_id, title, property_type, price, address.country AS country
    FROM listings ORDER BY listing_id LIMIT 1"""

LISTINGS_FIND_HOUSES = """
    SELECT listing_id, title, bed_type, price, coalesce(bed_type = 'Real Bed', false) AS real_bed
    FROM listings WHERE property_type = 'House'"""

LISTINGS_IN_COUNTRY = """
    SELECT listing_id, title, property_type, address.market AS market, price
    FROM listings WHERE address.country = 'United States'"""

LISTINGS_UNDER_PRICE = """
    SELECT listing_id, title, property_type, price FROM listings WHERE address.market = 'New York' AND price < 500"""

LISTINGS_COUNTRIES = """
    SELECT country, count(*) OVER () AS country_count
    FROM (SELECT DISTINCT address.country AS country FROM listings) WHERE country IS NOT NULL"""

LISTINGS_REVIEW_SEARCH = """
    SELECT listing_id,
           CASE WHEN address IS NOT NULL
                THEN {'country': address.country, 'market': address.market, 'location': address.location}
           END AS address,
           [CASE WHEN review IS NOT NULL THEN {'comments': review.comments} END FOR review IN reviews] AS reviews
    FROM listings WHERE list_bool_or([review.comments ILIKE '%bedbug%' FOR review IN listings.reviews])"""

LISTINGS_COUNTRY_STATS = """
    SELECT address.country AS country, count(*) AS listing_count,
           avg(review_scores.review_scores_rating) AS mean_rating
    FROM listings GROUP BY ALL"""

LISTINGS_MATCH_GROUP = """
    SELECT property_type, count(*) AS listing_count FROM listings
    WHERE description ILIKE '%new york city%' AND list_bool_or([amenity ILIKE '%kitchen%' FOR amenity IN amenities])
    GROUP BY property_type"""

LISTINGS_TYPE_TOTALS = """
    SELECT property_type, count(*) AS listing_count FROM listings WHERE address.suburb = 'Manhattan' GROUP BY ALL"""

ORDER_TOTALS = """
    SELECT o_custkey AS cust_id, sum(o_totalprice) FILTER (NOT isnan(o_totalprice)) AS total
    FROM orders WHERE o_orderstatus = 'F' GROUP BY o_custkey"""
