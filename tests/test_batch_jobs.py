"""Test the movie, word, film, listing and flight jobs on small inputs with hand-computed expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tallyworks.operators.documents import (
    find,
    regex_predicate,
    project,
    extract_path_values,
)
from tallyworks.plans import films, flights, listings, movies, words
from tallyworks.session import scoped_settings
from tallyworks.sources.film_corpus import CHARACTER_FIELDS
from tallyworks.sources.tables import read_table
from tallyworks.workspace import make_unique_name
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def cinema(spark, tmp_path_factory):
    """Write movie tables where 1 and 2 tie, 3 has only null ratings, 4 has none, and 9 is missing from `movies`."""
    ratings = {
        1: [4.0, 4.0, None],
        2: [5.0, 3.0, math.nan],
        3: [None] * 3,
        5: [5.0, 5.0],
        2**40: [1.0],
        9: [5.0] * 4,
    }
    titles = [
        (1, "Twin", "Crime|Crime|"),
        (2, "Twin", "Drama"),
        (3, None, "Crime"),
        (4, "New", None),
    ]
    tags = [
        (1, "crime"),
        (1, "crime"),
        (5, "crime"),
        (3, "crime"),
        (9, "crime"),
        (2, "crimes"),
        (2, None),
        (2, ""),
    ]
    return write_tables(
        tmp_path_factory.mktemp("cinema"),
        movies=[*titles, (5, "Few", "crime"), (2**40, "Wide", "Crime")],
        ratings=[
            (7, movie_id, rating)
            for movie_id, movie_ratings in ratings.items()
            for rating in movie_ratings
        ],
        movie_tags=[(7, *tag) for tag in tags],
    )


def test_rating_count_threshold_is_exclusive_and_counts_nulls(spark, cinema):
    assert collect_sorted_rows(movies.top_rated_titles(spark, cinema, more_than=2)) == [
        (1, 1, "Twin", 4.0, 3),
        (2, 2, "Twin", 4.0, 3),
    ]


def test_best_and_worst_rankings_break_ties_by_lowest_id(spark, cinema):
    rankings = collect_sorted_rows(
        movies.best_and_worst_rated(spark, cinema, k=2), "side", "place", "movie_id"
    )
    assert rankings == [
        ("best", 1, 5),
        ("best", 2, 1),
        ("worst", 1, 2**40),
        ("worst", 2, 1),
    ]


def test_movies_are_deduplicated_per_search_and_genre(spark, cinema):
    result = movies.ratings_by_tag(
        spark,
        cinema,
        searches=[("exact", "crime"), ("prefix", "crime"), ("exact", "no")],
    )
    expected = [
        ("exact", 1, 4.5),
        ("exact", 5, 4.5),
        *[("prefix", movie_id, 13 / 3) for movie_id in (1, 2, 5)],
    ]
    assert (
        collect_sorted_rows(result, "match_mode", "movie_id", "overall_mean")
        == expected
    )
    assert collect_sorted_rows(
        movies.crime_genre_ratings(spark, cinema), "movie_id", "overall_mean"
    ) == [(1, 2.5), (2**40, 2.5)]
    assert collect_sorted_rows(movies.genre_mean_ratings(spark, cinema))[0] == (
        "Crime",
        2,
        3,
        2.5,
        3.0,
    )


def test_null_tag_ranks_last_among_ties(spark, cinema):
    assert collect_sorted_rows(
        movies.tag_popularity(spark, cinema), "place", "tag"
    ) == [
        (1, "crime"),
        (2, ""),
        (3, "crimes"),
        (4, None),
    ]


def test_rating_lists_exclude_invalid_ratings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, rating) for rating in (2.0, 0.5, 2.0, 1.5, 2.2, 0.0, None)]
        + [(2, 1, 7.0)],
    )
    assert collect_sorted_rows(movies.user_rating_lists(spark, data_dir)) == [
        (1, [0.5, 1.5, 2.0, 2.0], 6.0, [1, 3, 4, 4], [1, 3], [16, 16], 48)
    ]


@pytest.mark.parametrize("infer_types", [False, True])
def test_movie_csv_files_load_into_catalog_tables(spark, tmp_path, infer_types):
    header = "movie_id,title,genres\n"
    (tmp_path / "movies.csv").write_text(
        f'{header}1," A, ""b"" \\",Crime\n{header}2,,\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "user_id,movie_id,rating,rated_at\n7,1,4.5,\n7,1,,\n7,9,1,\n" * 2
    )
    (tmp_path / "movie_tags.csv").write_text(
        'user_id,movie_id,tag,tagged_at\n7,1,"two\nlines",2024-01-01T10:00:00\n'
    )
    namespace = make_unique_name("cinema")
    report = movies.movie_csv_report(
        spark,
        str(tmp_path),
        line_breaks=["movie_tags"],
        infer_types=infer_types,
        namespace=namespace,
    )
    assert collect_sorted_rows(report) == [
        (1, ' A, "b" \\', "Crime", 4, 4.5, 1),
        (2, None, None, 0, None, 0),
    ]
    assert [
        spark.table(f"{namespace}.{name}").count()
        for name in ("movies", "ratings", "movie_tags")
    ] == [2, 6, 1]


def test_movie_import_maps_source_headers_and_splits_files_across_tasks(
    spark, tmp_path
):
    (tmp_path / "movies.csv").write_text("genres,Film,title\nCrime,1,Avo\n")
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n7,1,4.5,-3\n"
    )
    (tmp_path / "tags.csv").write_text(
        "userId,movieId,tag,timestamp\n" + '7,1," a, b",60\n' * 3000
    )
    settings = {
        "columns": {"movies": {"Film": "movie_id"}},
        "namespace": make_unique_name("cinema"),
    }
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        records = movies.movie_files_import(spark, str(tmp_path), **settings)
        report = movies.movie_csv_report(
            spark,
            str(tmp_path),
            paths={"movie_tags": f"{tmp_path}/tags.csv"},
            **settings,
        )
    assert collect_sorted_rows(records.groupBy(*records.columns).count()) == [
        ("movies", 1, None, "Avo", "Crime", None, None, None, 1),
        ("ratings", 1, 7, None, None, 4.5, None, -3, 1),
        ("tags", 1, 7, None, None, None, " a, b", 60, 3000),
    ]
    assert collect_sorted_rows(report) == [(1, "Avo", "Crime", 1, 4.5, 3000)]
    for table in ("imported_tags", "movie_tags"):
        assert len(spark.table(f"{settings['namespace']}.{table}").inputFiles()) > 3


def test_word_count_reads_and_writes_text_files(spark, tmp_path):
    (tmp_path / "books" / "more").mkdir(parents=True)
    (tmp_path / "books" / "a.txt").write_bytes(
        "Window  WINDOW five5\r\nwindow. İzmir\n".encode()
    )
    (tmp_path / "books" / "more" / "b.txt").write_bytes(b"tab\tbed window")
    counts = words.book_word_count(
        spark, str(tmp_path / "books"), output_dir=str(tmp_path / "out")
    )
    expected = [("window", 3), ("İzmir".lower(), 1), ("tab\tbed", 1), ("window.", 1)]
    assert collect_sorted_rows(counts) == sorted(expected)
    output_bytes = b"".join(
        file.read_bytes() for file in sorted((tmp_path / "out").glob("part-*"))
    )
    assert output_bytes.decode() == "".join(f"{word}\t{n}\n" for word, n in expected)


def test_word_length_and_sort_order_use_code_points(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=[
            (1, "Straße ΟΔΟΟΟΣ 😀😀😀😀😀 😀23456\nZu zebra\rÉ ｚ 𐐀 (z a\tz"),
            (2, None),
            (3, ""),
        ],
    )
    assert collect_sorted_rows(words.long_word_vocabulary(spark, data_dir)) == [
        ("Straße", 6, "straße", "STRASSE", "S", True),
        ("ΟΔΟΟΟΣ", 6, "οδοοος", "ΟΔΟΟΟΣ", "Ο", True),
        ("😀23456", 6, "😀23456", "😀23456", "😀", False),
    ]
    assert collect_sorted_rows(words.z_word_mean_length(spark, data_dir)) == [(2, 3.5)]
    assert collect_sorted_rows(
        words.z_word_mean_length(spark, data_dir, letter="(")
    ) == [(1, 2.0)]
    initials = collect_sorted_rows(
        words.mean_length_by_initial(spark, data_dir), "place", "initial"
    )
    assert initials == list(enumerate("aszéοｚ𐐨", start=1))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    # Synthetic data: the films and people are fictional, and some lines are deliberately malformed.
    files = {
        "films": [
            "7\tf\tOld\t2001\t\t\t{}\t{}\t{}",
            '007\tf\t"New\t2001-02-03\t12\t90.5\t{"b": "\\u00c9", "a": "Z", "c": "Z"}'
            '\t{} x\t{"a": "Noir", "b": "Noir"}',
            '8\t\t\t2001-02-30\t-1\t1e2\t\t[]\t{"a": "Noir"}',
            "7\ttoo short",
            "x9\tf\tBad id\t\t\t\t{}\t{}\t{}",
        ],
        "plots": ["7\tfirst", "07\tsecond\tpart", "8\t", "8", "no id\ttext"],
        "characters": [
            "07\tf\t2001\tAvo\t1970-01-02\tF\t1.7\te\tIla Mor\t-3\tm\tr\ta",
            "9\t\t\t\t1970\t\ttall\t\t\t3.5\t\t\t",
            "",
        ],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        input_lines=[(n, *line) for n, line in enumerate(lines)],
    )


def test_film_load_parses_maps_and_quarantines_malformed_lines(spark, corpus, tmp_path):
    assert collect_sorted_rows(
        films.film_corpus_load(spark, corpus, output_dir=str(tmp_path))
    ) == [
        (
            7,
            "f",
            '"New',
            "2001-02-03",
            date(2001, 2, 3),
            12,
            90.5,
            ["Z", "Z", "É"],
            None,
            ["Noir"] * 2,
            "second\tpart",
        ),
        (8, None, None, "2001-02-30", None, None, None, None, None, ["Noir"], None),
    ]
    languages_by_film = dict(
        spark.read.parquet(str(tmp_path / "films"))
        .select("film_id", "languages")
        .collect()
    )
    assert languages_by_film == {7: {"a": "Z", "b": "É", "c": "Z"}, 8: None}
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "line_id"
    ) == [(3,), (4,), (8,), (9,)]
    assert collect_sorted_rows(films.film_genre_summary(spark, corpus)) == [
        ("Noir", 2, 90.5, 2)
    ]


def test_characters_load_with_all_fields(spark, corpus, tmp_path):
    assert collect_sorted_rows(
        films.film_characters_load(spark, corpus, output_dir=str(tmp_path))
    ) == [
        (10, 7, "Avo", date(1970, 1, 2), "F", 1.7, "Ila Mor", -3, "m", "a", True),
        (11, 9, *[None] * 8, False),
    ]
    assert set(CHARACTER_FIELDS) < set(
        spark.read.parquet(str(tmp_path / "characters")).columns
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "rejected"))) == [
        (12, "characters", "")
    ]


@pytest.fixture(scope="module")
def rentals(spark, tmp_path_factory):
    manhattan_address = {"country": "", "market": "New York", "suburb": "Manhattan"}
    reviews = [None, {"comments": "BedBugs!"}, {}, {"comments": "a bedbug"}]
    kitchen_fields = {
        "description": "In NEW YORK CITY",
        "amenities": [None, "Kitchen", "kitchenette"],
    }
    rows = [
        {
            "listing_id": 4,
            "address": manhattan_address,
            "price": Decimal("500.00"),
            "reviews": [],
            **kitchen_fields,
        },
        {
            "listing_id": 3,
            "address": manhattan_address,
            "price": Decimal("499.99"),
            "reviews": [{"comments": "bed bug"}],
        },
        {"listing_id": 2, "address": {}, "reviews": reviews[1:2]},
        {
            "listing_id": 1,
            "reviews": reviews,
            "description": "new york city",
            "amenities": [None],
        },
    ]
    return write_tables(tmp_path_factory.mktemp("rentals"), listings=rows)


def test_projection_preserves_nesting_order_and_nulls(spark, rentals):
    assert collect_sorted_rows(listings.listings_review_search(spark, rentals)) == [
        (1, None, [None, ("BedBugs!",), (None,), ("a bedbug",)]),
        (2, (None, None, None), [("BedBugs!",)]),
    ]
    documents = read_table(spark, rentals, "listings")
    assert (
        project(documents, "address.market", "address").schema
        == documents.select("address").schema
    )


def test_missing_fields_fail_filters_and_group_as_null(spark, rentals):
    assert collect_sorted_rows(
        listings.listings_under_price(spark, rentals), "listing_id"
    ) == [(3,)]
    assert collect_sorted_rows(listings.listings_match_group(spark, rentals)) == [
        (None, 1)
    ]
    assert collect_sorted_rows(listings.listings_countries(spark, rentals)) == [("", 1)]
    assert collect_sorted_rows(listings.listings_country_stats(spark, rentals)) == [
        (None, 2, None),
        ("", 2, None),
    ]
    assert collect_sorted_rows(listings.listings_count_and_first(spark, rentals)) == [
        (4, 1, None, None, None, None)
    ]


def test_field_paths_traverse_arrays(spark, rentals):
    documents = read_table(spark, rentals, "listings")
    assert collect_sorted_rows(
        find(documents, {"amenities": "Kitchen", "address.market": "New York"}),
        "listing_id",
    ) == [(4,)]
    assert collect_sorted_rows(
        find(
            documents,
            {"address.country": None, "reviews.comments": regex_predicate("^a")},
        ),
        "listing_id",
    ) == [(1,)]
    assert (
        len(
            collect_sorted_rows(
                extract_path_values(documents, "reviews.comments", "text")
            )
        )
        == 4
    )


def test_order_totals_job_is_idempotent(spark, tmp_path):
    orders = [
        (1, "F", 5.0),
        (1, "F", 2.5),
        (1, "F", math.nan),
        (1, "O", 9.0),
        (None, "F", 1.0),
        (2, "F", None),
    ]
    data_dir = write_tables(
        tmp_path, orders=[(n, *order) for n, order in enumerate(orders)]
    )
    namespace = make_unique_name("shop")
    for num_batches in (2, 3):
        listings.order_totals(spark, data_dir, batches=num_batches, namespace=namespace)
        assert collect_sorted_rows(spark.table(f"{namespace}.order_totals")) == [
            (None, 1.0),
            (1, 7.5),
            (2, None),
        ]


def test_every_trip_endpoint_is_an_airport_vertex(spark, tmp_path):
    rows = [
        "origin_airport_id,origin,dest_airport_id,dest",
        "9,AAA,,BBB",
        "010,AAA,3,aaa",
        "0,AAA,4,",
        ",,,",
    ]
    (tmp_path / "flights.csv").write_text("\n".join(rows))
    namespace = make_unique_name("air")
    result = flights.flight_graph_build(spark, str(tmp_path), namespace=namespace)
    assert collect_sorted_rows(result) == [
        ("AAA", "010", 3, 2, 4),
        ("BBB", None, 3, 2, 4),
        ("aaa", "3", 3, 2, 4),
    ]
    assert collect_sorted_rows(spark.table(f"{namespace}.trips"), "src", "dst") == [
        ("AAA", "BBB"),
        ("AAA", "aaa"),
    ]


def test_pagerank_logs_top_airports(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, flights=[("1", "AAA", "2", "BBB")])
    with caplog.at_level("INFO", "tallyworks"):
        flights.flight_pagerank(spark, data_dir)
    assert "BBB 1.298, AAA 0.702" in caplog.text
