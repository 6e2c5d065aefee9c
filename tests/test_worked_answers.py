"""Tests for job-specific logic on small synthetic inputs, with expected results computed by hand or in plain Python."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyworks.plans import (
    cars,
    cells,
    films,
    flights,
    listings,
    movies,
    news,
    races,
    social,
    words,
)
from tallyworks.workspace import make_unique_name
from tests.support import collect_sorted_rows, sample_dir, write_tables

NOON = datetime(2024, 1, 1, 12)


def make_character_line(film_id: str, character_name: str, reference_id: str) -> str:
    return "\t".join([film_id, "", "", character_name, *[""] * 6, reference_id, "", ""])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    ratings = [
        (1, 4.5),
        (1, 0.5),
        (1, None),
        (2, 5.0),
        (2, math.nan),
        (3, None),
        (9, 2.2),
        (9, 1.0),
    ]
    puts = [
        ("customer", "k", "addr", "city", "Old"),
        ("customer", "k", "addr", "city", "New"),
        ("customer", "k", "order", "numb", "7"),
        ("customer", "k", "order", "numb", "8"),
        ("customer", "m", "addr", "state", ""),
        ("clicks", "c", "clickinfo", "url", "/a"),
        ("clicks", "c", "clickinfo", "time", "noon"),
    ]
    writes = [
        (2015, "Tour", 1, "a", "Avo", 10),
        (2015, "Tour", 1, "a", "Avo Bel", 30),
        (2015, "Tour", 9, "c", "Cor", 10),
        (2015, "Tour", 4, None, "Dun", None),
        (2014, "Tour", 2, "c", None, 20),
    ]
    trips = ["AB", "AB", "AC", "AA", "CB", ("A", ""), (None, "B")]
    friend_edges = [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (3, 4),
        (5, 6),
        (6, 7),
        (8, 8),
        (1, 99),
    ]
    roles = [
        ("1", "Avo", "x"),
        ("01", "Avo", "x"),
        ("1", "Avo", "y"),
        ("2", "Avo", "z"),
        ("3", "Avo", ""),
    ]
    roles += [
        ("1", "Bel", "p"),
        ("1", "Bel", "q"),
        ("2", "bel", "r"),
        ("no id", "Bel", "s"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        movies=[(1, "Up  Up Away"), (2, "Up"), (3, None), (4, "up")],
        ratings=[(7, *rating) for rating in ratings],
        movie_tags=[
            (7, 1, "mathematics"),
            (7, 1, "mathematics"),
            (7, 2, "maths"),
            (7, 2, "Math"),
            (7, 9, "math"),
        ],
        news_feed=[
            (n, NOON, payload)
            for n, payload in enumerate(
                ['{"id": 5}', "{cut", '{"source": null}', '{"id": -1}']
            )
        ],
        listings=[
            {
                "listing_id": 1,
                "property_type": "House",
                "bed_type": "Real Bed",
                "address": {"suburb": "Manhattan"},
            },
            {
                "listing_id": 2,
                "property_type": "House",
                "address": {"suburb": "Manhattan"},
            },
            {"listing_id": 3, "property_type": "house", "bed_type": "Real Bed"},
            {"listing_id": 4, "address": {"suburb": "Manhattan"}},
        ],
        cell_puts=[(n, *put, NOON) for n, put in enumerate(puts)],
        race_writes=[(n, *write, NOON) for n, write in enumerate(writes)],
        flights=[(None, origin, None, dest) for origin, dest in trips],
        people=[
            (n, None, age)
            for n, age in enumerate([31, 40, 50, 59, 35, 45, 30, 70], start=1)
        ],
        people_links=[*((*edge, "friend") for edge in friend_edges), (4, 5, "follow")],
        cars=[
            (1, *map(float, range(11)), 1),
            (2, *[math.nan] * 11, 1),
            (3, *map(float, range(11))),
        ],
        input_lines=[
            (n, "characters", make_character_line(*role))
            for n, role in enumerate(roles)
        ],
    )


WORKED_EXAMPLES = [
    (
        movies.movie_rating_counts,
        {},
        "place movie_id rating_count",
        [(1, 1, 3), (2, 2, 2), (3, 9, 2), (4, 3, 1)],
    ),
    (
        movies.movie_mean_ratings,
        {},
        "",
        [(1, "Up  Up Away", 2.5), (2, "Up", 5.0), (3, None, None)],
    ),
    (
        movies.movies_by_tag,
        {},
        "movie_id tag is_exact",
        [*[(1, "mathematics", True)] * 2, (2, "maths", False)],
    ),
    (
        movies.rating_verdicts,
        {},
        "",
        [
            (1, "awful", 2, 1.5),
            (2, "poor", 0, 0),
            (3, "fair", 0, 0),
            (4, "good", 0, 0),
            (5, "great", 2, 9.5),
        ],
    ),
    (movies.movie_title_words, {}, "", [("Away", 1), ("Up", 2), ("up", 1)]),
    (
        news.news_messages_by_id,
        {},
        "place msg_id article_id",
        [(1, 3, -1), (2, 2, None), (3, 0, 5)],
    ),
    (listings.listings_find_houses, {}, "listing_id real_bed", [(1, True), (2, False)]),
    (listings.listings_type_totals, {}, "", [(None, 1), ("House", 2)]),
    (
        cells.cells_select_columns,
        {},
        "row_key qualifier cell_value",
        [("c", "url", "/a"), ("k", "city", "New"), ("m", "state", "")],
    ),
    (
        cells.cells_customer_records,
        {},
        "",
        [("k", "New", None, "8"), ("m", None, "", None)],
    ),
    (
        races.race_podiums,
        {},
        "race_year race_rank cyclist_name",
        [(2014, 2, None), (2015, 1, "Avo Bel"), (2015, 4, "Dun")],
    ),
    (
        races.race_points_standings,
        {"race": "Tour"},
        "",
        [(1, 30, "Avo Bel"), (2, 20, None), (3, 10, "Cor")],
    ),
    (races.race_cyclist_names, {}, "", [("a", "Avo Bel"), ("c", None)]),
    (
        flights.flight_routes_from_hub,
        {"hub": "A"},
        "place dest trips",
        [(1, "B", 2), (2, "A", 1), (3, "C", 1)],
    ),
    (
        flights.flight_degrees,
        {"busiest": 2},
        "",
        [("A", 1, 4, 2, 1), ("B", 3, 0, 1, None), ("C", 1, 1, None, 2)],
    ),
    (social.social_friend_circles, {}, "", [(1, 4, 4, 1, 45.0), (5, 2, 1, 0, 40.0)]),
    (cars.car_feature_vectors, {}, "", [(1, 0.0, [*range(1, 11), 1])]),
    (
        films.film_recurring_characters,
        {},
        "",
        [("Avo", 1, "x", 2, 3), ("Avo", 1, "y", 2, 3), ("Avo", 2, "z", 2, 3)],
    ),
]


@pytest.mark.parametrize(
    ("job", "settings", "columns", "expected"),
    WORKED_EXAMPLES,
    ids=[job.__name__ for job, *_ in WORKED_EXAMPLES],
)
def test_job_returns_expected_rows(spark, data_dir, job, settings, columns, expected):
    assert (
        collect_sorted_rows(job(spark, data_dir, **settings), *columns.split())
        == expected
    )


def test_payload_includes_all_fields_and_preserves_explicit_null(spark, data_dir):
    payload = (
        news.news_messages_by_id(spark, data_dir).filter("msg_id = 2").first().payload
    )
    defaults = {"headline": "No headline", "summary": "No summary"}
    assert (
        json.loads(payload) == {"id": None, "datetime": None, "source": None} | defaults
    )


def test_cell_store_combines_puts_and_records_with_retained_versions(spark, data_dir):
    result_df = cells.cells_put_get(spark, data_dir).filter(
        "row_key IN ('k', '2014|Tour|2')"
    )
    expected = [
        ("city", "New", []),
        ("id", "c", []),
        ("numb", "8", ["7"]),
        ("points", "20", []),
    ]
    assert (
        collect_sorted_rows(result_df, "qualifier", "cell_value", "older_values")
        == expected
    )


def test_landmark_distances_are_stored_as_map_type(spark, data_dir):
    namespace = make_unique_name("social")
    distances_df = social.social_landmark_map(
        spark, data_dir, landmarks=[6, 4, 99], namespace=namespace
    )
    assert collect_sorted_rows(
        distances_df.filter("person_id IN (3, 5, 7)"), "distances"
    ) == [([],), ([(4, 1), (6, 3)],), ([(6, 1)],)]
    assert spark.table(f"{namespace}.people_distances").filter(
        "person_id = 3"
    ).first().distances == {4: 1, 6: 3}


def test_approx_vocabulary_size_is_within_tolerance(spark):
    words_by_lang = defaultdict(list)
    for row in pq.read_table(f"{sample_dir('odd')}/documents.parquet").to_pylist():
        words_by_lang[row["lang"]] += [
            word for word in re.split("[ \n\r]", row["text"] or "") if len(word) > 5
        ]
    expected = {
        lang: (len(tokens), pytest.approx(len(set(tokens)), rel=0.05, abs=2))
        for lang, tokens in words_by_lang.items()
        if tokens
    }
    sizes = words.approx_vocabulary_size(spark, sample_dir("odd")).collect()
    assert {lang: (count, estimate) for lang, count, estimate in sizes} == expected


def test_approx_frequent_entity_counts_are_within_tolerance(spark, tmp_path):
    rare_entities = [
        "R" + "".join(chr(ord("a") + int(digit)) for digit in str(number))
        for number in range(18_000)
    ]
    exact_counts = Counter(rare_entities) + Counter(
        {"Avo Corp": 1500, "Bel": 351, "Cor": 100, "Dun": 49}
    )
    mentions = list(exact_counts.elements())
    messages = [
        (n, NOON, json.dumps({"headline": " met ".join(mentions[n::200])}))
        for n in range(200)
    ]
    result_df = news.approx_frequent_entities(
        spark, write_tables(tmp_path, news_feed=messages)
    )
    expected = [
        (name, pytest.approx(exact_counts[name], abs=50), 20_000)
        for name in ("Avo Corp", "Bel", "Cor")
    ]
    assert collect_sorted_rows(result_df) == expected
