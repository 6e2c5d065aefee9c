"""Unit tests for column functions. All inputs, including the malformed numbers and JSON, are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from tallyworks.functions import arrays, entities, numbers, parsing, text
from tallyworks.sources.tables import create_inline_table

NAN, INF = math.nan, math.inf


def evaluate(spark, function, values, data_type="string"):
    df = create_inline_table(
        spark, enumerate(values), f"n int, value {data_type}"
    ).repartition(1)
    return [
        row[1] for row in sorted(df.select("n", function(F.col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parsing.to_whole_number,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "+1", " 1", "1\n", "1.0", "1" * 19, "٣"],
        ),
        (
            parsing.to_signed_int,
            {"-12": -12, "999999999": 999999999},
            ["-", "+1", "1234567890", "1e3"],
        ),
        (
            parsing.to_measure,
            {"97": 97.0, "1.75": 1.75},
            ["1.", ".5", "-1", "1e3", "NaN", "NA", "1d"],
        ),
        (
            parsing.to_date,
            {"2000-02-29": date(2000, 2, 29), "1010-12-02": date(1010, 12, 2)},
            [
                "2007",
                "2007-05",
                "2001-02-29",
                "2001-13-01",
                "2001-1-1",
                "0000-01-01",
                "2001-01-01 ",
            ],
        ),
        (
            parsing.to_time,
            {
                "2024-03-10": datetime(2024, 3, 10),
                "2024-03-10 02:30:00.0001": datetime(2024, 3, 10, 2, 30, 0, 100),
            },
            [
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10 01:02:03.1234567",
            ],
        ),
    ],
)
def test_strict_conversions(spark, function, accepted, refused):
    results = evaluate(spark, function, [*accepted, *refused, None])
    assert results == [*accepted.values()] + [None] * (len(refused) + 1)


def test_epoch_seconds_convert_to_utc_timestamps_within_supported_range(spark):
    min_epoch = parsing.MIN_EPOCH_SECONDS
    max_epoch = parsing.MAX_EPOCH_SECONDS
    timestamps = evaluate(
        spark,
        parsing.epoch_to_time,
        [0, -1, min_epoch, max_epoch, min_epoch - 1, max_epoch + 1, 2**63 - 1],
        "bigint",
    )
    assert timestamps[:2] == [datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 59)]
    assert timestamps[2:] == [
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
        None,
        None,
    ]


def parse_json_records(spark, payloads):
    return evaluate(
        spark,
        lambda value: parsing.parse_json_record(value, "id bigint, name string"),
        payloads,
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    invalid_ids = [
        '"7"',
        '""',
        "1.0",
        "1e3",
        str(2**63),
        "null",
        "true",
        '{"id": 1}',
        "[1, {}]",
    ]
    assert parse_json_records(
        spark, [f'{{"id": {invalid_id}, "name": "a"}}' for invalid_id in invalid_ids]
    ) == [(None, "a")] * len(invalid_ids)
    assert parse_json_records(
        spark, [" {}\n", f'{{"id": {-(2**63)}, "name": "\\u00e9"}}']
    ) == [(None, None), (-(2**63), "é")]


def test_json_parsing_requires_a_single_well_formed_object(spark):
    non_objects = [None, "", "null", "5", '"x"', "[]", '[{"id": 1}]']
    malformed = [
        "{",
        '{"id": 1',
        '{"id": 1, "name": "a',
        "{'id': 1}",
        '{"id": 01}',
        '{"x": NaN}',
        '{"id": 1,}',
    ]
    trailing_content = [
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1}]',
        '{},{"_end": "1"}]',
    ]
    assert set(
        parse_json_records(spark, non_objects + malformed + trailing_content)
    ) == {None}
    assert set(
        evaluate(spark, parsing.to_json_map, non_objects + malformed + trailing_content)
    ) == {None}


JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    " ",
    "\\",
    "1",
    "null",
    '"id"',
    '"name"',
    '"id":1',
    '{"name":"a"}',
]
JSON_FRAGMENTS += ["\\u", "00e9", '"\\u12"', '"name":"a\\u12"', '"name":"\\u00e9"']


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6).map("".join),
        min_size=80,
        max_size=120,
    )
)
def test_json_validation_matches_python_parser(spark, fragments):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads = [
        template % fragment
        for fragment in fragments
        for template in ("%s", "{%s}", '{"id":%s}', '{"name":%s', '{"x":%s}')
    ]
    accepted = {
        payload
        for payload, record in zip(
            payloads, parse_json_records(spark, payloads), strict=True
        )
        if record is not None
    }
    assert accepted == set(filter(is_json_object, payloads))


def test_tokenization_rules_differ_as_documented(spark):
    line = " Ab  c\td\r\ne "
    assert evaluate(spark, text.pieces, [line]) == [["", "Ab", "", "c\td\r\ne", ""]]
    assert evaluate(spark, text.line_pieces, [line]) == [
        ["", "Ab", "", "c\td", "", "e", ""]
    ]
    assert evaluate(spark, text.terms, [line, "a b", ""]) == [
        ["ab", "c", "d", "e"],
        ["a b"],
        [],
    ]


def test_tokens_match_spark_ml_tokenizer(spark):
    lines = ["", " ", " \t ", "A", " Good  FOOD. ", "a\x0bb\x0c", "É x\n"]
    df = create_inline_table(
        spark, [(line,) for line in lines], "text string"
    ).withColumn("own", text.tokens(F.col("text")))
    for row in Tokenizer(inputCol="text", outputCol="theirs").transform(df).collect():
        assert row.own == row.theirs, row.text


def test_case_insensitive_match_supports_unicode(spark):
    assert evaluate(
        spark,
        lambda value: text.matches_ignoring_case(value, "küche"),
        ["KÜCHE", "kuche"],
    ) == [True, False]


def test_nan_and_infinity_handling(spark):
    values = [1.5, 0.0, NAN, INF, -INF, None]
    assert evaluate(spark, numbers.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(spark, numbers.nan_as_null, values, "double") == [
        1.5,
        0.0,
        None,
        INF,
        -INF,
        None,
    ]


def test_product_is_exact_or_null_on_overflow(spark):
    inputs = [[1, 2, 3, 4], [], [2] * 62, [2] * 63, [10] * 500]
    assert evaluate(spark, arrays.exact_product, inputs, "array<int>") == [
        24,
        1,
        2**62,
        None,
        None,
    ]


def test_run_length_encoding_round_trips_to_sorted_array(spark):
    inputs = [["b", "a", "b", "", "b"], [], None]
    assert evaluate(spark, arrays.count_runs, inputs, "array<string>") == [
        [("", 1), ("a", 1), ("b", 3)],
        [],
        None,
    ]
    expanded = evaluate(
        spark,
        lambda values: arrays.expand_runs(arrays.count_runs(values)),
        inputs,
        "array<string>",
    )
    assert expanded == [sorted(inputs[0]), [], None]


def test_any_element_never_returns_null(spark):
    results = evaluate(
        spark,
        lambda v: arrays.any_element(v, lambda n: n > 1),
        [[None, 2], [None, 1], [], None],
        "array<int>",
    )
    assert results == [True, False, False, False]


def test_capitalized_runs(spark):
    sentence = "Why Ørvane Bank's plan B fails in Port Ela,  New  Town and eVolna"
    assert evaluate(spark, entities.capitalized_runs, [sentence]) == [
        ["Why Ørvane Bank", "Port Ela", "New", "Town", "Volna"]
    ]


def test_very_long_capitalized_run_is_a_single_mention(spark):
    run = " ".join(["Ab"] * 200_000)
    assert evaluate(spark, entities.capitalized_runs, [run]) == [[run]]
