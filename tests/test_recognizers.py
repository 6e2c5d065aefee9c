"""Tests for user-supplied named entity recognizers. The models are untrained stubs that tag words by lookup."""

import json
import sys
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyworks.ml import recognizers
from tallyworks.ml.recognizers import onnx_recognizer, python_recognizer
from tallyworks.plans import news
from tallyworks.sources.tables import create_inline_table
from tests.lookup_tagger import build_lookup_tagger
from tests.support import collect_sorted_rows, write_tables

TAGS = {
    "Ørv": "B-ORG",
    "##ane": "O",
    "Bank": "I-ORG",
    "Ila": "B-PERSON",
    "Mor": "I-PERSON",
    "€": "B-MONEY",
    "7": "B-DATE",
}


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("model")
    for name, content in build_lookup_tagger(TAGS).items():
        (directory / name).write_bytes(content)
    return str(directory)


def write_news_feed(directory, *headlines):
    rows = [
        (n, datetime(2024, 1, 1), json.dumps({"headline": headline}))
        for n, headline in enumerate(headlines)
    ]
    return write_tables(directory, news_feed=rows)


def recognize(spark, recognizer, *texts):
    df = create_inline_table(spark, enumerate(texts), "n int, text string").repartition(
        1
    )
    return [
        entities
        for _, entities in collect_sorted_rows(
            df.select("n", recognizer(F.col("text")))
        )
    ]


def test_python_recognizer_skips_nulls_and_mentions_are_numbered_consecutively(
    spark, tmp_path
):
    def extract_uppercase_words(text):
        yield from (word for word in text.split() if word == word.upper())

    data_dir = write_news_feed(tmp_path, "AI -- up 7% as AI grows", None, "quiet")
    mentions_df = news.news_entity_mentions(
        spark, data_dir, recognizer=python_recognizer(extract_uppercase_words)
    )
    assert collect_sorted_rows(mentions_df) == [
        (0, 1, "AI"),
        (0, 2, "7%"),
        (0, 3, "AI"),
    ]


def test_onnx_token_tags_are_merged_into_words_and_entities(spark, model_dir):
    entities = recognize(
        spark,
        onnx_recognizer(spark, model_dir),
        "😀 Ørvane Bank Mor met Ila Ila Mor.",
        "",
        " ",
        None,
    )
    assert entities == [["Ørvane Bank", "Mor", "Ila", "Ila Mor"], [], [], []]


@pytest.mark.parametrize("window", [7, 16, 256])
def test_text_longer_than_window_is_not_truncated(spark, model_dir, window):
    text = "so Ørvane Bank hires Ila Mor " * 300
    assert recognize(spark, onnx_recognizer(spark, model_dir, window=window), text) == [
        ["Ørvane Bank", "Ila Mor"] * 300
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (None, [("7", 1), ("Ila Mor", 2), ("Ørvane", 1)]),
        (["PERSON", "GPE"], [("Ila Mor", 2)]),
    ],
)
def test_stream_counts_recognized_entities(
    spark, model_dir, tmp_path, labels, expected
):
    data_dir = write_news_feed(tmp_path, "Ila Mor pays Ørvane € 7", "Ila Mor", None)
    assert (
        collect_sorted_rows(
            news.news_entities_model(spark, data_dir, model=model_dir, labels=labels)
        )
        == expected
    )


def test_spacy_is_loaded_by_name_and_max_length_fits_longest_text(spark, monkeypatch):
    spans = [
        SimpleNamespace(text="Ila", label_="PERSON"),
        SimpleNamespace(text="7%", label_="PERCENT"),
    ]
    pipeline = SimpleNamespace(
        max_length=5, pipe=lambda texts: [SimpleNamespace(ents=spans) for _ in texts]
    )
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load={"my_pipeline": pipeline}.get)
    )
    monkeypatch.setattr(recognizers, "list_function", lambda load, _: load())
    extract_entities = recognizers.model_recognizer(spark, "my_pipeline", ["PERSON"])
    assert list(extract_entities(["Ila is up 7%", ""])) == [["Ila"], ["Ila"]]
    assert pipeline.max_length == len("Ila is up 7%")
