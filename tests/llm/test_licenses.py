"""Test license scanning against brute-force and SQL references, using synthetic text with embedded notices."""

import random

import pytest

from tallyworks.llm import jobs, jobs_sql
from tallyworks.llm.license_templates import NOTICES
from tallyworks.llm.licenses import find_spans, scan_licenses
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def test_short_templates_match_every_occurrence_without_false_positives(spark):
    rng = random.Random(3)
    templates = [
        (phrase, phrase) for phrase in ("a", "a a", "a b c", "b b b b", "a b a b a b")
    ]
    tokenized_docs = [rng.choices("aaabbbc", k=60) for _ in range(40)]
    expected = [
        (doc_id, label, start, start + len(label.split()), 1.0)
        for doc_id, words in enumerate(tokenized_docs)
        for label, _ in templates
        for start in range(len(words))
        if words[start : start + len(label.split())] == label.split()
    ]
    docs = create_inline_table(
        spark,
        [
            (doc_id, ",\n".join(words).upper())
            for doc_id, words in enumerate(tokenized_docs)
        ],
        DOCS_SCHEMA,
    )
    assert_same_rows(
        collect_sorted_rows(find_spans(docs, templates).drop("template")), expected
    )


def test_edited_notices_match_as_one_span_and_fragments_do_not_match(spark):
    notice = generate_text("notice", 40).split()
    variants = [
        notice,
        notice[:20] + ["quite", "really"] + notice[20:],
        notice[:10] + notice[13:30] + ["other"] + notice[31:],
        notice[:20],
        notice[20:] + notice[:20],
        notice[:20] + generate_text("gap", 30).split() + notice[20:],
        notice + notice,
    ]
    rows = [
        (doc_id, " ".join(["lead"] * 7 + words + ["tail"]))
        for doc_id, words in enumerate(variants)
    ]
    spans = find_spans(
        create_inline_table(spark, rows, DOCS_SCHEMA), [("own", " ".join(notice))]
    )
    expected = [
        (0, 7, 47, 1.0),
        (1, 7, 49, 40 / 42),
        (2, 7, 44, 36 / 40),
        (6, 7, 47, 1.0),
        (6, 47, 87, 1.0),
    ]
    assert_same_rows(
        collect_sorted_rows(spans, "doc_id", "start", "end", "score"), expected
    )


def test_long_edits_match_by_score_alone_and_fragments_do_not_mask_notices(spark):
    notice = [f"term{index}" for index in range(48)]
    filler = ["aside"]
    cases = [
        (notice[:16] + notice[22:], [(0, 42, 42 / 48)]),
        (notice[:18] + notice[30:], [(0, 36, 36 / 48)]),
        (notice[:18] + notice[31:], []),
        (notice[:24] + filler * 16 + notice[24:], [(0, 64, 48 / 64)]),
        (notice[:24] + filler * 17 + notice[24:], []),
        (notice[12:16] + notice, [(4, 52, 1.0)]),
        (notice[:20] + notice[34:40] + notice[20:], [(0, 54, 48 / 54)]),
        (
            notice[:4] + filler * 16 + notice[4:24] + filler * 3 + notice[24:],
            [(20, 67, 44 / 48)],
        ),
        (
            notice + notice[32:36] + notice[20:24] + notice[8:12] + notice,
            [(0, 48, 1.0), (60, 108, 1.0)],
        ),
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(cases)]
    spans = find_spans(
        create_inline_table(spark, rows, DOCS_SCHEMA), [("own", " ".join(notice))]
    )
    expected = [
        (doc_id, *span)
        for doc_id, (_, expected_spans) in enumerate(cases)
        for span in expected_spans
    ]
    assert_same_rows(
        collect_sorted_rows(spans, "doc_id", "start", "end", "score"), expected
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    long_text = f"{generate_text(1, 100_000)} {dict(NOTICES)['bsd']}"
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT license"),
        (3, "MIT license"),
        (3, "none"),
        (None, "cc-by-SA"),
        (4, long_text),
    ]
    docs = add_conflicting_columns(
        create_inline_table(spark, rows, DOCS_SCHEMA),
        "labels",
        "doc",
        "k",
        "words",
        "spans",
    )
    assert collect_sorted_rows(
        scan_licenses(docs), "doc_id", "n_words", "labels", "score"
    ) == [
        (None, 3, ["cc-by", "cc-by-sa"], 1.0),
        (1, 0, [], 0.0),
        (2, 0, [], 0.0),
        (3, 1, [], 0.0),
        *[(3, 2, ["mit"], 1.0)] * 2,
        (4, 100_021, ["bsd"], 1.0),
    ]
    assert (
        scan_licenses(docs.limit(0)).count()
        == find_spans(docs.limit(3), []).count()
        == 0
    )
    with pytest.raises(ValueError):
        find_spans(docs, [("blank", "...")])


def test_job_matches_reference_sql(spark, tmp_path):
    texts = ["CC BY cc_by; MİT license, mit\nLICENSE, Apache licenseé", None]
    texts.append("GNU general public license apache license")
    for data_dir in (
        write_tables(tmp_path, documents=list(enumerate(texts))),
        sample_dir("sf0.01"),
    ):
        scanned = jobs.license_scan(spark, data_dir).drop("labels", "score")
        assert_matches_sql(scanned, jobs_sql.LICENSE_FAMILY_PLACES, data_dir)
