"""Test the classifier's holdout accuracy and the effect of site priors on predictions. Generated texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import jobs
from tallyworks.llm.quality_classifier import classify, fit_text_model
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows, sample_dir

DOCS_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_accurately(spark):
    docs, labels = (
        jobs.read(spark, sample_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    scored = jobs.with_quality_scores(docs, labels.filter(~is_held_out)).drop("quality")
    keep_rates_df = (
        scored.join(labels.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_uninformative_text_falls_back_to_site_priors_with_shrinkage(spark):
    """All texts are identical. Each site's labelled documents are followed by one unlabelled document."""
    labels_by_site = {
        ("spam", "en"): [0] * 40,
        ("news", "en"): [1] * 60,
        ("forum", "posts"): [1] * 30,
        ("forum", "profiles"): [0] * 30,
        ("spam", "new"): [],
        ("sparse", "en"): [0],
        ("unseen", "en"): [],
    }
    rows = [
        (*site, label)
        for site, site_labels in labels_by_site.items()
        for label in [*site_labels, None]
    ]
    docs = create_inline_table(
        spark,
        [
            (n, generate_text(0, 60), host, path)
            for n, (host, path, _) in enumerate(rows)
        ],
        DOCS_SCHEMA,
    )
    labels = create_inline_table(
        spark, [(n, label) for n, (*_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    unlabelled = jobs.with_quality_scores(docs, labels).join(
        labels.filter("quality IS NULL"), "doc_id", "left_semi"
    )
    quality = {
        (host, path): score
        for host, path, score in collect_sorted_rows(
            unlabelled, "source", "lang", "quality"
        )
    }

    assert quality["unseen", "en"] == pytest.approx(90 / 161, abs=0.01)
    assert (
        quality["spam", "en"]
        < quality["spam", "new"]
        < quality["sparse", "en"]
        < quality["unseen", "en"]
    )
    assert (
        quality["forum", "profiles"] < 0.1
        and min(quality["forum", "posts"], quality["news", "en"]) > 0.9
    )


def test_identical_site_label_distributions_leave_prior_unchanged(spark):
    docs = create_inline_table(
        spark,
        [
            (n, generate_text(0, 60), f"host{n // 20}", f"path{n // 10}")
            for n in range(100)
        ],
        DOCS_SCHEMA,
    )
    labels = create_inline_table(
        spark, [(n, int(n % 5 > 0)) for n in range(100)], LABELS_SCHEMA
    )
    priors = (
        jobs.with_quality_scores(docs, labels)
        .agg(F.min("path_quality"), F.max("path_quality"))
        .first()
    )
    assert list(priors) == pytest.approx([0.8, 0.8], abs=1e-6)


def test_filtering_scores_each_text_once_without_shuffle(spark):
    docs, labels = (
        jobs.read(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    plan = get_final_plan(
        jobs.with_quality_scores(docs, labels).filter("kept").select(docs.columns)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange hash" not in plan


def test_training_sample_is_bounded_and_deterministic(spark):
    docs, labels = (
        jobs.read(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    model, repartitioned_model = (
        fit_text_model(df, labels, max_rows=41) for df in (docs, docs.repartition(3))
    )
    assert model.base_rate * 41 == pytest.approx(round(model.base_rate * 41))
    assert model.weights.any() and list(model.weights) == list(
        repartitioned_model.weights
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    good_rows = [(n, generate_text(n, 40 + 9 * n), "a", "en") for n in range(20)]
    bad_rows = [
        (n, generate_text(n, 80).upper().replace(" ", "!! "), "a", "en")
        for n in range(20, 30)
    ]
    edge_case_rows = [
        good_rows[0],
        (None, generate_text("long", 50_000), None, None),
        (40, None, "a", None),
        (41, "", None, "en"),
    ]
    docs = add_conflicting_columns(
        create_inline_table(spark, good_rows + bad_rows + edge_case_rows, DOCS_SCHEMA),
        "kept",
        "evidence",
        "host",
        "key",
        "n",
    )
    label_rows = [(n, int(n < 20)) for n in range(30)]
    labels = create_inline_table(
        spark,
        [*label_rows, label_rows[0], (None, 1), (40, None), (41, 7), (99, 0)],
        LABELS_SCHEMA,
    )

    actual = collect_sorted_rows(
        jobs.with_quality_scores(docs, labels), "doc_id", "kept", "quality", "host"
    )
    assert len(actual) == 34 and all(
        0 <= quality <= 1 and host == "theirs" for *_, quality, host in actual
    )
    assert [doc_id for doc_id, is_kept, *_ in actual[:-2] if not is_kept] == list(
        range(20, 30)
    )
    untrained_model = fit_text_model(docs, labels.limit(0))
    assert (
        classify(docs, untrained_model, host=F.col("source"), path=F.col("lang"))
        .filter("kept")
        .count()
        == 34
    )
    assert jobs.with_quality_scores(docs.limit(0), labels).count() == 0
