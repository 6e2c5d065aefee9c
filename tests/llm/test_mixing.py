"""Test data mixing: targets against a water-filling reference, exponential tilting of sampling rates, and rounding."""

import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import jobs, mixing
from tallyworks.llm.mixing import ShareConstraint, plan_mix, repeat_documents
from tallyworks.session import scoped_settings
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import read_sample_rows, add_conflicting_columns, split_words
from tests.support import get_final_plan, collect_sorted_rows, sample_dir

DOCS_SCHEMA = "doc_id bigint, source string, tokens int"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_water_filling(sizes: dict, weights: dict) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        level = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if level * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(mix_plan, targets: dict) -> None:
    sampled_size = F.sum(F.col("size") * F.col("copies"))
    source_stats = (
        mix_plan.groupBy("source", "target")
        .agg(sampled_size, F.max("size"), F.min("copies"), F.max("copies"))
        .collect()
    )
    assert {source: target for source, target, *_ in source_stats} == pytest.approx(
        targets
    )
    for _, target, total_size, max_size, min_copies, max_copies in source_stats:
        assert (
            abs(total_size - target) <= max_size / 2 + 1e-6
            and 0 <= min_copies <= max_copies <= 3
        )


def test_excess_over_cap_is_redistributed_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sources = ["hot"] * 2000 + ["b"] * 260 + ["tiny"] * 5 + [None] * 300
    rows = [
        (doc_id, source, rng.randint(0, 400)) for doc_id, source in enumerate(sources)
    ] + [(-1, "wordless", 0)]
    weights = {"hot": 1.0, "b": 2.0, "tiny": 5.0, None: 1.0, "wordless": 1.0}
    sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in weights
    }
    docs = create_inline_table(spark, rows, DOCS_SCHEMA)
    weights_df = create_inline_table(spark, weights.items(), WEIGHTS_SCHEMA)

    mix_plan = plan_mix(docs, weights_df, F.col("tokens"))
    assert reference_water_filling(sizes, weights)["b"] == 3 * sizes["b"]
    assert_meets_targets(mix_plan, reference_water_filling(sizes, weights))
    assert not re.search("Python|Arrow|Exchange hash", get_final_plan(mix_plan))
    assert dict(repeat_documents(mix_plan).groupBy("doc_id").count().collect()) == dict(
        collect_sorted_rows(mix_plan.filter("copies > 0"), "doc_id", "copies")
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            plan_mix(docs.repartition(3), weights_df, F.col("tokens"))
        ) == collect_sorted_rows(mix_plan)


def test_share_constraints_are_met_with_same_exponential_tilt_across_sources(
    spark, monkeypatch
):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "if(id < 2000, 'a', 'b') source", "10 + id % 7 tokens"
    )
    weights = create_inline_table(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    is_rare = (F.col("doc_id") % 10 == 0) | (F.col("doc_id") > 2700)
    is_long = F.col("tokens") > 13
    mix_plan = plan_mix(
        docs,
        weights,
        F.col("tokens"),
        shares=[ShareConstraint(is_rare, 0.4), ShareConstraint(is_long, 0.3)],
        max_copies=9,
    )

    expected_size = F.col("rate") * F.col("size")
    conditions = (F.col("source") == "a", is_rare, is_long)
    actual = mix_plan.agg(
        *[
            F.sum(F.when(condition, expected_size)) / F.sum("size")
            for condition in conditions
        ]
    ).first()
    assert list(actual) == pytest.approx([0.5, 0.4, 0.3], abs=1e-5)
    strata = collect_sorted_rows(
        mix_plan.select("source", is_rare, is_long, "rate").distinct()
    )
    log_rates = {
        (source, rare, long): math.log(rate) for source, rare, long, rate in strata
    }
    baseline = log_rates["a", False, False]
    rare_tilt = log_rates["a", True, False] - baseline
    long_tilt = log_rates["a", False, True] - baseline
    for (source, rare, long), log_rate in log_rates.items():
        assert log_rate == pytest.approx(
            log_rates[source, False, False] + rare * rare_tilt + long * long_tilt
        )

    capped_plan = plan_mix(
        docs, weights, F.col("tokens"), shares=[ShareConstraint(is_rare, 0.55)]
    )
    actual = capped_plan.agg(
        F.sum(F.when(is_rare, expected_size)) / F.sum("size"), F.max("rate")
    ).first()
    assert list(actual) == pytest.approx([0.55, 3], abs=1e-5)

    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 5)
    with pytest.raises(ValueError):
        plan_mix(docs, weights, F.col("tokens"), shares=[ShareConstraint(is_rare, 0.9)])


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "a", -3),
        (3, "unweighted", 10),
    ]
    docs = add_conflicting_columns(
        create_inline_table(spark, rows, DOCS_SCHEMA),
        "size",
        "cell",
        "rate",
        "_size",
        "weight",
    )
    weights = create_inline_table(
        spark,
        [("a", 1.0), ("a", 1.0), ("absent", 9.0), ("unweighted", None)],
        WEIGHTS_SCHEMA,
    )
    mix_plan = plan_mix(docs, weights, F.col("tokens"))
    expected = [
        (None, 0, 20.0, 2),
        (1, 5, 20.0, 2),
        (1, 5, 20.0, 2),
        (2, 0, 20.0, 2),
        (3, 10, 0.0, 0),
    ]
    assert collect_sorted_rows(
        mix_plan, "doc_id", "size", "target", "copies", "cell"
    ) == [(*row, "theirs") for row in expected]
    assert plan_mix(docs.limit(0), weights, F.col("tokens")).count() == 0


def test_job_assigns_source_weights_round_robin(spark):
    sizes = Counter()
    for source, text in read_sample_rows("odd", "documents", "source", "text"):
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    assert_meets_targets(
        jobs.source_mix(spark, sample_dir("odd")),
        reference_water_filling(sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))),
    )
