"""Test the similarity join against a brute-force all-pairs comparison. Generated texts are synthetic."""

import random
from itertools import combinations

import pytest

from tallyworks.llm import jaccard, jobs, shingles
from tallyworks.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tallyworks.session import scoped_settings
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    reference_components,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    assert_same_rows,
    collect_sorted_rows,
    sample_dir,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def reference_shingles(text: str | None, width: int = 5) -> set:
    words = split_words((text or "").encode().lower().decode())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def reference_similar_pairs(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = [
        (doc_id, reference_shingles(text, width)) for doc_id, text in sorted(rows)
    ]
    return [
        (left_id, right_id, overlap / (len(left) + len(right) - overlap))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if 100 * min(len(left), len(right))
        >= threshold_percent * max(len(left), len(right))
        > 0
        if 100 * (overlap := len(left & right))
        >= threshold_percent * (len(left) + len(right) - overlap)
    ]


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    component_ids = reference_components(
        dict(rows), [pair[:2] for pair in reference_similar_pairs(rows)]
    )
    return sorted(
        (doc_id, len(reference_shingles(text)), component_ids[doc_id])
        for doc_id, text in rows
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 55)])
def test_finds_all_similar_pairs_among_small_overlapping_sets(spark, width, percent):
    rng = random.Random(percent)
    vocabulary = "abcdefghijklmnop"[: 16 // width**2]
    texts = {
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(250)
    }
    rows = list(enumerate(sorted(texts)))
    pairs, members = find_similar_pairs(
        create_inline_table(spark, [*rows, (999, rows[7][1])], DOCS_SCHEMA),
        JaccardConfig(width, percent),
    )
    expected = reference_similar_pairs(rows, width, percent)
    assert len(expected) > 100
    assert_same_rows(
        [(*sorted(doc_ids), similarity) for *doc_ids, similarity in pairs.collect()],
        expected,
    )
    assert collect_sorted_rows(members.filter("doc_id != original")) == [(999, 7)]


def test_clustering_handles_thresholds_transitive_matches_and_short_or_empty_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "PORTION_BYTES", 500)
    words = [f"w{n}" for n in range(400)]
    long_text = generate_text("long", 60_000)
    texts = [" ".join(words[:length]) for length in (104, 84, 67)]
    texts += [" ".join(words[start : start + 104]) for start in range(200, 290, 10)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE ",
        "hi",
        "É",
        "é",
        "hi\x1cthere",
    ]
    texts += ["a " * 9, "a " * 5, "a " * 4]
    texts += [long_text, long_text + generate_text("end", 5000), long_text[:5000]]
    rows = [(2**40 - 7 * index, text) for index, text in enumerate(texts)] + [
        (-1, texts[1])
    ]
    expected = reference_clusters(rows)
    assert [component_id for doc_id, _, component_id in expected[-3:]] == [
        2**40 - 14,
        -1,
        -1,
    ]
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(create_inline_table(spark, rows, DOCS_SCHEMA))
        )
        == expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    base_text = generate_text("base", 150)
    footer = generate_text("footer", 60)
    texts = [
        apply_random_edits(base_text, rng.randint(0, 7), rng) for _ in range(700)
    ] + [generate_text("copy", 50)] * 300
    texts += [
        f"{generate_text(seed, rng.randint(1, 60))} {footer}" for seed in range(200)
    ]
    rows = list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))

    candidate_counts, matches = [], set()

    def verify_spy(pairs, profiles, similarity, original_verify=jaccard._verified):
        candidate_counts.append(pairs.count())
        matches.update(collect_sorted_rows(profiles, "matches"))
        return original_verify(pairs, profiles, similarity)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    with scoped_settings(
        spark, NO_BROADCAST_OR_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "8"}
    ):
        assert collect_sorted_rows(
            cluster_near_duplicates(create_inline_table(spark, rows, DOCS_SCHEMA))
        ) == reference_clusters(rows)
    assert sum(candidate_counts) < 700 * 699 / 2 / 20
    assert len(matches) > 3


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (3, other_text),
        (4, other_text),
        (5, None),
        (None, text),
    ]
    docs = add_conflicting_columns(
        create_inline_table(spark, rows, DOCS_SCHEMA),
        "id",
        "size",
        "component_id",
        "n",
        "_place",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, text),
        (1, text),
        (3, other_text),
        (5, None),
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_job_matches_reference_on_sample_documents(spark):
    expected = reference_clusters(
        read_sample_rows("odd", "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(jobs.text_near_duplicates(spark, sample_dir("odd")))
        == expected
    )
