"""Test the quality rules against Python and SQL reference implementations. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tallyworks.llm import jobs, jobs_sql
from tallyworks.llm.quality_rules import MEASURES, QualityRule, apply_rules
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import generate_text, add_conflicting_columns, split_words
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    collect_sorted_rows,
    sample_dir,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "A",
        "1",
        "é",
        "😀",
        "#",
        "\x01",
        "\x1c",
        "\xa0",
        *"   \n\n\t\r\v\f",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 150))) for _ in range(300)]
    # The last text has enough distinct trigrams to cause 32-bit hash collisions.
    texts += [
        None,
        "",
        " \n ",
        "a a a a",
        "a b c a b c",
        "x " * 50_000,
        " ".join(map(str, range(250_000))),
    ]
    result = apply_rules(
        create_inline_table(spark, enumerate(texts), "id int, text string")
    )
    assert collect_sorted_rows(result, "id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_low_quality_texts_fail_expected_rule_and_valid_texts_pass(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(2, 26)} {generate_text(3, 48)} {generate_text(2, 26)}",
        "word_length": " ".join(
            word * 6 if len(word) > 4 else word
            for word in generate_text(4, 100).split()
        ),
        "symbols": generate_text(5, 100) + "#" * 11,
        "few_letter_words": generate_text(6, 60)
        + "".join(f" {n}" for n in range(1000, 1040)),
        "shouting": generate_text(7, 100).upper(),
        "few_stop_words": " ".join(f"word{n}" for n in range(100)),
        "repeated_lines": generate_text(8, 100) + "\nmenu" * 9,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    valid_texts = [
        generate_text(1, 50),
        generate_text(5, 100) + "#" * 10,
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}",
        generate_text(9, 30_000),
    ]
    rows = [
        *((name, text, "en") for name, text in failing_text_by_rule.items()),
        *(("", text, "en") for text in valid_texts),
    ]
    rows += [
        ("", failing_text_by_rule["few_stop_words"], language)
        for language in ("fi", None)
    ]
    result = apply_rules(
        create_inline_table(spark, rows, "name string, text string, lang string"),
        language="lang",
    )
    expected = [
        (name, [name] if name else [], not name)
        for name, *_ in sorted(rows, key=lambda row: row[0])
    ]
    assert collect_sorted_rows(result, "name", "failed_rules", "kept") == expected


def test_handles_custom_rules_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        create_inline_table(spark, [("a b",), ("a b",), (None,)], "text string"),
        "kept",
        "_verdict",
    )
    result = apply_rules(docs, [QualityRule("wordless", "n_words", at_least=1)])
    assert collect_sorted_rows(result, "text", "kept", "_verdict") == [
        (None, False, "theirs"),
        *[("a b", True, "theirs")] * 2,
    ]
    assert result.columns == [*docs.columns, *MEASURES, "failed_rules"]
    assert apply_rules(docs, []).filter("kept").count() == 3
    assert apply_rules(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        apply_rules(docs, [QualityRule("typo", "n_wrods")])


def test_filtering_splits_each_text_once_without_shuffle_or_python_udfs(spark):
    plan = get_final_plan(
        apply_rules(jobs.read(spark, sample_dir("sf0.001"), "documents"))
        .filter("kept")
        .select("doc_id")
    )
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.split("FileScan")[0].count("split(") == 1


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, sample):
    result = jobs.quality_rules(spark, sample_dir(sample))
    assert_matches_sql(
        result.drop("kept", "failed_rules"), jobs_sql.QUALITY_COUNTS, sample_dir(sample)
    )
    assert result.filter("base_failed AND kept").isEmpty()
