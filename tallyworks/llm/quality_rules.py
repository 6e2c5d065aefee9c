"""Rule-based quality filter: a table of thresholds on text statistics, compiled into a single projection.

The default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A, relaxed where they
would reject ordinary prose in languages other than English. The filter needs no shuffle or Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import let
from tallyworks.llm.text import WORD_PATTERN, sanitize_text, words
from tallyworks.operators.skew import unique_column_name

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if `measure`, optionally divided by `per`, lies within the inclusive bounds.

    `measure` and `per` are keys of `MEASURES`. A 0/0 ratio passes. If `languages` is set, the rule applies only to
    documents tagged with one of those languages.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    languages: tuple[str, ...] | None = None


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letter_words", "n_letter_words", "n_words", at_least=0.7),
    QualityRule("shouting", "n_capitals", "word_chars", at_most=0.4),
    QualityRule(
        "few_stop_words",
        "n_stop_words",
        "n_words",
        at_least=0.02,
        languages=tuple(STOP_WORDS),
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.6),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)


def _count_matches(values: Column, pattern: str) -> Column:
    return F.size(F.filter(values, lambda value: value.rlike(pattern)))


def _count_stop_words(tokens: Column) -> Column:
    stop_words = sorted(
        {word for word_list in STOP_WORDS.values() for word in word_list.split()}
    )
    return F.size(F.filter(tokens, lambda word: F.lower(word).isin(stop_words)))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram, in O(n log n) for any text.

    Trigrams are sorted with their positions so that duplicates are adjacent. The first pass sorts all trigrams by a
    cheap hash. The second sorts the few with a duplicate hash by their text, so the count is exact.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get(tokens, pos + offset) for offset in range(3)]

    def to_hash_entry(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(pos)).cast("bigint"), 32) + pos

    def to_text_entry(entry: Column) -> Column:
        return let(
            F.pmod(entry, 2**32).cast("int"),
            lambda pos: F.concat_ws(" ", *get_trigram(pos), pos.cast("string")),
        )

    def get_word_positions(entry: Column) -> Column:
        return let(
            F.substring_index(entry, " ", -1).cast("int"),
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )

    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0)))
    candidates = _filter_duplicate_keys(
        F.transform(start_tokens, to_hash_entry), lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, to_text_entry),
        lambda entry: F.substring_index(entry, " ", 3),
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The key must be the prefix by which entries sort."""

    def keep_duplicates(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: F.get(keys, i).isin(F.get(keys, i - 1), F.get(keys, i + 1)),
        )

    return let(
        F.sort_array(entries),
        lambda ordered: let(
            F.transform(ordered, key_fn), partial(keep_duplicates, ordered)
        ),
    )


# Each measure takes a struct of the `text`, its `words` and its `lines` (only those containing a word).
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: F.size(doc["words"]),
    "word_chars": lambda doc: F.length(F.concat_ws("", doc["words"])),
    "n_symbols": lambda doc: F.regexp_count(doc["text"], F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda doc: F.size(doc["lines"])
    - F.size(F.array_distinct(doc["lines"])),
    "n_repeat_words": lambda doc: _count_repeated_words(doc["words"]),
    "n_letter_words": lambda doc: _count_matches(doc["words"], r"\p{L}"),
    "n_capitals": lambda doc: F.regexp_count(doc["text"], F.lit(r"\p{Lu}")),
    "n_stop_words": lambda doc: _count_stop_words(doc["words"]),
    "n_lines": lambda doc: F.size(doc["lines"]),
    "n_bullet_lines": lambda doc: _count_matches(doc["lines"], r"\A\s*[-*•‣◦]\s"),
    "n_ellipsis_lines": lambda doc: _count_matches(doc["lines"], r"(\.\.\.|…)\s*\z"),
}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    text: str = "text",
    language: str | None = None,
) -> DataFrame:
    """Add all `MEASURES` as bigint columns, the names of the `failed_rules` in rule order, and a `kept` flag.

    Each row is evaluated independently on its full text, so duplicates are preserved and empty input gives empty
    output. Null text is treated as empty. Language-specific rules are skipped if the `language` column is null or
    not given. Existing columns with the output names are overwritten; all others pass through.
    """
    unknown = {
        name
        for rule in rules
        for name in (rule.measure, rule.per)
        if name and name not in MEASURES
    }
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    language_col = F.col(language) if language else F.lit(None).cast("string")

    def tokenize(content: Column) -> Column:
        lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return F.struct(
            content.alias("text"), words(content).alias("words"), lines.alias("lines")
        )

    def compute_measures(doc: Column) -> Column:
        return F.struct(
            *[
                measure(doc).cast("bigint").alias(name)
                for name, measure in MEASURES.items()
            ]
        )

    def evaluate_rules(measures: Column) -> Column:
        violations = F.array(
            *[
                F.when(_violates_rule(rule, measures, language_col), rule.name)
                for rule in rules
            ]
        )
        return F.struct(
            measures.alias("measures"),
            F.array_compact(violations.cast("array<string>")).alias("failed"),
        )

    # The result is a single expression, so a filter on `kept` tokenizes the text once rather than once per rule.
    temp_col = unique_column_name("_verdict", docs)
    result = F.col(temp_col)
    output_cols = {measure: result["measures"][measure] for measure in MEASURES}
    output_cols |= {
        "failed_rules": result["failed"],
        "kept": F.size(result["failed"]) == 0,
    }
    return (
        docs.withColumn(
            temp_col,
            let(
                let(let(sanitize_text(text), tokenize), compute_measures),
                evaluate_rules,
            ),
        )
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _violates_rule(rule: QualityRule, measures: Column, language: Column) -> Column:
    value = (
        F.try_divide(measures[rule.measure], measures[rule.per])
        if rule.per
        else measures[rule.measure]
    )
    out_of_bounds = (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))
    return (
        out_of_bounds & language.isin(*rule.languages)
        if rule.languages
        else out_of_bounds
    )
