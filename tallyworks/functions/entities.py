"""Rule-based named entity recognition (NER).

A recognizer is any function that maps a text column to an array column of mentions. The one defined here needs no
model and runs in the JVM; `tallyworks.ml.recognizers` builds recognizers from Python code and from models.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Recognizer = Callable[[Column], Column]

# Matches a sequence of capitalized words. Possessive quantifiers stop Java's regex engine from recursing once
# per word, which would overflow the stack on a very long sequence.
NAME_PATTERN = r"\p{Lu}\p{L}++(?: \p{Lu}\p{L}++)*+"

# Entity type cues: the last word of an organization name, the first word of a person name, the text before a place.
ORGANIZATION_SUFFIXES = ("Corp", "Inc", "Ltd", "Group", "Bank")
PERSON_TITLES = ("Mr", "Ms", "Dr")
PLACE_CUE = " in "


def capitalized_runs(text: Column) -> Column:
    """Extract sequences of capitalized words in order, including duplicates and sentence-initial words."""
    return F.regexp_extract_all(text, F.lit(NAME_PATTERN), 0)


def capitalized_runs_with_cue(text: Column) -> Column:
    """Like `capitalized_runs`, but include any preceding place cue in the match so `entity_type` can use it."""
    return F.regexp_extract_all(text, F.lit(f"(?:{PLACE_CUE})?{NAME_PATTERN}"), 0)


def strip_place_cue(mention: Column) -> Column:
    return F.when(
        mention.startswith(PLACE_CUE), F.substr(mention, F.lit(len(PLACE_CUE) + 1))
    ).otherwise(mention)


def entity_type(mention: Column) -> Column:
    """Classify a mention as ORG, PERSON or GPE (a place) by the first matching rule; return null if none matches."""
    name = strip_place_cue(mention)
    is_multiword = name.contains(" ")
    return (
        F.when(
            is_multiword
            & F.substring_index(name, " ", -1).isin(*ORGANIZATION_SUFFIXES),
            "ORG",
        )
        .when(
            is_multiword & F.substring_index(name, " ", 1).isin(*PERSON_TITLES),
            "PERSON",
        )
        .when(mention.startswith(PLACE_CUE), "GPE")
    )


def is_countable(mention: Column) -> Column:
    """Check for an ASCII letter, digit or underscore, to exclude the symbol-only mentions that models can emit."""
    return mention.rlike(r"\w")
