"""Synthetic text and brute-force reference helpers shared by the training-data operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import sample_dir

FUNCTION_WORDS = "the of and to in is that it for was".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` random words, about a third of which are English function words."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        random_word = "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 9)))
        return rng.choice(FUNCTION_WORDS) if rng.random() < 1 / 3 else random_word

    return " ".join(generate_word() for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys(
            [*names, "count", "_key", "_found", "_lane", "a.b"], F.lit("theirs")
        )
    )


def read_sample_rows(sample: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(sample)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
