"""License detection by diagonal voting, as in FASTA sequence alignment (Pearson and Lipman 1988).

Hashed word n-grams from each text are joined to an index of template n-grams. Each hit votes for its *diagonal*,
the text position minus the template position, so an exact copy puts all its votes on one diagonal. Insertions and
deletions shift later hits, so adjacent diagonals are merged into a band when the gap still allows a passing score.
The exact-match segments in each band are then chained in order, and the best chains are returned as spans.

Only the templates are broadcast and only hits are shuffled, never the full texts.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrays import let, evaluate_once
from tallyworks.llm.license_templates import DEFAULT_TEMPLATES
from tallyworks.llm.text import sanitize_text
from tallyworks.operators.skew import with_lookup_columns
from tallyworks.sources.tables import create_inline_table

Templates = Sequence[tuple[str, str]]

# In lowercased text, a word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each template uses the first n-gram size that does not exceed its word count.
NGRAM_SIZES = (4, 2, 1)

# Templates with fewer words than this require an exact match.
MIN_FUZZY_MATCH_WORDS = 12

CHAINS_SCHEMA = "array<struct<start: int, words: int, end: int, template_end: int>>"


def find_spans(
    docs: DataFrame,
    templates: Templates = DEFAULT_TEMPLATES,
    *,
    min_score: float = 0.75,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per template match, with the key, `template`, `label`, `start`, `end` and `score`.

    `template` is an index into `templates`. Word offsets are zero-based and `end` is exclusive. The score is the
    matched word count divided by the template or span length, whichever is greater. ASCII case and punctuation
    are ignored. Null and empty texts have no spans, and duplicate rows yield their spans only once.
    """
    spans = _find_verified_spans(docs, templates, min_score, key, text)
    return spans.select(F.col("doc.key").alias(key), "span.*").select(
        key, "template", "label", "start", "end", "score"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Templates = DEFAULT_TEMPLATES,
    *,
    min_score: float = 0.75,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row, with the key, `n_words`, sorted `spans`, their `labels` and the best `score`.

    See `find_spans`. Rows without a match get empty arrays and a score of 0. Rows with a null or duplicate key get
    the results for their own text. Other columns are ignored.
    """
    spans = _find_verified_spans(docs, templates, min_score, key, text)
    spans_by_doc = spans.groupBy("doc").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    word_counts = docs.select(
        _document_key(key, text),
        F.size(_tokenize(text)).cast("bigint").alias("n_words"),
    )
    joined = with_lookup_columns(
        word_counts,
        {"doc": F.col("doc")},
        spans_by_doc,
        lambda row: {"spans": row["spans"]},
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array())).select(
        F.col("doc.key").alias(key),
        "n_words",
        "spans",
        F.sort_array(F.array_distinct("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def _find_verified_spans(
    docs: DataFrame, templates: Templates, min_score: float, key: str, text: str
) -> DataFrame:
    index, ngram_sizes = _hash_template_ngrams(docs.sparkSession, templates)
    hits = _hash_text_ngrams(docs, ngram_sizes, key, text).join(
        F.broadcast(index), ["k", "hash"]
    )
    is_exact_match = F.slice("ahead", 1, F.col("k")) == F.col("run")

    partition_cols = ["doc", "template"]
    group_cols = [*partition_cols, "label", "length", "k"]
    diagonal = (F.col("at") - F.col("template_at")).alias("diagonal")
    votes = (
        hits.filter(is_exact_match)
        .groupBy(*group_cols, diagonal)
        .agg(F.sort_array(F.collect_set("at")).alias("votes"))
    )

    template_len = F.col("length")
    threshold = F.when(template_len >= MIN_FUZZY_MATCH_WORDS, min_score).otherwise(1.0)
    window = Window.partitionBy(*partition_cols).orderBy("diagonal")
    # Upper bound on the score across a gap: the gap is an insertion and the entire template matches around it.
    is_same_band = (
        template_len
        / (template_len + F.col("diagonal") - F.lag("diagonal").over(window))
        >= threshold
    )
    bands = votes.withColumn(
        "band", F.sum(F.when(is_same_band, 0).otherwise(1)).over(window)
    )
    segments = _diagonal_segments(F.col("votes"), F.col("diagonal"), F.col("k"))
    merged = bands.groupBy(*group_cols, "band").agg(
        F.sort_array(F.flatten(F.collect_list(segments))).alias("pieces")
    )

    chains = _select_non_overlapping(
        _chain_segments(F.col("pieces"), template_len, threshold), template_len
    )
    score = _score_chain(F.col("chain"), template_len).alias("score")
    span = F.struct("chain.start", "chain.end", "template", "label", score)
    return merged.withColumn("chain", F.explode(chains)).select(
        "doc", span.alias("span")
    )


def _make_chain(
    start: Column, n_words: Column, end: Column, template_end: Column
) -> Column:
    return F.struct(
        start.alias("start"),
        n_words.alias("words"),
        end.alias("end"),
        template_end.alias("template_end"),
    )


def _score_chain(chain: Column, template_len: Column) -> Column:
    return chain["words"] / F.greatest(template_len, chain["end"] - chain["start"])


def _diagonal_segments(positions: Column, diagonal: Column, k: Column) -> Column:
    """Split a diagonal's sorted hit positions into contiguous segments, each returned as a single-segment chain."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: _make_chain(
            first, last + k - first, last + k, last + k - diagonal
        ),
    )


def _chain_segments(
    segments: Column, template_len: Column, threshold: Column
) -> Column:
    """Build chains of segments that advance in both the text and the template and score at least `threshold`.

    For each start and last segment, keep the chain with the most matched words so spurious hits cannot displace it.
    """

    def meets_threshold(chain: Column) -> Column:
        return _score_chain(chain, template_len) >= threshold

    def keep_last_per_start(chains: Column) -> Column:
        return F.filter(
            chains,
            lambda chain, i: ~F.get(chains, i + 1)["start"].eqNullSafe(chain["start"]),
        )

    def add_segment(acc: Column, segment: Column) -> Column:
        def added_words(chain: Column) -> Column:
            return F.least(
                segment["words"],
                segment["end"] - chain["end"],
                segment["template_end"] - chain["template_end"],
            )

        def extend_chain(chain: Column) -> Column:
            return _make_chain(
                chain["start"],
                chain["words"] + added_words(chain),
                segment["end"],
                segment["template_end"],
            )

        def can_extend(chain: Column) -> Column:
            return (segment["start"] - chain["start"]) * threshold <= template_len

        extended = F.transform(
            F.filter(acc, lambda chain: can_extend(chain) & (added_words(chain) > 0)),
            extend_chain,
        )
        viable = F.filter(acc, lambda chain: can_extend(chain) | meets_threshold(chain))
        return F.concat(
            viable, F.array(segment), let(F.sort_array(extended), keep_last_per_start)
        )

    return F.filter(
        F.aggregate(segments, F.array().cast(CHAINS_SCHEMA), add_segment),
        meets_threshold,
    )


def _select_non_overlapping(chains: Column, template_len: Column) -> Column:
    """Greedily select non-overlapping chains by descending score, breaking ties by shortest span."""

    def with_sort_key(chain: Column) -> Column:
        size = chain["end"] - chain["start"]
        return F.struct(
            (-_score_chain(chain, template_len)).alias("rank"),
            size.alias("size"),
            chain.alias("chain"),
        )

    def add_if_disjoint(selected: Column, chain: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other["start"] < chain["end"])
            & (chain["start"] < other["end"]),
        )
        return F.when(overlaps, selected).otherwise(F.concat(selected, F.array(chain)))

    return F.aggregate(
        F.sort_array(F.transform(chains, with_sort_key))["chain"],
        F.array().cast(CHAINS_SCHEMA),
        add_if_disjoint,
    )


def _hash_text_ngrams(
    docs: DataFrame, ngram_sizes: Sequence[int], key: str, text: str
) -> DataFrame:
    """Compute the n-gram `hash` for every word position `at` and n-gram size `k` in each text."""
    offsets = range(max(ngram_sizes))
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word{offset}")
        for offset in offsets
    ]
    tokenized = docs.select(
        _document_key(key, text), evaluate_once(_tokenize(text)).alias("words")
    )
    tokenized = tokenized.select(
        "doc", F.posexplode(F.arrays_zip(*shifted)).alias("at", "window")
    )
    window_words = [F.col(f"window.word{offset}") for offset in offsets]
    ngram_hash = F.coalesce(
        *[F.when(F.col("k") == k, F.xxhash64(*window_words[:k])) for k in ngram_sizes]
    )
    ngrams = tokenized.withColumn("k", F.explode(F.lit(list(ngram_sizes))))
    return ngrams.select(
        "doc",
        "at",
        "k",
        ngram_hash.alias("hash"),
        F.array(*window_words).alias("ahead"),
    )


def _hash_template_ngrams(
    spark: SparkSession, templates: Templates
) -> tuple[DataFrame, list[int]]:
    """Return an index of all template n-grams with their hashes and positions, and the n-gram sizes in use."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    rows = []
    for template_id, (label, template_text) in enumerate(templates):
        words = re.findall(WORD_PATTERN, template_text.translate(lowercase_table))
        if not words:
            raise ValueError(f"the template for {label} has no words")
        k = next(size for size in NGRAM_SIZES if size <= len(words))
        rows += [
            (k, template_id, label, len(words), pos, words[pos : pos + k])
            for pos in range(len(words) - k + 1)
        ]
    schema = "k int, template int, label string, length int, template_at int, run array<string>"
    index = create_inline_table(spark, rows, schema).withColumn(
        "hash", F.xxhash64("run")
    )
    return index, sorted({row[0] for row in rows}) or [1]


def _tokenize(text: str) -> Column:
    lowered = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _document_key(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")).alias(
        "doc"
    )
