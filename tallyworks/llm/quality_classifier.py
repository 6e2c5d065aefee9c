"""Document quality classifier with site-level priors, using hierarchical empirical Bayes.

A logistic regression on surface text features gives each document its *evidence*, a log-likelihood ratio.
The *prior* comes from the other documents with the same host and path: the path's mean quality is shrunk
toward the host mean, and the host mean toward the corpus mean. Shrinkage strength depends on the variance between
hosts and between paths, estimated from all documents by the method of moments. If sites carry no signal, every
prior equals the corpus mean. If a site is all spam, a page from it needs strong evidence to pass.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import evaluate_once
from tallyworks.llm.text import limit_arrow_batches, sanitize_text
from tallyworks.operators.skew import salted_join, with_lookup_columns
from tallyworks.tasks import to_list_array, to_numpy_matrix, register_module_by_value
from tallyworks.workspace import snapshot

register_module_by_value(__name__)

MAX_TRAINING_ROWS = 20_000

# The relative frequency of each byte group is a feature.
BYTE_GROUPS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode().translate(None, b".,"),
    bytes(range(32)).translate(None, string.whitespace.encode()),
    b" \t",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
BYTE_GROUP_MATRIX = np.array(
    [[byte in group for byte in range(256)] for group in BYTE_GROUPS], dtype=float
)
NUM_FEATURES = len(BYTE_GROUPS) + 5

# Minimum and maximum prior strength at each level, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)

# Priors are clipped this far from 0 and 1, so that enough evidence can always override them.
PRIOR_MARGIN = 1e-3


@dataclass(frozen=True)
class TextModel:
    """A logistic regression on `extract_text_features`, with the fraction of good documents in its training set."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of the text for good versus bad documents."""
        weights = self.weights
        offset = self.intercept - self.base_log_odds

        @F.arrow_udf("double")
        def text_evidence(texts: pa.Array) -> pa.Array:
            return pa.array(extract_text_features(texts) @ weights + offset)

        return text_evidence(sanitize_text(text))

    @property
    def base_log_odds(self) -> float:
        return float(np.log(self.base_rate / (1 - self.base_rate)))


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 0.01,
) -> TextModel:
    """Fit a model on the full text of at most `max_rows` labelled documents, sampled by key hash.

    Labels are 1 for good and 0 for bad. Other values, nulls and labels without a document are ignored, and
    conflicting labels are averaged. Unless both classes are present, the model gives every text zero evidence.
    """
    limit_arrow_batches(docs.sparkSession)
    matched_labels = _aggregate_valid_labels(labels, key, label).join(
        docs.select(F.col(key).alias("key")).distinct(), "key", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("key"), "key").limit(max_rows)

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(extract_text_features(texts).ravel(), NUM_FEATURES)

    texts = docs.select(
        F.col(key).alias("key"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sample), "key")
    featurized = texts.select("key", "label", featurize("text").alias("features"))
    train_data = (
        featurized.groupBy("key", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )
    y = train_data["label"].to_numpy()
    if not 0 < y.sum() < len(y):
        base_rate = PRIOR_MARGIN if len(y) and not y.any() else 1 - PRIOR_MARGIN
        return TextModel(
            np.zeros(NUM_FEATURES),
            float(np.log(base_rate / (1 - base_rate))),
            base_rate,
        )
    weights = _fit_logistic_regression(
        np.column_stack([to_numpy_matrix(train_data["features"]), np.ones(len(y))]),
        y,
        penalty,
    )
    return TextModel(weights[:-1], float(weights[-1]), float(y.mean()))


def classify(
    docs: DataFrame,
    model: TextModel,
    *,
    host: Column,
    path: Column,
    labels: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `evidence`, `host_quality`, `path_quality`, the posterior `quality` and `kept` (`quality >= threshold`).

    A document contributes its label to the site statistics if `labels` has one, and its predicted probability
    otherwise. That probability is subtracted from the document's own prior to avoid counting its text twice.

    Null text is treated as empty. A null host or path forms its own group. All rows are counted and returned,
    including duplicates, and empty input gives empty output. Existing columns with the output names are overwritten.

    Texts are scored twice, for the site totals and for the final prediction, which is cheaper than shuffling them.
    """
    limit_arrow_batches(docs.sparkSession)
    site_keys = {"host": host, "path": path}
    probability = _sigmoid(model.evidence(text) + model.base_log_odds).alias("belief")
    scored = docs.select(
        F.col(key).alias("key"), host.alias("host"), path.alias("path"), probability
    )
    if labels is not None:
        scored = salted_join(
            scored, _aggregate_valid_labels(labels, key, label), "key", "left"
        )
        scored = scored.withColumn("belief", F.coalesce("label", "belief"))
    moments = {"n": F.lit(1), "good": F.col("belief"), "squares": F.col("belief") ** 2}
    moment_sums = [F.sum(name).alias(name) for name in moments]
    path_stats = snapshot(
        scored.withColumns(moments).groupBy(*site_keys).agg(*moment_sums)
    )
    host_stats = path_stats.groupBy("host").agg(*moment_sums)
    corpus_mean, host_strength = _estimate_prior(host_stats, parent=F.lit("corpus"))
    _, path_strength = _estimate_prior(path_stats, parent=F.col("host"))
    site_stats = snapshot(
        with_lookup_columns(
            path_stats,
            {"host": F.col("host")},
            host_stats,
            lambda row: {"of_host": row},
        )
    )

    def build_quality_columns(totals: Column) -> dict[str, Column]:
        def shrink_mean(
            group: Column, prior: Column | float, strength: float
        ) -> Column:
            leave_one_out_sum = group["good"] - _sigmoid(
                F.col("evidence") + model.base_log_odds
            )
            mean = (leave_one_out_sum + strength * prior) / (group["n"] - 1 + strength)
            return F.least(
                F.greatest(mean, F.lit(PRIOR_MARGIN)), F.lit(1 - PRIOR_MARGIN)
            )

        host_prior = shrink_mean(totals["of_host"], corpus_mean, host_strength)
        path_prior = shrink_mean(totals, host_prior, path_strength)
        quality = _sigmoid(F.col("evidence") + F.log(path_prior / (1 - path_prior)))
        return {
            "host_quality": host_prior,
            "path_quality": path_prior,
            "quality": quality,
            "kept": quality >= threshold,
        }

    return with_lookup_columns(
        docs.withColumn("evidence", evaluate_once(model.evidence(text))),
        site_keys,
        site_stats,
        build_quality_columns,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` byte frequency, length and repetition features per text, each roughly in [0, 1]."""
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, text in zip(features, texts.cast(pa.large_binary()), strict=True):
        content = text.as_py()
        if words := content.split():
            group_freqs = (
                BYTE_GROUP_MATRIX
                @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
                / len(content)
            )
            row[: len(BYTE_GROUPS)] = np.sqrt(group_freqs)
            row[len(BYTE_GROUPS) :] = (
                np.log(len(words)) / 10,
                np.log(len(content) / len(words)) / 5,
                _duplicate_fraction(words),
                _duplicate_fraction(list(zip(words, words[1:], strict=False))),
                _duplicate_fraction(content.splitlines()),
            )
    return features


def _duplicate_fraction(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the L2-regularized log loss using Newton's method, halving each step until the loss decreases."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - y @ log_odds
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - y) + penalty * weights
        hessian = features.T * (probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while gradient @ step > 1e-8 and loss(weights - step) >= loss(weights):
            step /= 2
        if gradient @ step <= 1e-8:
            return weights
        weights = weights - step


def _aggregate_valid_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    typed_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    )
    return (
        typed_labels.filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
    )


def _estimate_prior(groups: DataFrame, parent: Column) -> tuple[float, float]:
    """Return the overall mean and the prior strength, the pseudo-count given to a parent's mean in its groups' priors.

    The strength is the within-group variance divided by the variance between the true means of sibling groups, both
    estimated by one-way ANOVA. It is highest when the data show no difference between groups.
    """
    n, positives = F.col("n"), F.col("good")
    explained = F.sum(positives * positives / n)
    anova_terms = {
        "rows": F.sum(n),
        "good_rows": F.sum(positives),
        "within": F.sum("squares") - explained,
        "within_freedom": F.sum(n - 1),
        "between": explained - F.sum(positives) ** 2 / F.sum(n),
        "between_freedom": F.count("*") - 1,
        "effective_rows": F.sum(n) - F.sum(n**2) / F.sum(n),
    }
    parent_stats = groups.groupBy(parent).agg(
        *[term.alias(name) for name, term in anova_terms.items()]
    )
    sums = parent_stats.agg(*[F.sum(name).alias(name) for name in anova_terms]).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = sums.good_rows / sums.rows if sums.rows else 0.5
    if not sums.within_freedom or not sums.between_freedom:
        return mean, max_strength
    within_var = sums.within / sums.within_freedom
    between_var = (
        sums.between - sums.between_freedom * within_var
    ) / sums.effective_rows
    return mean, (
        min(max(within_var / between_var, min_strength), max_strength)
        if between_var > 0
        else max_strength
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
