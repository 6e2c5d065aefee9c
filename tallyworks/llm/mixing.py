"""Mix data sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Among all sampling rates that meet the token constraints, we choose those with the lowest KL divergence from the
original corpus. The rates are exponential tilts, `exp(source multiplier + share multipliers)`, whose Lagrange
multipliers are found by minimizing the convex dual with Newton's method. Rates are then rounded to copy counts.

Documents with the same source and share indicators (`traits`) have the same rate, so the solver works on these
*cells*. Any number of sources is supported: their Hessian block is diagonal and is eliminated in Spark, leaving
one equation per share to solve on the driver. Planning runs no Python on executors and shuffles no text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite, uniform_hash
from tallyworks.operators.ranking import with_global_row_number
from tallyworks.operators.skew import (
    Lanes,
    unique_column_name,
    salted_join,
    with_lookup_columns,
)
from tallyworks.workspace import snapshot

MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-6

# Keeps the Newton system nonsingular when share constraints are redundant or implied by the source targets.
RIDGE = 1e-12

# Strata per rounding iteration. Also bounds the number of rows that a task sorts for each cell.
STRATA = 256


@dataclass(frozen=True)
class ShareConstraint:
    """Require documents matching `condition` to make up the fraction `share` of the mix's tokens."""

    condition: Column
    share: float


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `pattern`, round-robin in source order with nulls last."""
    ranked = with_global_row_number(
        docs.select(F.col(source).alias("source")).distinct(),
        [F.asc_nulls_last("source")],
    )
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    shares: Sequence[ShareConstraint] = (),
    budget: float = 1.0,
    max_copies: int = 3,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, `source_size`, source `target`, sampling `rate` and number of `copies`.

    `weights` has a `weight` for each `source`. A total of `budget` times the corpus's tokens is allocated by weight.
    Each target is capped at `max_copies` times the source size, and the excess is redistributed to other sources.
    Rounding error is at most half a document per cell. Raises `ValueError` if the `shares` are infeasible.

    Null is treated as a regular source. Sources without a positive weight get no copies. A null or negative size
    counts as 0, and a null condition as false. Rows with the same key and size are rounded the same way, and each
    input row is returned once. The result is independent of partitioning and row order. Empty input gives empty
    output, and existing columns with the same names as the added ones are overwritten.
    """
    if budget <= 0 or max_copies < 1:
        raise ValueError("budget and max_copies must be positive")
    size = F.greatest(size.cast("bigint"), F.lit(0))
    indicators = F.array(
        *[F.when(share.condition, 1).otherwise(0) for share in shares]
    ).cast("array<int>")
    cell = F.struct(F.col(source).alias("source"), indicators.alias("traits"))
    draw = uniform_hash(seed, key, size)

    doc_sizes = snapshot(
        docs.select(cell.alias("cell"), draw.alias("draw"), size.alias("size"))
    )
    cells = snapshot(doc_sizes.groupBy("cell").agg(F.sum("size").alias("size")))
    targets = _allocate_capped_targets(cells, weights, budget, max_copies)
    cells = _join_source_columns(cells, targets, "source_size", "target")
    plan = snapshot(
        _with_rounding_cutoffs(
            _solve_sampling_rates(cells, [share.share for share in shares], max_copies),
            doc_sizes,
        )
    )

    def build_columns(cell_plan: Column) -> dict[str, Column]:
        copies = F.floor(cell_plan["rate"]) + (
            uniform_hash(seed, key, size_col) < cell_plan["cutoff"]
        ).cast("int")
        plan_cols = {
            name: cell_plan[name] for name in ("source_size", "target", "rate")
        }
        return {"size": F.col(size_col), **plan_cols, "copies": copies.cast("int")}

    size_col = unique_column_name("_size", docs)
    return with_lookup_columns(
        docs.withColumn(size_col, size), {"cell": cell}, plan, build_columns
    ).drop(size_col)


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Repeat each row of the `plan_mix` output `copies` times, adding a zero-based `copy` index."""
    return planned.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _allocate_capped_targets(
    cells: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the tokens per unit weight until the capped targets meet the budget."""
    valid_weights = weights.filter(is_finite("weight") & (F.col("weight") > 0))
    valid_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = cells.groupBy(F.col("cell.source").alias("known")).agg(
        F.sum("size").alias("source_size")
    )
    sources = sizes.join(
        valid_weights, F.col("known").eqNullSafe(F.col("source")), "left"
    ).fillna({"weight": 0.0})
    sources = snapshot(
        sources.select(F.col("known").alias("source"), "source_size", "weight")
    )

    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(cap, weight * level).alias("target")
            )
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _solve_sampling_rates(
    cells: DataFrame, shares: Sequence[float], max_copies: int
) -> DataFrame:
    """Solve for each cell's `rate` with Newton's method on the dual, starting from the original corpus.

    `tilt` is the sum of a cell's multipliers. The gradient is the mix's token count minus the target, and capped
    cells do not contribute to the Hessian. A source whose target is zero or at its cap needs no multiplier.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    indicators = [F.col("cell.traits")[i] for i in range(len(shares))]
    is_fixed = (target == 0) | (target >= F.col("source_size") * max_copies)
    rate = (
        F.when(target == 0, 0.0)
        .when(is_fixed, max_copies)
        .otherwise(F.least(F.exp(tilt), F.lit(max_copies)))
    )
    tokens = rate * F.col("size")
    curvature = F.when(~is_fixed & (F.exp(tilt) <= max_copies), tokens).otherwise(0.0)

    def weighted_sums(weight: Column, factors: Sequence[Column]) -> Column:
        return F.array(*[F.sum(weight * factor) for factor in factors]).cast(
            "array<double>"
        )

    cells = snapshot(cells.withColumn("tilt", F.lit(0.0)))
    for _ in range(MAX_NEWTON_STEPS):
        sources = cells.groupBy("cell.source").agg(
            F.max(target).alias("wanted"),
            (F.sum(tokens) - F.max(target)).alias("gradient"),
            F.sum(curvature).alias("curvature"),
            weighted_sums(tokens, indicators).alias("trait_tokens"),
            weighted_sums(curvature, indicators).alias("coupling"),
            weighted_sums(
                curvature, [x * y for x in indicators for y in indicators]
            ).alias("trait_curvature"),
        )
        error, step = _share_newton_step(sources, np.array(shares))
        if error <= TOLERANCE:
            return cells.withColumn("rate", F.round(rate, 12)).drop("tilt")
        cells = _join_source_columns(
            cells,
            sources.select("source", _source_newton_step(step).alias("step")),
            "step",
        )
        cells = snapshot(
            cells.withColumn(
                "tilt", tilt + F.col("step") + _dot(indicators, step)
            ).drop("step")
        )
    raise ValueError(
        "the shares cannot be met together with the sources' targets and the limit on copies"
    )


def _share_newton_step(
    sources: DataFrame, shares: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the maximum relative constraint error and the damped Newton step for the share multipliers."""
    indices = range(len(shares))
    coupling = F.col("coupling")
    gradient = F.col("gradient")
    mean = [
        F.coalesce(F.try_divide(coupling[i], "curvature"), F.lit(0.0)) for i in indices
    ]
    schur = [
        F.col("trait_curvature")[i * len(shares) + j] - mean[i] * coupling[j]
        for i in indices
        for j in indices
    ]
    total, max_source_error, share_tokens, gradient_correction, hessian = sources.agg(
        F.sum("wanted"),
        F.max(F.try_divide(F.abs(gradient), "wanted")),
        F.array(*[F.sum(F.col("trait_tokens")[i]) for i in indices]),
        F.array(*[F.sum(mean[i] * gradient) for i in indices]),
        F.array(*map(F.sum, schur)),
    ).first()
    if not total:
        return 0.0, shares * 0
    residuals = np.array(share_tokens) / total - shares
    hessian = np.reshape(hessian, (len(shares), len(shares))) / total + RIDGE * np.eye(
        len(shares)
    )
    step = np.linalg.solve(hessian, np.array(gradient_correction) / total - residuals)
    return np.abs(residuals).max(initial=max_source_error), step / np.abs(step).max(
        initial=1.0
    )


def _source_newton_step(share_step: np.ndarray) -> Column:
    """Compute the Newton step for a source multiplier by back substitution.

    Token counts are exponential in the multiplier, so a logarithmic step corrects the source's own residual exactly.
    If capped cells leave too little curvature for that, the multiplier decreases by a fixed amount instead.
    """
    coupling_term = _dot(
        [F.col("coupling")[i] for i in range(len(share_step))], share_step
    )
    log_step = F.log1p(F.try_divide(-F.col("gradient"), "curvature"))
    return F.coalesce(
        log_step - F.try_divide(coupling_term, "curvature"), -F.signum("gradient") / 2
    )


def _with_rounding_cutoffs(cells: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each cell's `cutoff`: documents with a draw below it are rounded up to cover the rate's fractional part.

    A cumulative sum over the cell's strata finds the one where the fractional quota is reached. That stratum is
    subdivided until it contains a single distinct draw, which is rounded up if more than half of it fits the quota.
    """
    size, remaining, lower_bound, draw = map(F.col, ("size", "lacking", "low", "draw"))
    fractional_quota = (F.col("rate") - F.floor("rate")) * size
    boundaries = cells.select(
        "cell", fractional_quota.alias("lacking"), F.lit(0.0).alias("low")
    )
    width = 1.0
    preceding_size = (
        F.sum(size).over(Window.partitionBy("cell").orderBy(lower_bound)) - size
    )
    salting = Lanes.of(doc_sizes, ["cell"])
    while True:
        candidates = salted_join(
            doc_sizes,
            boundaries.select("cell", "lacking", "low"),
            "cell",
            lanes=salting,
        )
        candidates = candidates.filter(
            (remaining > 0) & (draw >= lower_bound) & (draw - lower_bound < width)
        )
        width /= STRATA
        strata = candidates.groupBy(
            "cell", "lacking", (F.floor(draw / width) * width).alias("low")
        )
        strata = strata.agg(
            F.sum(size).alias("size"), (F.min(draw) < F.max(draw)).alias("is_mixed")
        )
        boundaries = snapshot(
            strata.withColumn("lacking", remaining - preceding_size).filter(
                (remaining > 0) & (remaining <= size)
            )
        )
        if boundaries.filter("is_mixed").isEmpty():
            break
    cutoffs = boundaries.select(
        "cell",
        F.when(2 * remaining > size, lower_bound + width)
        .otherwise(lower_bound)
        .alias("cutoff"),
    )
    return cells.join(cutoffs, "cell", "left").fillna({"cutoff": 0.0}).drop("size")


def _join_source_columns(
    cells: DataFrame, sources: DataFrame, *names: str
) -> DataFrame:
    join_keys = {"source": F.col("cell.source")}
    return with_lookup_columns(
        cells, join_keys, sources, lambda row: {name: row[name] for name in names}
    )


def _dot(columns: Sequence[Column], factors: np.ndarray) -> Column:
    return sum(
        (
            column * factor
            for column, factor in zip(columns, factors.tolist(), strict=True)
        ),
        F.lit(0.0),
    )
