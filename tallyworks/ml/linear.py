"""Logistic and linear regression with an elastic-net penalty on standardized features."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.ml.features import assemble_features
from tallyworks.ml.metrics import accuracy
from tallyworks.operators.totals import global_aggregates
from tallyworks.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ElasticNetParams:
    """Elastic-net hyperparameters: regularization strength (`penalty`), L1 ratio (`l1_share`) and iteration limit."""

    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 10

    def parameters(self) -> dict[str, float]:
        return {
            "regParam": self.penalty,
            "elasticNetParam": self.l1_share,
            "maxIter": self.max_iterations,
        }


@dataclass(frozen=True)
class ClassificationResult:
    """A fitted classifier and all rows scored with `probability` (of label 1), `prediction` and `test_accuracy`.

    If the training set is empty, `model` is None and those three columns are null.
    """

    model: PipelineModel | None
    scored: DataFrame
    training_rows: int
    test_rows: int


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model and its training summary. Coefficients are on the original feature scale."""

    coefficients: dict[str, float]
    intercept: float
    iterations: int
    objective_history: list[float]

    def prediction(self) -> Column:
        """Return the prediction as an arithmetic expression, so scoring needs no feature vectors."""
        return sum(
            (F.col(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def classify(
    df: DataFrame,
    label_col: str,
    build_feature_stage: Callable[[DataFrame], Estimator | Transformer],
    params: ElasticNetParams,
) -> ClassificationResult:
    """Fit logistic regression on a 0/1 label using the rows not marked `is_test`, then score all rows.

    `build_feature_stage` takes the training set and returns the stage that produces the `features` column. That
    stage is also fitted on the training set only, which prevents test data leakage.
    """
    df, metrics = checkpoint_with_metrics(df, test=F.count_if("is_test"))
    training_rows = metrics["rows"] - metrics["test"]
    test_rows = metrics["test"]
    log.info("%d training rows, %d test rows", training_rows, test_rows)
    if training_rows:
        train_df = df.filter(~F.col("is_test"))
        estimator = LogisticRegression(
            labelCol=label_col,
            family="binomial",
            probabilityCol="_chances",
            **params.parameters()
        )
        model = Pipeline(stages=[build_feature_stage(train_df), estimator]).fit(
            train_df
        )
        scored = model.transform(df).select(
            *df.columns, vector_to_array(F.col("_chances"))[1].alias("probability")
        )
    else:
        model = None
        scored = df.withColumn("probability", F.lit(None).cast("double"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    test_metrics = global_aggregates(
        scored.filter("is_test"),
        test_accuracy=accuracy(F.col(label_col), F.col("prediction")),
    )
    return ClassificationResult(
        model, scored.withColumns(test_metrics), training_rows, test_rows
    )


def fit_linear(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], params: ElasticNetParams
) -> LinearFit:
    """Fit a linear regression with an intercept. Feature columns must be numeric with no missing values.

    Spark aggregates the normal equations in one pass and iterates on those instead of rescanning the data.
    """
    if df.isEmpty():
        raise ValueError("there are no rows to train on")
    model = LinearRegression(labelCol=label_col, **params.parameters()).fit(
        assemble_features(df, feature_cols)
    )
    fit = LinearFit(
        coefficients=dict(
            zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        ),
        intercept=model.intercept,
        iterations=model.summary.totalIterations,
        objective_history=list(model.summary.objectiveHistory),
    )
    log.info("coefficients %s, intercept %s", fit.coefficients, fit.intercept)
    log.info(
        "%d iterations, objective history %s", fit.iterations, fit.objective_history
    )
    return fit
