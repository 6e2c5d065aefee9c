"""Feature engineering, train/test splits and linear models for the cars dataset.

Training jobs read the `cars` table, or a CSV file if `csv_path` is given. `columns` maps CSV header names to table
column names, and IDs are generated if the file has none. Predictions are null when there is no training data.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.arrays import total
from tallyworks.functions.numbers import all_finite, is_finite
from tallyworks.ml.features import (
    assemble_features,
    hash_numeric_features,
    occupied_slots,
    sparse_entries,
)
from tallyworks.ml.linear import ElasticNetParams, LinearFit, classify, fit_linear
from tallyworks.ml.metrics import classification_metrics, r_squared, rmse
from tallyworks.ml.split import DEFAULT_SEED, mark_test_rows
from tallyworks.operators.ranking import with_ids
from tallyworks.operators.totals import global_aggregates
from tallyworks.sources.delimited import ColumnMap, read_csv
from tallyworks.sources.tables import SCHEMAS, read_table

DESIGN_FEATURES = (
    "displacement",
    "hp",
    "torque",
    "c_ratio",
    "ra_ratio",
    "carb_barrels",
    "no_of_speed",
    "car_length",
    "car_width",
    "weight",
)
GEARBOX_PREDICTORS = ("mpg", *DESIGN_FEATURES)
MILEAGE_PREDICTORS = (*DESIGN_FEATURES, "automatic")


def cars_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `cars.csv`, inferring the schema from its header and values."""
    return read_csv(spark, f"{data_dir}/cars.csv")


def car_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's mileage and assembled feature vector, dropping rows that contain a null or NaN."""
    assembled = assemble_features(
        _read_cars(spark, data_dir).dropna(), MILEAGE_PREDICTORS
    )
    return assembled.select(
        "car_id", "mpg", vector_to_array(F.col("features")).alias("features")
    )


def car_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each car's features into a fixed-size sparse vector and return its indices and values."""
    indices, values = sparse_entries("hashed")
    hashed = hash_numeric_features(_read_cars(spark, data_dir), GEARBOX_PREDICTORS)
    entries = hashed.select(
        "car_id", indices.alias("slots"), values.alias("slot_values")
    )
    return entries.withColumn("value_sum", total(F.col("slot_values")))


def car_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each car to a reproducible random train or test split, and include that split's row count."""
    split_df = mark_test_rows(_read_cars(spark, data_dir), ["car_id"], test_share, seed)
    with_counts = _with_split_aggregates(split_df, side_count=F.count("*"))
    return with_counts.select(
        "car_id",
        F.when(F.col("is_test"), "test").otherwise("train").alias("side"),
        "side_count",
    )


def classifier_metrics(
    spark: SparkSession, data_dir: str, *, max_gears: int = 3
) -> DataFrame:
    """Evaluate the baseline classifier, which predicts an automatic for cars with at most `max_gears` gears."""
    labelled = _read_cars(spark, data_dir).filter(
        F.col("automatic").isNotNull() & is_finite("no_of_speed")
    )
    predictions = labelled.withColumn(
        "prediction", (F.col("no_of_speed") <= max_gears).cast("int")
    )
    return classification_metrics(predictions, "automatic", "prediction")


def car_gearbox_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    columns: ColumnMap | None = None,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a classifier on hashed features to predict an automatic gearbox, holding out a test set for evaluation."""
    labelled = _read_cars(spark, data_dir, csv_path, columns).filter(
        F.col("automatic").isin(0, 1)
    )
    hashed = hash_numeric_features(
        mark_test_rows(labelled, ["car_id"], test_share, seed), GEARBOX_PREDICTORS
    )
    return classify(
        hashed, "automatic", occupied_slots, ElasticNetParams()
    ).scored.drop("hashed")


def car_gearbox_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    columns: ColumnMap | None = None,
) -> DataFrame:
    """Return the gearbox classifier's accuracy, precision, recall and F1 on the test set."""
    test_predictions = car_gearbox_classifier(
        spark, data_dir, csv_path=csv_path, columns=columns
    ).filter("is_test")
    return classification_metrics(test_predictions, "automatic", "prediction")


def car_mpg_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    columns: ColumnMap | None = None,
    test_share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict mileage from each car's features, with separate error metrics for the training and test sets."""
    cars = mark_test_rows(
        _read_complete_cars(spark, data_dir, csv_path, columns),
        ["car_id"],
        test_share,
        seed,
    )
    _, prediction = _fit_mileage_model(cars.filter(~F.col("is_test")))
    predictions = cars.select(
        "car_id", "mpg", "is_test", prediction.alias("prediction")
    )
    scored = predictions.withColumn("residual", F.col("mpg") - F.col("prediction"))
    return _with_split_aggregates(
        scored,
        rmse=rmse(F.col("residual")),
        r2=r_squared(F.col("mpg"), F.col("residual")),
    )


def car_regression_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    columns: ColumnMap | None = None,
) -> DataFrame:
    """Fit the mileage model on all complete records and return one row of coefficients and training metrics."""
    cars = _read_complete_cars(spark, data_dir, csv_path, columns)
    fit, prediction = _fit_mileage_model(cars)
    residual = F.col("mpg") - prediction
    return cars.agg(
        F.count("*").alias("row_count"),
        F.lit(fit and list(fit.coefficients.values()))
        .cast("array<double>")
        .alias("coefficients"),
        F.lit(fit and fit.intercept).cast("double").alias("intercept"),
        F.lit(fit and fit.iterations).cast("int").alias("iterations"),
        F.lit(fit and fit.objective_history)
        .cast("array<double>")
        .alias("objective_history"),
        rmse(residual).alias("rmse"),
        r_squared(F.col("mpg"), residual).alias("r2"),
    )


def _fit_mileage_model(cars: DataFrame) -> tuple[LinearFit | None, Column]:
    if cars.isEmpty():
        return None, F.lit(None).cast("double")
    fit = fit_linear(cars, "mpg", MILEAGE_PREDICTORS, ElasticNetParams())
    return fit, fit.prediction()


def _read_cars(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    columns: ColumnMap | None = None,
) -> DataFrame:
    if not csv_path:
        return read_table(spark, data_dir, "cars")
    return with_ids(
        read_csv(
            spark, csv_path, SCHEMAS["cars"], columns=columns, optional=["car_id"]
        ),
        "car_id",
    )


def _read_complete_cars(
    spark: SparkSession, data_dir: str, csv_path: str | None, columns: ColumnMap | None
) -> DataFrame:
    return _read_cars(spark, data_dir, csv_path, columns).filter(
        all_finite("mpg", *MILEAGE_PREDICTORS)
    )


def _with_split_aggregates(df: DataFrame, **aggregates) -> DataFrame:
    """Compute aggregates separately for the training and test sets and add them to each set's rows."""
    is_test = F.col("is_test")
    test_aggs, train_aggs = (
        global_aggregates(df.filter(condition), **aggregates)
        for condition in (is_test, ~is_test)
    )
    return df.withColumns(
        {
            name: F.when(is_test, test_aggs[name]).otherwise(train_aggs[name])
            for name in aggregates
        }
    )
