"""Test features, train/test splits, linear models and clustering using invariants and held-out accuracy."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.ml import clustering
from tallyworks.ml.clustering import kmeans, silhouette_scores
from tallyworks.ml.features import NUM_HASH_FEATURES
from tallyworks.ml.linear import ElasticNetParams, fit_linear
from tallyworks.plans import cars, clusters, reviews
from tallyworks.sources.delimited import write_csv
from tallyworks.sources.tables import create_inline_table, read_table
from tests.support import get_final_plan, collect_sorted_rows, sample_dir, write_tables

SAMPLES = ["sf0.01", "odd"]


def read_cars(spark, data_dir):
    return (
        read_table(spark, data_dir, "cars").toPandas().set_index("car_id").astype(float)
    )


def write_input_lines(directory, file_name, lines):
    return write_tables(
        directory, input_lines=[(n, file_name, line) for n, line in enumerate(lines)]
    )


def reference_silhouettes(points: np.ndarray, labels: np.ndarray) -> list[float]:
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances, same_cluster = ((points - point) ** 2).sum(axis=1), labels == label
        a = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            float((b - a) / max(a, b)) if same_cluster.sum() > 1 and max(a, b) else 0.0
        )
    return scores


def test_train_test_split_assigns_each_car_once_and_reports_split_sizes(spark):
    splits_pdf = cars.car_train_test_split(spark, sample_dir("sf0.001")).toPandas()
    assert sorted(splits_pdf.car_id) == sorted(
        read_cars(spark, sample_dir("sf0.001")).index
    )
    assert set(splits_pdf.side) == {"train", "test"}
    assert splits_pdf.side_count.equals(
        splits_pdf.groupby("side").car_id.transform("size")
    )


def test_hashed_features_contain_only_finite_values(spark, tmp_path):
    complete_input = (1, *[float(2**n) for n in range(11)], 1)
    data_dir = write_tables(
        tmp_path,
        cars=[complete_input, (2, 1.0, math.nan, math.inf, 0.0, None, -3.0), (3,)],
    )
    complete, partial, empty = collect_sorted_rows(
        cars.car_hashed_features(spark, data_dir)
    )
    assert (
        complete[1] == sorted(set(complete[1]))
        and 0 <= complete[1][0]
        and complete[1][-1] < NUM_HASH_FEATURES
    )
    assert sorted(complete[2]) == list(complete_input[1:-1]) and complete[3] == 2047
    index_by_value = dict(zip(complete[2], complete[1], strict=True))
    assert dict(zip(partial[1], partial[2], strict=True)) == {
        index_by_value[1]: 1.0,
        index_by_value[32]: -3.0,
    }
    assert empty == (3, [], [], 0.0)


@pytest.mark.parametrize("sample", SAMPLES)
def test_gearbox_classifier_is_linear_and_accurate(spark, sample):
    labeled_pdf = read_cars(spark, sample_dir(sample)).dropna(subset="automatic")
    scored_pdf = (
        cars.car_gearbox_classifier(spark, sample_dir(sample))
        .toPandas()
        .set_index("car_id")
    )
    assert sorted(scored_pdf.index) == sorted(labeled_pdf.index)
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert scored_pdf.test_accuracy.to_numpy() == pytest.approx(
        (test_pdf.prediction == test_pdf.automatic).mean()
    )
    assert scored_pdf.test_accuracy.min() >= 0.85
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    design_matrix = (
        labeled_pdf.loc[scored_pdf.index, list(cars.GEARBOX_PREDICTORS)]
        .fillna(0)
        .assign(one=1.0)
        .to_numpy()
    )
    log_odds = np.log(scored_pdf.probability / (1 - scored_pdf.probability)).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-8
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    scored_df = cars.car_gearbox_classifier(spark, data_dir)
    splits_df = read_table(spark, data_dir, "cars").join(
        scored_df.select("car_id", "is_test"), "car_id"
    )
    write_csv(
        splits_df.withColumn(
            "automatic", F.expr("if(is_test, 1 - automatic, automatic)")
        ),
        str(tmp_path / "cars"),
    )
    flipped_scored_df = cars.car_gearbox_classifier(
        spark, "unused", csv_path=str(tmp_path / "cars")
    )
    assert dict(
        collect_sorted_rows(flipped_scored_df, "car_id", "probability")
    ) == pytest.approx(dict(collect_sorted_rows(scored_df, "car_id", "probability")))
    assert flipped_scored_df.first().test_accuracy == pytest.approx(
        1 - cars.car_gearbox_metrics(spark, data_dir).first().accuracy
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_mpg_regression_reports_metrics_per_split(spark, sample):
    scored_pdf = cars.car_mpg_regression(spark, sample_dir(sample)).toPandas()
    assert sorted(scored_pdf.car_id) == sorted(
        read_cars(spark, sample_dir(sample)).dropna().index
    )
    assert scored_pdf.is_test.mean() == pytest.approx(0.1, abs=0.02)
    for is_test, split_pdf in scored_pdf.groupby("is_test"):
        mse = ((split_pdf.mpg - split_pdf.prediction) ** 2).mean()
        assert split_pdf.rmse.to_numpy() == pytest.approx(mse**0.5)
        assert split_pdf.r2.to_numpy() == pytest.approx(
            1 - mse / split_pdf.mpg.var(ddof=0)
        )
        assert split_pdf.r2.min() >= (0.8 if is_test else 0.85)


@pytest.mark.parametrize("sample", ["sf0.001", *SAMPLES])
def test_regression_summary_is_consistent_with_coefficients(spark, sample):
    complete_pdf = read_cars(spark, sample_dir(sample)).dropna()
    (summary,) = cars.car_regression_summary(spark, sample_dir(sample)).collect()
    residuals = (
        complete_pdf.mpg
        - complete_pdf[list(cars.MILEAGE_PREDICTORS)] @ summary.coefficients
        - summary.intercept
    )
    assert summary.row_count == len(complete_pdf)
    assert summary.rmse == pytest.approx((residuals**2).mean() ** 0.5)
    assert (
        summary.r2 == pytest.approx(1 - summary.rmse**2 / complete_pdf.mpg.var(ddof=0))
        and summary.r2 >= 0.85
    )
    assert summary.objective_history == sorted(summary.objective_history, reverse=True)
    assert len(summary.objective_history) == summary.iterations + 1 <= 11


def test_unregularized_fit_recovers_true_coefficients(spark):
    df = spark.range(50).selectExpr(
        "id AS x", "id % 7 AS z", "3 * id - 2 * (id % 7) + 5 AS y"
    )
    model = fit_linear(df, "y", ["x", "z"], ElasticNetParams(penalty=0.0, l1_share=0.0))
    assert model.coefficients == pytest.approx(
        {"x": 3, "z": -2}
    ) and model.intercept == pytest.approx(5)


@pytest.mark.parametrize(
    "job",
    [
        cars.car_gearbox_classifier,
        cars.car_mpg_regression,
        reviews.review_sentiment_classifier,
        clusters.crime_clusters,
    ],
)
def test_jobs_return_empty_results_without_valid_rows(spark, tmp_path, job):
    result_df = job(spark, write_tables(tmp_path, cars=[(1,)], input_lines=[]))
    assert not result_df.collect()


def test_summaries_return_one_row_of_null_metrics_on_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, cars=[])
    assert collect_sorted_rows(cars.car_regression_summary(spark, data_dir)) == [
        (0, *[None] * 6)
    ]
    assert collect_sorted_rows(cars.car_gearbox_metrics(spark, data_dir)) == [
        (0, *[None] * 4)
    ]


def test_fitting_on_empty_input_raises_value_error(spark):
    empty_df = create_inline_table(spark, [], "x double, y double, point array<double>")
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_linear(empty_df, "y", ["x"], ElasticNetParams())
    with pytest.raises(ValueError, match="no rows to train on"):
        kmeans(empty_df, 2)


def test_models_read_csv_with_custom_headers_and_no_ids(spark, tmp_path):
    cars_df = (
        read_table(spark, sample_dir("sf0.001"), "cars")
        .drop("car_id")
        .withColumnRenamed("c_ratio", "CRatio")
    )
    write_csv(cars_df, str(tmp_path / "cars"))
    scored_df = cars.car_mpg_regression(
        spark, "unused", csv_path=str(tmp_path / "cars"), columns={"CRatio": "c_ratio"}
    )
    assert (
        scored_df.where("r2 > 0.8").select("car_id").distinct().count()
        == cars_df.dropna().count()
    )

    (tmp_path / "crime.csv").write_text(
        "D,C,B,A\n1,1,1,1\n1,1,1,2\n9,9,9,9\n1,NA,1,0\n"
    )
    column_mapping = dict(zip("ABCD", clusters.CRIME_RATES, strict=True))
    clusters_df = clusters.crime_clusters(
        spark, "unused", csv_path=str(tmp_path / "crime.csv"), columns=column_mapping
    )
    assert collect_sorted_rows(clusters_df, "cluster", "centre") == [
        (0, [1.5, 1, 1, 1]),
        (0, [1.5, 1, 1, 1]),
        (1, [9, 9, 9, 9]),
    ]


def test_review_tokens_skip_invalid_lines(spark, tmp_path):
    # These reviews, including the malformed lines, are synthetic.
    lines = [
        "The  Soup was VERY good. \t1",
        "\t0",
        "no label",
        "two\ttabs\t1",
        "odd\t2",
        "late\t1 ",
        "break\t1\n",
    ]
    assert collect_sorted_rows(
        reviews.review_tokens(spark, write_input_lines(tmp_path, "reviews", lines))
    ) == [
        (0, 1, ["the", "", "soup", "was", "very", "good."], ["", "soup", "good."]),
        (1, 0, [""], [""]),
    ]


def test_hashed_tf_idf_counts_and_weights(spark):
    data_dir = sample_dir("sf0.001")
    _, token_counts, counts, weights = map(
        np.array,
        zip(
            *collect_sorted_rows(reviews.review_hashed_tf_idf(spark, data_dir)),
            strict=True,
        ),
    )
    tokens_per_review = [
        row[2] for row in collect_sorted_rows(reviews.review_tokens(spark, data_dir))
    ]
    assert (
        token_counts.tolist()
        == counts.sum(axis=1).tolist()
        == [sum(map(bool, tokens)) for tokens in tokens_per_review]
    )
    assert counts.shape[1] == 20 and counts.any(axis=0).all()
    assert weights == pytest.approx(
        counts * np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    )


def test_hashed_tf_idf_returns_no_rows_on_empty_input(spark, tmp_path):
    assert (
        collect_sorted_rows(
            reviews.review_hashed_tf_idf(
                spark, write_input_lines(tmp_path, "reviews", [])
            )
        )
        == []
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_sentiment_classifier_meets_accuracy_threshold(spark, sample):
    scored_pdf = reviews.review_sentiment_classifier(
        spark, sample_dir(sample)
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert len(test_pdf) / len(scored_pdf) == pytest.approx(0.1, abs=0.03)
    assert scored_pdf.test_accuracy.to_numpy() == pytest.approx(
        (test_pdf.prediction == test_pdf.label).mean()
    )
    assert scored_pdf.test_accuracy.min() >= 0.82


def test_sentiment_hyperparameters_take_effect(spark, tmp_path):
    # Synthetic reviews in which a stop word is the only feature that separates the classes.
    data_dir = write_input_lines(
        tmp_path,
        "reviews",
        ["very tasty\t1", "VERY Tasty\t1", "not tasty\t0", "NOT tasty\t0"] * 20,
    )

    def get_probabilities(**params):
        return {
            row.probability
            for row in reviews.review_sentiment_classifier(
                spark, data_dir, **params
            ).collect()
        }

    assert len(get_probabilities()) == 1
    negative_score, positive_score = sorted(
        get_probabilities(
            remove_stop_words=False, buckets=20, penalty=0.3, l1_share=0.8
        )
    )
    assert 0.1 < negative_score < 0.5 < positive_score < 0.9


@pytest.mark.parametrize("array_bytes", [clustering.ARRAY_BYTES, 400])
def test_silhouette_scores_match_reference(spark, monkeypatch, array_bytes):
    monkeypatch.setattr(clustering, "ARRAY_BYTES", array_bytes)
    rng = np.random.default_rng(2)
    points = np.vstack(
        [rng.normal(size=(80, 3)) + 1000, np.full((6, 3), 0.1), [[5, 5, 5]]]
    )
    labels = np.array([*rng.integers(0, 12, 80), 20, 20, 20, 21, 21, 21, 22])
    rows = zip(range(len(points)), labels.tolist(), points.tolist(), strict=True)
    scored_df = silhouette_scores(
        create_inline_table(spark, rows, "id bigint, cluster int, point array<double>")
    )
    assert not re.search("Arrow|Python|Join", get_final_plan(scored_df))
    results = collect_sorted_rows(scored_df)
    assert [row[2] for row in results] == pytest.approx(
        reference_silhouettes(points, labels), abs=1e-9
    )


def test_silhouette_skips_invalid_embeddings_and_is_null_for_single_cluster(
    spark, tmp_path
):
    invalid_rows = [
        (3, [1.0], 2),
        (4, [1.0, math.nan], 2),
        (5, [1.0, None], 2),
        (6, None, 2),
        (7, [1.0, 1.0], None),
    ]
    data_dir = write_tables(
        tmp_path, embeddings=[(1, [0.0, 1.0], 1), (2, [1.0, 1.0], 1), *invalid_rows]
    )
    assert collect_sorted_rows(
        clusters.embedding_silhouette(spark, data_dir, dimensions=2)
    ) == [(1, 2, None, None)]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_crime_clusters_are_a_fixed_point_of_kmeans(spark, sample):
    points = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                clusters.crime_rates_load(spark, sample_dir(sample))
            )
        ]
    )
    _, labels, centroids, scores = map(
        np.array,
        zip(
            *collect_sorted_rows(clusters.crime_clusters(spark, sample_dir(sample))),
            strict=True,
        ),
    )
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in (0, 1)])
    assert centroids == pytest.approx(means[labels])
    assert (
        labels.tolist()
        == ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1).tolist()
    )
    assert (
        scores == pytest.approx(np.mean(reference_silhouettes(points, labels)))
        and scores[0] >= 0.8
    )


@pytest.mark.parametrize(
    ("rates", "expected"), [([1], [0]), ([1, 1, 1], [0, 0, 0]), ([9, 1, 9], [1, 0, 1])]
)
def test_fewer_distinct_points_than_clusters(spark, tmp_path, rates, expected):
    data_dir = write_input_lines(
        tmp_path, "crime", [f"Avo,{rate},0,0,0" for rate in rates]
    )
    results = collect_sorted_rows(clusters.crime_clusters(spark, data_dir, k=3))
    assert [(row[1], row[2][0]) for row in results] == list(
        zip(expected, rates, strict=True)
    )
