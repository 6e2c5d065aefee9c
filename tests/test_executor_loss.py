"""Test that jobs produce the same results when executors lose all shuffle outputs and cached blocks mid-run."""

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import (
    flights,
    flights_sql,
    races,
    races_sql,
    social,
    social_sql,
    words,
    words_sql,
)
from tallyworks.session import scoped_settings
from tallyworks.workspace import checkpoint_with_metrics
from tests.support import assert_matches_sql, simulate_executor_loss, sample_dir


def test_checkpoint_survives_executor_loss_and_source_truncation(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("a\nb\na\n")
    counts, metrics = checkpoint_with_metrics(
        spark.read.text(str(source)).groupBy("value").count(), most=F.max("count")
    )
    source.write_text("")
    simulate_executor_loss(spark)
    assert metrics == {"rows": 2, "most": 2}
    assert dict(counts.collect()) == {"a": 2, "b": 1}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (words.word_count_cased, words_sql.WORD_COUNT_CASED),
        (flights.flight_pagerank, flights_sql.FLIGHT_PAGERANK),
        (social.social_landmark_distances, social_sql.SOCIAL_LANDMARK_DISTANCES),
        (social.social_friend_circles, social_sql.SOCIAL_FRIEND_CIRCLES),
        (races.race_results_upsert, races_sql.RACE_RESULTS_UPSERT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_recovers_from_executor_loss_after_every_checkpoint(
    spark, monkeypatch, job, sql
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            job(spark, sample_dir("sf0.001")), sql, sample_dir("sf0.001")
        )
