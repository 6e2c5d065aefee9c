"""Check that salted joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.skew import Lanes, salted_join, with_lookup_columns
from tallyworks.session import scoped_settings
from tallyworks.sources.tables import create_inline_table
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    max_partition_rows,
    collect_sorted_rows,
)


@pytest.fixture
def rows(spark):
    """A skewed DataFrame in which one third of the rows are duplicates of a single row."""
    return spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) key", "if(id % 3 = 0, 0, id) n"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_splits_hot_key(spark, rows, how):
    lookup_df = spark.range(900).selectExpr("id key", "-id found")
    with scoped_settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        joined_df = salted_join(rows, lookup_df, "key", how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            rows.join(lookup_df, "key", how)
        )
        assert max_partition_rows(joined_df) < 1200


def test_only_hot_keys_are_salted(spark, rows):
    assert len(Lanes.of(rows, ["key"]).hot) == 1
    assert not Lanes.of(rows.filter("key != 7"), ["key"]).hot
    assert not Lanes.of(rows.limit(0), ["key"]).hot


def test_lookup_is_null_safe_and_preserves_existing_columns(spark):
    df = create_inline_table(
        spark,
        [(None, 1, 2, 3)] * 300 + [("b", 1, 2, 3)],
        "k string, _key int, `a.b` int, _lane int",
    )
    lookup_df = create_inline_table(spark, [(None, 5), ("a", 6)], "k string, n int")
    with scoped_settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        result_df = with_lookup_columns(
            df, {"k": F.col("k")}, lookup_df, lambda row: {"n": row["n"]}
        )
        assert result_df.columns == [*df.columns, "n"]
        assert collect_sorted_rows(result_df) == [(None, 1, 2, 3, 5)] * 300 + [
            ("b", 1, 2, 3, None)
        ]
