import pytest
from pyspark import AccumulatorParam

from tests.support import get_executed_plan, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the executed physical plan of every DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def checkpoint_and_record_plan(df, original_checkpoint=dataframe_cls.checkpoint):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_executed_plan(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
    return plans


@pytest.fixture
def most(spark):
    """Return an accumulator that tracks the maximum value added by any task."""

    class MaxAccumulatorParam(AccumulatorParam):
        addInPlace = staticmethod(max)

        def zero(self, value):
            return 0

    return spark.sparkContext.accumulator(0, MaxAccumulatorParam())
