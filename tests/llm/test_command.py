"""Test the training-data job CLI using the shared test Spark session."""

from tallyworks.llm.__main__ import main
from tests.llm.support import read_sample_rows
from tests.support import collect_sorted_rows, sample_dir


def test_job_writes_one_row_per_document(spark, tmp_path):
    main(["document_shards", sample_dir("sf0.001"), str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output_df, "doc_id") == sorted(
        read_sample_rows("sf0.001", "documents", "doc_id")
    )
