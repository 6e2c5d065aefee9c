"""Tests that sources round-trip data without loss and that writes preserve existing data."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyworks.plans.listings import listings_append
from tallyworks.session import scoped_settings
from tallyworks.sources.catalog import Namespace
from tallyworks.sources.collection import Collection
from tallyworks.sources.delimited import (
    read_csv,
    read_csv_text,
    read_headerless,
    split_fields,
    write_csv,
)
from tallyworks.sources.storage import Storage
from tallyworks.sources.tables import create_inline_table, read_table
from tallyworks.sources.text_files import read_counts, read_numbered_lines, write_counts
from tallyworks.workspace import (
    checkpoint,
    new_folder,
    get_shared_dir,
    make_unique_name,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def write_text_file(directory: Path, name: str, text: str) -> str:
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('a,"\\ \t\n\r#é', max_size=6), min_size=60, max_size=90
    )
)
@example(
    [
        " lead",
        "trail ",
        'say "hi", twice',
        "back\\",
        '\\"',
        '"',
        '""',
        "two\r\nlines",
        "x" * 50_000,
        "",
    ]
)
def test_csv_round_trips_arbitrary_text(spark, texts):
    rows = [(n, text, text) for n, text in enumerate(texts)]
    schema = "id bigint, middle string, last string"
    path = new_folder(spark, "csv")
    write_csv(create_inline_table(spark, rows, schema), path)
    expected = [(n, text or None, text or None) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(read_csv(spark, path, schema, line_breaks=True)) == expected
    )


def test_csv_round_trips_typed_values_with_explicit_or_inferred_schema(spark, tmp_path):
    schema = "id bigint, x double, ok boolean, at timestamp_ntz, code string"
    rows = [
        (2**62 + 1, 1e-7, True, datetime(2024, 3, 10, 2, 30, 0, 1), "007"),
        (-1, math.nan, False, None, "12"),
        (0, -math.inf, None, None, None),
    ]
    source_df = create_inline_table(spark, rows, schema)
    write_csv(source_df, str(tmp_path / "csv"))
    for loaded_df in (
        read_csv(spark, str(tmp_path / "csv"), schema),
        read_csv(spark, str(tmp_path / "csv")),
    ):
        assert loaded_df.dtypes == source_df.dtypes
        assert_same_rows(collect_sorted_rows(loaded_df), rows)


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize(
    "schema", [None, "id bigint, `the.title` string, stars double"]
)
def test_read_csv_skips_repeated_headers(spark, tmp_path, schema, line_breaks):
    path = write_text_file(
        tmp_path,
        "a.csv",
        'id,the.title,stars\r\n1,"A, b",4\r\nid,the.title,stars\r\n2,the.title,2.5\r\n,,\r\n',
    )
    loaded_df = read_csv(spark, path, schema, line_breaks=line_breaks)
    assert collect_sorted_rows(loaded_df) == [
        (None, None, None),
        (1, "A, b", 4.0),
        (2, "the.title", 2.5),
    ]


def test_schema_inference_widens_mixed_type_columns(spark, tmp_path):
    lines = [
        "a,b,c,d,e,f",
        f"1,1,2024-01-01,2024-01-01,{2**63},",
        "2.5,true,2024-01-01 10:00:00,2024-02-30,1,",
    ]
    loaded_df = read_csv(spark, write_text_file(tmp_path, "a.csv", "\n".join(lines)))
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "double",
        "string",
        "timestamp_ntz",
        "string",
        "double",
        "string",
    ]


def test_read_csv_matches_columns_by_name_and_casts_invalid_values_to_null(
    spark, tmp_path
):
    path = write_text_file(tmp_path, "a.csv", "b,extra,a\nNA,x,01\n")
    assert collect_sorted_rows(read_csv(spark, path, "a int, b double")) == [(1, None)]
    assert collect_sorted_rows(read_csv_text(spark, path)) == [("NA", "x", "01")]


def test_read_headerless_treats_quotes_as_literals(spark, tmp_path):
    path = write_text_file(tmp_path, "a.tsv", '"Good, I say\t1\nBad\t0\n')
    assert collect_sorted_rows(
        read_headerless(spark, path, "text string, label int", sep="\t")
    ) == [('"Good, I say', 1), ("Bad", 0)]


def test_split_fields_marks_incomplete_lines(spark):
    lines_df = create_inline_table(
        spark, [("a|",), ("a",), ("a|b|c",), ("",)], "line_text string"
    )
    fields = collect_sorted_rows(
        split_fields(lines_df, ["x", "y"], "|"), "x", "y", "is_complete"
    )
    assert fields == [
        (None, None, False),
        ("a", None, False),
        ("a", None, True),
        ("a", "b", False),
    ]


def test_write_counts_sorts_by_descending_count_across_files(spark, tmp_path):
    rows = [(f"w\t{n}", n % 7) for n in range(500)]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_counts(
            create_inline_table(spark, rows, "word string, n bigint"),
            str(tmp_path / "out"),
            "word",
            "n",
        )
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) > 1
    written_lines = [
        line for file in part_files for line in file.read_text().splitlines()
    ]
    assert written_lines == [
        f"{word}\t{n}" for word, n in sorted(rows, key=lambda row: (-row[1], row[0]))
    ]
    assert collect_sorted_rows(
        read_counts(spark, str(tmp_path / "out"), "word", "n")
    ) == sorted(rows)


def test_line_ids_preserve_order_across_input_splits(spark, tmp_path):
    films = [f"film {n * 7919 % 1000}" for n in range(1000)]
    write_text_file(tmp_path, "films.tsv", "\n".join(films))
    write_text_file(tmp_path, "plots.txt", "z\n\na\n")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    expected_lines = [("films", line) for line in films] + [
        ("plots", line) for line in ("z", "", "a")
    ]
    assert lines == [(n, *line) for n, line in enumerate(expected_lines, start=1)]


def test_json_collection_distinguishes_null_from_empty_at_every_nesting_level(
    spark, tmp_path
):
    location = {"kind": None, "coordinates": [0.1, None, math.nan, -math.inf]}
    reviews = [
        None,
        {"reviewed_at": datetime(2024, 3, 10, 2, 30, 0, 1), "comments": ""},
        {},
    ]
    listings = [
        {"listing_id": 2**62 + 1},
        {
            "listing_id": 2,
            "title": "",
            "amenities": [],
            "address": {},
            "review_scores": {},
            "reviews": [],
        },
        {
            "listing_id": 3,
            "title": ' "\\\n 😀 ',
            "price": Decimal("9999999999.99"),
            "amenities": ["b", None, "a"],
        },
        {"listing_id": 4, "address": {"location": location}, "reviews": reviews},
    ]
    data_dir = write_tables(tmp_path, listings=listings)
    assert_same_rows(
        collect_sorted_rows(listings_append(spark, data_dir, batches=3)),
        collect_sorted_rows(read_table(spark, data_dir, "listings")),
    )


def test_collection_append_matches_columns_by_name(spark, tmp_path):
    collection = Collection(
        spark, str(tmp_path / "orders"), "customer string, amount bigint", "parquet"
    )
    collection.append(
        create_inline_table(spark, [(5, "a")], "amount int, customer string")
    )
    collection.append(create_inline_table(spark, [("b",)], "customer string"))
    assert collect_sorted_rows(collection.read()) == [("a", 5), ("b", None)]


def test_namespace_replaces_appends_and_describes_tables(spark, tmp_path):
    namespace = Namespace(
        spark, make_unique_name("shop"), str(tmp_path / "it's a shop")
    )
    previous_df = namespace.replace("totals", spark.range(2))
    namespace.replace("totals", spark.range(1).toDF("n"))
    namespace.append("log", spark.range(1))
    Namespace(spark, namespace.name).append("log", spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["it's a shop"]
    assert collect_sorted_rows(namespace.read("totals")) == [(0,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert collect_sorted_rows(namespace.read("log")) == [(0,), (0,)]
    assert namespace.tables() == ["log", "totals"]
    assert namespace.describe("totals") == {"n": "bigint"}


def test_failed_or_rejected_replace_preserves_existing_table(spark):
    namespace = Namespace(spark, make_unique_name("shop"))
    namespace.replace("totals", spark.range(1))
    namespace.append("log", spark.range(1))
    with pytest.raises(Exception, match="made to fail"):
        namespace.replace(
            "totals",
            spark.range(1).selectExpr(
                "if(id = 0, raise_error('made to fail'), id) AS id"
            ),
        )
    with pytest.raises(ValueError, match="would delete"):
        namespace.replace("log", spark.range(5))
    with pytest.raises(ValueError, match="only letters"):
        namespace.read("log; DROP TABLE log")
    assert (
        collect_sorted_rows(namespace.read("totals"))
        == collect_sorted_rows(namespace.read("log"))
        == [(0,)]
    )


def test_writers_reject_existing_output_directory(spark, tmp_path):
    write_text_file(tmp_path, "precious.txt", "keep")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError), Storage(spark).publishing(
        str(tmp_path)
    ) as staging_dir:
        Storage(spark).make_folder(staging_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_namespace_defaults_to_warehouse_and_replaces_tables_without_drop(
    spark, monkeypatch
):
    namespace = Namespace(spark, make_unique_name("shop"))
    assert namespace.location.startswith(spark.conf.get("spark.sql.warehouse.dir"))
    previous_df = namespace.replace("totals", spark.range(1))
    statements = []
    monkeypatch.setattr(
        spark,
        "sql",
        lambda sql, run_sql=spark.sql: statements.append(sql) or run_sql(sql),
    )
    assert (
        collect_sorted_rows(namespace.replace("totals", spark.range(5, 6)))
        == collect_sorted_rows(namespace.read("totals"))
        == [(5,)]
    )
    assert collect_sorted_rows(previous_df) == [(0,)] and not any(
        "DROP" in sql for sql in statements
    )


def test_read_csv_maps_headers_and_reports_missing_column(spark, tmp_path):
    path = write_text_file(
        tmp_path, "a.csv", "the.Stars,movieId\n4,1\nthe.Stars,movieId\n"
    )
    column_mapping = {"movieId": "movie_id", "the.Stars": "stars"}
    loaded_df = read_csv(
        spark,
        path,
        "movie_id int, stars int, at int",
        columns=column_mapping,
        optional=["at"],
    )
    assert collect_sorted_rows(loaded_df) == [(1, 4)]
    with pytest.raises(ValueError, match="no column movie_id"):
        read_csv(spark, path, "movie_id int")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_uri = f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    assert new_folder(spark, "x").startswith(checkpoint_uri)
    checkpointed_rdd = checkpoint(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    assert checkpointed_rdd.getCheckpointFile().get().startswith(checkpoint_uri)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
