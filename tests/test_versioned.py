"""Tests for versioned cells, keyed-row operators and keyed table storage."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import cells, keyed
from tallyworks.plans import cells as cell_jobs
from tallyworks.plans import races
from tallyworks.session import scoped_settings
from tallyworks.sources import keyed_table
from tallyworks.sources.catalog import Namespace
from tallyworks.sources.cell_store import CellStore
from tallyworks.sources.storage import Storage
from tallyworks.sources.tables import SCHEMAS, create_inline_table
from tallyworks.workspace import make_unique_name
from tests.support import get_final_plan, collect_sorted_rows, write_tables

START = datetime(2024, 3, 9)


def put(put_id, row_key, column, value, offset_seconds=None, table="customer"):
    return (
        put_id,
        table,
        row_key,
        *column.split(":"),
        value,
        START + timedelta(seconds=put_id if offset_seconds is None else offset_seconds),
    )


def write(
    write_id, rank, cyclist_name, offset_seconds=0, ttl=None, race="A/B 100%", year=2015
):
    return (
        write_id,
        year,
        race,
        rank,
        None,
        cyclist_name,
        None,
        START + timedelta(seconds=offset_seconds),
        ttl,
    )


def create_puts_df(spark, rows):
    return create_inline_table(spark, rows, SCHEMAS["cell_puts"])


def create_writes_df(spark, rows):
    return create_inline_table(spark, rows, SCHEMAS["race_writes"])


def test_latest_version_is_selected_by_timestamp_then_put_id(spark):
    puts_df = create_puts_df(
        spark,
        [
            put(1, "k", "addr:city", "z", 5),
            put(2, "k", "addr:city", "", 5),
            put(3, "k", "addr:city", "late", 1),
        ],
    )
    assert collect_sorted_rows(cells.get_latest_cells(puts_df), "cell_value") == [("",)]
    assert collect_sorted_rows(
        cells.to_records(puts_df, "customer", city="addr:city", state="addr:state")
    ) == [("k", "", None)]


def test_retention_applies_per_table_and_column_family_and_ignores_duplicates(spark):
    rows = [put(n, "k", "order:numb", "same") for n in range(1, 8)] * 2
    rows += [put(n, "k", "addr:city", "x") for n in (8, 9, 10)] + [
        put(n, "k", "order:numb", "x", table="shop") for n in (11, 12)
    ]
    retention = {("customer", "order"): 5, ("customer", "addr"): 2}
    retained_df = cells.apply_retention(create_puts_df(spark, rows), retention)
    assert collect_sorted_rows(retained_df, "put_id", "version_no") == [
        (3, 5),
        (4, 4),
        (5, 3),
        (6, 2),
        (7, 1),
        (9, 2),
        (10, 1),
        (12, 1),
    ]
    assert collect_sorted_rows(
        cells.apply_retention(retained_df.drop("version_no"), retention)
    ) == collect_sorted_rows(retained_df)
    assert collect_sorted_rows(
        cells.apply_retention(create_puts_df(spark, rows), {}), "put_id"
    ) == [(7,), (10,), (12,)]


def test_can_request_fewer_versions_than_retained(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, cell_puts=[put(n, "k", "order:numb", str(n)) for n in range(7)]
    )
    assert collect_sorted_rows(
        cell_jobs.cells_versions(spark, data_dir, order_versions=2), "cell_value"
    ) == [("5",), ("6",)]


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ({"start": "t"}, "t tz u é"),
        ({"start": "t", "stop": "u"}, "t tz"),
        ({"prefix": "tz"}, "tz"),
        ({"stop": "t"}, "T sz"),
    ],
)
def test_key_ranges_use_bytewise_ordering(spark, bounds, expected):
    puts_df = create_puts_df(
        spark,
        [
            put(n, key, "addr:city", "x")
            for n, key in enumerate("T sz t tz u é".split())
        ],
    )
    assert [
        key
        for (key,) in collect_sorted_rows(
            puts_df.filter(cells.in_key_range(**bounds)), "row_key"
        )
    ] == expected.split()


def test_clicks_are_attributed_to_latest_student_id(spark, tmp_path):
    clicks = [
        ("c1", "clickinfo:studentid", "s1"),
        ("c1", "clickinfo:studentid", "s2"),
        ("c1", "iteminfo:quantity", "3"),
        ("c1", "clickinfo:time", "2024-01-02"),
        ("c2", "clickinfo:studentid", "unknown"),
        ("c2", "iteminfo:quantity", "4"),
        ("c2", "iteminfo:quantity", "four"),
        ("c3", "iteminfo:quantity", "9"),
    ]
    rows = [put(n, *click, table="clicks") for n, click in enumerate(clicks)]
    rows += [
        put(20 + n, f"s{n}", "account:name", f"name {n}", table="students")
        for n in (1, 2)
    ]
    data_dir = write_tables(tmp_path, cell_puts=rows)
    activity = collect_sorted_rows(cell_jobs.cells_student_activity(spark, data_dir))
    assert activity == [
        ("s2", "name 2", 1, 3, datetime(2024, 1, 2)),
        ("unknown", None, 1, 0, None),
    ]
    assert collect_sorted_rows(cell_jobs.cells_get_rows(spark, data_dir)) == [
        ("students", "s2", [("account", "name", "name 2")])
    ]


def test_reloading_puts_does_not_add_versions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cell_puts=[
            put(1, "k", "b:x", ""),
            put(2, "k", "b:x", ""),
            put(3, "k", "a:x", ""),
        ],
    )
    namespace = make_unique_name("store")
    for _ in range(2):
        assert collect_sorted_rows(
            cell_jobs.cell_tables_load(spark, data_dir, namespace=namespace)
        ) == [("customer", ["a", "b"], 1, 2, 3)]
    assert spark.table(f"{namespace}.cells").count() == 6


def test_non_key_filter_excludes_overwritten_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        race_writes=[write(1, 5, "Avo"), write(2, 5, None), write(3, 6, "Avo")],
    )
    assert collect_sorted_rows(
        races.race_filter_non_key(spark, data_dir, year=0, cyclist="Avo"), "race_rank"
    ) == [(6,)]


def test_ttl_expiry_has_microsecond_precision_across_dst_transition(spark, tmp_path):
    two_days = 172_800
    rows = [
        write(1, 1, "expires just now", 0, two_days),
        write(2, 2, "a microsecond left", 0.000001, two_days),
        write(3, 3, "older, without end", 0),
        write(4, 3, "newer, expired", 1, 5),
        write(5, 4, "no lifetime", 0, 0),
        write(6, 4, "not yet written", two_days + 1),
        write(7, 5, "a day left", 0.9, 259_200),
        write(8, 6, "longest lifetime", two_days, 2**31 - 1),
    ]
    live_df = races.race_live_rows(
        spark, write_tables(tmp_path, race_writes=rows), as_of="2024-03-11"
    )
    expected = {
        "a microsecond left": 0,
        "no lifetime": None,
        "a day left": 86_400,
        "longest lifetime": 2**31 - 1,
    }
    assert (
        dict(collect_sorted_rows(live_df, "cyclist_name", "seconds_left")) == expected
    )


def test_ttl_expiry_in_session_timezone_dst_gap(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, race_writes=[write(1, 1, "half past two", 0, 86_400 + 9000)]
    )
    assert collect_sorted_rows(
        races.race_live_rows(spark, data_dir, as_of="2024-03-10"), "seconds_left"
    ) == [(9000,)]


def test_read_partition_requires_full_partition_key(spark):
    with pytest.raises(ValueError, match="race_year, race_name"):
        keyed.read_partition(
            create_writes_df(spark, []), races.RESULT_KEY, race_year=2015
        )


def test_merge_is_invariant_to_order_batching_and_duplicates(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        write(
            n,
            rng.randrange(6),
            rng.choice(["a", None]),
            rng.randrange(4),
            race=rng.choice("pqrsé"),
        )
        for n in range(200)
    ]
    expected = sorted(
        {
            row[1:4]: row for row in sorted(rows, key=lambda row: (row[7], row[0]))
        }.values()
    )
    rng.shuffle(rows)
    for batch in (rows[:3], rows[100:], [], rows[3:120], rows[:50]):
        table = races.get_results_table(spark, str(tmp_path), buckets=rng.randint(3, 9))
        table.merge(create_writes_df(spark, batch))
        if len(batch) >= 100:
            table.compact()
    assert (
        collect_sorted_rows(races.get_results_table(spark, str(tmp_path)).read())
        == expected
    )


def test_merge_writes_only_incoming_rows_and_skips_replays(spark, tmp_path):
    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    table = races.get_results_table(spark, str(tmp_path))
    table.merge(
        create_writes_df(
            spark, [write(n, 1, "old", race=f"race {n}") for n in range(5000)]
        )
    )
    table.compact()
    initial_count = count_written_rows()
    updates_df = create_writes_df(
        spark, [write(9000 + n, 1, "new", race=f"race {n * 100}") for n in range(50)]
    )
    table.merge(updates_df)
    table.merge(updates_df.union(updates_df).repartition(3))
    assert count_written_rows() == initial_count + 50
    assert dict(table.read().groupBy("cyclist_name").count().collect()) == {
        "old": 4950,
        "new": 50,
    }


def test_stream_compacts_only_when_deltas_exceed_base_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MIN_LOADS_TO_COMPACT", 2)
    table = races.get_results_table(spark, str(tmp_path))
    compactions = []
    for batch_id, batch_size in enumerate([3000, 1, 1, 1]):
        table.take_batch(
            create_writes_df(
                spark, [write(batch_id, rank, "x") for rank in range(batch_size)]
            ),
            batch_id,
        )
        compactions.append(len(table.superseded_folders()))
    assert compactions == [0, 1, 1, 1] and table.read().count() == 3000


def test_read_partition_scans_only_one_bucket_and_uncompacted_deltas(spark, tmp_path):
    namespace = Namespace(spark, make_unique_name("cycling"), str(tmp_path / "a store"))
    table = races.get_results_table(spark, f"{namespace.location}/results", buckets=4)
    table.merge(
        create_writes_df(
            spark, [write(n, 1, "old", race=f"race {n}") for n in range(30)]
        )
    )
    previous_df = table.register(namespace, "results")
    table.merge(create_writes_df(spark, [write(99, 1, "new", race="race 3")]))

    partition_df = races.get_results_table(spark, table.path).read_partition(
        race_year=2015, race_name="race 3"
    )
    assert len(table.read().inputFiles()) == 5
    assert len(partition_df.inputFiles()) == 2 and collect_sorted_rows(
        partition_df, "cyclist_name"
    ) == [("new",)]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        table.register(namespace, "results")
    )
    assert collect_sorted_rows(previous_df, "cyclist_name") == [("old",)] * 30
    assert "Exchange" not in get_final_plan(table.read())
    assert table.superseded_folders() == [
        f"{table.path}/version={version}" for version in (0, 1)
    ]


def test_cell_store_round_trips_puts(spark, tmp_path):
    store = CellStore(
        Namespace(spark, make_unique_name("store")),
        retention={("customer", "order"): 2},
    )
    store.put(
        create_puts_df(
            spark, [put(1, "k", "order:numb", "a"), put(2, "t", "addr:city", "Avo")]
        )
    )
    assert collect_sorted_rows(store.get("customer", "k"), "cell_value") == [("a",)]
    store.put(
        create_puts_df(
            spark,
            [
                put(n, "k", "order:numb", value)
                for n, value in [(4, "c"), (3, "b"), (4, "c")]
            ],
        )
    )
    assert collect_sorted_rows(
        store.get("customer", "k", versions=5), "version_no", "cell_value"
    ) == [(1, "c"), (2, "b")]
    assert collect_sorted_rows(store.scan("customer", start="l"), "cell_value") == [
        ("Avo",)
    ]
    assert collect_sorted_rows(store.scan("customer", ["order"]), "cell_value") == [
        ("c",)
    ]

    data_dir = write_tables(
        tmp_path,
        race_writes=[write(1, 5, "Bel"), write(2, 5, None), write(1, 5, "Bel")],
    )
    appended_df = cell_jobs.cells_from_records(
        spark, data_dir, namespace=store.namespace.name
    )
    assert collect_sorted_rows(appended_df) == [
        (1, "rider", "name", "2015|A/B 100%|5", "Bel")
    ]
    assert collect_sorted_rows(cells.get_latest_cells(store.log()), "cell_value") == [
        ("Avo",),
        ("Bel",),
        ("c",),
    ]


def test_compaction_splits_large_partition_into_sorted_files(spark, tmp_path):
    ranks = random.Random(2).sample(range(4000), 4000)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table = races.get_results_table(spark, str(tmp_path))
        table.merge(create_writes_df(spark, [write(n, n, "x") for n in ranks]))
        table.compact()
    ranks_per_file = [
        pq.read_table(file)["race_rank"].to_pylist()
        for file in sorted(tmp_path.glob("*/rows/*/*.parquet"))
    ]
    assert max(map(len, ranks_per_file)) < 1000
    assert sum(ranks_per_file, []) == sorted(ranks)


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made to fail")

    table = races.get_results_table(spark, str(tmp_path))
    table.merge(create_writes_df(spark, [write(1, 1, "first")]))
    updates_df = create_writes_df(spark, [write(2, 1, "second")])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Storage, "move", fail)
        table.merge(updates_df)
    assert collect_sorted_rows(table.read(), "cyclist_name") == [("first",)]
    table.merge(updates_df.withColumn("ignored", F.lit(1)))
    assert collect_sorted_rows(table.read(), "cyclist_name") == [("second",)]
