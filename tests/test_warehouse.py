"""Tests for write modes, atomic loads, table maintenance and shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from adloom.jobs import maintenance
from adloom.sinks.scratch import Scratch, shared_folder
from adloom.sinks.sql_access import run_sql
from adloom.sinks.warehouse import Mode, Warehouse, Write
from tests.support import make_df, values_of

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 4, day) for day in (1, 2, 3))


@pytest.fixture
def write(spark):
    def make_write(*rows: tuple, table: str = "shop.sales", **options) -> Write:
        return Write(
            table, make_df(spark, "day DATE, amount INT", rows).coalesce(1), **options
        )

    return make_write


def test_replace_overwrites_table_and_preserves_reader_snapshots(warehouse, write):
    warehouse.load("job", 1, [write((MONDAY, 1))])
    snapshot_df = warehouse.read("shop.sales")

    warehouse.load("job", 2, [write()])

    assert values_of(warehouse.read("shop.sales")) == []
    assert values_of(snapshot_df) == [(MONDAY, 1)]
    assert len(warehouse.unused_folders("shop.sales")) == 2


def test_append_with_same_load_id_replaces_previous_attempt(spark, warehouse, write):
    for load_id, amount in [("a", 1), ("b", 2), ("a", 3)]:
        warehouse.load("job", load_id, [write((MONDAY, amount), mode=Mode.APPEND)])

    reopened = Warehouse(spark, warehouse.root)

    assert values_of(reopened.read("shop.sales"), "amount") == [2, 3]
    assert reopened.has_finished("job", "a")


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, write):
    warehouse.load(
        "job", 1, [write((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), partition_by="day")]
    )
    monday_files = warehouse.read("shop.sales", [MONDAY]).inputFiles()

    refresh = write(
        (TUESDAY, 20),
        mode=Mode.REPLACE_PARTITIONS,
        partition_by="day",
        partitions=[TUESDAY, WEDNESDAY],
    )
    warehouse.load("job", 2, [refresh])

    assert values_of(warehouse.read("shop.sales")) == [(MONDAY, 1), (TUESDAY, 20)]
    assert warehouse.read("shop.sales", [MONDAY]).inputFiles() == monday_files


def test_load_is_atomic_when_one_write_fails(spark, warehouse, write):
    warehouse.load("job", 1, [write((MONDAY, 1))])
    failing_write = Write(
        "shop.other",
        spark.range(1).selectExpr("int(raise_error('broken input')) AS amount"),
    )

    with pytest.raises(SparkRuntimeException, match="broken input"):
        warehouse.load("job", 2, [write((TUESDAY, 2)), failing_write])

    assert values_of(warehouse.read("shop.sales")) == [(MONDAY, 1)]
    assert warehouse.tables() == ["shop.sales"]
    assert warehouse.last_load("job") == "1"


def test_append_rejects_schema_mismatch(spark, warehouse, write):
    warehouse.load("job", 1, [write((MONDAY, 1))])

    with pytest.raises(ValueError, match="differ in columns"):
        warehouse.load("job", 2, [Write("shop.sales", spark.range(1), Mode.APPEND)])


def test_loads_from_two_writers_are_preserved(spark, warehouse, write):
    other_writer = Warehouse(spark, warehouse.root)

    warehouse.load(
        "first",
        1,
        [write((MONDAY, 1), (MONDAY, None), counts={"unknown": "amount IS NULL"})],
    )
    other_writer.load("second", 1, [write((MONDAY, 2), table="shop.../odd name")])

    assert values_of(warehouse.read("shop.../odd name")) == [(MONDAY, 2)]
    assert values_of(
        warehouse.load_log(),
        "job",
        "mode",
        "row_count",
        "column_count",
        "counts.unknown",
    ) == [
        ("first", "replace", 2, 2, 1),
        ("second", "replace", 1, 2, None),
    ]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_maintenance_create_delete_compact_and_truncate(warehouse, write, partition_by):
    maintenance.create_table(
        warehouse, "shop.sales", "day DATE, amount INT", partition_by
    )
    for load_id, rows in enumerate(
        [[(MONDAY, 1), (TUESDAY, 9)], [(MONDAY, 2), (WEDNESDAY, 9), (WEDNESDAY, None)]]
    ):
        warehouse.load(
            "job", load_id, [write(*rows, mode=Mode.APPEND, partition_by=partition_by)]
        )
    assert maintenance.create_table(warehouse, "shop.sales", "other INT") == []

    maintenance.delete_where(warehouse, "shop.sales", "amount > 5")
    maintenance.compact(warehouse, "shop.sales")

    assert values_of(warehouse.read("shop.sales")) == [
        (MONDAY, 1),
        (MONDAY, 2),
        (WEDNESDAY, None),
    ]
    assert len(warehouse.read("shop.sales").inputFiles()) == (2 if partition_by else 1)

    maintenance.truncate(warehouse, "shop.sales")

    assert warehouse.read("shop.sales").isEmpty()
    assert warehouse.read("shop.sales").columns == ["day", "amount"]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_manifest_size_stays_bounded_over_many_small_appends(
    warehouse, write, monkeypatch, partition_by
):
    monkeypatch.setattr("adloom.sinks.warehouse.FOLDERS_PER_MERGE", 3)
    for batch_id in range(18):
        warehouse.load(
            "stream",
            batch_id,
            [write((MONDAY, batch_id), mode=Mode.APPEND, partition_by=partition_by)],
        )
        warehouse.merge_small_folders("shop.sales")

    first_manifest, *_, last_manifest = sorted(
        Path(urlparse(warehouse.root).path).glob("_manifests/*.json")
    )
    assert values_of(warehouse.read("shop.sales"), "amount") == list(range(18))
    assert len(warehouse.read("shop.sales").inputFiles()) == 2
    assert last_manifest.stat().st_size < 2 * first_manifest.stat().st_size
    assert warehouse.has_finished("stream", 17)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_sql_queries_reflect_appends_and_overwrites(
    spark, warehouse, write, partition_by
):
    def load_and_query(*rows: tuple, mode: Mode):
        warehouse.load(
            "job", rows, [write(*rows, mode=mode, partition_by=partition_by)]
        )
        return run_sql(
            Warehouse(spark.newSession(), warehouse.root),
            "SELECT day, sales.amount FROM Shop.sales",
        )

    results = [
        load_and_query((MONDAY, 1), mode=Mode.APPEND),
        load_and_query((TUESDAY, 2), mode=Mode.APPEND),
        load_and_query((MONDAY, 3), mode=Mode.REPLACE),
        load_and_query(mode=Mode.REPLACE),
    ]

    assert list(map(values_of, results)) == [
        [(MONDAY, 1)],
        [(MONDAY, 1), (TUESDAY, 2)],
        [(MONDAY, 3)],
        [],
    ]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch = Scratch(spark)
    staged_df = other_scratch.stage(spark.range(3))

    with Scratch(spark) as scratch:
        scratch.stage(spark.range(1))
        scratch_dir = Path(urlparse(scratch.path).path)
        assert scratch_dir.parent == checkpoint_dir and scratch_dir.exists()

    assert not scratch_dir.exists()
    assert staged_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
